"""Helpers for writing files directly from tasks to any filesystem supported by both Spark and PyArrow."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import SparkSession

from footfall.sources.arrow_files import resolve_filesystem
from footfall.sources.files import Store
from footfall.tasks import register_pickle_by_value

BUFFER_BYTES = 1 << 20


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Check that the output folder is missing or empty, and return its fully qualified URI."""
    store = Store(spark, folder)
    if store.exists(folder) and any(store.children(folder)):
        raise FileExistsError(f"Not writing into {folder}: it is not empty")
    return store.qualified(folder)


@contextmanager
def atomic_output(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``address`` on success.

    A retried task overwrites the output, and a failed task leaves no partial file under the final name.
    """
    filesystem, path = resolve_filesystem(address)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}.tmp"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


register_pickle_by_value(__name__)
