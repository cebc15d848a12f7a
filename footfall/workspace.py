"""Materialization of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.files import Store, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# For Parquet event tables, whose IDs and session tokens compress poorly with Spark's default codec.
HIGH_COMPRESSION_CODEC = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    context_checkpoint_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context_checkpoint_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="footfall-")
    if context_checkpoint_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint. Use for narrow tables that several jobs read."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_columnar(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Use for wide tables whose readers benefit from column pruning."""
    return _round_trip_parquet(df, new_scratch_path(df.sparkSession, "table"))


@contextmanager
def scratch_table(df: DataFrame, codec: str | None = None) -> Iterator[DataFrame]:
    """Materialize ``df`` like ``materialize_columnar``, and delete its directory when the context exits."""
    scratch_dir = new_scratch_path(df.sparkSession, "scratch")
    try:
        yield _round_trip_parquet(df, scratch_dir, codec)
    finally:
        Store(df.sparkSession, scratch_dir).remove(scratch_dir)


def _round_trip_parquet(
    df: DataFrame, path: str, codec: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
