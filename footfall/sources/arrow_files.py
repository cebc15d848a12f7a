"""File access from Python, and so from inside tasks, for the stores that PyArrow reaches: local, HDFS, S3, GCS, Azure.

An *address* is a fully qualified path as Hadoop writes it.
"""

from __future__ import annotations

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

from footfall.tasks import register_pickle_by_value


def resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    """PyArrow's file system and path for an address."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", address), safe="/:@"))


def open_input(address: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    files, path = resolve_filesystem(address)
    return files.open_input_file(path)


def list_file_sizes(address: str) -> dict[str, int]:
    """The size of every file under a folder, by sorted address, from one recursive listing. A file lists as itself.

    Like Hadoop, this leaves out the checksums that Hadoop keeps beside local files.
    """
    files, path = resolve_filesystem(address)
    top = files.get_file_info(path)
    if top.type == FileType.NotFound:
        raise FileNotFoundError(f"No such file or folder: {address}")
    found = (
        [top]
        if top.is_file
        else files.get_file_info(FileSelector(path, recursive=True))
    )
    prefix = address.rstrip("/")
    known = len(path.rstrip("/"))
    listed = [
        entry
        for entry in found
        if entry.is_file and not re.fullmatch(r"\..*\.crc", entry.base_name)
    ]
    return dict(sorted((prefix + entry.path[known:], entry.size) for entry in listed))


register_pickle_by_value(__name__)
