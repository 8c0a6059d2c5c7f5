"""List and read source files on executors.

Spark's built-in file sources skip empty files and names starting with ``_``, and can't read byte ranges. PyArrow has
none of these limitations and supports mounted disks, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
        "store": pa.string(),
        "stored_path": pa.string(),
    }
)


def list_files(uri: str, name: str) -> Iterator[pa.RecordBatch]:
    """List a folder recursively, or a single file, replacing the folder prefix with ``name`` in ``file_path``."""
    filesystem, root = _resolve_filesystem(uri)
    root_info = filesystem.get_file_info(root)
    folder = posixpath.dirname(root) if root_info.is_file else root
    entries = (
        [root_info]
        if root_info.is_file
        else filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    )
    files = [
        (
            f"{name}/{posixpath.relpath(entry.path, folder)}",
            entry.mtime,
            entry.size,
            uri,
            entry.path,
        )
        for entry in entries
        if entry.is_file
    ]
    yield pa.RecordBatch.from_struct_array(pa.array(files, pa.struct(LISTING_SCHEMA)))


def open_file(file: dict) -> pa.NativeFile:
    """Open the file described by a listing row for random-access reads."""
    return _resolve_filesystem(file["store"])[0].open_input_file(file["stored_path"])


def read_content(file: dict) -> bytes:
    """Return the contents of an archived or listed file, or a split's byte range from ``start`` to ``end``."""
    if file.get("store") is None:
        return file["content"]
    with open_file(file) as handle:
        return (
            handle.read_at(file["end"] - file["start"], file["start"])
            if "start" in file
            else handle.read()
        )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Convert batch rows to dicts one at a time, since a single row can hold an entire file."""
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(batch.num_rows)
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
