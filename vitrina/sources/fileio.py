"""Byte-level file access for code running inside tasks.

Paths may be plain local paths or URIs (``file:``, ``hdfs:``, ``s3:``...);
Arrow's file-system layer resolves them, so workers can read and write the
shared folders the job is given.
"""

from __future__ import annotations

import os

from pyarrow import fs as pafs


def _resolve(path: str):
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), path[len("file:"):]
    return pafs.LocalFileSystem(), path


def read_bytes(path: str) -> bytes:
    filesystem, p = _resolve(path)
    with filesystem.open_input_stream(p) as fh:
        return fh.read()


def open_output(path: str):
    """A stream that writes the file from its start; missing folders are made."""
    filesystem, p = _resolve(path)
    parent = os.path.dirname(p)
    if parent:
        filesystem.create_dir(parent, recursive=True)
    return filesystem.open_output_stream(p)


def write_bytes(path: str, data: bytes) -> None:
    with open_output(path) as fh:
        fh.write(data)


def exists(path: str) -> bool:
    filesystem, p = _resolve(path)
    return filesystem.get_file_info(p).type != pafs.FileType.NotFound
