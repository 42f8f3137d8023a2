"""Files opened by path, on the driver or in a task, wherever Spark reads its tables."""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs

# Hadoop's names for a store that Arrow knows as s3.
S3_SCHEMES = ("s3a", "s3n")


def arrow_uri(path: str) -> str:
    """``path`` with the scheme that Arrow uses for the same store."""
    scheme, mark, rest = path.partition("://")
    return f"s3://{rest}" if mark and scheme in S3_SCHEMES else path


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds ``path``, and the path within it."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(arrow_uri(path))
    return pafs.LocalFileSystem(), path


def write_whole(path: str, content: bytes) -> None:
    """Make ``path`` appear with all of ``content``, or not at all if the writer is stopped."""
    fs, local = file_system(path)
    folder, _, name = local.rpartition("/")
    fs.create_dir(folder, recursive=True)
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"  # readers of the folder pass over hidden files
    with fs.open_output_stream(unfinished) as f:
        f.write(content)
    fs.move(unfinished, local)
