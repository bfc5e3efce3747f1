"""Files that tasks write to, and read from, the shared folder of a session."""

from __future__ import annotations

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system a folder's URI names, and the folder's path in it. A bare path is a shared mount."""
    return fs.FileSystem.from_uri(uri if "://" in uri else f"file://{uri.removeprefix('file:')}")
