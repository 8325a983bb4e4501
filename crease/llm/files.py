"""Paths of shared storage, opened inside tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    local = re.match(r"(?:file:)?(/.*)", path)
    return (fs.LocalFileSystem(), re.sub("^/+", "/", local[1])) if local else fs.FileSystem.from_uri(path)
