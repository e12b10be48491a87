"""Opens files by the same paths that Spark takes."""

from __future__ import annotations

import re

from pyarrow import fs

# Address schemes that Spark and pyarrow both know, by Spark's name for them.
SCHEMES = {"file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "s3n": "s3",
           "gs": "gs", "abfs": "abfs", "abfss": "abfss"}


def store_address(path: str) -> str:
    """``path`` as pyarrow names it; an error where pyarrow has no access to such a store.

    Call it before the work starts, so that a job doesn't fail at its first write.
    """
    found = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):/", path)
    if not found:
        return path
    scheme, rest = found[1].lower(), path[found.end():]
    if scheme not in SCHEMES:
        raise ValueError(f"files under {scheme}:// can't be written here; use one of {', '.join(SCHEMES)}")
    if scheme == "file":
        return "file:///" + rest.lstrip("/")
    return f"{SCHEMES[scheme]}:/{rest}"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path`` and the path within it."""
    return fs.FileSystem.from_uri(store_address(path))
