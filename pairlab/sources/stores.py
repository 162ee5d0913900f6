"""Files in any store that tasks can reach: local and shared folders, HDFS, and object stores."""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs


def file_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and plain path of a folder or file given as a path or a URI."""
    if "://" in uri or uri.startswith("file:"):
        if uri.startswith("file:/") and not uri.startswith("file://"):
            uri = "file://" + uri[len("file:"):]
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def write_file(store: pafs.FileSystem, path: str, content: bytes) -> None:
    """Write ``path`` under a name of this attempt's own, then move it into place.

    Readers never see half a file, and attempts that write the same file don't meet.
    """
    folder, name = path.rsplit("/", 1)
    store.create_dir(folder, recursive=True)
    partial = f"{folder}/.{uuid.uuid4().hex}.partial"
    with store.open_output_stream(partial, compression=None) as out:
        out.write(content)
    store.move(partial, f"{folder}/{name}")
