"""Files that tasks write to and read from the shared folder, in any store Arrow knows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """A file under a name of its own.

    A task that is run again writes another file, and only the list that the
    successful run returns says which files count.
    """
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid4().hex}{suffix}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as file:
        yield f"{folder}/{name}", file


def open_file(path: str) -> pa.NativeFile:
    store, place = _store(path)
    return store.open_input_file(place)
