"""Files that tasks write to and read from shared storage, wherever it is."""

from __future__ import annotations

import re
from contextlib import contextmanager

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


@contextmanager
def new_file(folder: str, name: str, attempt: int):
    """Write a file that appears under its name only once it is complete.

    A task that is run again replaces the file of its earlier attempt.
    """
    system, path = open_folder(folder)
    system.create_dir(path)
    part = f"{path}/.{name}.{attempt}"
    with system.open_output_stream(part) as out:
        yield out
    system.move(part, f"{path}/{name}")
