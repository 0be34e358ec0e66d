"""Binary files written and read by tasks in the shared folder of a job.

A task writes each file under a name of its own and reports it as a row; only
reported files are read back.  A file left by a task that was lost or run
twice is therefore never seen.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder)


def write_file(folder: str, suffix: str, parts: list[bytes]) -> str:
    """Write ``parts`` one after another to a new file in ``folder``; return its path."""
    name = f"{uuid.uuid4().hex}{suffix}"
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        for part in parts:
            out.write(part)
    return f"{folder}/{name}"


def open_file(path: str):
    """A seekable input stream of a file written by ``write_file``."""
    folder, name = path.rsplit("/", 1)
    store, inner = _open(folder)
    return store.open_input_file(f"{inner}/{name}")


def write_named(folder: str, name: str, data: bytes) -> None:
    """Write a file whose name and content depend on the data alone, so a task that runs again writes the same."""
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(data)


def read_named(folder: str, name: str) -> bytes | None:
    """The content of a file that ``write_named`` wrote, or None if there is none."""
    store, path = _open(folder)
    if store.get_file_info(f"{path}/{name}").type == fs.FileType.NotFound:
        return None
    with store.open_input_file(f"{path}/{name}") as f:
        return f.read()
