"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def place(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or a local path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def write_new(folder: str, name: str, data: bytes | memoryview) -> str:
    """Writes a file whose name no other attempt uses, and returns its URI.

    A repeated task leaves a file that no one refers to; readers go by the names returned.
    """
    system, path = place(folder)
    stem, _, ending = name.rpartition(".")
    own = f"{stem}-{uuid.uuid4().hex}.{ending}"
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/{own}") as out:
        out.write(data)
    return f"{folder.rstrip('/')}/{own}"
