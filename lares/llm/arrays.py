"""Plain arrays in the shared folder, written by tasks and mapped into memory by workers."""

from __future__ import annotations

import mmap
import os
import sys
import tempfile
import uuid
from urllib.parse import urlparse

import numpy as np
from pyarrow import fs


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else os.path.abspath(uri))


def write_array(uri: str, values: np.ndarray) -> None:
    """Write an array's bytes under ``uri`` in one step, so that a repeated task does no harm."""
    system, path = _open(uri)
    system.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).data.cast("B") if len(values) else b"")
    system.move(part, path)


# Mapped files needn't stay open, so a worker may map any number of arrays.
UNTRACKED = {"trackfd": False} if sys.version_info >= (3, 13) else {}


def _mapped(file, kind: str) -> np.ndarray:
    if not os.fstat(file.fileno()).st_size:
        return np.empty(0, kind)
    return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, **UNTRACKED), kind)


def map_array(uri: str, kind: str) -> np.ndarray:
    """Map an array; from a store that is not mounted it is copied to an unnamed local file first."""
    system, path = _open(uri)
    if urlparse(uri).scheme in ("", "file"):
        with open(path, "rb") as stored:
            return _mapped(stored, kind)
    with tempfile.TemporaryFile() as local, system.open_input_stream(path) as stored:
        while chunk := stored.read(1 << 24):
            local.write(chunk)
        local.flush()
        return _mapped(local, kind)


class Numbers:
    """Stored whole numbers, a byte each; those of 255 and more are in a sorted list of places and values."""

    def __init__(self, uri: str, size: int):
        stored = map_array(uri, "u1")
        cut = len(stored) - size
        self.large = stored[:cut].view("<i8").reshape(2, -1)
        self.small = stored[cut:]

    @staticmethod
    def write(uri: str, values: np.ndarray) -> None:
        large = np.flatnonzero(values >= 255)
        listed = np.concatenate([large, values[large]]).astype("<i8").view("u1")
        write_array(uri, np.concatenate([listed, np.minimum(values, 255).astype("u1")]))

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        found = self.small[places].astype("i8")
        large = np.flatnonzero(found == 255)
        found[large] = self.large[1][np.searchsorted(self.large[0], places[large])]
        return found

    def all(self) -> np.ndarray:
        return self[np.arange(len(self.small))]
