"""Sorted hash arrays on the shared file system, read through memory maps.

A table is a set of shards, each two ``.npy`` files: sorted 64-bit keys and a
row of numbers for every key. Tasks write shards under a temporary name and
then rename them, so a repeated or lost task leaves nothing half written.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _located(folder: str) -> tuple[fs.FileSystem, str]:
    plain = folder.removeprefix("file:")
    return (fs.LocalFileSystem(), "/" + plain.lstrip("/")) if plain.startswith("/") else fs.FileSystem.from_uri(folder)


def write_shard(folder: str, name: str, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
    """Store the sorted ``keys`` and their rows of ``values`` as one shard of table ``name``."""
    store, path = _located(folder)
    store.create_dir(path, recursive=True)
    for part, array in (("keys", keys), ("values", values)):
        made = f"{path}/.{uuid.uuid4().hex}"
        with store.open_output_stream(made) as out:
            np.lib.format.write_array(out, np.ascontiguousarray(array), allow_pickle=False)
        store.move(made, f"{path}/{name}-{part}-{shard:06d}.npy")


def save_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Store small arrays together under ``name``, for ``load_arrays``."""
    store, path = _located(folder)
    store.create_dir(path, recursive=True)
    packed = io.BytesIO()
    np.savez(packed, **arrays)
    made = f"{path}/.{uuid.uuid4().hex}"
    with store.open_output_stream(made) as out:
        out.write(packed.getbuffer())
    store.move(made, f"{path}/{name}.npz")


def load_arrays(folder: str, name: str) -> dict[str, np.ndarray] | None:
    """What ``save_arrays`` stored under ``name``; None if nothing was."""
    store, path = _located(folder)
    if store.get_file_info(f"{path}/{name}.npz").type == fs.FileType.NotFound:
        return None
    with store.open_input_stream(f"{path}/{name}.npz") as source:
        return dict(np.load(io.BytesIO(source.read())))


class HashTable:
    """Read access to a table of ``write_shard``.

    On a mounted file system the shards are mapped in place and shared by all
    workers of a machine; from any other store a worker first copies a shard
    that it needs to a folder that goes with the process.
    """

    def __init__(self, folder: str, name: str, shards: int, width: int):
        self._store, self._path = _located(folder)
        self._name, self._shards, self._width = name, shards, width
        self._open: dict[int, tuple[np.ndarray, np.ndarray] | None] = {}
        self._copies = None if isinstance(self._store, fs.LocalFileSystem) else tempfile.TemporaryDirectory()

    def _shard(self, shard: int) -> tuple[np.ndarray, np.ndarray] | None:
        if shard not in self._open:
            paths = [f"{self._path}/{self._name}-{part}-{shard:06d}.npy" for part in ("keys", "values")]
            if self._store.get_file_info(paths[0]).type == fs.FileType.NotFound:
                self._open[shard] = None
            else:
                if self._copies:
                    own = [os.path.join(self._copies.name, os.path.basename(p)) for p in paths]
                    for source, target in zip(paths, own):
                        fs.copy_files(source, target, source_filesystem=self._store, destination_filesystem=fs.LocalFileSystem())
                    paths = own
                self._open[shard] = tuple(np.load(p, mmap_mode="r") for p in paths)
        return self._open[shard]

    def find(self, keys: np.ndarray, shard_of: np.ndarray) -> np.ndarray:
        """The row of numbers of every key, which lies in shard ``shard_of``; zeros for an unknown key."""
        out = np.zeros((len(keys), self._width), np.int64)
        order = np.lexsort((keys, shard_of))
        for rows in np.split(order, np.flatnonzero(np.diff(shard_of[order])) + 1):
            if len(rows) and (found := self._shard(int(shard_of[rows[0]]))) is not None and len(found[0]):
                at = np.minimum(np.searchsorted(found[0], keys[rows]), len(found[0]) - 1)
                known = found[0][at] == keys[rows]
                out[rows[known]] = found[1][at[known]]
        return out
