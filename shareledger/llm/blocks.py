"""Sorted arrays in a shared folder, built from compressed blocks that Spark shuffles.

Tables of 64-bit keys that are too many for rows travel as blocks: one row per task and
shard. The task that gets a shard writes it as sorted arrays, which other tasks map into
memory, so they hold only the pages that they read.
"""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: columns of a table of blocks
BLOCKS = "shard int, block binary"
#: text that the keys of one shard come from, at most; a task holds a whole shard
SHARD_BYTES = 1 << 26
#: files that a table keeps mapped at once; each takes a file handle
MAPPED = 256
#: and the bytes in them, unless one file has more; what a task has read of them counts as its memory
MAPPED_BYTES = 1 << 27


def shards_for(docs: DataFrame) -> int:
    """The number of shards for keys from the ``text`` of ``docs``: as many as shuffle partitions, more for much text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of one length as a compressed block; equal bytes of neighbours lie together."""
    raw = b"".join(np.ascontiguousarray(a.view(np.uint8).reshape(len(a), -1).T).tobytes() for a in arrays)
    return zstandard.ZstdCompressor(level=1).compress(raw)


def unpack(block: bytes, *kinds: type) -> list[np.ndarray]:
    """The arrays of a block."""
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(block), np.uint8)
    widths = [np.dtype(k).itemsize for k in kinds]
    rows, at, out = len(raw) // sum(widths), 0, []
    for kind, width in zip(kinds, widths):
        out.append(np.ascontiguousarray(raw[at : at + rows * width].reshape(width, rows).T).view(kind).ravel())
        at += rows * width
    return out


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their counts (one column or several)."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1]
    return keys[first], np.add.reduceat(counts[order], first, dtype=counts.dtype)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash; shards hold hashes in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def to_blocks(of: np.ndarray, shards: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Columns dealt out by shard, one block each."""
    order = np.argsort(of, kind="stable")
    cuts = np.searchsorted(of[order], np.arange(shards + 1)).tolist()
    rows = [(s, pack(*(c[order[a:b]] for c in columns))) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["shard", "block"])


def mounted(folder: str) -> str:
    """The path of a shared folder that executors can map files from."""
    place = urlparse(folder)
    if place.scheme not in ("", "file"):
        raise ValueError(f"files in {folder} are mapped into memory, so it must be a mounted shared folder")
    return unquote(place.path)


def save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array; it gets its name when complete, so repeated tasks do no harm."""
    part = os.path.join(folder, f".{name}.{os.getpid()}.{os.urandom(4).hex()}")
    os.makedirs(folder, exist_ok=True)
    with open(part, "wb") as out:
        np.save(out, values)
    os.replace(part, os.path.join(folder, f"{name}.npy"))


class Arrays:
    """The arrays saved in a folder, mapped into memory when asked for. A missing file is an error."""

    def __init__(self, folder: str):
        self.folder = folder
        self.maps: dict[str, np.ndarray] = {}

    def load(self, name: str) -> np.ndarray:
        if name not in self.maps:
            values = np.load(os.path.join(self.folder, f"{name}.npy"), mmap_mode="r")
            if len(self.maps) >= MAPPED or sum(m.nbytes for m in self.maps.values()) + values.nbytes > MAPPED_BYTES:
                self.maps.clear()
            self.maps[name] = values
        return self.maps[name]


class HashTable:
    """Values by key in the files ``<name>-<shard>`` (sorted keys) and ``<name>-value-<shard>``.

    ``filled`` are the shards that were written; the others have no keys.
    """

    def __init__(self, folder: str, name: str, shards: int, filled: frozenset[int]):
        self.name, self.shards, self.filled, self.arrays = name, shards, filled, Arrays(folder)

    def get(self, keys: np.ndarray, route: np.ndarray, missing: int) -> np.ndarray:
        """The value of each key; ``route`` is the hash by which keys were dealt to shards."""
        wanted, first, back = np.unique(keys, return_index=True, return_inverse=True)
        found, of = np.full(len(wanted), missing, np.int64), shard_of(route[first], self.shards)
        order = np.argsort(of, kind="stable")
        cuts = np.searchsorted(of[order], np.arange(self.shards + 1)).tolist()
        for s, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a and s in self.filled and len(known := self.arrays.load(f"{self.name}-{s}")):
                some, values = wanted[order[a:b]], self.arrays.load(f"{self.name}-value-{s}")
                at = np.minimum(np.searchsorted(known, some), len(known) - 1)
                found[order[a:b]] = np.where(known[at] == some, values[at], missing)
        return found[back]
