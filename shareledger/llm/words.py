"""Vectorised word finding and hashing over Arrow columns of text.

The functions take UTF-8 bytes of many documents at once, so a task handles a batch with
a few numpy calls instead of a Python loop over words. Work arrays are several times the
size of the text, so callers walk a batch in ``slices`` of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: bytes of text handled at once; a longer document forms a slice of its own
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: maps A-Z to a-z and every other byte to itself
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: bytes of words that are delimited by ASCII white space
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: bytes of words made of ASCII digits, lower-case ASCII letters and all non-ASCII characters
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of several documents in order; document ``d`` has words ``first[d]:first[d + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row in them; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of rows of about ``limit`` bytes: first row, end row, bytes, offsets."""
    data, offsets = utf8(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """Maximal runs of bytes for which the table ``letters`` holds; no run crosses documents."""
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    inside = letters[data]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[cut] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[cut - 1] = False
    start = np.flatnonzero(inside & ~before)
    return Words(start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, offsets))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = h ^ (h >> np.uint64(33))
        h *= np.uint64(factor)
    h ^= h >> np.uint64(33)
    return h


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of a polynomial hash up to each byte, and the factors that make it independent of position."""
    room = SLICE_BYTES
    while room < len(data) + 1:
        room *= 2
    powers, inverses = _powers(room)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return sums, inverses


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range."""
    sums, inverses = _prefix_sums(data)
    return mix((sums[end] - sums[start]) * inverses[start] + (end - start).astype(np.uint64))


def hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` bytes, by position of the first; as ``hash_ranges`` gives."""
    sums, inverses = _prefix_sums(data)
    n = max(0, len(data) - length + 1)
    return mix((sums[length : length + n] - sums[:n]) * inverses[:n] + np.uint64(length))


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values, by position of the first."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = (out + hashes[i : i + n]) * np.uint64(_BASE)
    return mix(out)
