"""Fingerprints of texts that tell how little editing turns one into the other.

Order MinHash: the strings of ``LENGTH`` bytes in a text are numbered by occurrence, so that
repeats count. Each part of the fingerprint ranks them by a hash of its own, takes the
``CHOSEN`` lowest, puts these back in the order of the text and hashes the tuple. Two texts
agree in a part if they share the chosen strings in the same order. The share of parts that
agree thus falls with moved passages too, which a plain set of strings does not notice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shareledger.llm.words import hash_ranges, hash_windows, mix, slices

#: bytes per string, strings per part, parts per fingerprint
LENGTH, CHOSEN, PARTS = 12, 2, 64
#: strings ranked at once for all parts: the work array stays in the processor's cache
_PIECE = 1 << 11
#: bytes of text handled at once, for the same reason
_SLICE = 1 << 16
_HEX = 8

_odd = np.random.default_rng(11).integers(0, 1 << 32, PARTS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_rows = np.arange(PARTS)


def numbered(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of strings together with their occurrence number in their document.

    ``first`` holds the place of each document's first string, and the end.
    """
    n = len(hashes)
    bits = np.uint64(max(1, n.bit_length()))
    place = np.arange(n, dtype=np.uint64)
    document = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    # one sort key: the hash of string and document above, the place below
    keys = np.sort((mix(hashes + document * np.uint64(0x9E3779B97F4A7C15)) >> bits << bits) | place)
    same = keys >> bits
    starts = np.flatnonzero(np.r_[True, same[1:] != same[:-1]]) if n else np.zeros(0, np.int64)
    number = np.zeros(n, np.uint64)
    number[(keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] = np.arange(n) - np.repeat(starts, np.diff(np.r_[starts, n]))
    return mix(hashes + number * np.uint64(0xD6E8FEB86659FD93))


def lowest(keys: np.ndarray) -> np.ndarray:
    """Places of the ``CHOSEN`` lowest strings by each part's ranking, in the order of the text."""
    found, ranks = [], []
    for at in range(0, len(keys), _PIECE):
        ranked = np.multiply.outer(_odd, keys[at : at + _PIECE])
        width, flat = ranked.shape[1], ranked.reshape(-1)
        for _ in range(min(CHOSEN, width)):
            best = ranked.argmin(1)
            cells = best + _rows * width
            found.append(best + at)
            ranks.append(flat[cells])
            flat[cells] = 0xFFFFFFFF
    places = np.array(found)
    if len(places) > CHOSEN:
        order = np.argsort(np.array(ranks), axis=0, kind="stable")[:CHOSEN]
        places = places[order, _rows]
    return np.sort(places, 0)


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """A fingerprint per document, ``_HEX`` digits a part. One without bytes has only zeros."""
    sizes = np.diff(offsets)
    counts = np.where(sizes >= LENGTH, sizes - LENGTH + 1, np.minimum(sizes, 1))
    first = np.r_[0, np.cumsum(counts)]
    start = np.arange(first[-1]) + np.repeat(offsets[:-1] - first[:-1], counts)
    short = np.repeat(sizes < LENGTH, counts)  # a text below the length is one string
    windows = hash_windows(data, LENGTH)
    hashes = np.zeros(len(start), np.uint64)
    hashes[~short] = windows[start[~short]]
    if short.any():
        whole = np.repeat(sizes, counts)[short]
        hashes[short] = hash_ranges(data, start[short], start[short] + whole)
    keys = (numbered(hashes, first) >> np.uint64(32)).astype(np.uint32)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if a == b:
            out.append("0" * PARTS * _HEX)
            continue
        tuples = np.zeros(PARTS, np.uint64)
        for column in hashes[a:b][lowest(keys[a:b])]:
            tuples = mix(tuples * np.uint64(3) + column)
        out.append((tuples >> np.uint64(32)).astype(">u4").tobytes().hex())
    return out


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of the column ``text`` as ``name``; a column of that name is replaced.

    Whole texts are read; a null counts as empty. Equal texts have equal fingerprints.
    """
    docs = docs.drop(name)
    at = docs.columns.index(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f for *_, data, offsets in slices(batch.column(at), _SLICE) for f in fingerprints(data, offsets)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, name])

    return docs.mapInArrow(scan, StructType([*docs.schema.fields, StructField(name, StringType())]))


def likeness(one: Column, other: Column) -> Column:
    """The share of parts in which two fingerprints agree, from 0 to 1."""
    part = lambda c, i: F.substring(c, i * _HEX + 1, F.lit(_HEX))
    agree = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: part(one, i) == part(other, i))
    return F.size(agree) / F.lit(float(PARTS))
