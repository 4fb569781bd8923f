"""Remove passages that an earlier document contains, byte for byte.

Every string of ``LENGTH`` bytes that also starts in a document with a smaller id is
removed. Suffix arrays find these strings, but one over the whole corpus would be too much
for any task, so strings that could be equal are brought together first.

Each string is represented by its anchor, the piece of ``PIECE`` bytes with the least hash
in it. Neighbouring strings mostly share their anchor and form a run; equal strings have
equal anchors wherever they stand. The documents are scanned four times:

1. Count the anchors. Only those of two or more documents matter from here on.
2. For those, find the first document of every distinct run. This settles passages that
   are copied whole.
3. Where an anchor has different runs, as at the ends of a copied passage or around an
   edit, collect each distinct run once. Their suffix array shows equal strings side by
   side, and so the first document of each.
4. Look up the first documents of all runs, and cut.

What the scans share lies as sorted arrays in the shared folder. Runs are known by 64-bit
hashes; the strings in suffix arrays are compared themselves.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.llm.blocks import BLOCKS, Arrays, HashTable, mounted, save, shard_of, shards_for, sum_by_key, to_blocks, unpack
from shareledger.llm.suffix_array import suffix_array
from shareledger.llm.words import hash_ranges, hash_windows, mix, slices
from shareledger.session import Scratch

LENGTH = 50
PIECE = 20
#: text that shares a suffix array; sorting takes some hundred bytes of memory for each
SORTED_BYTES = 1 << 18
_REACH = LENGTH - PIECE + 1  # pieces in a string
_PLACE = np.uint64((1 << 30) - 1)


class Runs(NamedTuple):
    """Runs of strings with a common anchor: document, first and last start, anchor hash, hash of the text."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    text: np.ndarray


def find_runs(data: np.ndarray, offsets: np.ndarray) -> Runs:
    """The runs of all strings of ``LENGTH`` bytes that lie within one document."""
    n = len(data) - LENGTH + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return Runs(none, none, none, none.view(np.uint64), none.view(np.uint64))
    pieces = hash_windows(data, PIECE)
    ranked = (pieces & ~_PLACE) | np.arange(len(pieces), dtype=np.uint64)  # the first of equal pieces wins
    # the least of every _REACH neighbours, from minima within blocks of that size
    padded = np.full(-(-len(ranked) // _REACH) * _REACH, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranked)] = ranked
    grid = padded.reshape(-1, _REACH)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[_REACH - 1 : _REACH - 1 + n]) & _PLACE).view(np.int64)
    inside = np.ones(n, bool)
    for end in offsets[1:-1].tolist():
        inside[max(0, end - LENGTH + 1) : end] = False
    change = np.ones(n, bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(change)
    last = np.r_[first[1:], n] - 1
    keep = inside[first]
    first, last = first[keep], last[keep]
    row = np.searchsorted(offsets, first, "right") - 1
    return Runs(row, first, last, pieces[anchor[first]], hash_ranges(data, first, last + LENGTH))


def _first_of(keys: list[np.ndarray]) -> np.ndarray:
    """Positions of the first row for each value of all ``keys`` but the last, by which rows are ranked."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys[:-1]:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order[new]


def equal_strings(texts: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """For each text, the smallest of ``docs`` with the same ``LENGTH`` bytes, by start position.

    Parts without any string whose hash occurs twice are left out first. In the suffix array
    of the other parts together, equal strings are neighbours. Strings that would run into
    the next part do not count.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    own = np.repeat(np.arange(len(texts)), sizes)
    at = np.flatnonzero(np.arange(len(data)) + LENGTH <= ends[own])
    _, back, n = np.unique(hash_windows(data, LENGTH)[at], return_inverse=True, return_counts=True)
    at = at[n[back] > 1]
    out = docs[own]
    if len(at):
        first = np.r_[0, np.flatnonzero(np.diff(own[at])) + 1]
        low, high = at[first], at[np.r_[first[1:], len(at)] - 1] + LENGTH
        part_ends = np.cumsum(high - low)
        shift = low - np.r_[0, part_ends[:-1]]  # from places in the parts to places in the texts
        parts = np.concatenate([data[a:b] for a, b in zip(low.tolist(), high.tolist())])
        order = np.array(suffix_array(parts.tobytes()), np.int64)
        of = np.searchsorted(part_ends, order, "right")
        fits = order + LENGTH <= part_ends[of]
        order, of = order[fits], of[fits]
        strings = np.lib.stride_tricks.sliding_window_view(parts, LENGTH)
        new = np.ones(len(order), bool)
        for k in range(1, len(order), 1 << 16):
            some = order[k - 1 : k + (1 << 16)]
            new[k : k + len(some) - 1] = (strings[some[1:]] != strings[some[:-1]]).any(1)
        starts = np.flatnonzero(new)
        places = order + shift[of]
        out[places] = np.repeat(np.minimum.reduceat(out[places], starts), np.diff(np.r_[starts, len(order)]))
    return [out[e - s : e - LENGTH + 1] for s, e in zip(sizes.tolist(), ends.tolist())]


def _spread(anchor: np.ndarray) -> np.ndarray:
    """The hash by which anchors are dealt to shards. Anchors are least hashes, so nearly all are small themselves."""
    return mix(anchor)


def _together(anchor: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut rows in order of ``anchor`` into parts of about ``SORTED_BYTES``; an anchor stays in one part."""
    begin, bytes_before = 0, np.r_[0, np.cumsum(sizes)]
    for end in [*(np.flatnonzero(np.diff(anchor)) + 1).tolist(), len(anchor)]:
        if end > begin and (bytes_before[end] - bytes_before[begin] >= SORTED_BYTES or end == len(anchor)):
            yield begin, end
            begin = end


def _doc_ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch["doc_id"].fill_null(np.iinfo(np.int64).min + 1).to_numpy()


def remove_earlier_passages(docs: DataFrame) -> DataFrame:
    """Per document ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the ``kept`` bytes.

    A byte goes if any string of ``LENGTH`` bytes over it also starts in a document with a
    smaller ``doc_id`` (null first); strings are judged on the original texts. ``n_spans``
    counts the stretches removed. Repeats within a document stay, and so do repeated rows,
    which share their id. A null text counts as empty.
    """
    spark = docs.sparkSession
    shards = shards_for(docs)
    folder = os.path.join(mounted(Scratch(spark, "suffix-dedup").folder), "runs")
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, Runs]]:
        for batch in batches:
            ids = _doc_ids(batch)
            for row, end, data, offsets in slices(batch["text"]):
                yield ids[row:end], data, find_runs(data, offsets)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for ids, _, runs in scan(batches):
            once = _first_of([runs.anchor, runs.row, runs.row])
            held.append(np.unique(runs.anchor[once], return_counts=True))
            n += len(held[-1][0])
            if n > 1 << 21:
                yield counted(held)
                held, n = [], 0
        if held:
            yield counted(held)

    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, counts = sum_by_key(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]))
        return to_blocks(shard_of(_spread(keys), shards), shards, keys, np.minimum(counts, 2).astype(np.uint8))

    def write_anchors(table: pa.Table) -> pa.Table:
        parts = [unpack(b, np.uint64, np.uint8) for b in table["block"].to_pylist()]
        keys, counts = sum_by_key(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]).astype(np.int64))
        shard = table["shard"][0].as_py()
        save(folder, f"anchor-value-{shard}", np.ones((counts > 1).sum(), np.uint8))
        save(folder, f"anchor-{shard}", keys[counts > 1])
        return pa.table({"shard": pa.array([shard], pa.int32())})

    def shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = HashTable(folder, "anchor", shards, with_anchors)
        for ids, _, runs in scan(batches):
            found = known.get(runs.anchor, _spread(runs.anchor), missing=0) > 0
            anchor, text, doc = runs.anchor[found], runs.text[found], ids[runs.row[found]]
            once = _first_of([anchor, text, doc])
            yield to_blocks(shard_of(_spread(anchor[once]), shards), shards, anchor[once], text[once], doc[once])

    def write_runs(table: pa.Table) -> pa.Table:
        parts = [unpack(b, np.uint64, np.uint64, np.int64) for b in table["block"].to_pylist()]
        anchor, text, doc = (np.concatenate(p) for p in zip(*parts))
        once = _first_of([anchor, text, doc])
        anchor, text, doc = anchor[once], text[once], doc[once]
        alike = np.r_[False, anchor[1:] == anchor[:-1]]
        varied = anchor[alike | np.r_[alike[1:], False]]
        shard, order = table["shard"][0].as_py(), np.argsort(text, kind="stable")
        varied = np.unique(varied)
        for name, keys, values in (("first", text[order], doc[order]), ("varied", varied, np.ones(len(varied), np.uint8))):
            save(folder, f"{name}-value-{shard}", values)
            save(folder, f"{name}-{shard}", keys)
        return pa.table({"shard": pa.array([shard], pa.int32())})

    def varied_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        varied, first = (HashTable(folder, name, shards, with_runs) for name in ("varied", "first"))
        for ids, data, runs in scan(batches):
            some = np.flatnonzero(varied.get(runs.anchor, _spread(runs.anchor), missing=0) > 0)
            doc = ids[runs.row[some]]
            here = first.get(runs.text[some], _spread(runs.anchor[some]), missing=-1) == doc  # each distinct run comes from its first document
            some, doc = some[here], doc[here]
            once = _first_of([runs.text[some], doc])
            some, doc = some[once], doc[once]
            yield pa.RecordBatch.from_arrays([
                pa.array(shard_of(_spread(runs.anchor[some]), shards).astype(np.int32)), pa.array(runs.anchor[some].view(np.int64)),
                pa.array(runs.text[some].view(np.int64)), pa.array(doc),
                pa.array([data[s : e + LENGTH].tobytes() for s, e in zip(runs.first[some].tolist(), runs.last[some].tolist())], pa.binary()),
            ], ["shard", "anchor", "text", "doc", "bytes"])

    def write_strings(table: pa.Table) -> pa.Table:
        anchor, text, doc = (table[c].to_numpy() for c in ("anchor", "text", "doc"))
        once = _first_of([anchor, text, doc])
        anchor, text, doc = anchor[once], text[once].view(np.uint64), doc[once]
        found, least = [], [np.zeros(0, np.int64)]
        for a, b in _together(anchor, pc.binary_length(table["bytes"]).to_numpy()[once]):
            first = equal_strings(table["bytes"].take(pa.array(once[a:b])).to_pylist(), doc[a:b])
            earlier = [k for k, docs_there in enumerate(first) if docs_there.min() < doc[a + k]]
            found += [a + k for k in earlier]
            least += [first[k] for k in earlier]
        begin, order = np.cumsum([len(x) for x in least])[:-1], np.argsort(text[found], kind="stable")
        shard = table["shard"][0].as_py()
        save(folder, f"docs-{shard}", np.concatenate(least))
        save(folder, f"string-value-{shard}", begin[order])
        save(folder, f"string-{shard}", text[found][order])
        return pa.table({"shard": pa.array([shard], pa.int32())})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, string = HashTable(folder, "first", shards, with_runs), HashTable(folder, "string", shards, with_strings)
        least = Arrays(folder)
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        for batch in batches:
            ids, rows = _doc_ids(batch), []
            for row, end, data, offsets in slices(batch["text"]):
                runs = find_runs(data, offsets)
                own = ids[row:end][runs.row]
                whole = first.get(runs.text, _spread(runs.anchor), missing=np.iinfo(np.int64).max) < own
                edges = np.zeros(len(data) + 1, np.int32)
                np.add.at(edges, runs.first[whole], 1)
                np.add.at(edges, runs.last[whole] + LENGTH, -1)
                rest = np.flatnonzero(~whole)
                route = _spread(runs.anchor[rest])
                begin, of = string.get(runs.text[rest], route, missing=-1), shard_of(route, shards)
                found = np.flatnonzero(begin >= 0)
                for k in found[np.argsort(of[found], kind="stable")].tolist():  # one shard after another
                    r, count = rest[k], runs.last[rest[k]] - runs.first[rest[k]] + 1
                    docs_there = least.load(f"docs-{of[k]}")[begin[k] : begin[k] + count]
                    gone = runs.first[r] + np.flatnonzero(docs_there < own[r])
                    np.add.at(edges, gone, 1)
                    np.add.at(edges, gone + LENGTH, -1)
                removed = np.cumsum(edges[:-1]) > 0
                starts = removed.copy()
                starts[1:] &= ~removed[:-1]
                starts[offsets[:-1][offsets[:-1] < len(data)]] = removed[offsets[:-1][offsets[:-1] < len(data)]]
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    gone = removed[a:b]
                    kept = data[a:b][~gone].tobytes()
                    rows.append((b - a, b - a - len(kept), int(starts[a:b].sum()), hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names)

    def written(table: DataFrame, write) -> frozenset[int]:
        # a given number of partitions, as small ones would be joined and their shards sorted by few tasks
        return frozenset(r.shard for r in table.repartition(shards, "shard").groupBy("shard").applyInArrow(write, "shard int").collect())

    with_anchors = written(texts.mapInArrow(anchors, BLOCKS), write_anchors)
    with_runs = written(texts.mapInArrow(shared_runs, BLOCKS), write_runs)
    strings = texts.mapInArrow(varied_runs, "shard int, anchor long, text long, doc long, bytes binary")
    with_strings = written(strings, write_strings)
    return texts.mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
