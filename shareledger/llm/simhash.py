"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where more than half of its shingle hashes have
it. Documents whose fingerprints differ in few bits are linked, and links chain.

Equal fingerprints are merged first, so copies cost nothing further. To bring close
fingerprints together without comparing all pairs, each is posted under several keys. If
two fingerprints differ in at most ``d`` bits and are cut into ``d + 1`` blocks, one block
is equal in both; cutting the remaining bits again gives a second equal block. A key is
such a pair of blocks. Within a key, a table of Hamming distances to reference
fingerprints (pivots) discards pairs: distances of close fingerprints to any pivot differ
by ``d`` at most. Pairs that survive in all columns are verified bit by bit.

A key yields a spanning forest of its links, never all pairs. A group of near copies
holding much of the table is walked from the fingerprints reached so far to those not yet
reached, so each fingerprint leaves the comparison once it is linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.llm.components import connected_components
from shareledger.session import Scratch

SEED = 42
#: reference fingerprints of the distance table
PIVOTS = np.random.default_rng(64).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: reached fingerprints compared at once with those still waiting
BLOCK = 256
#: fingerprints under one key up to which all its pairs are compared
SMALL = 16
_LANES = np.uint64(0x0001000100010001)


def shingle_hashes(text: str | None, length: int) -> list[int]:
    """XXH64 of each run of ``length`` words, lower-cased (A-Z) and joined by one space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) <= length:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    joined = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *[e + 1 for e in ends]]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[s:e], SEED) for s, e in zip(starts, ends[length - 1 :])]


def majority_bits(hashes: np.ndarray) -> int:
    """The value whose bits are set in more than half of ``hashes``; 0 for none."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 60_000):  # four 16-bit counters share a word
        part = hashes[at : at + 60_000]
        for shift in range(16):
            lanes = int(((part >> np.uint64(shift)) & _LANES).sum())
            for lane in range(4):
                counts[shift + 16 * lane] += (lanes >> (16 * lane)) & 0xFFFF
    return sum(1 << i for i in np.flatnonzero(counts * 2 > len(hashes)).tolist())


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Each document's ``doc_id`` and ``fingerprint`` (the 64 bits as a long); 0 without words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                (majority_bits(np.array(shingle_hashes(t.as_py(), shingle), np.uint64)) for t in batch["text"]),
                np.uint64, batch.num_rows,
            )
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, fingerprint long")


def _blocks(positions: list[int], parts: int) -> list[list[int]]:
    return [list(map(int, b)) for b in np.array_split(positions, parts)]


def block_pairs(bits: int) -> list[int]:
    """Masks such that any two 64-bit values differing in at most ``bits`` bits agree under one."""
    masks = []
    for first in _blocks(list(range(64)), bits + 1):
        rest = [i for i in range(64) if i not in first]
        masks += [sum(1 << i for i in first + second) for second in _blocks(rest, bits + 1)]
    return masks


def _close(table: np.ndarray, values: np.ndarray, left: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    """Which pairs of positions are close: by the distance table first, then bit by bit."""
    alive = np.arange(len(left))
    for column in range(table.shape[1]):
        apart = np.abs(table[left[alive], column] - table[right[alive], column])
        alive = alive[apart <= bits]
    return alive[np.bitwise_count(values[left[alive]] ^ values[right[alive]]) <= bits]


def _walk(table: np.ndarray, values: np.ndarray, members: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of a spanning forest over ``members``, from those reached to those still waiting."""
    waiting = members[np.argsort(table[members, 0], kind="stable")]
    frontier = waiting[:0]
    while len(waiting):
        if not len(frontier):
            frontier, waiting = waiting[:1], waiting[1:]
        block, frontier = frontier[:BLOCK], frontier[BLOCK:]
        near, far = table[block, 0], table[waiting, 0]
        low, high = np.searchsorted(far, near.min() - bits, "left"), np.searchsorted(far, near.max() + bits, "right")
        linked = np.zeros(len(waiting), bool)
        for at in range(low, high, 4096):
            some = np.arange(at, min(at + 4096, high))
            left, right = np.repeat(block, len(some)), np.tile(some, len(block))
            close = _close(table, values, left, waiting[right], bits)
            reached, once = np.unique(right[close], return_index=True)
            linked[reached] = True
            yield left[close][once], waiting[reached]
        frontier = np.concatenate([frontier, waiting[linked]])
        waiting = waiting[~linked]


def close_links(keys: np.ndarray, values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of close fingerprints under equal ``keys`` (sorted), connecting all that are linked there."""
    table = np.bitwise_count(values[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    edges = np.r_[0, np.flatnonzero(np.diff(keys)) + 1, len(keys)]
    size = np.diff(edges)
    out = [(np.zeros(0, np.int64),) * 2]
    ends = np.repeat(np.where(size <= SMALL, edges[1:], 0), size)  # small keys are compared all at once
    left = np.arange(len(keys))
    for step in range(1, SMALL):
        left = left[left + step < ends[left]]
        close = _close(table, values, left, left + step, bits)
        out.append((left[close], left[close] + step))
    for k in np.flatnonzero(size > SMALL).tolist():
        out += _walk(table, values, np.arange(edges[k], edges[k + 1]), bits)
    return tuple(np.concatenate(x) for x in zip(*out))


def fingerprint_links(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node`` whose ``fingerprint`` differ in at most ``bits`` bits.

    ``prints`` has one row per distinct fingerprint.
    """
    masks = block_pairs(bits)
    posted = prints.select(
        "fingerprint", "node",
        F.explode(F.array(*[
            F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
            for i, m in enumerate(masks)
        ])).alias("key"),
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in chain(batches, [None]):
            if batch is not None:
                held = [np.concatenate([h, batch[c].to_numpy()]) for h, c in zip(held, ("key", "fingerprint", "node"))]
            keys, values, nodes = held
            # the last key may go on in the next batch
            done = len(keys) if batch is None or not len(keys) else int(np.searchsorted(keys, keys[-1], "left"))
            a, b = close_links(keys[:done], values[:done].view(np.uint64), bits)
            held = [x[done:] for x in held]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    return posted.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Each document's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between fingerprints
    that differ in at most ``bits`` bits; a document reaches itself. Documents without
    words have fingerprint zero and are linked like any other. Rows with a null ``doc_id``
    get the component of their fingerprint. Repeated rows stay.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.settle(fingerprints(docs, shingle))
    distinct = scratch.settle(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    links = fingerprint_links(distinct.where("node is not null"), bits)
    groups = connected_components(scratch.settle(links), scratch)
    named = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
