"""Score documents with an interpolated modified Kneser-Ney bigram model.

The model is counted in Spark and stored as sorted arrays in the shared folder, which the
workers map into memory: a worker holds only the pages that it reads, however large the
model. Words are kept as sorted 64-bit hashes; a word's place among all of them is its id,
and a pair of ids makes the key of a bigram. Both tables are cut into shards by hash, so a
word that makes up much of the corpus does not burden one task.

Counting moves compressed blocks of keys and counts, combined within each task first.
Files get their final name only when complete, and a repeated task writes the same bytes,
so lost executors do no harm.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.llm.blocks import BLOCKS, Arrays, HashTable, mounted, save, shard_of, shards_for, sum_by_key, to_blocks, unpack
from shareledger.llm.words import LOWER, NOT_SPACE, find_words, hash_ranges, mix, slices
from shareledger.session import Scratch

#: distinct keys that a task combines before it passes them on
HELD = 1 << 22
#: tokens scored at once
TOKENS = 1 << 20
#: the id of the mark before and after every document
EDGE = 0


def tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per run of rows: the first row, word hashes, and each row's first word (and the end)."""
    held, row, firsts, n = [], 0, [np.zeros(1, np.int64)], 0
    for begin, end, data, offsets in slices(column):
        data = LOWER[data]
        start, stop, first = find_words(data, offsets, NOT_SPACE)
        held.append(hash_ranges(data, start, stop))
        firsts.append(first[1:] + n)
        n += len(start)
        if n >= TOKENS or end == len(column):
            yield row, np.concatenate(held), np.concatenate(firsts)
            held, row, firsts, n = [], end, [np.zeros(1, np.int64)], 0


def with_edges(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's predecessor and id, an edge closing every document, and where documents start."""
    docs = np.arange(len(first) - 1)
    begin = first[:-1] + docs
    now = np.full(len(ids) + len(docs), EDGE, np.int64)
    now[np.arange(len(ids)) + np.repeat(docs, np.diff(first))] = ids
    before = np.r_[EDGE, now[:-1]][: len(now)]
    return before, now, begin


class Vocabulary:
    """The sorted word hashes of all shards, mapped into memory; ids count from 1 across shards.

    ``pair_shards`` are the shards that hold pairs, once these are counted.
    """

    def __init__(self, folder: str, sizes: list[int], pair_shards: frozenset[int] = frozenset()):
        self.offsets = np.r_[1, 1 + np.cumsum(sizes)].astype(np.int64)
        self.arrays = Arrays(folder)
        self.seen = HashTable(folder, "pair", len(sizes), pair_shards)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """The id of each word, -1 for an unknown one."""
        keys, back = np.unique(hashes, return_inverse=True)
        found, shards = np.full(len(keys), -1, np.int64), len(self.offsets) - 1
        cuts = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1)).tolist()
        for s, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a and self.offsets[s + 1] > self.offsets[s]:
                known = self.arrays.load(f"word-{s}")
                at = np.minimum(np.searchsorted(known, keys[a:b]), len(known) - 1)
                found[a:b] = np.where(known[at] == keys[a:b], at + self.offsets[s], -1)
        return found[back]

    def facts(self, ids: np.ndarray) -> np.ndarray:
        """Per id: its count, its successors seen once, twice and more often, and its predecessors."""
        keys, back = np.unique(ids, return_inverse=True)
        out = np.zeros((len(keys), 5), np.int64)
        cuts = np.searchsorted(keys, self.offsets).tolist()
        for s, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                out[a:b] = self.arrays.load(f"facts-{s}")[keys[a:b] - self.offsets[s]]
        return out[back]

    def pairs(self, before: np.ndarray, now: np.ndarray) -> np.ndarray:
        """How often each pair of known ids was seen."""
        keys = pair_key(before, now)
        return self.seen.get(keys, mix(keys), missing=0)


def pair_key(before: np.ndarray, now: np.ndarray) -> np.ndarray:
    return before.astype(np.uint64) << np.uint64(32) | now.astype(np.uint64)


def discounts(seen: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many keys have counts 1 to 4.

    Small corpora can give discounts below nothing or above the count; these are kept inside.
    """
    n1, n2, n3, n4 = (float(n) for n in seen)
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    off = [k - (k + 1) * y * more / n if n else 0.5 * k for k, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.array([0.0, *(min(max(d, 0.05 * k), 0.95 * k) for k, d in enumerate(off, 1))])


class Model(NamedTuple):
    """A counted model.

    ``kinds`` counts the distinct words with the end mark, ``pairs`` the distinct bigrams.
    ``spare`` is the probability that the discounts on words leave for all words alike.
    """

    folder: str
    sizes: list[int]
    pair_shards: frozenset[int]
    tokens: int
    kinds: int
    pairs: int
    edge_facts: np.ndarray
    pair_discount: np.ndarray
    word_discount: np.ndarray
    spare: float


def _combine(keys: Iterator[np.ndarray], route, shards: int) -> Iterator[pa.RecordBatch]:
    held, counts = np.zeros(0, np.uint64), np.zeros(0, np.int32)
    for new in keys:
        values, n = np.unique(new, return_counts=True)
        held, counts = sum_by_key(np.concatenate([held, values]), np.concatenate([counts, n.astype(np.int32)]))
        if len(held) > HELD:
            yield to_blocks(route(held), shards, held, counts)
            held, counts = held[:0], counts[:0]
    yield to_blocks(route(held), shards, held, counts)


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    parts = [unpack(b, np.uint64, np.int32) for b in table["block"].to_pylist()]
    return sum_by_key(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]).astype(np.int64))


def count_model(docs: DataFrame) -> Model:
    """Count a model over the ``text`` of all ``docs``; a null text is an empty document.

    Words are runs of anything but ASCII white space, without regard to the case of A-Z. The
    number of shards follows from the size of the texts. Holds up to 2^32 distinct words.
    """
    spark = docs.sparkSession
    shards = shards_for(docs)
    scratch = Scratch(spark, "language-model")
    folder = os.path.join(mounted(scratch.folder), "model")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (hashes for batch in batches for _, hashes, _ in tokens(batch["text"]))
        yield from _combine(found, lambda keys: shard_of(keys, shards), shards)

    def write_words(table: pa.Table) -> pa.Table:
        keys, counts = _merged(table)
        shard = table["shard"][0].as_py()
        save(folder, f"word-{shard}", keys)
        save(folder, f"word-count-{shard}", counts)
        return pa.table({"shard": pa.array([shard], pa.int32()), "kinds": [len(keys)], "tokens": [int(counts.sum())]})

    texts = docs.select("text")
    written = texts.mapInArrow(words, BLOCKS).groupBy("shard").applyInArrow(write_words, "shard int, kinds long, tokens long")
    sizes, total = [0] * shards, 0
    for row in written.collect():  # one row per shard
        sizes[row.shard], total = row.kinds, total + row.tokens
    if sum(sizes) >= 1 << 32:
        raise ValueError("more than 2^32 distinct words")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(folder, sizes)
        found = (pair_key(*with_edges(known.ids(h), first)[:2]) for batch in batches for _, h, first in tokens(batch["text"]))
        yield from _combine(found, lambda keys: shard_of(mix(keys), shards), shards)

    def write_pairs(table: pa.Table) -> pa.Table:
        keys, counts = _merged(table)
        shard = table["shard"][0].as_py()
        save(folder, f"pair-{shard}", keys)
        save(folder, f"pair-value-{shard}", counts.astype(np.uint32 if counts.max() >= 1 << 16 else np.uint16 if counts.max() > 255 else np.uint8))
        # what each word learns from this shard: successors by count, and predecessors
        side = np.zeros((2 * len(keys), 4), np.int32)
        side[np.arange(len(keys)), np.minimum(counts, 3) - 1] = 1
        side[len(keys) :, 3] = 1
        ids, facts = sum_by_key(np.concatenate([keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)]), side)
        of = np.searchsorted(offsets, ids.astype(np.int64), "right")  # 0 holds the edge, s + 1 the words of shard s
        blocks = to_blocks(of, shards + 1, ids, facts)
        seen = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()
        tally = [[*seen, len(keys)]] + [None] * blocks.num_rows
        return pa.table({"shard": pa.concat_arrays([pa.array([-1], pa.int32()), blocks["shard"]]),
                         "block": pa.concat_arrays([pa.array([str(shard).encode()]), blocks["block"]]), "tally": pa.array(tally, pa.list_(pa.int64()))})

    def write_facts(table: pa.Table) -> pa.Table:
        shard, written = table["shard"][0].as_py() - 1, None
        if shard == -2:
            tally, written = np.sum(table["tally"].to_pylist(), axis=0), [int(b) for b in table["block"].to_pylist()]
        else:
            parts = [_facts(b) for b in table["block"].to_pylist()]
            ids, found = sum_by_key(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]).astype(np.int64))
            if shard == -1:
                tally = found[0]
            else:
                facts = np.zeros((sizes[shard], 5), np.int64)
                facts[:, 0] = np.load(os.path.join(folder, f"word-count-{shard}.npy"), mmap_mode="r")
                facts[ids.astype(np.int64) - offsets[shard], 1:] = found
                save(folder, f"facts-{shard}", facts.astype(np.uint32) if facts.max(initial=0) < 1 << 32 else facts)
                tally = np.bincount(np.minimum(facts[:, 4], 5), minlength=6)[1:5]
        return pa.table({"shard": pa.array([shard], pa.int32()), "tally": pa.array([tally.tolist()], pa.list_(pa.int64())),
                         "written": pa.array([written], pa.list_(pa.int32()))})

    offsets = Vocabulary(folder, sizes).offsets
    counted = texts.mapInArrow(pairs, BLOCKS).groupBy("shard").applyInArrow(write_pairs, BLOCKS + ", tally array<bigint>")
    facts = counted.groupBy("shard").applyInArrow(write_facts, "shard int, tally array<bigint>, written array<int>").collect()
    tallies = {r.shard: np.array(r.tally) for r in facts}
    pair_shards = frozenset(s for r in facts for s in r.written or ())
    n_docs = docs.count()
    seen = tallies.get(-2, np.zeros(5, np.int64))
    edge = tallies.get(-1, np.zeros(4, np.int64))
    once = np.sum([t for s, t in tallies.items() if s >= 0] or [np.zeros(4, np.int64)], axis=0)
    once = once + np.bincount([min(edge[3], 5)], minlength=6)[1:5]
    kinds, off = sum(sizes) + (n_docs > 0), discounts(once)
    spare = float(once[:2] @ off[1:3] + (kinds - once[:2].sum()) * off[3]) / seen[4] if seen[4] else 1.0
    return Model(folder, sizes, pair_shards, total + n_docs, kinds, int(seen[4]), np.r_[n_docs, edge], discounts(seen[:4]), off, spare)


def _facts(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids, *columns = unpack(block, np.uint64, *[np.int32] * 4)
    return ids, np.column_stack(columns)


def token_probabilities(model: Model, words: Vocabulary, before: np.ndarray, now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each id ``now`` after ``before``, and how often ``now`` was seen; -1 is an unknown word."""

    def facts(ids: np.ndarray) -> np.ndarray:
        out = np.zeros((len(ids), 5), np.int64)
        out[ids > 0] = words.facts(ids[ids > 0])
        out[ids == EDGE] = model.edge_facts
        return out

    of_now, of_before = facts(now), facts(before)
    kinds = of_now[:, 4]
    single = (kinds - model.word_discount[np.minimum(kinds, 3)]) / max(model.pairs, 1) + model.spare / (model.kinds + 1)
    known = (before >= 0) & (now >= 0)
    count = np.zeros(len(now), np.int64)
    count[known] = words.pairs(before[known], now[known])
    context = np.maximum(of_before[:, 0], 1)
    left = np.where(of_before[:, 0] > 0, of_before[:, 1:4] @ model.pair_discount[1:] / context, 1.0)
    return (count - model.pair_discount[np.minimum(count, 3)]) / context + left * single, of_now[:, 0]


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probabilities of whole texts: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Every text ends with one more token, the end mark, so an empty or null text has one.
    ``n_known`` counts tokens that the model has seen. ``base_score`` adds up smoothed
    frequencies of single tokens, for comparison. Perplexity is ``10 ** (-score / n_tokens)``.
    """
    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model.folder, model.sizes, model.pair_shards)
        for batch in batches:
            for row, hashes, first in tokens(batch["text"]):
                before, now, begin = with_edges(vocabulary.ids(hashes), first)
                likely, seen = token_probabilities(model, vocabulary, before, now)
                base = np.log10((seen + 0.1) / (model.tokens + 0.1 * (model.kinds + 1)))
                sums = [np.add.reduceat(x, begin) for x in ((seen > 0).astype(np.int64), base, np.log10(likely))]
                rows = len(begin)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, rows), pa.array(np.diff(first) + 1), pa.array(sums[0]),
                     pa.array(np.full(rows, model.tokens)), pa.array(sums[1]), pa.array(sums[2])], names)

    kinds = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, kinds)
