"""Find passages of benchmark items in training documents.

Every run of ``WINDOW`` words of an item is a window, and a document is contaminated where
it contains one exactly. This is a set containment join with prefix filtering: a document
that contains a window contains all its shingles, so it is enough to look for one of them,
the rarest in the corpus. Where a document has that shingle, the position of the shingle
in the window and the lengths of both say where the window would have to lie, and the
words there are compared.

Documents are scanned twice: to count the shingles that any item has, and to find the rare
ones. What the tasks need for it is a bit table of fixed size; it lets a few wrong shingles
through, which the join drops. Texts are never shuffled, only the words around hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.llm.words import ALPHANUMERIC, LOWER, find_words, hash_ranges, hash_runs, slices
from shareledger.session import Scratch

WINDOW = 10
SHINGLE = 4
#: size of the bit table as a power of two: 16 MB, whatever the size of the benchmark
TABLE_BITS = 27


def _scan(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of a column: first row, bytes, start and end of words, their hashes, words by row."""
    for row, _, data, offsets in slices(column):
        data = LOWER[data]
        start, end, first = find_words(data, offsets, ALPHANUMERIC)
        yield row, data, start, end, hash_ranges(data, start, end), first


def _texts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[str]:
    whole = data.tobytes()
    return [whole[s:e].decode("utf-8", "replace") for s, e in zip(start.tolist(), end.tolist())]


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows: ``window`` (words), ``shingles`` (hashes by position) and ``items`` having it.

    An item with fewer words than a window, but not none, is one window. Items without an
    id, and repeated ones, add nothing.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, items, windows, shingles = batch["item_id"].to_pylist(), [], [], []
            for row, data, start, end, hashes, first in _scan(batch["text"]):
                words = _texts(data, start, end)
                for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    size = min(WINDOW, b - a)
                    runs = hash_runs(hashes[a:b], min(SHINGLE, size)).view(np.int64).tolist() if size else []
                    for at in range(b - a - size + 1 if size else 0):
                        items.append(ids[row + k])
                        windows.append(words[a + at : a + at + size])
                        shingles.append(runs[at : at + size - min(SHINGLE, size) + 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(windows, pa.list_(pa.string())), pa.array(shingles, pa.list_(pa.int64()))],
                ["item", "window", "shingles"],
            )

    known = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    found = known.mapInArrow(cut, "item string, window array<string>, shingles array<bigint>")
    return found.groupBy("window").agg(F.first("shingles").alias("shingles"), F.collect_set("item").alias("items"))


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A table of ``2 ** TABLE_BITS`` bits with the bits of all ``shingle`` values set."""
    place = F.shiftrightunsigned("shingle", 64 - TABLE_BITS)
    words = hashes.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(shingle, {64 - TABLE_BITS}) & 63 as int))")).alias("bits")
    )
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for row in words.toLocalIterator():  # at most one row per word of the table
        table[row.word] = row.bits
    return table


def _hits(table: np.ndarray, hashes: np.ndarray, first: np.ndarray, sizes: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and hashes of shingles that the table may have, for each shingle length."""
    last = np.repeat(first[1:], np.diff(first))
    for size in sizes:
        runs = hash_runs(hashes, size)
        place = runs >> np.uint64(64 - TABLE_BITS)
        bit = (table[(place >> np.uint64(6)).view(np.int64)] >> (place & np.uint64(63)).view(np.int64)) & 1
        at = np.flatnonzero(bit)
        at = at[at + size <= last[at]]
        yield at, runs[at]


def count_shingles(docs: DataFrame, table: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often each ``shingle`` that the table has occurs in all documents: ``shingle``, ``n``."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [h for _, _, _, _, hashes, first in _scan(batch["text"]) for _, h in _hits(shared.value, hashes, first, sizes)]
            values, n = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n.astype(np.int64))], ["shingle", "n"])

    return docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def find_hits(docs: DataFrame, table: np.ndarray, sizes: list[int]) -> DataFrame:
    """Per document ``n_words`` and ``hits``: shingles of the table with the words around them."""
    shared = docs.sparkSession.sparkContext.broadcast(table)
    hit = pa.struct({"shingle": pa.int64(), "at": pa.int64(), "from": pa.int64(), "around": pa.list_(pa.string())})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits = np.zeros(batch.num_rows, np.int64), [[] for _ in range(batch.num_rows)]
            for row, data, start, end, hashes, first in _scan(batch["text"]):
                counts[row : row + len(first) - 1] = np.diff(first)
                for at, values in _hits(shared.value, hashes, first, sizes):
                    of = np.searchsorted(first, at, "right") - 1
                    low, high = np.maximum(first[of], at - WINDOW + 1), np.minimum(first[of + 1], at + WINDOW)
                    for k, a, h, l, r in zip(of.tolist(), at.tolist(), values.view(np.int64).tolist(), low.tolist(), high.tolist()):
                        begin = int(first[k])
                        hits[row + k].append((h, a - begin, l - begin, _texts(data, start[l:r], end[l:r])))
            rows = [[dict(zip(("shingle", "at", "from", "around"), h)) for h in found] for found in hits]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts), pa.array(rows, pa.list_(hit))], ["doc_id", "n_words", "hits"])

    kind = "array<struct<shingle:bigint,at:bigint,from:bigint,around:array<string>>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, n_words long, hits {kind}")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a window) and ``items``.

    Words are runs of ASCII letters and digits and all non-ASCII characters, compared
    without regard to the case of A-Z. ``items`` are the ids, as sorted strings, of the items
    with an occurring window. A null text has no words; an empty benchmark hits nothing.
    Each row is judged by itself, also when rows repeat.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    windows = scratch.settle(benchmark_windows(benchmark))
    posted = windows.select("window", "items", F.posexplode("shingles").alias("offset", "shingle"))
    sizes = [s for (s,) in windows.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect()]
    counts = scratch.settle(count_shingles(docs, bit_table(posted), sizes))
    # a shingle that no document has rules its window out; of the others the rarest is looked for
    rarest = posted.join(counts, "shingle", "left").groupBy("window", "items").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest")
    ).where("rarest.n > 0")
    prefix = scratch.settle(rarest.select("window", "items", "rarest.shingle", "rarest.offset"))
    scanned = scratch.settle(find_hits(docs, bit_table(prefix), sizes).withColumn("row", F.monotonically_increasing_id()))
    hits = scanned.select("row", "n_words", F.explode("hits").alias("hit")).select("row", "n_words", "hit.*")
    start, length = F.col("at") - F.col("offset"), F.size("window")
    inside = (start >= 0) & (start + length <= F.col("n_words"))  # where the window would lie
    there = F.slice("around", (start - F.col("from") + 1).cast("int"), length)
    found = (
        hits.join(prefix, "shingle").where(inside).where(there == F.col("window"))
        .select("row", "items", F.sequence(start, start + length - 1).alias("words")).groupBy("row")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("words")))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    return scanned.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
