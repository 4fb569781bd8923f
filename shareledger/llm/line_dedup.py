"""Remove runs of lines that are repeated across the corpus.

A line is removed if it lies in a run of several lines that an earlier document, or an
earlier place in the same one, holds byte for byte. It is enough to look for the shortest
runs that count: every longer one is covered by the shortest runs that start or end at its
lines. So each repeat goes in its full length, wherever it begins and whatever is around it.

A first pass shuffles only short hashes of runs and finds those seen twice. A second pass
tells just these apart by the SHA-256 of their bytes: runs overlap, so the bytes themselves
would be several times the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shareledger.llm.spans import cut, later_occurrences, with_version
from shareledger.session import Scratch

#: shorter runs are left alone: a few very short lines recur by chance
LEAST_BYTES = 80


def shortest_runs(sizes: list[int], least: int = LEAST_BYTES) -> list[tuple[int, int]]:
    """First and last line of the shortest runs of two lines or more with ``least`` bytes.

    ``sizes`` are the bytes of each line with its line feed. For each line there is the run
    that starts with it and the one that ends with it, as far as the text goes.
    """
    runs, count = set(), len(sizes)
    last, held = -1, 0  # bytes from the first line to the last
    for first in range(count):
        while last < count and (last <= first or held < least):
            last += 1
            held += sizes[last] if last < count else 0
        if last == count:
            break
        runs.add((first, last))
        held -= sizes[first]
    first, held = 0, sizes[0]
    for last in range(1, count):
        held += sizes[last]
        while first + 1 < last and held - sizes[first] >= least:
            held -= sizes[first]
            first += 1
        if held >= least:
            runs.add((first, last))
    return sorted(runs)


def find_runs(docs: DataFrame, exact: bool) -> DataFrame:
    """The shortest runs of all documents with a short ``digest`` and, if ``exact``, the ``sha256`` of their bytes.

    ``line`` is the place of the first line. The offsets take in the last line feed, the digests do not.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, version, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "version", "text"))):
                data = (text or "").encode("utf-8", "surrogatepass")
                sizes = [len(line) + 1 for line in data.split(b"\n")]
                starts = [0]
                for size in sizes:
                    starts.append(starts[-1] + size)
                for first, last in shortest_runs(sizes):
                    start, end = starts[first], starts[last + 1]
                    part = data[start : end - 1]
                    digest = xxhash.xxh64_intdigest(part) - (1 << 63)
                    full = [hashlib.sha256(part).digest()] if exact else []
                    rows.append((doc, version, start, min(end, len(data)), first, last - first + 1, digest, *full))
            columns = list(zip(*rows)) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    kinds = {"doc_id": pa.int64(), "version": pa.int64(), "start": pa.int32(), "end": pa.int32(), "line": pa.int32(),
             "units": pa.int32(), "digest": pa.int64()} | ({"sha256": pa.binary()} if exact else {})
    schema = pa.schema(kinds)
    declared = "doc_id long, version long, start int, end int, line int, units int, digest long" + ", sha256 binary" * exact
    return with_version(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(scan, declared)


def join_runs(runs: DataFrame) -> DataFrame:
    """One stretch for all runs of a document that overlap or touch."""
    before = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = runs.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    stretches = opens.withColumn("stretch", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return stretches.groupBy("doc_id", "version", "stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max(F.col("line") + F.col("units")) - F.min("line")).alias("units"),
    ).drop("stretch")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) without repeated runs of lines.

    Adds ``removed``: offsets in the original text and number of lines of each removed
    stretch. The first occurrence stays, by ``doc_id`` (null first) and offset; within a
    document, only what follows the end of the first occurrence repeats it. All rows stay,
    with an empty text if everything was repeated. Repeated rows of one document are treated
    alike and do not count as repetitions of each other.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    seen = find_runs(docs, exact=False).groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    twice = scratch.settle(seen.select("digest"))
    found = scratch.settle(find_runs(docs, exact=True).join(twice, "digest", "left_semi"))
    inside = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    overlaps = inside & (F.col("start") - F.col("first.start") < F.col("end") - F.col("start"))
    later = later_occurrences(found, ["digest", "sha256"]).where(~F.coalesce(overlaps, F.lit(False)))
    removed = scratch.settle(join_runs(later.select("doc_id", "version", "start", "end", "line", "units")))
    return cut(docs, removed)
