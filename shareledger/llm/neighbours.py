"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order. Vectors are posted under these
pivots in inverted files; two vectors are likely near if their orders are, which the
footrule distance measures. The best by footrule are reranked by true distance.

The index is cut into segments by a hash, each with inverted files of its own, and queries
go to every segment in blocks, so work spreads evenly and a task holds one segment and one
block. Equal vectors are indexed once with the smallest of their ids: no answer can have
more of them than it has places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shareledger.session import Scratch

#: pivots, drawn from the vectors by a hash of the id, and how many of them order a vector
PIVOTS, ORDER = 256, 128
#: share of a segment that is reranked for each query, and how many vectors at least
RERANKED, LEAST_RERANKED = 0.12, 64
#: segments at least, vectors per segment at most (about), queries per block
SEGMENTS, SEGMENT_ROWS, BLOCK_ROWS = 64, 1 << 16, 1 << 12


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is not zero, empty or partly null or non-finite.

    If lengths differ, only the vectors of the commonest length (the shortest of these) take part.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null").where(
        finite & F.exists("embedding", lambda v: v != 0)
    )
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (common.n if common else 0))


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def pivot_order(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each row of ``x``, nearest first."""
    return np.argsort((pivots**2).sum(1) - 2 * x @ pivots.T, axis=1, kind="stable")[:, :ORDER]


def search_segment(x: np.ndarray, ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query: positions of the ``k`` nearest of the reranked rows of ``x``, and their distances."""
    order = pivot_order(x, pivots)
    length = order.shape[1]
    # the inverted files side by side: for each pivot, how many places before the end each row has it
    posted = np.zeros((len(pivots), len(x)), np.int16)
    posted[order, np.arange(len(x))[:, None]] = length - np.arange(length)
    most = min(len(x), max(LEAST_RERANKED, int(RERANKED * len(x))))
    out = []
    for query, near in zip(queries, pivot_order(queries, pivots)):
        # footrule = length * (length + 1) - 2 * shared, where absent pivots count as last
        shared = np.minimum(posted[near], (length - np.arange(length, dtype=np.int16))[:, None]).sum(0, dtype=np.int32)
        some = np.argpartition(-shared, most - 1)[:most]
        distance = np.sqrt(((x[some] - query) ** 2).sum(1))
        best = np.lexsort((ids[some], distance))[:k]
        out.append((some[best], distance[best]))
    return out


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each of the ``queries`` by Euclidean distance.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the distance; equal distances rank by ``vec_id``. A query is never its own
    neighbour. Rows that are not ``usable`` take no part. Repeated rows count once.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    first_ids = Window.partitionBy("embedding").orderBy("vec_id")
    kept = usable(vectors).withColumn("place", F.dense_rank().over(first_ids)).where(F.col("place") <= k + 1)
    points = scratch.settle(kept.groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")))
    asked = usable(queries).select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    asked_points = scratch.settle(asked.groupBy("embedding").agg(F.min("query_id").alias("point")))
    key = F.xxhash64(F.col("ids")[0])
    pivots = np.array([r.embedding for r in points.orderBy(key, F.col("ids")[0]).limit(PIVOTS).collect()], np.float64)
    segments, blocks = max(SEGMENTS, points.count() // SEGMENT_ROWS), 1 + asked_points.count() // BLOCK_ROWS
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = points.withColumn("segment", F.pmod(key, F.lit(segments)).cast("int")).withColumn("block", everywhere(blocks))
    sent = asked_points.withColumn("block", F.pmod(F.xxhash64("point"), F.lit(blocks)).cast("int")).withColumn("segment", everywhere(segments))
    kinds = pa.schema({"point": pa.int64(), "ids": pa.list_(pa.int64()), "score": pa.float64()})

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        if not rows.num_rows or not wanted.num_rows:
            return kinds.empty_table()
        ids, x = rows["ids"].to_pylist(), _matrix(rows["embedding"], rows.num_rows)
        found = search_segment(x, np.array([i[0] for i in ids]), _matrix(wanted["embedding"], wanted.num_rows), pivots, k + 1)
        points = np.repeat(wanted["point"].to_numpy(), [len(at) for at, _ in found])
        at, score = (np.concatenate(part) for part in zip(*found))
        return pa.Table.from_arrays([pa.array(points), pa.array([ids[i] for i in at.tolist()], kinds.field(1).type), pa.array(score)], schema=kinds)

    grouped = index.groupBy("segment", "block").cogroup(sent.groupBy("segment", "block"))
    near = grouped.applyInArrow(search, "point long, ids array<bigint>, score double")
    nearest = Window.partitionBy("point").orderBy("score", F.col("ids")[0])
    near = near.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    answers = asked.join(asked_points, "embedding").select("query_id", "point").join(near, "point").select(
        "query_id", F.explode("ids").alias("vec_id"), "score"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return answers.where("vec_id <> query_id").withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
