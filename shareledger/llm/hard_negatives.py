"""Hard negatives: rows of another label that score nearly as high as a row of the same one.

Rows lie in R-trees whose boxes are packed by sort-tile-recursive slicing: by label first,
then by one component after the other. From a box's lowest and highest components follow the
lowest and highest inner product that a row in it can have with an anchor. The search opens
the box with the best outlook first and skips boxes that lie outside the wanted scores, that
hold only unwanted labels, or whose best row would come after those already found.

The table is cut into segments by a hash, each with a tree of its own, and anchors go to
every segment in blocks, so a task holds one segment and one block whatever the labels are.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shareledger.session import Scratch

#: rows per leaf, boxes per box
LEAF, FANOUT = 256, 16
#: segments at least, rows per segment at most (about), anchors per block
SEGMENTS, SEGMENT_ROWS, BLOCK_ROWS = 16, 1 << 16, 1 << 12
#: a component becomes this many times its value, rounded down, so that scores are exact
SCALE = 256


class Tree(NamedTuple):
    """Rows in the order of the leaves, and the boxes of each level, leaves first."""

    order: np.ndarray
    #: per level: lowest and highest values of each box, with the label as the first column
    boxes: list[tuple[np.ndarray, np.ndarray]]


def pack(x: np.ndarray) -> Tree:
    """Sort-tile-recursive packing of the rows of ``x`` by its columns in order."""
    order = np.arange(len(x))
    parts, column = [(0, len(x))], 0
    while column < x.shape[1] and max(b - a for a, b in parts) > LEAF:
        cuts = []
        for a, b in parts:
            leaves = -(-(b - a) // LEAF)
            if leaves > 1:
                order[a:b] = order[a:b][np.argsort(x[order[a:b], column], kind="stable")]
                # fine slices by label; then as many as keep the boxes about cubic in the columns left
                slices = FANOUT if column == 0 else int(np.ceil(leaves ** (1 / (x.shape[1] - column))))
                size = -(-leaves // slices) * LEAF
                cuts += [(i, min(i + size, b)) for i in range(a, b, size)]
            else:
                cuts.append((a, b))
        parts, column = cuts, column + 1
    sorted_rows = x[order]
    starts = np.arange(0, len(x), LEAF)
    boxes = [(np.minimum.reduceat(sorted_rows, starts), np.maximum.reduceat(sorted_rows, starts))]
    while len(boxes[-1][0]) > FANOUT:
        low, high = boxes[-1]
        starts = np.arange(0, len(low), FANOUT)
        boxes.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))
    return Tree(order, boxes)


def best_rows(
    tree: Tree, rows: np.ndarray, ids: np.ndarray, anchor: np.ndarray, own_id: int,
    lows: np.ndarray, highs: np.ndarray, k: int, same_label: bool,
) -> list[list[tuple[int, int]]]:
    """Per window of scores ``lows`` to ``highs``: (score, id) of the first ``k`` rows in it.

    ``rows`` (label, then components) and ``ids`` are in the order of the leaves. Higher
    scores come first, then smaller ids. Rows are of the anchor's label or of any other.
    """
    label, q = anchor[0], anchor[1:]
    up, down = np.maximum(q, 0), np.minimum(q, 0)
    found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in lows]
    kth = np.full(len(lows), -np.inf)

    def outlook(level: int, a: int, b: int) -> np.ndarray:
        """The best score that each box can add to a window; -inf if none."""
        low, high = (side[a:b] for side in tree.boxes[level])
        most = high[:, 1:] @ up + low[:, 1:] @ down
        least = low[:, 1:] @ up + high[:, 1:] @ down
        if same_label:
            wanted = (low[:, 0] <= label) & (label <= high[:, 0])
        else:
            wanted = (low[:, 0] != label) | (high[:, 0] != label)
        reach = np.minimum(most[:, None], highs)
        fits = wanted[:, None] & (least[:, None] <= highs) & (reach >= lows) & (reach >= kth)
        return np.where(fits, reach, -np.inf)

    def push(level: int, a: int, b: int) -> None:
        reach = outlook(level, a, b)
        for i in np.flatnonzero(reach.max(1) > -np.inf).tolist():
            heapq.heappush(queue, (-reach[i].max(), level, a + i, reach[i]))

    queue: list[tuple[float, int, int, np.ndarray]] = []
    top = len(tree.boxes) - 1
    push(top, 0, len(tree.boxes[top][0]))
    while queue:
        best, level, box, reach = heapq.heappop(queue)
        if -best < kth.min():
            break
        if not ((reach >= kth) & (reach > -np.inf)).any():
            continue
        if level:
            push(level - 1, box * FANOUT, min((box + 1) * FANOUT, len(tree.boxes[level - 1][0])))
            continue
        a, b = box * LEAF, min((box + 1) * LEAF, len(rows))
        scores = rows[a:b, 1:] @ q
        fits = ((rows[a:b, 0] == label) == same_label) & (ids[a:b] != own_id)
        inside = fits & (scores >= np.maximum(lows, kth)[:, None]) & (scores <= highs[:, None])
        for w in np.flatnonzero(inside.any(1)).tolist():
            score = np.r_[found[w][0], scores[inside[w]]]
            id_ = np.r_[found[w][1], ids[a:b][inside[w]]]
            first = np.lexsort((id_, -score))[:k]
            found[w] = score[first], id_[first]
            if len(first) == k:
                kth[w] = found[w][0][-1]
    return [list(zip(score.astype(np.int64).tolist(), id_.tolist())) for score, id_ in found]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the scaled ``embedding`` of rows without a null or non-finite value.

    Of several rows with one id only the first by label and vector takes part.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    scaled = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE).cast("double")).alias("embedding")
    rows = vectors.where("vec_id is not null and label is not null").where(finite & (F.size("embedding") > 0))
    first = F.min(F.struct(F.col("label").cast("long").alias("label"), scaled)).alias("row")
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(first).select("vec_id", "row.*")


def _matrix(rows: pa.Table) -> np.ndarray:
    """Labels and components side by side."""
    flat = pa.concat_arrays([c.flatten() for c in rows["embedding"].chunks]).to_numpy(zero_copy_only=False)
    x = np.column_stack([rows["label"].to_numpy().astype(np.float64), flat.reshape(rows.num_rows, -1)])
    if x.size and x.shape[1] * np.abs(x[:, 1:]).max() ** 2 >= 2**53:
        raise ValueError("components are too large for exact scores")
    return x


def search(index: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows of ``index`` in each window of each anchor.

    ``index`` is ``usable``; ``anchors`` have its columns and ``windows``, an array of
    (``key``, ``low``, ``high``). Returns ``anchor_id``, ``key``, ``vec_id``, ``score``, ``rank``.
    Only vectors of one length have a score.
    """
    segments, blocks = max(SEGMENTS, index.count() // SEGMENT_ROWS), 1 + anchors.count() // BLOCK_ROWS
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    sent = anchors.withColumns({"size": F.size("embedding"), "block": of(blocks)}).withColumn("segment", everywhere(segments))
    held = index.withColumns({"size": F.size("embedding"), "segment": of(segments)}).withColumn("block", everywhere(blocks))
    kinds = pa.schema({"anchor_id": pa.int64(), "key": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()})

    def scan(held: pa.Table, sent: pa.Table) -> pa.Table:
        if not held.num_rows or not sent.num_rows:
            return kinds.empty_table()
        x, out = _matrix(held), []
        tree = pack(x)
        x, ids = x[tree.order], held["vec_id"].to_numpy()[tree.order]
        for anchor, own_id, windows in zip(_matrix(sent), sent["vec_id"].to_pylist(), sent["windows"].to_pylist()):
            lows, highs = (np.array([w[side] for w in windows]) for side in ("low", "high"))
            for w, found in zip(windows, best_rows(tree, x, ids, anchor, own_id, lows, highs, k, same_label)):
                out += [(own_id, w["key"], id_, score) for score, id_ in found]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * 4)], schema=kinds)

    keys = ["segment", "block", "size"]
    held = held.toDF(*held.columns)  # columns of its own: anchors come from the index too
    near = held.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(scan, "anchor_id long, key long, vec_id long, score long")
    first = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels.

    ``vectors`` have ``vec_id``, ``embedding`` and ``label``; ``anchors`` are the ``vec_id`` of
    some of them. A score is the inner product with the anchor after scaling. Positives are
    the first other rows of the anchor's label; negatives score between ``least`` and ``most``
    percent of the positive. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``. Rows that are not ``usable``
    take no part. An anchor without positives, or a positive without such rows, has no result.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    index = scratch.settle(usable(vectors))
    asked = index.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    limit = F.lit(float("inf"))
    window = lambda key, low, high: F.struct(F.lit(key).alias("key"), low.alias("low"), high.alias("high"))
    near = scratch.settle(search(index, asked.withColumn("windows", F.array(window(0, -limit, limit))), positives, True))
    # whole scores between the two shares, so that no rounding decides
    low, high = F.ceil(F.col("score") * least / F.lit(100)), F.floor(F.col("score") * most / F.lit(100))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(window(F.col("vec_id"), low.cast("double"), high.cast("double"))).alias("windows")
    )
    hard = search(index, asked.join(windows, "vec_id"), negatives, False)
    scores = near.select("anchor_id", F.col("vec_id").alias("key"), F.col("score").alias("positive_score"))
    return hard.join(scores, ["anchor_id", "key"]).select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
