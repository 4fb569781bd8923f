"""Quality scores for documents from boosted trees over text statistics.

Every text is reduced to a few statistics in one pass over the corpus. A bounded sample of
labelled documents trains histogram gradient-boosted trees on the driver. The trees are
complete and flattened into arrays, so a task scores a whole batch with one numpy step per
level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.llm.words import LOWER, NOT_SPACE, find_words, hash_ranges, mix, slices
from shareledger.session import Scratch

#: labelled documents that train the trees at most, drawn by a hash of ``doc_id``
TRAINING_ROWS = 50_000
TREES, DEPTH, BINS, RATE, LEAST_WEIGHT = 80, 4, 64, 0.15, 5.0

_CLASSES = ("upper", "lower", "digit", "space", "line_end", "sentence_mark", "symbol", "non_ascii")


def _byte_classes() -> np.ndarray:
    def kind(b: int) -> int:
        c = chr(b)
        if b >= 0x80:
            return 7
        if c.isalpha():
            return 0 if c.isupper() else 1
        return 2 if c.isdigit() else 4 if c == "\n" else 3 if c.isspace() else 5 if c in ".,;:'\"-()" else 6

    return np.array([kind(b) for b in range(256)], np.int64)


CLASS_OF_BYTE = _byte_classes()
STATISTICS = (
    "log_bytes", "log_words", "bytes_per_word", "words_per_line", *_CLASSES,
    "distinct_words", "commonest_word", "repeated_pairs", "distinct_lines", "words_ending_in_symbol",
)


def _distinct(of: np.ndarray, hashes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row: how many different hashes it has, and how often its commonest one occurs."""
    _, at, n = np.unique(hashes ^ mix(of.astype(np.uint64)), return_index=True, return_counts=True)
    most = np.zeros(rows)
    np.maximum.at(most, of[at], n)
    return np.bincount(of[at], minlength=rows), most


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ``STATISTICS`` of each text, one row per text; all 0 for an empty one."""
    rows, size = len(offsets) - 1, np.diff(offsets)
    of_byte = np.repeat(np.arange(rows), size)
    classes = np.bincount(of_byte * 8 + CLASS_OF_BYTE[data], minlength=rows * 8).reshape(rows, 8)
    low = LOWER[data]
    start, end, first = find_words(low, offsets, NOT_SPACE)
    words, of = np.diff(first), np.repeat(np.arange(rows), np.diff(first))
    hashes = hash_ranges(low, start, end)
    distinct, most = _distinct(of, hashes, rows)
    same = of[1:] == of[:-1]
    pairs = hashes[:-1][same] * np.uint64(3) + hashes[1:][same]
    distinct_pairs, _ = _distinct(of[1:][same], pairs, rows)
    line_start, line_end, line_first = find_words(low, offsets, np.arange(256) != 10)
    of_line = np.repeat(np.arange(rows), np.diff(line_first))
    distinct_lines, _ = _distinct(of_line, hash_ranges(low, line_start, line_end), rows)
    lines, symbols = np.diff(line_first), np.bincount(of[CLASS_OF_BYTE[low[end - 1]] == 6], minlength=rows)
    some, some_words, some_lines = np.maximum(size, 1), np.maximum(words, 1), np.maximum(lines, 1)
    return np.column_stack([
        np.log1p(size), np.log1p(words), size / some_words, words / some_lines, classes / some[:, None],
        distinct / some_words, most / some_words, 1 - (distinct_pairs + (words > 0)) / some_words * (words > 0) - (words == 0),
        distinct_lines / some_lines, symbols / some_words,
    ]).astype(np.float32)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every whole text; a null text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [statistics(data, offsets) for _, _, data, offsets in slices(batch["text"])]
            values = np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)), np.float32)
            at = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(at, pa.array(values.ravel()))], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, statistics array<float>")


class Trees(NamedTuple):
    """Complete trees of one depth: ``feature`` and ``threshold`` by tree and inner node, ``value`` by leaf."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost ``TREES`` trees on log loss. Without rows, or with one label only, the smoothed share is the score."""
    share = (y.sum() + 1) / (len(y) + 2)
    base, inner = float(np.log(share / (1 - share))), 2**DEPTH - 1
    feature = np.zeros((TREES, inner), np.int64)
    threshold = np.full((TREES, inner), np.inf, np.float32)
    value = np.zeros((TREES, inner + 1))
    if len(np.unique(y)) < 2:
        return Trees(base, feature[:0], threshold[:0], value[:0])
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1]).astype(np.float32)) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)])
    total = np.full(len(y), base)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, weight, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            nodes, begin = 2**level, 2**level - 1
            best = np.zeros(nodes)
            for f, cuts in enumerate(edges):
                at = (node - begin) * BINS + binned[:, f]
                g = np.bincount(at, slope, nodes * BINS).reshape(nodes, BINS).cumsum(1)
                h = np.bincount(at, weight, nodes * BINS).reshape(nodes, BINS).cumsum(1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = np.where((h >= LEAST_WEIGHT) & (rest_h >= LEAST_WEIGHT), gain, 0)[:, : len(cuts)]
                if gain.shape[1]:
                    k = gain.argmax(1)
                    better = np.flatnonzero(gain[np.arange(nodes), k] > best)
                    best[better] = gain[better, k[better]]
                    feature[tree, begin + better], threshold[tree, begin + better] = f, cuts[k[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[tree, node]] > threshold[tree, node])
        leaf = node - inner
        value[tree] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        total += value[tree][leaf]
    return Trees(base, feature, threshold, value)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is of good quality, for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is left out) and may cover
    few of the documents. Scores depend on the text alone. Repeated rows get equal scores.
    """
    known = Scratch(docs.sparkSession, "quality").settle(text_statistics(docs))
    labelled = known.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_ROWS).toPandas()
    x = np.array(sample["statistics"].tolist(), np.float32).reshape(-1, len(STATISTICS))
    trees = fit_trees(x, sample["quality"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(trees.predict(values))], ["doc_id", "score"])

    return known.mapInArrow(score, "doc_id long, score double")
