"""Mix sources to target weights.

Each source gets a target number of words in proportion to its weight, up to a number of
epochs over what it holds; what a full source cannot take is shared among the others.
Complete epochs take every document. The fraction that remains is a weighted sample
without replacement (Efraimidis and Spirakis): every document draws an exponential key
scaled by its quality, and documents enter in key order until the budget is met.

Key order within a source is found in two levels, so that a source with most of the
documents spreads over many tasks: documents fall into about sqrt(n) key ranges, the
totals of the ranges are summed in order, and only documents of one range are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shareledger.session import Scratch

#: words are runs of anything but ASCII white space
WORD = r"[^\x20\x09-\x0D]+"
#: the least quality, so that every document can be drawn
LEAST_QUALITY = 0.05


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Share of letters among the characters of a text, a cheap sign of prose; 0 for null or empty."""
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    return F.coalesce(F.try_divide(letters, F.length(text)), F.lit(0.0))


def measure(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each document's ``doc_id``, ``source``, ``size`` in words and sampling ``quality``, and the columns in ``keep``."""
    quality = F.greatest(letter_share(F.col("text")), F.lit(LEAST_QUALITY))
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), quality.alias("quality"), *keep)


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights dealt to the sources in code point order, null last, starting again at the end."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1)).alias("weight"))


def share_targets(sizes: DataFrame, weights: DataFrame, share: float, epochs: float) -> DataFrame:
    """Per source: ``source_size``, ``docs``, mean ``quality`` and ``target`` words.

    The targets add up to ``share`` times all words, or to ``epochs`` times all words if
    that is less. With the sources ordered by how soon they fill up, a source is full when
    its weight's part of what the earlier ones leave exceeds its limit. The windows see one
    row per source.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"), F.avg("quality").alias("mean_quality")
    )
    same = totals["source"].eqNullSafe(weights["source"])
    known = totals.join(weights, same, "left").select(totals["*"], F.coalesce("weight", F.lit(0.0)).alias("weight"))
    known = known.withColumn("most", F.col("source_size") * epochs)
    everyone = Window.partitionBy()
    sooner = Window.orderBy(F.try_divide("most", "weight").asc_nulls_last(), F.col("source").asc_nulls_last())
    earlier = sooner.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    rates = known.withColumn("rate", F.try_divide(left, weight_left))
    target = F.least("most", F.col("weight") * F.coalesce(F.max("rate").over(everyone), F.lit(0.0)))
    return rates.select("source", "source_size", "docs", "mean_quality", target.alias("target"))


def mix_sources(
    sizes: DataFrame, weights: DataFrame, share: float = 1.5, epochs: float = 2.0, seed: int = 17
) -> DataFrame:
    """How many ``copies`` of each document the mix takes.

    ``sizes`` has ``doc_id``, ``source``, ``size`` and ``quality`` (above 0), may have other
    columns that can be sorted, such as a key of its rows, and is read twice; ``weights`` has
    a ``weight`` per ``source``, where a missing source counts as 0. Returns the columns of
    ``sizes`` with the source's ``source_size`` and ``target``, ``copies`` and ``taken`` (size
    times copies). The last sampled document is taken whole if that brings its source nearer
    to the target. Null is a source like any other. Repeated rows are documents of their own.
    The same input gives the same mix.
    """
    targets = share_targets(sizes, weights, share, epochs)
    uniform = (F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    same = sizes["source"].eqNullSafe(targets["source"])
    # one row per source: the planner sends the targets to every task if they are small
    keyed = sizes.join(targets, same).select(sizes["*"], *[targets[c] for c in targets.columns if c != "source"])
    keyed = keyed.withColumn("key", -F.log(uniform) / F.col("quality"))
    spread = 1 - F.exp(-F.col("key") * F.col("mean_quality"))
    keyed = keyed.withColumn("range", F.floor(spread * F.ceil(F.sqrt("docs"))))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    lower = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        F.col("source").alias("_source"), F.col("range").alias("_range"),
        F.coalesce(F.sum("range_size").over(lower), F.lit(0)).alias("before"),
    )
    placed = keyed.join(ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
    order = ["key", "doc_id", *[c for c in sizes.columns if c not in ("doc_id", "source")]]
    within = Window.partitionBy("_source", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    whole = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    part = F.col("target") - whole * F.col("source_size")
    sampled = (before + F.col("size") / 2 < part).cast("long")
    return placed.withColumn("copies", whole + sampled).select(
        *sizes.columns, "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_documents(docs: DataFrame, share: float = 1.5, epochs: float = 2.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """``mix_sources`` over documents with ``doc_id``, ``source`` and ``text``, with repeating weights.

    Texts are measured once; the sizes are written to the shared folder, with the columns in ``keep``.
    """
    sizes = Scratch(docs.sparkSession, "mixing").settle(measure(docs, keep))
    return mix_sources(sizes, repeating_weights(sizes.select("source").distinct()), share, epochs)
