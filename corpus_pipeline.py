"""From raw documents to a training mix.

``STAGES`` lists the stages in order. A stage takes the session, the documents that the
stage before kept and the folder of input tables; all but the last return documents with
the columns they came with. ``run`` writes every stage to the shared folder as Parquet and
reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shareledger.llm import decontamination, language_id, line_dedup, mixing, simhash
from shareledger.session import Scratch


#: number of a row: ids may be null or repeated
ROW = "_row"
#: columns that the operators read
READ = ("doc_id", "text", "source")


def set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with columns named so that none clashes with an operator's, and how to name them back."""
    names = {c: c if c in READ else f"_own{i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(new).alias(c) for c, new in names.items()]


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``ROW``, written so that every later reading has the same numbers."""
    return Scratch(docs.sparkSession, "corpus-rows").settle(docs.withColumn(ROW, F.monotonically_increasing_id()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages, or hold no letter."""
    samples = language_id.language_samples(docs)
    rows, back = set_aside(docs)
    return language_id.identify_languages(rows, samples).where("not rejected").select(*back)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that an earlier document holds; ``n_chars``, if there, follows the text."""
    rows, back = set_aside(docs)
    cut = line_dedup.remove_repeated_lines(rows)
    shortened = F.size("removed") > 0
    return cut.select(*[
        F.when(shortened, F.length("text").cast("long")).otherwise(own).alias(name) if name == "n_chars" else own
        for name, own in zip(docs.columns, back)
    ])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the smallest id, null last."""
    rows, back = set_aside(docs)
    rows = number_rows(rows)
    groups = simhash.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), shingle=4, bits=4)
    place = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), ROW).alias("place")
    placed = rows.select(ROW, place).join(groups.select(F.col("doc_id").alias(ROW), "component_id"), ROW)
    first = placed.groupBy("component_id").agg(F.min("place").alias("place")).select(f"place.{ROW}")
    return rows.join(first, ROW, "left_semi").select(*back)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    benchmark = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    rows, back = set_aside(docs)
    rows = number_rows(rows)
    found = decontamination.find_contamination(rows.select(F.col(ROW).alias("doc_id"), "text"), benchmark)
    return rows.join(found.where("n_hit > 0").select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(*back)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with the number of ``copies`` of each; a column of that name is replaced."""
    rows, back = set_aside(docs.drop("copies"))
    rows = number_rows(rows)
    taken = mixing.mix_documents(rows.select(ROW, *READ), keep=(ROW,)).where("copies > 0").select(ROW, "copies")
    return rows.join(taken, ROW).select(*back, "copies")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in STAGES:
        docs = scratch.settle(stage(spark, docs, folder))
    return docs
