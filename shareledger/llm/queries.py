"""Jobs over a folder of tables: each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shareledger.llm import (
    decontamination,
    fill_middle,
    language_id,
    language_model,
    line_dedup,
    mixing,
    neighbours,
    quality,
    simhash,
    spans,
    substring_dedup,
    suffix_dedup,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, by source weights."""
    mix = mixing.mix_documents(_table(spark, folder, "documents"), share=1.5, epochs=2.0)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of benchmark items, how many words, and of which items."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from three of four folds of the labels."""
    labels = _table(spark, folder, "labels").where(_fold(4) != 2)
    scores = quality.score_quality(_table(spark, folder, "documents"), labels)
    return scores.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of lines that an earlier document holds, and what was removed."""
    return spans.with_length(line_dedup.remove_repeated_lines(_table(spark, folder, "documents")))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two of three folds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    samples = language_id.language_samples(docs.where(_fold(3) != 1))
    found = language_id.identify_languages(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "margin", "rejected")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by fingerprints of four-word shingles."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, bits=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages that an earlier document holds, and the offsets of what was removed."""
    return spans.with_length(substring_dedup.remove_repeated_units(_table(spark, folder, "documents")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of nine of ten folds of the corpus."""
    docs = _table(spark, folder, "documents")
    scores = language_model.score_documents(docs, language_model.count_model(docs.where(_fold(10) != 0)))
    return scores.select(
        "doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats strings of 50 bytes from earlier documents."""
    found = suffix_dedup.remove_earlier_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Each document rearranged for fill-in-the-middle training, and the text restored from that."""
    cut = fill_middle.fill_in_middle(_table(spark, folder, "documents"), seed=1, changed=90, suffix_first=20)
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
