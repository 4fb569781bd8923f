"""Cut repeated stretches out of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shareledger.session import Scratch

#: a stretch of a document: byte offsets in its UTF-8 text, and how many units it covers
SPAN = "struct<start:int,end:int,units:int>"


def with_version(docs: DataFrame) -> DataFrame:
    """Add ``version``, a hash of the text, so that rows sharing a ``doc_id`` but not a text stay apart."""
    return docs.withColumn("version", F.xxhash64("text"))


def later_occurrences(found: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``found`` whose ``keys`` occur earlier, by ``doc_id`` (null first) and ``start``.

    The first occurrence is a minimum, combined before the shuffle, so a unit that a large
    part of all documents share is no hot group. Repeated rows of one document count once.
    """
    place = F.struct("doc_id", "version", "start")
    firsts = found.groupBy(*keys).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    firsts = Scratch(found.sparkSession, "first-occurrences").settle(firsts.drop("last"))
    return found.join(firsts, keys).where(~place.eqNullSafe(F.col("first")))


def cut(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the stretches in ``removed`` (``doc_id``, ``version``, ``start``, ``end``, ``units``).

    Adds ``removed``, the stretches with their offsets in the original text, in order; a
    column of that name is replaced. A null text stays null.
    """
    spans = removed.groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_set(F.struct("start", "end", "units"))).alias("removed")
    )
    docs = docs.drop("removed")
    same = docs["doc_id"].eqNullSafe(spans["doc_id"]) & (F.xxhash64(docs["text"]) == spans["version"])
    joined = docs.join(spans.hint("shuffle_hash"), same, "left").select(
        *[docs[c] for c in docs.columns], F.coalesce("removed", F.array().cast(f"array<{SPAN}>")).alias("removed")
    )
    at = joined.columns.index("text")

    def splice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for row, spans in enumerate(batch["removed"].to_pylist()):
                if spans:
                    data, kept, end = texts[row].encode("utf-8", "surrogatepass"), [], 0
                    for span in spans:
                        kept.append(data[end : span["start"]])
                        end = span["end"]
                    texts[row] = b"".join([*kept, data[end:]]).decode("utf-8", "replace")
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    return joined.mapInArrow(splice, joined.schema)


def with_length(docs: DataFrame) -> DataFrame:
    """The result of ``cut`` with ``n_chars`` in step with the shortened texts."""
    length = F.when(F.size("removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", length)
