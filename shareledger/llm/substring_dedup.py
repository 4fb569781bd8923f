"""Remove lines, sentences or paragraphs that occur earlier in the corpus.

Every unit is normalised (case and white space) and hashed to 128 bits. The digests are
grouped over all documents; the earliest ranked occurrence stays and the others go, with
their offsets in the original text kept beside the result. Units are as small as sentences,
so that a passage is found inside a long line too. What goes is judged by the stretch: a
single short sentence recurs by chance and stays, many in a row are a copied passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shareledger.llm.spans import cut, later_occurrences, with_version
from shareledger.session import Scratch

#: what ends a unit
SENTENCE, LINE, PARAGRAPH = rb"\n|(?<=[.!?])[ \t]+", rb"\n", rb"\n[ \t\r]*\n\s*"
#: a shorter unit is joined to the next one
LEAST_WORDS = 5
#: shorter stretches of repeated units stay
LEAST_STRETCH = 20

_SCHEMA = pa.schema({"doc_id": pa.int64(), "version": pa.int64(), "start": pa.int32(), "end": pa.int32(),
                     "place": pa.int32(), "words": pa.int32(), "digest": pa.binary()})


def find_units(docs: DataFrame, ends: bytes = SENTENCE, least_words: int = LEAST_WORDS) -> DataFrame:
    """Offsets, ``place`` in the text, ``words`` and ``digest`` of each unit; a unit includes its end mark.

    Every unit but the last has ``least_words`` words or more. Units without words are left out.
    """
    pattern = re.compile(ends)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, version, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "version", "text"))):
                data, start, at, words, place = (text or "").encode("utf-8", "surrogatepass"), 0, 0, [], 0
                for end in [*(m.end() for m in pattern.finditer(data)), len(data)]:
                    words += data[at:end].decode("utf-8", "surrogatepass").lower().split()
                    at = end
                    if words and (len(words) >= least_words or end == len(data)):
                        digest = xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace"))
                        rows.append((doc, version, start, end, place, len(words), digest))
                        start, words, place = end, [], place + 1
            columns = zip(*rows) if rows else [()] * len(_SCHEMA)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)

    declared = "doc_id long, version long, start int, end int, place int, words int, digest binary"
    return with_version(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(scan, declared)


def stretches(units: DataFrame, least: int) -> DataFrame:
    """Runs of consecutive ``units`` of a document with ``least`` words or more together."""
    order = Window.partitionBy("doc_id", "version").orderBy("place")
    runs = units.withColumn("run", F.col("place") - F.row_number().over(order)).groupBy("doc_id", "version", "run")
    return runs.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).cast("int").alias("units"), F.sum("words").alias("words")
    ).where(F.col("words") >= least).drop("run")


def remove_repeated_units(
    docs: DataFrame, ends: bytes = SENTENCE, least_words: int = LEAST_WORDS, least_stretch: int = LEAST_STRETCH,
) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) without stretches of units that occur earlier.

    Adds ``removed``, the offsets of what was cut from the original text. Documents rank by
    ``doc_id`` (null first), units by offset. A stretch goes if it has ``least_stretch`` words
    or more. All rows stay, with an empty text if all of it was repeated. Repeated rows of one
    document are treated alike and do not count as repetitions of each other.
    """
    scratch = Scratch(docs.sparkSession, "substring-dedup")
    found = scratch.settle(find_units(docs, ends, least_words))
    # the same unit may repeat in one version of a document that occurs in several rows
    later = later_occurrences(found, ["digest"]).select("doc_id", "version", "start", "end", "place", "words").distinct()
    return cut(docs, scratch.settle(stretches(later, least_stretch)))
