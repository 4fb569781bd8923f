"""Language identification by compression.

Text compresses best against a dictionary of its own language. For every language a raw
dictionary is filled from a bounded sample of labelled documents; a text is compressed
piece by piece with each, and the smallest total names the language. A narrow margin
between the best two means that the text is in none of them, and it is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: documents sampled per language, and bytes that each adds to the dictionary at most
SAMPLE_DOCS, SAMPLE_BYTES = 100, 256
#: bytes compressed at once: short pieces keep leaning on the dictionary, not on the text before them
PIECE = 2048
#: from this level on, matches are searched thoroughly enough to tell close languages apart
LEVEL = 6
#: texts whose second-best language needs less than this share more bytes are rejected
LEAST_MARGIN = 0.01
#: shorter texts say too little for a narrow margin to mean anything, and are not rejected for it
LEAST_BYTES = 100
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")


def language_samples(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary per language from documents with ``text`` and ``lang``; null ``lang`` is left out.

    The sample is drawn by a hash of ``doc_id``: ``SAMPLE_DOCS`` documents per language,
    the same ones in every run.
    """
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.where("lang is not null and text is not null").select("doc_id", "lang")
        .withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= SAMPLE_DOCS)
    )
    # a middle part, past greetings and headings
    part = F.substring("text", F.greatest(F.lit(1), (F.length("text") / 2).cast("int") - SAMPLE_BYTES // 2), F.lit(SAMPLE_BYTES))
    rows = labelled.select("doc_id", "lang", part.alias("part")).join(F.broadcast(chosen), ["doc_id", "lang"])
    parts: dict[str, list[tuple[int, str]]] = {}
    for row in rows.select("lang", "place", "part").collect():  # bounded by SAMPLE_DOCS per language
        parts.setdefault(row.lang, []).append((row.place, row.part))
    return {lang: " ".join(p.lower() for _, p in sorted(found)).encode("utf-8", "replace") for lang, found in sorted(parts.items())}


def identify_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1), ``margin`` and ``rejected``.

    ``score`` is the best language's share when each language weighs a half per byte that it
    needs more. A text that is null or has no letter is ``und`` with score 0 and rejected;
    so is every text when there are no samples. Whole texts are read. Columns of these names
    are replaced.
    """
    docs = docs.drop("lang_pred", "score", "margin", "rejected")
    shared = docs.sparkSession.sparkContext.broadcast(samples)
    columns = docs.columns
    at = columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = list(shared.value)
        coders = []
        for sample in shared.value.values():
            known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(dict_data=known, level=LEVEL, write_content_size=False).compress)
        for batch in batches:
            rows = []
            for text in batch.column(at).to_pylist():
                if not names or not text or not _LETTER.search(text):
                    rows.append((UNKNOWN, 0.0, 0.0, True))
                    continue
                data = text.lower().encode("utf-8", "replace")
                pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
                sizes = np.array([sum(len(c(p)) for p in pieces) for c in coders], float)
                order = np.argsort(sizes, kind="stable")
                margin = float(sizes[order[1]] / sizes[order[0]] - 1) if len(order) > 1 else 1.0
                score = float(1 / np.exp2(np.maximum(sizes.min() - sizes, -1000)).sum())
                rows.append((names[order[0]], score, margin, margin < LEAST_MARGIN and len(data) >= LEAST_BYTES))
            found = list(zip(*rows)) if rows else [(), (), (), ()]
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            added = [pa.array(c, k) for c, k in zip(found, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*columns, "lang_pred", "score", "margin", "rejected"])

    ddl = "lang_pred string, score double, margin double, rejected boolean"
    schema = StructType(docs.schema.fields + StructType.fromDDL(ddl).fields)
    return docs.mapInArrow(scan, schema)
