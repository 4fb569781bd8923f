"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two random places between its units, and the parts are put in another
order behind marks: prefix, suffix, middle (``psm``), or suffix first (``spm``). A counted
pattern does the cut. The number of units is known, so each row gets a pattern of its own
that takes ``a`` units, then ``b - a`` units, then the rest, in one match. The groups are
possessive: they never go back, so a text of any length is read once, without recursion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: a run of ASCII letters, or any other character
UNIT = "[A-Za-z]++|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _draws(seed: int, doc_id: Column) -> list[Column]:
    """Four random numbers below 2^32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, changed: int = 90, suffix_first: int = 20) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of each row of ``docs``.

    ``changed`` percent of the texts are rearranged, ``suffix_first`` percent of them as
    ``spm``. The others are ``plain``: their output is the text and their lengths are null.
    Plain too are texts that hold one of the marks, as they could not be restored, and empty
    ones. A null text counts as empty. Rows with the same id are cut by the same numbers; a
    null id has numbers of its own. Only ``doc_id`` and ``text`` are read.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    first, second, third, fourth = _draws(seed, F.col("doc_id"))
    one, other = first % (F.col("n") + 1), second % (F.col("n") + 1)
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    form = (
        F.when((F.col("text") == "") | marked | (third % 100 >= changed), "plain")
        .when(fourth % 100 < suffix_first, "spm").otherwise("psm")
    )
    rows = rows.select("doc_id", "text", "n", form.alias("form"), F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
    units = lambda count: F.concat(F.lit(f"((?:{UNIT}){{"), count.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"(?s)\A"), units(F.col("a")), units(F.col("b") - F.col("a")), F.lit(r"(.*+)\z"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    plain = F.col("form") == "plain"
    rows = rows.withColumn("output", F.when(plain, F.col("text")).otherwise(F.regexp_replace("text", pattern, order)))
    # the text holds no mark, so each mark in the output is the one that was set
    at = {mark: F.instr("output", mark).cast("long") for mark in (PREFIX, SUFFIX, MIDDLE)}
    after = F.when(F.col("form") == "psm", at[SUFFIX]).otherwise(at[MIDDLE])
    return rows.select(
        "doc_id", "n", "form",
        F.when(~plain, after - at[PREFIX] - len(PREFIX)).alias("prefix_chars"),
        F.when(~plain, F.length("output") + 1 - at[MIDDLE] - len(MIDDLE)).alias("middle_chars"),
        "output",
    )


def restored(output: Column, form: Column) -> Column:
    """The original text, from an output and its form alone."""
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)\z", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
