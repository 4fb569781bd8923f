"""Text keys and time formatting.

Name matching for duplicate detection needs Unicode NFKC normalization and full
case folding, which Spark SQL has no built-in for; ``name_key`` is an Arrow-batched
pandas UDF over one string column, so only that column crosses to Python.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _name_key_udf():
    # defined in a closure so the function travels to Python workers by value,
    # with no need for this package to be installed on the executors
    def keys(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(v):
            return " ".join(ud.normalize("NFKC", v).casefold().split()) if isinstance(v, str) else ""

        return names.map(one)

    return F.pandas_udf(keys, T.StringType())


def name_key(c: Column) -> Column:
    """Names in NFKC form, case-folded, with single blanks and none around; NULL becomes ''."""
    return _name_key_udf()(c)


def timestamp_text(t: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` on a 24-hour clock, fractions of a second dropped."""
    return F.date_format(t, "yyyy-MM-dd HH:mm:ss")


def month_minutes_text(t: Column) -> Column:
    """The month number where the minutes belong: ``yyyy-MM-dd HH:MM:ss``."""
    return F.date_format(t, "yyyy-MM-dd HH:MM:ss")


def midnight(t: Column) -> Column:
    """Start of the calendar day of a zone-less time."""
    return F.date_trunc("day", t).cast("timestamp_ntz")
