"""Arithmetic on times without a zone, whatever the session's zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(time: Column) -> Column:
    """Microseconds from 1970 to a zone-less time, by its own clock, which never changes."""
    since = (time.cast("timestamp_ntz") - F.expr("timestamp_ntz'1970-01-01 00:00:00'")).cast("interval second")
    return (since.cast("decimal(20,6)") * 1_000_000).cast("long")
