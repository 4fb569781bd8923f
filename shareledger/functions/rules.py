"""Request validation and natural-key lookup.

A batch of requests is checked by an ordered list of rules; each request gets the
first rule it breaks as its ``reason`` (NULL when it passes). A rule whose condition
is NULL counts as broken. Validation is a column plus a filter, so it can never be
optimized away the way an unselected assertion can.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def first_failure(rules: Sequence[Rule]) -> Column:
    """Reason of the first rule whose ``ok`` condition is false or NULL; NULL if all pass."""
    out = F.lit(None).cast("string")
    for reason, ok in reversed(rules):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def blank_to_null(c: Column) -> Column:
    """Empty strings count as NULL in requests."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def resolve_keys(
    requests: DataFrame,
    dim: DataFrame,
    request_keys: Sequence[str],
    dim_keys: Sequence[str],
    id_col: str,
    prefix: str,
) -> DataFrame:
    """Look up each request's natural key in ``dim``.

    Adds ``{prefix}_matches`` (number of dim rows with that key, 0 when none or when a
    key part is NULL) and ``{prefix}_id`` (the id when exactly one row matches). Only
    the requested keys are aggregated: ``dim`` is semi-joined to them first.
    """
    wanted = requests.select(*[F.col(r).alias(d) for r, d in zip(request_keys, dim_keys)]).dropna().distinct()
    counted = (
        dim.join(wanted, list(dim_keys), "left_semi")
        .groupBy(*dim_keys)
        .agg(F.count(F.lit(1)).alias("_m"), F.min(id_col).alias("_id"))
    )
    cond = None
    for r, d in zip(request_keys, dim_keys):
        c = requests[r] == counted[d]
        cond = c if cond is None else cond & c
    joined = requests.join(counted, cond, "left")
    return joined.select(
        *[requests[c] for c in requests.columns],
        F.coalesce(F.col("_m"), F.lit(0)).cast("long").alias(f"{prefix}_matches"),
        F.when(F.col("_m") == 1, F.col("_id")).cast("long").alias(f"{prefix}_id"),
    )
