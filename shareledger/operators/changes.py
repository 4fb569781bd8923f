"""The whole change log: validate every request, or apply all kinds in one batch.

Every request is checked against the input snapshot, as if the batch were applied
at once. Where two kinds could touch the same thing (a listing asked for by id and
by name, a stock both split and reverse-split) the lowest ``request_id`` wins and the
later one is rejected as a duplicate. New shareholder ids are drawn jointly for
persons and companies, new trade ids jointly for splits and reverse splits, both in
``request_id`` order after the highest existing id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import allocate_ids, highest
from ..functions.rules import blank_to_null, first_failure
from ..sources.market import Market
from . import actions as A
from . import registry as G
from .registry import Change, _added, _place_lookup

KINDS = [
    "add_direct_holder", "delete_direct_holder", "add_company", "declare_stock",
    "list_stock", "list_stock_at_price", "split_stock", "reverse_split",
]


def _reasons(m: Market, log: DataFrame) -> DataFrame:
    """(request_id, reason) for every request of a known kind, each checked by its own rules."""
    def of(kind: str) -> DataFrame:
        return G.requests_of(log, kind)

    splits, reverses = of("split_stock"), of("reverse_split")
    _, stats = A.requested_state(m, splits.unionByName(reverses))
    parts = [
        of("add_direct_holder").select("request_id", F.lit(None).cast("string").alias("reason")),
        of("delete_direct_holder").select("request_id", F.lit(None).cast("string").alias("reason")),
        G.add_companies(m, of("add_company")).outcome.select("request_id", "reason"),
        G.declare_stocks(m, of("declare_stock")).outcome.select("request_id", "reason"),
        G.checked_listings(m, of("list_stock")).select("request_id", "reason"),
        G.checked_listings_at_price(m, of("list_stock_at_price")).select("request_id", "reason"),
        A.checked_splits(m, splits, stats).select("request_id", "reason"),
        A.checked_reverse_splits(m, reverses, stats).select("request_id", "reason"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def change_request_validation(m: Market, log: DataFrame) -> DataFrame:
    """(request_id, kind, accepted, reason) for every request; unknown kinds are rejected."""
    reasons = _reasons(m, log)
    known = F.col("kind").isin(*KINDS)
    return (
        log.select("request_id", "kind")
        .join(reasons, "request_id", "left")
        .select(
            "request_id", "kind",
            (known & F.col("reason").isNull()).alias("accepted"),
            F.when(known, F.col("reason")).otherwise(F.lit("unknown_kind")).alias("reason"),
        )
    )


def _first_across(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Reject as 'duplicate_request' accepted rows whose keys a lower accepted request also holds."""
    firsts = rows.filter(F.col("reason").isNull()).groupBy(*keys).agg(F.min("request_id").alias("_lowest"))
    return rows.join(firsts, keys, "left").withColumn(
        "reason",
        F.when(F.col("reason").isNull() & (F.col("request_id") > F.col("_lowest")), F.lit("duplicate_request")).otherwise(
            F.col("reason")
        ),
    ).drop("_lowest")


def apply_change_requests(m: Market, log: DataFrame) -> Change:
    """Apply all accepted requests of the log to a new market; the outcome gives every request's fate."""
    def of(kind: str) -> DataFrame:
        return G.requests_of(log, kind)

    # people and companies share one id sequence
    persons = of("add_direct_holder").select(
        "request_id",
        blank_to_null(F.col("first_name")).alias("first_name"),
        blank_to_null(F.col("last_name")).alias("last_name"),
    )
    companies = _place_lookup(m, of("add_company")).withColumn(
        "reason", first_failure([("ambiguous_place", F.col("place_matches") <= 1)])
    )
    adds = persons.select("request_id").unionByName(companies.filter(F.col("reason").isNull()).select("request_id"))
    ids = allocate_ids(adds, highest(m.shareholder, "shareholder_id"), "shareholder_id", ["request_id"])
    new_people = persons.join(ids, "request_id")
    new_companies = companies.filter(F.col("reason").isNull()).join(ids, "request_id")

    deleted = G.delete_direct_holders(m, of("delete_direct_holder"))
    declared = G.declare_stocks(m, of("declare_stock"))

    listings = _first_across(
        G.checked_listings(m, of("list_stock")).unionByName(G.checked_listings_at_price(m, of("list_stock_at_price"))),
        ["stock_id", "stock_ex_id"],
    )

    splits, reverses = of("split_stock"), of("reverse_split")
    pos, stats = A.requested_state(m, splits.unionByName(reverses))
    checked = _first_across(
        A.checked_splits(m, splits, stats).withColumn("_up", F.lit(True)).unionByName(
            A.checked_reverse_splits(m, reverses, stats).withColumn("_up", F.lit(False))
        ),
        ["stock_id"],
    )
    ok = checked.filter(F.col("reason").isNull())
    rows = A.booking_rows(m, ok.filter("_up").drop("_up"), pos, A.split_quantity(), True, False).unionByName(
        A.booking_rows(m, ok.filter(~F.col("_up")).drop("_up"), pos, A.reverse_quantity(), False, False)
    )
    booked = A.number_trades(m, rows)

    people_rows = new_people.select("shareholder_id", "first_name", "last_name")
    market = declared.market.replace(
        shareholder=_added(
            "shareholder",
            people_rows.select("shareholder_id", F.lit("Direct_Holder").alias("type")).unionByName(
                new_companies.select("shareholder_id", F.lit("Company").alias("type"))
            ),
        ),
        direct_holder=deleted.market.direct_holder.unionByName(
            G._conform(people_rows.withColumnRenamed("shareholder_id", "direct_holder_id"), "direct_holder")
        ),
        company=declared.market.company.unionByName(
            G._conform(
                new_companies.select(
                    F.col("shareholder_id").alias("company_id"), "name", "place_id", F.lit(None).alias("stock_id"),
                    F.lit(None).alias("starting_price"), F.lit(None).alias("currency_id"),
                ),
                "company",
            )
        ),
    )
    market = G.add_listings(market, listings.filter(F.col("reason").isNull()))
    market = A.append_trades(market, booked)

    outcome = (
        persons.select("request_id", F.lit(None).cast("string").alias("reason"))
        .unionByName(of("delete_direct_holder").select("request_id", F.lit(None).cast("string").alias("reason")))
        .unionByName(companies.select("request_id", "reason"))
        .unionByName(declared.outcome.select("request_id", "reason"))
        .unionByName(listings.select("request_id", "reason"))
        .unionByName(checked.select("request_id", "reason"))
    )
    known = F.col("kind").isin(*KINDS)
    outcome = log.select("request_id", "kind").join(outcome, "request_id", "left").select(
        "request_id", "kind",
        (known & F.col("reason").isNull()).alias("accepted"),
        F.when(known, F.col("reason")).otherwise(F.lit("unknown_kind")).alias("reason"),
    )
    return Change(outcome, market)
