"""Registry changes as batch operators over the change log.

Each operator takes the market and the change requests of its kind, checks every
request against the input snapshot, and returns a ``Change``: one outcome row per
request (status and the first failing check) plus a new ``Market`` in which only the
accepted requests have added or removed rows. Nothing is changed in place; a rejected
request adds no row to any table.

New ids continue densely from the highest existing id in ``request_id`` order
(``functions.ids.allocate_ids``), so they do not depend on how the input is split.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from ..functions.numeric import round_to
from ..functions.rules import blank_to_null, first_failure, resolve_keys
from ..functions.text import midnight
from ..session import Scratch
from ..sources.market import Added, Market, table_path
from ..sources.schema import ALL_TABLES


@dataclass(frozen=True)
class Change:
    """The outcome of a batch of requests and the market after applying the accepted ones."""

    outcome: DataFrame
    market: Market
    #: (request_id, reason) of every request, when the outcome rows are not per request
    reasons: DataFrame | None = None

    def rejected(self) -> DataFrame | None:
        """(request_id, reason) of every rejected request; None for requests that are never rejected."""
        reasons = self.outcome if self.reasons is None else self.reasons
        if "reason" in reasons.columns:
            return reasons.filter(F.col("reason").isNotNull()).select("request_id", "reason")

    def write(self, folder: str) -> DataFrame:
        """Write the outcome, the rejected requests and the changed tables to a new folder.

        Returns the outcome as written.
        """
        self.outcome.write.parquet(table_path(folder, "outcome"))
        outcome = self.outcome.sparkSession.read.parquet(table_path(folder, "outcome"))
        rejected = replace(self, outcome=outcome).rejected()
        if rejected is not None:
            rejected.write.parquet(table_path(folder, "rejected"))
        self.market.write_changes(folder)
        return outcome


def requests_of(change_requests: DataFrame, kind: str) -> DataFrame:
    return change_requests.filter(F.col("kind") == kind)


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to the declared columns of ``table``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ALL_TABLES[table].fields])


def _added(table: str, rows: DataFrame) -> Added:
    return Added(_conform(rows, table))


def _first_request(df: DataFrame, keys: list[str]) -> DataFrame:
    """Flag ``_dup``: a lower request_id in ``df`` carries the same non-NULL keys."""
    firsts = df.dropna(subset=keys).groupBy(*keys).agg(F.min("request_id").alias("_first"))
    return df.join(firsts, keys, "left").withColumn(
        "_dup", F.coalesce(F.col("request_id") > F.col("_first"), F.lit(False))
    ).drop("_first")


# -- people and companies -------------------------------------------------------------------


def _place_lookup(m: Market, requests: DataFrame) -> DataFrame:
    req = requests.select(
        "request_id", "name", blank_to_null(F.col("city")).alias("_city"), blank_to_null(F.col("country")).alias("_country")
    )
    return resolve_keys(req, m.place, ["_city", "_country"], ["city", "country"], "place_id", "place")


def delete_direct_holders(m: Market, requests: DataFrame) -> Change:
    """Remove persons matching a request's first and last name exactly; shareholder rows stay.

    The outcome has one row per removed holder with the lowest matching request.
    """
    req = requests.select(
        "request_id",
        blank_to_null(F.col("first_name")).alias("first_name"),
        blank_to_null(F.col("last_name")).alias("last_name"),
    ).dropna(subset=["first_name", "last_name"])
    names = req.groupBy("first_name", "last_name").agg(F.min("request_id").alias("request_id"))
    removed = m.direct_holder.join(names, ["first_name", "last_name"]).select("direct_holder_id", "request_id")
    market = m.replace(direct_holder=m.direct_holder.join(names, ["first_name", "last_name"], "left_anti"))
    return Change(removed, market)


def resolve_company_names(m: Market, change_requests: DataFrame) -> DataFrame:
    """Per request naming a company: how many companies carry that exact name, and the id if one."""
    req = change_requests.filter(F.col("company_name").isNotNull()).select("request_id", "company_name")
    r = resolve_keys(req, m.company, ["company_name"], ["name"], "company_id", "company")
    return r.select("request_id", F.col("company_matches").alias("match_count"), F.col("company_id"))


# -- stocks -------------------------------------------------------------------------------


def _rate(m: Market) -> DataFrame:
    return m.conversion.select(
        F.col("from_currency_id").alias("_from"), F.col("to_currency_id").alias("_to"), F.col("exchange_rate").alias("_rate")
    )


LISTING_COLUMNS = ["request_id", "status", "reason", "stock_id", "stock_ex_id", "stock_symbol", "price", "time_start"]


def list_stocks(m: Market, requests: DataFrame, literal: bool = False) -> Change:
    """List stocks on exchanges with an open price converted into the exchange's currency.

    ``price = round(starting_price * rate, 2)``. With ``literal`` the price and the rate
    are each first rounded to two places and values of 10000 or more are rejected.
    """
    checked = checked_listings(m, requests, literal)
    outcome = checked.select("request_id", "status", "reason", "stock_id", "stock_ex_id", "stock_symbol", "price")
    return Change(outcome, add_listings(m, checked.filter(F.col("status") == "accepted")))


def checked_listings(m: Market, requests: DataFrame, literal: bool = False) -> DataFrame:
    """Listing requests by stock and exchange id, checked; columns ``LISTING_COLUMNS``."""
    req = requests.select("request_id", "requested_at", "stock_id", "stock_ex_id", "stock_symbol")
    co = m.company.filter(F.col("stock_id").isNotNull()).select(
        "stock_id", F.col("starting_price").alias("_price"), F.col("currency_id").alias("_from"), F.lit(True).alias("_known")
    )
    ex = m.stock_exchange.select("stock_ex_id", F.col("currency_id").alias("_to"), F.lit(True).alias("_ex_known"))
    listed = m.stock_listing.select("stock_id", "stock_ex_id", F.lit(True).alias("_listed")).distinct()
    r = (
        req.join(co, "stock_id", "left")
        .join(F.broadcast(ex), "stock_ex_id", "left")
        .join(listed, ["stock_id", "stock_ex_id"], "left")
        .join(F.broadcast(_rate(m)), ["_from", "_to"], "left")
    )
    r = _first_request(r, ["stock_id", "stock_ex_id"])
    if literal:
        price2, rate2 = F.round(F.col("_price"), 2), F.round(F.col("_rate"), 2)
        price = round_to(price2 * rate2, 2, 18)
    else:
        price = round_to(F.col("_price") * F.col("_rate"), 2, 18)
    rules = [
        ("unknown_stock", F.col("_known").isNotNull()),
        ("unknown_exchange", F.col("_ex_known").isNotNull()),
        ("already_listed", F.col("_listed").isNull()),
        ("duplicate_request", ~F.col("_dup")),
        ("no_price", F.col("_price").isNotNull() & F.col("_from").isNotNull()),
        ("no_rate", F.col("_rate").isNotNull()),
    ]
    if literal:
        rules.append(("overflow", (F.abs(F.round(F.col("_rate"), 2)) < 10000) & (F.abs(F.round(F.col("_price"), 2)) < 10000)))
    r = r.withColumn("reason", first_failure(rules))
    ok = F.col("reason").isNull()
    return r.select(
        "request_id",
        F.when(ok, "accepted").otherwise("rejected").alias("status"),
        "reason", "stock_id", "stock_ex_id", "stock_symbol",
        F.when(ok, price).alias("price"),
        F.when(ok, F.col("requested_at")).alias("time_start"),
    )


def add_listings(m: Market, accepted: DataFrame) -> Market:
    """Append listings and their open prices for accepted listing rows (``LISTING_COLUMNS``)."""
    return m.replace(
        stock_listing=_added("stock_listing", accepted.select("stock_id", "stock_ex_id", "stock_symbol")),
        stock_price=_added(
            "stock_price",
            accepted.select("stock_id", "stock_ex_id", "price", "time_start", F.lit(None).alias("time_end")),
        ),
    )


def list_stocks_at_price(m: Market, requests: DataFrame) -> Change:
    """List a company's stock on an exchange, both found by exact name, at a given price from midnight."""
    checked = checked_listings_at_price(m, requests)
    outcome = checked.select("request_id", "status", "reason", "stock_id", "stock_ex_id", "price", "time_start")
    return Change(outcome, add_listings(m, checked.filter(F.col("status") == "accepted")))


def checked_listings_at_price(m: Market, requests: DataFrame) -> DataFrame:
    """Listing requests by company and exchange name, checked; columns ``LISTING_COLUMNS``."""
    req = requests.select("request_id", "requested_at", "company_name", "exchange_name", "stock_symbol", "price")
    r = resolve_keys(req, m.company, ["company_name"], ["name"], "company_id", "company")
    r = resolve_keys(r, m.stock_exchange, ["exchange_name"], ["name"], "stock_ex_id", "exchange")
    r = r.withColumnRenamed("exchange_id", "stock_ex_id")
    stocks = m.company.select(F.col("company_id"), F.col("stock_id").alias("_stock"))
    listed = m.stock_listing.select(
        F.col("stock_id").alias("_stock"), "stock_ex_id", F.lit(True).alias("_listed")
    ).distinct()
    r = r.join(stocks, "company_id", "left").join(listed, ["_stock", "stock_ex_id"], "left")
    r = _first_request(r.withColumnRenamed("_stock", "_pair_stock"), ["_pair_stock", "stock_ex_id"])
    r = r.withColumn(
        "reason",
        first_failure([
            ("unknown_company", F.col("company_matches") >= 1),
            ("ambiguous_company", F.col("company_matches") <= 1),
            ("no_stock", F.col("_pair_stock").isNotNull()),
            ("unknown_exchange", F.col("exchange_matches") >= 1),
            ("ambiguous_exchange", F.col("exchange_matches") <= 1),
            ("already_listed", F.col("_listed").isNull()),
            ("duplicate_request", ~F.col("_dup")),
            ("no_price", F.col("price").isNotNull()),
        ]),
    )
    ok = F.col("reason").isNull()
    return r.select(
        "request_id",
        F.when(ok, "accepted").otherwise("rejected").alias("status"),
        "reason",
        F.when(ok, F.col("_pair_stock")).alias("stock_id"),
        F.when(ok, F.col("stock_ex_id")).alias("stock_ex_id"),
        "stock_symbol",
        F.when(ok, F.col("price")).alias("price"),
        F.when(ok, midnight(F.col("requested_at"))).alias("time_start"),
    )
