"""Corporate actions: stock splits and reverse splits, booked as trades.

A split by ``f`` makes every holder of the stock buy ``position * (f - 1)`` new shares
from the issuer off exchange; a reverse split by ``f`` makes every holder sell
``position * (1 - f)`` back. Requests are validated against the input snapshot's
positions and stock statistics, which are computed only for the requested stocks:
the ledger is semi-joined to the requests before it is aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import BUCKET, allocate_ids, highest
from ..functions.numeric import round_to
from ..functions.rules import first_failure
from ..session import Scratch
from ..sources.market import Market
from .ledger import flows, issuers
from .positions import net_positions, open_authorizations, present_positions, stats_from_flows
from .registry import Change, _added

ACTION_COLUMNS = ["request_id", "trade_id", "stock_id", "transaction_time", "shares", "buyer_id", "seller_id"]


def _requested_state(m: Market, stocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Positions and stock statistics of the requested stocks only, from one reading of the ledger."""
    trades = m.trade.join(stocks, "stock_id", "left_semi")
    fl = Scratch(m.spark, "requested-flows").settle(flows(trades))
    pos = present_positions(net_positions(fl), m.shareholder, m.company)
    stats = stats_from_flows(fl, m.company, open_authorizations(m.shares_authorized))
    return pos, stats


def _stats_summary(stats: DataFrame) -> DataFrame:
    return stats.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("_stats_rows"),
        F.first("current_authorized").alias("_authorized"),
        F.first("total_outstanding").alias("_outstanding"),
    )


def _validate(m: Market, requests: DataFrame, stats: DataFrame, rules_after) -> DataFrame:
    req = requests.select("request_id", "requested_at", "stock_id", "factor")
    firsts = req.dropna(subset=["stock_id"]).groupBy("stock_id").agg(F.min("request_id").alias("_first"))
    r = req.join(_stats_summary(stats), "stock_id", "left").join(firsts, "stock_id", "left")
    return r.withColumn("reason", first_failure(rules_after(r)))


def booking_rows(m: Market, accepted: DataFrame, pos: DataFrame, quantity, holder_buys: bool, literal: bool) -> DataFrame:
    """Unnumbered trades for accepted requests, with ``_holder`` for ordering."""
    held = pos.filter(F.col("shares").isNotNull()).select("stock_id", "shareholder_id", F.col("shares").alias("_pos"))
    iss = issuers(m.company).select("stock_id", "issuer_id")
    rows = accepted.join(held, "stock_id").join(iss, "stock_id")
    counterparty = F.col("stock_id") if literal else F.col("issuer_id")
    holder, other = F.col("shareholder_id"), counterparty
    return rows.select(
        "request_id", "stock_id",
        F.col("requested_at").alias("transaction_time"),
        round_to(quantity, 6).alias("shares"),
        (holder if holder_buys else other).cast("long").alias("buyer_id"),
        (other if holder_buys else holder).cast("long").alias("seller_id"),
        F.col("shareholder_id").alias("_holder"),
    )


def number_trades(m: Market, rows: DataFrame) -> DataFrame:
    """Trade ids after the highest existing one, in (request_id, holder) order."""
    numbered = allocate_ids(
        rows, highest(m.trade, "trade_id"), "trade_id", ["request_id", "_holder"],
        bucket_keys=[F.col("request_id"), F.floor(F.col("_holder") / BUCKET)],
    )
    return numbered.select(*ACTION_COLUMNS)


def append_trades(m: Market, booked: DataFrame) -> Market:
    """The market with booked off-exchange, unpriced trades appended to the ledger."""
    new_trades = booked.select(
        "trade_id", "stock_id", "transaction_time", "shares",
        F.lit(None).alias("stock_ex_id"), F.lit(None).alias("price_total"), "buyer_id", "seller_id",
    )
    return m.replace(trade=_added("trade", new_trades))


def _apply(m: Market, r: DataFrame, pos: DataFrame, quantity, holder_buys: bool, literal: bool) -> Change:
    """Book the accepted requests of ``r``; outcome, ledger and rejections come from the bookings as written."""
    scratch = Scratch(m.spark, "bookings")
    r = scratch.settle(r)
    accepted = r.filter(F.col("reason").isNull()).select("request_id", "requested_at", "stock_id", "factor")
    booked = scratch.settle(number_trades(m, booking_rows(m, accepted, pos, quantity, holder_buys, literal)))
    return Change(booked, append_trades(m, booked), r.select("request_id", "reason"))


def split_quantity():
    """Shares each holder buys in a split: ``position * (factor - 1)``."""
    return F.col("_pos") * (F.col("factor") - 1)


def reverse_quantity():
    """Shares each holder sells in a reverse split: ``position * (1 - factor)``."""
    return F.col("_pos") * (1 - F.col("factor"))


def requested_state(m: Market, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Positions and stock statistics restricted to the stocks named in ``requests``."""
    return _requested_state(m, requests.select("stock_id").distinct())


def checked_splits(m: Market, requests: DataFrame, stats: DataFrame, literal: bool = False) -> DataFrame:
    """Split requests with ``reason`` (NULL when accepted)."""
    return _validate(m, requests, stats, split_rules(literal))


def checked_reverse_splits(m: Market, requests: DataFrame, stats: DataFrame) -> DataFrame:
    return _validate(m, requests, stats, reverse_split_rules)


def split_rules(literal: bool):
    def rules(r: DataFrame):
        f, out, auth = F.col("factor"), F.col("_outstanding"), F.col("_authorized")
        base = [
            ("bad_factor", f > 1),
            ("unknown_stock", F.col("_stats_rows").isNotNull()),
            ("ambiguous_authorization", F.col("_stats_rows") <= 1),
            ("duplicate_request", F.col("request_id") <= F.col("_first")),
            ("no_outstanding", out.isNotNull()),
        ]
        if literal:
            return base + [("not_below_authorized", F.round(out, 0) < F.round(auth, 0))]
        return base + [
            ("not_below_authorized", out < auth),
            ("exceeds_authorized", out * f <= auth),
        ]

    return rules


def reverse_split_rules(r: DataFrame):
    f = F.col("factor")
    return [
        ("bad_factor", (f > 0) & (f < 1)),
        ("unknown_stock", F.col("_stats_rows").isNotNull()),
        ("ambiguous_authorization", F.col("_stats_rows") <= 1),
        ("duplicate_request", F.col("request_id") <= F.col("_first")),
    ]


def split_stocks(m: Market, requests: DataFrame, literal: bool = False) -> Change:
    """Book a purchase of ``position * (factor - 1)`` from the issuer for every holder.

    With ``literal`` the counterparty is the stock id itself, and only the before-split
    outstanding is checked, against the authorization, both rounded to whole shares.
    """
    pos, stats = _requested_state(m, requests.select("stock_id").distinct())
    r = _validate(m, requests, stats, split_rules(literal))
    return _apply(m, r, pos, split_quantity(), holder_buys=True, literal=literal)


def reverse_split_stocks(m: Market, requests: DataFrame) -> Change:
    """Book a sale of ``position * (1 - factor)`` to the issuer for every holder."""
    pos, stats = _requested_state(m, requests.select("stock_id").distinct())
    r = _validate(m, requests, stats, reverse_split_rules)
    return _apply(m, r, pos, reverse_quantity(), holder_buys=False, literal=False)
