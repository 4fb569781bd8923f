"""Derived tables: who holds what, and shares outstanding.

``shareholder_positions``: net shares per (shareholder, stock) from the whole ledger,
the issuer's own row showing NULL shares. ``stock_stats``: per stock with an open
authorization, the authorized amount and the issuer's sales minus its purchases.
Both come from the shared ``flows`` aggregate, so a report using both reads and
shuffles the ledger once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.market import Market
from .ledger import flows, issuers, net_flows

POSITION_COLUMNS = ["shareholder_id", "type", "stock_id", "shares"]


def net_positions(fl: DataFrame) -> DataFrame:
    """(shareholder_id, stock_id, net) for every pair of a flows aggregate with a non-zero net."""
    net = (F.coalesce(F.col("bought"), F.lit(0)) - F.coalesce(F.col("sold"), F.lit(0))).cast("decimal(20,6)")
    return fl.select(F.col("holder_id").alias("shareholder_id"), "stock_id", net.alias("net")).filter(
        F.col("net") != 0
    )


def present_positions(state: DataFrame, shareholder: DataFrame, company: DataFrame, *more: str) -> DataFrame:
    """The public positions table from a (shareholder_id, stock_id, net) table.

    Unknown holders and stocks of no company drop out; the issuer's own row shows NULL.
    ``more`` names further columns of ``shareholder`` to keep.
    """
    return (
        state.join(shareholder.select("shareholder_id", "type", *more), "shareholder_id")
        .join(issuers(company).select("stock_id", "issuer_id"), "stock_id")
        .select(
            "shareholder_id",
            "type",
            "stock_id",
            F.when(F.col("shareholder_id") == F.col("issuer_id"), F.lit(None))
            .otherwise(F.col("net"))
            .cast("decimal(20,6)")
            .alias("shares"),
            *more,
        )
    )


def shareholder_positions(m: Market, as_of: dt.datetime | None = None, of: DataFrame | None = None) -> DataFrame:
    """Net shares per (shareholder_id, stock_id); NULL shares on the issuer's own row.

    With ``as_of``, only trades executed strictly before that moment count. With ``of``, only
    its ``shareholder_id``s have rows, which get its other columns as well. These meet the
    holders first, so that positions are dealt by holder once.
    """
    net = F.col("net").cast("decimal(20,6)")
    state = net_flows(m.trade, _before(as_of)).select(F.col("holder_id").alias("shareholder_id"), "stock_id", net.alias("net"))
    holders, more = m.shareholder, []
    if of is not None:
        holders, more = holders.join(of, "shareholder_id"), [c for c in of.columns if c != "shareholder_id"]
    return present_positions(state.filter("net <> 0"), holders, m.company, *more)


def _before(as_of: dt.datetime | None):
    return None if as_of is None else F.col("transaction_time") < F.lit(as_of).cast("timestamp_ntz")


def stats_from_flows(fl: DataFrame, company: DataFrame, authorizations: DataFrame) -> DataFrame:
    """Stock statistics from a flows aggregate and the authorization rows that apply."""
    iss = issuers(company).select("stock_id", "issuer_id")
    issuer_flows = fl.join(
        iss.withColumnRenamed("issuer_id", "holder_id"), ["holder_id", "stock_id"], "left_semi"
    ).select("stock_id", "bought", "sold")
    authorized = authorizations.select("stock_id", F.col("authorized").alias("current_authorized")).distinct()
    outstanding = (F.col("sold") - F.coalesce(F.col("bought"), F.lit(0))).cast("decimal(20,6)")
    return (
        iss.join(authorized, "stock_id")
        .join(issuer_flows, "stock_id", "left")
        .select("stock_id", "current_authorized", outstanding.alias("total_outstanding"))
    )


def open_authorizations(shares_authorized: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Authorization rows in force: open ones, or those valid at ``as_of``."""
    if as_of is None:
        return shares_authorized.filter(F.col("time_end").isNull())
    t = F.lit(as_of).cast("timestamp_ntz")
    return shares_authorized.filter(
        (F.col("time_start") <= t) & (F.col("time_end").isNull() | (t < F.col("time_end")))
    )


def stock_stats(m: Market, as_of: dt.datetime | None = None) -> DataFrame:
    """(stock_id, current_authorized, total_outstanding) per stock and authorization in force.

    ``total_outstanding`` is the issuer's sales minus its purchases, NULL when the issuer
    never sold. With ``as_of``, authorizations valid then and trades before it are used.
    """
    return stats_from_flows(flows(m.trade, _before(as_of)), m.company, open_authorizations(m.shares_authorized, as_of))


def changed_positions(stored: Callable[[DataFrame], DataFrame], fresh: DataFrame, n: int = 0) -> DataFrame:
    """(shareholder_id, stock_id, net, deleted) of every pair that the trades in ``fresh`` touch.

    ``stored`` gives the nets so far of the pairs it is asked for. Pairs whose new net is zero
    are marked as deleted. ``n`` is the number of trades, if known.
    """
    pairs = ["shareholder_id", "stock_id"]
    moved = net_flows(fresh, n=n).select(F.col("holder_id").alias("shareholder_id"), "stock_id", F.col("net").alias("more"))
    net = (F.coalesce("net", F.lit(0)) + F.coalesce("more", F.lit(0))).cast("decimal(20,6)")
    return moved.join(stored(moved.select(*pairs)), pairs, "left").select(*pairs, net.alias("net")).withColumn(
        "deleted", F.col("net") == 0
    )
