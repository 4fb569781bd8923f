"""Building blocks over the trade ledger.

The ledger may deliver a trade more than once (identical copies). Sums must count
each ``trade_id`` once, so they run over ``unique_trades``; maxima, minima and
filters that keep whole trades do not need it and skip the shuffle it costs.

``flows`` is the one aggregate most reports share: per (holder, stock), shares
bought and shares sold. Each trade becomes a buyer leg and a seller leg in a single
pass (no self-join, no full outer join), and the sum is partially aggregated on the
map side, which absorbs hot stocks and busy holders before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: trades, or changes that come from them, in one task at most; sorted or summed up they take some hundred megabytes
ROWS_A_TASK = 1_000_000


def dealt(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """``rows``, about ``n`` of them, dealt by ``keys`` to enough tasks for ``ROWS_A_TASK``.

    They stay as they are where the session's own number of tasks is enough.
    """
    tasks = math.ceil(n / ROWS_A_TASK)
    enough = tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows if enough else rows.repartition(tasks, *keys)


def unique_trades(trade: DataFrame, *cols: str) -> DataFrame:
    """One row per ``trade_id`` with the given columns (all when none are named)."""
    narrowed = trade.select("trade_id", *cols) if cols else trade
    return narrowed.dropDuplicates(["trade_id"])


def legs(trades: DataFrame) -> DataFrame:
    """(holder_id, stock_id, bought, sold) per party of each trade; NULL parties drop out."""
    pair = F.array(
        F.struct(F.col("buyer_id").alias("holder_id"), F.col("shares").alias("bought"),
                 F.lit(None).cast("decimal(20,6)").alias("sold")),
        F.struct(F.col("seller_id").alias("holder_id"), F.lit(None).cast("decimal(20,6)").alias("bought"),
                 F.col("shares").alias("sold")),
    )
    return (
        trades.select("stock_id", F.inline(pair))
        .filter(F.col("holder_id").isNotNull())
    )


def flows(trade: DataFrame, before: Column | None = None) -> DataFrame:
    """Per (holder_id, stock_id): ``bought`` and ``sold`` (NULL when that side never happened).

    ``before`` optionally restricts the trades (e.g. to those before a moment); it is
    applied ahead of de-duplication so it reaches the Parquet scan.
    """
    t = trade if before is None else trade.filter(before)
    u = unique_trades(t, "stock_id", "shares", "buyer_id", "seller_id")
    return (
        legs(u)
        .groupBy("holder_id", "stock_id")
        .agg(F.sum("bought").alias("bought"), F.sum("sold").alias("sold"))
    )


def moves(trades: DataFrame) -> DataFrame:
    """(holder_id, stock_id, moved) per party of each trade: shares bought, or sold ones as a negative number.

    NULL parties drop out. One sum of these is a holder's net; it takes half the room of ``legs``.
    """
    pair = F.array(
        F.struct(F.col("buyer_id").alias("holder_id"), F.col("shares").alias("moved")),
        F.struct(F.col("seller_id").alias("holder_id"), (-F.col("shares")).alias("moved")),
    )
    return trades.select("stock_id", F.inline(pair)).filter(F.col("holder_id").isNotNull())


def net_flows(trade: DataFrame, before: Column | None = None, n: int = 0) -> DataFrame:
    """Per (holder_id, stock_id): ``net``, the shares bought less those sold; ``before`` as in ``flows``.

    ``n``, the number of trades if known, bounds what a task sums up.
    """
    t = trade if before is None else trade.filter(before)
    u = unique_trades(t, "stock_id", "shares", "buyer_id", "seller_id")
    pairs = ["holder_id", "stock_id"]
    return dealt(moves(u), 2 * n, *pairs).groupBy(*pairs).agg(F.sum("moved").alias("net"))


def issuers(company: DataFrame) -> DataFrame:
    """(stock_id, issuer_id, issuer_name) for every company with a stock."""
    return company.filter(F.col("stock_id").isNotNull()).select(
        "stock_id", F.col("company_id").alias("issuer_id"), F.col("name").alias("issuer_name")
    )


def exchange_rates(stock_exchange: DataFrame, conversion: DataFrame, to_currency: int = 1) -> DataFrame:
    """(stock_ex_id, currency_id, rate): each exchange's rate into ``to_currency``; NULL if missing.

    Both inputs are fixed-size reference tables, so the result is tiny and safe to broadcast.
    """
    rates = conversion.filter(F.col("to_currency_id") == to_currency).select(
        F.col("from_currency_id").alias("currency_id"), F.col("exchange_rate").alias("rate")
    )
    return stock_exchange.select("stock_ex_id", "currency_id").join(rates, "currency_id", "left")
