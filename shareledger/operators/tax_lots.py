"""Cost basis of sales, first in first out.

A holder's purchases of a stock laid end to end cover the shares from zero to all it
bought, and its sales likewise. The nth share bought belongs to the nth share sold, so a
purchase and a sale match where their stretches overlap. Most lines are short, and all of
their trades meet in one task after a single shuffle. For the others both running totals come
from daily sums, and the line is cut into ranges of bounded length, so that the trades of one
very active holder spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import Scratch
from ..sources.market import Market
from .ledger import exchange_rates, issuers, unique_trades

#: mean number of trades in one range of shares, and the most in a line that is not cut
TRADES_PER_RANGE = 10_000

LINE = ["shareholder_id", "stock_id"]


def _busy_lines(m: Market) -> DataFrame:
    """(shareholder_id, stock_id) with more trades than a range should have; copies of a trade count as well."""
    parties = m.trade.select("stock_id", F.explode(F.array("buyer_id", "seller_id")).alias("shareholder_id"))
    trades = parties.filter("shareholder_id is not null").groupBy(*LINE).count()
    return Scratch(m.spark, "busy-lines").settle(trades.filter(F.col("count") > TRADES_PER_RANGE).select(*LINE))


def _sides(m: Market, trade: DataFrame) -> DataFrame:
    """One row per holder and trade: what was bought or sold, and its value in currency 1."""
    rates = exchange_rates(m.stock_exchange, m.conversion).select("stock_ex_id", "rate")
    trades = (
        unique_trades(
            trade.filter((F.col("shares") > 0) & ~F.col("buyer_id").eqNullSafe(F.col("seller_id"))),
            "stock_id", "stock_ex_id", "transaction_time", "shares", "price_total", "buyer_id", "seller_id",
        )
        .join(F.broadcast(rates), "stock_ex_id", "left")
        .join(issuers(m.company).select("stock_id", "issuer_id"), "stock_id", "left")
    )
    parties = F.array(
        F.struct(F.col("buyer_id").alias("shareholder_id"), F.lit(True).alias("buys")),
        F.struct(F.col("seller_id").alias("shareholder_id"), F.lit(False).alias("buys")),
    )
    return trades.select(
        "stock_id", "issuer_id", "transaction_time", "trade_id", "shares",
        (F.col("price_total") * F.col("rate")).cast("double").alias("value"), F.inline(parties),
    ).filter(F.col("shareholder_id").isNotNull() & ~F.col("shareholder_id").eqNullSafe(F.col("issuer_id"))).drop("issuer_id")


def _short_lines(sides: DataFrame) -> DataFrame:
    """Each trade's stretch (``start``, ``stop``) of its holder's line, up to the line's matched length at ``end``."""
    within = Window.partitionBy(*LINE, "buys").orderBy("transaction_time", "trade_id")
    total = [
        F.coalesce(F.sum(F.when(F.col("buys") == buys, F.col("shares"))).over(Window.partitionBy(*LINE)), F.lit(0))
        for buys in (True, False)
    ]
    return (
        # whole lines come first: the shuffle by line then serves every later window
        sides.withColumn("matched", F.least(*total).cast("decimal(30,6)"))
        .withColumn("stop", F.sum("shares").over(within).cast("decimal(30,6)"))
        .withColumn("start", (F.col("stop") - F.col("shares")).cast("decimal(30,6)"))
        .filter("start < matched")
        .withColumn("end", F.least("stop", "matched"))
        .withColumn("floor", F.lit(0).cast("decimal(30,6)"))
    )


def _stretches(sides: DataFrame) -> DataFrame:
    """Each trade's stretch (``start``, ``end``) of its holder's line of shares, and the line's ``matched`` length."""
    sides = sides.withColumn("day", F.to_date("transaction_time"))
    def amount(buys: bool):
        return F.coalesce(F.sum(F.when(F.col("buys") == buys, F.col("shares"))), F.lit(0)).cast("decimal(30,6)")

    whole = Window.partitionBy(*LINE)
    before = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        sides.groupBy(*LINE, "day")
        .agg(amount(True).alias("bought"), amount(False).alias("sold"), F.count(F.lit(1)).alias("trades"))
        .select(
            *LINE, "day",
            F.coalesce(F.sum("bought").over(before), F.lit(0)).alias("bought_before"),
            F.coalesce(F.sum("sold").over(before), F.lit(0)).alias("sold_before"),
            F.least(F.sum("bought").over(whole), F.sum("sold").over(whole)).cast("decimal(30,6)").alias("matched"),
            F.ceil(F.sum("trades").over(whole) / TRADES_PER_RANGE).alias("ranges"),
        )
        .filter("matched > 0")
    )
    within = Window.partitionBy(*LINE, "day", "buys").orderBy("transaction_time", "trade_id")
    earlier = F.when(F.col("buys"), F.col("bought_before")).otherwise(F.col("sold_before"))
    end = (earlier + F.sum("shares").over(within)).cast("decimal(30,6)")
    return (
        sides.join(days, [*LINE, "day"])
        .withColumn("end", end)
        .withColumn("start", (F.col("end") - F.col("shares")).cast("decimal(30,6)"))
        .filter("start < matched")
    )


def _ranges(sides: DataFrame) -> DataFrame:
    """The stretches of long lines, cut at the bounds of every ``range``, which begins at ``floor``."""
    millionth = F.lit("0.000001").cast("decimal(7,6)")
    width = (F.floor(F.col("matched") / F.col("ranges")) + 1).cast("decimal(24,0)")
    stretch = _stretches(sides).withColumn("width", width).withColumn("stop", F.col("end")).withColumn("end", F.least("end", "matched"))
    return (
        stretch.withColumn(
            "range",
            F.explode(F.sequence(
                F.call_function("div", F.col("start"), F.col("width")),
                F.call_function("div", F.col("end") - millionth, F.col("width")),
            )),
        )
        .withColumn("floor", (F.col("range").cast("decimal(12,0)") * F.col("width")).cast("decimal(30,6)"))
        .withColumn("end", F.least("end", (F.col("floor") + F.col("width")).cast("decimal(30,6)")))
    )


def _matches(pieces: DataFrame, *keys: str) -> DataFrame:
    """The purchases and sales that overlap, from stretches of one range for each of ``keys``.

    An overlap that goes on in further ranges belongs to the one where it starts.
    """
    # from the far end down, the purchase and the sale seen last are those that cover the shares below
    down = Window.partitionBy(*keys).orderBy(F.desc("end"))
    seen = down.rowsBetween(Window.unboundedPreceding, 0)
    trade = F.struct("trade_id", (F.col("value") / F.col("shares").cast("double")).alias("price"), "start", "stop")
    first = F.greatest("buy.start", "sale.start")
    shares = (F.least("buy.stop", "sale.stop") - first).cast("decimal(20,6)")
    matched = F.col("matched_shares").cast("double")
    return (
        pieces.select(
            *LINE, "floor",
            F.last(F.when(F.col("buys"), trade), ignorenulls=True).over(seen).alias("buy"),
            F.last(F.when(~F.col("buys"), trade), ignorenulls=True).over(seen).alias("sale"),
            (F.col("end") - F.coalesce(F.lead("end").over(down), F.col("floor"))).alias("covered"),
        )
        .filter((F.col("covered") > 0) & (first >= F.col("floor")))
        .select(
            *LINE, F.col("buy.trade_id").alias("buy_trade_id"), F.col("sale.trade_id").alias("sell_trade_id"),
            shares.alias("matched_shares"), "buy.price", F.col("sale.price").alias("sale_price"),
        )
        .select(
            *LINE, "buy_trade_id", "sell_trade_id", "matched_shares",
            (F.col("price") * matched).alias("cost_base"), (F.col("sale_price") * matched).alias("proceeds_base"),
        )
    )


def sale_cost_basis(m: Market) -> DataFrame:
    """Matched purchases and sales of every holder, with the cost and proceeds of the matched shares.

    Left out are trades of no shares or fewer, trades with oneself and a company's dealings in
    its own stock. A short sale is covered by later purchases. Unmatched shares give no row;
    cost or proceeds are NULL where the trade has no value in currency 1.
    """
    busy = _busy_lines(m)
    if busy.isEmpty():
        return _matches(_short_lines(_sides(m, m.trade)), *LINE)
    short = _matches(_short_lines(_sides(m, m.trade).join(busy, LINE, "left_anti")), *LINE)
    traded = m.trade.join(busy.select("stock_id").distinct(), "stock_id", "left_semi")
    sides = Scratch(m.spark, "busy-trades").settle(_sides(m, traded).join(busy, LINE, "left_semi"))
    return short.unionByName(_matches(_ranges(sides), *LINE, "range"))
