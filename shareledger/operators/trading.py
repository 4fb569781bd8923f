"""Trading activity analytics over the ledger.

Daily and monthly rollups, price statistics per listing, trade classification and
ledger-order checks. All work on de-duplicated trades where a sum or count is taken.
Per-listing windows are bounded by the number of trading days; ledger-wide running
values use bucketed prefixes (``functions.ids``) instead of a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import micros
from ..functions.ids import running_max_before
from ..sources.market import Market
from .ledger import issuers, unique_trades
from .prices import valid_at

DAY_SECONDS = 86400


def daily_stock_volume(trade: DataFrame) -> DataFrame:
    """Per (stock_id, day): trades, shares and shares traded on exchanges (0 if none)."""
    u = unique_trades(trade, "stock_id", "transaction_time", "shares", "stock_ex_id")
    return (
        u.groupBy("stock_id", F.to_date("transaction_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum("shares").alias("shares"),
            F.coalesce(
                F.sum(F.when(F.col("stock_ex_id").isNotNull(), F.col("shares"))),
                F.lit(0).cast("decimal(30,6)"),
            ).alias("exchange_shares"),
        )
    )


def priced_exchange_trades(trade: DataFrame) -> DataFrame:
    """De-duplicated exchange trades with a price and positive shares."""
    return unique_trades(
        trade.filter(
            F.col("stock_ex_id").isNotNull() & F.col("price_total").isNotNull() & (F.col("shares") > 0)
        ),
        "stock_id", "stock_ex_id", "transaction_time", "shares", "price_total",
    )


def daily_vwap(trade: DataFrame) -> DataFrame:
    """Per (stock_id, stock_ex_id, day): trades, shares and the volume-weighted price."""
    return (
        priced_exchange_trades(trade)
        .groupBy("stock_id", "stock_ex_id", F.to_date("transaction_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum("shares").alias("shares"),
            F.sum("price_total").alias("_value"),
        )
        .select(
            "stock_id", "stock_ex_id", "day", "trades", "shares",
            (F.col("_value").cast("double") / F.col("shares").cast("double")).alias("vwap"),
        )
    )


def listing_volatility(trade: DataFrame) -> DataFrame:
    """Per listing with two or more daily returns: their count and sample standard deviation.

    A return is ``ln(vwap / previous traded day's vwap)``. The window runs per listing
    over its trading days only.
    """
    v = daily_vwap(trade)
    w = Window.partitionBy("stock_id", "stock_ex_id").orderBy("day")
    r = v.select(
        "stock_id", "stock_ex_id", F.ln(F.try_divide("vwap", F.lag("vwap").over(w))).alias("ret")
    ).filter(F.col("ret").isNotNull())
    return (
        r.groupBy("stock_id", "stock_ex_id")
        .agg(F.count(F.lit(1)).alias("returns"), F.stddev_samp("ret").alias("volatility"))
        .filter(F.col("returns") >= 2)
    )


def trade_price_outliers(trade: DataFrame, factor: float = 10.0) -> DataFrame:
    """Exchange trades priced more than ``factor`` times away from the day's lower median.

    The lower median per (listing, day) is the value at position ceil(n/2); it is found
    with a rank inside each listing-day, whose size is bounded by one day of trading.
    """
    t = priced_exchange_trades(trade).select(
        "trade_id", "stock_id", "stock_ex_id", F.to_date("transaction_time").alias("day"),
        (F.col("price_total").cast("double") / F.col("shares").cast("double")).alias("per_share"),
    )
    group = ["stock_id", "stock_ex_id", "day"]
    ranked = t.withColumn("_pos", F.row_number().over(Window.partitionBy(*group).orderBy("per_share"))).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*group))
    )
    reference = ranked.filter(F.col("_pos") == F.ceil(F.col("_n") / 2)).select(*group, F.col("per_share").alias("reference"))
    return (
        t.join(reference, group)
        .filter((F.col("per_share") > F.col("reference") * factor) | (F.col("per_share") < F.col("reference") / factor))
        .select("trade_id", "per_share", "reference", F.try_divide("per_share", "reference").alias("ratio"))
    )


def self_trades(trade: DataFrame) -> DataFrame:
    """Trades whose buyer and seller are the same shareholder."""
    return unique_trades(
        trade.filter(F.col("buyer_id").isNotNull() & (F.col("buyer_id") == F.col("seller_id"))),
        "stock_id", "buyer_id", "shares", "stock_ex_id", "transaction_time",
    ).select("trade_id", "stock_id", F.col("buyer_id").alias("holder_id"), "shares", "stock_ex_id", "transaction_time")


def round_trip_trades(trade: DataFrame, within_seconds: int = DAY_SECONDS) -> DataFrame:
    """Ordered pairs of exchange trades where two holders swap the same quantity back in time.

    The join is on stock, quantity, the two parties and a time bucket: each first trade
    is offered to its own bucket and the next one, so only trades close in time meet and
    no pairs are formed across the whole history of a pair of holders.
    """
    t = unique_trades(
        trade.filter(
            F.col("stock_ex_id").isNotNull() & F.col("buyer_id").isNotNull() & F.col("seller_id").isNotNull()
            & (F.col("buyer_id") != F.col("seller_id"))
        ),
        "stock_id", "shares", "buyer_id", "seller_id", "transaction_time",
    )
    secs = micros(F.col("transaction_time")) / 1_000_000
    bucket = F.floor(secs / within_seconds)
    first = t.select(
        F.col("trade_id").alias("first_trade_id"), "stock_id", "shares",
        F.col("buyer_id").alias("a"), F.col("seller_id").alias("b"),
        F.col("transaction_time").alias("t1"),
        F.explode(F.array(bucket, bucket + 1)).alias("bucket"),
    )
    second = t.select(
        F.col("trade_id").alias("second_trade_id"), "stock_id", "shares",
        F.col("seller_id").alias("a"), F.col("buyer_id").alias("b"),
        F.col("transaction_time").alias("t2"), bucket.alias("bucket"),
    )
    gap = micros(F.col("t2")) - micros(F.col("t1"))
    return (
        first.join(second, ["stock_id", "shares", "a", "b", "bucket"])
        .filter(
            (gap >= 0) & (gap <= within_seconds * 1_000_000)
            & ((gap > 0) | (F.col("first_trade_id") < F.col("second_trade_id")))
        )
        .select("first_trade_id", "second_trade_id", "stock_id", "shares")
    )


def late_bookings(trade: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Trades booked more than ``threshold_seconds`` after a later-dated trade was booked.

    Booking order is trade_id order; the running maximum of earlier transaction times is
    computed in trade_id buckets, never in one task.
    """
    u = unique_trades(trade, "transaction_time")
    with_prior = running_max_before(u, "transaction_time", "prior_max_time", ["trade_id"])
    lateness = (micros(F.col("prior_max_time")) - micros(F.col("transaction_time"))) / 1_000_000.0
    return (
        with_prior.select("trade_id", "transaction_time", "prior_max_time", lateness.alias("lateness_seconds"))
        .filter(F.col("lateness_seconds") > threshold_seconds)
    )


def stale_listings(trade: DataFrame, stock_listing: DataFrame, days: int = 365) -> DataFrame:
    """Listings with no trade on their exchange in the last ``days`` days of the ledger."""
    latest = trade.agg(F.max("transaction_time")).scalar()
    last = (
        trade.filter(F.col("stock_ex_id").isNotNull())
        .groupBy("stock_id", "stock_ex_id")
        .agg(F.max("transaction_time").alias("last_trade_time"))
    )
    cutoff = latest - F.make_interval(days=F.lit(days))
    return (
        stock_listing.select("stock_id", "stock_ex_id", "stock_symbol")
        .join(last, ["stock_id", "stock_ex_id"], "left")
        .filter(F.col("last_trade_time").isNull() | (F.col("last_trade_time") < cutoff))
    )


def holder_activity(trade: DataFrame, shareholder: DataFrame) -> DataFrame:
    """Per shareholder: buys, sells, distinct stocks, first and last trade time."""
    u = unique_trades(trade, "stock_id", "transaction_time", "buyer_id", "seller_id")
    pair = F.array(
        F.struct(F.col("buyer_id").alias("holder_id"), F.lit(1).alias("buy"), F.lit(0).alias("sell")),
        F.struct(F.col("seller_id").alias("holder_id"), F.lit(0).alias("buy"), F.lit(1).alias("sell")),
    )
    legs = u.select("stock_id", "transaction_time", F.inline(pair)).filter(F.col("holder_id").isNotNull())
    act = legs.groupBy("holder_id").agg(
        F.sum("buy").cast("long").alias("buys"),
        F.sum("sell").cast("long").alias("sells"),
        F.count_distinct("stock_id").alias("stocks"),
        F.min("transaction_time").alias("first_trade_time"),
        F.max("transaction_time").alias("last_trade_time"),
    )
    return shareholder.select("shareholder_id", "type").join(
        act.withColumnRenamed("holder_id", "shareholder_id"), "shareholder_id", "left"
    ).select(
        "shareholder_id", "type",
        F.coalesce("buys", F.lit(0)).cast("long").alias("buys"),
        F.coalesce("sells", F.lit(0)).cast("long").alias("sells"),
        F.coalesce("stocks", F.lit(0)).cast("long").alias("stocks"),
        "first_trade_time", "last_trade_time",
    )


def trade_kinds(trade: DataFrame, company: DataFrame) -> DataFrame:
    """Label each trade: self, issuance, buyback, market or private."""
    u = unique_trades(trade, "stock_id", "stock_ex_id", "buyer_id", "seller_id")
    kind = (
        F.when(F.col("buyer_id") == F.col("seller_id"), "self")
        .when(F.col("seller_id") == F.col("issuer_id"), "issuance")
        .when(F.col("buyer_id") == F.col("issuer_id"), "buyback")
        .when(F.col("stock_ex_id").isNotNull(), "market")
        .otherwise("private")
    )
    return u.join(issuers(company).select("stock_id", "issuer_id"), "stock_id", "left").select(
        "trade_id", "stock_id", "issuer_id", kind.alias("kind")
    )


def issuer_flows_by(trade: DataFrame, company: DataFrame, period) -> DataFrame:
    """Per (stock_id, period): shares the issuer sold (``issued``) and bought back.

    The ledger is first reduced to per-(party, stock, period) sums, then matched with the
    issuers, so the join never sees individual trades.
    """
    u = unique_trades(trade, "stock_id", "transaction_time", "shares", "buyer_id", "seller_id")
    pair = F.array(
        F.struct(F.col("seller_id").alias("holder_id"), F.col("shares").alias("issued"),
                 F.lit(None).cast("decimal(20,6)").alias("bought_back")),
        F.struct(F.col("buyer_id").alias("holder_id"), F.lit(None).cast("decimal(20,6)").alias("issued"),
                 F.col("shares").alias("bought_back")),
    )
    legs = u.select("stock_id", period(F.col("transaction_time")).alias("period"), F.inline(pair)).filter(
        F.col("holder_id").isNotNull()
    )
    per = legs.groupBy("holder_id", "stock_id", "period").agg(
        F.sum("issued").alias("issued"), F.sum("bought_back").alias("bought_back")
    )
    iss = issuers(company).select("stock_id", F.col("issuer_id").alias("holder_id"))
    return per.join(iss, ["holder_id", "stock_id"], "left_semi").select(
        "stock_id", "period",
        F.coalesce("issued", F.lit(0).cast("decimal(30,6)")).alias("issued"),
        F.coalesce("bought_back", F.lit(0).cast("decimal(30,6)")).alias("bought_back"),
    )


def outstanding_history(trade: DataFrame, company: DataFrame) -> DataFrame:
    """Per (stock_id, month): issued, bought back and running shares outstanding."""
    f = issuer_flows_by(trade, company, lambda t: F.trunc(F.to_date(t), "month"))
    w = Window.partitionBy("stock_id").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return f.select(
        "stock_id", F.col("period").alias("month"), "issued", "bought_back",
        F.sum(F.col("issued") - F.col("bought_back")).over(w).cast("decimal(30,6)").alias("outstanding"),
    )


def annual_turnover(trade: DataFrame, company: DataFrame) -> DataFrame:
    """Per (stock, year): exchange volume over shares outstanding at year end."""
    iss = issuers(company).select("stock_id")
    vol = (
        unique_trades(trade.filter(F.col("stock_ex_id").isNotNull()), "stock_id", "transaction_time", "shares")
        .groupBy("stock_id", F.year("transaction_time").alias("year"))
        .agg(F.sum("shares").alias("volume"))
        .join(iss, "stock_id", "left_semi")
    )
    net = issuer_flows_by(trade, company, F.year).select(
        "stock_id", F.col("period").alias("year"), (F.col("issued") - F.col("bought_back")).alias("net")
    )
    w = Window.partitionBy("stock_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    both = vol.join(net, ["stock_id", "year"], "full").withColumn(
        "outstanding", F.sum(F.coalesce("net", F.lit(0))).over(w).cast("decimal(30,6)")
    )
    return both.filter(F.col("volume").isNotNull()).select(
        "stock_id",
        F.col("year").cast("int").alias("year"),
        F.col("volume").cast("decimal(30,6)").alias("volume"),
        "outstanding",
        F.when(F.col("outstanding") > 0, F.col("volume").cast("double") / F.col("outstanding").cast("double")).alias(
            "turnover"
        ),
    )


def authorization_breaches(m: Market) -> DataFrame:
    """Issuer sales that left outstanding above the authorization valid then, or had none.

    The running outstanding per stock is a sum over (transaction_time, trade_id) order,
    done per day bucket plus a prefix over days, so a hot stock is not one task.
    """
    u = unique_trades(m.trade, "stock_id", "transaction_time", "shares", "buyer_id", "seller_id")
    iss = issuers(m.company).select("stock_id", "issuer_id")
    own = u.join(iss, "stock_id").filter(
        (F.col("seller_id") == F.col("issuer_id")) | (F.col("buyer_id") == F.col("issuer_id"))
    )
    delta = F.when(F.col("seller_id") == F.col("issuer_id"), F.col("shares")).otherwise(0) - F.when(
        F.col("buyer_id") == F.col("issuer_id"), F.col("shares")
    ).otherwise(0)
    own = own.withColumn("_delta", delta).withColumn("_day", F.to_date("transaction_time"))
    days = own.groupBy("stock_id", "_day").agg(F.sum("_delta").alias("_day_net"))
    before = days.withColumn(
        "_before",
        F.coalesce(
            F.sum("_day_net").over(
                Window.partitionBy("stock_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_day_net")
    within = Window.partitionBy("stock_id", "_day").orderBy("transaction_time", "trade_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sales = (
        own.withColumn("_within", F.sum("_delta").over(within))
        .join(before, ["stock_id", "_day"])
        .withColumn("outstanding_after", (F.col("_before") + F.col("_within")).cast("decimal(30,6)"))
        .filter(F.col("seller_id") == F.col("issuer_id"))
        .select("trade_id", "stock_id", "transaction_time", "outstanding_after")
    )
    versions = m.shares_authorized.groupBy("stock_id").agg(
        F.collect_list(F.struct("time_start", "time_end", "authorized")).alias("_versions")
    )
    valid = valid_at(F.col("_versions"), F.col("transaction_time"))
    return (
        sales.join(versions, "stock_id", "left")
        .withColumn("authorized", F.array_max(F.transform(valid, lambda v: v.authorized)))
        .filter(F.col("authorized").isNull() | (F.col("outstanding_after") > F.col("authorized")))
        .select("trade_id", "stock_id", "transaction_time", "outstanding_after", "authorized")
    )
