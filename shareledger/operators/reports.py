"""Ownership and trading reports over a market snapshot.

Every report aggregates the ledger before joining it to the registry, so joins see
per-stock or per-position rows rather than per-trade rows. Top-1 reports return all
ties: they filter on a maximum computed as a scalar subquery (a partial and final
aggregate), never on ``limit(1)``. Per-group maxima are aggregated and joined back
rather than ranked in a window, so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import percent
from ..functions.text import month_minutes_text, timestamp_text
from ..sources.market import Market
from .ledger import exchange_rates, flows, issuers, unique_trades
from .positions import net_positions, present_positions, shareholder_positions, stock_stats


def authorized_utilization(m: Market) -> DataFrame:
    """Per stock statistics row: issuer name and outstanding as a percentage of authorized."""
    return stock_stats(m).join(issuers(m.company), "stock_id").select(
        F.col("issuer_name").alias("name"),
        "current_authorized",
        "total_outstanding",
        percent(F.col("total_outstanding"), F.col("current_authorized")).alias("percentage_ao"),
    )


def direct_holder_stakes(m: Market) -> DataFrame:
    """Each person's position per stock as a percentage of outstanding and of authorized.

    Ordered by last name, first name and issuer name, NULLs last.
    """
    people = m.direct_holder.select(
        F.col("direct_holder_id").alias("shareholder_id"), "first_name", "last_name"
    )
    return (
        shareholder_positions(m, of=people)
        .join(stock_stats(m), "stock_id")
        .join(issuers(m.company), "stock_id")
        .select(
            "first_name",
            "last_name",
            F.col("issuer_name").alias("name"),
            "shares",
            percent(F.col("shares"), F.col("total_outstanding")).alias("p_holder_share_outstanding"),
            percent(F.col("shares"), F.col("current_authorized")).alias("p_holder_share_authorized"),
        )
        .orderBy(
            F.asc_nulls_last("last_name"), F.asc_nulls_last("first_name"), F.asc_nulls_last("name")
        )
    )


def institutional_stakes(m: Market) -> DataFrame:
    """Company holdings in other companies' stock, as percentages; equal names are dropped."""
    holders = m.company.select(F.col("company_id").alias("shareholder_id"), F.col("name").alias("name_holder"))
    return (
        shareholder_positions(m, of=holders)
        .filter(F.col("type") == "Company")
        .join(issuers(m.company).select("stock_id", F.col("issuer_name").alias("name_company")), "stock_id")
        .join(stock_stats(m), "stock_id")
        .filter(F.col("name_holder") != F.col("name_company"))
        .select(
            "name_holder",
            "name_company",
            "shares",
            percent(F.col("shares"), F.col("total_outstanding")).alias("p_holder_share_outstanding"),
            percent(F.col("shares"), F.col("current_authorized")).alias("p_holder_share_authorized"),
        )
        .orderBy(F.asc_nulls_last("name_holder"), F.asc_nulls_last("name_company"))
    )


def large_trades(m: Market, min_shares: int = 50000) -> DataFrame:
    """Listed exchange trades of more than ``min_shares`` shares, with symbols and issuer."""
    big = unique_trades(
        m.trade.filter((F.col("shares") > min_shares) & F.col("stock_ex_id").isNotNull()),
        "stock_id", "stock_ex_id", "shares", "price_total",
    )
    ex = m.stock_exchange.select("stock_ex_id", F.col("symbol").alias("stock_exchange_symbol"), "currency_id")
    cur = m.currency.select("currency_id", "symbol")
    return (
        big.join(ex, "stock_ex_id")
        .join(issuers(m.company).select("stock_id", F.col("issuer_name").alias("company_name")), "stock_id")
        .join(m.stock_listing.select("stock_id", "stock_ex_id", "stock_symbol"), ["stock_id", "stock_ex_id"])
        .join(cur, "currency_id")
        .select("trade_id", "stock_symbol", "company_name", "stock_exchange_symbol", "shares", "price_total", "symbol")
    )


def last_trade_per_listing(m: Market, per_exchange: bool = False, literal: bool = False) -> DataFrame:
    """Per (exchange name, ticker): the latest trade time of the listed stock, as text.

    By default a listing sees its stock's trades anywhere, off exchange included. With
    ``per_exchange`` only trades on the listing's own exchange count. With ``literal`` each
    time is first formatted with the month in the minutes' place and the greatest text wins.
    """
    keys = ["stock_id", "stock_ex_id"] if per_exchange else ["stock_id"]
    t = m.trade.filter(F.col("stock_ex_id").isNotNull()) if per_exchange else m.trade
    value = month_minutes_text(F.col("transaction_time")) if literal else F.col("transaction_time")
    last = t.groupBy(*keys).agg(F.max(value).alias("_last"))
    listings = m.stock_listing.select("stock_id", "stock_ex_id", "stock_symbol").join(
        m.stock_exchange.select("stock_ex_id", "name"), "stock_ex_id", "left"
    )
    out = listings.join(last, keys, "left").groupBy("name", "stock_symbol").agg(F.max("_last").alias("_last"))
    text = F.col("_last") if literal else timestamp_text(F.col("_last"))
    return out.select("name", "stock_symbol", text.alias("last_trade_time")).orderBy(
        F.asc_nulls_last("name"), F.asc_nulls_last("stock_symbol")
    )


def largest_trades(m: Market) -> DataFrame:
    """Exchange trades with the greatest share count over all exchange trades; all ties."""
    on_ex = m.trade.filter(F.col("stock_ex_id").isNotNull())
    top = on_ex.agg(F.max("shares")).scalar()
    winners = unique_trades(on_ex.filter(F.col("shares") == top), "stock_id", "stock_ex_id", "shares")
    return (
        winners.join(m.stock_exchange.select("stock_ex_id"), "stock_ex_id", "left_semi")
        .join(issuers(m.company), "stock_id")
        .select("trade_id", F.col("issuer_name").alias("name"), "shares")
    )


def trade_values(m: Market, to_currency: int = 1) -> DataFrame:
    """Priced trades on known exchanges with ``currency_id`` and the value in ``to_currency``.

    ``value_base`` is exact (``decimal(31,8)``) and NULL when the rate is missing.
    """
    rates = exchange_rates(m.stock_exchange, m.conversion, to_currency)
    priced = m.trade.filter(F.col("price_total").isNotNull() & F.col("stock_ex_id").isNotNull()).select(
        "trade_id", "stock_id", "stock_ex_id", "price_total"
    )
    return priced.join(F.broadcast(rates), "stock_ex_id").select(
        "trade_id",
        "stock_id",
        "stock_ex_id",
        "currency_id",
        "price_total",
        (F.col("price_total") * F.col("rate")).cast("decimal(31,8)").alias("value_base"),
    )


def top_trades_by_value(m: Market, to_currency: int = 1) -> DataFrame:
    """Trades of the greatest value in ``to_currency``, unrounded; all ties."""
    valued = trade_values(m, to_currency).filter(F.col("value_base").isNotNull())
    top = valued.agg(F.max("value_base")).scalar()
    return (
        valued.filter(F.col("value_base") == top)
        .select("trade_id", "stock_id", F.col("value_base").alias("us_price"))
        .distinct()
    )


def most_traded_stocks(m: Market) -> DataFrame:
    """Issuers of the stocks with the greatest volume over trades with a seller; all ties."""
    vol = (
        unique_trades(m.trade.filter(F.col("seller_id").isNotNull()), "stock_id", "shares")
        .groupBy("stock_id")
        .agg(F.sum("shares").alias("volume"))
    )
    top = vol.agg(F.max("volume")).scalar()
    return (
        vol.filter(F.col("volume") == top)
        .join(issuers(m.company), "stock_id")
        .select(F.col("issuer_name").alias("name"), F.col("volume").cast("decimal(20,6)").alias("shares"))
    )


def top_stocks_per_exchange(m: Market) -> DataFrame:
    """Per exchange, the stocks with the greatest volume there (all ties), if listed there."""
    vol = (
        unique_trades(m.trade.filter(F.col("stock_ex_id").isNotNull()), "stock_id", "stock_ex_id", "shares")
        .groupBy("stock_ex_id", "stock_id")
        .agg(F.sum("shares").alias("volume"))
        .filter(F.col("volume").isNotNull())
    )
    best = vol.groupBy("stock_ex_id").agg(F.max("volume").alias("volume"))
    return (
        vol.join(best, ["stock_ex_id", "volume"], "left_semi")
        .join(m.stock_listing.select("stock_id", "stock_ex_id", "stock_symbol"), ["stock_id", "stock_ex_id"])
        .join(m.stock_exchange.select("stock_ex_id", "name"), "stock_ex_id")
        .select("name", "stock_symbol", F.col("volume").cast("decimal(20,6)").alias("shares"))
        .orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("stock_symbol"))
    )


def exchange_ids(m: Market, exchange_name: str) -> list[int]:
    """Ids of the exchanges with this exact name; a bounded lookup (at most two rows read)."""
    rows = m.stock_exchange.filter(F.col("name") == exchange_name).select("stock_ex_id").limit(2).collect()
    return [r[0] for r in rows]


def exchange_trade_companies(m: Market, exchange_name: str) -> DataFrame:
    """Issuer name and stock of every trade on the named exchange, one row per trade.

    An unknown name gives no rows; a name held by several exchanges is an error.
    """
    ids = exchange_ids(m, exchange_name)
    if len(ids) > 1:
        raise ValueError(f"exchange name {exchange_name!r} is ambiguous")
    if not ids:
        return m.spark.createDataFrame([], "name string, stock_id bigint")
    on_ex = unique_trades(m.trade.filter(F.col("stock_ex_id") == ids[0]), "stock_id")
    return on_ex.join(issuers(m.company), "stock_id").select(F.col("issuer_name").alias("name"), "stock_id")


def companies_with_trades(m: Market) -> DataFrame:
    """Every company with a stock, paired with each of its stock's trades (NULLs if none).

    Written as an inner join plus the companies without trades, so the hot stocks on the
    trade side can be split by adaptive skew handling.
    """
    co = m.company.filter(F.col("stock_id").isNotNull()).select("company_id", "name", "stock_id")
    t = unique_trades(m.trade, "stock_id", "shares", "stock_ex_id")
    traded = co.join(t, "stock_id")
    untraded = co.join(m.trade.select("stock_id").distinct(), "stock_id", "left_anti").select(
        "stock_id", "company_id", "name",
        F.lit(None).cast("long").alias("trade_id"),
        F.lit(None).cast("decimal(20,6)").alias("shares"),
        F.lit(None).cast("long").alias("stock_ex_id"),
    )
    cols = ["company_id", "name", "stock_id", "trade_id", "shares", "stock_ex_id"]
    return traded.select(*cols).unionByName(untraded.select(*cols))


def holder_names(m: Market) -> DataFrame:
    """(shareholder_id, holder_name): company name, or 'first last' of a person."""
    companies = m.company.select(F.col("company_id").alias("shareholder_id"), F.col("name").alias("_co"))
    people = m.direct_holder.select(
        F.col("direct_holder_id").alias("shareholder_id"),
        F.concat_ws(" ", F.coalesce("first_name", F.lit("")), F.coalesce("last_name", F.lit(""))).alias("_person"),
    )
    return (
        m.shareholder.select("shareholder_id", "type")
        .join(companies, "shareholder_id", "left")
        .join(people, "shareholder_id", "left")
        .select(
            "shareholder_id",
            F.when(F.col("type") == "Company", F.col("_co")).otherwise(F.col("_person")).alias("holder_name"),
        )
    )


def short_positions(m: Market, positions: DataFrame | None = None) -> DataFrame:
    """Negative positions with holder and issuer names."""
    pos = positions if positions is not None else present_positions(net_positions(flows(m.trade)), m.shareholder, m.company)
    return (
        pos.filter(F.col("shares") < 0)
        .join(holder_names(m), "shareholder_id", "left")
        .join(issuers(m.company).select("stock_id", F.col("issuer_name").alias("company_name")), "stock_id")
        .select("shareholder_id", "type", "holder_name", "stock_id", "company_name", "shares")
    )
