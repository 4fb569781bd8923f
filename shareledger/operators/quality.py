"""Data quality: ledger ingest checks, snapshot integrity, duplicate names.

Ledger checks run over one row per ``trade_id``; the same aggregate that removes
repeated deliveries also counts them, so integrity counting costs one shuffle of the
ledger plus lookups against the (much smaller) registry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.rules import first_failure
from ..functions.text import name_key
from ..session import Scratch
from ..sources.market import Market, table_path
from ..sources.schema import TRADE
from .ledger import dealt

TRADE_COLUMNS = [f.name for f in TRADE.fields]

#: what a trade refers to: name, kind of id, column
REFERENCES = [("stock", "stock", "stock_id"), ("exchange", "exchange", "stock_ex_id"), ("buyer", "party", "buyer_id"), ("seller", "party", "seller_id")]

QUARANTINE = T.StructType([T.StructField("trade_id", T.LongType()), T.StructField("reason", T.StringType())])


def unknown_ids(m: Market, trades: DataFrame) -> DataFrame:
    """(role, id): stocks, exchanges and parties that ``trades`` name but the registry lacks, as a written table.

    Only distinct ids meet the registry, so whole trades are not shuffled for it.
    """
    known = {
        "stock": m.company.select(F.col("stock_id").alias("id")),
        "exchange": m.stock_exchange.select(F.col("stock_ex_id").alias("id")),
        "party": m.shareholder.select(F.col("shareholder_id").alias("id")),
    }
    named = trades.select(F.inline(F.array(*[
        F.struct(F.lit(role).alias("role"), F.col(column).alias("id")) for _, role, column in REFERENCES
    ]))).distinct()
    registry = reduce(DataFrame.unionByName, [ids.withColumn("role", F.lit(role)) for role, ids in known.items()])
    return Scratch(m.spark, "unknown-ids").settle(named.filter("id is not null").join(registry, ["role", "id"], "left_anti"))


def _with_unknown(m: Market, trades: DataFrame) -> DataFrame:
    """``trades`` with a flag for each of ``REFERENCES`` that leads nowhere, else NULL."""
    unknown = unknown_ids(m, trades)
    for name, role, column in REFERENCES:
        ids = unknown.filter(F.col("role") == role).select(F.col("id").alias(column), F.lit(True).alias(f"_no_{name}"))
        trades = trades.join(ids, column, "left")
    return trades


def checked_trades(m: Market, trades: DataFrame | None = None) -> DataFrame:
    """Every row of ``trades`` (default: the ledger) with ``reason``: the first ingest rule it breaks, or NULL.

    Rules in order: shares above zero, stock of some company, exchange NULL or known,
    buyer and seller each NULL or a known shareholder.
    """
    rows = _with_unknown(m, trades if trades is not None else m.trade)
    known = [(f"unknown_{name}", F.col(f"_no_{name}").isNull()) for name, *_ in REFERENCES]
    return rows.select(*TRADE_COLUMNS, first_failure([("non_positive_shares", F.col("shares") > 0), *known]).alias("reason"))


def _valid(checked: DataFrame, n: int) -> DataFrame:
    return dealt(checked.filter("reason is null").select(*TRADE_COLUMNS), n, "trade_id").dropDuplicates(["trade_id"])


def _invalid(checked: DataFrame) -> DataFrame:
    return checked.filter("reason is not null").select("trade_id", "reason").dropDuplicates(["trade_id"])


def trade_ingest(m: Market, trades: DataFrame | None = None) -> DataFrame:
    """Trades that pass every ingest rule, one row per trade_id, columns unchanged."""
    trades = trades if trades is not None else m.trade
    return _valid(checked_trades(m, trades), trades.count())


def trade_quarantine(m: Market, trades: DataFrame | None = None) -> DataFrame:
    """(trade_id, reason) of every distinct trade that fails an ingest rule."""
    return _invalid(checked_trades(m, trades))


def ingest_trades(m: Market, folder: str) -> DataFrame:
    """Add the market's trades to the ledger in ``folder``; returns that ledger.

    Valid trades go to ``trade``, the others with their reason to ``quarantine``. Ids that
    either table already holds are skipped, so a load can be repeated or resumed after a stop.
    """
    checked = checked_trades(m)
    for name, rows, schema in [("trade", _valid(checked, m.trade.count()), TRADE), ("quarantine", _invalid(checked), QUARANTINE)]:
        path = table_path(folder, name)
        m.spark.createDataFrame([], schema).write.mode("append").parquet(path)
        known = m.spark.read.schema(schema).parquet(path).select("trade_id")
        rows.join(known, "trade_id", "left_anti").select(*schema.names).write.mode("append").parquet(path)
    return m.spark.read.schema(TRADE).parquet(table_path(folder, "trade"))


def snapshot_validation(m: Market) -> DataFrame:
    """(table_name, rule, violations): one row per integrity rule, zero counts included."""
    pair = ["stock_id", "stock_ex_id"]
    traded = m.trade.select(*pair).distinct().join(m.stock_exchange, "stock_ex_id", "left_semi")
    unlisted = Scratch(m.spark, "unlisted").settle(traded.join(m.stock_listing, pair, "left_anti")).withColumn("_unlisted", F.lit(True))
    rows = _with_unknown(m, m.trade).join(unlisted, pair, "left")
    broken = {
        "unknown_stock": F.col("_no_stock").isNotNull(),
        "unknown_exchange": F.col("_no_exchange").isNotNull(),
        "unknown_party": F.coalesce("_no_buyer", "_no_seller").isNotNull(),
        "unlisted_exchange": F.col("_unlisted").isNotNull(),
        "non_positive_shares": F.col("shares") <= 0,
    }
    # copies of a trade are identical, so only its id and the rules it breaks are shuffled
    per_id = rows.select("trade_id", *[flag.alias(rule) for rule, flag in broken.items()]).groupBy("trade_id").agg(
        (F.count(F.lit(1)) > 1).alias("repeated_trade_id"), *[F.max(rule).alias(rule) for rule in broken]
    )
    trade_counts = per_id.agg(*[F.count_if(rule).alias(rule) for rule in ("repeated_trade_id", *broken)])
    trade_rows = trade_counts.select(
        F.inline(F.array(*[
            F.struct(F.lit("trade").alias("table_name"), F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
            for r in trade_counts.columns
        ]))
    )

    def count_row(table: str, rule: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
        )

    open_auth = m.shares_authorized.filter(F.col("time_end").isNull())
    company_stocks = m.company.filter(F.col("stock_id").isNotNull()).select("stock_id").distinct()
    typed = m.shareholder.select("shareholder_id", "type")
    subtypes = m.company.select(F.col("company_id").alias("shareholder_id"), F.lit("Company").alias("type")).unionByName(
        m.direct_holder.select(F.col("direct_holder_id").alias("shareholder_id"), F.lit("Direct_Holder").alias("type"))
    )
    others = [
        count_row("shares_authorized", "multiple_open",
                  open_auth.groupBy("stock_id").count().filter(F.col("count") > 1)),
        count_row("shares_authorized", "missing_open",
                  company_stocks.join(open_auth.select("stock_id"), "stock_id", "left_anti")),
        count_row("stock_price", "multiple_open",
                  m.stock_price.filter(F.col("time_end").isNull()).groupBy("stock_id", "stock_ex_id").count()
                  .filter(F.col("count") > 1)),
        count_row("company", "duplicate_name",
                  m.company.groupBy("name").count().filter(F.col("count") > 1)),
        count_row("shareholder", "missing_subtype", typed.join(subtypes, ["shareholder_id", "type"], "left_anti")),
        count_row("place", "duplicate_place",
                  m.place.groupBy("city", "country").agg(F.count_distinct("place_id").alias("n")).filter(F.col("n") > 1)),
    ]
    out = trade_rows
    for o in others:
        out = out.unionByName(o)
    return out


def company_name_collisions(company: DataFrame) -> DataFrame:
    """Normalized company names held by two or more companies."""
    keyed = company.select("company_id", "name", name_key(F.col("name")).alias("name_key"))
    return (
        keyed.groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("companies"),
            F.count_distinct(F.coalesce(F.col("name"), F.lit(""))).alias("raw_variants"),
            F.min("company_id").alias("min_company_id"),
        )
        .filter(F.col("companies") >= 2)
    )


def direct_holder_duplicates(direct_holder: DataFrame) -> DataFrame:
    """(first_key, last_key) groups of two or more persons with the same normalized names."""
    keyed = direct_holder.select(
        "direct_holder_id",
        name_key(F.col("first_name")).alias("first_key"),
        name_key(F.col("last_name")).alias("last_key"),
    )
    return (
        keyed.groupBy("first_key", "last_key")
        .agg(
            F.count(F.lit(1)).alias("holders"),
            F.min("direct_holder_id").alias("min_holder_id"),
            F.max("direct_holder_id").alias("max_holder_id"),
        )
        .filter(F.col("holders") >= 2)
    )
