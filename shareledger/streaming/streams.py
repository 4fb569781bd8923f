"""Structured Streaming jobs over the trade ledger read as a stream of Parquet files.

Trades arrive as files matching ``trade*.parquet`` in a landing folder, read with the
declared schema. Every stream first drops repeated deliveries: the ids of all trades that
came before are kept in the checkpoint, so a redelivery is recognised however late it
comes. What is left of a batch is then processed as a table:

* positions, daily volume and hourly exchange volume add the batch's sums to the stored
  ones, and the changed rows go to a ``ChangeTable``;
* large-trade alerts are written to a folder for each batch, which a batch repeated after a
  stop replaces;
* trading sessions are merged per micro-batch: only stored sessions near a new
  trade are re-read and re-sessionized with it, so late trades join or bridge
  sessions correctly.

No watermark is used: the jobs promise results over every row, however late, so no
state may be dropped. Ids and sums are Parquet tables rather than a state store: a store
holds every key in the memory or on the local disk of one executor, while tables are
joined and aggregated with sorts that spill.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import micros
from ..operators.ledger import issuers, legs
from ..session import Scratch
from ..sources.market import Market
from ..sources.schema import TRADE, check_schema
from .sinks import ChangeTable

TRADE_FILES = "trade*.parquet"
SESSION_GAP_SECONDS = 30 * 60


def trade_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The ledger files in ``landing`` as a stream with the declared schema.

    Existing files are checked against the declared schema first, so a missing or
    mistyped column fails the job instead of streaming NULLs.
    """
    pattern = os.path.join(landing, TRADE_FILES)
    try:
        found = spark.read.parquet(pattern).schema
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        found = None  # nothing has landed yet
    if found is not None:
        check_schema(found, TRADE, "trade")
    reader = spark.readStream.schema(TRADE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


@dataclass(frozen=True)
class StreamRun:
    """Where a stream keeps its progress and state, and where it writes."""

    checkpoint: str
    output: str

    @staticmethod
    def under(folder: str) -> StreamRun:
        return StreamRun(os.path.join(folder, "checkpoint"), os.path.join(folder, "output"))


def _run(writer, run: StreamRun, once: bool = True):
    w = writer.option("checkpointLocation", run.checkpoint)
    w = w.trigger(availableNow=True) if once else w
    q = w.start()
    if once:
        q.awaitTermination()
    return q


IDS = T.StructType([T.StructField("trade_id", T.LongType())])


def _new_trades(trades: DataFrame, run: StreamRun, write: Callable[[DataFrame, int], None]):
    """Start a stream that gives ``write`` those trades of each batch that never came before, and the batch's number.

    Only the stored ids within the batch's range are looked up. Trades mostly arrive in the
    order of their ids, so that a batch rarely meets those of earlier ones.
    """
    ids = ChangeTable(trades.sparkSession, os.path.join(run.checkpoint, "trade_ids"), IDS, keys=1)

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = batch
        if batch_id:
            least, most = batch.agg(F.min("trade_id"), F.max("trade_id")).first()
            seen = ids.changes(below=batch_id).filter(F.col("trade_id").between(least, most))
            fresh = batch.join(seen.select("trade_id"), "trade_id", "left_anti")
        write(fresh.dropDuplicates(["trade_id"]), batch_id)
        ids.write(batch.select("trade_id"), batch_id)

    return _run(trades.writeStream.foreachBatch(each), run)


def _keep_sums(table: ChangeTable, sums: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Adds the ``sums`` over the trades of each batch to those that ``table`` holds for the same keys."""

    def write(trades: DataFrame, batch_id: int) -> None:
        new = sums(trades)
        if batch_id:
            new = Scratch(table.spark, "sums").settle(new)
            stored = table.read(batch_id, of=new.select(*table.keys))
            new = new.unionByName(stored).groupBy(*table.keys).agg(*[F.sum(v).alias(v) for v in table.values])
        table.write(new, batch_id)

    return write


# -- positions ------------------------------------------------------------------------------

FLOW_STATE = T.StructType([
    T.StructField("holder_id", T.LongType()), T.StructField("stock_id", T.LongType()),
    T.StructField("bought", T.DecimalType(30, 6)), T.StructField("sold", T.DecimalType(30, 6)),
])


def positions_stream(spark: SparkSession, landing: str, run: StreamRun, files_per_batch: int | None = None):
    """Keep per (holder, stock) bought and sold totals current; returns the started query."""
    trades = trade_stream(spark, landing, files_per_batch).select("trade_id", "stock_id", "shares", "buyer_id", "seller_id")

    def flows(new: DataFrame) -> DataFrame:
        return legs(new).groupBy("holder_id", "stock_id").agg(F.sum("bought").alias("bought"), F.sum("sold").alias("sold"))

    return _new_trades(trades, run, _keep_sums(ChangeTable(spark, run.output, FLOW_STATE), flows))


def read_positions(m: Market, run: StreamRun) -> DataFrame:
    """The positions table (as ``shareholder_positions``) from a positions stream's output."""
    from ..operators.positions import net_positions, present_positions

    flows = ChangeTable(m.spark, run.output, FLOW_STATE).read()
    return present_positions(net_positions(flows), m.shareholder, m.company)


# -- daily volume -----------------------------------------------------------------------------

DAILY = T.StructType([
    T.StructField("stock_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("trades", T.LongType()), T.StructField("shares", T.DecimalType(30, 6)),
    T.StructField("exchange_shares", T.DecimalType(30, 6)),
])


def daily_volume_stream(spark: SparkSession, landing: str, run: StreamRun, files_per_batch: int | None = None):
    """Per (stock, day) trades, shares and exchange shares, late rows counted in their own day."""
    trades = trade_stream(spark, landing, files_per_batch).select("trade_id", "stock_id", "transaction_time", "shares", "stock_ex_id")

    def daily(new: DataFrame) -> DataFrame:
        return new.groupBy("stock_id", F.to_date("transaction_time").alias("day")).agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum("shares").alias("shares"),
            F.coalesce(
                F.sum(F.when(F.col("stock_ex_id").isNotNull(), F.col("shares"))), F.lit(0).cast("decimal(30,6)")
            ).alias("exchange_shares"),
        )

    return _new_trades(trades, run, _keep_sums(ChangeTable(spark, run.output, DAILY), daily))


# -- hourly exchange volume -----------------------------------------------------------------

HOURLY = T.StructType([
    T.StructField("stock_ex_id", T.LongType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()), T.StructField("trades", T.LongType()),
    T.StructField("shares", T.DecimalType(30, 6)),
])


def exchange_hourly_stream(spark: SparkSession, landing: str, run: StreamRun, files_per_batch: int | None = None):
    """Trades and shares per exchange in hourly tumbling windows."""
    trades = (
        trade_stream(spark, landing, files_per_batch).filter(F.col("stock_ex_id").isNotNull())
        .select("trade_id", "stock_ex_id", "transaction_time", "shares")
    )

    def hourly(new: DataFrame) -> DataFrame:
        return (
            new.groupBy("stock_ex_id", F.window("transaction_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("trades"), F.sum("shares").alias("shares"))
            .select(
                "stock_ex_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trades", "shares"
            )
        )

    return _new_trades(trades, run, _keep_sums(ChangeTable(spark, run.output, HOURLY, keys=3), hourly))


# -- large trade alerts -----------------------------------------------------------------------

ALERT_COLUMNS = ["trade_id", "stock_symbol", "company_name", "stock_exchange_symbol", "shares", "price_total", "symbol"]


def large_trade_alerts_stream(
    m: Market, landing: str, run: StreamRun, min_shares: int = 50000, files_per_batch: int | None = None
):
    """Append one alert per listed exchange trade above ``min_shares``; never repeated."""
    trades = trade_stream(m.spark, landing, files_per_batch).filter(
        (F.col("shares") > min_shares) & F.col("stock_ex_id").isNotNull()
    ).select("trade_id", "stock_id", "stock_ex_id", "shares", "price_total")
    ex = m.stock_exchange.select("stock_ex_id", F.col("symbol").alias("stock_exchange_symbol"), "currency_id")

    def alert(new: DataFrame, batch_id: int) -> None:
        alerts = (
            new.join(ex, "stock_ex_id")
            .join(issuers(m.company).select("stock_id", F.col("issuer_name").alias("company_name")), "stock_id")
            .join(m.stock_listing.select("stock_id", "stock_ex_id", "stock_symbol"), ["stock_id", "stock_ex_id"])
            .join(m.currency.select("currency_id", "symbol"), "currency_id")
        )
        alerts.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(os.path.join(run.output, f"batch={batch_id}"))

    return _new_trades(trades, run, alert)


def read_alerts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The alerts of all batches."""
    return spark.read.parquet(run.output).select(*ALERT_COLUMNS)


# -- trading sessions -------------------------------------------------------------------------

SESSIONS = T.StructType([
    T.StructField("holder_id", T.LongType()), T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()), T.StructField("trades", T.LongType()),
])


def _seconds(c) -> F.Column:
    return micros(c) / 1_000_000


def join_sessions(parts: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Sessions whose gaps are within ``gap_seconds`` become one, within each group of ``keys``."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reach = F.max(_seconds(F.col("session_end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(_seconds(F.col("session_start")) > reach + gap_seconds, F.lit(True)).cast("int")
    number = F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return parts.withColumn("opens", opens).withColumn("number", number).groupBy(*keys, "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("trades").cast("long").alias("trades"),
    ).drop("number")


def merge_sessions(table: ChangeTable, gap_seconds: int = SESSION_GAP_SECONDS):
    """A ``foreachBatch`` function adding new (holder, trade) events to stored sessions.

    Only sessions of the batch's holders that come within ``gap_seconds`` of the batch's
    time range for that holder are read again. Events are joined in two levels, first by
    holder and day, then by holder: a day leaves at most as many sessions as it has gaps, so
    no task gets all trades of a busy holder.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        events = batch.select(
            "holder_id", F.col("transaction_time").alias("session_start"),
            F.col("transaction_time").alias("session_end"), F.lit(1).cast("long").alias("trades"),
        )
        by_day = join_sessions(events.withColumn("day", F.to_date("session_start")), ["holder_id", "day"], gap_seconds)
        fresh = Scratch(batch.sparkSession, "sessions").settle(by_day.drop("day"))
        bounds = fresh.groupBy("holder_id").agg(F.min("session_start").alias("_lo"), F.max("session_end").alias("_hi"))
        near = table.read(batch_id, of=bounds.select("holder_id")).join(bounds, "holder_id").filter(
            (_seconds(F.col("session_end")) >= _seconds(F.col("_lo")) - gap_seconds)
            & (_seconds(F.col("session_start")) <= _seconds(F.col("_hi")) + gap_seconds)
        ).drop("_lo", "_hi")
        merged = join_sessions(fresh.unionByName(near), ["holder_id"], gap_seconds).withColumn("deleted", F.lit(False))
        absorbed = near.join(merged, ["holder_id", "session_start"], "left_anti").withColumn("deleted", F.lit(True))
        table.write(merged.unionByName(absorbed), batch_id)

    return merge


def holder_sessions_stream(spark: SparkSession, landing: str, run: StreamRun, files_per_batch: int | None = None):
    """Keep per-holder trading sessions (gaps of at most 30 minutes) current."""
    trades = trade_stream(spark, landing, files_per_batch).select("trade_id", "transaction_time", "buyer_id", "seller_id")
    merge = merge_sessions(ChangeTable(spark, run.output, SESSIONS))

    def add(new: DataFrame, batch_id: int) -> None:
        parties = F.explode(F.array_distinct(F.array("buyer_id", "seller_id"))).alias("holder_id")
        merge(new.select("transaction_time", parties).filter(F.col("holder_id").isNotNull()), batch_id)

    return _new_trades(trades, run, add)


def read_snapshot(spark: SparkSession, run: StreamRun, schema: T.StructType) -> DataFrame:
    return ChangeTable(spark, run.output, schema).read()
