"""Closing the books: raw trades loaded, the change log applied, the resulting holdings published.

The close has three steps, each written to a folder of its own that ends with a mark of
completeness. A close that was stopped goes on after its last complete step, and one that is
complete is only read, so nothing is booked twice. What a stopped step left is never read.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import percent
from ..session import Scratch
from ..sources.market import Market, is_complete, load_market, mark_complete, table_path
from .change_log import apply_in_order
from .ledger import flows, issuers
from .positions import net_positions, open_authorizations, present_positions, stats_from_flows
from .quality import ingest_trades


def once(spark: SparkSession, folder: str, write: Callable[[str], object]) -> str:
    """The folder under ``folder`` where ``write`` ran to its end; it runs now if it never did.

    ``write`` gets a new folder and marks it complete.
    """
    attempt = 0
    while is_complete(spark, begun := os.path.join(folder, f"{attempt}-begun")):
        if is_complete(spark, place := os.path.join(folder, str(attempt))):
            return place
        attempt += 1
    mark_complete(spark, begun)
    write(place := os.path.join(folder, str(attempt)))
    return place


def _load(m: Market, folder: str) -> None:
    ingest_trades(m, folder)
    mark_complete(m.spark, folder)


def _publish(m: Market, folder: str) -> None:
    """Positions, stock statistics and shares outstanding of every issued stock."""
    fl = Scratch(m.spark, "close-flows").settle(flows(m.trade))
    present_positions(net_positions(fl), m.shareholder, m.company).write.parquet(table_path(folder, "shareholder_positions"))
    stats_from_flows(fl, m.company, open_authorizations(m.shares_authorized)).write.parquet(table_path(folder, "stock_stats"))
    by_issuer = fl.join(issuers(m.company).select("stock_id", F.col("issuer_id").alias("holder_id")), ["stock_id", "holder_id"])
    outstanding = (F.col("sold") - F.coalesce("bought", F.lit(0))).cast("decimal(30,6)")
    by_issuer.select("stock_id", outstanding.alias("total_outstanding")).write.parquet(table_path(folder, "outstanding"))
    mark_complete(m.spark, folder)


def close_books(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Close the books over the snapshot in ``root``, in ``folder``; returns who holds what share of each stock.

    Leaves the ledger and the invalid trades in ``ledger``, the changed tables, every request's
    fate and the rejected ones in ``changes``, and the published tables in ``tables``. The new
    snapshot is ``root`` with ``ledger`` and ``changes`` laid over it by ``load_market``.
    """
    step = lambda name, write: once(spark, os.path.join(folder, name), write)
    ledger = step("ledger", lambda place: _load(load_market(spark, root), place))
    loaded = load_market(spark, root, ledger)
    changes = step("changes", lambda place: apply_in_order(loaded, loaded.change_requests).write(place))
    tables = step("tables", lambda place: _publish(load_market(spark, root, ledger, changes), place))
    read = lambda name: spark.read.parquet(table_path(tables, name))
    return read("shareholder_positions").filter("shares is not null").join(read("outstanding"), "stock_id", "left").select(
        "shareholder_id", "type", "stock_id", "shares", "total_outstanding",
        percent(F.col("shares"), F.col("total_outstanding")).alias("p_holder_share_outstanding"),
    )
