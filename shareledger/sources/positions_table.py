"""The positions table, kept current by merging batches of new trades.

The table stores, per (shareholder, stock), the net of all merged trades, and the
ids of the trades already merged. Merging a batch touches only the pairs its trades
move: deltas are added, pairs reaching zero are deleted, new pairs are inserted.
Each merge writes only the pairs and ids that it brings. It becomes current once both are
written, so a merge interrupted and run again, or run twice, counts no trade twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ledger import dealt
from ..operators.positions import changed_positions, present_positions
from ..streaming.sinks import ChangeTable

NET = T.StructType([
    T.StructField("shareholder_id", T.LongType()), T.StructField("stock_id", T.LongType()),
    T.StructField("net", T.DecimalType(20, 6)),
])
IDS = T.StructType([T.StructField("trade_id", T.LongType())])


class PositionsTable:
    """Net positions plus the ids of the trades merged into them."""

    def __init__(self, spark: SparkSession, path: str):
        self.nets = ChangeTable(spark, os.path.join(path, "nets"), NET)
        self.ids = ChangeTable(spark, os.path.join(path, "merged_ids"), IDS, keys=1)

    def version(self) -> int:
        """The number of the last complete merge."""
        return self.nets.changes().agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]

    def merge(self, trades: DataFrame) -> int:
        """Merge ``trades`` (repeated deliveries allowed) and return the new version number."""
        version = self.version() + 1
        seen = self.ids.changes(below=version).select("trade_id")
        n = max(trades.count(), seen.count())  # either side may be the larger one
        fresh = dealt(trades, n, "trade_id").join(seen, "trade_id", "left_anti")
        # The nets make a merge current. After a stop between the two writes the same version is
        # made again, from the ids before it.
        self.ids.write(fresh.select("trade_id").distinct(), version)
        self.nets.write(changed_positions(lambda pairs: self.nets.read(version, of=pairs), fresh, n), version)
        return version

    def positions(self, shareholder: DataFrame, company: DataFrame) -> DataFrame:
        return present_positions(self.nets.read(), shareholder, company)
