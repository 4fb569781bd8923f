"""Value at risk by historical simulation: every past month's price moves on today's holdings."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import Scratch
from ..sources.market import Market
from .prices import market_value_history, position_values

#: monthly results that one task adds up at a time
TASK_BYTES = 1 << 27


def _replay(months: int, worst: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    # defined inside, so that it travels to the workers by value
    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Holdings in order of stock, each stock's moves before its holdings, to one row per holder."""
        place: dict[int, int] = {}
        values, results = np.zeros(1024), np.zeros((1024, months))
        moved, at, moves = None, None, None
        for batch in batches:
            stocks, is_move = batch["stock_id"].to_numpy(), batch["moves"].notna().to_numpy()
            starts = np.flatnonzero(np.r_[True, (stocks[1:] != stocks[:-1]) | is_move[:-1]]) if len(batch) else []
            for a, b in zip(starts, [*starts[1:], len(batch)]):
                if is_move[a]:
                    moved, at, moves = stocks[a], np.asarray(batch["months"].iloc[a]), np.asarray(batch["moves"].iloc[a])
                    continue
                rows = np.array([place.setdefault(h, len(place)) for h in batch["shareholder_id"].iloc[a:b].astype("int64").tolist()])
                while len(place) > len(values):
                    values, results = np.r_[values, np.zeros_like(values)], np.r_[results, np.zeros_like(results)]
                value = batch["value_base"].to_numpy()[a:b]
                np.add.at(values, rows, value)
                if moved == stocks[a]:
                    np.add.at(results, (rows[:, None], at[None, :]), value[:, None] * moves[None, :])
        holders = np.fromiter(place, np.int64, len(place))
        for a in range(0, len(holders), 10000):
            some = slice(a, min(a + 10000, len(holders)))
            low = np.sort(results[some], axis=1)[:, :worst]
            risk, shortfall = (0.0 - low[:, -1], 0.0 - low.mean(axis=1)) if worst else (None, None)
            yield pd.DataFrame({"shareholder_id": holders[some], "portfolio_value": values[some], "value_at_risk": risk, "expected_shortfall": shortfall})

    return replay


def holder_value_at_risk(m: Market, one_in: int = 20) -> DataFrame:
    """Per shareholder: portfolio value, and the loss in the worst ``1 / one_in`` of past months.

    ``value_at_risk`` is the mildest loss among those months, ``expected_shortfall`` their mean;
    gains are negative and both are NULL without a past month. A price that is missing, or that
    follows a missing or zero one, counts as unmoved. Holders are dealt to tasks, and each task
    gets the moves of the stocks that its holders have, so holdings are never multiplied by months.
    """
    scratch = Scratch(m.spark, "value-at-risk")
    history = scratch.settle(market_value_history(m).select("stock_id", "month", "price_base"))
    number = F.year("month") * 12 + F.month("month")
    first, count = history.agg(F.min(number), F.count_distinct("month")).first()
    months = max(count - 1, 0)
    move = F.col("price_base") / F.nullif(F.lag("price_base").over(Window.partitionBy("stock_id").orderBy("month")), F.lit(0.0)) - 1
    moves = (
        history.select("stock_id", (number - F.lit(first) - 1).alias("at"), move.alias("move")).filter("move <> 0")
        .groupBy("stock_id").agg(F.collect_list(F.struct("at", "move")).alias("moved"))
        .select("stock_id", F.col("moved.at").alias("months"), F.col("moved.move").alias("moves"))
    )
    held = scratch.settle(position_values(m).filter("value_base is not null").select("shareholder_id", "stock_id", "value_base"))
    holders = held.agg(F.approx_count_distinct("shareholder_id")).first()[0]
    tasks = max(m.spark.sparkContext.defaultParallelism, math.ceil(holders * months * 8 / TASK_BYTES))
    dealt = held.withColumn("task", F.pmod(F.xxhash64("shareholder_id"), F.lit(tasks)).cast("int"))
    needed = dealt.select("task", "stock_id").distinct().join(moves, "stock_id")
    together = dealt.unionByName(needed, allowMissingColumns=True).repartitionById(tasks, "task")
    return together.sortWithinPartitions("stock_id", F.col("shareholder_id").asc_nulls_first()).drop("task").mapInPandas(
        _replay(months, math.ceil(months / one_in)),
        "shareholder_id long, portfolio_value double, value_at_risk double, expected_shortfall double",
    )
