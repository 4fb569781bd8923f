"""Physical plans have the shape the library is written for."""

import contextlib
import io

import pytest

from shareledger.operators import actions, positions
from shareledger.operators.registry import requests_of
from shareledger.plans import jobs
from shareledger.sources.market import load_market

from .conftest import data_dir

CORE = [
    "direct_holder_stakes", "institutional_stakes", "large_trades",
    "top_trades_by_value", "most_traded_stocks", "top_stocks_per_exchange", "round_trip_trades", "late_bookings",
    "price_at_trade_time", "authorization_breaches", "top_holders_per_stock", "daily_vwap", "market_value_history",
    "major_holding_crossings", "sale_cost_basis",
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


#: results that their jobs write before returning them
WRITTEN = {
    "shareholder_positions": positions.shareholder_positions,
    "stock_stats": positions.stock_stats,
    "split_stocks": lambda m: actions.split_stocks(m, requests_of(m.change_requests, "split_stock")).outcome,
}


@pytest.mark.parametrize("name", [*CORE, *WRITTEN])
def test_no_cartesian_or_python(spark, name):
    root = data_dir("sf0.001")
    text = plan(WRITTEN[name](load_market(spark, root)) if name in WRITTEN else getattr(jobs, name)(spark, root))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in text, f"{name} plans {bad}"


def test_ledger_scan_is_pruned(spark):
    text = plan(positions.shareholder_positions(load_market(spark, data_dir("sf0.001"))))
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "trade_id" in line]
    assert scans and all("price_total" not in s and "transaction_time" not in s for s in scans)


def test_threshold_reaches_the_scan(spark):
    text = plan(jobs.large_trades(spark, data_dir("sf0.001")))
    assert "GreaterThan(shares,50000" in text.replace(" ", "")


def test_top_k_is_limited_before_the_shuffle(spark):
    text = plan(jobs.top_holders_per_stock(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_short_lines_are_shuffled_once(spark):
    text = plan(jobs.sale_cost_basis(spark, data_dir("sf0.001")))
    shuffled = {line for line in text.splitlines() if "hashpartitioning(shareholder_id" in line}
    assert len(shuffled) == 1, shuffled


def test_positions_meet_their_holders_once(spark):
    with_names = jobs.direct_holder_stakes, jobs.institutional_stakes
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for registries too large to copy to every task
    try:
        texts = [plan(job(spark, data_dir("sf0.001"))) for job in with_names]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for text in texts:
        # positions, the registry and the names; a fourth would be the positions once more
        assert len([line for line in text.splitlines() if "hashpartitioning(shareholder_id" in line]) <= 3
