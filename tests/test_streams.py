"""Streams survive restarts and redeliveries: staged files, two runs, same result as batch."""

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shareledger.operators import positions as P
from shareledger.operators import reports as R
from shareledger.operators import trading as TR
from shareledger.reference_sql import reference_sql
from shareledger.sources.market import load_market
from shareledger.sources.positions_table import PositionsTable
from shareledger.sources.schema import TRADE
from shareledger.streaming import streams as ST

from .compare import assert_same, duck_rows
from .conftest import data_dir


@pytest.fixture(scope="module")
def staged(spark):
    """The small ledger split into four files in trade_id order, plus a file of redeliveries."""
    root = data_dir("sf0.001")
    trade = spark.read.schema(TRADE).parquet(os.path.join(root, "trade.parquet"))
    parts = tempfile.mkdtemp(prefix="shareledger-parts-")
    bounds = trade.approxQuantile("trade_id", [0.25, 0.5, 0.75], 0.0)
    edges = [None, *bounds, None]
    files = []
    for i in range(4):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("trade_id") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("trade_id") <= edges[i + 1])
        out = os.path.join(parts, f"part{i}")
        trade.filter(cond).coalesce(1).write.parquet(out)
        files.append(out)
    redelivered = os.path.join(parts, "again")
    trade.filter(F.col("trade_id") % 7 == 0).coalesce(1).write.parquet(redelivered)
    return root, files + [redelivered]


def _land(files, landing):
    """Copy each staged part into the landing folder as one trade file."""
    for f in files:
        src = [p for p in os.listdir(f) if p.endswith(".parquet")][0]
        name = f"trade-{os.path.basename(f)}.parquet"
        with open(os.path.join(f, src), "rb") as a, open(os.path.join(landing, name), "wb") as b:
            b.write(a.read())


def _two_runs(spark, staged, start):
    root, files = staged
    landing = tempfile.mkdtemp(prefix="shareledger-landing-")
    run = ST.StreamRun.under(tempfile.mkdtemp(prefix="shareledger-run-"))
    _land(files[:2], landing)
    start(landing, run)
    _land(files[2:], landing)
    start(landing, run)
    return root, run


def test_positions_stream_restart(spark, staged):
    root, run = _two_runs(spark, staged, lambda landing, run: ST.positions_stream(spark, landing, run, files_per_batch=1))
    m = load_market(spark, root)
    assert_same(ST.read_positions(m, run).collect(), P.shareholder_positions(m).collect())


def test_daily_volume_stream_restart(spark, staged):
    root, run = _two_runs(spark, staged, lambda landing, run: ST.daily_volume_stream(spark, landing, run, 1))
    m = load_market(spark, root)
    assert_same(ST.read_snapshot(spark, run, ST.DAILY).collect(), TR.daily_stock_volume(m.trade).collect())


def test_hourly_stream_restart(spark, staged):
    root, run = _two_runs(spark, staged, lambda landing, run: ST.exchange_hourly_stream(spark, landing, run, 1))
    expected = duck_rows(root, reference_sql()["exchange_hourly_stream"])
    assert_same(ST.read_snapshot(spark, run, ST.HOURLY).collect(), expected)


STREAMS = {"positions": ST.positions_stream, "daily": ST.daily_volume_stream, "sessions": ST.holder_sessions_stream}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_state_is_kept_in_tables(spark, tmp_path, name):
    trades = [(i, 1, datetime(2024, 1, 1, i), Decimal(5), None, None, 7, 8) for i in (1, 2, 2)]
    spark.createDataFrame(trades, TRADE).write.parquet(str(tmp_path / "landing" / "trade.parquet"))
    run = ST.StreamRun.under(str(tmp_path / "run"))
    STREAMS[name](spark, str(tmp_path / "landing"), run)
    assert not os.path.exists(os.path.join(run.checkpoint, "state"))  # a state store holds every key on one executor
    assert os.path.exists(os.path.join(run.checkpoint, "trade_ids"))


def test_merged_positions_match_the_whole_ledger(spark, tmp_path):
    m = load_market(spark, data_dir("odd"))
    table = PositionsTable(spark, str(tmp_path))
    part = F.pmod(F.xxhash64("trade_id"), F.lit(3))
    for batch in (m.trade.filter(part == 0), m.trade.filter(part <= 1), m.trade.filter(part <= 1), m.trade.filter(part == 2)):
        table.merge(batch)
    assert_same(table.positions(m.shareholder, m.company).collect(), P.shareholder_positions(m).collect())


def test_alerts_stream_restart(spark, staged):
    m = load_market(spark, staged[0])
    root, run = _two_runs(spark, staged, lambda landing, run: ST.large_trade_alerts_stream(m, landing, run, files_per_batch=1))
    assert_same(ST.read_alerts(spark, run).collect(), R.large_trades(m).collect())


def test_sessions_stream_restart(spark, staged):
    root, run = _two_runs(spark, staged, lambda landing, run: ST.holder_sessions_stream(spark, landing, run, 1))
    expected = duck_rows(root, reference_sql()["holder_trading_sessions"])
    assert_same(ST.read_snapshot(spark, run, ST.SESSIONS).collect(), expected)
