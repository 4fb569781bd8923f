"""Changes and loads leave tables that can be read back, and repeated loads add nothing."""

import pytest

from pyspark.sql import functions as F

from shareledger.operators import changes, ledger, positions, quality
from shareledger.sources.market import load_market, table_path
from shareledger.sources.positions_table import PositionsTable

from .conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_change_log_agrees_with_its_validation_and_adds_only_its_own_rows(spark, root, tmp_path):
    before = load_market(spark, root)
    log = before.change_requests
    fates = {r.request_id: r.reason for r in changes.change_request_validation(before, log).collect()}
    outcome = {r.request_id: r.reason for r in changes.apply_change_requests(before, log).write(str(tmp_path)).collect()}
    assert set(fates) == set(outcome) == {r.request_id for r in log.collect()}
    assert all(outcome[k] in (fates[k], "duplicate_request") for k in fates)
    added = spark.read.parquet(str(tmp_path / "added" / "trade.parquet"))
    after = load_market(spark, root, str(tmp_path))
    assert 0 < added.count() == after.trade.count() - before.trade.count()


def test_a_second_load_adds_no_trade(spark, root, tmp_path):
    m = load_market(spark, root)
    first = quality.ingest_trades(m, str(tmp_path)).count()
    assert first == quality.trade_ingest(m).count()
    assert quality.ingest_trades(m, str(tmp_path)).count() == first
    assert spark.read.parquet(table_path(str(tmp_path), "quarantine")).count() == quality.trade_quarantine(m).count()


def test_a_mistyped_column_is_refused(spark, tmp_path):
    spark.createDataFrame([("1", "Company")], "shareholder_id string, type string").write.parquet(
        table_path(str(tmp_path), "shareholder")
    )
    with pytest.raises(Exception, match="shareholder"):
        load_market(spark, str(tmp_path)).shareholder


def test_names_that_collide(spark):
    companies = spark.createDataFrame(
        [(1, "Alder  Co"), (2, "ALDER CO"), (3, "Birch"), (4, "Birch"), (5, "Cedar")], "company_id long, name string"
    )
    assert {tuple(r) for r in quality.company_name_collisions(companies).collect()} == {
        ("alder co", 2, 2, 1), ("birch", 2, 1, 3),
    }
    people = spark.createDataFrame(
        [(1, "Ana", "Ito"), (2, " ana", "ITO "), (3, "Bo", "Kerr")], "direct_holder_id long, first_name string, last_name string"
    )
    assert [tuple(r) for r in quality.direct_holder_duplicates(people).collect()] == [("ana", "ito", 2, 1, 2)]


def test_tables_are_views(spark, root):
    load_market(spark, root).register_views(["place"])
    assert spark.table("place").count() == 300


def test_more_trades_take_more_tasks(spark, root, tmp_path, monkeypatch):
    m = load_market(spark, root)
    expected = {tuple(r) for r in positions.shareholder_positions(m).collect()}
    trades = m.trade.count()
    monkeypatch.setattr(ledger, "ROWS_A_TASK", trades // 20)
    assert quality.trade_ingest(m).rdd.getNumPartitions() >= 20
    table = PositionsTable(spark, str(tmp_path))
    early = F.col("transaction_time") < "2024-01-01"
    table.merge(m.trade.filter(early))
    table.merge(m.trade.filter(~early))
    table.merge(m.trade.filter(~early))
    now = table.positions(m.shareholder, m.company)
    rows = now.collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    # a task writes a file
    assert len(spark.read.parquet(str(tmp_path / "nets" / "batch=1")).inputFiles()) >= 20
