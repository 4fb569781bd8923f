"""Exact answers on the hand-sized market (see hand_ledger.py)."""

from collections import Counter
from decimal import Decimal

import pytest

from shareledger.operators import actions as A
from shareledger.operators import positions as P
from shareledger.operators import registry as G
from shareledger.operators import reports as R

from .hand_ledger import AT, hand_market, money, q, rate, request, requests


@pytest.fixture(scope="module")
def m(spark):
    return hand_market(spark)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_positions(m):
    assert rows(P.shareholder_positions(m)) == Counter([
        (1, "Company", 101, None), (1, "Company", 102, q(50000)), (2, "Company", 102, None),
        (4, "Company", 101, q(60000)), (11, "Direct_Holder", 101, q(40000)), (12, "Direct_Holder", 101, q(50000)),
        (12, "Direct_Holder", 102, q(40000)), (13, "Direct_Holder", 102, q(-10000)),
    ])


def test_stock_stats(m):
    assert rows(P.stock_stats(m)) == Counter([(101, q(400000), q(150000)), (102, q(100000), q(80000)), (103, q(50000), None)])


def test_authorized_utilization(m):
    assert rows(R.authorized_utilization(m)) == Counter([
        ("Alder", q(400000), q(150000), money("37.50")), ("Birch", q(100000), q(80000), money("80.00")),
        ("Cedar", q(50000), None, None),
    ])


def test_direct_holder_stakes_in_order(m):
    assert [tuple(r) for r in R.direct_holder_stakes(m).collect()] == [
        ("Ana", "Ito", "Alder", q(40000), money("26.67"), money("10.00")),
        ("Bo", "Kerr", "Alder", q(50000), money("33.33"), money("12.50")),
        ("Bo", "Kerr", "Birch", q(40000), money("50.00"), money("40.00")),
        ("Cy", "Lund", "Birch", q(-10000), money("-12.50"), money("-10.00")),
    ]


def test_institutional_stakes(m):
    assert [tuple(r) for r in R.institutional_stakes(m).collect()] == [
        ("Alder", "Birch", q(50000), money("62.50"), money("50.00")),
        ("Dogwood", "Alder", q(60000), money("40.00"), money("15.00")),
    ]


def test_large_trades_strictly_above(m):
    assert rows(R.large_trades(m)) == Counter([
        (2, "ALD", "Alder", "NYSE", q(60000), money(600000), "USD"),
        (4, "ALDT", "Alder", "TSE", q(60000), money(70000000), "JPY"),
    ])


def test_last_trade_variants(m):
    base = {(r.name, r.stock_symbol): r.last_trade_time for r in R.last_trade_per_listing(m).collect()}
    assert base[("New York Stock Exchange", "ALD")] == "2020-03-05 10:47:09"
    assert base[("London Stock Exchange", "ALDL")] == "2020-03-05 10:47:09"
    assert base[("Tokyo Stock Exchange", "BIR")] == "2020-03-07 15:15:00"
    assert base[("London Stock Exchange", "CED")] is None
    lit = {(r.name, r.stock_symbol): r.last_trade_time for r in R.last_trade_per_listing(m, literal=True).collect()}
    assert lit[("New York Stock Exchange", "ALD")] == "2020-03-05 10:03:50"
    assert lit[("Tokyo Stock Exchange", "BIR")] == "2020-03-07 15:03:00"
    per = {(r.name, r.stock_symbol): r.last_trade_time for r in R.last_trade_per_listing(m, per_exchange=True).collect()}
    assert per[("Tokyo Stock Exchange", "ALDT")] == "2020-02-01 11:00:00"
    assert per[("London Stock Exchange", "ALDL")] is None


def test_top_reports(m):
    assert rows(R.largest_trades(m)) == Counter([(2, "Alder", q(60000)), (4, "Alder", q(60000))])
    assert rows(R.top_trades_by_value(m)) == Counter([(4, 101, Decimal("637000.00000000"))])
    assert rows(R.most_traded_stocks(m)) == Counter([("Alder", q(240000))])
    assert [tuple(r) for r in R.top_stocks_per_exchange(m).collect()] == [
        ("New York Stock Exchange", "ALD", q(80000)),
        ("Tokyo Stock Exchange", "ALDT", q(60000)),
        ("Tokyo Stock Exchange", "BIR", q(60000)),
    ]
    assert rows(R.exchange_trade_companies(m, "New York Stock Exchange")) == Counter({("Alder", 101): 4})
    assert R.exchange_trade_companies(m, "Nowhere").count() == 0


def test_list_stocks(spark, m):
    reqs = requests(spark, *[
        request(1, "list_stock", stock_id=102, stock_ex_id=1, stock_symbol="BIRN"),
        request(2, "list_stock", stock_id=102, stock_ex_id=3, stock_symbol="BIRL"),
    ])
    assert rows(G.list_stocks(m, reqs).outcome) == Counter([
        (1, "accepted", None, 102, 1, "BIRN", money("45.50")), (2, "rejected", "no_rate", 102, 3, "BIRL", None),
    ])
    literal = G.list_stocks(m, reqs, literal=True)
    assert {r.request_id: r.price for r in literal.outcome.collect()}[1] == money("50.00")
    assert literal.market.stock_listing.count() == 6


def test_list_at_price(spark, m):
    reqs = requests(spark, *[request(
        1, "list_stock_at_price", company_name="Birch", exchange_name="London Stock Exchange", stock_symbol="BIRL",
        price=money(35),
    )])
    out = G.list_stocks_at_price(m, reqs).outcome.collect()
    assert [(r.status, r.stock_id, r.stock_ex_id, r.price, r.time_start.hour) for r in out] == [
        ("accepted", 102, 3, money(35), 0)
    ]


def test_splits(spark, m):
    reqs = requests(spark, *[
        request(1, "split_stock", stock_id=101, factor=rate(2)),
        request(2, "split_stock", stock_id=102, factor=rate(2)),
        request(3, "split_stock", stock_id=103, factor=rate(2)),
    ])
    c = A.split_stocks(m, reqs)
    assert [tuple(r) for r in c.outcome.orderBy("trade_id").collect()] == [
        (1, 10, 101, AT, q(60000), 4, 1), (1, 11, 101, AT, q(40000), 11, 1), (1, 12, 101, AT, q(50000), 12, 1),
    ]
    assert rows(c.rejected()) == Counter([(2, "exceeds_authorized"), (3, "no_outstanding")])
    after = {r.stock_id: r.total_outstanding for r in P.stock_stats(c.market).collect()}
    assert after[101] == q(300000)
    literal = A.split_stocks(m, reqs, literal=True)
    assert {r.seller_id for r in literal.outcome.collect()} == {101, 102}
    assert rows(literal.rejected()) == Counter([(3, "no_outstanding")])


def test_reverse_split_and_bad_factors(spark, m):
    reqs = requests(spark, *[
        request(1, "reverse_split", stock_id=101, factor=rate("0.5")),
        request(2, "reverse_split", stock_id=102, factor=rate(1)),
        request(3, "reverse_split", stock_id=102, factor=rate(0)),
    ])
    c = A.reverse_split_stocks(m, reqs)
    assert rows(c.outcome.select("buyer_id", "seller_id", "shares")) == Counter([
        (1, 4, q(30000)), (1, 11, q(20000)), (1, 12, q(25000))
    ])
    assert rows(c.rejected()) == Counter([(2, "bad_factor"), (3, "bad_factor")])
    assert {r.stock_id: r.total_outstanding for r in P.stock_stats(c.market).collect()}[101] == q(75000)


def test_delete_keeps_shareholder(spark, m):
    c = G.delete_direct_holders(m, requests(spark, *[request(1, "delete_direct_holder", first_name="Ana", last_name="Ito")]))
    assert rows(c.outcome) == Counter([(11, 1)])
    assert c.market.shareholder.count() == 7
    assert rows(P.shareholder_positions(c.market)) == rows(P.shareholder_positions(m))
    assert R.direct_holder_stakes(c.market).count() == 3
