"""Market values, disclosure days and cost basis against plain walks through the ledger."""

from collections import defaultdict
from datetime import date
from fractions import Fraction

import pytest

from shareledger.operators import  tax_lots
from shareledger.sources.market import load_market

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def market(spark, request):
    return load_market(spark, data_dir(request.param))


@pytest.fixture(scope="module")
def ledger(market):
    """Each trade once, in order of time, with its value in currency 1, and each stock's issuer."""
    to_base = {r.from_currency_id: r.exchange_rate for r in market.conversion.filter("to_currency_id = 1").collect()}
    rates = {r.stock_ex_id: to_base.get(r.currency_id) for r in market.stock_exchange.collect()}
    once = {r.trade_id: r for r in market.trade.collect()}
    trades = sorted(once.values(), key=lambda r: (r.transaction_time, r.trade_id))

    def value(t):
        rate = rates.get(t.stock_ex_id)
        return None if rate is None or t.price_total is None else float(t.price_total * rate)

    issuer = {r.stock_id: r.company_id for r in market.company.filter("stock_id is not null").collect()}
    return [(t, value(t)) for t in trades], issuer


def near(x, y):
    return (x is None and y is None) or x == pytest.approx(y, rel=1e-9)


@pytest.mark.parametrize("trades_per_range", [1, 10_000])
def test_sale_cost_basis(market, ledger, monkeypatch, trades_per_range):
    monkeypatch.setattr(tax_lots, "TRADES_PER_RANGE", trades_per_range)
    trades, issuer = ledger
    lots = defaultdict(lambda: ([], []))
    for t, value in trades:
        if t.shares > 0 and t.buyer_id != t.seller_id:
            for side, holder in enumerate([t.buyer_id, t.seller_id]):
                if holder is not None and holder != issuer.get(t.stock_id):
                    lots[holder, t.stock_id][side].append([t.trade_id, t.shares, t.shares, value])
    expected = {}
    for (holder, stock), (bought, sold) in lots.items():
        b = s = 0
        while b < len(bought) and s < len(sold):
            n = min(bought[b][1], sold[s][1])
            cost, proceeds = (
                None if lot[3] is None else lot[3] * float(Fraction(n) / Fraction(lot[2])) for lot in (bought[b], sold[s])
            )
            expected[holder, stock, bought[b][0], sold[s][0]] = n, cost, proceeds
            bought[b][1] -= n
            sold[s][1] -= n
            b, s = b + (bought[b][1] == 0), s + (sold[s][1] == 0)
    rows = tax_lots.sale_cost_basis(market).collect()
    got = {tuple(r)[:4]: tuple(r)[4:] for r in rows}
    assert len(rows) == len(got) and set(got) == set(expected)
    for key, (n, cost, proceeds) in expected.items():
        assert got[key][0] == n and near(got[key][1], cost) and near(got[key][2], proceeds)
