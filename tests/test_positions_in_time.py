"""Positions and statistics at a past moment, their reconciliation and cross-holdings, against plain sums."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal as D

import pytest

from shareledger.operators import positions
from shareledger.sources.market import load_market

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def m(spark, request):
    return load_market(spark, data_dir(request.param))


def plain(m, before=datetime.max):
    """Net shares per holder and stock, shares outstanding (None if never sold) and issuers, from trades before a moment."""
    trades = {r.trade_id: r for r in m.trade.collect() if r.transaction_time < before}.values()
    issuers = {r.stock_id: r.company_id for r in m.company.collect() if r.stock_id is not None}
    known = {r.shareholder_id for r in m.shareholder.collect()}
    net, sold = defaultdict(D), set()
    for t in trades:
        net[t.buyer_id, t.stock_id] += t.shares
        net[t.seller_id, t.stock_id] -= t.shares
        sold.add((t.seller_id, t.stock_id))
    outstanding = {s: -net[c, s] if (c, s) in sold else None for s, c in issuers.items()}
    return {k: n for k, n in net.items() if n and k[0] in known and k[1] in issuers}, outstanding, issuers


def test_positions_and_statistics_at_a_moment(m):
    at = datetime(2020, 1, 1)
    net, outstanding, issuers = plain(m, at)
    found = {(r.shareholder_id, r.stock_id): r.shares for r in positions.shareholder_positions(m, at).collect()}
    assert found == {(h, s): None if issuers[s] == h else n for (h, s), n in net.items()}
    authorized = {(a.stock_id, a.authorized) for a in m.shares_authorized.collect() if a.time_start <= at and (a.time_end is None or at < a.time_end)}
    stats = {tuple(r) for r in positions.stock_stats(m, at).collect()}
    assert stats == {(s, a, outstanding[s]) for s, a in authorized if s in issuers}
