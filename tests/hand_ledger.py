"""A hand-sized market, made up for the tests, whose answers are worked out by hand.

Stock ids differ from company ids on purpose. It covers a buyback, a position netting
to zero, a short position, a trade exactly at the large-trade threshold, ties, a
never-issued stock, a listing with no trades, a closed authorization, equal rates on
different currency pairs and a missing rate.
"""

from datetime import datetime
from decimal import Decimal as D

from shareledger.sources.market import market_from_rows


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def q(x) -> D:
    return D(str(x)).quantize(D("0.000001"))


def money(x) -> D:
    return D(str(x)).quantize(D("0.01"))


def rate(x) -> D:
    return D(str(x)).quantize(D("0.000001"))


ROWS = dict(
    shareholder=[(1, "Company"), (2, "Company"), (3, "Company"), (4, "Company"),
                 (11, "Direct_Holder"), (12, "Direct_Holder"), (13, "Direct_Holder")],
    direct_holder=[(11, "Ana", "Ito"), (12, "Bo", "Kerr"), (13, "Cy", "Lund")],
    company=[(1, "Alder", 1, 101, money(10), 1), (2, "Birch", 2, 102, money(5000), 2),
             (3, "Cedar", 3, 103, money(8), 3), (4, "Dogwood", 1, None, None, None)],
    place=[(1, "New York", "USA"), (2, "Tokyo", "Japan"), (3, "London", "UK")],
    currency=[(1, "Dollar", "USD"), (2, "Yen", "JPY"), (3, "Pound", "GBP")],
    conversion=[(1, 1, rate(1)), (2, 2, rate(1)), (3, 3, rate(1)), (1, 2, rate(110)),
                (2, 1, rate("0.0091")), (3, 1, rate("1.255"))],
    stock_exchange=[(1, "New York Stock Exchange", "NYSE", 1), (2, "Tokyo Stock Exchange", "TSE", 2),
                    (3, "London Stock Exchange", "LSE", 3)],
    stock_listing=[(101, 1, "ALD"), (101, 2, "ALDT"), (101, 3, "ALDL"), (102, 2, "BIR"), (103, 3, "CED")],
    stock_price=[(101, 1, money(10), ts("2020-01-02 00:00:00"), None)],
    shares_authorized=[(101, ts("2019-01-01 00:00:00"), ts("2020-01-01 00:00:00"), q(100000)),
                       (101, ts("2020-01-01 00:00:00"), None, q(400000)),
                       (102, ts("2020-01-01 00:00:00"), None, q(100000)),
                       (103, ts("2020-01-01 00:00:00"), None, q(50000))],
    trade=[(1, 101, ts("2020-01-02 09:00:00"), q(100000), None, None, 11, 1),
           (2, 101, ts("2020-01-03 09:00:00"), q(60000), 1, money(600000), 4, 1),
           (3, 102, ts("2020-01-04 09:00:00"), q(80000), None, None, 12, 2),
           (4, 101, ts("2020-02-01 11:00:00"), q(60000), 2, money(70000000), 12, 11),
           (5, 101, ts("2020-02-20 10:00:00"), q(5000), 1, money(55000), 13, 11),
           (6, 101, ts("2020-03-05 10:05:50"), q(10000), 1, money(110000), 1, 12),
           (7, 101, ts("2020-03-05 10:47:09"), q(5000), 1, money(56000), 11, 13),
           (8, 102, ts("2020-03-06 14:30:00"), q(50000), 2, money(60000000), 1, 12),
           (9, 102, ts("2020-03-07 15:15:00"), q(10000), 2, money(12000000), 12, 13)],
)

REQUEST_COLUMNS = [
    "request_id", "kind", "requested_at", "first_name", "last_name", "name", "city", "country",
    "company_name", "authorized", "starting_price", "currency_name", "stock_id", "stock_ex_id",
    "exchange_name", "stock_symbol", "price", "factor",
]
AT = ts("2024-10-01 12:30:00")


def request(request_id: int, kind: str, **fields) -> tuple:
    row = {c: None for c in REQUEST_COLUMNS}
    row.update(request_id=request_id, kind=kind, requested_at=AT, **fields)
    return tuple(row[c] for c in REQUEST_COLUMNS)


def hand_market(spark, **changes):
    rows = {k: list(v) for k, v in ROWS.items()}
    rows.update(changes)
    return market_from_rows(spark, **rows)


def requests(spark, *rows):
    from shareledger.sources.schema import CHANGE_REQUESTS

    return spark.createDataFrame(list(rows), CHANGE_REQUESTS)
