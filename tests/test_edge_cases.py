"""Clock changes, zero prices, interrupted merges and long chains."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shareledger.operators import trading
from shareledger.sources.positions_table import PositionsTable
from shareledger.sources.schema import TRADE

AT = dt.datetime(2021, 3, 14, 1, 30)


def trades(spark, *rows):
    """Rows of trade_id, time, shares, price, buyer and seller, all of stock 1 on exchange 1."""
    fields = ("trade_id", "transaction_time", "shares", "price_total", "buyer_id", "seller_id")
    values = [dict(zip(fields, r)) | {"stock_id": 1, "stock_ex_id": 1} for r in rows]
    plain = spark.createDataFrame(values, "trade_id long, transaction_time timestamp_ntz, shares int, price_total int, buyer_id long, seller_id long, stock_id long, stock_ex_id long")
    return plain.select(*[F.col(f.name).cast(f.dataType) for f in TRADE.fields])


def test_lateness_does_not_depend_on_the_session_zone(spark):
    table = trades(spark, (1, AT + dt.timedelta(seconds=4800), 5, 5, 7, 8), (2, AT, 5, 5, 8, 7))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [(r.trade_id, r.lateness_seconds) for r in trading.late_bookings(table).collect()] == [(2, 4800.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_zero_prices_do_not_stop_a_report(spark):
    day = dt.timedelta(days=1)
    table = trades(spark, (1, AT, 5, 0, 7, 8), (2, AT + day, 5, 0, 7, 8), (3, AT + 2 * day, 5, 9, 7, 8), (4, AT, 1, 50, 7, 8))
    trading.listing_volatility(table).collect()
    assert all(r.reference is not None for r in trading.trade_price_outliers(table).collect())


def test_merge_can_be_repeated_after_a_stop_between_its_writes(spark, tmp_path):
    table = PositionsTable(spark, str(tmp_path))
    table.merge(trades(spark, (1, AT, 5, 5, 7, 8)))
    commit, more = table.nets.write, trades(spark, (1, AT, 5, 5, 7, 8), (2, AT, 3, 3, 7, 8))

    def stop(*_):
        raise KeyboardInterrupt

    table.nets.write = stop
    with pytest.raises(KeyboardInterrupt):
        table.merge(more)
    table.nets.write = commit
    table.merge(more)
    assert {r.shareholder_id: int(r.net) for r in table.nets.read().collect()} == {7: 8, 8: -8}
