"""Model-based jobs: injected fat-finger trades score highest; segments are stable."""

from decimal import Decimal

from pyspark.sql import functions as F

from shareledger.operators import models as MD
from shareledger.sources.market import load_market

from .conftest import data_dir


def test_injected_fat_fingers_rank_on_top(spark):
    m = load_market(spark, data_dir("sf0.01"))
    # made up for the test: copies of real exchange trades with the price typed 100 times too high
    base = m.trade.filter("stock_ex_id IS NOT NULL AND price_total IS NOT NULL AND shares > 0").dropDuplicates(["trade_id"])
    top = base.agg(F.max("trade_id")).first()[0]
    picked = base.orderBy("trade_id").limit(40)
    injected = picked.withColumn("trade_id", F.col("trade_id") + top).withColumn(
        "price_total", (F.col("price_total") * Decimal(100)).cast("decimal(18,2)")
    )
    scored = MD.fat_finger_trade_scores(m.replace(trade=m.trade.unionByName(injected)))
    ids = {r[0] for r in injected.select("trade_id").collect()}
    flagged = {r.trade_id for r in scored.filter("flagged").collect()}
    caught = len(ids & flagged) / len(ids)
    assert caught >= 0.9
    # held-out ranking quality: how often an injected trade outscores an ordinary one
    scores = [(r.trade_id in ids, r.score) for r in scored.select("trade_id", "score").collect()]
    bad = sorted(s for hit, s in scores if hit)
    good = sorted(s for hit, s in scores if not hit)
    import bisect

    auc = sum(bisect.bisect_left(good, b) for b in bad) / (len(bad) * len(good))
    assert auc >= 0.99


def test_segments_cover_each_trading_holder_once_and_repeat(spark):
    m = load_market(spark, data_dir("sf0.001"))
    a = MD.holder_segments(m).select("shareholder_id", "segment").collect()
    b = MD.holder_segments(m).select("shareholder_id", "segment").collect()
    assert sorted(a) == sorted(b)
    ids = [r.shareholder_id for r in a]
    assert len(ids) == len(set(ids))
    assert {r.segment for r in a} <= set(range(5))
