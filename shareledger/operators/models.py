"""Models fit on the ledger itself: unusual-trade scores and holder behaviour segments.

``fat_finger_trade_scores`` fits, per listing, a robust centre and spread (median and
median absolute deviation, from mergeable quantile sketches) of the log price per
share and of the log trade size, and of the log ratio of the price to the listing
price valid at the time. A trade's score is the largest robust z-score of the three,
so a price typed 100 times too high stands out however large the listing's volume.

``holder_segments`` clusters shareholders with MLlib k-means on standardized
activity and holding features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import Scratch
from ..sources.market import Market
from .ledger import flows, unique_trades
from .positions import net_positions, present_positions
from .prices import trades_with_listed_price

#: scale factor making the median absolute deviation estimate a normal standard deviation
MAD_SCALE = 1.4826
ACCURACY = 2000


def _robust_fit(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """``df`` with the median and the median absolute deviation of each measure in its group."""
    def medians(values: dict[str, Column]) -> list[Column]:
        return [F.percentile_approx(value, 0.5, ACCURACY).alias(name) for name, value in values.items()]

    centred = df.join(df.groupBy(*keys).agg(*medians({f"{x}_median": F.col(x) for x in measures})), keys)
    spread = centred.groupBy(*keys).agg(
        *medians({f"{x}_mad": F.abs(F.col(x) - F.col(f"{x}_median")) for x in measures})
    )
    return centred.join(spread, keys)


def _z(x: str) -> Column:
    spread = F.greatest(F.col(f"{x}_mad") * MAD_SCALE, F.lit(1e-6))
    return (F.col(x) - F.col(f"{x}_median")) / spread


def fat_finger_trade_scores(m: Market, flag_above: float = 8.0) -> DataFrame:
    """Per priced exchange trade: robust z-scores of price, size and price against listing."""
    measures = {
        "log_price": F.ln("trade_price"),
        "log_size": F.ln(F.col("shares").cast("double")),
        "log_vs_listed": F.ln(F.try_divide("trade_price", F.col("listed_price").cast("double"))),
    }
    trades = trades_with_listed_price(m).withColumns(measures)
    scored = _robust_fit(trades, ["stock_id", "stock_ex_id"], list(measures)).select(
        "trade_id", "stock_id", "stock_ex_id", "trade_price",
        _z("log_price").alias("price_z"),
        _z("log_size").alias("size_z"),
        _z("log_vs_listed").alias("listed_z"),
    )
    score = F.greatest(F.abs("price_z"), F.abs("size_z"), F.coalesce(F.abs("listed_z"), F.lit(0.0)))
    return scored.withColumn("score", score).withColumn("flagged", F.col("score") > flag_above)


SEGMENT_FEATURES = [
    "log_trades", "buy_ratio", "log_stocks", "log_mean_size", "exchange_ratio", "log_positions", "short_ratio",
]


def holder_features(m: Market) -> DataFrame:
    """Per shareholder with trades: activity and holding features used for segmentation."""
    u = unique_trades(m.trade, "stock_id", "shares", "stock_ex_id", "buyer_id", "seller_id")
    pair = F.array(
        F.struct(F.col("buyer_id").alias("holder_id"), F.lit(1).alias("buy")),
        F.struct(F.col("seller_id").alias("holder_id"), F.lit(0).alias("buy")),
    )
    legs = u.select("stock_id", "shares", "stock_ex_id", F.inline(pair)).filter(F.col("holder_id").isNotNull())
    act = legs.groupBy("holder_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("buy").alias("buy_ratio"),
        F.approx_count_distinct("stock_id").alias("_stocks"),
        F.avg(F.col("shares").cast("double")).alias("_mean_size"),
        F.avg(F.when(F.col("stock_ex_id").isNotNull(), 1.0).otherwise(0.0)).alias("exchange_ratio"),
    )
    pos = present_positions(net_positions(flows(m.trade)), m.shareholder, m.company).filter(F.col("shares").isNotNull())
    held = pos.groupBy(F.col("shareholder_id").alias("holder_id")).agg(
        F.count(F.lit(1)).alias("_positions"), F.avg(F.when(F.col("shares") < 0, 1.0).otherwise(0.0)).alias("short_ratio")
    )
    return (
        m.shareholder.select(F.col("shareholder_id").alias("holder_id"), "type")
        .join(act, "holder_id")
        .join(held, "holder_id", "left")
        .select(
            F.col("holder_id").alias("shareholder_id"), "type",
            F.log1p("_n").alias("log_trades"), "buy_ratio",
            F.log1p("_stocks").alias("log_stocks"),
            F.log1p(F.greatest(F.col("_mean_size"), F.lit(0.0))).alias("log_mean_size"),
            "exchange_ratio",
            F.log1p(F.coalesce("_positions", F.lit(0))).alias("log_positions"),
            F.coalesce("short_ratio", F.lit(0.0)).alias("short_ratio"),
        )
    )


def holder_segments(m: Market, k: int = 5, seed: int = 7) -> DataFrame:
    """(shareholder_id, type, segment, features...): k-means segments of standardized features."""
    # the scaler fit, the k-means passes and the final labelling all read the features:
    # write them once instead of re-aggregating the ledger for each pass
    feats = Scratch(m.spark, "holder_segments").settle(holder_features(m))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed, maxIter=30),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select("shareholder_id", "type", F.col("segment").cast("int"), *SEGMENT_FEATURES)
