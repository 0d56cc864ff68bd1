"""K-means segmentation of daily trading behaviour."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.money import notional, has_positive_amounts, ratio
from blotter.operators.trades import filter_valid_trade_dates
from blotter.policy import BUY
from blotter.scratch import materialize


def aggregate_trader_days(trades: DataFrame) -> DataFrame:
    """Compute the trade count, mean notional and buy share per trader and day."""
    valid_trades = filter_valid_trade_dates(
        trades.filter(F.col("trader_id").isNotNull() & has_positive_amounts())
    )
    return valid_trades.groupBy("trader_id", "trade_date").agg(
        F.count("*").alias("trade_count"),
        F.avg(notional().cast("double")).alias("mean_notional"),
        ratio(F.count_if(F.col("direction") == BUY), F.count("*")).alias("buy_share"),
    )


def cluster_trader_days(
    trades: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster the output of ``aggregate_trader_days`` and add the cluster id as ``segment``.

    Trade count and mean notional are log-transformed, and all three features are standardized.
    """
    trader_days = materialize(aggregate_trader_days(trades))
    if trader_days.drop("trader_id", "trade_date").distinct().limit(2).count() < 2:
        return trader_days.withColumn("segment", F.lit(0))
    log_features = {
        "log_count": F.log("trade_count"),
        "log_size": F.log("mean_notional"),
    }
    stages = [
        VectorAssembler(inputCols=[*log_features, "buy_share"], outputCol="unscaled"),
        StandardScaler(withMean=True, inputCol="unscaled", outputCol="features"),
        KMeans(k=num_segments, seed=seed, tol=0.005, predictionCol="segment"),
    ]
    features = trader_days.withColumns(log_features)
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .select(*trader_days.columns, "segment")
    )
