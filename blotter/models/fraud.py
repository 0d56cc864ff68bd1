"""Fraud scoring for trades, trained on labels from manual reviews."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.money import notional
from blotter.functions.times import as_utc, utc_date, utc_hour
from blotter.models.logistic import fit_logistic, with_probability
from blotter.operators.enrichment import enrich_with_traders
from blotter.operators.keyed import lookup_join
from blotter.operators.trades import with_event_time
from blotter.scratch import materialize

# The first and the last hour of the main trading session, in UTC.
TRADING_HOURS = (8, 16)

_ROUND_LOT = 100
# Cap on the deviation from the daily mean log price; larger deviations add no signal.
_MAX_PRICE_DEVIATION = 0.25
_REG_PARAM = 0.01


def build_fraud_features(trades: DataFrame, traders: DataFrame) -> DataFrame:
    """Build one feature row per trade id, taking each feature's maximum across duplicates."""
    df = with_event_time(trades.filter(F.col("trade_id").isNotNull())).withColumns(
        {
            "day": utc_date("event_time"),
            "log_price": F.log("price"),
            "log_quantity": F.log("quantity"),
        }
    )
    avg_prices = df.groupBy("instrument", "day").agg(
        F.avg("log_price").alias("usual_price")
    )
    avg_quantities = df.groupBy("trader_id").agg(
        F.avg("log_quantity").alias("usual_quantity")
    )
    df = lookup_join(df, materialize(avg_prices), ["instrument", "day"])
    df = lookup_join(df, materialize(avg_quantities), ["trader_id"])
    price_deviation = F.coalesce(
        F.abs(F.col("log_price") - F.col("usual_price")), F.lit(0)
    )
    features = {
        "off_hours": ~utc_hour("event_time").between(*TRADING_HOURS),
        "over_limit": F.col("over_limit"),
        "limit_unknown": F.col("max_trade_limit").isNull(),
        "size": F.log1p(F.abs(notional())),
        "size_for_trader": F.col("log_quantity") - F.col("usual_quantity"),
        "round_lot": F.col("quantity") % _ROUND_LOT == 0,
        "price_gap": F.least(price_deviation, F.lit(_MAX_PRICE_DEVIATION)),
    }
    feature_aggs = [
        F.coalesce(F.max(value.cast("double")), F.lit(0.0)).alias(name)
        for name, value in features.items()
    ]
    return enrich_with_traders(df, traders).groupBy("trade_id").agg(*feature_aggs)


def get_review_labels(reviews: DataFrame, before: datetime) -> DataFrame:
    """Return each trade's label from its latest review completed before the cutoff."""
    completed = reviews.filter(
        F.col("is_fraud").isNotNull() & (F.col("reviewed_at") < as_utc(before))
    )
    label = F.max_by("is_fraud", "review_id").cast("int")
    return completed.groupBy("trade_id").agg(label.alias("label"))


def _build_encoder(features: DataFrame) -> VectorAssembler:
    feature_cols = features.drop("trade_id", "label").columns
    return VectorAssembler(inputCols=feature_cols, outputCol="features")


def train_fraud_model(
    trades: DataFrame,
    traders: DataFrame,
    reviews: DataFrame,
    before: datetime,
    model_path: str,
) -> DataFrame:
    """Train on reviews completed before the cutoff and score every trade.

    The model is saved for ``score_trades`` to ``model_path``, which must not already exist.
    """
    labels = get_review_labels(reviews, before)
    dataset = materialize(
        build_fraud_features(trades, traders).join(labels, "trade_id", "left")
    )
    in_training = F.col("label").isNotNull()
    encoder = _build_encoder(dataset)
    training_data = dataset.filter(in_training).withColumn("weight", F.lit(1.0))
    model = fit_logistic(training_data, encoder, _REG_PARAM)
    model.save(model_path)
    scored = with_probability(dataset, encoder, model, "fraud_score")
    return scored.select("trade_id", in_training.alias("in_training"), "fraud_score")


def score_trades(trades: DataFrame, traders: DataFrame, model_path: str) -> DataFrame:
    """Score trades with a saved model.

    Price and quantity baselines are computed from ``trades``, so pass complete days.
    """
    features = build_fraud_features(trades, traders)
    model = LogisticRegressionModel.load(model_path)
    scored = with_probability(features, _build_encoder(features), model, "fraud_score")
    return scored.select("trade_id", "fraud_score")
