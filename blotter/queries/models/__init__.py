"""Queries that train and apply the models, using data from the start of Q1 2024."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.models import anomalies, approval, forecast, fraud, segments
from blotter.scratch import new_temp_path
from blotter.sources.tables import load_table

TRAINING_END = datetime(2024, 3, 1, tzinfo=UTC)


def fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fraud model on reviews before March and score every trade in the lake."""
    table_names = ["raw_trades", "traders", "fraud_reviews"]
    tables = [load_table(spark, data_dir, name) for name in table_names]
    return fraud.train_fraud_model(
        *tables, TRAINING_END, new_temp_path(spark, "fraud-model")
    )


def credit_approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on credit decisions before March and predict each application's approval probability."""
    decisions = load_table(spark, data_dir, "credit_decisions")
    model_path = new_temp_path(spark, "approval-model")
    return approval.train_approval_model(decisions, TRAINING_END, model_path).select(
        "application_id",
        "submitted_at",
        "credit_score",
        "risk_category",
        "decision",
        "row_use",
        "approval_probability",
    )


def trader_day_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trader-days into five behavioural segments."""
    return segments.cluster_trader_days(load_table(spark, data_dir, "raw_trades"))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each instrument's volume for the last two weeks of March from the preceding weeks."""
    trades = load_table(spark, data_dir, "raw_trades")
    return forecast.forecast_volume(
        trades, first_day=date(2024, 1, 1), last_day=date(2024, 3, 17)
    )


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trades by an anomaly score based on size, price, hour and instrument."""
    table_names = ["raw_trades", "traders", "instruments"]
    return anomalies.trade_anomaly_scores(
        *[load_table(spark, data_dir, name) for name in table_names]
    )
