"""Reports on credit decisions."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import credit
from blotter.sources.tables import load_table


def credit_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily outcomes, approval rate, mean score and approved limits per risk category."""
    return credit.credit_daily_summary(load_table(spark, data_dir, "credit_decisions"))


def customer_credit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's current credit exposure."""
    return credit.compute_customer_exposure(
        load_table(spark, data_dir, "credit_decisions")
    )


def credit_review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute manual review turnaround times and identify applications that are still open."""
    return credit.compute_review_turnaround(
        load_table(spark, data_dir, "credit_decisions")
    )
