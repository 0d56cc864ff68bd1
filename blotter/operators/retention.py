"""Assign retention tiers by record age. This module does not delete data."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import first_matching_label


@dataclass(frozen=True)
class RetentionPolicy:
    """Age thresholds for retention tiers.

    ``days`` maps each tier to its maximum age in days. Older records stay in ``last_tier`` until
    they are ``years`` calendar years old, after which they are labelled ``afterwards``.
    """

    days: dict[str, int]
    last_tier: str
    years: int
    afterwards: str


ARCHIVE_POLICY = RetentionPolicy({"HOT": 14, "WARM": 90}, "COLD", 7, "EXPIRED")
LAKE_POLICY = RetentionPolicy({"STANDARD": 30, "INFREQUENT": 90}, "COLD", 7, "DELETE")


def assign_retention_tiers(
    df: DataFrame, date_column: str, as_of: date, policy: RetentionPolicy
) -> DataFrame:
    """Add ``age_days`` and ``tier`` on ``as_of``, and the next transition date as ``next_move``."""
    record_date = F.col(date_column)
    age = F.col("age_days")
    months = 12 * policy.years
    tier_conditions = {name: age <= max_age for name, max_age in policy.days.items()}
    tier_conditions[policy.last_tier] = record_date >= F.add_months(
        F.lit(as_of), -months
    )
    tier_conditions[policy.afterwards] = record_date.isNotNull()
    end_dates = {
        name: F.date_add(record_date, max_age) for name, max_age in policy.days.items()
    }
    end_dates[policy.last_tier] = F.add_months(record_date, months)
    end_date = F.coalesce(
        *[F.when(F.col("tier") == name, end) for name, end in end_dates.items()]
    )
    return (
        df.withColumn("age_days", F.datediff(F.lit(as_of), record_date))
        .withColumn("tier", first_matching_label(tier_conditions))
        .withColumn("next_move", F.date_add(end_date, 1))
    )
