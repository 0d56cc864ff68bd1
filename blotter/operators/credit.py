"""Credit decision reports. Decisions that fail publisher validation are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import first_matching_label
from blotter.functions.money import sum_where
from blotter.functions.text import is_non_empty
from blotter.functions.times import (
    micros_between,
    parse_timestamp,
    utc_date,
    parse_local_date,
)
from blotter.operators.keyed import latest_per_key, lookup_join
from blotter.operators.publishing import validate_credit_decisions
from blotter.policy import APPROVED, REJECTED, REVIEW_REQUIRED


def filter_valid_decisions(decisions: DataFrame) -> DataFrame:
    """Return decisions with a known outcome and a score in range."""
    return (
        validate_credit_decisions(decisions)
        .filter(F.col("error").isNull())
        .drop("error")
    )


def _has_outcome(outcome: str) -> Column:
    return F.col("decision") == outcome


def _decided_at() -> Column:
    return F.coalesce(parse_timestamp("timestamp"), "submitted_at").alias("decided_at")


def credit_daily_summary(decisions: DataFrame) -> DataFrame:
    """Aggregate daily outcomes, approval rate, mean score and approved limits by risk category."""
    decision_date = F.coalesce(
        parse_local_date("timestamp"), utc_date("submitted_at")
    ).alias("decision_date")
    return (
        filter_valid_decisions(decisions)
        .distinct()
        .groupBy(decision_date, "risk_category")
        .agg(
            F.count("*").alias("decisions"),
            F.count_if(_has_outcome(APPROVED)).alias("approved"),
            F.count_if(_has_outcome(REJECTED)).alias("rejected"),
            F.count_if(_has_outcome(REVIEW_REQUIRED)).alias("review_required"),
            (F.count_if(_has_outcome(APPROVED)) / F.count("*")).alias("approval_rate"),
            F.avg("credit_score").alias("avg_score"),
            sum_where(_has_outcome(APPROVED), "credit_limit").alias("approved_limit"),
        )
    )


def compute_customer_exposure(decisions: DataFrame) -> DataFrame:
    """Compute each customer's approved credit from the latest decision on each application."""
    application_keys = ["customer_id", "application_id"]
    tiebreakers = ["submitted_at", "decision", "credit_limit"]
    valid_decisions = (
        filter_valid_decisions(decisions)
        .filter(is_non_empty("customer_id") & is_non_empty("application_id"))
        .select(*application_keys, _decided_at(), *tiebreakers)
    )
    latest_decisions = latest_per_key(
        valid_decisions, application_keys, ["decided_at", *tiebreakers]
    )
    return latest_decisions.groupBy("customer_id").agg(
        F.count("*").alias("applications"),
        F.count_if(_has_outcome(APPROVED)).alias("approved"),
        F.count_if(_has_outcome(REVIEW_REQUIRED)).alias("in_review"),
        sum_where(_has_outcome(APPROVED), "credit_limit").alias("total_limit"),
        F.max("decided_at").alias("last_decided_at"),
    )


def compute_review_turnaround(decisions: DataFrame) -> DataFrame:
    """Return the open time, close time and outcome of each application's manual review.

    If an approval and a rejection have the same timestamp, the rejection takes precedence.
    """
    valid_decisions = (
        filter_valid_decisions(decisions)
        .filter(is_non_empty("application_id"))
        .select("application_id", "decision", _decided_at())
    )
    review_starts = (
        valid_decisions.filter(_has_outcome(REVIEW_REQUIRED))
        .groupBy("application_id")
        .agg(F.min("decided_at").alias("opened_at"))
    )

    def first_decided_at(outcome: str) -> Column:
        decided_at = F.col("decided_at")
        return F.min(
            F.when(
                _has_outcome(outcome) & (decided_at >= F.col("opened_at")), decided_at
            )
        )

    closed_at = F.least(first_decided_at(REJECTED), first_decided_at(APPROVED))
    outcome_rules = {
        outcome: first_decided_at(outcome) == closed_at
        for outcome in (REJECTED, APPROVED)
    }
    return (
        lookup_join(valid_decisions, review_starts, ["application_id"], "inner")
        .groupBy("application_id", "opened_at")
        .agg(
            closed_at.alias("closed_at"),
            first_matching_label(outcome_rules, otherwise="OPEN").alias("outcome"),
        )
        .withColumn("wait_micros", micros_between("opened_at", "closed_at"))
    )
