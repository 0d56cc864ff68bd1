"""Delivery health metrics derived from the attempt log. Identical attempts are deduplicated."""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import first_matching_label, holds
from blotter.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    add_duration,
    utc_date,
)
from blotter.operators.keyed import lookup_join
from blotter.operators.quantiles import exact_quantiles
from blotter.operators.validation import ERROR
from blotter.policy import DEAD_LETTER_RETENTION, MAX_ATTEMPTS, UNKNOWN
from blotter.scratch import materialize

DELIVERED = "DELIVERED"
RETRY = "RETRY"
DEAD = "DEAD"
RECOVERED = "RECOVERED"


@dataclass(frozen=True)
class AlarmThresholds:
    """Per-period thresholds above which each alarm fires."""

    dead_letters: int = 0
    error_rate: Decimal = Decimal("0.01")
    p99_latency_ms: float = 100
    throttles_per_minute: int = 10


def failed() -> Column:
    """Return a predicate that matches failed attempts."""
    return ~F.col("succeeded")


def first_success_time() -> Column:
    """Return an aggregate for the earliest successful attempt time, aliased ``recovered_at``."""
    return F.min(F.when(F.col("succeeded"), F.col("attempted_at"))).alias(
        "recovered_at"
    )


def _has_finite_latency() -> Column:
    return F.abs("latency_ms") < float("inf")


def dead_letters(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Classify each message as DELIVERED (any success), DEAD (attempts exhausted) or RETRY."""
    failure_count = F.count_if(failed())
    status_rules = {
        DELIVERED: F.bool_or("succeeded"),
        DEAD: failure_count >= max_attempts,
    }
    failure = F.when(failed(), F.struct("attempted_at", "error_code"))
    return (
        attempts.distinct()
        .groupBy("event_id")
        .agg(
            first_matching_label(status_rules, otherwise=RETRY).alias("status"),
            F.count("*").alias("attempts"),
            failure_count.alias("failures"),
            F.min("attempted_at").alias("first_attempt_at"),
            F.max("attempted_at").alias("last_attempt_at"),
            F.max(failure)["error_code"].alias("last_error"),
        )
    )


def find_dead_letters(
    attempts: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
    successes: DataFrame | None = None,
) -> DataFrame:
    """Find messages that exhausted their attempts before any success.

    ``dead_at`` is when ``max_attempts`` was reached and ``recovered_at`` is the time of a later
    success, such as a replay. If given, ``successes`` supplies each message's ``recovered_at``;
    otherwise it is derived from ``attempts``.
    """
    if successes is None:
        successes = (
            attempts.filter("succeeded").groupBy("event_id").agg(first_success_time())
        )
    failures = attempts.filter(failed()).distinct()
    # Spark's window group limit keeps only a message's first failures per task before the shuffle.
    failure_no = F.row_number().over(
        Window.partitionBy("event_id").orderBy("attempted_at")
    )
    exhausted = (
        failures.withColumn("failure_no", failure_no)
        .filter(F.col("failure_no") == max_attempts)
        .select("event_id", F.col("attempted_at").alias("dead_at"))
    )
    recovered_at = F.col("recovered_at")
    return (
        exhausted.join(
            failures.groupBy("event_id").agg(F.count("*").alias("failures")), "event_id"
        )
        .join(successes, "event_id", "left")
        .filter(~holds(recovered_at <= F.col("dead_at")))
        .withColumn("status", F.when(recovered_at.isNull(), DEAD).otherwise(RECOVERED))
    )


def dead_letter_depth(
    attempts: DataFrame, retention: timedelta = DEAD_LETTER_RETENTION
) -> DataFrame:
    """Compute dead-letter queue inflow, outflow and end-of-day depth for each day with activity.

    Time in the queue is bounded by ``retention``, so each interval is exploded into its days and
    counted, which avoids a global running total.
    """
    expiry = add_duration("dead_at", retention)
    queue_intervals = find_dead_letters(attempts).groupBy(
        utc_date("dead_at").alias("entry_date"),
        utc_date(F.least("recovered_at", expiry)).alias("exit_date"),
        holds(F.col("recovered_at") < expiry).alias("was_replayed"),
    )
    queue_date = F.col("queue_date")
    was_replayed = F.col("was_replayed")
    is_exit_date = queue_date == F.col("exit_date")
    metric_conditions = {
        "entered": queue_date == F.col("entry_date"),
        "replayed": is_exit_date & was_replayed,
        "expired": is_exit_date & ~was_replayed,
        "depth": ~is_exit_date,
    }
    totals = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in metric_conditions.items()
    ]
    return (
        queue_intervals.count()
        .withColumn("queue_date", F.explode(F.sequence("entry_date", "exit_date")))
        .groupBy("queue_date")
        .agg(*totals)
        .filter(F.greatest("entered", "replayed", "expired") > 0)
    )


def _count_attempts(attempts: DataFrame) -> DataFrame:
    """Count attempts, failures and peak throttles per minute for each ``period_start``."""
    per_minute = attempts.groupBy(
        "period_start", period_start("attempted_at", MINUTE)
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(failed()).alias("failures"),
        F.count_if(F.col("error_code") == "THROTTLED").alias("throttles"),
    )
    return per_minute.groupBy("period_start").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        F.max("throttles").alias("peak_throttles"),
    )


def evaluate_pipeline_alarms(
    attempts: DataFrame,
    period: timedelta = HOUR,
    thresholds: AlarmThresholds = AlarmThresholds(),
) -> DataFrame:
    """Compute delivery metrics and alarm flags per ``period``, which must be whole minutes."""
    if period % MINUTE:
        raise ValueError("the period must be a whole number of minutes")
    deduplicated = materialize(attempts.distinct())
    windowed = deduplicated.withColumn(
        "period_start", period_start("attempted_at", period)
    )
    dead_letter_counts = (
        find_dead_letters(deduplicated)
        .groupBy(period_start("dead_at", period).alias("period_start"))
        .count()
    )
    latencies = exact_quantiles(
        windowed.filter(_has_finite_latency()),
        ["period_start"],
        "latency_ms",
        {"p99_latency_ms": 0.99},
    )
    return (
        _count_attempts(windowed)
        .join(dead_letter_counts, "period_start", "left")
        .join(latencies, "period_start", "left")
        .withColumn("dead_letters", F.coalesce("count", F.lit(0)))
        .select(
            "period_start",
            "attempts",
            "failures",
            "dead_letters",
            "p99_latency_ms",
            "peak_throttles",
            (F.col("dead_letters") > thresholds.dead_letters).alias(
                "dead_letter_alarm"
            ),
            (
                F.col("failures") > F.col("attempts") * F.lit(thresholds.error_rate)
            ).alias("error_alarm"),
            holds(F.col("p99_latency_ms") > thresholds.p99_latency_ms).alias(
                "latency_alarm"
            ),
            (F.col("peak_throttles") > thresholds.throttles_per_minute).alias(
                "throttle_alarm"
            ),
        )
    )


def compute_latency_percentiles(
    attempts: DataFrame, envelopes: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p95 and p99 latency per producer and day, without deduplicating attempts."""
    latencies = attempts.filter(_has_finite_latency()).select(
        "event_id", utc_date("attempted_at").alias("attempt_date"), "latency_ms"
    )
    producers = envelopes.select("event_id", "source").distinct()
    probabilities = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    percentiles = F.percentile_approx(
        "latency_ms", list(probabilities.values()), round(1 / relative_error)
    )
    return (
        lookup_join(latencies, producers, ["event_id"])
        .groupBy(F.coalesce("source", F.lit(UNKNOWN)).alias("source"), "attempt_date")
        .agg(
            F.count("*").alias("sample_count"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(probabilities)
            ],
        )
    )


def delivery_coverage(attempts: DataFrame, archive: DataFrame) -> DataFrame:
    """Count archived events by delivery status, per producer and publish date.

    ``never_attempted`` counts events with no delivery attempt, which alarms based only on the
    attempt log cannot detect.
    """
    event_date = utc_date("published_at").alias("event_date")
    events = archive.select("event_id", "source", event_date).distinct()
    status = F.col("status")
    return (
        events.join(
            dead_letters(attempts).select("event_id", "status"), "event_id", "left"
        )
        .groupBy("source", "event_date")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(status == DELIVERED).alias("delivered"),
            F.count_if(status == RETRY).alias("awaiting_retry"),
            F.count_if(status == DEAD).alias("dead"),
            F.count_if(status.isNull()).alias("never_attempted"),
        )
    )


def find_redrive_candidates(attempts: DataFrame, archive: DataFrame) -> DataFrame:
    """Return unrecovered dead letters with their archived envelopes, where available."""
    unrecovered = materialize(
        find_dead_letters(attempts)
        .filter(F.col("status") == DEAD)
        .select("event_id", "failures", "dead_at")
    )
    envelopes = lookup_join(archive, unrecovered, ["event_id"], "left_semi").distinct()
    return unrecovered.join(
        envelopes.withColumn("archived", F.lit(True)), "event_id", "left"
    ).withColumn("archived", holds(F.col("archived")))


def validation_alarms(
    checked_events: DataFrame,
    dead_letter_events: DataFrame,
    thresholds: AlarmThresholds = AlarmThresholds(),
    retention: timedelta = DEAD_LETTER_RETENTION,
) -> DataFrame:
    """Compute dead-letter count, queue depth and alarm flags for each hour in ``checked_events``.

    Events are deduplicated and grouped by publish hour. ``errors`` counts dead letters with
    malformed JSON, and ``depth`` counts all dead letters still within ``retention``.
    """
    hour = period_start("published_at", HOUR).alias("hour_start")
    totals = (
        checked_events.select(hour, "event_id").distinct().groupBy("hour_start").count()
    )
    failures = (
        dead_letter_events.groupBy(hour, "event_id")
        .agg(F.bool_or(F.col("validation") == ERROR).alias("is_error"))
        .groupBy("hour_start")
        .agg(F.count("*").alias("dead_letters"), F.count_if("is_error").alias("errors"))
    )
    # An unpartitioned window is safe here because there is only one row per hour.
    retention_window = Window.orderBy(period_number("hour_start", HOUR)).rangeBetween(
        1 - retention // HOUR, 0
    )
    return (
        totals.withColumnRenamed("count", "checked")
        .join(failures, "hour_start", "full")
        .fillna(0)
        .withColumn("depth", F.sum("dead_letters").over(retention_window))
        .filter(F.col("checked") > 0)
        .withColumn("dead_letter_alarm", F.col("depth") > thresholds.dead_letters)
        .withColumn(
            "error_alarm", F.col("errors") > F.col("checked") * thresholds.error_rate
        )
    )
