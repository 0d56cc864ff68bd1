"""Data quality checks and audits for trades in the data lake and their source files."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import all_of, first_matching_label, holds
from blotter.functions.money import is_price_in_range, ratio
from blotter.functions.text import is_non_empty
from blotter.functions.times import (
    DAY,
    to_micros,
    micros_between,
    utc_date,
    parse_local_date,
)
from blotter.operators.keyed import lookup_join
from blotter.operators.quantiles import exact_quantiles
from blotter.operators.trades import (
    BLANK_LINE,
    MALFORMED_LINE,
    TRADE_LINE,
    filter_valid_trade_dates,
    parse_trade_lines,
    with_event_time,
)
from blotter.policy import BUY, INGEST_CONTRACT, LATENCY_SLO, PRICE_CEILING, SELL
from blotter.scratch import materialize

RELEASED, HELD = "RELEASED", "HELD"


def flag_price_outliers(
    trades: DataFrame, lower_bound: int = 0, upper_bound: int = PRICE_CEILING
) -> DataFrame:
    """Add ``needs_review`` and its ``reason`` for prices not strictly between the bounds."""
    price = F.col("price")
    reasons = {
        "MISSING": price.isNull(),
        "TOO_LOW": price <= lower_bound,
        "TOO_HIGH": price >= upper_bound,
    }
    return trades.withColumns(
        {
            "needs_review": ~is_price_in_range(lower_bound, upper_bound),
            "reason": first_matching_label(reasons),
        }
    )


def price_deviation_outliers(
    trades: DataFrame, tolerance: Decimal = Decimal("0.05"), min_trades: int = 5
) -> DataFrame:
    """Return trades priced outside the relative ``tolerance`` of their instrument's daily median."""
    group_keys = ["instrument", "trade_date"]
    valid_trades = filter_valid_trade_dates(
        trades.filter(F.col("instrument").isNotNull() & (F.col("price") > 0))
    )
    medians = (
        exact_quantiles(valid_trades, group_keys, "price", {"median_price": 0.5})
        .withColumnRenamed("value_count", "day_trades")
        .filter(F.col("day_trades") >= min_trades)
    )
    median = F.col("median_price")
    return (
        lookup_join(valid_trades, medians, group_keys, "inner")
        .filter(F.abs(F.col("price") - median) > median * F.lit(tolerance))
        .withColumn("price_ratio", ratio("price", median))
    )


def evaluate_quality_gate(
    trades: DataFrame, max_invalid_share: Decimal = Decimal("0.05")
) -> DataFrame:
    """Mark each trade date HELD if its share of invalid prices exceeds the limit, else RELEASED.

    Released dates also report the total volume and top instrument by volume of their valid trades.
    """
    valid_volume = F.when(
        is_price_in_range() & F.col("instrument").isNotNull(), F.col("quantity")
    )
    instrument_stats = (
        filter_valid_trade_dates(trades)
        .groupBy("trade_date", "instrument")
        .agg(
            F.count("*").alias("trade_count"),
            F.count_if(~is_price_in_range()).alias("bad_count"),
            F.sum(valid_volume).alias("volume"),
        )
    )
    volume = F.col("volume")
    sort_key = F.when(
        volume.isNotNull(), F.struct((-volume).alias("deficit"), "instrument")
    )
    is_released = F.sum("bad_count") <= F.sum("trade_count") * F.lit(max_invalid_share)
    return instrument_stats.groupBy("trade_date").agg(
        F.sum("trade_count").alias("trade_count"),
        F.sum("bad_count").alias("bad_count"),
        F.when(is_released, RELEASED).otherwise(HELD).alias("status"),
        F.when(is_released, F.sum(volume).cast("decimal(28,4)")).alias("total_volume"),
        F.when(is_released, F.min(sort_key)["instrument"]).alias("top_instrument"),
    )


def quality_scorecard(trades: DataFrame) -> DataFrame:
    """Count checked and failed rows per landing date and data quality rule.

    The duplicate ID count is the number of rows with an ID minus those whose ID occurs only once,
    which avoids joining per-ID counts back to the rows.
    """
    rules = {
        "required_fields": all_of(
            is_non_empty(F.col(name).cast("string"))
            for name in INGEST_CONTRACT["required"]
        ),
        "price_range": is_price_in_range(),
        "quantity_minimum": holds(F.col("quantity") >= 1),
        "direction_value": holds(F.col("direction").isin(BUY, SELL)),
        "timestamp_readable": parse_local_date("timestamp").isNotNull(),
    }
    dated_trades = trades.withColumn("landing_date", utc_date("landed_at"))
    daily_counts = dated_trades.groupBy("landing_date").agg(
        F.count("*").alias("checked"),
        F.count_if(is_non_empty("trade_id")).alias("with_id"),
        *[F.count_if(~rule).alias(name) for name, rule in rules.items()],
    )
    unique_id_counts = (
        dated_trades.filter(is_non_empty("trade_id"))
        .groupBy("trade_id")
        .agg(F.count("*").alias("copies"), F.min("landing_date").alias("landing_date"))
        .filter(F.col("copies") == 1)
        .groupBy("landing_date")
        .agg(F.count("*").alias("alone"))
    )
    return (
        daily_counts.join(unique_id_counts, "landing_date", "left")
        .withColumn("duplicate_id", F.col("with_id") - F.coalesce("alone", F.lit(0)))
        .unpivot(
            ["landing_date", "checked"], [*rules, "duplicate_id"], "rule_name", "failed"
        )
        .select("landing_date", "rule_name", "checked", "failed")
    )


def compute_ingestion_latency(
    trades: DataFrame, slo: timedelta = LATENCY_SLO
) -> DataFrame:
    """Compute event-to-landing latency statistics per exchange and trade date."""
    group_keys = ["exchange", "trade_date"]
    latency = F.col("delay")
    timestamped_trades = with_event_time(filter_valid_trade_dates(trades))
    latencies = materialize(
        timestamped_trades.select(
            *group_keys, micros_between("event_time", "landed_at").alias("delay")
        )
    )
    stats = latencies.groupBy(*group_keys).agg(
        F.count("*").alias("trade_count"),
        F.count_if(latency < 0).alias("early_count"),
        F.count_if(latency >= to_micros(slo)).alias("missed_goal_count"),
        F.count_if(latency >= to_micros(DAY)).alias("over_day_count"),
        F.max(latency).alias("max_micros"),
    )
    quantiles = {"p50_micros": 0.5, "p95_micros": 0.95}
    return lookup_join(
        stats, exact_quantiles(latencies, group_keys, "delay", quantiles), group_keys
    ).select(*stats.drop("max_micros").columns, *quantiles, "max_micros")


def audit_trade_files(lines: DataFrame) -> DataFrame:
    """Count the blank, trade, malformed and duplicate lines in each file.

    Grouping sets aggregate by file and by line hash in a single pass. Each distinct trade line is
    attributed to the file where it first appeared; a file's other trade lines are duplicates.
    """
    line_kind = F.col("line_kind")
    kind_conditions = {
        f"{name}_count": line_kind == name
        for name in (BLANK_LINE, TRADE_LINE, MALFORMED_LINE)
    }
    digest = F.when(line_kind == TRADE_LINE, F.unhex(F.sha2("line_text", 256)))
    is_digest_group = F.grouping("file_name") == 1
    first_file = F.min(F.struct("landed_at", F.col("origin")))["origin"]
    file_metrics = {
        "line_count": F.count("*"),
        **{name: F.count_if(condition) for name, condition in kind_conditions.items()},
        "first_malformed_line": F.min(
            F.when(line_kind == MALFORMED_LINE, F.col("line_no"))
        ),
    }
    group_stats = (
        parse_trade_lines(lines)
        .withColumns({"digest": digest, "origin": F.col("file_name")})
        .groupingSets([["file_name"], ["digest"]], "file_name", "digest")
        .agg(
            first_file.alias("first_file"),
            (is_digest_group & F.col("digest").isNotNull()).alias("is_new_text"),
            *[
                F.when(~is_digest_group, metric).alias(name)
                for name, metric in file_metrics.items()
            ],
        )
    )
    return group_stats.groupBy(F.col("first_file").alias("file_name")).agg(
        *[F.sum(name).alias(name) for name in ("line_count", *kind_conditions)],
        F.min("first_malformed_line").alias("first_malformed_line"),
        (F.sum("trade_count") - F.count_if("is_new_text")).alias("repeated_count"),
    )
