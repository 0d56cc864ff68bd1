"""Exact and approximate data profiling."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import all_of, first_matching_label
from blotter.functions.money import notional, order_of_magnitude
from blotter.functions.times import utc_date

# A frequent-items sketch with m counters has a maximum error of 3.5 / m of the row count.
_FREQUENCY_ERROR_FACTOR = 3.5
# Sketches are pre-aggregated in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_PRECISION = 14


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to strings and unpivot them into ``column_name`` and ``column_value``."""
    string_df = df.select(*[F.col(name).cast("string") for name in columns])
    return string_df.unpivot([], list(columns), "column_name", "column_value")


def profile_table(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Compute each column's exact null and distinct counts, and its min and max as strings.

    ``duplicate_keys`` is the number of rows that repeat an earlier non-null value of ``key``.
    """
    profiled_columns = list(dict.fromkeys([*columns, key]))

    def aggregate_columns(agg_func: Callable[[str], Column], alias: str) -> Column:
        return F.struct(
            *[agg_func(name).alias(name) for name in profiled_columns]
        ).alias(alias)

    basic_stats = df.agg(
        F.count("*").alias("size"),
        aggregate_columns(F.count, "filled"),
        aggregate_columns(lambda name: F.min(name).cast("string"), "least"),
        aggregate_columns(lambda name: F.max(name).cast("string"), "greatest"),
    )
    distinct_values = (
        _unpivot_columns(df, profiled_columns)
        .filter(F.col("column_value").isNotNull())
        .distinct()
    )
    cardinalities = distinct_values.agg(
        aggregate_columns(
            lambda name: F.count_if(F.col("column_name") == name), "distinct"
        )
    )
    combined = basic_stats.unionByName(cardinalities, allowMissingColumns=True)
    stats = combined.agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in combined.columns]
    )

    row_count = F.col("size")
    non_null_counts = F.col("filled")
    distinct_counts = F.col("distinct")
    column_profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - non_null_counts[name]).alias("null_count"),
            distinct_counts[name].alias("distinct_count"),
            F.col("least")[name].alias("min_value"),
            F.col("greatest")[name].alias("max_value"),
            (non_null_counts[key] - distinct_counts[key]).alias("duplicate_keys"),
        )
        for name in columns
    ]
    return stats.select(F.inline(F.array(*column_profiles)))


def value_distributions(trades: DataFrame) -> DataFrame:
    """Build order-of-magnitude histograms of quantity, price and notional per exchange."""
    value = F.col("value")
    value_kinds = {"MISSING": value.isNull(), "NEGATIVE": value < 0, "ZERO": value == 0}
    histogram_window = Window.partitionBy("exchange", "measure")
    return (
        trades.withColumn("notional", notional())
        .unpivot(["exchange"], ["quantity", "price", "notional"], "measure", "value")
        .groupBy(
            "exchange",
            "measure",
            first_matching_label(value_kinds, otherwise="POSITIVE").alias("value_kind"),
            order_of_magnitude(value).alias("magnitude"),
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "share", F.col("row_count") / F.sum("row_count").over(histogram_window)
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that occur in more than ``min_share`` of the rows, using single-pass sketches.

    There are no false negatives, but values just below the threshold may be included. The count
    error is at most ``min_share / 10`` of the total row count.
    """
    max_error = min_share / 10
    num_counters = int(_FREQUENCY_ERROR_FACTOR / max_error) + 1
    threshold = min_share - max_error
    max_candidates = int(1 / (threshold - max_error)) + 2
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("column_value"), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_candidates)
    )
    return (
        _unpivot_columns(df, columns)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("size"))
        .groupBy("column_name")
        .agg(merged_sketch.alias("sketch"), F.sum("size").alias("size"))
        .select(
            "column_name",
            "size",
            F.inline(top_k).alias("column_value", "estimated_count"),
        )
        .filter(F.col("column_value").isNotNull())
        .filter(F.col("estimated_count") > F.col("size") * threshold)
        .drop("size")
    )


def build_daily_activity_sketches(trades: DataFrame) -> DataFrame:
    """Build HLL sketches of trade IDs and trader-instrument pairs per exchange and landing date."""

    def build_hll_sketch(*columns: str) -> Column:
        # Hash the values because the sketch would ignore empty strings.
        all_non_null = all_of(F.col(name).isNotNull() for name in columns)
        return F.hll_sketch_agg(
            F.when(all_non_null, F.xxhash64(*columns)), _DISTINCT_PRECISION
        )

    return trades.groupBy("exchange", utc_date("landed_at").alias("landing_date")).agg(
        F.count("*").alias("row_count"),
        build_hll_sketch("trade_id").alias("trades"),
        build_hll_sketch("trader_id", "instrument").alias("pairs"),
    )


def merge_activity_sketches(sketches: DataFrame) -> DataFrame:
    """Merge partial sketches into one row per exchange and landing date."""
    merged_sketches = [
        F.hll_union_agg(name).alias(name) for name in ("trades", "pairs")
    ]
    grouped = sketches.groupBy("exchange", "landing_date")
    return grouped.agg(F.sum("row_count").alias("row_count"), *merged_sketches)


def _activity_estimate_columns() -> list[Column]:
    distinct_counts = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"distinct_{name}")
        for name in ("trades", "pairs")
    ]
    return [F.sum("row_count").alias("row_count"), *distinct_counts]


def estimate_activity_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate activity per exchange over an inclusive date range, from the daily sketches."""
    sketches_in_range = sketches.filter(
        F.col("landing_date").between(start_date, end_date)
    )
    return sketches_in_range.groupBy("exchange").agg(*_activity_estimate_columns())


def estimate_activity_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into daily, monthly and overall activity estimates per exchange."""
    landing_date = F.col("landing_date")
    period_starts = {
        "DAY": landing_date,
        "MONTH": F.trunc(landing_date, "month"),
        "ALL": F.lit(None).cast("date"),
    }
    period_sketches = sketches.withColumns(period_starts).unpivot(
        sketches.columns, list(period_starts), "period_kind", "period_start"
    )
    return period_sketches.groupBy("exchange", "period_kind", "period_start").agg(
        *_activity_estimate_columns()
    )
