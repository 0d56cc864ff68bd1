"""Exact quantiles computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import any_of
from blotter.operators.keyed import lookup_join
from blotter.operators.ordering import add_preceding_aggregates
from blotter.scratch import materialize

_BUCKETS_PER_LOG_UNIT = 64


def _band(value: Column) -> Column:
    """Return an order-preserving log-scale bucket. All finite values fit in under 100,000 buckets."""
    double_value = value.cast("double")
    return F.floor(
        F.signum(double_value) * F.log1p(F.abs(double_value)) * _BUCKETS_PER_LOG_UNIT
    )


def _contains_rank(fraction: float) -> Column:
    """Check whether the quantile's rank falls in the range ``(_below, _below + _count]``."""
    rank = F.ceil(F.col("value_count") * F.lit(Decimal(str(fraction))))
    return (F.col("_below") < rank) & (rank <= F.col("_below") + F.col("_count"))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute ``value_count`` and the nearest-rank quantiles for each group.

    Each quantile is the value at rank ceil(fraction * count). Values must be finite; nulls are
    ignored. The first pass builds a fine-grained histogram to find the bucket containing each
    rank. The second pass sorts only the values in those buckets.
    """
    if not all(0 < fraction <= 1 for fraction in fractions.values()):
        raise ValueError("fractions must be above 0 and at most 1")
    bucketed = df.filter(F.col(value_column).isNotNull()).select(
        *keys, value_column, _band(F.col(value_column)).alias("_band")
    )
    row_count = F.count("*").alias("_count")
    group_window = Window.partitionBy(*keys)
    target_buckets = materialize(
        bucketed.groupBy(*keys, "_band")
        .agg(row_count)
        .withColumn("value_count", F.sum("_count").over(group_window))
        .withColumn(
            "_below",
            F.sum("_count").over(group_window.orderBy("_band")) - F.col("_count"),
        )
        .filter(any_of(map(_contains_rank, fractions.values())))
        .drop("_count")
    )
    candidates = materialize(
        lookup_join(bucketed, target_buckets, [*keys, "_band"], "inner")
        .groupBy(*target_buckets.columns, value_column)
        .agg(row_count)
    )
    ranked = add_preceding_aggregates(
        candidates,
        [*keys, "_band"],
        [value_column],
        totals={"_in_band": F.col("_count")},
    )
    quantile_exprs = [
        F.max(F.when(_contains_rank(fraction), F.col(value_column))).alias(name)
        for name, fraction in fractions.items()
    ]
    return (
        ranked.withColumn("_below", F.col("_below") + F.col("_in_band"))
        .groupBy(*keys, "value_count")
        .agg(*quantile_exprs)
    )
