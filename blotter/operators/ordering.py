"""Skew-tolerant running totals, row numbers and previous values.

A plain window sorts each group in one task, which fails on heavily skewed keys. This module
range-partitions the table into equally sized slices, regardless of group boundaries. A window runs
within each slice, and groups that span slices are offset by the aggregates of their earlier slices.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blotter.operators.keyed import lookup_join
from blotter.scratch import materialize
from blotter.sizing import estimate_source_bytes, estimate_task_count

_BYTES_PER_SLICE = 128 << 20
_ROWS_PER_SLICE = 4_000_000
_SAMPLES_PER_SLICE = 20
# Row size assumed when sampling small tables, so that wide rows still yield enough samples.
_WIDE_ROW_BYTES = 1000


def _sample_slice_bounds(rows: DataFrame, sort_key: Column) -> tuple[Column, int]:
    """Sample ``sort_key`` and return the sorted upper bounds of the slices and the slice count."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = min(
        _ROWS_PER_SLICE,
        estimate_source_bytes(rows) / _WIDE_ROW_BYTES / shuffle_partitions,
    )
    fraction = _SAMPLES_PER_SLICE / max(rows_per_slice, _SAMPLES_PER_SLICE)
    sample = materialize(
        rows.select(sort_key.alias("position")).sample(fraction, seed=0)
    )
    sample_count = sample.count()
    slices_by_row_count = math.ceil(sample_count / fraction / _ROWS_PER_SLICE)
    num_slices = max(
        shuffle_partitions,
        slices_by_row_count,
        estimate_task_count(rows, _BYTES_PER_SLICE),
    )
    subsample = sample.sample(
        min(1.0, 10 * _SAMPLES_PER_SLICE * num_slices / max(sample_count, 1)), seed=0
    )
    sorted_keys = F.sort_array(F.collect_list("position"))
    upper_bounds = F.transform(
        F.sequence(F.lit(1), F.lit(num_slices)),
        lambda i: F.get(
            sorted_keys, (i / num_slices * F.size(sorted_keys)).cast("int")
        ),
    )
    return subsample.agg(upper_bounds).scalar(), num_slices


def _partition_into_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign ``_slice`` by binary search over the bounds, and put each slice in its own partition.

    The input partition ID breaks ties, so even long runs of duplicates are split. The partition
    count is explicit because Spark would otherwise coalesce slices by compressed size, which is
    tiny for duplicates.
    """
    sort_columns = [*map(F.col, [*keys, *order_by]), F.spark_partition_id()]
    sort_key = F.struct(
        *[column.alias(f"part_{i}") for i, column in enumerate(sort_columns)]
    )
    bounds, num_slices = _sample_slice_bounds(rows, sort_key)
    rows = rows.withColumns({"_position": sort_key, "_slice": F.lit(0)})
    for bit in reversed(range((num_slices - 1).bit_length())):
        candidate_slice = F.col("_slice") + (1 << bit)
        reaches_bound = F.get(bounds, candidate_slice - 1) <= F.col("_position")
        rows = rows.withColumn(
            "_slice", F.when(reaches_bound, candidate_slice).otherwise(F.col("_slice"))
        )
    return rows.drop("_position").repartitionById(num_slices, "_slice")


@dataclass(frozen=True)
class _RunningAggregates:
    """Running aggregates over struct fields: sum ``totals`` and forward-fill ``latest``."""

    totals: Sequence[str]
    latest: Sequence[str]

    def over_earlier_rows(self, values: Column, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        sums = [F.sum(values[name]).over(frame).alias(name) for name in self.totals]
        last_values = [
            F.last(values[name], True).over(frame).alias(name) for name in self.latest
        ]
        return F.struct(*sums, *last_values)

    def combined(self, earlier: Column, later: Column) -> Column:
        sums = [
            (
                F.coalesce(earlier[name], F.lit(0)) + F.coalesce(later[name], F.lit(0))
            ).alias(name)
            for name in self.totals
        ]
        last_values = [
            F.coalesce(later[name], earlier[name]).alias(name) for name in self.latest
        ]
        return F.struct(*sums, *last_values)


def _compute_slice_offsets(
    windowed: DataFrame, keys: Sequence[str], aggregates: _RunningAggregates
) -> DataFrame:
    """Compute the offsets from earlier slices for the first and last group of each slice.

    Only those groups can span slices, so there are at most two rows per slice for any table size.
    """
    group_summary = F.struct(*keys, "_through")
    boundary_groups = (
        windowed.filter(F.col("_through").isNotNull())
        .groupBy("_slice")
        .agg(
            F.array_distinct(F.array(F.min(group_summary), F.max(group_summary))).alias(
                "_edges"
            )
        )
        .select("_slice", F.inline("_edges"))
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    offset = aggregates.over_earlier_rows(F.col("_through"), group_window)
    return boundary_groups.select("_slice", *keys, offset.alias("_carried"))


def add_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, excluding the current row.

    Rows are grouped by ``keys`` and sorted by ``order_by``, ascending with nulls first. Each entry
    of ``totals`` adds a column with the sum over the preceding rows, or 0 if there are none. Each
    entry of ``latest`` adds a column with the last preceding non-null value.

    The sort columns are sampled first, so materialize inputs that are expensive to compute.
    """
    totals, latest = totals or {}, latest or {}
    aggregates = _RunningAggregates(list(totals), list(latest))
    values = F.struct(
        *[value.alias(name) for name, value in {**totals, **latest}.items()]
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    preceding = F.col("_before")

    # The slices are read twice, so materialize them to avoid repeating the sort.
    windowed = materialize(
        _partition_into_slices(rows, keys, order_by)
        .withColumns(
            {
                "_before": aggregates.over_earlier_rows(values, slice_window),
                "_ends_group": F.lead("_slice").over(slice_window).isNull(),
            }
        )
        .withColumn(
            "_through",
            F.when(F.col("_ends_group"), aggregates.combined(preceding, values)),
        )
    )
    slice_offsets = F.broadcast(_compute_slice_offsets(windowed, keys, aggregates))
    return (
        lookup_join(windowed, slice_offsets, ["_slice", *keys])
        .withColumn("_before", aggregates.combined(F.col("_carried"), preceding))
        .select(*rows.columns, "_before.*")
    )


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers per group, or across the whole table if ``keys`` is empty."""
    numbered = add_preceding_aggregates(rows, keys, order_by, totals={name: F.lit(1)})
    return numbered.withColumn(name, F.col(name) + start)


def top_n_per_key(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    count: int,
    name: str = "recency",
) -> DataFrame:
    """Return the top ``count`` rows per key by ``order_by`` descending, numbered from 1.

    Spark applies the limit in each task before the shuffle, so a skewed key is not shuffled in
    full. This applies up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1000).
    """
    window = Window.partitionBy(key).orderBy(*map(F.desc_nulls_last, order_by))
    return rows.withColumn(name, F.row_number().over(window)).filter(
        F.col(name) <= count
    )
