"""Skew-tolerant lookup joins and per-key aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import all_of


def lookup_join(
    rows: DataFrame, lookup_table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_table``, which must have one row per join key.

    The join is null-safe. There is no broadcast hint: Spark broadcasts ``lookup_table`` when its
    runtime size is under the session's threshold, and otherwise splits skewed keys across tasks.
    Skew join optimization requires both sides to be shuffled for the join itself. The null-safe
    condition ensures this even when ``lookup_table`` was just aggregated by the same keys.
    """
    key_aliases = {key: f"_lookup_{key}" for key in on}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(lookup_table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with nulls sorting lowest.

    ``aggregates`` are computed over all rows of each key. Using an aggregation instead of a window
    means each task shuffles only one row per key.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias(
        "_winner"
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(latest_row, *agg_exprs)
        .select(*keys, "_winner.*", *aggregates)
    )
