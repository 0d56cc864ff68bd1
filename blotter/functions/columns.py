"""General-purpose helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def holds(condition: Column) -> Column:
    """Treat a null condition as false, so the result and its negation cover every row."""
    return condition.eqNullSafe(True)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, falling back to ``otherwise``."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise).cast("string"))


def compute_once(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate an expensive expression only once per row.

    Catalyst inlines a derived column's expression into every filter that references it, which
    would reparse a payload for each rule. A single-row generator acts as an optimization barrier.
    Filters on other columns are still pushed down to the scan.
    """
    # Select the generator input first: Spark tracks it by position, and that position becomes
    # invalid when a preceding struct column is split into its fields.
    wrapped_df = rows.select(F.array(expression).alias("_boxed"), "*")
    return wrapped_df.withColumn(name, F.explode_outer("_boxed")).drop("_boxed")


def distinct_non_null(values: Iterable[Column]) -> Column:
    """Return an array of the distinct non-null strings in ``values``, preserving order.

    Unlike ``array_compact``, this supports codegen.
    """
    null_string = F.lit(None).cast("string")
    return F.array_except(F.array(*values, null_string), F.array(null_string))
