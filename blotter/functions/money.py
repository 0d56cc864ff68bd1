"""Exact arithmetic on quantities and prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnOrName, as_column, holds
from blotter.policy import PRICE_CEILING
from blotter.schemas import AMOUNT

_PLAIN_DECIMAL = r"^-?\d+(?:\.\d+)?\z"


def notional() -> Column:
    """Return a trade's exact, signed notional value (quantity times price)."""
    return F.col("quantity") * F.col("price")


def is_price_in_range(lower_bound: int = 0, upper_bound: int = PRICE_CEILING) -> Column:
    """Check that the price is strictly between the bounds. Null prices fail this quality check."""
    return holds((F.col("price") > lower_bound) & (F.col("price") < upper_bound))


def has_positive_amounts() -> Column:
    """Check that a trade's quantity and price are both positive."""
    return (F.col("quantity") > 0) & (F.col("price") > 0)


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as ``AMOUNT``, rounding half up; null if invalid or too large."""
    text = as_column(text)
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(AMOUNT))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles to avoid decimal rounding. Returns null on division by zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def sum_where(condition: Column, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return F.try_sum(F.coalesce(F.when(condition, as_column(amount)), F.lit(0)))


def order_of_magnitude(value: Column) -> Column:
    """Return k such that 10^k <= value < 10^(k+1), for a positive decimal with scale up to 8.

    Counts digits because a logarithm can be off by one near a power of ten due to rounding.
    """
    integer_digits = F.length(F.floor(value).cast("string"))
    scaled = (value.cast("decimal(9,8)") * 10**8).cast("long")
    fraction_digits = F.length(scaled.cast("string"))
    return F.when(value >= 1, integer_digits - 1).when(value > 0, fraction_digits - 9)
