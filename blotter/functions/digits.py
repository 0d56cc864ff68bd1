"""Digit-string arithmetic for comparing numbers beyond double precision."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZERO, _AFTER_NINE = "0", ":"


def significant_digits(number: Column) -> Column:
    """Strip the sign, decimal point, exponent and leading/trailing zeros from a numeric string."""
    return F.btrim(F.regexp_replace(number, "[eE].*|[^0-9]", ""), F.lit(_ZERO))


def multiply_digits(left: Column, right: Column) -> Column:
    """Return the significant digits of the product of two digit strings, by long multiplication."""

    def multiply(factors: Column) -> Column:
        def accumulate_digit(state: Column, position: Column) -> Column:
            terms = F.transform(
                factors[0], lambda digit, i: digit * F.get(factors[1], position - i)
            )
            total = F.aggregate(
                terms, state.carry, lambda acc, term: acc + F.zeroifnull(term)
            )
            digits = F.concat((total % 10).cast("string"), state.digits)
            return F.struct(
                (total / 10).cast("int").alias("carry"), digits.alias("digits")
            )

        positions = F.sequence(F.lit(0), F.size(F.flatten(factors)))
        initial_state = F.struct(F.lit(0).alias("carry"), F.lit("").alias("digits"))
        return F.aggregate(
            positions,
            initial_state,
            accumulate_digit,
            lambda state: F.btrim(state.digits, F.lit(_ZERO)),
        )

    reversed_digits = [
        F.regexp_extract_all(F.reverse(text), F.lit("."), 0) for text in (left, right)
    ]
    return F.transform(
        F.array(F.array(*reversed_digits).cast("array<array<int>>")), multiply
    )[0]


def compare_significant_digits(
    digits: Column, comparator: Callable[..., Column], bound: Decimal
) -> Column:
    """Compare a number, given as its significant digits, to ``bound`` using ``comparator``.

    The number must be close enough to the bound that leading digits of 9 and 1 can only mean they
    straddle a power of ten. In all other cases the digits are compared lexicographically.
    """
    bound_digits = "".join(map(str, bound.as_tuple().digits)).strip(_ZERO)
    if rollover_rewrite := {"1": ("^9", _ZERO), "9": ("^1", _AFTER_NINE)}.get(
        bound_digits[:1]
    ):
        digits = F.regexp_replace(digits, *rollover_rewrite)
    return (
        comparator(bound_digits, digits)
        if bound < 0
        else comparator(digits, bound_digits)
    )
