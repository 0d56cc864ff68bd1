"""Event pattern matching using column expressions.

A pattern is a dict that mirrors the structure of an event. Every field must match one of the
options in its list, and ``detail`` can be nested to the same depth as the payload::

    {
        "source": ["investment.trading", "external.feed"],
        "detail": {"price": [{"numeric": [">", 0, "<=", 500]}], "fees": {"currency": ["EUR"]}},
    }

An option is a JSON literal or a ``numeric`` list of comparisons that must all be true. Types are
never coerced, and a missing key never matches. ``detail-type`` is an alias for ``detail_type``.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.columns import all_of, any_of
from blotter.functions.payload import Json, Payload

Pattern = Mapping[str, Any]


def _get_match_options(value: Any) -> list:
    if not isinstance(value, list | tuple):
        raise ValueError(f"a pattern lists its options, got {value!r}")
    return list(value)


def _field_matches(name: str, options: list) -> Column:
    if name == "resources":
        return F.arrays_overlap(name, F.lit(options))
    return F.col(name.replace("-", "_")).isin(options)


def _option_matches(value: Json, option: Any) -> Column:
    if not isinstance(option, Mapping):
        return value.equals(option)
    terms = option.get("numeric")
    if len(option) != 1 or not terms or len(terms) % 2:
        raise ValueError(f"unsupported pattern option: {option!r}")
    return all_of(
        value.compare(op, bound) for op, bound in zip(terms[::2], terms[1::2])
    )


def _value_matches(value: Json, pattern: Any) -> Column:
    if isinstance(pattern, Mapping):
        return all_of(
            _value_matches(value[key], subpattern)
            for key, subpattern in pattern.items()
        )
    return any_of(
        _option_matches(value, option) for option in _get_match_options(pattern)
    )


def envelope_matches(pattern: Pattern) -> Column:
    """Build a predicate on envelope fields only, which can be pushed down to a Parquet scan."""
    fields = [name for name in pattern if name != "detail"]
    return all_of(
        _field_matches(name, _get_match_options(pattern[name])) for name in fields
    )


def needs_payload(pattern: Pattern) -> Column:
    """Check whether an envelope's payload must be parsed to evaluate the pattern."""
    return envelope_matches(pattern) if "detail" in pattern else F.lit(False)


def event_matches(pattern: Pattern) -> Column:
    """Check whether an event matches the pattern. The payload must already be parsed."""
    return envelope_matches(pattern) & _value_matches(
        Payload(), pattern.get("detail", {})
    )
