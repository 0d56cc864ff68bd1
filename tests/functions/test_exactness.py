"""Tests for numbers and timestamps at the limits of double precision and Spark casts."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from blotter.functions.payload import COMPARISONS, Payload, with_parsed_json
from blotter.functions.times import (
    format_iso_timestamp,
    parse_timestamp,
    parse_local_date,
)
from blotter.operators.routing import notional_exceeds
from blotter.operators.trades import parse_trade_lines
from tests.builders import make_df, collect_column, values


def parse_json_texts(spark, texts):
    return with_parsed_json(
        make_df(spark, "text string", [(text,) for text in texts]), "text"
    )


def test_notional_comparison_is_exact_near_threshold(spark):
    rng = random.Random(0)
    factors = [
        ("6", "1666.6666666666665"),
        ("3", "3333.333333333334"),
        ("1", "10000.000000000002"),
    ]
    factors += [
        ("8", "1250"),
        ("-2.5e3", "-4.0"),
        ("0." + "9" * 37, "10000." + "0" * 32 + "2"),
    ]
    factors += [
        (repr(x), repr(10_000 / x)) for x in (rng.uniform(1, 9999) for _ in range(200))
    ]
    trades_df = parse_json_texts(
        spark, [f'{{"quantity": {q}, "price": {p}}}' for q, p in factors]
    )
    expected = [Fraction(q) * Fraction(p) > 10_000 for q, p in factors]
    assert expected[:6] == [False, True, True, False, False, True]
    assert collect_column(trades_df, notional_exceeds(Payload(), 10_000)) == expected


@pytest.mark.parametrize("bound", ["0.01", "1000000", "-1", "0", "0.95"])
def test_compares_bounds_at_full_precision(spark, bound):
    numbers = [
        "0.009999999999999999999999",
        "0.01",
        "0.010",
        "0.010000000000000000000001",
        "1e-2",
    ]
    numbers += [
        "999999." + "9" * 32,
        "1000000",
        "1E6",
        "1000000." + "0" * 30 + "1",
        "0",
        "-0.0",
    ]
    numbers += [
        "-1",
        "-0." + "9" * 30,
        "-1." + "0" * 30 + "1",
        "0.95",
        "0.94" + "9" * 30,
    ]
    df = parse_json_texts(spark, numbers)
    comparisons = F.array(
        *[Payload().compare(op, Decimal(bound)) for op in COMPARISONS]
    )
    expected = [
        [compare(Decimal(n), Decimal(bound)) for compare in COMPARISONS.values()]
        for n in numbers
    ]
    assert collect_column(df, comparisons) == expected


def test_parses_utc_offsets_under_24_hours(spark):
    texts = [
        f"2024-02-01T10:00:00.5{offset}" for offset in ("+19:00", "-23:59", "+24:00")
    ]
    df = make_df(
        spark,
        "text string",
        [(text,) for text in [*texts, "2024-02-30T10:00:00+19:00"]],
    )
    expected = [
        "2024-01-31T15:00:00.500000Z",
        "2024-02-02T09:59:00.500000Z",
        None,
        None,
    ]
    assert collect_column(df, format_iso_timestamp(parse_timestamp("text"))) == expected
    assert (
        collect_column(df, parse_local_date("text").cast("string"))
        == ["2024-02-01"] * 2 + [None] * 2
    )


def test_preserves_raw_json_text_of_non_string_values(spark):
    line = r"""{"note": "5 \" -1", "trade_id": 1.50, "instrument": 7203.0, "trader_id": -1e3,
        "direction": {"z":[2.0,true],"a":"3"}, "exchange": null, "correlation_id": false}"""
    trades_df = parse_trade_lines(make_df(spark, "line_text string", [(line,)]))
    columns = [
        "trade_id",
        "instrument",
        "trader_id",
        "direction",
        "exchange",
        "correlation_id",
    ]
    expected = ("1.50", "7203.0", "-1e3", '{"z":[2.0,true],"a":"3"}', None, "false")
    assert values(trades_df, *columns) == [expected]
