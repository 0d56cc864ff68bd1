"""Fuzz tests comparing JSON and timestamp parsing in Spark with Python's standard library.

All input corruption is synthetic.
"""

import json
import random
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from blotter.functions.contracts import check_contract
from blotter.functions.payload import Payload, with_parsed_json
from blotter.functions.times import parse_timestamp, parse_local_date
from blotter.policy import INGEST_CONTRACT
from tests.builders import make_df, collect_column, trade_json


def generate_corrupted_texts(originals, alphabet, count):
    rng = random.Random(3)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        yield text


def without_repeated_keys(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def try_parse_json(text):
    """Return the parsed value in a single-element list, or an empty list for malformed JSON."""
    number_parsers = {"parse_float": Decimal, "parse_int": Decimal}
    try:
        return [
            json.loads(text, object_pairs_hook=without_repeated_keys, **number_parsers)
        ]
    except ValueError:
        return []


def meets_ingest_rules(trade):
    def matches_pattern(key, pattern):
        return isinstance(trade.get(key), str) and bool(
            re.fullmatch(pattern, trade[key], re.S)
        )

    def meets_minimum(key, minimum):
        return isinstance(trade.get(key), Decimal) and trade[key] >= Decimal(minimum)

    return (
        isinstance(trade, dict)
        and matches_pattern("trade_id", "TRD[0-9]{10}")
        and matches_pattern("trader_id", "TRD[0-9]{3}")
        and matches_pattern("instrument", ".{1,10}")
        and matches_pattern("direction", "BUY|SELL")
        and meets_minimum("quantity", "1")
        and meets_minimum("price", "0.01")
        and all(
            isinstance(trade.get(key, ""), str) for key in ("exchange", "timestamp")
        )
    )


def test_fuzzed_trade_validation_matches_python(spark):
    texts = list(
        generate_corrupted_texts(
            [trade_json(quantity=1, price=0.01)], '{}[]",:\\-+.e019 \t\n\0é', 20_000
        )
    )
    df = with_parsed_json(
        make_df(spark, "text string", [(text,) for text in texts]), "text"
    )
    assert collect_column(df, Payload().present) == [
        bool(try_parse_json(text)) for text in texts
    ]
    assert collect_column(df, check_contract(Payload(), INGEST_CONTRACT).passed) == [
        any(map(meets_ingest_rules, try_parse_json(text))) for text in texts
    ]


def test_fuzzed_number_parsing_matches_python(spark):
    def parse_amount(text):
        for number in try_parse_json(text):
            if number.copy_abs() < Decimal("99999999999999.99995"):
                return number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        return None

    texts = list(
        generate_corrupted_texts(
            ["12.34565", "-0.00005", "1.5e3", "9999999999999.5"], "-+.e059", 5_000
        )
    )
    df = with_parsed_json(
        make_df(spark, "text string", [(f'{{"x": {text}}}',) for text in texts]), "text"
    )
    assert collect_column(df, Payload()["x"].decimal()) == list(
        map(parse_amount, texts)
    )


def test_fuzzed_timestamp_parsing_matches_python(spark):
    def parse_datetime(text):
        pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
        try:
            value = (
                datetime.fromisoformat(text)
                if re.fullmatch(pattern, text, re.ASCII)
                else None
            )
        except ValueError:
            return None
        if value is None or abs(value.utcoffset() or timedelta(0)) > timedelta(
            hours=18
        ):
            return None
        return value if value.tzinfo else value.replace(tzinfo=UTC)

    originals = [
        "2024-02-29T23:50:00Z",
        "2024-10-30T00:00:59.123456",
        "1999-12-31T14:00:00-08:00",
    ]
    texts = list(generate_corrupted_texts(originals, "0123469-+:.TZ ９", 20_000))
    df = make_df(spark, "text string", [(text,) for text in texts])
    timestamps = list(map(parse_datetime, texts))
    assert collect_column(df, parse_local_date("text")) == [
        value and value.date() for value in timestamps
    ]
    assert collect_column(df, parse_timestamp("text")) == [
        value and value.astimezone(UTC).replace(tzinfo=None) for value in timestamps
    ]
