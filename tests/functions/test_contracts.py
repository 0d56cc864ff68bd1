import json

import pytest

from blotter.functions.contracts import check_contract
from blotter.functions.payload import Payload, with_parsed_json
from blotter.operators.publishing import producer_error
from blotter.policy import INGEST_CONTRACT, PUBLISHED_CONTRACT
from tests.builders import ABSENT, make_df, collect_column, trade_json

SHAPE = "Invalid trade data"
PREFIX = "trade_id must start with 'TRD'"
QUANTITY = "quantity must be positive"
PRICE = "price must be positive"
DIRECTION = "direction must be BUY or SELL"
CURRENCY = "instrument_metadata -> currency: pattern"
SAME_AS_INGEST = object()

# Overrides for a valid trade, then the expected producer, ingest and published contract errors.
VALIDATION_CASES = [
    ({}, None, "", ""),
    ({"trade_id": "X42"}, PREFIX, "trade_id: pattern", SAME_AS_INGEST),
    ({"trade_id": "TRD1"}, None, "trade_id: pattern", SAME_AS_INGEST),
    ({"trade_id": "TRD0000000042\n"}, None, "trade_id: pattern", SAME_AS_INGEST),
    ({"quantity": -40}, QUANTITY, "quantity: minimum", SAME_AS_INGEST),
    ({"quantity": 0.5}, None, "quantity: minimum", SAME_AS_INGEST),
    ({"quantity": 1.5}, None, "", ""),
    ({"quantity": True}, QUANTITY, "quantity: type", SAME_AS_INGEST),
    ({"price": 0}, PRICE, "price: minimum", SAME_AS_INGEST),
    ({"price": 0.00999}, None, "price: minimum", SAME_AS_INGEST),
    ({"price": 0.01}, None, "", ""),
    ({"price": "12.5"}, PRICE, "price: type", SAME_AS_INGEST),
    ({"direction": "HOLD"}, DIRECTION, "direction: enum", SAME_AS_INGEST),
    (
        {"direction": None},
        DIRECTION,
        "direction: type; direction: enum",
        SAME_AS_INGEST,
    ),
    ({"instrument": ""}, None, "instrument: minLength", SAME_AS_INGEST),
    ({"instrument": "ELEVENCHARS"}, None, "instrument: maxLength", SAME_AS_INGEST),
    ({"instrument": "🌳" * 10}, None, "", ""),
    ({"trader_id": "TRD0007"}, None, "trader_id: pattern", SAME_AS_INGEST),
    ({"exchange": ABSENT}, SHAPE, "", ""),
    ({"exchange": None}, None, "exchange: type", SAME_AS_INGEST),
    ({"timestamp": ABSENT}, None, "", ": required timestamp"),
    ({"timestamp": "soon"}, None, "", ""),
    ({"correlation_id": "c1"}, SHAPE, "", ""),
    ({"note": "hello"}, SHAPE, "", ": additionalProperties"),
    ({"instrument_metadata": {"currency": "usd"}}, SHAPE, "", CURRENCY),
    (
        {"trade_id": "X", "price": 0},
        PREFIX,
        "price: minimum; trade_id: pattern",
        SAME_AS_INGEST,
    ),
    (
        {"price": ABSENT, "quantity": 0},
        SHAPE,
        ": required price; quantity: minimum",
        SAME_AS_INGEST,
    ),
]


def parse_json_texts(spark, texts):
    return with_parsed_json(
        make_df(spark, "text string", [(text,) for text in texts]), "text"
    )


def test_validates_producer_ingest_and_published_contracts(spark):
    overrides, producer, ingest, published = zip(*VALIDATION_CASES)
    trades_df = parse_json_texts(
        spark, [trade_json(**override) for override in overrides]
    )
    assert collect_column(trades_df, producer_error(Payload())) == list(producer)
    assert collect_column(
        trades_df, check_contract(Payload(), INGEST_CONTRACT).violations
    ) == list(ingest)
    assert collect_column(
        trades_df, check_contract(Payload(), PUBLISHED_CONTRACT).violations
    ) == [
        ingest_error if error is SAME_AS_INGEST else error
        for ingest_error, error in zip(ingest, published)
    ]


def test_validates_formats_when_enabled(spark):
    texts = [
        trade_json(correlation_id="0f8fad5b-d9cb-469f-a165-70867728950e"),
        trade_json(timestamp="2024-03-12T12:00:00"),
        trade_json(timestamp="2024-02-30T12:00:00Z", correlation_id="c1"),
    ]
    check = check_contract(Payload(), PUBLISHED_CONTRACT, check_formats=True)
    assert collect_column(parse_json_texts(spark, texts), check.bad_keys) == [
        [],
        ["timestamp"],
        ["correlation_id", "timestamp"],
    ]


def test_validates_custom_contract(spark):
    contract = {
        "title": "Loan",
        "properties": {
            "months": {"type": "integer", "maximum": 60},
            "grade": {"enum": [1, "A", None, False]},
            "terms": {
                "type": ["object", "null"],
                "required": ["rate"],
                "properties": {"rate": {"exclusiveMaximum": 1}},
                "additionalProperties": False,
            },
        },
    }
    loans = [
        {"months": 60.0, "grade": None, "terms": None},
        {"months": 60.5, "grade": "1", "terms": {"rate": 1}},
        {"grade": 0, "terms": {"fee": 2}},
    ]
    df = parse_json_texts(spark, [*map(json.dumps, loans), "{"])
    check = check_contract(Payload(), contract)
    assert collect_column(df, check.violations) == [
        "",
        "grade: enum; months: type; months: maximum; terms -> rate: exclusiveMaximum",
        "grade: enum; terms: required rate; terms: additionalProperties",
        ": json",
    ]
    assert collect_column(df, check.bad_keys)[2:] == [
        ["grade", "terms.fee", "terms.rate"],
        ["$"],
    ]


@pytest.mark.parametrize(
    "contract",
    [
        {"oneOf": []},
        {"properties": {"x": {"items": {}}}},
        {"additionalProperties": {}},
        {"type": "text"},
    ],
)
def test_rejects_unsupported_contract_rules(spark, contract):
    with pytest.raises(ValueError):
        check_contract(Payload(), contract)
