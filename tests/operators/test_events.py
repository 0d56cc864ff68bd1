"""Tests for event validation, pattern matching, routing, templates and sampling."""

import json
from decimal import Decimal

import pytest

from blotter.functions.payload import Payload, with_payload
from blotter.operators import archive, routing, validation
from tests.builders import ABSENT, envelope, collect_column, table, trade_json, values


def create_bus_events_df(spark, *events):
    return table(spark, "bus_events", list(events))


def test_validate_events_reports_status_and_error(spark):
    # The truncated payload is synthetic test data.
    events_df = create_bus_events_df(
        spark,
        envelope("1 good"),
        envelope("2 other type", "{", detail_type="CreditDecisionMade"),
        envelope("3 no type", detail_type=None),
        envelope("4 no payload", None),
        envelope("5 cut", '{"trade_id": "TRD'),
        envelope("6 no object", "[]"),
        envelope("7 two faults", trade_json(trader_id="X", price=None)),
        envelope("8 lacks a key", trade_json(trade_id=5, price=ABSENT)),
    )
    results = values(
        validation.validate_events(events_df), "event_id", *validation.VERDICT_COLUMNS
    )
    assert [result[1:] for result in results] == [
        (200, "SUCCESS", "TRD0000000042", None, None),
        (200, "SKIPPED", None, None, "No schema defined"),
        (200, "SKIPPED", None, None, "No schema defined"),
        (400, "FAILED", "UNKNOWN", "", "payload must have the key trade_id"),
        (500, "ERROR", None, None, "payload must be valid JSON"),
        (400, "FAILED", "UNKNOWN", "", "payload must be of type object"),
        (400, "FAILED", "TRD0000000042", "price", "price must be of type number"),
        (400, "FAILED", "UNKNOWN", "", "payload must have the key price"),
    ]


def test_validate_events_selects_contract_by_event_type(spark):
    contracts = {"A": {"required": ["a"]}, "B": {"required": ["b"]}}
    events_df = create_bus_events_df(
        spark,
        *[
            envelope(event_type, '{"a": 1}', detail_type=event_type)
            for event_type in "ABC"
        ],
    )
    validated_df = validation.validate_events(events_df, contracts)
    assert collect_column(validated_df, "validation") == [
        "SUCCESS",
        "FAILED",
        "SKIPPED",
    ]
    assert set(
        collect_column(validation.validate_events(events_df, {}), "validation")
    ) == {"SKIPPED"}


def test_routing_at_high_value_threshold(spark):
    events_df = create_bus_events_df(
        spark,
        envelope("at", trade_json(price=1_000_000)),
        envelope("above", trade_json(price=1_000_000.01)),
        envelope(
            "invalid", trade_json(price=2_000_000, quantity=0), source="external.feed"
        ),
        envelope("foreign", trade_json(price=2_000_000), source="external.feed"),
    )
    assert collect_column(routing.with_targets(events_df), "targets") == [
        ["archive", "batch"],
        ["archive", "fraud_review", "alerts"],
        ["archive", "dead_letter"],
        ["archive"],
    ]


def test_routes_match_payloads_without_a_contract(spark):
    events_df = create_bus_events_df(
        spark,
        envelope("low", '{"credit_score": 400}', detail_type="CreditDecisionMade"),
    )
    routes = {"collections": {"detail": {"credit_score": [{"numeric": ["<", 500]}]}}}
    assert values(routing.route_events(events_df, routes), "target") == [
        "archive",
        "collections",
    ]


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ({}, ["a", "b", "c"]),
        ({"detail-type": ["Other"]}, ["c"]),
        ({"resources": ["tag:1", "tag:9"]}, ["a"]),
        ({"detail": {"n": [5]}}, ["a"]),
        ({"detail": {"n": ["5", None]}}, ["b", "c"]),
        ({"detail": {"n": [{"numeric": [">", 0, "<=", 5]}]}}, ["a"]),
        ({"detail": {"fees": {"paid": [True]}}}, ["b"]),
        ({"source": ["elsewhere"], "detail": {"n": [5]}}, []),
    ],
)
def test_match_events_filters_by_pattern(spark, pattern, expected):
    events_df = create_bus_events_df(
        spark,
        envelope("a", '{"n": 5.0, "paid": true}', resources=["tag:1"]),
        envelope("b", '{"n": "5", "fees": {"paid": true}}'),
        envelope("c", '{"n": null, "fees": 1}', detail_type="Other", resources=None),
    )
    assert values(routing.match_events(events_df, pattern), "event_id") == expected


@pytest.mark.parametrize("options", ["BUY", [{"prefix": "B"}], [{"numeric": ["~", 1]}]])
def test_match_events_rejects_malformed_patterns(spark, options):
    with pytest.raises(ValueError):
        routing.match_events(
            create_bus_events_df(spark), {"detail": {"direction": options}}
        )


def test_template_extracts_typed_fields(spark):
    events_df = create_bus_events_df(
        spark, envelope("a", trade_json(fees={"paid": True}, tags=["voice"]))
    )
    template = {
        "tag": "$.tags[0]",
        "price": "$.price:number",
        "price_text": "$.price",
        "paid": "$.fees.paid:boolean",
        "fees": "$.fees:json",
    }
    assert values(routing.reshape_events(events_df, template), *template) == [
        ("voice", Decimal("12.5"), None, True, '{"paid":true}')
    ]


def test_notional_threshold_is_exclusive(spark):
    assert 1.1 * 100 > 110
    amounts = [
        (1.1, 100),
        (1.1, 100.000000001),
        (-2, -100),
        (1e30, 1),
        ("200", 1),
        (10**400, 0),
    ]
    events_df = create_bus_events_df(
        spark, *[envelope("a", trade_json(quantity=q, price=p)) for q, p in amounts]
    )
    exceeded = collect_column(
        with_payload(events_df), routing.notional_exceeds(Payload(), 110)
    )
    assert exceeded == [False, True, True, True, False, False]


def test_sampling_is_keyed_by_trade_and_independent_of_other_rows(spark):
    num_keys = 2000
    trade_events = [
        envelope(f"{stage}-{n}", json.dumps({"trade_id": f"T{n}"}))
        for n in range(num_keys)
        for stage in ("executed", "enriched")
    ]
    events_without_trade_id = [
        envelope(f"lone-{n}", [None, "{", '{"trade_id": ""}'][n % 3])
        for n in range(num_keys)
    ]
    sampled_ids = values(
        archive.sample_events(
            create_bus_events_df(
                spark, *trade_events, *events_without_trade_id, *trade_events
            )
        ),
        "event_id",
    )

    def get_sampled_suffixes(prefix):
        return [
            event_id.split("-")[1]
            for event_id in sampled_ids
            if event_id.startswith(prefix)
        ]

    assert get_sampled_suffixes("executed") == get_sampled_suffixes("enriched")
    for prefix in ("executed", "lone"):
        assert (
            abs(len(get_sampled_suffixes(prefix)) - num_keys / 10)
            <= 1.5 * num_keys**0.5
        )
    subset_ids = values(
        archive.sample_events(create_bus_events_df(spark, *trade_events[::-2])),
        "event_id",
    )
    assert subset_ids == [
        event_id for event_id in sampled_ids if event_id.startswith("enriched")
    ]
