import json
from collections import defaultdict
from decimal import Decimal
from pathlib import Path
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from blotter.operators.publishing import to_submissions
from blotter.plans import publishing
from blotter.queries import enrichment as enrichment_queries
from blotter.queries import publishing as queries
from blotter.sources.event_log import event_log_path, read_event_log
from blotter.sources.tables import load_table
from tests.builders import (
    ABSENT,
    decision,
    instrument,
    lake_trade,
    queue_batch,
    stop,
    submission,
    table,
    trade,
    trade_json,
    values,
)
from tests.comparison import records


@pytest.fixture
def logged(spark, target):
    return lambda: records(read_event_log(spark, event_log_path(target)))


def submissions(spark, *rows):
    return table(spark, "trade_submissions", list(rows))


def test_publishes_valid_trades_and_stores_rejects(spark, target, stored, logged):
    submissions_df = submissions(
        spark,
        submission(1, trade_json(timestamp=ABSENT)),
        submission(2, trade_json(quantity=-1)),
    )
    receipts_df = publishing.publish_trades(
        submissions_df, target, source="desk.north", bus="side-bus"
    )
    (event,) = logged()
    detail = json.loads(event["detail"])
    assert UUID(detail.pop("correlation_id")).version == 4
    assert detail == trade(timestamp="2024-03-12T12:00:00.000000")
    assert (event["source"], event["event_bus"]) == ("desk.north", "side-bus")
    assert event["resources"] == ["trading:instrument:OAK", "trading:trader:TRD007"]
    assert values(receipts_df, "call_id", "envelope.event_id") == [
        (1, event["event_id"]),
        (2, None),
    ]
    rejects = values(stored("rejects/trades"), "call_id", "payload", "error")
    assert rejects == [(2, trade_json(quantity=-1), "quantity must be positive")]


def test_strict_mode_writes_nothing_if_any_record_is_rejected(spark, target, logged):
    valid = submission(1, trade_json())
    invalid = submission(2, trade_json(direction="HOLD"))
    with pytest.raises(publishing.RejectedRecordsError) as exc_info:
        publishing.publish_trades(
            submissions(spark, valid, invalid), target, on_error="raise"
        )
    assert exc_info.value.counts == {"direction must be BUY or SELL": 1}
    decisions_df = table(
        spark, "credit_decisions", [decision(), decision(credit_score=851)]
    )
    with pytest.raises(publishing.RejectedRecordsError, match="between 300 and 850"):
        publishing.publish_credit_decisions(decisions_df, target, on_error="raise")
    assert not Path(target).exists()
    publishing.publish_trades(submissions(spark, valid), target, on_error="raise")
    assert len(logged()) == 1


def test_retry_resumes_idempotently_and_new_run_appends(
    spark, target, stored, logged, monkeypatch
):
    submissions_df = submissions(
        spark, submission(1, trade_json()), submission(2, None)
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(publishing, "append_events", stop)
        publishing.publish_trades(submissions_df, target, run_id="monday")
    for _ in range(2):
        publishing.publish_trades(submissions_df, target, run_id="monday")
    (event,) = logged()
    assert values(stored("receipts/trades"), "envelope.event_id") == [
        None,
        event["event_id"],
    ]
    assert stored("rejects/trades").count() == 1
    publishing.publish_trades(submissions_df, target)
    assert len({event["event_id"] for event in logged()}) == 2


def test_batch_is_split_into_chunks_of_ten(spark, target, logged):
    rows = [
        submission(
            1,
            trade_json(quantity=n),
            item_no=5 * n,
            is_batch=True,
            correlation_id="call",
        )
        for n in reversed(range(25))
    ]
    publishing.publish_trade_batches(submissions(spark, *rows), target)
    details = [json.loads(event["detail"]) for event in logged()]
    assert {detail["quantity"]: detail["correlation_id"] for detail in details} == {
        n: f"call-{n // 10 * 10}" for n in range(1, 25)
    }
    assert all(event["resources"] == [] for event in logged())


def test_typed_trades_can_be_published(spark, target, logged):
    rows = [
        lake_trade(timestamp=None, exchange=None, correlation_id="c1"),
        lake_trade(price=None),
    ]
    trades_df = table(spark, "raw_trades", rows).withColumnRenamed(
        "landed_at", "submitted_at"
    )
    receipts_df = publishing.publish_trades(to_submissions(trades_df), target)
    assert values(receipts_df, "error") == [None, "price must be positive"]
    assert json.loads(logged()[0]["detail"]) == trade(
        timestamp="2024-03-12T12:00:00.000000", exchange=None, correlation_id="c1"
    )


def test_typed_trades_with_call_id_and_item_no_are_published_as_batch(spark, target):
    trades_df = table(spark, "raw_trades", [lake_trade(quantity=n) for n in (3, 1, 2)])
    batch_df = trades_df.drop("landed_at").withColumns(
        {"call_id": F.lit(1), "item_no": trades_df.quantity}
    )
    receipts_df = publishing.publish_trade_batches(
        to_submissions(batch_df), target, chunk_size=2
    )
    assert values(receipts_df, "item_no", "chunk_offset") == [(1, 0), (2, 0), (3, 2)]
    assert set(values(receipts_df, "error")) == {None}


def test_missing_credit_limit_is_serialized_as_explicit_null(spark, target, logged):
    input_row = decision(credit_limit=None, timestamp="", correlation_id="c1")
    publishing.publish_credit_decisions(
        table(spark, "credit_decisions", [input_row]), target
    )
    del input_row["submitted_at"]
    assert json.loads(logged()[0]["detail"]) == input_row


def test_enrich_queue_rejects_only_invalid_messages(spark, target, stored, logged):
    # The last message body is intentionally truncated.
    bodies = [
        trade_json(),
        trade_json(instrument="FIR"),
        trade_json(instrument=""),
        '{"instr',
    ]
    batches_df = table(
        spark, "queue_batches", [queue_batch(1, *bodies), queue_batch(2)]
    )
    result = publishing.enrich_queue(
        batches_df, table(spark, "instruments", [instrument()]), target
    )
    assert (result.enriched, result.failed, len(logged())) == (2, 2, 2)
    rejects = values(stored("rejects/queue-messages"), "record_no", "body", "error")
    assert rejects == [(2, bodies[2], "NO_INSTRUMENT"), (3, bodies[3], "UNPARSABLE")]


def parse_json_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def get_producer_error(fields):
    def is_positive_number(value):
        return type(value) in (int, float) and value > 0

    if fields.keys() | {"timestamp"} != trade().keys():
        return "Invalid trade data"
    checks = {
        "trade_id must start with 'TRD'": str(fields["trade_id"]).startswith("TRD"),
        "quantity must be positive": is_positive_number(fields["quantity"]),
        "price must be positive": is_positive_number(fields["price"]),
        "direction must be BUY or SELL": fields["direction"] in ("BUY", "SELL"),
    }
    return next((error for error, passed in checks.items() if not passed), None)


def assert_unique_ids(rows):
    ids = [row["event_id"] for row in rows if row["event_id"] is not None]
    assert len(ids) == len(set(ids)) > 20


def test_publish_trades_matches_reference_implementation(spark, awkward_data):
    input_rows = records(
        load_table(spark, awkward_data, "trade_submissions").filter("NOT is_batch")
    )
    results = {
        row["item_no"]: row
        for row in records(queries.publish_trades(spark, awkward_data))
    }
    assert len(results) == len(input_rows)
    assert_unique_ids(results.values())
    for row in input_rows:
        fields, result = parse_json_object(row["payload"]), results[row["item_no"]]
        assert result["error"] == get_producer_error(fields)
        if result["error"]:
            assert all(value is None for value in list(result.values())[3:])
            continue
        timestamp = fields.get(
            "timestamp", row["submitted_at"].isoformat(timespec="microseconds")
        )
        assert result["trade_timestamp"] == (
            timestamp if isinstance(timestamp, str) else None
        )
        correlation_id = result["correlation_id"]
        assert correlation_id == (row["correlation_id"] or str(UUID(correlation_id)))
        resource_ids = {
            "instrument": fields["instrument"],
            "trader": fields["trader_id"],
        }
        assert result["resources"] == [
            f"trading:{resource_type}:{value if isinstance(value, str) else json.dumps(value)}"
            for resource_type, value in resource_ids.items()
        ]


def test_publish_trade_batches_matches_reference_implementation(spark, awkward_data):
    input_df = (
        load_table(spark, awkward_data, "trade_submissions")
        .filter("is_batch")
        .sort("item_no")
    )
    receipts = records(queries.publish_trade_batches(spark, awkward_data))
    assert_unique_ids(receipts)
    results = {row["item_no"]: row for row in receipts}
    batch_sizes = defaultdict(int)
    generated_ids = set()
    for row in records(input_df):
        result = results.pop(row["item_no"])
        offset = batch_sizes[row["call_id"]] // 10 * 10
        batch_sizes[row["call_id"]] += 1
        assert result["chunk_offset"] == offset
        assert result["published"] == (
            get_producer_error(parse_json_object(row["payload"])) is None
        )
        if result["published"] and row["correlation_id"]:
            assert result["correlation_id"] == f"{row['correlation_id']}-{offset}"
        elif result["published"]:
            call_uuid = UUID(result["correlation_id"].removesuffix(f"-{offset}"))
            generated_ids.add((row["call_id"], call_uuid))
    assert not results
    assert (
        len(generated_ids)
        == len(batch_sizes)
        == len({uuid for _, uuid in generated_ids})
    )


def test_publish_credit_decisions_matches_reference_implementation(spark, awkward_data):
    def compute_expected(row):
        timestamp = row["submitted_at"].isoformat(timespec="microseconds")
        if row["decision"] not in ("APPROVED", "REJECTED", "REVIEW_REQUIRED"):
            return "decision must be APPROVED, REJECTED, or REVIEW_REQUIRED", None, None
        if not 300 <= (row["credit_score"] or 0) <= 850:
            return "credit_score must be between 300 and 850", None, None
        timestamp = timestamp if row["timestamp"] is None else row["timestamp"]
        return None, timestamp, row["correlation_id"] or "new"

    def normalize_result(row):
        is_generated_id = len(row["correlation_id"] or "") == 36
        return (
            row["error"],
            row["decision_timestamp"],
            "new" if is_generated_id else row["correlation_id"],
        )

    input_rows = records(load_table(spark, awkward_data, "credit_decisions"))
    results = records(queries.publish_credit_decisions(spark, awkward_data))
    assert_unique_ids(results)
    assert sorted(
        repr((row["application_id"], normalize_result(row))) for row in results
    ) == sorted(
        repr((row["application_id"], compute_expected(row))) for row in input_rows
    )


def test_enrich_queued_trades_matches_reference_implementation(spark, awkward_data):
    instruments = records(load_table(spark, awkward_data, "instruments"))
    instruments_by_code = {item["instrument_code"]: item for item in instruments}
    defaults = {"sector": "UNKNOWN", "currency": "USD", "exchange": "UNKNOWN"}
    defaults |= {"market_cap": None, "industry": None}
    expected = {}
    for batch in records(load_table(spark, awkward_data, "queue_batches")):
        for record_no, message in enumerate(batch["records"] or []):
            code = parse_json_object(message and message["body"]).get("instrument")
            if code and isinstance(code, str):
                item = {
                    k: v
                    for k, v in instruments_by_code.get(code, {}).items()
                    if v is not None
                }
                metadata = {
                    key: item.get(key, default) for key, default in defaults.items()
                }
                body = json.loads(message["body"], parse_float=Decimal)
                expected[batch["batch_id"], record_no] = body | {
                    "instrument_metadata": metadata
                }

    for row in records(enrichment_queries.enrich_queued_trades(spark, awkward_data)):
        detail = json.loads(row["detail"], parse_float=Decimal)
        audit_fields = {
            key: detail[key] for key in ("enrichment_timestamp", "enrichment_run_id")
        }
        assert (
            detail == expected.pop((row["batch_id"], row["record_no"])) | audit_fields
        )
        assert row["market_cap"] == detail["instrument_metadata"]["market_cap"]
        assert audit_fields["enrichment_run_id"] != "run"
    assert not expected
