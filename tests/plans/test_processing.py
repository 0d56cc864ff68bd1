import json
from datetime import date
from pathlib import Path

from blotter.plans import processing
from blotter.sources.json_files import write_events
from tests.builders import (
    ABSENT,
    at,
    write_text_file,
    envelope,
    instrument,
    submission,
    table,
    trade_json,
    values,
)
from tests.comparison import assert_same_rows


def test_validation_sends_invalid_events_to_dead_letters(
    spark, tmp_path, target, stored
):
    # The truncated payload and the corrupt line are synthetic test data.
    invalid_json = trade_json(price=0)
    truncated_json = '{"trade_id":  "TRD'
    events = [
        envelope("good"),
        envelope("bad", invalid_json),
        envelope("cut", truncated_json),
    ]
    write_events(table(spark, "bus_events", events), str(tmp_path / "in"))
    source = write_text_file(tmp_path / "in", "stray.json", "no envelope")
    for _ in range(2):
        validated_df = processing.validate_event_files(spark, source, target)
    assert values(validated_df, "status_code") == [200, 400, 500]
    dead_letters = values(
        stored("dead-letters/validation"), "event_id", "detail", "validation"
    )
    assert dead_letters == [
        ("bad", invalid_json, "FAILED"),
        ("cut", truncated_json, "ERROR"),
    ]
    assert values(stored("rejects/envelope-lines"), "corrupt_line") == ["no envelope"]


def test_accepted_events_are_stored_unchanged_and_violations_quarantined(
    spark, target, stored
):
    payload_with_run_id = trade_json(enrichment_run_id="r1")
    valid_events = [
        envelope("plain"),
        envelope("enriched", payload_with_run_id, detail_type="TradeEnriched"),
    ]
    other_events = [
        envelope("stamped", payload_with_run_id),
        envelope("credit", detail_type="CreditDecisionMade"),
    ]
    processing.quarantine_events(
        table(spark, "bus_events", 2 * (valid_events + other_events)), target
    )
    accepted_df = stored("published/verdict=accepted").drop("accepted", "bad_keys")
    assert_same_rows(accepted_df, table(spark, "bus_events", valid_events))
    quarantined = values(stored("published/verdict=quarantine"), "event_id", "bad_keys")
    assert quarantined == [("stamped", ["enrichment_run_id"])]


def test_routed_events_are_partitioned_by_target(spark, target, stored):
    events = [
        envelope("small"),
        envelope("large", trade_json(price=2e6)),
        envelope("bad", ""),
    ]
    processing.deliver_to_targets(table(spark, "bus_events", events), target)
    partitions = [path.name for path in Path(target, "routed").glob("target=*")]
    assert {
        name: values(stored(f"routed/{name}"), "event_id") for name in partitions
    } == {
        "target=archive": ["bad", "large", "small"],
        "target=batch": ["small"],
        "target=fraud_review": ["large"],
        "target=alerts": ["large"],
        "target=dead_letter": ["bad"],
    }


def test_batch_feed_applies_minimum_group_size_and_template(spark, target):
    events = [
        envelope(f"e{n}", trade_json(quantity=n, price=1), published_at=at(-n))
        for n in range(1, 6)
    ]
    feed_df = processing.feed_batch_processing(
        table(spark, "bus_events", events * 2),
        table(spark, "instruments", [instrument()]),
        target,
        minimum=2,
        group_size=2,
        template={"units": "$.quantity:number"},
    )
    assert values(feed_df, "group_no", "units", "enriched_data.sector") == [
        (0, 4, "Timber"),
        (0, 5, "Timber"),
        (1, 3, "Timber"),
    ]


def test_each_submission_has_exactly_one_outcome(spark, target, stored):
    def run_pipeline(run_id, *payloads):
        rows = [
            submission(n, payload, is_batch=n % 2 == 0)
            for n, payload in enumerate(payloads)
        ]
        submissions_df = table(spark, "trade_submissions", rows)
        instruments_df = table(spark, "instruments", [instrument()])
        summary_df = processing.submissions_to_summary(
            submissions_df, instruments_df, target, run_id
        )
        return values(summary_df, "trade_date", "trade_count", "total_volume")

    standard = [
        trade_json(),
        trade_json(timestamp=ABSENT),
        trade_json(timestamp="soon"),
    ]
    excluded = [trade_json(price=0), trade_json(quantity=0.5), trade_json(price=2e6)]
    assert run_pipeline("first", *standard, *excluded) == [
        (None, 1, 40),
        (date(2024, 3, 12), 2, 80),
    ]
    assert values(stored("rejects/trades"), "error") == ["price must be positive"]
    assert values(stored("dead-letters/events"), "error_path") == ["quantity"]
    for name in ("fraud_review", "alerts"):
        (detail,) = values(stored(f"high-value/{name}"), "detail")
        assert json.loads(detail)["price"] == 2e6
    assert stored("event-log").count() == 5

    assert run_pipeline("second", trade_json(quantity=1)) == [
        (None, 1, 40),
        (date(2024, 3, 12), 3, 81),
    ]
