"""Test the catalog queries on small datasets against hand-calculated results.

The examples cover ties, nulls and boundary values.
"""

import json
from datetime import UTC, date, datetime

import pytest

from blotter.queries.catalog import all_queries
from tests.builders import (
    ABSENT,
    NOON,
    at,
    attempt,
    decision,
    write_parquet_file,
    envelope,
    instrument,
    lake_trade,
    plain,
    queue_batch,
    submission,
    trade_json,
    values,
    write,
)

DAY = date(2024, 3, 12)
TRADERS = [{"trader_id": "TRD007", "max_trade_limit": 500}, {"trader_id": "TRD008"}]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, columns, **tables):
        for table, rows in tables.items():
            write_parquet_file(tmp_path / f"{table}.parquet", table, rows)
        return values(all_queries()[query_name](spark, str(tmp_path)), *columns.split())

    return run_query


def update(update_id, seconds, **overrides):
    updated_at = None if seconds is None else at(seconds)
    return instrument(update_id=update_id, last_updated=updated_at, **overrides)


def test_limit_check_does_not_flag_trade_at_limit(run):
    trades = [
        lake_trade(trade_id="at"),
        lake_trade(trade_id="no limit", trader_id="TRD008"),
        lake_trade(trade_id="no price", price=None),
        lake_trade(trade_id="over", price=12.5001),
        lake_trade(trade_id="unknown", trader_id="trd007"),
    ]
    result = run(
        "trader_limit_check", "trade_id over_limit", raw_trades=trades, traders=TRADERS
    )
    assert [over_limit for _, over_limit in result] == [False, None, None, True, None]


def test_snapshots_exclude_writes_at_snapshot_timestamp(run):
    early = datetime(2024, 2, 1, tzinfo=UTC)
    cutoff = datetime(2024, 2, 15, tzinfo=UTC)
    writes = [
        *(
            write(n, 5, instrument=code, logged_at=early)
            for n, code in enumerate("ABC")
        ),
        write(10, 5, instrument="A"),
        write(11, 6, instrument="B"),
        write(11, 6, instrument="B"),
        write(12, instrument="C"),
        write(13, 7, instrument="D", logged_at=cutoff),
        write(14, 8, instrument="E", logged_at=datetime(2024, 3, 15, tzinfo=UTC)),
    ]
    columns = "instrument change_type old_price new_price"
    assert run("serving_snapshot_changes", columns, serving_writes=writes) == [
        ("B", "MODIFY", 5, 6),
        ("C", "REMOVE", 5, None),
        ("D", "INSERT", None, 7),
    ]


def test_enriched_and_failed_counts_sum_to_received(run):
    bodies = [
        trade_json(),
        trade_json(),
        trade_json(instrument="oak"),
        trade_json(instrument=""),
    ]
    batches = [
        queue_batch(1, *bodies, None),
        queue_batch(2),
        queue_batch(3) | {"records": None},
    ]
    columns = "batch_id received enriched failed defaulted"
    result = run(
        "enrichment_counts", columns, queue_batches=batches, instruments=[instrument()]
    )
    assert result == [(1, 5, 3, 2, 1), (2, 0, 0, 0, 0), (3, 0, 0, 0, 0)]


def test_profile_compares_amounts_numerically_and_counts_empty_strings(run):
    prices = [9, 10, -0.5, None]
    ids = ["", "b", "b", None]
    trades = [
        lake_trade(price=price, trade_id=trade_id)
        for price, trade_id in zip(prices, ids)
    ]
    columns = "column_name null_count distinct_count min_value max_value duplicate_keys"
    result = {
        name: stats
        for name, *stats in run("profile_trades", columns, raw_trades=trades)
    }
    assert result["price"] == [1, 3, "-0.5000", "10.0000", 1]
    assert result["trade_id"] == [1, 2, "", "b", 1]
    assert result["correlation_id"] == [4, 0, None, None, 1]


def test_schema_drift_distinguishes_missing_fields_from_nulls(run):
    drifted = envelope("odd", trade_json(price=None, timestamp=ABSENT, Note=1))
    events = [
        envelope("plain"),
        drifted,
        drifted,
        envelope("other", '{"a": []}', detail_type=None),
    ]
    result = run(
        "schema_drift", "status field json_type event_count", bus_events=events
    )
    assert ("OK", "quantity", "number", 2) in result
    assert [row for row in result if row[0] != "OK"] == [
        ("ADDED", "Note", "number", 1),
        ("MISSING", "timestamp", "absent", 1),
        ("NO_CONTRACT", "a", "array", 1),
        ("RETYPED", "price", "null", 1),
    ]


def test_delivery_alarms_do_not_fire_at_exact_thresholds(run):
    normal = [attempt(f"e{n}", n, True, latency_ms=2.0 + n) for n in range(99)]
    normal += [attempt("slow", 3599.999999, latency_ms=5000.0)] * 2
    throttled = [attempt("slow", 3600 + n, error_code="THROTTLED") for n in range(11)]
    columns = (
        "hour_start attempts p99_latency_ms dead_letter_alarm error_alarm latency_alarm"
    )
    assert run(
        "delivery_alarms",
        f"{columns} throttle_alarm",
        delivery_attempts=normal + throttled,
    ) == [
        (plain(NOON), 100, 100.0, False, False, False, False),
        (plain(at(3600)), 11, None, True, True, False, True),
    ]


def test_heatmap_counts_trade_with_both_risk_flags_once(run):
    trades = [
        lake_trade(),
        lake_trade(price=1_000_000, quantity=2),
        lake_trade(price=None),
        lake_trade(instrument="ELM", timestamp="never"),
    ]
    count_columns = "trade_count outlier_count over_limit_count risky_count"
    columns = f"sector trade_date {count_columns} risky_notional"
    result = run(
        "risk_heatmap",
        columns,
        raw_trades=trades,
        traders=TRADERS,
        instruments=[instrument()],
    )
    assert result == [
        ("Timber", DAY, 3, 2, 1, 2, 2_000_000),
        ("UNKNOWN", None, 1, 0, 0, 0, 0),
    ]


def test_top_days_break_ties_by_instrument_with_nulls_last(run):
    def make_trade(code, **overrides):
        defaults = {
            "instrument": code,
            "price": 100.0001,
            "timestamp": "2024-02-29T23:00:00-05:00",
        }
        return lake_trade(**defaults | overrides)

    trades = [
        make_trade(None),
        make_trade("a"),
        make_trade("B"),
        make_trade("A", quantity=None),
    ]
    trades += [
        make_trade("B", price=100),
        make_trade("C", timestamp="2024-03-01T00:00:00+05:00"),
    ]
    result = run(
        "top_volume_days", "volume_rank instrument total_volume", raw_trades=trades
    )
    assert result == [(1, "B", 40), (2, "a", 40), (3, None, 40), (4, "A", None)]


def test_merged_streams_keep_duplicates_and_exclude_invalid_records(run):
    result = run(
        "merge_event_streams",
        "detail_type event_count record_count",
        trade_submissions=[submission(1, trade_json()), submission(2, None)],
        credit_decisions=[decision(credit_score=850)] * 2
        + [decision(credit_score=851)],
        queue_batches=[queue_batch(1, trade_json(), None)],
        instruments=[],
    )
    assert result == [
        ("CreditDecisionMade", 2, 1),
        ("TradeEnriched", 1, 1),
        ("TradeExecuted", 1, 1),
    ]


UPDATES = [
    update(1, 0, sector="Lost"),
    update(2, 0, sector=None),
    update(3, None, sector="Undated"),
    update(4, 30, sector=None),
    update(5, 60, sector="Paper"),
]


def test_as_of_join_includes_updates_at_trade_timestamp(run):
    trades = [
        lake_trade(timestamp=at(seconds).isoformat()) for seconds in (-1e-6, 0, 0, 60)
    ]
    tables = {
        "raw_trades": trades,
        "instruments": [instrument()],
        "instrument_updates": UPDATES,
    }
    result = run("enrich_as_of_trade_time", "update_id sector", **tables)
    assert result == [(None, "Timber"), (2, "UNKNOWN"), (2, "UNKNOWN"), (5, "Paper")]


def test_instrument_history_adds_version_only_on_change(run):
    tables = {"instruments": [instrument()], "instrument_updates": UPDATES}
    assert run(
        "instrument_history", "version sector valid_from valid_to", **tables
    ) == [
        (1, "Timber", None, plain(NOON)),
        (2, None, plain(NOON), plain(at(60))),
        (3, "Paper", plain(at(60)), None),
    ]


def test_enrichment_is_stale_only_if_value_was_previously_valid(run):
    def make_event(event_id, seconds, sector, **overrides):
        metadata = {"sector": sector, "currency": " eur", "exchange": "SOUTH"}
        detail = trade_json(instrument_metadata=metadata, **overrides)
        return envelope(
            event_id, detail, detail_type="TradeEnriched", published_at=at(seconds)
        )

    events = [
        make_event("right", -1e-6, "Timber"),
        *[make_event("a", 0, "Timber")] * 2,
        make_event("b", 59, "Paper"),
        make_event("c", 99, "Lost"),
        make_event("d", 99, None),
        make_event("e", 99, "Paper", instrument=None),
    ]
    tables = {
        "bus_events": events,
        "instruments": [instrument()],
        "instrument_updates": UPDATES,
    }
    assert run("stale_enrichments", "event_id finding superseded_at", **tables) == [
        ("a", "STALE", plain(NOON)),
        ("b", "NOT_YET_VALID", None),
        ("c", "NEVER_HELD", None),
        ("d", "MISSING", None),
        *[("e", "MISSING", None)] * 3,
    ]


def test_correlation_groups_link_events_by_shared_keys_and_base_correlation_id(run):
    base_id = "c" * 36
    details = {
        "a": {"trade_id": "T"},
        "b": {"trade_id": "T", "correlation_id": f"{base_id}-10"},
        "c": {"correlation_id": base_id, "application_id": ""},
        "d": {"application_id": "T", "correlation_id": f"{base_id}-"},
        "e": {"application_id": ""},
    }
    events = [
        envelope(event_id, json.dumps(detail)) for event_id, detail in details.items()
    ] * 2
    result = run(
        "correlation_groups",
        "event_id group_id",
        bus_events=[*events, envelope("f", None)],
    )
    assert "".join(group_id for _, group_id in result) == "aaadef"


def test_opposite_trades_match_within_ten_seconds_inclusive(run):
    def make_sell(trade_id, seconds, **overrides):
        timestamp = at(seconds).isoformat()
        return lake_trade(
            trade_id=trade_id, direction="SELL", timestamp=timestamp, **overrides
        )

    trades = [lake_trade(trade_id="buy")] * 2
    trades += [make_sell("before", -10), make_sell("after", 10), make_sell("now", 0)]
    trades += [
        make_sell("late", 10.000001),
        make_sell("buy", 1),
        make_sell("nobody", 1, trader_id=None),
    ]
    result = run(
        "matched_opposite_trades", "sell_trade_id gap_micros", raw_trades=trades
    )
    assert result == [("after", 10_000_000), ("before", -10_000_000), ("now", 0)]


def test_dead_letter_expires_before_replay_at_exactly_fourteen_days(run):
    attempts = [
        attempt(event_id, seconds) for event_id in "abc" for seconds in (0, 1, 2)
    ]
    retention = 14 * 86_400
    attempts += [attempt("a", 2, True), attempt("b", retention + 1, True)]
    attempts += [attempt("c", retention + 2, True), *[attempt("copies", 0)] * 3]
    columns = "queue_date entered replayed expired depth"
    result = run("dead_letter_depth", columns, delivery_attempts=attempts)
    assert result == [(DAY, 2, 0, 0, 2), (date(2024, 3, 26), 0, 1, 1, 0)]


def test_coverage_accounts_for_every_archived_event(run):
    attempts = [attempt("a", 0, True), *[attempt("b", 0)] * 3, attempt("stray", 0)]
    attempts += [attempt("c", seconds) for seconds in range(3)]
    tables = {
        "bus_events": [envelope(event_id, None) for event_id in "abcdd"],
        "delivery_attempts": attempts,
    }
    columns = "event_count delivered awaiting_retry dead never_attempted"
    assert run("delivery_coverage", columns, **tables) == [(4, 1, 1, 1, 1)]


def test_credit_summary_includes_scores_from_300_to_850(run):
    decisions = [
        *[decision(credit_score=850)] * 2,
        decision(credit_score=300, decision="REJECTED"),
        decision(credit_score=299),
        decision(risk_category=None, credit_limit=None),
    ]
    columns = (
        "risk_category decision_date decisions approval_rate avg_score approved_limit"
    )
    result = run("credit_daily_summary", columns, credit_decisions=decisions)
    assert result == [(None, DAY, 1, 1.0, 700.0, 0), ("LOW", DAY, 2, 0.5, 575.0, 5000)]


def test_exposure_breaks_ties_by_decision_and_then_by_limit(run):
    decisions = [
        decision(),
        decision(decision="REJECTED"),
        decision(application_id="APP2", credit_limit=None),
        decision(application_id="APP2", credit_limit=-7),
        decision(application_id=""),
    ]
    columns = "applications approved total_limit last_decided_at"
    result = run("customer_credit_exposure", columns, credit_decisions=decisions)
    assert result == [(2, 1, -7, plain(NOON))]


def test_credit_review_can_open_and_close_at_same_timestamp(run):
    decisions = [
        *(
            decision(decision=outcome)
            for outcome in ("REVIEW_REQUIRED", "APPROVED", "REJECTED")
        ),
        decision(application_id="APP2", decision="REVIEW_REQUIRED"),
        decision(application_id="APP2", timestamp=at(-1e-6).isoformat()),
    ]
    result = run(
        "credit_review_turnaround", "outcome wait_micros", credit_decisions=decisions
    )
    assert result == [("OPEN", None), ("REJECTED", 0)]


def test_dead_letters_count_toward_queue_depth_for_336_hours(run):
    def make_event(event_id, hours, detail):
        return envelope(event_id, detail, published_at=at(3600 * hours))

    events = [
        *[make_event("cut", 0, "{")] * 2,
        *(envelope(f"good{n}") for n in range(99)),
    ]
    events += [
        make_event("valid", 335, ABSENT),
        make_event("later", 336, ABSENT),
        make_event("null", 400, None),
    ]
    columns = (
        "hour_start checked dead_letters errors depth dead_letter_alarm error_alarm"
    )
    assert [
        row[1:] for row in run("validation_alarms", columns, bus_events=events)
    ] == [
        (100, 1, 1, 1, True, False),
        (1, 0, 0, 1, True, False),
        (1, 0, 0, 0, False, False),
        (1, 1, 0, 1, True, False),
    ]


def test_customer_profile_uses_latest_update_containing_each_field(run):
    def make_event(event_id, seconds, **fields):
        detail = json.dumps({"customer_id": "C", **fields})
        return envelope(
            event_id, detail, detail_type="CustomerUpdated", published_at=at(seconds)
        )

    events = [
        make_event("b", 5, channel="app", phone=7),
        *[make_event("a", 5, channel="web", address="1 Invented Lane")] * 2,
        make_event(
            "z",
            0,
            phone="555",
            consent=False,
            address={"street": "Old", "town": "Town"},
        ),
    ]
    columns = "channel phone street address_text consent update_count"
    result = run("stream_customer_profiles", columns, bus_events=events)
    assert result == [("app", None, None, "1 Invented Lane", False, 3)]


def test_price_bars_sort_null_trade_ids_first_and_exclude_window_end(run):
    trades = [
        lake_trade(trade_id="a", price=1, quantity=1),
        lake_trade(trade_id=None, price=9, quantity=1),
        lake_trade(trade_id="a", price=3, quantity=2),
        lake_trade(price=7, quantity=1, timestamp=at(3600).isoformat()),
        lake_trade(price=0),
    ]
    result = run(
        "intraday_price_bars",
        "bar_start open_price close_price vwap",
        raw_trades=trades,
    )
    assert result == [(plain(NOON), 9, 3, 4.0), (plain(at(3600)), 7, 7, 7.0)]


def test_rollup_distinguishes_null_industry_from_subtotal(run):
    trades = [
        lake_trade(),
        lake_trade(instrument="ELM"),
        lake_trade(trader_id=None, quantity=None),
    ]
    tables = {
        "raw_trades": trades,
        "instruments": [instrument(), instrument("ELM", industry="Pulp")],
    }
    columns = "rollup_level industry trade_count total_volume active_traders"
    assert run("sector_rollup", columns, **tables) == [
        ("CURRENCY", None, 3, 80, 1),
        ("INDUSTRY", None, 2, 40, 1),
        ("INDUSTRY", "Pulp", 1, 40, 1),
        ("SECTOR", None, 3, 80, 1),
    ]


def test_peak_position_includes_short_positions(run):
    trades = [lake_trade(direction="SELL")] * 2 + [
        lake_trade(trade_id=None),
        lake_trade(quantity=0),
    ]
    trades.append(lake_trade(timestamp=at(days=1).isoformat()))
    columns = "bought sold net_position peak_position"
    assert run("trader_net_positions", columns, raw_trades=trades) == [
        (0, 40, -40, 40),
        (40, 0, 0, 40),
    ]


def test_reference_gaps_suggest_code_only_for_space_and_case_mismatches(run):
    trades = [
        lake_trade(instrument=code)
        for code in (" oak ", " oak ", "\tOAK", "", None, "OAK")
    ]
    tables = {"raw_trades": trades, "instruments": [instrument()], "traders": TRADERS}
    result = run("reference_gaps", "missing_code trade_count suggestion", **tables)
    assert result == [("", 1, None), ("\tOAK", 1, None), (" oak ", 2, "OAK")]


def test_landing_delay_of_exactly_thirty_seconds_misses_goal(run):
    trades = [
        lake_trade(landed_at=at(seconds), exchange=None)
        for seconds in (-1, 0, 30, 86_400)
    ]
    columns = (
        "exchange early_count missed_goal_count over_day_count p50_micros p95_micros"
    )
    result = run("landing_delay_report", columns, raw_trades=2 * trades)
    assert result == [(None, 2, 4, 2, 0, 86_400_000_000)]


def test_peak_throughput_breaks_ties_by_earliest_second(run):
    events = [
        envelope(f"e{time}", "é", published_at=at(time))
        for time in (0, 0.999999, 1, 1.5)
    ]
    events += [events[3], envelope("null", None, published_at=at(9))]
    columns = "event_count redeliveries payload_bytes peak_per_second peak_at"
    assert run("bus_throughput", columns, bus_events=events) == [
        (5, 1, 8, 2, plain(NOON))
    ]


def test_magnitude_buckets_include_lower_bound(run):
    trades = [
        lake_trade(price=price) for price in (1000, 1000, 999.9999, 0.001, 0, None)
    ]
    result = run(
        "value_distributions",
        "measure value_kind magnitude row_count",
        raw_trades=trades,
    )
    assert [row[1:] for row in result if row[0] == "price"] == [
        ("MISSING", None, 1),
        ("POSITIVE", -3, 1),
        ("POSITIVE", 2, 1),
        ("POSITIVE", 3, 2),
        ("ZERO", None, 1),
    ]


def test_reconciliation_breaks_timestamp_ties_by_highest_event_id(run):
    prices = {"a": ("T1", 1), "b": ("T1", 12.49995), "c": ("T2", "5"), "d": ("T3", 1)}
    events = [
        envelope(key, trade_json(trade_id=trade_id, price=price))
        for key, (trade_id, price) in prices.items()
    ]
    trades = [lake_trade(trade_id="T1"), *[lake_trade(trade_id="T2", price=None)] * 2]
    result = run(
        "reconcile_bus_with_lake",
        "event_id status",
        bus_events=events,
        raw_trades=trades,
    )
    assert result == [("b", "MATCHED"), ("c", "DUPLICATED"), ("d", "MISSING")]


def test_audit_trail_orders_execution_before_enrichment_at_same_timestamp(run):
    enriched = {"detail_type": "TradeEnriched"}
    events = [
        envelope("early", published_at=at(-1), **enriched),
        envelope("a", **enriched),
    ]
    events += [envelope("z"), envelope("z"), envelope("null", None)]
    assert run(
        "trade_audit_trail", "step_no event_id gap_micros finding", bus_events=events
    ) == [
        (1, "early", None, "NO_PRIOR_EXECUTION"),
        (2, "z", 1_000_000, "OK"),
        (3, "a", 0, "REPEATED"),
    ]


def test_report_downloaded_at_last_trade_landing_time_is_current(run):
    def make_download(bank, seconds):
        detail = json.dumps({"bank": bank, "report_date": f"{DAY}"})
        return envelope(
            bank, detail, detail_type="ReportDownloaded", published_at=at(seconds)
        )

    result = run(
        "report_status_tracker",
        "bank download_count status",
        raw_trades=[lake_trade(trader_id=name) for name in "ABCD"],
        traders=[
            {"trader_id": name, "bank": name if name < "D" else None} for name in "ABCD"
        ],
        bus_events=[
            make_download("A", 0),
            make_download("A", 0),
            make_download("B", -1e-6),
        ],
    )
    assert result == [("A", 1, "CURRENT"), ("B", 1, "STALE"), ("C", 0, "PENDING")]


def test_schema_versions_flag_null_field_as_breaking_but_not_added_field(run):
    details = ['{"a": 1}', '{"a": 2}', '{"b": 1, "a": 1}', '{"a": null}', None]
    events = [envelope(f"e{n}", detail) for n, detail in enumerate(details)]
    assert run("schema_versions", "version shape breaking", bus_events=events) == [
        (1, "a:null", True),
        (2, "a:number", False),
        (3, "a:number,b:number", False),
    ]


def test_duplicate_line_detection_breaks_landing_time_ties_by_file_name(run):
    files = {"a": ["{}", " \t", "null", " {}"], "b": ["{}", "{}"]}
    lines = [
        {
            "file_name": file_name,
            "line_no": line_no,
            "landed_at": NOON,
            "line_text": text,
        }
        for file_name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    columns = "file_name blank_count trade_count first_malformed_line repeated_count"
    assert run("raw_file_audit", columns, trade_lines=lines) == [
        ("a", 1, 2, 3, 0),
        ("b", 0, 2, None, 2),
    ]


def test_price_exactly_five_percent_from_lower_median_is_not_outlier(run):
    trades = [
        lake_trade(price=price) for price in (95, 100, 100, 101, 105, 105.0001, None)
    ]
    result = run(
        "price_deviation_outliers",
        "median_price day_trades price_ratio",
        raw_trades=trades,
    )
    assert result == [(100, 6, pytest.approx(1.050001))]


def test_volume_z_score_of_exactly_three_is_not_anomaly(run):
    def make_daily_trades(code, test_quantity):
        quantities = enumerate([9, 11] * 5 + [10, test_quantity, None])
        return [
            lake_trade(
                instrument=code, quantity=quantity, timestamp=at(days=day).isoformat()
            )
            for day, quantity in quantities
        ]

    trades = make_daily_trades("AT", 13) + make_daily_trades("ABOVE", 13.5)
    result = run(
        "volume_anomalies", "instrument baseline_days z_score", raw_trades=trades
    )
    assert result == [("ABOVE", 11, pytest.approx(3.5))]


def test_scorecard_fails_nulls_and_all_rows_with_duplicate_id(run):
    trades = [lake_trade(quantity=1), lake_trade(price=1_000_000)]
    trades += [lake_trade(trade_id="", quantity=None)] * 2
    assert dict(run("quality_scorecard", "rule_name failed", raw_trades=trades)) == {
        "required_fields": 2,
        "price_range": 1,
        "quantity_minimum": 2,
        "direction_value": 0,
        "timestamp_readable": 0,
        "duplicate_id": 2,
    }
