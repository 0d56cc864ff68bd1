"""Tests that compare approximate operators against exact counts and ranks."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from blotter.operators import profiling
from blotter.queries import delivery, quality
from blotter.sources.tables import load_table
from tests.builders import values
from tests.comparison import records


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_frequent_values_are_within_tolerance(spark, data):
    trades = records(load_table(spark, data, "raw_trades"))
    columns = ["trade_id", "instrument", "trader_id", "exchange", "correlation_id"]
    exact_counts = Counter(
        (c, row[c]) for row in trades for c in columns if row[c] is not None
    )
    result_df = quality.approx_frequent_values(spark, data)
    estimates = {
        (name, value): count
        for name, value, count in values(result_df, *result_df.columns)
    }
    assert {
        key for key, count in exact_counts.items() if count > 0.01 * len(trades)
    } <= set(estimates)
    assert all(exact_counts[key] >= 0.008 * len(trades) for key in estimates)
    assert all(
        abs(exact_counts[key] - count) <= 0.001 * len(trades)
        for key, count in estimates.items()
    )


def test_approx_distinct_activity_is_within_tolerance(spark, data):
    trades_by_period = defaultdict(list)
    for trade in records(load_table(spark, data, "raw_trades")):
        day = trade["landed_at"].date()
        for period in (("DAY", day), ("MONTH", day.replace(day=1)), ("ALL", None)):
            trades_by_period[trade["exchange"], *period].append(trade)
    result_df = quality.approx_distinct_activity(spark, data)
    estimates = {row[:3]: row[3:] for row in values(result_df, *result_df.columns)}
    assert estimates.keys() == trades_by_period.keys()
    for key, trades in trades_by_period.items():
        trade_ids = {trade["trade_id"] for trade in trades} - {None}
        pairs = {(trade["trader_id"], trade["instrument"]) for trade in trades}
        exact_counts = (len(trade_ids), sum(None not in pair for pair in pairs))
        assert estimates[key][0] == len(trades)
        assert estimates[key][1:] == pytest.approx(exact_counts, rel=0.03)


def test_daily_sketches_estimate_activity_over_date_range(spark, medium_data):
    trades_df = load_table(spark, medium_data, "raw_trades")
    start_date = date(2024, 1, 20)
    end_date = date(2024, 2, 10)
    ids_by_exchange = defaultdict(set)
    for trade in records(trades_df):
        if (
            start_date <= trade["landed_at"].date() <= end_date
            and trade["trade_id"] is not None
        ):
            ids_by_exchange[trade["exchange"]].add(trade["trade_id"])
    result_df = profiling.estimate_activity_between(
        profiling.build_daily_activity_sketches(trades_df), start_date, end_date
    )
    exact_counts = {
        exchange: len(trade_ids) for exchange, trade_ids in ids_by_exchange.items()
    }
    assert dict(values(result_df, "exchange", "distinct_trades")) == pytest.approx(
        exact_counts, rel=0.03
    )


def test_approx_latency_percentiles_are_within_rank_tolerance(spark, data):
    source_by_event = dict(
        values(load_table(spark, data, "bus_events"), "event_id", "source")
    )
    latencies = defaultdict(list)
    for row in records(load_table(spark, data, "delivery_attempts")):
        if row["latency_ms"] is not None and math.isfinite(row["latency_ms"]):
            source = source_by_event.get(row["event_id"], "UNKNOWN")
            latencies[source, row["attempted_at"].date()].append(row["latency_ms"])
    result_df = delivery.approx_latency_percentiles(spark, data)
    estimates = {row[:2]: row[2:] for row in values(result_df, *result_df.columns)}
    assert estimates.keys() == latencies.keys()
    for key, (count, *percentiles) in estimates.items():
        assert count == len(latencies[key])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = math.ceil((quantile + 0.002) * count)
            assert estimate in sorted(latencies[key])[min_rank - 1 : max_rank]
