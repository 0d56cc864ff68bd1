"""Tests for the physical plan properties that determine operator scalability."""

import re

import pytest
from pyspark.sql import functions as F

from blotter.operators import (
    enrichment,
    ordering,
    publishing,
    routing,
    serving,
    summaries,
    surveillance,
    validation,
)
from blotter.policy import HIGH_VALUE_TRADES
from blotter.sources.tables import load_table
from tests.builders import at, lake_trade, table

JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def trades(spark, small_data):
    return load_table(spark, small_data, "raw_trades")


@pytest.fixture
def events(spark, small_data):
    return load_table(spark, small_data, "bus_events")


def test_daily_summary_prunes_columns_and_shuffles_once(plan, trades):
    plan_text = plan(summaries.daily_instrument_summary(trades))
    assert plan_text.count("Exchange") == 1 and "partial_sum" in plan_text
    assert "correlation_id" not in plan_text and "trade_id" not in plan_text


def test_top_volume_days_pushes_down_filters_and_avoids_global_sort(plan, trades):
    plan_text = plan(summaries.top_volume_days(trades, 2024, 2))
    assert (
        "GreaterThanOrEqual(timestamp,2024-02-01), LessThan(timestamp,2024-03-01)"
        in plan_text
    )
    assert "GreaterThan(price,100" in plan_text
    assert "TakeOrderedAndProject" in plan_text


def test_latest_trades_applies_window_group_limit_before_shuffle(plan, trades):
    pre_shuffle_plan = plan(serving.get_latest_trades(trades)).split("Exchange")[1]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_instruments_are_broadcast_only_below_threshold(
    spark, small_data, plan, configure, trades
):
    instruments_df = load_table(spark, small_data, "instruments")
    assert "BroadcastHashJoin" in plan(enrichment.enrich_trades(trades, instruments_df))
    configure({"spark.sql.autoBroadcastJoinThreshold": 1000})
    assert "SortMergeJoin" in plan(enrichment.enrich_trades(trades, instruments_df))


def test_match_events_pushes_down_envelope_filters(plan, events):
    plan_text = plan(routing.match_events(events, HIGH_VALUE_TRADES))
    assert "EqualTo(source,investment.trading)" in plan_text
    assert plan_text.count("parseJson") == 1


@pytest.mark.parametrize(
    "check",
    [
        validation.validate_events,
        validation.enforce_published_contract,
        routing.route_events,
    ],
)
def test_checks_parse_json_once_with_codegen_and_no_shuffle(plan, events, check):
    plan_text = plan(check(events))
    assert plan_text.count("parseJson") == 1
    assert not any(
        op in plan_text for op in ("Exchange", "Python", "from_json", "get_json_object")
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan(check(events), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_ordered_operators_shuffle_once(spark, small_data, plan, monkeypatch):
    plans = []
    original_materialize = ordering.materialize
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: plans.append(plan(df)) or original_materialize(df),
    )
    tables = ["raw_trades", "instruments", "instrument_updates"]
    enrichment.enrich_as_of_trade_time(
        *(load_table(spark, small_data, name) for name in tables)
    )
    publishing.build_batch_trade_receipts(
        load_table(spark, small_data, "trade_submissions")
    )
    # Ignore single-partition exchanges, which collect the sample used to compute range bounds.
    shuffle_counts = [
        len(re.findall(r"Exchange (?!SinglePartition)", text)) for text in plans
    ]
    assert shuffle_counts == [0, 1, 0, 1]


def create_trade_bursts(spark, trades_per_side, seconds_apart):
    timestamps_by_side = {
        "BUY": at().isoformat(),
        "SELL": at(seconds_apart).isoformat(),
    }
    rows = [
        lake_trade(trade_id=f"{direction}{n}", direction=direction, timestamp=timestamp)
        for direction, timestamp in timestamps_by_side.items()
        for n in range(trades_per_side)
    ]
    return table(spark, "raw_trades", rows)


def test_unmatched_bursts_are_filtered_before_join(spark, monkeypatch):
    join_inputs = []
    original_in_blocks = surveillance._in_blocks
    monkeypatch.setattr(
        surveillance,
        "_in_blocks",
        lambda df: join_inputs.append(df) or original_in_blocks(df),
    )
    assert (
        surveillance.matched_opposite_trades(
            create_trade_bursts(spark, 1000, 15)
        ).count()
        == 0
    )
    assert join_inputs[0].count() == 0


def test_matched_bursts_are_distributed_across_partitions(spark):
    pairs_df = surveillance.matched_opposite_trades(
        create_trade_bursts(spark, 2000, 10)
    )
    row_counts = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 2000**2 and max(row_counts) <= 0.75 * sum(row_counts)
