"""Every stream over shuffled input, in several batches and across a crash, against its SQL."""

import pytest

from blotter.operators.enrichment import metadata_columns
from blotter.operators.serving import flatten_change_columns
from blotter.plans.processing import read_landed_trades
from blotter.queries import streams
from blotter.queries.catalog import load_equivalent_sql
from blotter.sources.tables import load_table, table_path
from blotter.streaming import (
    change_feed,
    dashboards,
    dead_letters,
    deduplication,
    profiles,
    trades,
)
from blotter.streaming.runner import Pace
from tests.builders import write_parquet_file
from tests.comparison import assert_same_rows, records, run_sql


def landed_trades(spark, target):
    metadata = metadata_columns("sector", "currency", "listing_exchange")
    return read_landed_trades(spark, target).select("*", *metadata)


def flat_feed(spark, target):
    flat = flatten_change_columns("trade_id", "price", "status")
    return change_feed.read_change_feed(spark, target).select("*", *flat)


def make_table_reader(keyed_table):
    return lambda spark, target: keyed_table(spark, target).read()


# By ready-made query: the stream, the tables that it reads, and the reader of its output.
STREAMS = {
    streams.stream_trades: (
        trades.stream_trades,
        ["bus_events", "instruments"],
        landed_trades,
    ),
    streams.stream_high_value_alerts: (
        trades.stream_high_value_alerts,
        ["bus_events", "traders"],
        trades.read_trader_alerts,
    ),
    streams.stream_enrichment_lag: (
        trades.stream_enrichment_lag,
        ["bus_events"],
        make_table_reader(trades.enrichment_lag_table),
    ),
    streams.stream_drop_redeliveries: (
        deduplication.stream_first_deliveries,
        ["bus_events"],
        deduplication.read_first_deliveries,
    ),
    streams.stream_live_volume: (
        dashboards.stream_live_volume,
        ["raw_trades"],
        make_table_reader(dashboards.live_volume_table),
    ),
    streams.stream_trader_metrics: (
        dashboards.stream_trader_metrics,
        ["raw_trades", "traders"],
        dashboards.read_trader_metrics,
    ),
    streams.stream_customer_profiles: (
        profiles.stream_customer_profiles,
        ["bus_events"],
        make_table_reader(profiles.customer_profile_table),
    ),
    streams.stream_dead_letters: (
        dead_letters.stream_dead_letters,
        ["delivery_attempts"],
        dead_letters.read_dead_letter_list,
    ),
    streams.stream_serving_change_feed: (
        change_feed.stream_change_feed,
        ["serving_writes"],
        flat_feed,
    ),
}


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_nothing_is_lost_or_doubled(
    spark, awkward_data, tmp_path, target, lose_last_commit, query
):
    start, (streamed, *static), read = STREAMS[query]
    rows = records(load_table(spark, awkward_data, streamed))
    static_paths = [table_path(awkward_data, name) for name in static]

    def run(*parts):
        for part in parts:
            source = write_parquet_file(tmp_path / "source", streamed, part)
        start(
            spark, source, *static_paths, target, pace=Pace(max_files=1)
        ).awaitTermination()

    run(rows[0::3], rows[1::3])
    lose_last_commit()
    run(rows[2::3])

    expected = run_sql(load_equivalent_sql(query), awkward_data)
    assert_same_rows(read(spark, target).select(*expected.column_names), expected)
