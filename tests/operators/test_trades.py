"""Tests for typed trade operators, covering worked examples and non-default parameters."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from blotter.operators import (
    enrichment,
    retention,
    serving,
    summaries,
    surveillance,
    trades,
)
from tests.builders import (
    NOON,
    at,
    make_df,
    collect_column,
    instrument,
    lake_trade,
    plain,
    table,
    values,
)
from tests.comparison import assert_same_rows, records


def lake(spark, *rows):
    return table(spark, "raw_trades", list(rows))


def make_trade_at(offset_seconds, **overrides):
    return lake_trade(timestamp=at(offset_seconds).isoformat(), **overrides)


def test_daily_summaries_aggregate_by_instrument_and_trader(spark):
    trades_df = lake(
        spark,
        lake_trade(quantity=10, price=2),
        lake_trade(quantity=30, price=4, direction="SELL"),
        lake_trade(quantity=5, price=None, direction="HOLD"),
        lake_trade(quantity=None, price=1, instrument="ELM"),
    )
    summary_df = summaries.daily_instrument_summary(trades_df)
    assert values(summary_df, *summary_df.drop("trade_date").columns) == [
        ("ELM", None, 1.0, 1, 1, 1, None, 0),
        ("OAK", 45, 3.0, 4, 2, 3, 10, 30),
    ]
    metrics_df = summaries.daily_trader_metrics(trades_df)
    assert values(metrics_df, *metrics_df.columns) == [
        ("TRD007", date(2024, 3, 12), 4, 45, 140, 2)
    ]


def test_partial_aggregates_roll_up_to_full_summaries(spark, awkward_data):
    trades_df = spark.read.parquet(f"{awkward_data}/raw_trades.parquet")
    landed_before_noon = F.col("landed_at") < NOON
    partial_df = summaries.preaggregate_trades(
        trades_df.filter(landed_before_noon)
    ).union(summaries.preaggregate_trades(trades_df.filter(~landed_before_noon)))
    assert_same_rows(
        summaries.rollup_instrument_summary(partial_df),
        summaries.daily_instrument_summary(trades_df),
    )
    assert_same_rows(
        summaries.rollup_activity(partial_df), summaries.daily_trader_metrics(trades_df)
    )


def test_normalize_trades_parses_string_columns(spark):
    raw_df = make_df(
        spark,
        "quantity string, price string, timestamp string, error string",
        [
            ("1.00005", "-2", "2024-02-13T23:30:00-05:00", None),
            ("many", "n/a", "soon", None),
            ("1", "1", "soon", None),
            ("many", "1", None, "seen before"),
        ],
    )
    normalized_df = trades.normalize_trades(raw_df)
    assert collect_column(normalized_df, "error") == [
        None,
        "quantity",
        "timestamp",
        "seen before",
    ]
    first_row = records(normalized_df)[0]
    assert (first_row["quantity"], first_row["price"]) == (Decimal("1.0001"), -2)
    assert first_row["timestamp_iso"] == "2024-02-14T04:30:00.000000Z"
    assert first_row["trade_date"] == date(2024, 2, 13)
    assert collect_column(trades.normalize_trades(raw_df, "utc"), "trade_date")[
        0
    ] == date(2024, 2, 14)


def test_filter_by_value_supports_price_and_notional(spark):
    trades_df = lake(
        spark,
        lake_trade(trade_id="dear", quantity=0.5, price=101),
        lake_trade(trade_id="large", quantity=101, price=1),
        lake_trade(trade_id="limit", quantity=1, price=100),
    )
    assert values(trades.filter_by_value(trades_df, 100, "price"), "trade_id") == [
        "dear"
    ]
    assert values(trades.filter_by_value(trades_df, 100, "notional"), "trade_id") == [
        "large"
    ]


def test_enrichment_fills_defaults_replaces_stale_metadata_and_adds_audit_columns(
    spark,
):
    codes = ["OAK", "ELM", "oak"]
    trades_df = lake(spark, *[lake_trade(instrument=code) for code in codes])
    instruments_df = table(
        spark,
        "instruments",
        [instrument(), instrument("ELM", sector="", currency=None)],
    )
    stale_df = trades_df.withColumn("instrument_metadata", F.lit("stale"))
    enriched_df = enrichment.enrich_trades(
        stale_df, instruments_df, run_id="run-1", now=F.lit(NOON)
    )
    metadata_columns = enrichment.metadata_columns(
        "sector", "currency", "listing_exchange"
    )
    assert values(
        enriched_df, "instrument", "matched", "exchange", *metadata_columns
    ) == [
        ("ELM", True, "NORTH", "", "USD", "SOUTH"),
        ("OAK", True, "NORTH", "Timber", "EUR", "SOUTH"),
        ("oak", False, "NORTH", "UNKNOWN", "USD", "UNKNOWN"),
    ]
    audit_values = values(enriched_df, "enrichment_run_id", "enrichment_timestamp")
    assert set(audit_values) == {("run-1", plain(NOON))}


def test_lookups_filter_by_instrument_and_trader(spark):
    trades_df = lake(
        spark,
        *[make_trade_at(-second, trade_id=f"T{second}") for second in (0, 1, 2, 60)],
        make_trade_at(1, trade_id="later"),
        make_trade_at(0, trade_id="other", instrument="ELM", trader_id="TRD008"),
    )
    latest_df = serving.get_latest_trades(trades_df, n=2, instruments=["OAK"])
    assert values(latest_df, "recency", "trade_id") == [(1, "later"), (2, "T0")]
    activity_df = serving.get_trader_activity(
        trades_df, NOON, period=timedelta(minutes=1), traders=["TRD007"]
    )
    assert values(activity_df, "recency", "trade_id") == [
        (1, "T0"),
        (2, "T1"),
        (3, "T2"),
    ]


def test_retention_bounds_are_inclusive(spark):
    as_of = date(2024, 4, 1)
    days = [as_of - timedelta(age) for age in (-1, 30, 31, 90, 91)]
    days += [date(2020, 2, 29), date(2017, 4, 1), date(2017, 3, 31), None]
    days_df = make_df(spark, "day date", [(day,) for day in days])
    tiers_df = retention.assign_retention_tiers(
        days_df, "day", as_of, retention.LAKE_POLICY
    )
    assert collect_column(tiers_df, "tier") == [
        *("STANDARD", "STANDARD", "INFREQUENT", "INFREQUENT"),
        *("COLD", "COLD", "COLD", "DELETE", None),
    ]
    assert collect_column(tiers_df, "next_move")[5:] == [
        date(2027, 3, 1),
        date(2024, 4, 2),
        None,
        None,
    ]


def test_trading_rings_require_matched_trades_not_just_time_proximity(spark):
    def make_trade(trader_id, direction, offset_seconds):
        return make_trade_at(offset_seconds, trader_id=trader_id, direction=direction)

    trades_df = lake(
        spark,
        *(
            make_trade("A", "BUY", 1),
            make_trade("B", "SELL", 11),
            make_trade("C", "BUY", 21),
            make_trade("D", "SELL", 31),
        ),
        *(
            make_trade("E", "BUY", 0.999999),
            make_trade("F", "SELL", 31.000001),
            make_trade("A", "SELL", 2),
        ),
        *(make_trade("G", "BUY", 100), make_trade("H", "SELL", 101)),
    )
    rings_df = surveillance.trading_rings(trades_df)
    assert values(rings_df, "trader_id", "ring_id", "ring_size") == [
        (t, "A", 5) for t in "ABCDE"
    ]


def test_large_matching_group_forms_one_ring_without_all_pairs_join(spark):
    num_traders = 30_000
    trades_df = (
        lake(spark, lake_trade())
        .withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(num_traders))))
        .withColumn("trader_id", F.col("n").cast("string"))
        .withColumn("direction", F.when(F.col("n") % 2 == 0, "BUY").otherwise("SELL"))
    )
    rings_df = (
        surveillance.trading_rings(trades_df).groupBy("ring_id", "ring_size").count()
    )
    assert values(rings_df, "ring_id", "ring_size", "count") == [
        ("1", num_traders, num_traders)
    ]
