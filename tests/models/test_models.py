"""Tests for model quality on held-out data and behavior with minimal training data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.models import anomalies, approval, forecast, fraud, segments
from blotter.queries import models
from blotter.sources.tables import load_table
from tests.builders import NOON, at, decision, instrument, lake_trade, table, values
from tests.comparison import assert_same_rows


def to_pandas(df):
    return df.toArrow().to_pandas()


def roc_auc(scores, labels):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_fraud_model_meets_auc_threshold_on_holdout(spark, large_data):
    reviews_df = load_table(spark, large_data, "fraud_reviews")
    scores_df = models.fraud_scores(spark, large_data)
    labels_df = fraud.get_review_labels(reviews_df, before=at(days=10_000))
    holdout_pdf = to_pandas(
        scores_df.where("NOT in_training").join(labels_df, "trade_id")
    )
    assert len(holdout_pdf) > 3000
    assert roc_auc(holdout_pdf.fraud_score, holdout_pdf.label == 1) >= 0.74


def test_fraud_scores_ignore_reviews_after_cutoff_and_match_saved_model(
    spark, awkward_data, tmp_path
):
    trades_df, traders_df, reviews_df = (
        load_table(spark, awkward_data, name)
        for name in ("raw_trades", "traders", "fraud_reviews")
    )
    cutoff = models.TRAINING_END
    paths = [str(tmp_path / name) for name in "ab"]
    scores_df = fraud.train_fraud_model(
        trades_df, traders_df, reviews_df, cutoff, paths[0]
    )
    assert values(scores_df, "trade_id") == sorted(
        set(values(trades_df, "trade_id")) - {None}
    )
    assert all(0 <= score <= 1 for score in values(scores_df, "fraud_score"))
    train_reviews_df = reviews_df.where(F.col("reviewed_at") < cutoff)
    assert_same_rows(
        fraud.train_fraud_model(
            trades_df, traders_df, train_reviews_df, cutoff, paths[1]
        ),
        scores_df,
    )
    assert_same_rows(
        fraud.score_trades(trades_df, traders_df, paths[0]),
        scores_df.drop("in_training"),
    )


def test_approval_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, medium_data
):
    scores_pdf = to_pandas(models.credit_approval_model(spark, medium_data))
    holdout_pdf = scores_pdf[scores_pdf.row_use == "TEST"]
    approved = holdout_pdf.decision == "APPROVED"
    assert len(holdout_pdf) > 300
    assert roc_auc(holdout_pdf.approval_probability, approved) >= 0.85
    assert holdout_pdf.approval_probability.mean() == pytest.approx(
        approved.mean(), abs=0.08
    )
    by_features = scores_pdf.groupby(
        ["credit_score", "risk_category"], dropna=False
    ).approval_probability
    assert by_features.nunique().eq(1).all()


def test_saved_approval_model_scores_unseen_categories(spark, target):
    train_rows = [
        decision(credit_score=score, decision="APPROVED" if score > 600 else "REJECTED")
        for score in range(400, 800, 10)
    ]
    approval.train_approval_model(
        table(spark, "credit_decisions", train_rows), at(1), target
    )
    applications = [
        decision(credit_score=450, risk_category=None),
        decision(risk_category="NEW"),
    ]
    scores_df = approval.score_applications(
        table(spark, "credit_decisions", applications), target
    )
    probabilities = dict(values(scores_df, "credit_score", "approval_probability"))
    assert probabilities[450] < 0.1 and probabilities[700] > 0.9


def test_approval_probability_defaults_to_half_without_training_data(spark, target):
    decisions_df = table(spark, "credit_decisions", [decision()])
    scores_df = approval.train_approval_model(decisions_df, NOON, target)
    assert values(scores_df, "row_use", "approval_probability") == [("TEST", 0.5)]


def test_segments_explain_most_of_the_variance(spark, medium_data):
    segments_pdf = to_pandas(models.trader_day_segments(spark, medium_data))
    features = np.log(segments_pdf[["trade_count", "mean_notional"]]).assign(
        buy_share=segments_pdf.buy_share
    )
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(segments_pdf.segment).transform("mean")
    assert set(segments_pdf.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.40 * (scaled**2).sum().sum()


@pytest.mark.parametrize("rows", [[], [lake_trade(), lake_trade(price=None)]])
def test_clustering_handles_empty_or_minimal_input(spark, rows):
    segments_df = segments.cluster_trader_days(table(spark, "raw_trades", rows))
    expected = [(1, 500.0, 1.0, 0)] if rows else []
    assert (
        values(segments_df, "trade_count", "mean_notional", "buy_share", "segment")
        == expected
    )


def test_forecast_outperforms_mean_baseline(spark, large_data):
    forecast_pdf = to_pandas(models.volume_forecast(spark, large_data))
    actual = forecast_pdf.actual_volume.astype(float)
    assert (
        forecast_pdf.groupby("instrument").size().eq(14).all()
        and forecast_pdf.forecast_volume.ge(0).all()
    )
    errors = (
        forecast_pdf[["forecast_volume", "flat_volume"]].sub(actual, axis=0).abs().sum()
    )
    assert errors.forecast_volume <= 0.9 * errors.flat_volume


def test_forecast_ignores_outliers_and_trades_after_cutoff(spark):
    monday = date(2024, 3, 4)

    def create_trade(day_offset, quantity, symbol="OAK"):
        timestamp = f"{monday + timedelta(day_offset)}T09:00:00Z"
        return lake_trade(instrument=symbol, timestamp=timestamp, quantity=quantity)

    train_rows = [
        create_trade(day, quantity)
        for day, quantity in enumerate([10, 10, 1000, 12, 14, 4])
    ]
    trades_df = table(
        spark,
        "raw_trades",
        [*train_rows, create_trade(7, 500), create_trade(7, 1, "ELM")],
    )
    forecast_df = forecast.forecast_volume(
        trades_df, monday, monday + timedelta(6), horizon_days=7
    )
    rows = values(
        forecast_df, "forecast_date", "actual_volume", "flat_volume", "forecast_volume"
    )
    assert [row[1:] for row in rows] == [
        (500, 150, 12),
        *[(0, 150, 12)] * 4,
        *[(0, 150, 2)] * 2,
    ]


def test_injected_anomalies_rank_highest_with_correct_reason(spark):
    normal_trades = [
        lake_trade(trade_id=f"usual{n}", quantity=38 + n % 5, price=12.5 + n % 3 / 100)
        for n in range(200)
    ]
    night_trades = [
        lake_trade(trader_id="TRD008", timestamp="2024-03-12T03:00:00Z")
    ] * 50
    anomalous_trades = [
        lake_trade(trade_id="SIZE", quantity=40_000),
        lake_trade(trade_id="PRICE", price=14),
        lake_trade(trade_id="HOUR", timestamp="2024-03-12T03:00:00Z"),
        lake_trade(trade_id="INSTRUMENT", instrument="ELM"),
    ]
    scores_df = anomalies.trade_anomaly_scores(
        table(
            spark,
            "raw_trades",
            [*normal_trades, *night_trades, *anomalous_trades, lake_trade(price=None)],
        ),
        table(spark, "traders", [{"trader_id": "TRD007", "team": "day"}]),
        table(spark, "instruments", [instrument()]),
    )
    assert values(scores_df, "anomaly_rank") == [None, *range(1, 255)]
    top_anomalies = values(
        scores_df.where("anomaly_rank <= 4"), "trade_id", "main_reason"
    )
    assert top_anomalies == [
        (name, name) for name in ("HOUR", "INSTRUMENT", "PRICE", "SIZE")
    ]


def test_anomaly_scores_are_finite_for_edge_case_trades(spark, awkward_data):
    rows = values(
        models.trade_anomaly_scores(spark, awkward_data), "anomaly_score", "main_reason"
    )
    assert len(rows) == load_table(spark, awkward_data, "raw_trades").count()
    scores = [score for score, reason in rows if not reason.startswith("NO_")]
    assert len(scores) > 400 and all(0 <= score < np.inf for score in scores)


def test_duplicate_deliveries_do_not_mask_price_anomaly(spark):
    def create_trades(symbol, num_copies):
        normal_trades = [
            {"trade_id": f"usual{n}", "price": 12.5 + n / 100} for n in range(10)
        ]
        rows = normal_trades + num_copies * [{"trade_id": "dear", "price": 125}]
        return [lake_trade(instrument=symbol, trader_id=symbol, **row) for row in rows]

    trades_df = table(
        spark, "raw_trades", create_trades("OAK", 1) + create_trades("ELM", 12)
    )
    scores_df = anomalies.trade_anomaly_scores(
        trades_df, table(spark, "traders", []), table(spark, "instruments", [])
    )
    outlier_scores = values(scores_df.where("trade_id = 'dear'"), "anomaly_score")
    assert (
        outlier_scores == pytest.approx(13 * outlier_scores[:1])
        and outlier_scores[0] > 20
    )
