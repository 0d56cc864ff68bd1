"""Jobs that write regulatory reports for partner banks and quality-gated daily reports."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.concurrency import run_concurrently
from blotter.functions.columns import first_matching_label
from blotter.functions.money import is_price_in_range
from blotter.operators.quality import RELEASED, evaluate_quality_gate
from blotter.operators.summaries import regulatory_report
from blotter.operators.trades import with_trade_date
from blotter.scratch import materialize, scratch_scope
from blotter.sources.tables import (
    is_valid_partition_value,
    register_table,
    summary_path,
    write_reports,
    write_table,
)


@scratch_scope()
def write_regulatory_reports(
    trades: DataFrame, traders: DataFrame, target: str, database: str
) -> DataFrame:
    """Replace every bank's daily reports, and return them registered as ``regulatory_reports``.

    The reports of a bank whose name is too long for a folder go to ``rejects/unfiled-reports``.
    """
    undated_trades = (
        with_trade_date(trades).filter(F.col("trade_date").isNull()).drop("trade_date")
    )
    report = materialize(regulatory_report(trades, traders))
    partition_cols = ["bank", "trade_date"]
    path = summary_path(target, "regulatory-reports")
    is_valid_partition = is_valid_partition_value("bank")
    run_concurrently(
        trades.sparkSession,
        lambda: write_reports(report.filter(is_valid_partition), path, partition_cols),
        lambda: write_table(
            report.filter(~is_valid_partition), f"{target}/rejects/unfiled-reports"
        ),
        lambda: write_table(undated_trades, f"{target}/rejects/undated-trades"),
    )
    return register_table(
        trades.sparkSession,
        path,
        report.schema,
        partition_cols,
        database,
        "regulatory_reports",
    )


def release_daily_reports(
    trades: DataFrame, target: str, max_bad_share: Decimal = Decimal("0.05")
) -> DataFrame:
    """Write reports for days that pass the price quality gate, and return every day's result.

    Notifications are written last, so a failed run never announces a report it did not write.
    """
    quality_results = materialize(evaluate_quality_gate(trades, max_bad_share))

    review_conditions = {
        "UNDATED": F.col("trade_date").isNull(),
        "BAD_PRICE": ~is_price_in_range(),
    }
    flagged = with_trade_date(trades).withColumn(
        "reason", first_matching_label(review_conditions)
    )
    write_table(
        flagged.filter(F.col("reason").isNotNull()), f"{target}/review/daily-report"
    )

    released = quality_results.filter(F.col("status") == RELEASED)
    write_reports(released, summary_path(target, "daily-report"), ["trade_date"])

    notifications = quality_results.select(
        "trade_date", "status", "trade_count", "bad_count"
    )
    write_table(notifications, f"{target}/notifications/daily-report")
    return quality_results
