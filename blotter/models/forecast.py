"""Forecast daily trading volume per instrument."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.money import ratio
from blotter.operators.risk import compute_traded_volumes
from blotter.operators.trades import filter_by_date_range

_SATURDAY = 5


def _median_volume(days: list[date], volumes: Column) -> Column:
    """Return the median volume over ``days``, using 0 for days missing from the ``volumes`` map."""
    if not days:
        return F.lit(0.0)
    sorted_volumes = F.sort_array(
        F.transform(F.lit(days), lambda day: _volume_on(day, volumes))
    )
    return ratio(
        sorted_volumes[(len(days) - 1) // 2] + sorted_volumes[len(days) // 2], F.lit(2)
    )


def _volume_on(day: Column, volumes: Column) -> Column:
    return F.coalesce(F.try_element_at(volumes, day), F.lit(0))


def forecast_volume(
    trades: DataFrame, first_day: date, last_day: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily volume after ``last_day`` for each instrument traded in the training period.

    The forecast is the instrument's median volume from ``first_day`` to ``last_day``, computed
    separately for weekdays and weekends. The median minimizes absolute error, is robust to spikes,
    and is 0 for rarely traded instruments. The output also includes the daily mean as a baseline,
    ``flat_volume``, and the observed ``actual_volume``.
    """
    training_days = [
        first_day + timedelta(n) for n in range((last_day - first_day).days + 1)
    ]
    horizon = [last_day + timedelta(n + 1) for n in range(horizon_days)]
    day = F.col("trade_date")
    volumes = F.col("volumes")
    training_volume = F.sum(F.when(day <= last_day, F.col("total_volume")))
    # Each instrument's map is bounded: at most one entry per training or forecast day.
    series = (
        compute_traded_volumes(filter_by_date_range(trades, first_day, horizon[-1]))
        .groupBy("instrument")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(day, "total_volume"))).alias(
                "volumes"
            ),
            ratio(training_volume, F.lit(len(training_days))).alias("flat_volume"),
        )
        .filter(F.col("flat_volume").isNotNull())
    )
    medians = {
        "working_level": _median_volume(
            [d for d in training_days if d.weekday() < _SATURDAY], volumes
        ),
        "weekend_level": _median_volume(
            [d for d in training_days if d.weekday() >= _SATURDAY], volumes
        ),
    }
    weekday_forecast = F.when(
        F.weekday("forecast_date") < _SATURDAY, F.col("working_level")
    )
    return (
        series.withColumns(medians)
        .withColumn("forecast_date", F.explode(F.lit(horizon)))
        .select(
            "instrument",
            "forecast_date",
            _volume_on(F.col("forecast_date"), volumes).alias("actual_volume"),
            "flat_volume",
            weekday_forecast.otherwise(F.col("weekend_level")).alias("forecast_volume"),
        )
    )
