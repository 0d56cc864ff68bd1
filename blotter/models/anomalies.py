"""Unsupervised anomaly scoring of trades against each trader's typical behavior.

Each trade feature gets a surprisal: its negative log-likelihood in excess of a typical trade's.
Surprisals share a scale, so they can be summed and compared. Each trader's statistics are shrunk
towards the team's, so a trader with few trades is scored mostly against the team baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import first_matching_label, holds
from blotter.functions.money import has_positive_amounts
from blotter.functions.times import utc_date, utc_hour
from blotter.operators.enrichment import (
    enrich_trades,
    metadata_columns,
    with_trader_details,
)
from blotter.operators.keyed import lookup_join
from blotter.operators.ordering import add_row_numbers
from blotter.operators.quantiles import exact_quantiles
from blotter.operators.trades import with_event_time
from blotter.scratch import materialize

# Weight of the team prior, as an equivalent number of the trader's own trades.
_TEAM_WEIGHT = 10
# Sizes and prices are heavy-tailed, so they are scored with a Student's t-distribution.
_DEGREES_OF_FREEDOM = 4
# Scale floors in log space, so that constant values do not make every change an extreme outlier.
_LEAST_SIZE_SPREAD = 0.25
_LEAST_PRICE_SPREAD = 0.01
_MIN_PRICES = 3
# Distance from a normal distribution's median to its quartiles, in standard deviations.
_NORMAL_QUARTILE = 0.6745


def _moments(column: str) -> list[Column]:
    return [
        F.count("*").alias("n"),
        F.sum(column).alias("total"),
        F.sum(F.col(column) ** 2).alias("squares"),
    ]


def _sum_by_keys(
    df: DataFrame, keys: list[str], columns: list[str], prefix: str = ""
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(prefix + name) for name in columns]
    )


def _student_t_surprisal(
    residual: Column, variance: Column, min_scale: float
) -> Column:
    dof = _DEGREES_OF_FREEDOM
    z_squared = residual**2 / F.greatest(variance, F.lit(min_scale**2))
    return (dof + 1) / 2 * F.log1p(z_squared / dof)


def _shrink_to_team_mean(trader_sum_col: str, team_sum_col: str) -> Column:
    """Convert a sum over the trader's trades to a per-trade mean, shrunk towards the team mean."""
    prior_sum = _TEAM_WEIGHT * F.col(team_sum_col) / F.col("team_n")
    return (F.col(trader_sum_col) + prior_sum) / (F.col("trader_n") + _TEAM_WEIGHT)


def _compute_category_surprisal(
    profiles: DataFrame, totals: DataFrame, feature: str
) -> DataFrame:
    """Compute the surprisal of each ``feature`` value per trader, above that trader's average."""
    trader_counts = _sum_by_keys(profiles, ["trader_id", "team", feature], ["n"])
    team_counts = _sum_by_keys(profiles, ["team", feature], ["n"], "teams_")
    counts = lookup_join(
        lookup_join(trader_counts, team_counts, ["team", feature]),
        totals,
        ["trader_id", "team"],
    )
    surprisals = counts.withColumn(
        "surprise", -F.log(_shrink_to_team_mean("n", "teams_n"))
    )
    average = (F.sum(F.col("n") * F.col("surprise")) / F.sum("n")).alias("average")
    excess = F.greatest(F.col("surprise") - F.col("average"), F.lit(0.0))
    joined = lookup_join(
        surprisals, surprisals.groupBy("trader_id").agg(average), ["trader_id"]
    )
    return materialize(
        joined.select("trader_id", feature, excess.alias(f"{feature}_rarity"))
    )


def _with_price_surprisal(trades: DataFrame, examples: DataFrame) -> DataFrame:
    """Score each price against its instrument's median and quartiles for that day."""
    keys = ["instrument", "day"]
    quartiles = exact_quantiles(
        examples, keys, "log_price", {"low": 0.25, "median": 0.5, "high": 0.75}
    )
    # The quartile nearer the median is robust even when one of only three prices is an outlier.
    deviation = F.least(F.col("high") - F.col("median"), F.col("median") - F.col("low"))
    residual = F.col("log_price") - F.col("median")
    variance = (deviation / _NORMAL_QUARTILE) ** 2
    surprisal = _student_t_surprisal(residual, variance, _LEAST_PRICE_SPREAD)
    price_surprisal = F.when(F.col("value_count") >= _MIN_PRICES, surprisal).otherwise(
        0.0
    )
    joined = lookup_join(trades, materialize(quartiles), keys)
    return joined.select(*trades.columns, price_surprisal.alias("price_surprise"))


def _with_behavior_surprisals(
    trades: DataFrame, examples: DataFrame, traders: DataFrame
) -> DataFrame:
    """Score each trade's size, hour and instrument against its trader's profile."""
    features = ["hour", "instrument", "sector"]
    moment_cols = ["n", "total", "squares"]
    moments = examples.groupBy("trader_id", *features).agg(*_moments("log_size"))
    profiles = materialize(
        with_trader_details(moments, traders.select("trader_id", "team"))
    )
    trader_totals = _sum_by_keys(
        profiles, ["trader_id", "team"], moment_cols, "trader_"
    )
    totals = materialize(
        lookup_join(
            trader_totals,
            _sum_by_keys(profiles, ["team"], moment_cols, "team_"),
            ["team"],
        )
    )

    joined = lookup_join(trades, totals, ["trader_id"])
    for feature in features:
        joined = lookup_join(
            joined,
            _compute_category_surprisal(profiles, totals, feature),
            ["trader_id", feature],
        )
    mean, mean_square = (
        _shrink_to_team_mean(f"trader_{name}", f"team_{name}")
        for name in moment_cols[1:]
    )
    size_surprisal = _student_t_surprisal(
        F.col("log_size") - mean, mean_square - mean**2, _LEAST_SIZE_SPREAD
    )
    return joined.select(
        *trades.columns,
        size_surprisal.alias("size_surprise"),
        F.col("hour_rarity").alias("hour_surprise"),
        ((F.col("instrument_rarity") + F.col("sector_rarity")) / 2).alias(
            "instrument_surprise"
        ),
    )


def trade_anomaly_scores(
    trades: DataFrame, traders: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Rank trades by ``anomaly_score``, the sum of four surprisals; rank 1 is the most anomalous.

    An instrument scores higher if its sector is also rare for the trader. Trader profiles and price
    statistics use deduplicated trades, so redeliveries of a trade do not make it look typical.
    All rows are returned. Rows missing a trader, an instrument, a parseable timestamp or positive
    amounts get a null score and rank, and ``main_reason`` identifies the failed check.
    """
    output_cols = [
        "trade_id",
        "trader_id",
        "instrument",
        "event_time",
        "quantity",
        "price",
    ]
    invalid_conditions = {
        "NO_TRADER": F.col("trader_id").isNull(),
        "NO_INSTRUMENT": F.col("instrument").isNull(),
        "NO_TIME": F.col("event_time").isNull(),
        "NO_AMOUNTS": ~holds(has_positive_amounts()),
    }
    validated = with_event_time(trades).select(
        *output_cols, first_matching_label(invalid_conditions).alias("main_reason")
    )
    trade_features = enrich_trades(
        validated.filter(F.col("main_reason").isNull()), instruments
    ).select(
        *output_cols,
        *metadata_columns("sector"),
        utc_date("event_time").alias("day"),
        utc_hour("event_time").alias("hour"),
        F.log("price").alias("log_price"),
        (F.log("price") + F.log("quantity")).alias("log_size"),
    )
    examples = materialize(trade_features.distinct())
    surprisals = {
        name: F.col(f"{name}_surprise")
        for name in ("size", "price", "hour", "instrument")
    }
    max_surprisal = F.greatest(*surprisals.values())
    reasons = {
        name.upper(): surprisal == max_surprisal
        for name, surprisal in surprisals.items()
    }
    price_scored = _with_price_surprisal(trade_features, examples)
    scored = _with_behavior_surprisals(price_scored, examples, traders).select(
        *output_cols,
        *surprisals.values(),
        sum(surprisals.values()).alias("anomaly_score"),
        first_matching_label(reasons).alias("main_reason"),
    )
    # Round so that floating-point summation order does not break ties between equal scores.
    with_sort_key = materialize(
        scored.withColumn("usualness", -F.round("anomaly_score", 6))
    )
    ranked = add_row_numbers(
        with_sort_key, [], ["usualness", *output_cols], "anomaly_rank"
    ).drop("usualness")
    return ranked.unionByName(
        validated.dropna(subset="main_reason"), allowMissingColumns=True
    )
