"""Maintain instrument reference data and detect missing reference records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import first_matching_label
from blotter.functions.text import normalize_code
from blotter.operators.keyed import latest_per_key, lookup_join
from blotter.operators.ordering import add_preceding_aggregates, add_row_numbers
from blotter.scratch import materialize

_TRACKED_COLUMNS = ["sector", "currency", "exchange"]


def upsert_reference(
    current: DataFrame,
    updates: DataFrame,
    key: str = "instrument_code",
    order_by: Sequence[str] = ("last_updated", "update_id"),
) -> DataFrame:
    """Upsert ``updates`` into ``current`` and record the ``action`` taken for each key.

    The latest update per key, by ``order_by``, overwrites the entire existing row, even where the
    update has nulls.
    """
    value_columns = [name for name in current.columns if name != key]
    existing = current.select(key, F.struct(*value_columns).alias("stored"))
    latest_updates = latest_per_key(updates, [key], order_by)
    incoming = latest_updates.select(key, F.struct(*value_columns).alias("incoming"))
    actions = {"INSERTED": F.col("stored").isNull(), "KEPT": F.col("incoming").isNull()}
    return existing.join(incoming, key, "full").select(
        key,
        *[F.coalesce("incoming", "stored")[name].alias(name) for name in value_columns],
        first_matching_label(actions, otherwise="REPLACED").alias("action"),
    )


def instrument_history(instruments: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each instrument's sector, currency and exchange.

    The ``instruments`` row is the initial version, and an update creates a new version only if it
    changes a tracked column. ``valid_to`` is exclusive; a null bound on either side is open-ended.
    """
    key = "instrument_code"
    state = F.struct(*_TRACKED_COLUMNS).alias("state")
    timestamped_updates = updates.filter(F.col("last_updated").isNotNull()).select(
        key, F.col("last_updated").alias("valid_from"), "update_id", state
    )
    timeline = (
        latest_per_key(timestamped_updates, [key, "valid_from"], ["update_id"])
        .drop("update_id")
        .unionByName(instruments.select(key, state), allowMissingColumns=True)
    )
    changes = (
        add_preceding_aggregates(
            materialize(timeline),
            [key],
            ["valid_from"],
            latest={"previous": F.col("state")},
        )
        .filter(~F.col("state").eqNullSafe(F.col("previous")))
        .drop("previous")
    )
    versions = add_row_numbers(changes, [key], ["valid_from"], "version")
    end_times = versions.select(
        key,
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, [key, "version"], "left").select(
        key, F.col("version").cast("int"), "state.*", "valid_from", "valid_to"
    )


def reference_gaps(
    trades: DataFrame, instruments: DataFrame, traders: DataFrame
) -> DataFrame:
    """Find instruments and traders that appear in trades but not in the reference tables.

    ``suggestion`` is the trimmed, uppercased form of the missing code, if that is a known code.
    """

    def tag_code(kind: str, column: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(column).alias("code"))

    known_codes = instruments.select(
        F.inline(F.array(tag_code("INSTRUMENT", "instrument_code")))
    ).union(traders.select(F.inline(F.array(tag_code("TRADER", "trader_id")))))
    referenced_codes = F.array(
        tag_code("INSTRUMENT", "instrument"), tag_code("TRADER", "trader_id")
    )
    missing_codes = (
        trades.select(F.inline(referenced_codes), "landed_at")
        .filter(F.col("code").isNotNull())
        .groupBy("kind", "code")
        .agg(
            F.count("*").alias("trade_count"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .join(known_codes, ["kind", "code"], "left_anti")
        .withColumnRenamed("code", "missing_code")
    )
    suggestions = known_codes.withColumn("suggestion", F.col("code"))
    normalized_codes = missing_codes.withColumn("code", normalize_code("missing_code"))
    return lookup_join(normalized_codes, suggestions, ["kind", "code"]).drop("code")
