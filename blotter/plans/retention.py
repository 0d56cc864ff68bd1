"""Jobs that apply the compliance retention policy to the stored event archive.

The active and compliance archives are partitioned by date. Before a partition is deleted, its
retained rows are copied to the other archive, using ``delivery_id`` to prevent duplicates. If a
run is interrupted, every retained row is therefore in at least one archive, and the next run
completes the work. Deletion is delegated to the caller: this library never deletes input data.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import any_of, holds
from blotter.functions.patterns import Pattern, event_matches
from blotter.functions.payload import with_payload
from blotter.functions.times import utc_date
from blotter.operators.retention import ARCHIVE_POLICY, RetentionPolicy
from blotter.schemas import DATE, ENVELOPE_SCHEMA, STRING, record
from blotter.sources.tables import (
    append_missing,
    append_table,
    build_date_filter,
    read_if_exists,
)

ACTIVE = "archive/active"
COMPLIANCE = "archive/compliance"
DELETIONS = "audit/deleted-events"

_ARCHIVE_SCHEMA = record(ENVELOPE_SCHEMA, delivery_id=STRING, event_date=DATE)
_DELETION_SCHEMA = record(
    event_id=STRING, source=STRING, delivery_id=STRING, deleted_on=DATE, event_date=DATE
)


def archive_events(envelopes: DataFrame, target: str) -> None:
    """Append the envelopes, including duplicates, to the active archive."""
    archive_cols = {"delivery_id": F.uuid(), "event_date": utc_date("published_at")}
    events = envelopes.withColumns(archive_cols).select(*_ARCHIVE_SCHEMA.names)
    append_table(events, f"{target}/{ACTIVE}", ["event_date"])


def read_archive(spark: SparkSession, target: str, archive: str = ACTIVE) -> DataFrame:
    """Read the ``ACTIVE`` or ``COMPLIANCE`` archive. Either can be replayed."""
    return _read_archive_if_exists(spark, target, archive).drop("delivery_id")


def _read_archive_if_exists(
    spark: SparkSession, target: str, archive: str
) -> DataFrame:
    return read_if_exists(spark, f"{target}/{archive}", _ARCHIVE_SCHEMA)


def _has_expired(as_of: date, policy: RetentionPolicy) -> Column:
    return F.col("event_date") < F.add_months(F.lit(as_of), -12 * policy.years)


def apply_retention(
    spark: SparkSession,
    target: str,
    as_of: date,
    legal_holds: Sequence[Pattern],
    discard: Callable[[str], None],
    policy: RetentionPolicy = ARCHIVE_POLICY,
) -> None:
    """Move old partitions to the compliance archive, and purge expired events not on legal hold.

    ``discard`` is called with the path of each obsolete partition and must delete it. Purged event
    IDs are written to the audit log first. Partitions with nothing to move or purge are unchanged.
    """
    should_purge = _has_expired(as_of, policy) & ~holds(
        any_of(map(event_matches, legal_holds))
    )

    def read_with_payload(archive: str) -> DataFrame:
        return with_payload(
            _read_archive_if_exists(spark, target, archive),
            only=_has_expired(as_of, policy),
        )

    def move_and_purge(date_filter: Column, source: str, destination: str) -> None:
        partition_dates = (
            _read_archive_if_exists(spark, target, source)
            .filter(date_filter)
            .select("event_date")
            .distinct()
            .collect()
        )
        if not partition_dates:
            return
        events = (
            read_with_payload(source)
            .filter(date_filter)
            .withColumn("deleted_on", F.lit(as_of))
        )
        outputs = [
            (should_purge, _DELETION_SCHEMA, DELETIONS),
            (~should_purge, _ARCHIVE_SCHEMA, destination),
        ]
        for condition, schema, folder in outputs:
            output_df = events.filter(condition).select(*schema.names)
            append_missing(
                output_df, f"{target}/{folder}", ["delivery_id"], "event_date"
            )
        for (event_date,) in partition_dates:
            discard(f"{target}/{source}/event_date={event_date}")

    # Expired rows on legal hold are staged in the active archive; the next step moves them back.
    move_and_purge(
        build_date_filter(
            read_with_payload(COMPLIANCE).filter(should_purge), "event_date"
        ),
        COMPLIANCE,
        ACTIVE,
    )
    is_past_active_retention = F.col("event_date") < F.date_sub(
        F.lit(as_of), max(policy.days.values())
    )
    move_and_purge(is_past_active_retention, ACTIVE, COMPLIANCE)


def build_retention_report(
    spark: SparkSession,
    target: str,
    as_of: date,
    policy: RetentionPolicy = ARCHIVE_POLICY,
) -> DataFrame:
    """Count active, compliance, legal-hold and deleted rows and retained bytes by date and source."""
    location = F.col("place")
    group_keys = ["event_date", "source"]
    events = read_if_exists(spark, f"{target}/{DELETIONS}", _DELETION_SCHEMA).select(
        *group_keys, F.lit(DELETIONS).alias("place"), F.lit(0).alias("bytes")
    )
    for archive in (ACTIVE, COMPLIANCE):
        payload_bytes = F.zeroifnull(F.octet_length("detail"))
        events = events.union(
            read_archive(spark, target, archive).select(
                *group_keys, F.lit(archive), payload_bytes
            )
        )
    return events.groupBy(*group_keys).agg(
        F.count_if(location == ACTIVE).alias("active_rows"),
        F.count_if(location == COMPLIANCE).alias("compliance_rows"),
        F.count_if((location == COMPLIANCE) & _has_expired(as_of, policy)).alias(
            "held_rows"
        ),
        F.count_if(location == DELETIONS).alias("deleted_rows"),
        F.sum("bytes").alias("kept_bytes"),
    )
