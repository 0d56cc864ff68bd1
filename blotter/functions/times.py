"""Timestamp parsing and formatting, and UTC date arithmetic.

These expressions are independent of the session time zone and never raise on malformed input.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnOrName, as_column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Spark's casts accept many other formats, so validate the format first. The subsequent cast
# rejects invalid dates.
_ISO_8601 = (
    r"^(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive values as already in UTC."""
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def has_timezone(text: Column) -> Column:
    """Check whether an ISO 8601 string ends in ``Z`` or a UTC offset."""
    return text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")


def _parse_offset_timestamp(text: Column) -> Column:
    """Parse a timestamp with any UTC offset; Spark's cast only supports offsets up to 18 hours."""
    sign, hours, minutes = (
        F.substring(text, *span) for span in [(-6, 1), (-5, 2), (-2, 2)]
    )
    local_ts = F.concat(F.left(text, F.length(text) - 6), F.lit("Z")).try_cast(
        "timestamp"
    )
    abs_offset = (60 * hours.try_cast("long") + minutes.try_cast("long")) * to_micros(
        MINUTE
    )
    offset = F.when(sign == "+", abs_offset).when(sign == "-", -abs_offset)
    return F.timestamp_micros(F.unix_micros(local_ts) - offset)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no zone. Return null if invalid."""
    text = as_column(text)
    zoned_text = F.when(has_timezone(text), text).otherwise(F.concat(text, F.lit("Z")))
    timestamp = F.coalesce(
        zoned_text.try_cast("timestamp"), _parse_offset_timestamp(text)
    )
    return F.when(text.rlike(_ISO_8601), timestamp)


def parse_local_date(text: ColumnOrName) -> Column:
    """Extract the venue-local date as written in an ISO 8601 string. Return null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_8601), text.substr(1, 10).try_cast("date"))


def period_number(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / (period // SECOND))


def period_start(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Truncate the timestamp to the start of its UTC second, minute, hour or other period."""
    return F.timestamp_seconds(period_number(timestamp, period) * (period // SECOND))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's hour of the day in UTC."""
    return F.pmod(period_number(timestamp, HOUR), F.lit(24))


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add an exact duration to the timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def format_iso_timestamp(timestamp: ColumnOrName, zone_suffix: str = "Z") -> Column:
    """Format the timestamp in UTC as ``YYYY-MM-DDThh:mm:ss.ffffff`` followed by ``zone_suffix``."""

    def format_field(value: Column, modulus: int, width: int) -> Column:
        return F.lpad(F.pmod(value, F.lit(modulus)).cast("string"), width, "0")

    time_str = F.concat_ws(
        ":",
        format_field(period_number(timestamp, HOUR), 24, 2),
        format_field(period_number(timestamp, MINUTE), 60, 2),
        format_field(F.unix_seconds(timestamp), 60, 2),
    )
    fraction = format_field(F.unix_micros(timestamp), to_micros(SECOND), 6)
    date_str = utc_date(timestamp).cast("string")
    return F.concat(
        date_str, F.lit("T"), time_str, F.lit("."), fraction, F.lit(zone_suffix)
    )
