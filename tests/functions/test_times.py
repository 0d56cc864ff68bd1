from datetime import UTC, date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.functions import times
from tests.builders import make_df, collect_column

VALID_TIMESTAMPS = {
    "2024-02-13T10:30:00Z": datetime(2024, 2, 13, 10, 30),
    "2024-02-13T10:30:00.25": datetime(2024, 2, 13, 10, 30, 0, 250000),
    "2024-02-13T23:30:00-05:00": datetime(2024, 2, 14, 4, 30),
    "2024-02-29T00:10:00.000001+05:30": datetime(2024, 2, 28, 18, 40, 0, 1),
    "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    "1969-12-31T23:59:59.999999Z": datetime(1969, 12, 31, 23, 59, 59, 999999),
}
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "soon",
        "1708423500",
        "2024-02-13",
        "2024-02-13 10:30:00",
        "2024-02-13T10:30Z",
    ),
    *("2023-02-29T00:00:00Z", "2024-02-13T24:00:00Z", "2024-02-13T10:30:60Z"),
    *(
        "0000-01-01T00:00:00Z",
        "2024-02-13T10:30:00.1234567Z",
        "2024-02-13T10:30:00+0500",
    ),
    *("2024-02-13T10:30:00+25:00", " 2024-02-13T10:30:00Z", "2024-02-13T10:30:00Z\n"),
]


def test_valid_strings_parse_to_timestamp_and_local_date(spark):
    df = make_df(spark, "text string", [(text,) for text in VALID_TIMESTAMPS])
    assert collect_column(df, times.parse_timestamp("text")) == list(
        VALID_TIMESTAMPS.values()
    )
    assert collect_column(df, times.parse_local_date("text")) == [
        date.fromisoformat(text[:10]) for text in VALID_TIMESTAMPS
    ]


def test_invalid_strings_parse_to_null(spark):
    df = make_df(spark, "text string", [(text,) for text in INVALID_TIMESTAMPS])
    assert set(collect_column(df, times.parse_timestamp("text"))) == {None}
    assert set(collect_column(df, times.parse_local_date("text"))) == {None}


@settings(max_examples=3, deadline=None, database=None)
@given(st.lists(st.datetimes(datetime(1600, 1, 1), datetime(9000, 1, 1)), min_size=40))
def test_timestamp_arithmetic_uses_utc(spark, timestamps):
    df = make_df(
        spark,
        "moment timestamp",
        [(value.replace(tzinfo=UTC),) for value in timestamps],
    )
    assert collect_column(df, times.format_iso_timestamp("moment")) == [
        f"{value.isoformat(timespec='microseconds')}Z" for value in timestamps
    ]
    assert collect_column(df, times.period_start("moment", timedelta(minutes=15))) == [
        value.replace(minute=value.minute // 15 * 15, second=0, microsecond=0)
        for value in timestamps
    ]
    assert collect_column(df, times.add_duration("moment", timedelta(days=200))) == [
        value + timedelta(days=200) for value in timestamps
    ]
