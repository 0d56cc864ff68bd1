import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from blotter import scratch
from blotter.operators.archive import filter_by_publish_time
from blotter.schemas import ENVELOPE_SCHEMA, LONG, STRING, record
from blotter.sources import event_log, json_files, loads, tables
from blotter.sources.journal import DayJournal
from blotter.sources.keyed import KeyedTable
from tests.builders import NOON, at, envelope, make_df, plain, table, values
from tests.comparison import assert_same_rows

KEY_VALUE_SCHEMA = record(key=STRING, value=LONG)


def pairs(spark, **entries):
    return make_df(spark, "key string, value long", list(entries.items()))


def collect_as_dict(df):
    return dict(values(df, "key", "value"))


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_loads_are_idempotent_and_visible_only_when_complete(spark, target):
    assert loads.read_loads(spark, target, KEY_VALUE_SCHEMA).count() == 0
    loads.append_once(pairs(spark, a=1), target, "first")
    loads.append_once(pairs(spark, a=2), target, "first")
    loads.append_once(pairs(spark, b=1), target, "second")
    Path(target, "load=second", "_SUCCESS").unlink()
    assert collect_as_dict(loads.read_loads(spark, target, KEY_VALUE_SCHEMA)) == {
        "a": 1
    }
    loads.append_once(pairs(spark, b=2), target, "second")
    assert values(
        loads.read_loads(spark, target, KEY_VALUE_SCHEMA), "key", "value"
    ) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("load", ["", "x/../..", "*"])
def test_append_once_rejects_unsafe_load_ids(spark, target, load):
    with pytest.raises(ValueError, match="load id"):
        loads.append_once(pairs(spark, a=1), target, load)


def test_keyed_table_returns_latest_record_per_key(spark, target):
    keyed_table = KeyedTable(spark, target, KEY_VALUE_SCHEMA, ["key"])
    assert not keyed_table.exists()
    keyed_table.upsert(pairs(spark, a=1, b=1))
    keyed_table.upsert(pairs(spark, b=None, c=2), version=1)
    keyed_table.upsert(pairs(spark, c=9), version=1)
    assert collect_as_dict(keyed_table.read()) == {"a": 1, "b": None, "c": 2}
    keyed_table.replace(keyed_table.read().filter("key <> 'a'"))
    keyed_table.upsert(pairs(spark, b=3))
    assert collect_as_dict(keyed_table.read()) == {"b": 3, "c": 2}


def test_keyed_table_compacts_changes_automatically(spark, target):
    keyed_table = KeyedTable(spark, target, KEY_VALUE_SCHEMA, ["key"])
    for version in range(17):
        keyed_table.upsert(pairs(spark, **{f"k{version % 3}": version}), version)
    assert collect_as_dict(keyed_table.read()) == {"k0": 15, "k1": 16, "k2": 14}
    input_dirs = {
        Path(urlparse(uri).path).parent for uri in keyed_table.read().inputFiles()
    }
    assert input_dirs == {Path(target, "b"), Path(target, "b", "_changes", "load=16")}


def test_failed_write_leaves_keyed_table_unchanged(spark, target):
    keyed_table = KeyedTable(spark, target, KEY_VALUE_SCHEMA, ["key"])
    keyed_table.replace(pairs(spark, a=1))
    with pytest.raises(PySparkException):
        keyed_table.replace(
            keyed_table.read().withColumn("value", F.raise_error("lost").cast("long"))
        )
    assert collect_as_dict(keyed_table.read()) == {"a": 1}


@pytest.mark.parametrize(("scope", "kept"), [("all", [3]), ("partitions", [1, 3])])
def test_write_summary_overwrites_all_or_matching_partitions(
    spark, configure, target, scope, kept
):
    conflicting_mode = "dynamic" if scope == "all" else "static"
    configure({"spark.sql.sources.partitionOverwriteMode": conflicting_mode})
    schema = "trade_date date, value int"
    tables.write_summary(
        make_df(spark, schema, [(date(2024, 1, 1), 1), (None, 2)]), target, "s"
    )
    path = tables.write_summary(make_df(spark, schema, [(None, 3)]), target, "s", scope)
    assert values(spark.read.parquet(path), "value") == kept


def test_append_ignores_temporary_files_from_aborted_write(spark, target):
    pairs(spark, stale=1).write.parquet(
        f"{target}/_temporary/0/task_2024_0001_m_000000"
    )
    tables.append_table(pairs(spark, fresh=1), target)
    assert collect_as_dict(spark.read.parquet(target)) == {"fresh": 1}


def test_journal_reads_only_requested_day_partitions(spark, target):
    journal = DayJournal(spark, target, KEY_VALUE_SCHEMA, day="value")
    journal.record(pairs(spark, a=0, b=1, c=None), 0)
    for _ in range(2):
        journal.record(pairs(spark, d=0), 1)
    result_df = journal.days_of(pairs(spark, x=0, y=None, z=5))
    assert values(result_df, "key", "value") == [("a", 0), ("c", None), ("d", 0)]
    assert len(result_df.inputFiles()) == 3


def test_register_table_refuses_to_replace_managed_table(spark, target):
    pairs(spark, a=1).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="not an external table"):
        tables.register_table(
            spark, target, KEY_VALUE_SCHEMA, ["key"], "default", "precious"
        )
    assert collect_as_dict(spark.table("default.precious")) == {"a": 1}


def test_time_range_filter_prunes_event_log_partitions(spark, target, capsys):
    events = [envelope(f"day{n}", published_at=at(days=n)) for n in range(3)]
    event_log.append_events(table(spark, "bus_events", events), target, "run")
    result_df = filter_by_publish_time(
        event_log.read_event_log(spark, target), at(days=1), at(days=2)
    )
    assert values(result_df, "event_id") == ["day1"]
    result_df.explain()
    assert "PartitionFilters: [isnotnull(event_date" in capsys.readouterr().out


def test_envelopes_round_trip_through_json_files(spark, awkward_data, target):
    events = tables.load_table(spark, awkward_data, "bus_events")
    json_files.write_events(events, target)
    assert_same_rows(
        json_files.read_events(spark, target).select(*ENVELOPE_SCHEMA.names), events
    )


def test_read_events_accepts_consumer_delivery_format(spark, tmp_path):
    delivered = {
        "id": "e1",
        "detail-type": "T",
        "time": "2024-03-12T12:00:00Z",
        "detail": {"a": 1},
    }
    # The second line is intentionally truncated.
    (tmp_path / "events.json").write_text(f'{json.dumps(delivered)}\n{{"id": "e\n')
    events = json_files.read_events(spark, str(tmp_path))
    assert values(
        events, "event_id", "detail_type", "detail", "published_at", "corrupt_line"
    ) == [
        (None, None, None, None, '{"id": "e'),
        ("e1", "T", '{"a": 1}', plain(NOON), None),
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(pairs(spark, a=1))
    with scratch.scratch_scope():
        scoped_dir = get_input_dir(scratch.materialize(pairs(spark, b=1)))
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_dir.exists() and get_input_dir(unscoped_df).exists()


def test_temp_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_temp_path(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )
