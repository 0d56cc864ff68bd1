"""Command-line interface: ``blotter <job> --option value``, ``blotter query <name> --data DIR``.

Each job's options are generated from its function signature. DataFrame parameters are passed as
paths to Parquet tables.
"""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from types import NoneType, UnionType
from typing import Any, Literal, Union, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.plans import (
    alarms,
    daily,
    instruments,
    lake,
    processing,
    publishing,
    recovery,
    reports,
    retention,
    serving,
)
from blotter.queries.catalog import all_queries
from blotter.session import build_session
from blotter.sources.loads import list_committed_loads, get_load_dir
from blotter.streaming import (
    change_feed,
    dashboards,
    dead_letters,
    deduplication,
    enricher,
    profiles,
    refresh,
    trades,
)
from blotter.streaming.runner import Pace

JOBS = [
    publishing.publish_trades,
    publishing.publish_trade_batches,
    publishing.publish_credit_decisions,
    publishing.enrich_queue,
    publishing.publish_all,
    processing.validate_event_files,
    processing.quarantine_events,
    processing.deliver_to_targets,
    processing.feed_batch_processing,
    processing.submissions_to_summary,
    alarms.dead_letter_invalid_events,
    alarms.raise_validation_alarms,
    daily.bus_to_lake_reports,
    daily.run_daily_batch,
    daily.build_processed_trades,
    refresh.refresh_summaries,
    lake.land_raw_events,
    lake.backfill_instrument_data,
    lake.send_outliers_to_review,
    lake.write_deduplicated_trades,
    lake.store_activity_sketches,
    reports.write_regulatory_reports,
    reports.release_daily_reports,
    instruments.load_instruments,
    instruments.write_instrument_history,
    serving.load_serving_table,
    serving.merge_serving_writes,
    serving.expire_serving_items,
    recovery.replay_archive,
    recovery.record_dead_letters,
    recovery.redrive_dead_letters,
    recovery.rebuild_from_archive,
    recovery.write_staging_sample,
    recovery.write_resource_index,
    retention.archive_events,
    enricher.stream_queue_enricher,
    profiles.stream_customer_profiles,
    trades.stream_trades,
    trades.stream_high_value_alerts,
    trades.stream_enrichment_lag,
    deduplication.stream_first_deliveries,
    dashboards.stream_live_volume,
    dashboards.stream_trader_metrics,
    dead_letters.stream_dead_letters,
    change_feed.stream_change_feed,
]

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``15m``, ``2h`` or ``14d``."""
    if not re.fullmatch(r"\d+[smhd]", text):
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[text[-1]]: int(text[:-1])})


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    Decimal: {"type": Decimal, "metavar": "X"},
    datetime: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    timedelta: {"type": duration, "metavar": "DURATION"},
    Mapping: {"type": json.loads, "metavar": "JSON"},
    DataFrame: {"metavar": "TABLE_PATH"},
}


def _get_parameter_type(parameter: inspect.Parameter) -> Any:
    """Return the parameter's type annotation with ``| None`` removed."""
    if get_origin(parameter.annotation) in (Union, UnionType):
        return next(
            arg for arg in get_args(parameter.annotation) if arg is not NoneType
        )
    return parameter.annotation


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = _get_parameter_type(parameter)
    flag = f"--{parameter.name.replace('_', '-')}"
    if param_type is Pace:
        parser.add_argument(
            "--max-bytes", type=int, default=Pace.max_bytes, help="per batch"
        )
        parser.add_argument(
            "--max-files", type=int, help="per batch, in place of --max-bytes"
        )
        parser.add_argument(
            "--every", type=duration, help="keep running, and look this often"
        )
    elif param_type is not SparkSession:
        origin = get_origin(param_type) or param_type
        kwargs = (
            {"choices": get_args(param_type)}
            if origin is Literal
            else _ARGPARSE_KWARGS_BY_TYPE[origin]
        )
        if parameter.default is parameter.empty:
            parser.add_argument(flag, required=True, **kwargs)
        else:
            help_text = (
                "optional" if parameter.default is None else "default: %(default)s"
            )
            parser.add_argument(
                flag, default=parameter.default, help=help_text, **kwargs
            )


def _get_description(function: Callable) -> str:
    return inspect.getdoc(function).replace("``", "")


def _get_summary(function: Callable) -> str:
    return _get_description(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blotter", description="Run a job or a ready-made query."
    )
    parser.add_argument(
        "--local-cores", type=int, metavar="N", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, in place of a preview"
    )
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        job_parser = subparsers.add_parser(
            name, help=_get_summary(job), description=_get_description(job)
        )
        job_parser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(job_parser, parameter)
    return parser


def _read_input(spark: SparkSession, path: str) -> DataFrame:
    """Read a versioned instrument table, a log's committed loads, or a plain Parquet table."""
    if instruments.instrument_table(spark, path).exists():
        return instruments.read_instruments(spark, path)
    if load_dirs := [
        get_load_dir(path, load) for load in list_committed_loads(spark, path)
    ]:
        return spark.read.option("basePath", path).parquet(*load_dirs).drop("load")
    return spark.read.parquet(path)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job_kwargs = {}
    for name, parameter in inspect.signature(args.job).parameters.items():
        param_type = _get_parameter_type(parameter)
        value = getattr(args, name, None)
        if param_type is SparkSession:
            value = spark
        elif param_type is Pace:
            value = Pace(args.max_bytes, args.max_files, args.every)
        elif param_type is DataFrame and value is not None:
            value = _read_input(spark, value)
        job_kwargs[name] = value
    result = args.job(**job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to ``sys.argv[1:]``."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(all_queries().items()):
            print(f"{name:32}{_get_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"blotter {args.command}", args.local_cores
    )
    if args.command != "query":
        _run_job(spark, args)
    elif args.output:
        all_queries()[args.name](spark, args.data).write.parquet(args.output)
    else:
        all_queries()[args.name](spark, args.data).show(truncate=60)
