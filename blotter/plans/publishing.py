"""Jobs that publish to the event log.

Each job takes a ``run_id``. Retrying with the same ID completes any unfinished writes and
preserves the original event IDs. Running with a new ID publishes the events again.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.concurrency import run_concurrently
from blotter.operators import publishing
from blotter.operators.enrichment import enrich_trades, read_queue_batches
from blotter.policy import CREDIT_SOURCE, DEFAULT_BUS, TRADING_SOURCE
from blotter.scratch import scratch_scope
from blotter.sources.event_log import append_events, event_log_path
from blotter.sources.loads import append_once, new_run_id, read_loads

OnError = Literal["skip", "raise"]

TRADES, TRADE_BATCHES = "trades", "trade-batches"
CREDIT_DECISIONS = "credit-decisions"
QUEUE_MESSAGES = "queue-messages"

logger = logging.getLogger(__name__)


class RejectedRecordsError(ValueError):
    """Raised when records are rejected in strict mode. ``counts`` maps errors to record counts."""

    def __init__(self, counts: dict[str, int]):
        super().__init__(
            "; ".join(f"{error} ({counts[error]})" for error in sorted(counts))
        )
        self.counts = counts


@dataclass(frozen=True)
class EnrichmentRun:
    """Result of an enrichment run: stored receipts and counts of enriched and failed messages."""

    receipts: DataFrame
    enriched: int
    failed: int


def publish_events(
    receipts: Mapping[str, DataFrame],
    target: str,
    run_id: str | None = None,
    on_error: OnError = "skip",
) -> dict[str, DataFrame]:
    """Append each producer's accepted envelopes to the event log, and return the stored receipts.

    Rejected records are written to ``rejects/<producer>``. With ``on_error="raise"``, any rejected
    record fails the run before anything is written.
    """
    if on_error not in ("skip", "raise"):
        raise ValueError(f"on_error must be 'skip' or 'raise', got {on_error!r}")
    if on_error == "raise":
        for producer_receipts in receipts.values():
            if (
                error_counts := publishing.filter_rejected_records(producer_receipts)
                .groupBy("error")
                .count()
                .collect()
            ):
                raise RejectedRecordsError(dict(error_counts))

    run_id = run_id or new_run_id()
    spark = next(iter(receipts.values())).sparkSession

    def store_receipts(producer: str) -> DataFrame:
        path = f"{target}/receipts/{producer}"
        append_once(receipts[producer], path, run_id)
        return read_loads(spark, path, receipts[producer].schema, only=[run_id])

    def write_rejects(producer: str) -> None:
        append_once(
            publishing.filter_rejected_records(stored_receipts[producer]),
            f"{target}/rejects/{producer}",
            run_id,
        )

    def append_to_event_log() -> None:
        load_id = "-".join([run_id, *stored_receipts])
        append_events(
            get_published_envelopes(stored_receipts), event_log_path(target), load_id
        )

    stored_receipts = dict(
        zip(
            receipts,
            run_concurrently(
                spark, *(partial(store_receipts, producer) for producer in receipts)
            ),
        )
    )
    run_concurrently(
        spark,
        append_to_event_log,
        *(partial(write_rejects, producer) for producer in receipts),
    )
    return stored_receipts


def get_published_envelopes(receipts: Mapping[str, DataFrame]) -> DataFrame:
    """Extract all accepted envelopes from the receipts returned by ``publish_events``."""
    return publishing.merge_event_streams(
        *map(publishing.accepted_envelopes, receipts.values())
    )


def build_submission_receipts(
    submissions: DataFrame, source: str = TRADING_SOURCE, bus: str = DEFAULT_BUS
) -> dict[str, DataFrame]:
    """Build receipts for single and batch submissions, to pass to ``publish_events``."""
    is_batch = F.col("is_batch")
    return {
        TRADES: publishing.build_single_trade_receipts(
            submissions.filter(~is_batch), source, bus
        ),
        TRADE_BATCHES: publishing.build_batch_trade_receipts(
            submissions.filter(is_batch), source, bus
        ),
    }


def build_queue_receipts(
    batches: DataFrame, instruments: DataFrame, bus: str, run_id: str
) -> DataFrame:
    """Enrich the messages in queue batches and build their receipts for ``publish_events``."""
    enriched = enrich_trades(read_queue_batches(batches), instruments, run_id)
    return publishing.build_enriched_receipts(enriched, bus)


def publish_trades(
    submissions: DataFrame,
    target: str,
    source: str = TRADING_SOURCE,
    bus: str = DEFAULT_BUS,
    run_id: str | None = None,
    on_error: OnError = "skip",
) -> DataFrame:
    """Publish individually submitted trades, and return their receipts."""
    single_submissions = submissions.filter(~F.col("is_batch"))
    receipts = {
        TRADES: publishing.build_single_trade_receipts(single_submissions, source, bus)
    }
    return publish_events(receipts, target, run_id, on_error)[TRADES]


@scratch_scope()
def publish_trade_batches(
    submissions: DataFrame,
    target: str,
    source: str = TRADING_SOURCE,
    bus: str = DEFAULT_BUS,
    chunk_size: int = publishing.CHUNK_SIZE,
    run_id: str | None = None,
    on_error: OnError = "skip",
) -> DataFrame:
    """Publish trades from batch submissions in ordered chunks, and return their receipts."""
    batch_submissions = submissions.filter("is_batch")
    receipts = {
        TRADE_BATCHES: publishing.build_batch_trade_receipts(
            batch_submissions, source, bus, chunk_size
        )
    }
    return publish_events(receipts, target, run_id, on_error)[TRADE_BATCHES]


def publish_credit_decisions(
    decisions: DataFrame,
    target: str,
    source: str = CREDIT_SOURCE,
    bus: str = DEFAULT_BUS,
    run_id: str | None = None,
    on_error: OnError = "skip",
) -> DataFrame:
    """Publish credit decisions, and return their receipts."""
    receipts = {
        CREDIT_DECISIONS: publishing.build_credit_receipts(decisions, source, bus)
    }
    return publish_events(receipts, target, run_id, on_error)[CREDIT_DECISIONS]


def enrich_queue(
    batches: DataFrame,
    instruments: DataFrame,
    target: str,
    bus: str = DEFAULT_BUS,
    run_id: str | None = None,
) -> EnrichmentRun:
    """Enrich and publish trades from queue batches. A malformed message does not fail its batch."""
    run_id = run_id or new_run_id()
    receipts = {QUEUE_MESSAGES: build_queue_receipts(batches, instruments, bus, run_id)}
    stored_receipts = publish_events(receipts, target, run_id)[QUEUE_MESSAGES]
    total_count, failed_count = stored_receipts.agg(
        F.count("*"), F.count("error")
    ).first()
    logger.info(
        "run %s enriched %d messages and failed %d",
        run_id,
        total_count - failed_count,
        failed_count,
    )
    return EnrichmentRun(stored_receipts, total_count - failed_count, failed_count)


@scratch_scope()
def publish_all(
    submissions: DataFrame,
    decisions: DataFrame,
    batches: DataFrame,
    instruments: DataFrame,
    target: str,
    bus: str = DEFAULT_BUS,
    run_id: str | None = None,
) -> None:
    """Run the trade, credit and enrichment producers, and append their events as one load."""
    run_id = run_id or new_run_id()
    receipts = {
        **build_submission_receipts(submissions, bus=bus),
        CREDIT_DECISIONS: publishing.build_credit_receipts(decisions, bus=bus),
        QUEUE_MESSAGES: build_queue_receipts(batches, instruments, bus, run_id),
    }
    publish_events(receipts, target, run_id)
