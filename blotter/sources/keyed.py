"""A merge-on-read Parquet table with one current row per key, upserted without a full rewrite."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter import folders
from blotter.operators.keyed import latest_per_key
from blotter.schemas import LONG, record
from blotter.sources.loads import append_once, list_committed_loads, read_loads
from blotter.sources.tables import create_empty_df, read_table, write_table

_COMPACTION_CHECK_INTERVAL = 16
_SNAPSHOT_SLOTS = ("a", "b")
_VERSION_MARKER = "_version-"
_NO_SNAPSHOT = -1


@dataclass(frozen=True)
class _SnapshotSlot:
    """A snapshot and the versioned change loads committed after it."""

    path: str
    snapshot: int
    changes: list[int]

    @property
    def changes_path(self) -> str:
        return f"{self.path}/_changes"

    @property
    def version(self) -> int:
        return max([self.snapshot, *self.changes])


@dataclass(frozen=True)
class KeyedTable:
    """A table that merges the latest snapshot under ``path`` with subsequent changes on read.

    Snapshots alternate between two slots, so an interrupted write leaves the table unchanged and
    at most one previous snapshot stays on disk. A key's current row is the last one written by
    default, the greatest by ``newest_by`` if set, or the result of applying ``merge`` to all its
    rows. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether anything has been written to the table."""
        return self._live_side().version >= 0

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current row for each key, applying ``key_filter`` before merging versions."""
        slot, dfs = self._live_side(), []
        if slot.snapshot != _NO_SNAPSHOT:
            snapshot_df = read_table(self.spark, slot.path, self.schema)
            dfs.append(snapshot_df.withColumn("load", F.lit(slot.snapshot)))
        if slot.changes:
            versioned_schema = record(self.schema, load=LONG)
            dfs.append(
                read_loads(
                    self.spark, slot.changes_path, versioned_schema, slot.changes
                )
            )
        if not dfs:
            return create_empty_df(self.spark, self.schema)
        df = key_filter(reduce(DataFrame.unionByName, dfs))
        if len(dfs) > 1 or len(slot.changes) > 1:
            order_by = [*self.newest_by, "load"]
            df = (
                self.merge(df)
                if self.merge
                else latest_per_key(df, self.keys, order_by)
            )
        return df.select(*self.schema.names)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace the rows in ``df``, which must have unique keys.

        Streaming jobs pass the batch ID as ``version`` so that replayed batches are skipped.
        """
        slot = self._live_side()
        version = slot.version + 1 if version is None else version
        if version > slot.version:
            changes_df = df.select(*self.schema.names)
            append_once(changes_df, slot.changes_path, version, sort_by=self.keys)
            compaction_check_due = (
                len(slot.changes) + 1
            ) % _COMPACTION_CHECK_INTERVAL == 0
            if compaction_check_due and self._changes_outweigh_snapshot(slot):
                self._write_snapshot(self.read(), version)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write_snapshot(df, self._live_side().version + 1)

    def _write_snapshot(self, df: DataFrame, version: int) -> None:
        """Write a snapshot to the inactive slot.

        Range partitioning by key lets lookups skip files using Parquet footer statistics.
        """
        (path,) = {f"{self.path}/{name}" for name in _SNAPSHOT_SLOTS} - {
            self._live_side().path
        }
        partitioned_df = df.select(*self.schema.names).repartitionByRange(*self.keys)
        write_table(partitioned_df, path, sort_by=self.keys)
        folders.touch_file(self.spark, f"{path}/{_VERSION_MARKER}{version}")

    def _snapshot_in(self, path: str) -> int:
        markers = folders.list_child_names(self.spark, path, _VERSION_MARKER)
        versions = (int(name.removeprefix(_VERSION_MARKER)) for name in markers)
        return max(versions, default=_NO_SNAPSHOT)

    def _live_side(self) -> _SnapshotSlot:
        paths = [f"{self.path}/{name}" for name in _SNAPSHOT_SLOTS]
        snapshot_versions = {path: self._snapshot_in(path) for path in paths}
        path = max(paths, key=snapshot_versions.get)
        change_versions = sorted(
            map(int, list_committed_loads(self.spark, f"{path}/_changes"))
        )
        return _SnapshotSlot(path, snapshot_versions[path], change_versions)

    def _changes_outweigh_snapshot(self, slot: _SnapshotSlot) -> bool:
        """Return whether the changes are at least as large as the snapshot.

        Deferring compaction until then keeps the total rewrite cost linear in the change volume.
        """
        change_bytes, total_bytes = (
            folders.size_in_bytes(self.spark, p) for p in (slot.changes_path, slot.path)
        )
        return 2 * change_bytes >= total_bytes
