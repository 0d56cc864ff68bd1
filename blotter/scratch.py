"""Scratch storage for intermediate results that survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from blotter import folders
from blotter.session import get_shared_dir

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_previous_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_settings_lock = Lock()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder named by ``spark.checkpoint.dir``."""
    return f"{get_shared_dir(spark)}/blotter/{prefix}-{uuid4().hex}"


def scratch_dir(spark: SparkSession, prefix: str = "scratch") -> str:
    """Return a new shared directory, deleted when its ``scratch_scope`` or the application ends."""
    directory = folders.ManagedDirectory(spark, new_temp_path(spark, prefix))
    if (scope := _scope.get()) is not None:
        scope.callback(directory.remove)
    return directory.path


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends rather than on garbage collection."""
    with _settings_lock:
        previous_values = _previous_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_values.pop())


def materialize(rows: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once by writing them to a ``scratch_dir`` and reading them back.

    This truncates the lineage like a checkpoint. Using Parquet also enables column pruning
    downstream and gives the planner accurate size statistics for choosing a join strategy.
    """
    spark = read_with or rows.sparkSession
    path = f"{scratch_dir(spark)}/rows"
    with _enable_shuffle_cleanup(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _activate_scope(scope: ExitStack | None) -> Iterator[None]:
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's materialized tables on exit, so long-running streams do not leak them."""
    with ExitStack() as scope, _activate_scope(scope):
        yield


def keeping_only_result(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(steps)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_scope = _scope.get()
        with scratch_scope():
            result = steps(*args, **kwargs)
            with _activate_scope(outer_scope):
                return materialize(result)

    return wrapper
