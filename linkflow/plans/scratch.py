"""Stage intermediate results in the cluster's shared scratch folder so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linkflow.plans.sizes import is_single_machine, is_small
from linkflow.sources.locations import StoragePath, TemporaryPath
from linkflow.sources.parquet import WRITE_OPTIONS

SCRATCH_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CODEC_SETTING = "spark.sql.parquet.compression.codec"

_lock = threading.RLock()
_run_folders: dict[tuple[str, str], str] = {}
_staged: WeakKeyDictionary[DataFrame, TemporaryPath] = WeakKeyDictionary()
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's shared scratch folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    with _lock:
        root = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
        if root is None:
            if not is_single_machine(spark):
                raise ValueError(
                    f"set {SCRATCH_SETTING} to a folder that all executors share"
                )
            root = _get_local_temp_folder().name
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in this application's scratch folder, which is deleted when the application exits."""
    return str(_new_scratch_location(spark, label))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything this thread staged in the block, so long-running jobs do not accumulate files."""
    with StoragePath(spark, _get_run_folder(spark)).temporary_folder("scope") as folder:
        token = _scoped_folder.set(str(folder))
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to a scratch table, giving downstream plans accurate size statistics and column pruning."""
    return _store(frame, _new_scratch_location(frame.sparkSession, "table"))


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by ``build`` and delete any intermediate tables it staged."""
    location = _new_scratch_location(spark, "table")
    with scratch_scope(spark):
        return _store(build(), location)


def release_staged(*tables: DataFrame) -> None:
    """Delete tables staged by the caller that will not be read again, for example after each loop iteration."""
    for table in tables:
        _staged.pop(table).remove()


def transfer_ownership(table: DataFrame, new_owner: DataFrame) -> DataFrame:
    """Make ``new_owner`` the DataFrame to pass to :func:`release_staged` for the staged ``table``, and return it."""
    _staged[new_owner] = _staged.pop(table)
    return new_owner


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a built-in Spark setting for the duration of the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete shuffle files as soon as each action finishes instead of at garbage collection.

    For a job that stages every step, this limits shuffle disk usage to that of its largest step.
    """
    return changed_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, stage tables with Zstandard, which compresses packed numbers far better than the default."""
    return changed_setting(spark, CODEC_SETTING, "zstd")


def reusable(frame: DataFrame) -> DataFrame:
    """Stage ``frame`` for reuse, unless its input is small enough that rereading it is cheaper."""
    return frame if is_small(frame) else stage(frame)


def stage_and_measure(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call :func:`stage` on ``frame``, computing aggregate ``metrics`` in the same pass."""
    observed_df, observation = _observe(frame, metrics)
    return stage(observed_df), observation.get


def checkpoint_and_measure(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Truncate the lineage of a loop's state with a reliable checkpoint, computing ``metrics`` in the same pass."""
    get_scratch_root(frame.sparkSession)
    observed_df, observation = _observe(frame, metrics)
    return observed_df.checkpoint(), observation.get


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a local temporary folder that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="linkflow-", ignore_cleanup_errors=True)


def _new_scratch_location(spark: SparkSession, label: str) -> TemporaryPath:
    return StoragePath(
        spark, _scoped_folder.get() or _get_run_folder(spark)
    ).unused_name(label)


def _store(frame: DataFrame, location: TemporaryPath) -> DataFrame:
    frame.write.options(**WRITE_OPTIONS).parquet(str(location))
    table = frame.sparkSession.read.schema(frame.schema).parquet(str(location))
    _staged[table] = location
    return table


def _get_run_folder(spark: SparkSession) -> str:
    root = get_scratch_root(spark)
    run_key = (spark.sparkContext.applicationId, root)
    with _lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = str(
                StoragePath(spark, root).folder_until_exit("linkflow")
            )
        return _run_folders[run_key]


def _observe(
    frame: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    # Observing only the plan root puts the accumulators in the result stage, where retried tasks are counted once.
    observation = Observation()
    return (
        frame.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        ),
        observation,
    )
