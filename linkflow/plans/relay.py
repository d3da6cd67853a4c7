"""Cache the loop-invariant links of an iterative graph job for reuse across joins."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from linkflow.plans.scratch import (
    checkpoint_and_measure,
    transfer_ownership,
    stage_and_measure,
)
from linkflow.plans.sizes import estimate_input_bytes, is_small, get_shuffle_partitions
from linkflow.plans.skew import SALT_COLUMN, HotKeys

# A link takes a few bytes on disk, so these bounds give roughly 50,000 to 1,000,000 links per partition.
MIN_BYTES_PER_PARTITION = 128 * 1024
MAX_BYTES_PER_PARTITION = 4 * 1024 * 1024

LOOP_SETTINGS = {
    # AQE plans lose their output partitioning at a checkpoint, so each iteration would reshuffle its state.
    "spark.sql.adaptive.enabled": "false",
    # Lets chained iterations reuse the same compiled codegen class.
    "spark.sql.codegen.useIdInClassName": "false",
    # Constraint propagation and detailed plan descriptions are slow for chained joins and have no benefit here.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

FrameWithMetrics = tuple[DataFrame, dict[str, Any]]


class CachedLinks:
    """Context manager that caches ``links`` and runs iterations over them in a dedicated session."""

    links: DataFrame

    def __init__(self, links: DataFrame):
        self._caller = links.sparkSession
        self._session = _create_loop_session(links)

    def __enter__(self) -> Self:
        _bind_to_session(self.links, self._session).persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.links.unpersist()

    def checkpoint(self, df: DataFrame, **metrics: Column) -> FrameWithMetrics:
        """Materialize ``df`` to a reliable checkpoint, computing ``metrics`` in the same pass."""
        checkpointed_df, metric_values = checkpoint_and_measure(
            _bind_to_session(df, self._session), **metrics
        )
        return _bind_to_session(checkpointed_df, self._caller), metric_values

    def stage(self, df: DataFrame, **metrics: Column) -> FrameWithMetrics:
        """Materialize ``df`` to a scratch table, computing ``metrics`` in the same pass."""
        staged_df, metric_values = stage_and_measure(
            _bind_to_session(df, self._session), **metrics
        )
        return (
            transfer_ownership(staged_df, _bind_to_session(staged_df, self._caller)),
            metric_values,
        )


class LinkPropagator(CachedLinks):
    """Propagate page values along cached links that are partitioned and sorted by ``src``.

    The links are never reshuffled, and values aggregated by page are already co-partitioned for the next
    iteration, so each iteration shuffles only its partial sums. Links with a hot source key are salted by
    ``spread_by``. If ``count_as`` is set, duplicate links within a partition are collapsed into one row, with
    their count in that column.

    Use this class as a context manager and materialize iterations with :meth:`checkpoint` or :meth:`stage`, which
    preserve the partitioning without modifying the caller's session. Lost cache blocks are recomputed from
    ``links``, so pass a DataFrame that is backed by storage.
    """

    def __init__(
        self,
        links: DataFrame,
        attributes: Sequence[str] = (),
        spread_by: Sequence[str] = ("dst",),
        count_as: str | None = None,
    ):
        super().__init__(links)
        self._hot = HotKeys.find(links, ["src"])
        self._keys = ["src"] if self._hot is None else ["src", SALT_COLUMN]
        prepared_links = (
            links if self._hot is None else self._hot.scatter(links, spread_by)
        )
        prepared_links = prepared_links.select(
            *self._keys, "dst", *attributes
        ).repartition(*self._keys)
        if count_as is not None:
            prepared_links = prepared_links.groupBy(*prepared_links.columns).agg(
                count("*").alias(count_as)
            )
        self.links = prepared_links.sortWithinPartitions(*self._keys)

    def carry(self, page_values: DataFrame) -> DataFrame:
        """Inner join each link to its source page's row in ``page_values``, which is keyed by ``page_id``."""
        source_values = page_values.withColumnRenamed("page_id", "src")
        if self._hot is not None:
            source_values = self._hot.replicate(source_values)
        return self.links.join(source_values.hint("merge"), self._keys)


def _create_loop_session(links: DataFrame) -> SparkSession:
    """Create a session with the caller's settings, loop overrides, and partitions sized to the links and cores."""
    caller_session = links.sparkSession
    input_bytes = estimate_input_bytes(links)
    num_partitions = max(
        caller_session.sparkContext.defaultParallelism,
        input_bytes // MAX_BYTES_PER_PARTITION,
    )
    if is_small(links):
        num_partitions = min(
            num_partitions, max(2, input_bytes // MIN_BYTES_PER_PARTITION)
        )
    base_conf = {
        key: value
        for key, value in caller_session.conf.getAll.items()
        if caller_session.conf.isModifiable(key)
    }
    partition_conf = {
        "spark.sql.shuffle.partitions": str(
            min(num_partitions, get_shuffle_partitions(caller_session))
        )
    }
    session = caller_session.newSession()
    for key, value in {**base_conf, **LOOP_SETTINGS, **partition_conf}.items():
        session.conf.set(key, value)
    return session


def _bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return a DataFrame with the same logical plan that runs with the settings of ``session``."""
    dataset_class = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(
            session._jsparkSession, df._jdf.queryExecution().analyzed()
        ),
        session,
    )
