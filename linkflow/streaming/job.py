"""Start, await and stop the streaming queries that make up a job."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkflow.plans.overlap import run_concurrently
from linkflow.plans.scratch import zstd_compression, scratch_scope
from linkflow.plans.sizes import is_single_machine
from linkflow.plans.tasks import bounded_tasks
from linkflow.sources.folders import IdempotentFolderSink
from linkflow.sources.locations import StoragePath
from linkflow.sources.store import Transaction, Store

# Defaults for options the session has not set. RocksDB keeps state on disk, since it grows with the data.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

POLL_SECONDS = 0.1

# Starting a query modifies state shared by all threads of the application.
_query_start_lock = threading.RLock()


class StreamJob:
    """A group of streaming queries that share a checkpoint folder and a trigger, and stop together.

    If ``every`` is a trigger interval such as ``"10 seconds"``, the queries run until stopped. Otherwise they run
    until all available input is processed. Exiting the ``with`` block awaits termination. One output may be a batch
    ahead of another, but each is complete and free of duplicates.
    """

    def __init__(self, spark: SparkSession, checkpoints: str, every: str | None = None):
        self.spark = spark
        self._checkpoints = checkpoints.rstrip("/")
        self._trigger = (
            {"availableNow": True} if every is None else {"processingTime": every}
        )
        self._readers: dict[str, Callable[[], DataFrame]] = {}
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            if exc_type is None:
                self.wait()
        finally:
            self.stop()

    def start(self, name: str, writer: DataStreamWriter) -> None:
        """Start ``writer`` from the checkpoint ``name``."""
        checkpoint = f"{self._checkpoints}/{name}"
        defaults = dict(STATE_STORE_CONFIG)
        if is_single_machine(self.spark):
            # Each partition opens its own state stores, and Spark's default of 200 is meant for a cluster.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with _query_start_lock:
            unset_keys = [
                key for key in defaults if self.spark.conf.get(key, None) is None
            ]
            try:
                # A query copies the config when it starts, so the caller's session can be restored immediately.
                for key in unset_keys:
                    self.spark.conf.set(key, defaults[key])
                self.queries.append(
                    writer.trigger(**self._trigger).start(checkpointLocation=checkpoint)
                )
            finally:
                for key in unset_keys:
                    self.spark.conf.unset(key)

    def append(
        self, name: str, stream_df: DataFrame, path: str, file_format: str = "parquet"
    ) -> None:
        """Append ``stream_df`` to the folder ``path``, exactly once."""
        self.start(name, stream_df.writeStream.format(file_format).option("path", path))
        self._readers[name] = partial(
            self.spark.read.load, path, file_format, stream_df.schema
        )

    def fan_out(
        self,
        name: str,
        stream_df: DataFrame,
        transform: Callable[[DataFrame, str], Mapping[str, DataFrame]],
        sinks: Mapping[str, IdempotentFolderSink],
    ) -> None:
        """Write each DataFrame returned by ``transform(batch, batch_label)`` to its sink, exactly once.

        All outputs come from the same micro-batch, so they share its timestamp, even when it is replayed on restart.
        """

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            batch_label = f"{_get_query_id(batch)}-{batch_id}"
            with scratch_scope(self.spark), bounded_tasks(batch), zstd_compression(
                batch.sparkSession
            ):
                outputs = transform(batch, batch_label)
                run_concurrently(
                    self.spark,
                    *(
                        partial(sink.add, outputs[key], batch_label)
                        for key, sink in sinks.items()
                    ),
                )

        for key, sink in sinks.items():
            StoragePath(self.spark, sink.path).make_folder()
            self._readers[key] = partial(sink.read, self.spark)
        with _query_start_lock:
            self.start(name, stream_df.writeStream.foreachBatch(write_batch))

    def written(self, name: str) -> DataFrame:
        """Read the rows that :meth:`append` or :meth:`fan_out` has written so far to the output ``name``."""
        return self._readers[name]()

    def maintain(
        self,
        name: str,
        stream_df: DataFrame,
        path: str,
        update: Callable[[DataFrame, Store, Transaction], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``update(batch, store, txn)`` once per micro-batch to incrementally update the store at ``path``.

        The batch ID is committed in the same transaction, so a batch replayed on restart is skipped.
        """
        store = Store(self.spark, path)

        def apply_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = _get_query_id(batch)
            last_batch_id = store.note.get("batch", -1)
            if store.note.get("stream", query_id) != query_id:
                raise ValueError(f"{path} is kept by a stream with another checkpoint")
            if batch_id > last_batch_id + 1:
                raise ValueError(
                    f"{path} lacks batches that this checkpoint has already consumed"
                )
            if batch_id <= last_batch_id:
                # Upstream stateful operators commit their state only if the batch is fully consumed.
                batch.write.format("noop").mode("append").save()
                return
            with scratch_scope(self.spark), store.commit(
                stream=query_id, batch=batch_id
            ) as txn:
                update(batch, store, txn)

        with _query_start_lock:
            self.start(
                name,
                stream_df.writeStream.outputMode(output_mode).foreachBatch(apply_batch),
            )

    def wait(self) -> None:
        """Block until all queries terminate, raising as soon as one fails."""
        running = list(self.queries)
        while running:
            # Poll in Python instead of blocking in the JVM so that an interrupt can stop the job cleanly.
            time.sleep(POLL_SECONDS)
            for terminated in [query for query in running if not query.isActive]:
                terminated.awaitTermination()
                running.remove(terminated)

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def _get_query_id(batch: DataFrame) -> str:
    """Return the ID of the running query, which is stable across restarts from the same checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
