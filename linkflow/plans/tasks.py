"""Input-based task sizing for jobs whose rows are much larger in memory than on disk."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from linkflow.plans.scratch import changed_setting
from linkflow.plans.sizes import estimate_input_bytes, get_shuffle_partitions

# A request takes about 15 bytes on disk, about 50 in a shuffle, and several hundred during a sort.
STORED_BYTES_PER_PARTITION = 4 * 1024 * 1024
BYTES_PER_TASK = 16 * 1024 * 1024
# Spark reports the maximum possible size for an input whose size is unknown.
UNKNOWN_BYTES = 2**60

_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Within the block, cap partition sizes so the task count scales with ``rows``. Lower session limits are kept."""
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        name: BYTES_PER_TASK
        for name in _SIZE_SETTINGS
        if parse_bytes(spark.conf.get(name)) > BYTES_PER_TASK
    }
    if (
        get_shuffle_partitions(spark) * STORED_BYTES_PER_PARTITION
        < input_bytes
        < UNKNOWN_BYTES
    ):
        name = (
            _INITIAL_PARTITIONS_SETTING
            if spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
            else "spark.sql.shuffle.partitions"
        )
        overrides[name] = input_bytes // STORED_BYTES_PER_PARTITION
    with ExitStack() as stack:
        for name, value in overrides.items():
            stack.enter_context(changed_setting(spark, name, str(value)))
        yield
