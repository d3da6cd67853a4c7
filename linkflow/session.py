"""SparkSession factory for the CLI and tests. The library works with any classic (non-Connect) session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs checkpoint on every iteration; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default of 4096 rows per batch is hundreds of megabytes when each row holds a page.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Jobs repeat a few similar query plans, so cache and reuse their generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "linkflow", config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Set the master, memory and shuffle partitions through ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SESSION_CONFIG, **(config_overrides or {})})
        .getOrCreate()
    )
