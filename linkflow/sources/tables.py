"""Input table definitions with explicit schemas. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkflow.plans.sizes import estimate_input_bytes
from linkflow.sources.locations import StoragePath

# Caps micro-batch size so a job with a large backlog commits often and can resume from a recent checkpoint.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
# Pass as ``files_per_batch`` to disable the micro-batch size limit.
UNLIMITED_FILES = 2**31 - 1

# Parquet splits only at row group boundaries, so a few moderately sized files would leave most cores idle.
MIN_BYTES_PER_CORE = 64 * 1024
MAX_BYTES_PER_CORE = 16 * 1024 * 1024


@dataclass(frozen=True)
class Table:
    """Definition of a Parquet table stored as a single file or a directory of files.

    ``costly_rows`` marks rows that cost more to parse than to shuffle, so small inputs are repartitioned across
    the cores. Partitioning uses ``unique_key`` if set, which avoids the sort required by round-robin partitioning.
    """

    name: str
    schema: str
    costly_rows: bool = False
    unique_key: tuple[str, ...] = ()

    def path_in(self, data_dir: str) -> str:
        """Return this table's path under ``data_dir``."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        df = spark.read.schema(self.schema).parquet(path)
        return self._spread(df, df)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from ``data_dir``."""
        return self.read(spark, self.path_in(data_dir))

    def read_stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's existing and newly added files as a stream."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch is None:
            reader = reader.option(
                "maxBytesPerTrigger",
                BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
            )
        else:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if not StoragePath(spark, path).is_file():
            return reader.parquet(path)
        # The file stream source requires a directory or glob, so wrap a single file name in a brace glob.
        parent_dir, sep, name = path.rpartition("/")
        return self._spread(
            reader.parquet(f"{parent_dir}{sep}{{{name}}}"),
            spark.read.schema(self.schema).parquet(path),
        )

    def load_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from ``data_dir`` as a stream."""
        return self.read_stream(spark, self.path_in(data_dir))

    def _spread(self, df: DataFrame, static_df: DataFrame) -> DataFrame:
        if not self.costly_rows:
            return df
        input_bytes = estimate_input_bytes(static_df)
        cores = static_df.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(cores, input_bytes // MIN_BYTES_PER_CORE)
        needs_repartition = (
            input_bytes < cores * MAX_BYTES_PER_CORE
            and 2 * len(static_df.inputFiles()) < num_tasks
        )
        return df.repartition(num_tasks, *self.unique_key) if needs_repartition else df


SITE_OBJECTS = Table("site_objects", "object_name string, body binary")
OBJECT_CHANGES = Table(
    "object_changes",
    "change_id long, object_name string, changed_at timestamp, body binary",
)
GRAPH_VERTICES = Table("graph_vertices", "page_id long")
GRAPH_EDGES = Table("graph_edges", "src long, pos int, dst long")
WEB_REQUESTS = Table(
    "web_requests",
    "request_id long, ts timestamp, http_method string, url_path string, file_param string, "
    "country_header string, forwarded_for string, remote_addr string",
    costly_rows=True,
    unique_key=("request_id",),
)
ACCESS_LINES = Table("access_lines", "entry_id long, log_line string", costly_rows=True)
TOPIC_MESSAGES = Table(
    "topic_messages",
    "message_id long, published_at timestamp, payload binary",
    costly_rows=True,
)
AUDIT_LINES = Table(
    "audit_lines",
    "line_no long, log_line string",
    costly_rows=True,
    unique_key=("line_no",),
)

ALL_TABLES = (
    SITE_OBJECTS,
    OBJECT_CHANGES,
    GRAPH_VERTICES,
    GRAPH_EDGES,
    WEB_REQUESTS,
    ACCESS_LINES,
    TOPIC_MESSAGES,
    AUDIT_LINES,
)
