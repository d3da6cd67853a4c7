"""Durable message topics. Each message has a ``message_id``, ``published_at`` and ``payload``."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from linkflow.sources.folders import IdempotentFolderSink
from linkflow.sources.tables import TOPIC_MESSAGES


class Topic(Protocol):
    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish a batch of ``message_id`` and ``payload`` rows, idempotently per ``label`` where supported."""

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that publishes a stream of ``message_id`` and ``payload`` rows."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a stream of all message deliveries, starting from the earliest."""


def open_topic(uri: str) -> Topic:
    """Return a Kafka topic for ``kafka://BROKERS/NAME``, or a directory-backed topic for any other ``uri``."""
    if not uri:
        raise ValueError("the topic is not set")
    parsed = urlsplit(uri)
    return (
        KafkaTopic(parsed.netloc, parsed.path.strip("/"))
        if parsed.scheme == "kafka"
        else FolderTopic(uri)
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with exactly-once writes. Accepts either batch writes or a single streaming writer."""

    path: str

    def publish(self, messages: DataFrame, label: str) -> None:
        IdempotentFolderSink(self.path, TOPIC_MESSAGES.schema).add(
            self._stamped(messages), label
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self._stamped(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return TOPIC_MESSAGES.read_stream(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the messages published so far."""
        return TOPIC_MESSAGES.read(spark, self.path)

    @staticmethod
    def _stamped(messages: DataFrame) -> DataFrame:
        return messages.select(
            "message_id", current_timestamp().alias("published_at"), "payload"
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Spark writes to Kafka with at-least-once semantics. The message ID is used as the record key so that subscribers
    can detect duplicates.
    """

    brokers: str
    name: str

    def publish(self, messages: DataFrame, label: str) -> None:
        self.to_records(messages).write.format("kafka").options(
            **self._options(topic=self.name)
        ).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self.to_records(messages)
            .writeStream.format("kafka")
            .options(**self._options(topic=self.name))
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = self._options(subscribe=self.name, startingOffsets="earliest")
        return self.from_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        return messages.select(
            col("message_id").cast("string").alias("key"), col("payload").alias("value")
        )

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages. Without a numeric key, the ID is a hash of the partition and offset."""
        numeric_key = col("key").cast("string").try_cast("long")
        return records.select(
            coalesce(numeric_key, xxhash64("partition", "offset")).alias("message_id"),
            col("timestamp").alias("published_at"),
            coalesce("value", lit(b"")).alias("payload"),
        )

    def _options(self, **extra_options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **extra_options}
