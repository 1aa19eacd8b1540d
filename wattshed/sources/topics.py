"""Topics of unkeyed messages, backed by Kafka or by a directory that emulates it.

Both implementations return rows with ``MESSAGE_SCHEMA``, so jobs are independent of the backend.
"""

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.errors import MissingInputError
from wattshed.functions.clock import as_utc, utc_now
from wattshed.runtime import estimate_cores
from wattshed.sources import files
from wattshed.sources.tables import Table

MESSAGE_SCHEMA = "message_id bigint, message_bytes binary, broker_time timestamp_ntz"

# Number of low bits in a Kafka message ID reserved for the partition. The higher bits hold the offset.
_PARTITION_BITS = 16

# Default rate limit, so a Kafka backlog is committed incrementally even when no batch size is set.
_BATCH_MESSAGES_PER_CORE = 2_000_000


class Topic(Protocol):
    """An append-only log of messages."""

    def send(self, messages_df: DataFrame) -> None:
        """Publish the string column ``message`` as UTF-8, one message per row."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic that supports one producer at a time. ``batch_size`` is measured in files."""

    spark: SparkSession
    path: str
    batch_size: int | None = None

    def send(self, messages_df: DataFrame) -> None:
        table = Table(self.spark, self.path)
        max_id = (
            self.read().agg(F.max("message_id")).first()[0] if table.exists() else None
        )
        next_id = 0 if max_id is None else max_id + 1
        table.append(
            messages_df.select(
                (F.monotonically_increasing_id() + next_id).alias("message_id"),
                F.col("message").cast("binary").alias("message_bytes"),
                utc_now().alias("broker_time"),
            )
        )

    def read(self) -> DataFrame:
        return Table(self.spark, self.path).read(MESSAGE_SCHEMA)

    def stream(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            raise MissingInputError(
                f"There is no topic at {self.path}. Publish to it first."
            )
        return Table(self.spark, self.path).stream(MESSAGE_SCHEMA, self.batch_size)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka connector. ``batch_size`` is measured in messages."""

    spark: SparkSession
    servers: str
    name: str
    batch_size: int | None = None

    def send(self, messages_df: DataFrame) -> None:
        writer = messages_df.select(F.col("message").alias("value")).write.format(
            "kafka"
        )
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def stream(self) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": estimate_cores(self.spark)
            * _BATCH_MESSAGES_PER_CORE,
            **self.read_options(),
        }
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def read_options(self) -> dict[str, str]:
        """Return the connector options for reading the topic from the earliest offsets."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return (
            {**options, "maxOffsetsPerTrigger": str(self.batch_size)}
            if self.batch_size
            else options
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to ``MESSAGE_SCHEMA``. IDs are unique and increase with the offset in each partition."""
    return records_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("value").alias("message_bytes"),
        as_utc(F.col("timestamp")).alias("broker_time"),
    )


def open_topic(spark: SparkSession, uri: str, batch_size: int | None = None) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, or a ``FolderTopic`` for any other URI."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "kafka":
        return KafkaTopic(
            spark, parsed_uri.netloc, parsed_uri.path.strip("/"), batch_size
        )
    return FolderTopic(spark, uri, batch_size)
