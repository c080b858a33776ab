"""Message topics backed by Kafka, or by a folder when no broker is available."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from cairnway.schemas import MESSAGE_SCHEMA, conform_to_schema
from cairnway.sources.files import Folder
from cairnway.sources.scratch import create_scratch_folder

HUT_TOPIC = "huts"
GPS_TOPIC = "events"

# Starting offsets for a subscriber with no checkpointed position.
LATEST = "latest"
EARLIEST = "earliest"


class Topic(Protocol):
    """An append-only log, written as ``key`` and ``value`` and read as ``MESSAGE_SCHEMA`` rows."""

    name: str

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages with at-least-once delivery."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends messages with at-least-once delivery."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: str = LATEST
    ) -> DataFrame:
        """Read the topic as a stream. ``start`` applies only on the first use of ``checkpoint``."""


def open_topic(
    name: str,
    *,
    broker: str | None = None,
    root: str | None = None,
    options: dict[str, str] | None = None,
) -> Topic:
    """Return a folder-backed topic if ``root`` is given, otherwise a Kafka topic on ``broker``."""
    if root:
        return FolderTopic(root, name)
    if broker:
        return KafkaTopic(broker, name, options or {})
    raise ValueError(f"topic {name!r} needs a Kafka broker or a topic folder")


def create_scratch_topic(spark: SparkSession, name: str) -> FolderTopic:
    """Create an empty topic that is deleted on application exit."""
    return FolderTopic(create_scratch_folder(spark, "topic"), name)


def _select_key_and_value(messages: DataFrame) -> DataFrame:
    """Select only ``key`` and ``value``, cast to binary.

    Keeping a ``partition`` column would route every message to the same partition.
    """
    return messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath and passes it ``options``."""

    broker: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.broker,
            "topic": self.name,
            **self.options,
        }

    def read_options(self, start: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.broker,
            "subscribe": self.name,
            "startingOffsets": start,
            **self.options,
        }

    def publish(self, messages: DataFrame) -> None:
        writer = _select_key_and_value(messages).write.format("kafka").mode("append")
        writer.options(**self.write_options()).save()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            _select_key_and_value(messages)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.read.load(format="kafka", **self.read_options(EARLIEST))
        )

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: str = LATEST
    ) -> DataFrame:
        return self.as_messages(
            spark.readStream.load(format="kafka", **self.read_options(start))
        )

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to ``MESSAGE_SCHEMA`` rows.

        Offsets are only unique within a partition, so ``message_id`` combines offset and partition.
        """
        return records.select(
            (F.shiftleft("offset", 16) + F.col("partition")).alias("message_id"),
            "key",
            "value",
            F.col("partition").alias("topic_partition"),
            F.col("timestamp").alias("received_at"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic in ``root/name``, with a numbered ``segment=`` subfolder per append."""

    root: str
    name: str

    _SEGMENTED = StructType([*MESSAGE_SCHEMA, StructField("segment", StringType())])

    def _folder(self, spark: SparkSession) -> Folder:
        folder = Folder(spark, f"{self.root}/{self.name}")
        folder.remember("_topic", lambda: self.name)
        return folder

    def publish(self, messages: DataFrame) -> None:
        segment = self._new_segment(messages.sparkSession)
        enriched_df = _select_key_and_value(messages).withColumns(
            {
                "message_id": F.xxhash64(
                    F.lit(segment), F.monotonically_increasing_id()
                ),
                "topic_partition": F.spark_partition_id(),
                "received_at": F.current_timestamp(),
            }
        )
        conform_to_schema(enriched_df, MESSAGE_SCHEMA).write.mode("append").parquet(
            segment
        )

    def restore(self, messages: DataFrame) -> None:
        """Append previously received messages, preserving their ids and arrival times."""
        segment = self._new_segment(messages.sparkSession)
        conform_to_schema(messages, MESSAGE_SCHEMA).write.mode("append").parquet(
            segment
        )

    def adopt(self, spark: SparkSession, source_dir: str) -> None:
        """Like ``restore``, but move the Parquet messages at ``root/source_dir`` into the topic."""
        segment = self._folder(spark).next_numbered("segment=")
        Folder(spark, self.root).move(source_dir, f"{self.name}/{segment}")

    def _new_segment(self, spark: SparkSession) -> str:
        folder = self._folder(spark)
        return folder.new_child(folder.next_numbered("segment=")).location

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.foreachBatch(
            lambda batch_df, _: self.publish(batch_df)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        messages = spark.read.schema(self._SEGMENTED).parquet(
            self._folder(spark).location
        )
        return messages.drop("segment")

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: str = LATEST
    ) -> DataFrame:
        if start not in (LATEST, EARLIEST):
            raise ValueError(f"start must be {LATEST!r} or {EARLIEST!r}, not {start!r}")
        folder = self._folder(spark)
        start_after_segment = Folder(spark, checkpoint).remember(
            f"{self.name}.start",
            lambda: folder.last("segment=") if start == LATEST else "",
        )
        messages = spark.readStream.schema(self._SEGMENTED).parquet(folder.location)
        return messages.where(F.col("segment") > start_after_segment).drop("segment")
