"""Replay a topic's retained messages through a streaming job, to backfill or to test a change."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.sources.files import Folder
from cairnway.sources.scratch import create_scratch_folder
from cairnway.sources.tables import (
    day_received,
    part_number,
    read_table,
    count_input_splits,
    write_partitions,
    repartition_for_parallelism,
    stream_table,
)
from cairnway.sources.topics import LATEST, FolderTopic
from cairnway.streaming import outputs
from cairnway.streaming.outputs import Sink
from cairnway.streaming.runs import Branch, Run


class Replay:
    """Replays a table of retained rows using a scratch topic, checkpoint and sinks.

    Build branches on ``all_at_once()`` and ``play`` them; or build them on ``subscribe()`` and
    ``play`` them with a series of deliveries (staged partitions of the table).
    """

    def __init__(self, spark: SparkSession, data_dir: str, table: str):
        self._spark = spark
        self._source = (data_dir, table)
        self.retained = read_table(spark, data_dir, table)
        self._splits = count_input_splits(self.retained)
        self.folder = create_scratch_folder(spark, "replay")
        self.topic = FolderTopic(self.folder, "topic")
        # Each state partition writes files in every micro-batch, so use fewer for small inputs.
        target_partitions = max(self._splits, spark.sparkContext.defaultParallelism)
        self.run = Run(
            f"{self.folder}/checkpoint",
            until_caught_up=True,
            state_partitions=min(
                target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
            ),
        )

    def all_at_once(self) -> DataFrame:
        """Stream the retained rows as a single micro-batch, without copying them."""
        return repartition_for_parallelism(
            stream_table(self._spark, *self._source), self._splits
        )

    def subscribe(self) -> DataFrame:
        """Subscribe to the scratch topic, starting from the latest offset."""
        return self.topic.subscribe(self._spark, self.run.checkpoint, LATEST)

    def day_by_day(self) -> list[str]:
        """Stage one delivery per UTC arrival date."""
        return self._prepared(day_received())

    def in_parts(self, num_parts: int) -> list[str]:
        """Stage up to ``num_parts`` deliveries, each covering an equal range of arrival time."""
        arrival_us = F.unix_micros("received_at")
        min_us, max_us = self.retained.agg(F.min(arrival_us), F.max(arrival_us)).first()
        if min_us is None:
            return []
        return self._prepared(
            F.floor((arrival_us - min_us) / (max_us + 1 - min_us) * num_parts)
        )

    def _prepared(self, partition_expr: Column) -> list[str]:
        """Stage the deliveries next to the topic, so that publishing one only requires a move."""
        staging_dir = Folder(self._spark, self.folder).new_child("deliveries")
        partitions = write_partitions(
            repartition_for_parallelism(self.retained, self._splits),
            partition_expr,
            staging_dir.location,
        )
        return [f"{staging_dir.name}/{partition}" for partition in partitions]

    def play(self, *branches: Branch, deliveries: Sequence[str] | None = None) -> None:
        """Run the branches until caught up, restarting them for each delivery if any are given."""
        if deliveries is None:
            self.run.execute(branches)
        for delivery in deliveries or ():
            self.topic.adopt(self._spark, delivery)
            self.run.execute(branches)

    def play_daily_with(self, other: Replay, *branches: Branch) -> None:
        """Replay both topics one day at a time, for branches that also subscribe to ``other``."""
        deliveries_by_day = defaultdict(list)
        for replay in (self, other):
            for delivery in replay.day_by_day():
                deliveries_by_day[part_number(delivery)].append(
                    (replay.topic, delivery)
                )
        for day in sorted(deliveries_by_day):
            for topic, delivery in deliveries_by_day[day]:
                topic.adopt(self._spark, delivery)
            self.run.execute(branches)

    def output(self, name: str) -> Sink:
        """Return a sink that writes to the named branch's scratch table."""
        return outputs.parquet(f"{self.folder}/{name}")

    def result(self, branch: Branch) -> DataFrame:
        """Read the rows a branch has appended to its scratch table."""
        location = f"{self.folder}/{branch.name}"
        return outputs.read_appended(self._spark, location, branch.rows.schema)

    def record(
        self, name: str, df: DataFrame, deliveries: Sequence[str] | None = None
    ) -> DataFrame:
        """Replay a single stream into a scratch table, and return that table."""
        branch = Branch(name, df, self.output(name))
        self.play(branch, deliveries=deliveries)
        return self.result(branch)
