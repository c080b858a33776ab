"""Start streaming queries and manage their lifecycle as a group."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cairnway.session import is_local, overridden
from cairnway.sources.files import Folder
from cairnway.streaming.outputs import Sink

_POLL_S = 0.2

# On a local disk, Spark's default checkpoint file manager spawns several processes per rename, and
# Hadoop already writes a checksum alongside every file.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Use RocksDB on a cluster, where state (e.g. two days of events) may not fit in executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Branch:
    """A named streaming DataFrame and its append sink. ``settings`` apply to this query only."""

    name: str
    rows: DataFrame
    output: Sink
    settings: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Run:
    """Runs branches as queries, each storing its offsets and state in ``checkpoint/<name>``.

    Queries run until stopped, or with ``until_caught_up`` until all available data is processed.
    ``state_partitions`` applies only on the first start; after that it is fixed by the checkpoint.
    """

    checkpoint: str
    until_caught_up: bool = False
    interval: str = "0 seconds"
    state_partitions: int | None = None

    def start(self, branches: Iterable[Branch]) -> StreamingQueryGroup:
        """Start all branches. If one fails to start, stop the rest and raise."""
        query_group = StreamingQueryGroup()
        try:
            for branch in branches:
                query_group.queries.append(self._start(branch))
        except BaseException:
            query_group.stop()
            raise
        return query_group

    def execute(self, branches: Iterable[Branch]) -> None:
        """Run the branches concurrently to completion. If one fails, stop the rest and raise."""
        with self.start(branches) as query_group:
            query_group.wait()

    def _start(self, branch: Branch) -> StreamingQuery:
        spark = branch.rows.sparkSession
        writer = (
            branch.output(branch.rows)
            .queryName(branch.name)
            .outputMode("append")
            .option("checkpointLocation", f"{self.checkpoint}/{branch.name}")
        )
        if self.until_caught_up:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.interval)
        # A query copies the session configuration when it starts.
        with overridden(spark, {**self._settings(spark), **branch.settings}):
            return writer.start()

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        """Return settings for the runtime environment, preferring session values over defaults."""
        defaults = CLUSTER_SETTINGS
        if is_local(spark):
            on_local_disk = Folder(spark, self.checkpoint).is_on_local_disk()
            defaults = LOCAL_DISK_SETTINGS if on_local_disk else {}
        settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings


class StreamingQueryGroup:
    """Queries that were started together. Exiting the ``with`` block stops them all."""

    def __init__(self) -> None:
        self.queries: list[StreamingQuery] = []

    def wait(self) -> None:
        """Block until all queries terminate, or raise as soon as one fails."""
        active = self.queries
        while active:
            active = [query for query in active if not query.awaitTermination(_POLL_S)]

    def catch_up(self) -> None:
        """Block until all queries have processed the data available in their sources."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> StreamingQueryGroup:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()
