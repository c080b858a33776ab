"""Intermediate data, stored in the cluster's shared folder so that it survives executor loss."""

from __future__ import annotations

import tempfile
import warnings
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cairnway.session import is_local, overridden
from cairnway.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then uses a temporary folder deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_folder = Folder(spark, Path(tempfile.gettempdir()).as_uri()).new_child(
            "cairnway"
        )
        temp_folder.remove_at_exit()
        folder = temp_folder.location
    elif not is_local(spark) and Folder(spark, folder).is_on_local_disk():
        warnings.warn(f"{folder} is a local path: every executor must have it mounted")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty subfolder of the shared folder that is deleted on application exit."""
    folder = Folder(spark, get_shared_folder(spark)).new_child(f"cairnway-{purpose}")
    folder.remove_at_exit()
    return folder.location


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that all later actions see the same data."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    Prefer this for large results: unlike a checkpoint, the table is columnar and gives the
    optimizer accurate size statistics.
    """
    return ScratchTable(rows).keep()


def measure(rows: DataFrame, *aggregates: Column) -> list[Any]:
    """Compute global aggregates of ``rows`` as observed metrics, in one job without a shuffle."""
    observation = Observation()
    metrics = (
        aggregate.alias(f"measure_{index}")
        for index, aggregate in enumerate(aggregates)
    )
    rows.observe(observation, *metrics).write.format("noop").mode("append").save()
    return list(observation.get.values()) or [None] * len(aggregates)


def checkpoint_partitioned(
    rows: DataFrame, num_partitions: int, *keys: str
) -> DataFrame:
    """Checkpoint ``rows`` partitioned and sorted so that joins on ``keys`` need no shuffle or sort."""
    # Disable AQE, because an adaptive plan does not expose its partitioning to the checkpoint.
    with overridden(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(
            rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
        )


def checkpoint_and_measure(rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``rows`` and return the result with an aggregate observed during the write."""
    return _measured(checkpoint, rows, aggregate)


def materialize_and_measure(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return the result with an aggregate observed during the write."""
    return _measured(materialize, rows, aggregate)


class ScratchTable:
    """A temporary Parquet table in the shared folder.

    As a context manager, it returns the table's DataFrame and deletes the table on exit.
    """

    def __init__(
        self, rows: DataFrame, *partition_by: str, compression: str | None = None
    ):
        spark = rows.sparkSession
        self._folder = Folder(spark, get_shared_folder(spark)).new_child(
            "cairnway-table"
        )
        try:
            rows.write.parquet(
                self._folder.location, "append", list(partition_by), compression
            )
        except Exception:
            self._folder.remove()
            raise
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.location)

    def keep(self) -> DataFrame:
        """Retain the table until the application exits and return its DataFrame."""
        self._folder.remove_at_exit()
        return self.rows

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


def _measured(
    persist_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    observation = Observation()
    persisted_df = persist_fn(rows.observe(observation, aggregate.alias("measure")))
    return persisted_df, observation.get.get("measure")
