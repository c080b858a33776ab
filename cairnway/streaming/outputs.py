"""Output sinks for streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from threading import Lock

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cairnway.schemas import create_empty_df
from cairnway.sources.files import Folder

# A callable that builds a stream writer, such as the sinks in this module or a topic's ``writer``.
Sink = Callable[[DataFrame], DataStreamWriter]

_CONSOLE_LOCK = Lock()


def console_sink(rows_per_batch: int | None = None) -> Sink:
    """Print each micro-batch without truncating cells, optionally limited to ``rows_per_batch``.

    Rows are fetched one partition at a time, whereas Spark's console sink collects the whole batch.
    With a limit, only that many rows reach the driver and the rest are counted on the executors.
    """

    def print_batch(batch: DataFrame, batch_id: int) -> None:
        string_cols = (
            F.coalesce(batch[name].cast("string"), F.lit("NULL"))
            for name in batch.columns
        )
        lines, omitted_count = _fetch_rows(
            batch.select(F.concat_ws(" | ", *string_cols)), rows_per_batch
        )
        with _CONSOLE_LOCK:
            print(f"-- batch {batch_id}: {' | '.join(batch.columns)}")
            for (line,) in lines:
                print(line)
            print(
                f"-- and {omitted_count} more rows\n" if omitted_count else "",
                flush=True,
            )

    return lambda df: df.writeStream.foreachBatch(print_batch)


def _fetch_rows(df: DataFrame, limit: int | None) -> tuple[Iterable[Row], int]:
    """Return up to ``limit`` rows (all if ``None``) and the number of rows omitted."""
    if limit is None:
        return df.toLocalIterator(), 0
    # Count first to populate the cache, so streaming state is updated in full and only once.
    df.persist()
    try:
        total = df.count()
        first_rows = df.take(min(limit, total))
        return first_rows, total - len(first_rows)
    finally:
        df.unpersist()


def parquet(location: str, *partition_by: str) -> Sink:
    """Append to a Parquet table with exactly-once semantics across restarts and failures."""

    def build_writer(df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.format("parquet").option("path", location)
        return writer.partitionBy(*partition_by) if partition_by else writer

    return build_writer


def read_appended(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a ``parquet`` sink's output, or return an empty DataFrame if its stream never ran."""
    if not Folder(spark, location).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(location)


def foreach_batch_sink(process_batch: Callable[[DataFrame, str], None]) -> Sink:
    """Call ``process_batch`` with each micro-batch and its idempotency tag.

    A batch retried after a failure has the same tag, so stored tables can skip it.
    """

    def process_with_tag(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, f"{query_id}@{batch_id}")

    return lambda df: df.writeStream.foreachBatch(process_with_tag)
