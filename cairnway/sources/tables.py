"""Readers for the input tables. Each is a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cairnway import schemas
from cairnway.functions.event_time import DAY_S, period_index
from cairnway.sources import hut_csv
from cairnway.sources.files import Folder, escape_glob
from cairnway.sources.scratch import create_scratch_folder

TABLES = {
    "huts": schemas.STORED_HUT_SCHEMA,
    "hut_files": schemas.HUT_FILE_SCHEMA,
    "hut_topic": schemas.MESSAGE_SCHEMA,
    "gps_readings": schemas.READING_SCHEMA,
    "gps_topic": schemas.MESSAGE_SCHEMA,
    "track_starts": schemas.TRACK_START_SCHEMA,
    "base_points": schemas.BASE_POINT_SCHEMA,
    "site_points": schemas.SITE_POINT_SCHEMA,
}


def table_location(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder and conform it to ``schema``. Fails if a column is missing."""
    return schemas.conform_to_schema(spark.read.parquet(location), schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_location(data_dir, name), TABLES[name])


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with enough partitions for costly per-row work, like JSON or file creation."""
    df = read_table(spark, data_dir, name)
    return repartition_for_parallelism(df, count_input_splits(df))


def count_input_splits(df: DataFrame) -> int:
    """Return the number of tasks in a scan of ``df``."""
    return df.rdd.getNumPartitions()


def repartition_for_parallelism(df: DataFrame, num_splits: int) -> DataFrame:
    """Repartition by the first column if there are fewer input splits than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, df.columns[0]) if num_splits < num_cores else df


def write_partitions(df: DataFrame, partition_number: Column, folder: str) -> list[str]:
    """Write one subfolder per ``partition_number`` in a single pass and return the names in order."""
    df.withColumn("part", partition_number).write.mode("append").partitionBy(
        "part"
    ).parquet(folder)
    return sorted(Folder(df.sparkSession, folder).find("part=*"), key=part_number)


def part_number(subfolder: str) -> int:
    return int(subfolder.rpartition("=")[2])


def day_received() -> Column:
    return period_index("received_at", DAY_S)


def split_by_day_received(df: DataFrame) -> list[DataFrame]:
    """Split ``df`` by the UTC day of ``received_at``, oldest first, scanning it only once."""
    folder = create_scratch_folder(df.sparkSession, "days")
    reader = df.sparkSession.read.schema(df.schema)
    return [
        reader.parquet(f"{folder}/{day}")
        for day in write_partitions(df, day_received(), folder)
    ]


def read_delivered_huts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the ``hut_files`` uploads as CSV files and read them as typed hut records."""
    return hut_csv.read_huts(spark, _stage_uploads(spark, data_dir, labelled=False))


def read_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_delivered_huts``, but return string fields and each record's upload metadata."""
    return hut_csv.read_records(
        spark, _stage_uploads(spark, data_dir, labelled=True), labelled=True
    )


def _stage_uploads(spark: SparkSession, data_dir: str, labelled: bool) -> str:
    folder = create_scratch_folder(spark, "deliveries")
    hut_csv.unpack_uploads(
        read_table_repartitioned(spark, data_dir, "hut_files"),
        folder,
        labelled=labelled,
    )
    return folder


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream without copying its files."""
    return stream_parquet(spark, table_location(data_dir, name), TABLES[name])


def stream_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    # The file source rejects a plain file path, but accepts a glob that matches only that file.
    location = location.rstrip("/")
    return spark.readStream.schema(schema).parquet(
        f"{escape_glob(location[:-1])}[{location[-1]}]"
    )
