"""Schemas and readers for the corpus tables, each a ``<table>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cairnway.sources.files import Folder
from cairnway.sources.tables import (
    read_parquet,
    repartition_for_parallelism,
    table_location,
)

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}

# A Parquet file up to this size is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(
        spark, table_location(data_dir, name), StructType.fromDDL(TABLES[name])
    )


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning small inputs across all cores."""
    n_files, n_bytes = Folder(spark, table_location(data_dir, name)).volume()
    df = read_table(spark, data_dir, name)
    return (
        repartition_for_parallelism(df, n_files) if n_bytes <= _ROW_GROUP_BYTES else df
    )
