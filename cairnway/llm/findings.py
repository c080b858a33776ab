"""Helpers for joining the results of corpus-wide steps back to their source rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.operators.joins import lookup_join


def row_key() -> Column:
    """Build a composite join key from id and text hash that tolerates null or duplicate ids."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_findings(
    df: DataFrame,
    join_key: Column,
    findings: DataFrame,
    result_fn: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``findings`` to ``df`` and add the struct fields that ``result_fn`` returns.

    ``findings`` has two columns: a unique key and the finding. It is evaluated eagerly, then
    joined with a broadcast or salted join depending on its size. Each input row appears once, and
    ``result_fn`` receives its finding, or null if unmatched. ``df`` may have any column names.
    """
    finding_col = unique_column_name(df, "finding")
    temp_cols = [f"column_{i}" for i in range(len(df.columns))]
    keyed = df.select("*", join_key).toDF(*temp_cols, "key")
    joined = lookup_join(keyed, findings.toDF("key", "finding"), ["key"], "left")
    joined = joined.select(*temp_cols, "finding").toDF(*df.columns, finding_col)
    return with_struct_fields(joined, result_fn(F.col(finding_col))).drop(finding_col)
