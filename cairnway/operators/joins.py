"""Equi-joins between a large input and a lookup table whose size is not known in advance."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cairnway.operators import skew
from cairnway.settings import BROADCAST_BYTES, STREAM_SALTS
from cairnway.sources.scratch import (
    checkpoint_and_measure,
    checkpoint_partitioned,
    measure,
)

_SALT = "_salt"

# Broadcast size limit for an input's sampled keys during hot key detection.
SAMPLED_KEY_BYTES = 32 * 1024 * 1024


def size_in_bytes(table: DataFrame) -> Column:
    """Return an aggregate estimating the table's in-memory size, using actual string lengths."""
    row_size_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in table.schema
    )
    return F.expr(f"coalesce(sum(16L + {row_size_sql}), 0)")


def _byte_size_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _byte_size_sql(f"{value_sql}.`{f.name}`", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_size_sql = _byte_size_sql("item", data_type.elementType)
        return f"24 + coalesce(aggregate({value_sql}, 0L, (total, item) -> total + {item_size_sql}), 0)"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value_sql}), 0)"
    return "8"


class LookupTable:
    """A lookup table whose size is estimated once and reused for any number of joins.

    A table within ``spark.cairnway.broadcastBytes`` is broadcast, and the input is never shuffled.
    Otherwise both sides are shuffled and skewed keys are salted: input rows are spread over several
    tasks, each with a copy of the table's rows for that key. The salt is a hash of the whole row,
    so task retries are deterministic; include an id in the input, or duplicate rows will land in
    the same partition. For streaming input, the table is shuffled once, before any micro-batch.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], size: int | None = None):
        self._table = table
        self._keys = list(keys)
        self.size = (
            (measure(table, size_in_bytes(table))[0] or 0) if size is None else size
        )
        self.is_broadcast = self.size <= BROADCAST_BYTES.get(table.sparkSession)

    @classmethod
    def pinned(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Checkpoint a table that is not yet materialized and estimate its size in one pass."""
        checkpointed_df, size = checkpoint_and_measure(table, size_in_bytes(table))
        return cls(checkpointed_df, keys, size or 0)

    @classmethod
    def bounded(
        cls, table: DataFrame, keys: Sequence[str], max_bytes: int | None
    ) -> LookupTable:
        """Like ``pinned``, but skip checkpointing and sizing if ``max_bytes`` fits in a broadcast."""
        lookup = cls(table, keys, max_bytes or 0)
        return lookup if lookup.is_broadcast else cls.pinned(table, keys)

    def join(
        self, df: DataFrame, how: str = "inner", where: Column | None = None
    ) -> DataFrame:
        """Perform an inner, left, semi or anti equi-join, with an optional ``where`` predicate."""
        df, table, keys = self._line_up(df)
        joined_df = df.join(table, _join_condition(keys, F.col, where), how)
        return joined_df.drop(_SALT, *map(_lookup_key_alias, keys))

    def flag(
        self, df: DataFrame, output_col: str, where: Column | None = None
    ) -> DataFrame:
        """Return each row once, with a boolean ``output_col`` indicating a match in the table."""
        df, table, keys = self._line_up(df)
        # Without the alias, Spark would resolve outer references against the table's former columns.
        matches = table.alias("table").where(
            _join_condition(keys, lambda k: F.col(k).outer(), where)
        )
        return df.select("*", matches.exists().alias(output_col)).drop(_SALT)

    def _line_up(self, df: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
        table, keys = self._table, self._keys
        if not self.is_broadcast:
            df, table = self._salted(df)
            keys = [*keys, _SALT]
        table = table.withColumnsRenamed({key: _lookup_key_alias(key) for key in keys})
        if df.isStreaming and not self.is_broadcast:
            num_partitions = skew.num_shuffle_partitions(table.sparkSession)
            table = checkpoint_partitioned(
                table, num_partitions, *map(_lookup_key_alias, keys)
            )
        # Spark's size estimate ignores exploded rows, such as cells and salts. Without a join hint,
        # it would broadcast a table already measured as too large, including all replicated rows.
        return df, table.hint("broadcast" if self.is_broadcast else "merge"), keys

    def _salted(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        row_hash = F.xxhash64(
            *(f"`{name}`" for name, dtype in df.dtypes if _is_hashable_type(dtype))
        )
        table = self._table
        if df.isStreaming:
            # Hot keys cannot be detected in advance for a stream, so salt all keys uniformly.
            default_salts = (
                math.isqrt(skew.num_shuffle_partitions(table.sparkSession) - 1) + 1
            )
            num_salts = F.lit(
                STREAM_SALTS.get(table.sparkSession) or default_salts
            ).cast("long")
        else:
            hot_keys = F.broadcast(self._hot_keys(df))
            df = df.join(hot_keys, self._keys, "left").select(*df.columns, "_parts")
            table = table.join(hot_keys, self._keys, "left")
            num_salts = F.coalesce("_parts", F.lit(1))
        all_salts = F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
        return (
            df.withColumn(_SALT, F.pmod(row_hash, num_salts)).drop("_parts"),
            table.withColumn(_SALT, all_salts).drop("_parts"),
        )

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return the keys whose join output exceeds the skew threshold, at most ``skew.MOST_PARTS``.

        To avoid shuffling the whole lookup table, only keys found in a sample of ``df`` are
        counted. If those keys are too large to broadcast, the lookup table is sampled as well.
        """
        spark = df.sparkSession
        rate = skew.sample_rate(spark)
        sampled_keys = df.select(*self._keys).sample(rate, skew.SAMPLE_SEED)
        row_counts = sampled_keys.groupBy(*self._keys).agg(
            (F.count("*") / rate).alias("_rows")
        )
        row_counts, size = checkpoint_and_measure(row_counts, size_in_bytes(row_counts))
        lookup_keys = self._table.select(*self._keys)
        weight = 1.0
        if (size or 0) <= SAMPLED_KEY_BYTES:
            lookup_keys = lookup_keys.join(
                F.broadcast(row_counts), self._keys, "left_semi"
            )
        else:
            lookup_keys = lookup_keys.sample(rate, skew.SAMPLE_SEED)
            weight = 1 / rate
        match_counts = lookup_keys.groupBy(*self._keys).agg(
            (F.count("*") * weight).alias("_matches")
        )
        num_pairs = F.col("_rows") * F.coalesce("_matches", F.lit(1))
        key_stats = row_counts.join(match_counts, self._keys, "left")
        key_stats, total_pairs = checkpoint_and_measure(
            key_stats.withColumn("_pairs", num_pairs), F.sum("_pairs")
        )
        threshold = skew.skew_threshold(spark, total_pairs or 0)
        return key_stats.where(F.col("_pairs") > threshold).select(
            *self._keys, F.ceil(F.col("_pairs") / threshold).alias("_parts")
        )


def _is_hashable_type(dtype: str) -> bool:
    return "map<" not in dtype and "variant" not in dtype


def _lookup_key_alias(key: str) -> str:
    return f"_table_{key}"


def _join_condition(
    keys: list[str], get_input_col: Callable[[str], Column], where: Column | None
) -> Column:
    keys_match = reduce(
        operator.and_,
        (get_input_col(key) == F.col(_lookup_key_alias(key)) for key in keys),
    )
    return keys_match if where is None else keys_match & where


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Checkpoint ``table`` and join ``df`` to it, choosing the join strategy by table size."""
    return LookupTable.pinned(table, keys).join(df, how, where)
