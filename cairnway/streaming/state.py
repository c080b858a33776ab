"""Hash-partitioned state tables for micro-batches that access only a few keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairnway.schemas import extend_schema
from cairnway.settings import STATE_BUCKETS
from cairnway.sources.stored import StoredTable

_BUCKET_COLUMN = "bucket"


class _HashPartitionedTable:
    """A Parquet table partitioned by a hash of ``key_cols``.

    A micro-batch reads only the buckets containing its keys. The bucket count is fixed on first use.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        key_cols: Sequence[str],
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.table = StoredTable(
            spark,
            location,
            extend_schema(schema, f"{_BUCKET_COLUMN} int"),
            _BUCKET_COLUMN,
        )
        self._keys = key_cols

    def read(self) -> DataFrame:
        return self.table.read().drop(_BUCKET_COLUMN)

    def near(self, df: DataFrame) -> DataFrame:
        """Read the buckets that the keys in ``df`` hash to. Writer only, as this runs recovery."""
        self.table.recover()
        partitions = (
            self.table.partitions_of(self._bucketed(df)) if self.table.is_kept() else ()
        )
        return self.table.read(partitions).drop(_BUCKET_COLUMN)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        target_buckets = (
            STATE_BUCKETS.get(spark) or spark.sparkContext.defaultParallelism
        )
        num_buckets = int(
            self.table.folder.remember("_buckets", lambda: str(target_buckets))
        )
        return df.withColumn(
            _BUCKET_COLUMN,
            F.pmod(F.xxhash64(*self._keys), F.lit(num_buckets)).cast("int"),
        )


class BucketedLog(_HashPartitionedTable):
    """An append-only log that retains every row for each key."""

    def append(self, df: DataFrame, tag: str) -> None:
        self.table.append(self._bucketed(df), tag)


class KeyedState(_HashPartitionedTable):
    """A state table with one row per key, using ``merge_fn`` to combine a key's versions."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        key_cols: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, location, schema, key_cols)
        self._merge = merge_fn

    def upsert(
        self, updates: DataFrame, tag: str, existing: DataFrame | None = None
    ) -> None:
        """Upsert ``updates`` once per tag. Pass ``existing`` to reuse a ``near(updates)`` result."""
        existing = self.near(updates) if existing is None else existing
        merged = self._merge(existing.unionByName(updates.select(*existing.columns)))
        self.table.replace(self._bucketed(merged), tag)
