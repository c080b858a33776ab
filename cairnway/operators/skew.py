"""Sampling rates, thresholds and partition limits for handling skewed keys.

Sampling only affects partitioning. Results are always computed from the full input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairnway.settings import HOT_KEY_ROWS

SAMPLE_SEED = 20_250_303
SAMPLES_PER_PART = 32

# Cap the number of partitions per input to bound the size of the partition metadata tables.
MOST_PARTS = 32_768
PARTS_PER_TASK = 8


def sample_rate(spark: SparkSession) -> float:
    """Return a sampling fraction large enough to detect hot keys."""
    return min(1.0, SAMPLES_PER_PART / HOT_KEY_ROWS.get(spark))


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's effective shuffle parallelism."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1"
            )
        ),
    )


def max_partitions(spark: SparkSession) -> int:
    """Return the maximum useful number of partitions for an input."""
    return min(MOST_PARTS, PARTS_PER_TASK * num_shuffle_partitions(spark))


def skew_threshold(spark: SparkSession, total: float) -> float:
    """Return the row count above which a key is split, for an input of ``total`` rows."""
    return max(HOT_KEY_ROWS.get(spark), total / max_partitions(spark))


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce to at most ``max_partitions``, for steps that emit one summary per partition."""
    return rows.coalesce(max_partitions(rows.sparkSession))
