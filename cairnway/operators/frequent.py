"""Approximate frequent items (heavy hitters) in a single scan with bounded memory."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.operators import kernels, skew
from cairnway.settings import BLOCK_ROWS
from cairnway.sources.scratch import checkpoint


def frequent_items(
    df: DataFrame, item: Column, min_support: float, error: float
) -> DataFrame:
    """Return each frequent ``item``, its estimated ``count`` and the exact ``total`` row count.

    ``item`` must be a non-null 64-bit integer. All items with a relative frequency of at least
    ``min_support`` are returned, and none below ``min_support - error``. Counts are never
    overestimated, and are underestimated by at most ``error * total``. Each task keeps and shuffles
    only ``1 / error`` counters (Agarwal et al., "Mergeable summaries", 2012).
    """
    if not 0 < error < min_support:
        raise ValueError("error must lie between 0 and share")
    summarise = partial(
        kernels.count_frequent,
        block_rows=BLOCK_ROWS.get(df.sparkSession),
        counters=math.ceil(1 / error),
    )
    items = skew.limit_partitions(df.select(item.alias("item")))
    summaries = items.mapInArrow(summarise, "item long, count long")
    merged = checkpoint(summaries.groupBy("item").agg(F.sum("count").alias("count")))
    total_row = merged.where(F.col("item").isNull()).first()
    total = total_row["count"] if total_row else 0
    is_frequent = F.col("item").isNotNull() & (
        F.col("count") >= (min_support - error) * total
    )
    return merged.where(is_frequent).withColumn("total", F.lit(total).cast("long"))
