"""Draw a size-limited sample of labelled texts for classifier training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairnway.llm.arrays import sanitise_text
from cairnway.sources.scratch import ScratchTable


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of texts and total characters per label in a training sample."""

    texts: int = 3000
    characters: int = 6_000_000


def labelled_sample(
    labelled_df: DataFrame, labels: Sequence[int], limit: SampleLimit
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct ``text`` and ``label`` pairs by text hash.

    The sample is independent of row order and partitioning. Rows whose label is null or not in
    ``labels`` are excluded, as are texts longer than a tenth of the character limit.
    """
    eligible_df = (
        labelled_df.select(
            F.col("label").cast("int"), sanitise_text("text").alias("text")
        )
        .withColumns({"rank": F.xxhash64("text"), "size": F.length("text")})
        .where(
            F.col("label").isin(*labels) & (F.col("size") * 10.0 <= limit.characters)
        )
    )
    with ScratchTable(eligible_df.drop("text").distinct()) as ranked_df:
        label_dfs = (ranked_df.where(F.col("label") == label) for label in labels)
        top_n_dfs = (df.orderBy("rank").limit(limit.texts) for df in label_dfs)
        cumulative_chars = F.sum("size").over(
            Window.partitionBy("label").orderBy("rank")
        )
        sample_keys_df = (
            reduce(DataFrame.union, top_n_dfs)
            .withColumn("so_far", cumulative_chars)
            .where(F.col("so_far") <= limit.characters)
        )
        sample = (
            eligible_df.join(
                F.broadcast(sample_keys_df), ["label", "rank"], "left_semi"
            )
            .dropDuplicates(["label", "rank"])
            .toArrow()
            .sort_by([("rank", "ascending"), ("label", "ascending")])
        )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
