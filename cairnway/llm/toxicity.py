"""Score text toxicity with a string-kernel SVM that is robust to obfuscated insults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.llm.arrays import make_text_udf
from cairnway.llm.sampling import SampleLimit, labelled_sample
from cairnway.llm.string_kernel import SubsequenceKernel
from cairnway.llm.toxicity_model import ToxicityModel

# Each distinct word is scored once per slice, so larger slices than usual reduce repeated work.
_SLICE_BYTES = 8 * 1024 * 1024


def fit_toxicity(
    labelled_df: DataFrame,
    limit: SampleLimit = SampleLimit(),
    kernel: SubsequenceKernel = SubsequenceKernel(),
    landmarks: int = 768,
    cost: float = 10.0,
) -> ToxicityModel:
    """Fit a toxicity model on a sample of ``labelled_df``, capped by ``limit``.

    ``text`` should be a sentence or longer, and ``toxic`` must be 0 or 1. Unlabelled rows are
    excluded and duplicates count once. ``cost`` trades off training error against margin width.
    """
    training_df = labelled_df.select("text", F.col("toxic").alias("label"))
    return ToxicityModel.fit(
        *labelled_sample(training_df, (0, 1), limit), kernel, landmarks, cost
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` to ``docs`` with the probability that the full ``text`` is toxic.

    Null or empty text gets the same score as text with no abusive words. Rows are scored
    independently without a shuffle, and other columns pass through.
    """
    return docs.withColumn(
        output_col, make_text_udf(model.scores, "double", _SLICE_BYTES)("text")
    )
