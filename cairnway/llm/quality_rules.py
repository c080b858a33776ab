"""Filter out documents that are statistical outliers for their language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.llm.columns import null_to_empty
from cairnway.llm.findings import with_struct_fields
from cairnway.llm.robust_covariance import RobustEstimates, chi_square_quantile
from cairnway.llm.text_statistics import text_statistics
from cairnway.sources.scratch import materialize

# Maps each feature's SQL expression to its resolution, below which differences are negligible.
FEATURES = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.04,
    "n_dup_lines / (n_dup_lines + n_words / 10)": 0.1,
    "sqrt(n_repeat_words / n_words)": 0.15,
}


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    rarity: float = 1e-4,
    min_cohort: int = 50,
) -> DataFrame:
    """Return the ``text_statistics`` and a ``kept`` flag for each row of ``docs``.

    ``base_failed`` flags texts with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent repeated words. These are rejected with a null ``distance``.
    Other texts are kept unless their robust Mahalanobis ``distance`` is above the threshold that
    normally distributed features would exceed with probability ``rarity``.

    Each document is compared with its (``lang``, ``source``) cohort. Cohorts smaller than
    ``min_cohort`` fall back to the language, then to the whole corpus. A null language or source
    forms its own group, null text has no words, and duplicate rows are counted separately.
    ``doc_id``, ``lang`` and ``source`` pass through unchanged; other columns are ignored.
    """
    stats_df = with_struct_fields(
        docs.select("doc_id", "lang", "source", "text"),
        text_statistics(null_to_empty("text")),
    )
    stats_df = materialize(
        stats_df.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    n_words = F.col("n_words")
    too_short = n_words < max(min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    stats_df = stats_df.withColumn("base_failed", too_short | too_repetitive)

    features_df = (
        stats_df.where(~F.col("base_failed"))
        .select(
            "row", "lang", "source", F.array(*map(F.expr, FEATURES)).alias("vector")
        )
        .select("row", "vector", F.posexplode(_cohort_keys()).alias("detail", "cohort"))
    )
    is_eligible_cohort = (F.col("cohort_size") >= min_cohort) | (F.col("detail") == 0)
    distances_df = (
        RobustEstimates(features_df, list(FEATURES.values()))
        .measure(features_df)
        .where(is_eligible_cohort)
        .groupBy("row")
        .agg(F.sqrt(F.max_by("squared_distance", "detail")).alias("distance"))
    )
    max_distance = chi_square_quantile(1 - rarity, len(FEATURES)) ** 0.5
    is_inlier = F.coalesce(F.col("distance") <= max_distance, F.lit(False))
    return (
        stats_df.join(distances_df, "row", "left")
        .drop("row")
        .withColumn("kept", is_inlier)
    )


def _cohort_keys() -> Column:
    """Build cohort keys at three levels: corpus, language, and (language, source)."""
    lang_cols = [F.isnull("lang"), F.col("lang")]
    source_cols = [F.isnull("source"), F.col("source")]
    return F.array(
        F.lit(0).cast("long"),
        F.xxhash64(*lang_cols),
        F.xxhash64(*lang_cols, *source_cols),
    )
