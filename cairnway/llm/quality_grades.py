"""Document quality grading with an ordinal model trained on labelled examples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.llm.arrays import make_text_udf
from cairnway.llm.ordinal_model import OrdinalModel
from cairnway.llm.sampling import SampleLimit, labelled_sample


def fit_grader(
    labelled_docs: DataFrame,
    grades: int,
    sample_limit: SampleLimit = SampleLimit(2000, 4_000_000),
    penalty: float = 0.01,
) -> OrdinalModel:
    """Fit an ordinal model on a sample of (``text``, ``grade``) rows, capped by ``sample_limit``.

    Rows whose grade is null or not in ``range(grades)`` are dropped, and duplicates count once.
    With no training examples, all grades are equally likely.
    """
    if grades < 2:
        raise ValueError("a scale needs at least two grades")
    examples = labelled_docs.select("text", F.col("grade").alias("label"))
    return OrdinalModel.fit(
        *labelled_sample(examples, range(grades), sample_limit), grades, penalty
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``kept`` columns to ``docs``.

    ``tail_probability`` is ``P(grade >= min_grade)``, and a document is ``kept`` if that is at
    least ``min_probability``. Null or blank text is scored from the thresholds alone and is never
    kept. Rows are scored independently, without a shuffle. Other columns pass through unless their
    name collides with an output column.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be from 1 to {len(model.thresholds)}")
    tail_probs = make_text_udf(model.tail_probabilities, "array<double>")("text")
    has_words = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    return docs.withColumns(
        {
            "expected_grade": sum(
                tail_probs[grade] for grade in range(len(model.thresholds))
            ),
            "tail_probability": tail_probs[min_grade - 1],
            "kept": has_words & (tail_probs[min_grade - 1] >= min_probability),
        }
    )
