"""Tests for ordinal regression on synthetic quality grades."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cairnway.llm.ordinal_model import OrdinalModel
from cairnway.llm.quality_grades import fit_grader, grade_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import rows, table


def generate_graded_texts(rng: Random, count: int) -> list[tuple[str, int]]:
    """Generate (text, grade) pairs in which lower grades have more corrupted words."""

    def generate_noisy_text(noise_rate: float) -> str:
        words = generate_text(rng, 150).split()
        return " ".join(
            f"{word}$$" if rng.random() < noise_rate else word for word in words
        )

    grades = rng.choices(range(4), k=count)
    return [
        (generate_noisy_text([0.7, 0.35, 0.1, 0.0][grade]), grade) for grade in grades
    ]


def test_predicts_held_out_grades_and_applies_min_grade(spark):
    rng = Random(1)
    examples = [
        *generate_graded_texts(rng, 400),
        (None, 0),
        ("unrated", None),
        ("off the scale", 9),
    ]
    model = fit_grader(table(spark, "text string, grade int", examples), grades=4)
    texts, grades = zip(*generate_graded_texts(rng, 200))
    graded_df = grade_documents(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]), model, min_grade=2
    )
    _, predicted_grades, tail_probs, is_kept = map(
        np.array,
        zip(
            *rows(
                graded_df.select("doc_id", "expected_grade", "tail_probability", "kept")
            )
        ),
    )
    assert np.all(np.diff(model.thresholds) > 0)
    assert np.mean(np.abs(predicted_grades[:200] - grades)) < 0.1
    assert np.mean(is_kept[:200] == (np.array(grades) >= 2)) > 0.98
    assert np.all((tail_probs >= 0) & (tail_probs <= 1)) and not is_kept[200:205].any()


@pytest.mark.parametrize(
    ("grades", "tails"), [([], [2 / 3, 1 / 3]), ([0] * 9 + [2] * 88, [0.9, 0.89])]
)
def test_tail_probabilities_match_grade_priors_without_features(grades, tails):
    texts = pa.array([""] * len(grades), pa.string())
    model = OrdinalModel.fit(texts, np.array(grades, int), 3, 1.0)
    assert model.tail_probabilities(pa.array(["any"])).to_pylist() == [
        pytest.approx(tails)
    ]
