"""Tests for text statistics, robust covariance estimation and the resulting quality verdicts."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairnway.llm.columns import null_to_empty
from cairnway.llm.quality_rules import apply_quality_rules
from cairnway.llm.robust_covariance import RobustEstimates, chi_square_quantile
from cairnway.llm.tables import TABLES
from cairnway.llm.text_statistics import text_statistics
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, generate_text
from tests.support import rows, table


def test_text_statistics_match_brute_force(spark):
    rng = Random(1)
    fragments = ["a", "a", "b", "é😀", "#", " ", " ", " ", "\n", "\r\n", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [*EDGE_CASE_TEXTS, "a " * 50_000, generate_text(rng, 50_000)]
    stats_df = documents(spark, texts).select(
        "doc_id", text_statistics(null_to_empty("text")).alias("s")
    )
    expected = [
        (doc_id, *brute_force.text_statistics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert rows(stats_df.select("doc_id", "s.*").drop("n_capitals")) == expected


def test_chi_square_quantiles_match_published_values():
    actual = [
        chi_square_quantile(*args)
        for args in [(0.95, 1), (0.5, 2), (0.975, 6), (0.999, 8)]
    ]
    assert actual == pytest.approx([3.841, 1.386, 14.449, 26.124], abs=1e-3)


def test_estimates_are_robust_to_one_third_outliers(spark, strategy):
    rng, points, expected = np.random.default_rng(2), [], []
    for cohort, mixing_matrix in enumerate(
        [[[1, 0, 0], [2, 1, 0], [0, -1, 3]], np.eye(3) * 5]
    ):
        samples = rng.normal(size=(3000, 3))
        samples[:1000] = samples[:1000] / 2 + 8
        points += [
            (cohort, list(vector))
            for vector in samples @ np.transpose(mixing_matrix) + cohort
        ]
        expected += list((samples**2).sum(axis=1))
    records = [(point_id, *point) for point_id, point in enumerate(points)]
    points_df = table(spark, "id long, cohort long, vector array<double>", records)
    distances_df = RobustEstimates(points_df, [0.01] * 3).measure(points_df)
    actual = [
        distance for _, distance in rows(distances_df.select("id", "squared_distance"))
    ]
    assert np.sqrt(actual) == pytest.approx(np.sqrt(expected), rel=0.1, abs=0.12)


def test_outliers_are_detected_per_cohort(spark):
    rng = Random(3)

    def generate_prose() -> str:
        return generate_text(rng, rng.randrange(60, 900))

    def generate_tabular_text() -> str:
        return generate_prose().replace(" ", "| ")

    fifty_words = generate_words(rng, 50)
    cases = {
        "usual": [(generate_prose(), "en", "web") for _ in range(150)],
        "table among tables": [
            (generate_tabular_text(), "en", None) for _ in range(60)
        ],
        "table among prose": [
            (generate_tabular_text(), "en", "web") for _ in range(25)
        ],
        "shouting": [(generate_prose().upper(), "en", "web") for _ in range(25)],
        "usual in a small source": [(generate_prose(), None, "tiny")],
        "shouting in a small source": [(generate_prose().upper(), None, "tiny")] * 3,
        "fifty words": [(generate_text(rng, 50), "en", "web")],
        "too short": [(" ".join(fifty_words[1:]), "en", "web"), (None, None, None)],
        "repetitive": [(" ".join(fifty_words + fifty_words[:17]), "en", "web")],
    }
    records = [
        (case_id, *doc, 0)
        for case_id, docs in enumerate(cases.values())
        for doc in docs
    ]
    verdicts_df = apply_quality_rules(table(spark, TABLES["documents"], records))
    counts_df = verdicts_df.groupBy("doc_id", "base_failed", "kept").agg(F.count("*"))
    passing_cases = {
        "usual",
        "table among tables",
        "usual in a small source",
        "fifty words",
    }
    assert rows(counts_df) == [
        (case_id, name in ("too short", "repetitive"), name in passing_cases, len(docs))
        for case_id, (name, docs) in enumerate(cases.items())
    ]
