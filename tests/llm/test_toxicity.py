"""Tests for the string kernel and toxicity model. The insults and obfuscations are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cairnway.llm.sampling import SampleLimit, labelled_sample
from cairnway.llm.string_kernel import Landmarks, SubsequenceKernel
from cairnway.llm.toxicity import fit_toxicity, score_toxicity
from cairnway.llm.toxicity_model import ToxicityModel
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import rows, table

INSULTS = ["numbskull", "blockhead", "nincompoop", "dunderpate", "lummox"]


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel((2,), 5, 0.3)]
)
def test_subsequence_kernel_matches_brute_force(kernel):
    words = [
        "",
        "a",
        "aaaaaa",
        "banana",
        "bandana",
        "b*anana",
        "çé😀é😀",
        "abcdefghijklmnop",
    ]
    parameters = (kernel.lengths, kernel.skips, kernel.decay)
    expected = [
        [brute_force.subsequence_kernel(a, b, *parameters) for b in words]
        for a in words
    ]
    landmarks = Landmarks(kernel, words)
    coefficients = np.arange(len(words)) - 3.0
    assert landmarks.similarities(words) == pytest.approx(np.array(expected), abs=1e-6)
    assert landmarks.weighted_sums(words, coefficients) == pytest.approx(
        expected @ coefficients
    )


def generate_sentence(rng: Random, insult: str = "") -> str:
    return f"{generate_text(rng, rng.randrange(2, 9))} {insult} {generate_text(rng, 3)}"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = Random(1)
    examples = [(generate_sentence(rng, rng.choice(INSULTS)), 1) for _ in range(150)]
    examples += [
        (generate_sentence(rng, word), 0)
        for word in ["", "block", "head", "number"] * 150
    ]
    examples += [(None, 0), ("", 1), ("lummox", None), *examples[:1] * 50]
    return fit_toxicity(table(spark, "text string, toxic int", examples), landmarks=128)


def test_classifies_unseen_sentences_including_obfuscated_insults(model):
    rng = Random(2)

    def insert_random_char(insult: str) -> str:
        index = rng.randrange(1, len(insult))
        return insult[:index] + rng.choice("xq7") + insult[index:]

    def compute_flag_rate(words: list[str]) -> float:
        scores = model.scores(
            pa.array(generate_sentence(rng, word) for word in words)
        ).to_numpy()
        return np.mean(scores >= 0.3)

    for obfuscate in (str, str.upper, ".".join, " ".join, "{}!!".format):
        assert compute_flag_rate([obfuscate(insult) for insult in INSULTS * 4]) == 1
    assert (
        compute_flag_rate([insert_random_char(insult) for insult in INSULTS * 40]) > 0.9
    )
    assert (
        compute_flag_rate(["", "block", "head", "number", "skill", "blocked"] * 50) == 0
    )


def test_long_texts_are_scored_in_full_and_edge_cases_score_low(spark, model):
    long_text = generate_text(Random(3), 200_000)
    texts = [f"{long_text} {' '.join(INSULTS)}", long_text, *EDGE_CASE_TEXTS]
    scored_df = score_toxicity(documents(spark, texts), model)
    toxic_score, *clean_scores = (
        score for _, score in rows(scored_df.select("doc_id", "score"))
    )
    assert toxic_score >= 0.3 and all(0 <= score < 0.1 for score in clean_scores)


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_fit_handles_empty_or_single_class_labels(labels):
    texts = pa.array(["one text", ""][: len(labels)], pa.string())
    fitted_model = ToxicityModel.fit(
        texts, np.array(labels, int), SubsequenceKernel(), 8, 1.0
    )
    [score] = fitted_model.scores(pa.array(["other"])).to_pylist()
    assert score == pytest.approx(max(labels, default=0), abs=0.01)


def test_sample_respects_limits_regardless_of_partitioning(spark):
    records = [(f"text {i:04}", i % 3) for i in range(900)] * 2 + [("x" * 999, 0)]
    labelled_df = table(spark, "text string, label int", records)
    by_count, _ = labelled_sample(
        labelled_df, (0, 1), SampleLimit(texts=50, characters=9000)
    )
    by_size, labels = labelled_sample(
        labelled_df.repartition(7), (0, 1), SampleLimit(characters=450)
    )
    assert by_count == by_size and len(by_size.unique()) == 100 and labels.sum() == 50
