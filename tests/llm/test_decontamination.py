"""Test that spaced seeds detect every overlap found by brute-force alignment."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from cairnway.llm.decontamination import SpacedSeeds, find_contamination
from cairnway.llm.tables import TABLES
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_words,
)
from tests.support import rows, table


def flagged(spark, texts: list, items: list) -> list[bool]:
    benchmark = table(spark, TABLES["benchmark"], enumerate(items))
    result = find_contamination(documents(spark, texts), benchmark)
    return [
        is_contaminated
        for _, is_contaminated in rows(result.select("doc_id", "contaminated"))
    ]


def test_tolerates_two_substitutions_per_window_but_not_three(spark):
    item = generate_words(Random(1), 13)
    substitutions = [
        positions for count in (2, 3) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join("x" if i in positions else w for i, w in enumerate(item))
        for positions in substitutions
    ]
    assert flagged(spark, texts, [" ".join(item)]) == [
        len(positions) == 2 for positions in substitutions
    ]


def test_matches_brute_force_alignment(spark, strategy):
    rng = Random(2)

    def make_text(num_terms: int) -> str:
        return " ".join(rng.choices(["a", "B,", "ç", "4"], k=num_terms))

    items = [*map(make_text, (5, 6, 8, 11, 12, 13, 60, 200)), None, ""]
    texts = [
        *(make_text(rng.randrange(300)) for _ in range(200)),
        *EDGE_CASE_TEXTS,
        *items,
    ]
    expected = [
        any(brute_force.overlaps(text, item) for item in items) for text in texts
    ]
    assert 30 < sum(expected) < 170
    assert flagged(spark, texts, items) == expected


def test_overlaps_report_item_id_and_span_in_long_text(spark):
    rng = Random(3)
    item = generate_words(rng, 40)
    filler = generate_words(rng, 100_000)
    edited_item = [*item[:20], "changed", *item[21:]]
    text = (
        " ".join(filler + edited_item).upper() + "\n" + ", ".join(item[5:18]) + " end"
    )
    benchmark = table(spark, TABLES["benchmark"], [(7, " ".join(item))] * 2)
    result = find_contamination(
        create_documents_df(spark, [(None, text)] * 2), benchmark
    ).collect()
    expected = [(7, 100_000, 100_040, 39), (7, 100_040, 100_053, 13)]
    assert [row.overlaps for row in result] == [expected] * 2


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("######",))
