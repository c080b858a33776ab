"""Test that near-duplicate groups match a brute-force all-pairs comparison."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cairnway.llm import near_duplicates
from cairnway.llm.minhash import MinHash
from cairnway.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    edited = list(words)
    for i, word in zip(
        rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits)
    ):
        edited[i] = word
    return edited


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_radius_always_share_an_lsh_key(errors):
    minhash = MinHash(chunks=6, chunk_errors=errors)
    rng = np.random.default_rng(errors)
    signatures = rng.integers(2**16, size=(500, minhash.slots), dtype=np.uint16)
    # Worst case: exceed the error limit by one in every chunk, then revert a single error.
    error_mask = (
        rng.random((500, minhash.chunks, minhash.chunk_slots)).argsort() <= errors
    )
    beyond_radius = error_mask.reshape(signatures.shape)
    within_radius = beyond_radius.copy()
    within_radius[
        np.arange(500), (rng.random(beyond_radius.shape) * beyond_radius).argmax(axis=1)
    ] = False
    assert set(within_radius.sum(axis=1)) == {minhash.radius}
    keys = minhash.keys(signatures)
    assert (keys == minhash.keys(signatures ^ within_radius)).any(axis=1).all()
    assert not (keys == minhash.keys(signatures ^ beyond_radius)).any()


def test_signature_distances_match_binomial_model_assumed_by_radius():
    minhash, rng = MinHash(), Random(1)
    texts = [generate_words(rng, 84) for _ in range(2000)]
    full_signatures, prefix_signatures = (
        minhash.signatures(
            minhash.shingle_sets(pa.array(" ".join(words[:size]) for words in texts))
        )
        for size in (84, 64)
    )
    distances = (full_signatures != prefix_signatures).sum(axis=1)
    assert distances.mean() == pytest.approx(40, abs=0.5)
    assert distances.std() == pytest.approx(30**0.5, abs=0.3)
    assert distances.max() <= minhash.radius


def test_groups_match_brute_force(spark, strategy, monkeypatch):
    if strategy == "large_input":
        monkeypatch.setattr(near_duplicates, "TILE_SIDE", 16)
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)
    rng = Random(2)
    original, prefix, sequence = (generate_words(rng, size) for size in (120, 50, 300))
    variants = [apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(70)]
    shared_prefix_docs = [
        prefix + generate_words(rng, rng.randint(5, 40)) for _ in range(40)
    ]
    sliding_windows = [sequence[start : start + 100] for start in range(0, 200, 13)]
    texts = [
        " ".join(words) for words in variants + shared_prefix_docs + sliding_windows
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[texts[-1].upper()] * 60,
        "ONE",
        "À",
        "à",
    ]
    texts_by_id = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))

    expected = brute_force.near_duplicate_groups(texts_by_id)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 120
    assert rows(near_duplicate_groups(documents(spark, texts_by_id))) == rows(expected)


def test_second_pass_alone_finds_all_pairs_at_similarity_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_NEIGHBOUR_KEY_STEP", 2**62)
    rng, texts = Random(3), []
    for prefix_length in (64, 63) * 100:
        words = generate_words(rng, 84)
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    long_doc = generate_words(rng, 60_000)
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:30_000] + generate_words(rng, 30_000)),
    ]
    duplicates_df = near_duplicate_groups(documents(spark, texts)).where("NOT kept")
    assert rows(duplicates_df) == [
        (doc_id + 1, 60, doc_id, False) for doc_id in range(0, 400, 4)
    ]


def test_document_similar_to_one_member_joins_the_group(spark):
    rng = Random(4)
    original = generate_words(rng, 84)
    group = [original + generate_words(rng, 6) for _ in range(400)]
    # Each document shares 86 of 114 shingles with one group member, and 80 of 120 with every other.
    above_threshold = [member + generate_words(rng, 28) for member in group[:30]]
    below_threshold = [member + generate_words(rng, 29) for member in group[30:60]]
    result = near_duplicate_groups(
        documents(spark, map(" ".join, group + above_threshold + below_threshold))
    )
    assert rows(result.where("kept").select("doc_id")) == [(0,), *zip(range(430, 460))]


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    records = [
        (5, "a b"),
        (5, "a b"),
        (9, "A B"),
        (None, "a  b"),
        (None, "c"),
        (5, "d"),
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, records))
    )
    assert rows(deduplicated_df.select("doc_id", "text")) == [
        (None, "c"),
        (5, "a b"),
        (5, "d"),
        (7, None),
    ]
    assert_extra_columns_unchanged(deduplicated_df)


def test_minhash_requires_more_slots_than_errors_per_chunk():
    with pytest.raises(ValueError, match="more slots than errors"):
        MinHash(chunk_slots=2, chunk_errors=2)
