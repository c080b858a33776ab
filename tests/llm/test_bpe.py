"""Test that BPE encoding and decoding exactly match the ``tokenizers`` package."""

from __future__ import annotations

import gc
import json
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cairnway.llm import bpe
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import rows, table

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "'s",
    "'LL",
    "<|endoftext|>",
    "aaaa",
    "12",
    "ΑΣ",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=6), max_size=12
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.Vocabulary, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.Vocabulary.from_file(path), Tokenizer.from_file(str(path))


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_pairs():
    merges = bpe.Merges(
        [(2, 3, 23), (1, 2, 12), (1, 1, 11), (1, 23, 123)], vocabulary_size=124
    )
    assert merges.apply([1, 2, 3]) == [123]
    assert merges.apply([1, 1, 1]) == [11, 1]
    assert merges.apply([1, 1, 2, 9]) == [1, 12, 9]
    assert merges.apply([]) == []


def test_latin_characters_at_word_boundaries_match_reference_ids(both):
    vocabulary, tokenizer = both
    text = " ".join(
        f"{c} Ab{c} a{c}B {c}s ab{c}{c}. ab.{c}" for c in map(chr, range(0x250))
    )
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert vocabulary.encoder()(pa.array([text])).to_pylist() == [expected]


@settings(max_examples=400, deadline=None, database=None)
@given(text=TEXT_STRATEGY)
def test_encode_and_decode_match_reference_for_arbitrary_text(both, text):
    vocabulary, tokenizer = both
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    ids = vocabulary.encoder()(pa.array([text]))
    assert ids.to_pylist() == [expected]
    assert vocabulary.decode(ids).to_pylist() == [tokenizer.decode(expected, False)]


def test_full_cache_does_not_affect_encoding(both, monkeypatch):
    vocabulary, tokenizer = both
    monkeypatch.setattr(bpe, "CACHED_WORDS", 3)
    text = " ".join(f"w{i % 17}x" for i in range(99))
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert vocabulary.encoder()(pa.array([text])).to_pylist() == [expected]


def test_encoder_frees_caches_without_garbage_collection(both):
    def count_caches() -> int:
        return sum(isinstance(obj, bpe._BoundedCache) for obj in gc.get_objects())

    initial_count = count_caches()
    encoder = both[0].encoder()
    encoder(pa.array(["Plain words, and 1 other"]))
    assert count_caches() > initial_count
    del encoder
    assert count_caches() == initial_count


def test_documents_are_encoded_packed_and_decoded(spark, both):
    vocabulary, tokenizer = both
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    docs = documents(spark, EDGE_CASE_TEXTS).coalesce(1)
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert rows(decoded_df.select("doc_id", "token_ids", "decoded")) == [
        (doc_id, ids, tokenizer.decode(ids, False))
        for doc_id, ids in enumerate(expected_ids)
    ]
    round_trip_df = bpe.round_trip(docs, vocabulary).select(
        "doc_id", "n_tokens", "packed_ids"
    )
    assert rows(round_trip_df) == [
        (doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        for doc_id, ids in enumerate(expected_ids)
    ]


def test_decode_skips_null_and_unknown_ids(spark, both):
    vocabulary, tokenizer = both
    input_df = table(
        spark, "token_ids array<int>", [(None,), ([70, None, -1, 10**6, 71],)]
    )
    decoded_df = bpe.decode(input_df.coalesce(1), vocabulary).select("decoded")
    assert rows(decoded_df) == [("",), (tokenizer.decode([70, 71]),)]


def test_rejects_unsupported_tokenizer_config(both):
    config = json.loads(both[1].to_str())
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="not supported"):
        bpe.Vocabulary(json.dumps(config))
