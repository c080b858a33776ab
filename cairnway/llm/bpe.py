"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

This module implements merging and decoding. Normalisation and pre-tokenization are delegated to
the ``tokenizers`` package, whose Unicode tables are the ones that the vocabulary expects.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cairnway.llm.arrays import offsets, make_text_udf
from cairnway.llm.findings import with_struct_fields

# Limits for the per-task token id caches: maximum entries and maximum word length.
CACHED_WORDS = 300_000
CACHED_LENGTH = 64

_ID = np.dtype("<i4")
_MERGED_AWAY = -1
_PLACE_BITS = 32
_BEFORE_SPACE = re.compile(r"(?<=\S)(?=[ \n])")
# Matches most prose chunks: a word of Latin-1 letters with optional trailing punctuation.
_PLAIN_CHUNK = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")
_UNSUPPORTED = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)


class Merges:
    """BPE merge rules, given as (left id, right id, merged id) tuples in rank order."""

    def __init__(self, merge_rules: list[tuple[int, int, int]], vocabulary_size: int):
        self._results = [merged for _, _, merged in merge_rules]
        # Left id -> right id -> rank, pre-shifted for the heap. The extra dict is for the sentinel.
        self._ranks: list[dict[int, int]] = [{} for _ in range(vocabulary_size + 1)]
        for rank, (left, right, _) in enumerate(merge_rules):
            self._ranks[left][right] = rank << _PLACE_BITS

    def apply(self, symbols: list[int]) -> list[int]:
        """Merge a word's symbols in rank order, breaking ties by leftmost position.

        The symbols form a doubly linked list. A min-heap holds candidate merges, each with its
        rank and position packed into one integer. Stale entries, whose symbol pair no longer
        exists, are skipped.
        """
        ranks = self._ranks
        merged_ids = self._results
        size = len(symbols)
        pairs = enumerate(pairwise(symbols))
        heap = [
            ranks[left][right] + pos
            for pos, (left, right) in pairs
            if right in ranks[left]
        ]
        heapify(heap)
        # One sentinel terminates both ends of the list, at index ``size`` and at index -1.
        symbols = [*symbols, _MERGED_AWAY]
        prev_links = [*range(-1, size)]
        next_links = [*range(1, size + 1)]
        while heap:
            entry = heappop(heap)
            rank, pos = divmod(entry, 1 << _PLACE_BITS)
            right_pos = next_links[pos]
            if ranks[symbols[pos]].get(symbols[right_pos]) != entry - pos:
                continue
            symbols[pos] = merged = merged_ids[rank]
            symbols[right_pos] = _MERGED_AWAY
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (priority := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, priority + prev_pos)
            if (priority := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, priority + pos)
        return [symbol for symbol in symbols if symbol != _MERGED_AWAY]


class _BoundedCache(dict):
    """A memoization cache for short string keys, cleared whenever it reaches capacity."""

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self._compute(key)
        if len(key) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[key] = value
        return value


class Vocabulary:
    """A byte-level or end-of-word-suffix BPE tokenizer loaded from a ``tokenizer.json`` file.

    The pre-tokenizer must split wherever whitespace follows non-whitespace. Special tokens are
    recognised in the text but never added, and no truncation or padding is applied.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder_type = (config["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or decoder_type not in (None, "ByteLevel")
            or (config["pre_tokenizer"] or {"add_prefix_space": True}).get(
                "add_prefix_space"
            )
            or any(model.get(option) for option in _UNSUPPORTED)
            or any(
                t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                for t in added_tokens
            )
        ):
            raise ValueError(
                "the file defines a kind of tokenizer that is not supported"
            )

        self._ids = ids = model["vocab"]
        self._special = {token["content"]: token["id"] for token in added_tokens}
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_rules = [
            (ids[left], ids[right], ids[left + right]) for left, right in pairs
        ]
        self._merges = Merges(merge_rules, max(ids.values()) + 1)

        empty_model = model | {"vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": empty_model, "added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._drops_spaces = not self._words(" ") and not self._words("\n")
        self._letters = self._letter_spellings()
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._spells_bytes = decoder_type == "ByteLevel"
        id_to_token = {
            token_id: token for token, token_id in (ids | self._special).items()
        }
        self._strings = self._spellings(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)]
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a local tokenizer file. Its contents are shipped to executors with the tasks."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts to token ids, caching previously seen words.

        It has no reference cycles, so its memory is freed as soon as the task releases it.
        """
        word_cache = _BoundedCache(self._encode_word)
        fallback_cache = _BoundedCache(partial(self._encode_any_chunk, word_cache))
        encode_chunk = _BoundedCache(
            partial(self._encode_chunk, word_cache, fallback_cache)
        ).__getitem__

        def encode_batch(texts: pa.Array) -> pa.ListArray:
            packed = [
                b"".join(map(encode_chunk, self._chunks(text)))
                for text in texts.to_pylist()
            ]
            list_offsets = (
                offsets(np.fromiter(map(len, packed), np.int64)) // _ID.itemsize
            )
            ids = np.frombuffer(b"".join(packed), _ID)
            return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), ids)

        return encode_batch

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode ids by concatenating token bytes, or joining with spaces if no decoder is set."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._strings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._strings)))
        )
        list_offsets = offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            list_offsets = offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                list_offsets
            ]
        token_lists = pa.ListArray.from_arrays(
            pa.array(list_offsets, pa.int32()), tokens.drop_null()
        )
        if not self._spells_bytes:
            return pc.binary_join(token_lists, " ")
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _chunks(self, text: str) -> list[str]:
        """Split text into independently encodable chunks, keeping words and special tokens whole."""
        if self._drops_spaces:
            return text.replace("\n", " ").split(" ")
        return _BEFORE_SPACE.split(text)

    def _words(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def _letter_spellings(self) -> dict[int, str] | None:
        """Build a translation table for plain chunks, or None if per-letter mapping is unsafe."""
        letters = " " + "".join(filter(_PLAIN_CHUNK.fullmatch, map(chr, range(256))))
        table = {ord(letter): "".join(self._words(letter)) for letter in letters}
        preserves_words = self._words(f"{letters}.,") == [
            letters.translate(table),
            *self._words(".,"),
        ]
        return (
            table
            if preserves_words and all("<" in token for token in self._special)
            else None
        )

    def _encode_chunk(
        self, word_cache: _BoundedCache, fallback_cache: _BoundedCache, chunk: str
    ) -> bytes:
        if self._letters and (match := _PLAIN_CHUNK.fullmatch(chunk)):
            return (
                word_cache[match[1].translate(self._letters)] + fallback_cache[match[2]]
            )
        return fallback_cache[chunk]

    def _encode_any_chunk(self, word_cache: _BoundedCache, chunk: str) -> bytes:
        packed = []
        for part in self._special_pattern.split(chunk):
            if part in self._special:
                packed.append(struct.pack("<I", self._special[part]))
            else:
                packed += map(word_cache.__getitem__, self._words(part))
        return b"".join(packed)

    def _encode_word(self, word: str) -> bytes:
        symbols = map(self._ids.get, [*word[:-1], word[-1:] + self._word_end])
        ids = self._merges.apply([symbol for symbol in symbols if symbol is not None])
        return struct.pack(f"<{len(ids)}I", *ids)

    def _spellings(self, tokens: list[str | None]) -> pa.Array:
        if not self._spells_bytes:
            return pa.array(tokens, pa.string())
        # Visible Latin-1 characters map to their own byte; other bytes use U+0100 onwards.
        placeholders = map(chr, count(0x100))
        char_to_byte = {
            (
                chr(byte)
                if chr(byte).isprintable() and byte != 0x20
                else next(placeholders)
            ): byte
            for byte in range(256)
        }

        def token_to_bytes(token: str) -> bytes:
            return (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= {*token}
                else token.encode()
            )

        return pa.array(
            [token and token_to_bytes(token) for token in tokens], pa.binary()
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for each full ``text``. Null or empty text yields an empty array.

    Like the other transforms in this module, this runs row by row without a shuffle. Other
    columns pass through unless their names collide with an output column.
    """
    return docs.withColumn(
        "token_ids", make_text_udf(vocabulary.encoder(), "array<int>")("text")
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, skipping null and unknown ids."""

    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return rows.withColumn("decoded", F.arrow_udf(decode_batch, "string")("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, adding ``n_tokens``, ``packed_ids`` and ``decoded``.

    The ids are packed in the training shard format: little-endian unsigned 32-bit integers.
    """
    encode_batch = vocabulary.encoder()

    def round_trip_batch(texts: pa.Array) -> pa.StructArray:
        ids = encode_batch(texts)
        list_offsets = ids.offsets.to_numpy()
        flat_ids = ids.values.to_numpy()
        packed = pa.array(
            (flat_ids[a:b].tobytes() for a, b in pairwise(list_offsets)), pa.binary()
        )
        fields = [
            pa.array(np.diff(list_offsets), pa.int64()),
            packed,
            vocabulary.decode(ids),
        ]
        return pa.StructArray.from_arrays(fields, ["n_tokens", "packed_ids", "decoded"])

    return_type = "n_tokens long, packed_ids binary, decoded string"
    return with_struct_fields(
        docs, make_text_udf(round_trip_batch, return_type)("text")
    )
