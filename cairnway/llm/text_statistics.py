"""Text statistics for quality filtering, computed per row without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairnway.llm.columns import WORD_PATTERN, index_range, matches, once

SYMBOL = "[#*$%&|<>]"
CAPITAL = r"\p{Lu}"
REPEAT_WINDOW = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of six counts for a non-null text column.

    ``n_words`` counts words and ``word_chars`` their characters. ``n_symbols`` and ``n_capitals``
    count symbols and uppercase letters. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by a repeated trigram, including its
    first occurrence.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = once(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))

    def build_stats(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.size(matches(text, SYMBOL)),
            "n_capitals": F.size(matches(text, CAPITAL)),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return once(matches(text, WORD_PATTERN), build_stats)


def _count_repeated_words(words: Column) -> Column:
    ngram_hashes = F.transform(
        index_range(F.size(words) - REPEAT_WINDOW + 1),
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )

    def count_covered_words(ngrams: Column) -> Column:
        def is_dup(ngram: Column, index: Column) -> Column:
            preceding = F.get(ngrams, index - 1)
            following = F.get(ngrams, index + 1)
            return (ngram["hash"] == preceding["hash"]) | (
                ngram["hash"] == following["hash"]
            )

        def positions(ngram: Column) -> Column:
            return F.sequence(ngram["start"], ngram["start"] + REPEAT_WINDOW - 1)

        return F.size(
            F.array_distinct(
                F.flatten(F.transform(F.filter(ngrams, is_dup), positions))
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        indexed = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            once(F.sort_array(indexed), count_covered_words)
        )

    return once(ngram_hashes, count_from_hashes)
