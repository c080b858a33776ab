"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed is a mask such as ``##--#-#--##`` applied to consecutive terms. Only terms at ``#``
positions are hashed, so a substitution at a ``-`` position does not change the hash. Documents and
benchmark items are joined on these hashes, and each hit is then verified by comparing the
surrounding terms (Kucherov, Noé and Roytberg, "Multiseed lossless filtration", 2005).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.llm.columns import index_range, once, null_to_empty, terms
from cairnway.llm.findings import join_findings, row_key
from cairnway.operators.joins import lookup_join


def _hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for overlaps of ``window`` aligned terms with up to ``substitutions`` mismatches.

    The masks must be lossless: for any set of substituted positions, at least one must still match.
    """

    masks: tuple[str, ...] = ("######", "##--#-#--##")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if not all(mask[:1] == mask[-1:] == "#" for mask in self.masks):
            raise ValueError("a mask must begin and end with #")
        placements = [
            {start + offset for offset in _hashed_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {substituted}"
                )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add a ``contaminated`` flag and the ``overlaps`` with ``benchmark`` items to ``docs``.

    Each overlap has the ``item_id``, ``start`` and exclusive ``end`` term offsets in the document,
    and the number of ``matches`` in that span. Case and punctuation are ignored. Items with fewer
    terms than an overlap requires must match in full. Items shorter than every mask could occur
    by chance and never match.

    Null and empty texts never match. Null ids are treated as regular ids, duplicate documents each
    get a result, and benchmark items are deduplicated. Other columns pass through unless their
    names collide with an output column.
    """
    items = benchmark.select(
        F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item"),
        _term_hashes().alias("terms"),
    ).distinct()
    seed_index = _seed_hashes(items, "item", seeds).withColumnRenamed(
        "position", "item_position"
    )
    tokenized = docs.select(row_key().alias("row"), _term_hashes().alias("terms"))
    hits = lookup_join(_seed_hashes(tokenized, "row", seeds), seed_index, ["seed"])

    shift = (F.col("position") - F.col("item_position")).alias("shift")
    alignments = (
        hits.groupBy("row", "item", shift)
        .agg(
            F.min("item_position").alias("first_hit"),
            F.max("item_position").alias("last_hit"),
        )
        .groupBy("row", "item")
        .agg(
            F.collect_list(F.struct("shift", "first_hit", "last_hit")).alias(
                "alignments"
            )
        )
    )
    candidates = (
        lookup_join(alignments, items, ["item"])
        .groupBy("row")
        .agg(F.collect_list(F.struct("item.item_id", "terms", "alignments")))
    )
    return join_findings(
        docs,
        row_key(),
        candidates,
        lambda finding: _contamination_result(finding, seeds),
    )


def _term_hashes() -> Column:
    return F.transform(terms(null_to_empty("text")), lambda term: F.xxhash64(term))


def _seed_hashes(tokenized: DataFrame, key_col: str, seeds: SpacedSeeds) -> DataFrame:
    """Emit one ``seed`` hash per mask at each ``position`` where the mask fits."""
    hashes = F.col("terms")
    position = F.col("position")
    positions = index_range(F.size(hashes) - min(map(len, seeds.masks)) + 1)
    mask_hashes = [
        F.when(
            position + len(mask) <= F.size(hashes),
            F.xxhash64(
                F.lit(mask_index),
                *(hashes[position + i] for i in _hashed_offsets(mask)),
            ),
        )
        for mask_index, mask in enumerate(seeds.masks)
    ]
    return (
        tokenized.select(key_col, "terms", F.explode(positions).alias("position"))
        .select(key_col, "position", F.explode(F.array(*mask_hashes)).alias("seed"))
        .where(F.col("seed").isNotNull())
    )


def _contamination_result(candidates: Column, seeds: SpacedSeeds) -> Column:
    def verify_candidates(doc_terms: Column) -> Column:
        def verify_item(item: Column) -> Column:
            return F.transform(
                item["alignments"],
                lambda alignment: _overlap_span(doc_terms, item, alignment, seeds),
            )

        return F.sort_array(
            F.filter(F.flatten(F.transform(candidates, verify_item)), F.isnotnull)
        )

    overlaps = F.when(
        candidates.isNotNull(), once(_term_hashes(), verify_candidates)
    ).otherwise(F.array())
    return once(
        overlaps,
        lambda spans: F.struct(
            (F.size(spans) > 0).alias("contaminated"), spans.alias("overlaps")
        ),
    )


def _overlap_span(
    doc_terms: Column, item: Column, alignment: Column, seeds: SpacedSeeds
) -> Column:
    """Return the span covering all windows near the hits with enough matching terms, or null."""
    item_terms = item["terms"]
    shift = alignment["shift"]
    min_matches = F.least(F.lit(seeds.window - seeds.substitutions), F.size(item_terms))
    search_range = F.sequence(
        alignment["first_hit"] - seeds.window, alignment["last_hit"] + seeds.window
    )
    match_positions = F.filter(
        search_range, lambda i: F.get(item_terms, i) == F.get(doc_terms, i + shift)
    )

    def find_span(positions: Column) -> Column:
        def build_overlap(window_starts: Column) -> Column:
            first = F.array_min(window_starts)
            last = F.array_max(window_starts) + min_matches - 1
            overlap = F.struct(
                item["item_id"].alias("item_id"),
                (positions[first] + shift).alias("start"),
                (positions[last] + shift + 1).alias("end"),
                (last - first + 1).alias("matches"),
            )
            return F.when(F.size(window_starts) > 0, overlap)

        def is_window_start(index: Column) -> Column:
            return positions[index + min_matches - 1] - positions[index] < seeds.window

        return once(
            F.filter(index_range(F.size(positions) - min_matches + 1), is_window_start),
            build_overlap,
        )

    return once(match_positions, find_span)
