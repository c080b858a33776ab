"""Deduplicate boilerplate lines across documents, such as licence notices and menus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.llm.columns import (
    WHITE_SPACE,
    ascii_lower,
    index_range,
    once,
    null_to_empty,
)
from cairnway.llm.findings import join_findings, row_key
from cairnway.operators.joins import lookup_join
from cairnway.sources.scratch import ScratchTable


def remove_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Deduplicate lines across ``docs``, adding ``n_lines``, ``n_dropped`` and ``kept_text``.

    Lines are split on line feeds and compared after trimming whitespace and lowercasing ASCII
    letters. A line of at least ``min_length`` characters found in at least ``min_documents``
    documents is removed from all but the one with the largest ``doc_id``, which keeps every
    occurrence. ``kept_text`` holds the remaining lines in their original order.

    Null or empty text counts as one empty line. Rows with the same ``doc_id`` count as one
    document, as do all rows with a null ID, which sorts lowest. Other columns pass through unless
    they share a name with an output column. Line digests are shuffled instead of the text.
    """
    with ScratchTable(_line_digests(docs, min_length)) as lines_df:
        repeated_df = (
            lines_df.select("digest", "row.doc_id")
            .distinct()
            .groupBy("digest")
            .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
            .where(F.col("documents") >= min_documents)
            .drop("documents")
        )
        dropped_df = (
            lookup_join(lines_df, repeated_df, ["digest"])
            .where(~F.col("row.doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("row")
            .agg(F.collect_set("position"))
        )
        return join_findings(docs, row_key(), dropped_df, _reassemble_text)


def _split_lines() -> Column:
    return F.split(null_to_empty("text"), "\n")


def _line_digests(docs: DataFrame, min_length: int) -> DataFrame:
    lines_df = docs.select(row_key().alias("row"), "text").select(
        "row", F.posexplode(_split_lines()).alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    return lines_df.where(F.length(trimmed) >= min_length).select(
        "row", "position", F.unhex(F.md5(once(trimmed, ascii_lower))).alias("digest")
    )


def _reassemble_text(dropped: Column) -> Column:
    def build_result(lines: Column) -> Column:
        kept_indices = F.array_except(index_range(F.size(lines)), dropped)
        kept_text = F.array_join(
            F.transform(kept_indices, lambda index: lines[index]), "\n"
        )
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
            F.coalesce(kept_text, null_to_empty("text")).alias("kept_text"),
        )

    return once(_split_lines(), build_result)
