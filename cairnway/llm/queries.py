"""Queries that run each corpus operator on a data directory with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.llm import bpe
from cairnway.llm.decontamination import find_contamination
from cairnway.llm.identifiers import IDENTIFIERS
from cairnway.llm.near_duplicates import near_duplicate_groups
from cairnway.llm.personal_data import sanitise
from cairnway.llm.production import (
    TOXIC_SCORE,
    held_out,
    limit_arrow_batch_size,
    training_documents,
    url_rules,
    vocabulary,
)
from cairnway.llm.quality_grades import fit_grader, grade_documents
from cairnway.llm.quality_rules import apply_quality_rules
from cairnway.llm.repeated_lines import remove_repeated_lines
from cairnway.llm.site_templates import extract_main_text
from cairnway.llm.tables import read_table, read_texts
from cairnway.llm.toxicity import fit_toxicity, score_toxicity
from cairnway.llm.url_filter import classify_urls


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts_df = extract_main_text(read_texts(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "n_template_blocks")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination, listing overlaps as ``item:start:end`` term offsets."""
    docs = read_texts(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        F.size("overlaps").cast("long").alias("n_overlaps"),
        _format_spans(F.col("overlaps"), "item_id").alias("overlaps"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the held-out labels."""
    limit_arrow_batch_size(spark)
    model = fit_toxicity(training_documents(spark, data_dir))
    return score_toxicity(read_texts(spark, data_dir, "documents"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the rules or a model trained on their decisions."""
    return classify_urls(read_table(spark, data_dir, "pages"), url_rules(spark)).select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII and sensitive terms as ``kind:start:end`` character offsets."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    identifier_spans = F.filter("spans", lambda span: span["kind"] != "term")
    return sanitise(read_texts(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(identifier.kind) for identifier in IDENTIFIERS),
        F.sha2(_format_spans(identifier_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind").alias("spans"),
        F.sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether its grade is likely to be at least 1.

    Training grades are 0 for low-quality text, 1 for toxic prose and 2 for non-toxic prose.
    """
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, 2 - F.col("toxic")
    )
    model = fit_grader(
        training_documents(spark, data_dir).withColumn("grade", grade), grades=3
    )
    return grade_documents(read_texts(spark, data_dir, "documents"), model).select(
        "doc_id", "expected_grade", "tail_probability", "kept"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    limit_arrow_batch_size(spark)
    return bpe.round_trip(
        read_texts(spark, data_dir, "documents"), vocabulary()
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers by language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(read_texts(spark, data_dir, "documents")).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.round("distance", 4).alias("distance"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    limit_arrow_batch_size(spark)
    return near_duplicate_groups(read_texts(spark, data_dir, "documents"))


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines removed from each document and hash the remaining text."""
    return remove_repeated_lines(read_texts(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def _format_spans(spans: Column, label: str) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s[label], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
