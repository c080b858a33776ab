"""Test that operators accept duplicate rows, null ids and extra columns of any name and type."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from random import Random

from pyspark.sql import functions as F

from cairnway.llm import bpe
from cairnway.llm.decontamination import find_contamination
from cairnway.llm.personal_data import sanitise
from cairnway.llm.production import vocabulary
from cairnway.llm.quality_grades import fit_grader, grade_documents
from cairnway.llm.quality_rules import apply_quality_rules
from cairnway.llm.repeated_lines import remove_repeated_lines
from cairnway.llm.site_templates import extract_main_text
from cairnway.llm.toxicity import fit_toxicity, score_toxicity
from cairnway.llm.url_filter import classify_urls
from tests.llm.support import (
    assert_extra_columns_unchanged,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Operators that preserve their input columns, each keyed by one of the columns it adds.
TRANSFORMS_BY_ADDED_COLUMN = {
    "kept_text": remove_repeated_lines,
    "overlaps": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", F.lit(1))
    ),
    "spans": sanitise,
    "score": lambda docs: score_toxicity(
        docs, fit_toxicity(docs.withColumn("toxic", docs.doc_id))
    ),
    "kept": lambda docs: grade_documents(
        docs, fit_grader(docs.withColumn("grade", docs[0]), 2)
    ),
    "decoded": lambda docs: bpe.round_trip(docs, vocabulary()),
    "verdict": lambda docs: classify_urls(docs, docs),
}


def test_operators_overwrite_output_columns_and_preserve_others(spark, strategy):
    text = generate_text(Random(1), 60)
    docs = create_documents_df(
        spark, [(0, text), (0, text), (1, None), (None, text), (None, None)]
    )
    docs = docs.withColumns(
        {"page_id": docs.doc_id, "url": docs.text, "html": docs.text}
    )
    docs = with_conflicting_columns(
        docs, *TRANSFORMS_BY_ADDED_COLUMN, "host", "path", "n_words"
    ).coalesce(1)

    def check_transform(added_column: str) -> None:
        result = TRANSFORMS_BY_ADDED_COLUMN[added_column](docs)
        assert_extra_columns_unchanged(result)
        assert [
            value == "extra" for (value,) in result.select(added_column).collect()
        ] == [False] * 5

    def count_output_rows(operator) -> int:
        return len(operator(docs).collect())

    with ThreadPoolExecutor(max_workers=5) as pool:
        row_counts = pool.map(
            count_output_rows, [apply_quality_rules, extract_main_text]
        )
        list(pool.map(check_transform, TRANSFORMS_BY_ADDED_COLUMN))
    assert list(row_counts) == [5, 5]
