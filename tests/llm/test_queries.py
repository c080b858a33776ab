"""Tests for the corpus queries on sample, edge-case and empty tables."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cairnway import registry
from cairnway.llm import production, sql
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, read_column_by_id, write_corpus
from tests.support import capture_executed_plans, simulate_executor_loss, rows

QUERIES = registry.discover_queries("cairnway.llm")
PAGE_QUERIES = {"page_texts", "url_verdicts"}
NATIVE_QUERIES = [
    "benchmark_overlaps",
    "personal_data_spans",
    "quality_verdicts",
    "line_deduplication",
]


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    texts = list(enumerate(EDGE_CASE_TEXTS * 6))
    edge_case_tables = {
        "documents": texts,
        "pages": [(page_id, text, text) for page_id, text in texts],
        "benchmark": [(None, text) for text in EDGE_CASE_TEXTS],
        "labels": [(i, [0, 1, None][i % 3], [None, 1][i % 2]) for i in range(99)],
    }
    return {
        "sample": f"{data_root}/sf0.01",
        "odd": write_corpus(tmp_path_factory.mktemp("odd"), **edge_case_tables),
        "empty": write_corpus(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def result(spark, folders) -> Iterator[Callable[[str, str], pa.Table]]:
    """Yield a cached result lookup. The first call for a dataset runs all queries concurrently."""
    futures = {}

    def run_query(name: str, tables: str) -> pa.Table:
        arrow_table = QUERIES[name](spark.newSession(), folders[tables]).toArrow()
        return arrow_table.sort_by(arrow_table.column_names[0])

    def get_result(name: str, tables: str = "sample") -> pa.Table:
        if (name, tables) not in futures:
            futures.update(
                {
                    (query, tables): pool.submit(run_query, query, tables)
                    for query in QUERIES
                }
            )
        return futures[name, tables].result()

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield get_result


@pytest.fixture(scope="module")
def texts(folders) -> dict[int, str]:
    return read_column_by_id(folders["sample"], "documents", "text")


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_returns_one_row_per_input_with_consistent_types(result, folders, name, tables):
    source = ("pages", "url") if name in PAGE_QUERIES else ("documents", "text")
    assert result(name, tables)[0].to_pylist() == sorted(
        read_column_by_id(folders[tables], *source)
    )
    assert result(name, tables).schema.types == result(name).schema.types


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    ("name", "statement"),
    [
        pytest.param("line_deduplication", sql.LINE_DEDUPLICATION, id="lines"),
        pytest.param("near_duplicates", sql.NEAR_DUPLICATES, id="near_duplicates"),
        pytest.param("quality_verdicts", sql.TEXT_STATISTICS, id="statistics"),
    ],
)
def test_matches_reference_sql(result, folders, name, statement, tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folders[tables]}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(conn.sql(statement))
    assert rows(result(name, tables).select(expected.column_names)) == rows(expected)


@pytest.mark.parametrize("name", NATIVE_QUERIES)
def test_native_queries_avoid_python_udfs_and_cross_joins(spark, data_root, name):
    plans = capture_executed_plans(
        spark, lambda: QUERIES[name](spark, f"{data_root}/sf0.001").collect()
    )
    assert len(plans) > 2
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_results_are_unaffected_by_executor_loss(spark, result, folders):
    def run_query(name: str) -> list[tuple]:
        return rows(QUERIES[name](spark.newSession(), folders["sample"]))

    expected = {
        name: rows(result(name))
        for name in ("near_duplicates", "page_texts", *NATIVE_QUERIES)
    }
    with ThreadPoolExecutor(len(expected)) as pool:
        futures = {name: pool.submit(run_query, name) for name in expected}
        for _ in range(30):
            wait(futures.values(), timeout=0.5)
            simulate_executor_loss(spark)
    assert {name: future.result() for name, future in futures.items()} == expected


def test_extracts_article_text_from_pages(result, folders):
    pages = read_column_by_id(folders["sample"], "pages", "html")
    for row in result("page_texts").to_pylist():
        expected = brute_force.extract_article_text(pages[row["page_id"]])
        assert (row["text"], row["n_chars"]) == (expected, len(expected))


def test_flags_benchmark_overlaps_as_contaminated(result, folders, texts):
    items = read_column_by_id(folders["sample"], "benchmark", "text")
    for row in result("benchmark_overlaps").to_pylist():
        text, matched_ids = texts[row["doc_id"]], re.findall(
            r"(\d+):\d+:\d+", row["overlaps"]
        )
        assert (
            row["contaminated"]
            == bool(matched_ids)
            >= any(item in text for item in items.values())
        )
        assert all(
            brute_force.overlaps(text, items[int(item_id)]) for item_id in matched_ids
        )


def test_pii_spans_match_brute_force(result, texts):
    for row in result("personal_data_spans").to_pylist():
        spans = brute_force.find_pii_spans(texts[row["doc_id"]])
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row["base_sha256"] == sha256(serialised.encode()).hexdigest()
        assert row["spans"].startswith(serialised) and row[
            "n_card"
        ] == serialised.count("card")


def test_token_digests_match_tokenizers_library(result, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{production.VOCABULARY_FILE}"
    )
    for doc_id, *actual in rows(result("token_digests")):
        ids = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        assert actual == [
            len(ids),
            *(sha256(payload).hexdigest() for payload in payloads),
        ]


@pytest.mark.parametrize(
    ("name", "verdict", "label"),
    [("toxicity_scores", "predicted", "toxic"), ("quality_grades", "kept", "quality")],
)
def test_held_out_recall_is_high_for_both_classes(
    result, folders, name, verdict, label
):
    labels = read_column_by_id(folders["sample"], "labels", label)
    predictions = dict(rows(result(name).select(["doc_id", verdict])))
    held_out_ids = [doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 4 == 2]
    for target in (0, 1):
        assert (
            np.mean(
                [predictions[i] == target for i in held_out_ids if labels[i] == target]
            )
            > 0.9
        )


def test_outliers_match_low_quality_labels_among_texts_passing_base_rules(
    result, folders
):
    labels = read_column_by_id(folders["sample"], "labels", "quality")
    verdicts = rows(
        result("quality_verdicts").select(["doc_id", "base_failed", "kept"])
    )
    assert not any(failed and is_kept for _, failed, is_kept in verdicts)
    for target in (0, 1):
        kept_flags = [
            is_kept
            for i, failed, is_kept in verdicts
            if labels.get(i) == target and not failed
        ]
        assert np.mean(kept_flags) == pytest.approx(target, abs=0.03)


def test_url_model_predictions_agree_with_rules(result):
    matched_rows = [row for row in result("url_verdicts").to_pylist() if row["rule"]]
    assert {row["rule"] for row in matched_rows} == {
        host + path for host, path, _ in production.URL_RULES
    }
    agreements = [
        (row["block_probability"] > 0.5) == (row["verdict"] == "block")
        for row in matched_rows
    ]
    assert np.mean(agreements) > 0.95
