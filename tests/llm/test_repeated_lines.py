"""Tests for line deduplication: which lines are dropped and which document retains them."""

from __future__ import annotations

from random import Random

from cairnway.llm.repeated_lines import remove_repeated_lines
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, create_documents_df
from tests.support import rows

BOILERPLATE_LINE = "This made-up notice is 40 letters long 😀"
RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept_text")


def test_deduplication_requires_forty_characters_and_five_documents(spark):
    short = BOILERPLATE_LINE[1:]
    rare = BOILERPLATE_LINE[::-1]
    texts = [f"{short}\n{BOILERPLATE_LINE}\n{rare}\n{rare}"] * 3
    texts += [
        f"{short}\n\t{BOILERPLATE_LINE.upper()} \r\n\n{rare}",
        f"{BOILERPLATE_LINE}\n{short}\n{BOILERPLATE_LINE}",
    ]
    assert rows(
        remove_repeated_lines(documents(spark, texts)).select(*RESULT_COLUMNS)
    ) == [
        *((doc_id, 4, 1, f"{short}\n{rare}\n{rare}") for doc_id in range(3)),
        (3, 4, 1, f"{short}\n\n{rare}"),
        (4, 3, 0, texts[4]),
    ]


def test_deduplication_matches_brute_force(spark, strategy):
    rng = Random(1)
    lines = [
        f"{prefix}{BOILERPLATE_LINE}{suffix}"
        for prefix in ("", " ", "É", "é", "\xa0")
        for suffix in ("", "\r")
    ]
    texts = ["\n".join(rng.choices([*lines, "", "short"], k=3)) for _ in range(30)]
    texts = ["\n".join([BOILERPLATE_LINE, "short"] * 50_000), *texts, *EDGE_CASE_TEXTS]
    result_df = remove_repeated_lines(documents(spark, texts)).select(*RESULT_COLUMNS)
    assert rows(result_df) == brute_force.deduplicate_lines(dict(enumerate(texts)))


def test_duplicate_rows_and_null_ids_count_as_one_document_each(spark):
    def get_modified_doc_ids(*ids: int | None) -> list[tuple]:
        docs_df = create_documents_df(
            spark,
            [*((doc_id, BOILERPLATE_LINE) for doc_id in ids), (1, "another text")],
        )
        return rows(
            remove_repeated_lines(docs_df).where("n_dropped > 0").select("doc_id")
        )

    assert get_modified_doc_ids(None, None, 1, 1, 2, 3) == []
    assert get_modified_doc_ids(None, 1, 1, 2, 3, 4, 4) == [
        (None,),
        (1,),
        (1,),
        (2,),
        (3,),
    ]
