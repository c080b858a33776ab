"""Tests for PII and quasi-identifier redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from cairnway.llm.identifiers import IDENTIFIERS, Identifier, find_mentions
from cairnway.llm.personal_data import sanitise
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_text,
)
from tests.support import rows

CARD_NUMBER = "4111 1111-1111 1111"


def test_pii_spans_match_brute_force(spark):
    rng = Random(1)
    fragments = [
        *"a_@@..-+ (😀\n",
        "1",
        "25",
        "256",
        "007",
        "+49 30",
        "1.2",
        "b.c",
        CARD_NUMBER,
        CARD_NUMBER[:-1],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.400.5.6.7.8",
        "0000000000001.2.3.4",
        f"{CARD_NUMBER} 1",
    ]
    texts += EDGE_CASE_TEXTS[1:-1]
    mentions_df = documents(spark, texts).select(
        "doc_id", find_mentions(F.col("text"), IDENTIFIERS)
    )
    spans = [
        [(m["kind"], m["start"], m["end"]) for m in mentions]
        for _, mentions in rows(mentions_df)
    ]
    assert spans == [brute_force.find_pii_spans(text) for text in texts]
    assert {kind for doc_spans in spans for kind, *_ in doc_spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_handles_long_character_runs_and_many_identifiers(spark):
    long_runs = [
        "x" * 300_000 + " @",
        "7" * 300_000,
        "7 " * 150_000,
        "+1" + " " * 300_000,
    ]
    texts = [*long_runs, "a@b" + ".c" * 100_000, "é 10.0.0.1, " * 5000]
    actual = rows(sanitise(documents(spark, texts)).select("doc_id", "sanitised"))
    assert [text for _, text in actual] == [*long_runs, "[EMAIL]", "é [IP], " * 5000]


def test_overlapping_identifiers_are_fully_redacted(spark):
    texts = ["😀 x@10.0.0.1.org, +1 10.20.30.40 end", f"{CARD_NUMBER}", None]
    actual = rows(sanitise(documents(spark, texts)).select("doc_id", "sanitised"))
    assert [text for _, text in actual] == [
        "😀 [EMAIL][IP], [PHONE][IP] end",
        "[CARD]",
        "",
    ]


def test_quasi_identifiers_are_generalised_or_removed(spark, strategy):
    rng = Random(2)
    background = [
        f"The harbour and the office. {generate_text(rng, 9)}" for _ in range(200)
    ]
    # Only "Harpist" shares a prefix with a common word, so only it can be generalised.
    identifying_texts = [
        f"The Harpist, Øyvika, ann@example.com, office {i}" for i in range(9)
    ]
    duplicates = ["The cellist: bob@example.com"] * 9
    distant_term_texts = [f"Organist {i} {'. ' * 60} eve@example.com" for i in range(9)]
    texts = [
        *identifying_texts,
        "Ask the harpist.",
        *duplicates,
        *distant_term_texts,
        *background,
    ]
    actual = dict(rows(sanitise(documents(spark, texts)).select("doc_id", "sanitised")))
    assert actual[0] == "The ha*, [REMOVED], [EMAIL], office 0"
    assert actual[9] == "Ask the ha*."
    assert actual[10] == "The cellist: [EMAIL]"
    assert actual[19] == f"[REMOVED] 0 {'. ' * 60} [EMAIL]"
    assert list(actual.values())[28:] == background


def test_redacts_terms_linked_to_identifiers_in_only_one_or_two_documents(spark):
    background = [f"The harbour office, day {i}" for i in range(1200)]
    shared_email_texts = [f"The harpist, ann@example.com, day {i}" for i in range(2)]
    texts = [
        "The office of Øyvika: bob@example.com",
        *shared_email_texts,
        "Of the harbour",
        *background,
    ]
    actual = rows(sanitise(documents(spark, texts)).select("doc_id", "sanitised"))
    assert [text for _, text in actual] == [
        "The office of [REMOVED]: [EMAIL]",
        "The ha*, [EMAIL], day 0",
        "The ha*, [EMAIL], day 1",
        *texts[3:],
    ]


def test_detects_quasi_identifiers_despite_distance_or_adjacent_matches(
    spark, strategy
):
    filler = "the harbour office " * 200
    email_texts = [f"Harpist {i} {filler} ann@example.com" for i in range(9)]
    card_texts = [f"Hatter {i}: {CARD_NUMBER}" for i in range(10, 19)]
    background = [f"The harbour office {i}" for i in range(200)]
    docs_df = documents(spark, [*email_texts, *card_texts, *background])
    assert [
        text for _, text in rows(sanitise(docs_df).select("doc_id", "sanitised"))
    ] == [
        *(f"ha* {i} {filler} [EMAIL]" for i in range(9)),
        *(f"ha* {i}: [CARD]" for i in range(10, 19)),
        *background,
    ]


def test_redacts_terms_for_each_partially_cooccurring_identifier(spark):
    shared_texts = [
        f"Harpist, hatter {i}: a@b.example c@b.example 10.0.0.1" for i in range(4)
    ]
    harpist_texts = [f"Harpist {i}: a@b.example 10.0.0.1" for i in range(4)]
    hatter_texts = [f"Hatter {i}: c@b.example" for i in range(4)]
    background = [f"The harbour {i} {i % 4}" for i in range(200)]
    docs_df = documents(
        spark, [*shared_texts, *harpist_texts, *hatter_texts, *background]
    )
    actual = dict(rows(sanitise(docs_df).select("doc_id", "sanitised")))
    assert actual[2] == "ha*, ha* 2: [EMAIL] [EMAIL] [IP]"


def test_supports_custom_identifiers_and_taxonomy(spark):
    texts = [f"Case {i}: lupus, takes zorbex" for i in range(4)]
    texts += [f"Case {i} takes a walk or paracetamol" for i in range(60)]
    taxonomy = F.create_map(*map(F.lit, ["zorbex", "a drug", "paracetamol", "a drug"]))
    docs_df = create_documents_df(spark, [(None, text) for text in texts])
    result_df = sanitise(
        docs_df, (Identifier("illness", "lupus"),), broader=lambda term: taxonomy[term]
    )
    [(*_, spans, sanitised)] = result_df.where(F.col("text") == texts[0]).collect()
    assert sanitised == "Case 0: [ILLNESS], takes a drug"
    assert spans == [("illness", 8, 13, "[ILLNESS]"), ("term", 21, 27, "a drug")]
