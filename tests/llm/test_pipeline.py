"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from __future__ import annotations

from random import Random

import corpus_pipeline
from tests.llm.support import generate_text, write_corpus
from tests.support import rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = Random(1)
    boilerplate = generate_text(rng, 200)
    benchmark_text = generate_text(rng, 20)
    original = generate_text(rng, 100)
    clean = {doc_id: generate_text(rng, 30) for doc_id in range(100, 200)}
    # The insult is synthetic test data.
    toxic = {
        doc_id: f"{generate_text(rng, 30)} numbskull" for doc_id in range(200, 240)
    }
    stories = {doc_id: generate_text(rng, 12) for doc_id in range(10, 15)}
    texts = (
        clean
        | toxic
        | {doc_id: f"{story}\n{boilerplate}" for doc_id, story in stories.items()}
    )
    texts |= {
        0: f"{original} numbskull",
        1: original,
        2: f"{original} again",
        3: f"Quoted: {benchmark_text}",
    }
    texts |= {4: None, 5: ""}
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, None, len(text or ""))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, 1, int(doc_id in toxic)) for doc_id in clean | toxic],
        benchmark=[(1, benchmark_text)],
    )

    stage_inputs = []

    def spy_on_stage(stage):
        def run_stage(spark, docs, sf_dir):
            stage_inputs.append((docs.columns, docs.count()))
            return stage(spark, docs, sf_dir)

        return run_stage

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    result_df = corpus_pipeline.run(spark, data_dir)

    assert stage_inputs == [
        (corpus_pipeline.COLUMNS, count) for count in (151, 110, 110, 109, 108)
    ]
    expected = clean | stories | {doc_id: texts[doc_id] for doc_id in (1, 4, 5, 14)}
    assert rows(
        result_df.selectExpr("doc_id", "text", "n_chars", "n_tokens > 0")
    ) == rows(
        (doc_id, text, len(text or ""), bool(text)) for doc_id, text in expected.items()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result_df.isEmpty() and result_df.columns[-3:] == [
        "n_tokens",
        "packed_ids",
        "decoded",
    ]
