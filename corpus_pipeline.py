"""From raw documents to token ids: drop toxic ones, repeated lines, near duplicates and test data.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages but the last return exactly the columns of ``documents``. Null or empty text passes through
every stage unchanged and yields no tokens, duplicate rows are deduplicated, and empty input
produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.llm import bpe
from cairnway.llm.decontamination import find_contamination
from cairnway.llm.near_duplicates import drop_near_duplicates
from cairnway.llm.production import (
    TOXIC_SCORE,
    limit_arrow_batch_size,
    training_documents,
    vocabulary,
)
from cairnway.llm.repeated_lines import remove_repeated_lines
from cairnway.llm.tables import read_table, read_texts
from cairnway.llm.toxicity import fit_toxicity, score_toxicity
from cairnway.session import build_session
from cairnway.sources.scratch import ScratchTable

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labels in ``sf_dir``."""
    limit_arrow_batch_size(spark)
    model = fit_toxicity(training_documents(spark, sf_dir))
    scored = score_toxicity(docs.select(COLUMNS), model)
    return scored.where(F.col("score") < TOXIC_SCORE).select(COLUMNS)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across many documents. Documents left empty are retained."""
    has_dropped_lines = F.col("n_dropped") > 0
    updated_columns = {
        "text": F.when(has_dropped_lines, F.col("kept_text")).otherwise(F.col("text")),
        "n_chars": F.when(has_dropped_lines, F.length("kept_text")).otherwise(
            F.col("n_chars")
        ),
    }
    return (
        remove_repeated_lines(docs.select(COLUMNS))
        .withColumns(updated_columns)
        .select(COLUMNS)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(COLUMNS))


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table in ``sf_dir``."""
    flagged = find_contamination(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.where(~F.col("contaminated")).select(COLUMNS)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, adding ``n_tokens``, ``packed_ids`` and the ``decoded`` text."""
    limit_arrow_batch_size(spark)
    return bpe.round_trip(docs.select(COLUMNS), vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("bpe", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage, so losing an executor only
    recomputes part of one stage. Each intermediate output is deleted once the next is complete.
    """
    (_, first_stage), *remaining_stages = STAGES
    stage_output = ScratchTable(
        first_stage(spark, read_texts(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        with stage_output as docs:
            stage_output = ScratchTable(stage(spark, docs, sf_dir))
    return stage_output.keep()


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
