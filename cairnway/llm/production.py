"""Production rules, thresholds, training labels and vocabulary for the queries and the pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.llm import bpe
from cairnway.llm.tables import read_table
from cairnway.llm.url_filter import ALLOW, BLOCK
from cairnway.operators.joins import LookupTable

VOCABULARY_FILE = "word_bpe_49k.json"

# Documents scoring at or above this threshold are classified as toxic.
TOXIC_SCORE = 0.3

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Curated URL rules as (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def url_rules(spark: SparkSession) -> DataFrame:
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules))
        .toDF("host", "path", "verdict")
    )


def held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled documents, excluding the holdout split."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return LookupTable(labels, ["doc_id"]).join(
        read_table(spark, data_dir, "documents")
    )


def vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MiB, unless the session already sets a limit.

    Both the JVM and Python hold copies of each batch, and Spark's default is eight times as large.
    """
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF, spark.conf.get(_ARROW_BATCH_BYTES_CONF, "8m")
    )
