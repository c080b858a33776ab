"""Helpers for generating synthetic text and small test corpora."""

from __future__ import annotations

import string
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cairnway.llm.tables import TABLES
from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t\v\f\r\n \n",
    "one",
    "two words joined",
    "ÀÉİΣ ß ǅ 😀 e\u0301 \x00 \x1f \ufeff",
    "x" * 20_000,
]

# Column names that the operators use internally, plus names that need special handling to reference.
CONFLICTING_COLUMN_NAMES = """
    row key finding record column_0 _salt _parts _table_key position line digest terms seed node
    group weight cohort vector label rank size blocks template own kept_rows a.b
""".split()


def generate_words(rng: Random, count: int) -> list[str]:
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


_VOCABULARY = generate_words(Random(0), 400)


def generate_text(rng: Random, num_words: int) -> str:
    """Generate random sentences from a small vocabulary."""
    words = rng.choices(_VOCABULARY, k=num_words)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def documents(spark: SparkSession, texts: dict | Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with a fixed language and source. Ids default to 0, 1, 2, etc."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_documents_df(spark, pairs)


def create_documents_df(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, allowing duplicates."""
    records = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs]
    return table(spark, TABLES["documents"], records)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    extra_columns = {
        name: F.lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
    }
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("a"), F.lit(1))})


def assert_extra_columns_unchanged(result: DataFrame) -> None:
    extras = result.select(*(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES))
    assert {value for row in extras.collect() for value in row} == {"extra"}


def write_corpus(output_dir: Path, **records_by_table: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for table_name, ddl in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        row_dicts = [
            dict(zip(schema.names, record))
            for record in records_by_table.get(table_name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
