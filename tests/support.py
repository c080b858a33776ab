"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from importlib import import_module
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cairnway import registry, schemas, settings
from cairnway.sources.files import Folder
from cairnway.sources.tables import TABLES, table_location

BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)
NAN, INF = math.nan, math.inf
METRES_PER_DEGREE = math.radians(6_371_000)

QUERIES = registry.get_all_queries()
SQL_BY_QUERY = {
    name: statement
    for package in registry.PACKAGES
    for name in registry.discover_queries(package)
    if (statement := getattr(import_module(f"{package}.sql"), name.upper(), None))
}


def timestamp_at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``BASE_TIME``, the start of all synthetic data."""
    return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)


def metres_to_degrees(metres: float) -> float:
    """Convert metres to degrees of latitude, or of longitude at the equator."""
    return metres / METRES_PER_DEGREE


def metres(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    """Return the great-circle distance in metres, using the angle between two unit vectors."""

    def to_unit_vector(lat: float, lon: float) -> list[float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return [
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        ]

    a = to_unit_vector(*point_a)
    b = to_unit_vector(*point_b)
    return 2 * 6_371_000 * math.atan2(math.dist(a, b), math.dist(a, [-x for x in b]))


@contextmanager
def limits(spark: SparkSession, **values: int) -> Iterator[None]:
    """Temporarily override ``cairnway.settings`` values in the Spark config."""
    overrides = {
        getattr(settings, name.upper()).key: value for name, value in values.items()
    }
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def _to_arrow_table(schema: StructType, records: Iterable[dict | tuple]) -> pa.Table:
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, records: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def make_reading(
    vehicle: str | None, second: float | None, **overrides: object
) -> dict:
    """Build a valid reading with no ingestion delay, then apply ``overrides``."""
    defaults = {"latitude": 40.0, "longitude": -105.0, "speed": 36.0, "heading": 0.0}
    timestamps = {
        "timestamp": timestamp_at(second),
        "received_at": timestamp_at(second or 0),
    }
    return {"vehicle": vehicle, **defaults, **timestamps, **overrides}


def with_sequential_ids(id_column: str, records: Iterable[dict]) -> list[dict]:
    return [
        {id_column: record_id, **record} for record_id, record in enumerate(records, 1)
    ]


def readings(spark: SparkSession, *records: dict) -> DataFrame:
    """Create a DataFrame of readings with IDs starting at 1."""
    return table(
        spark, schemas.READING_SCHEMA, with_sequential_ids("reading_id", records)
    )


def huts(spark: SparkSession, *records: dict) -> DataFrame:
    """Create a DataFrame of stored huts with IDs starting at 1."""
    return table(
        spark, schemas.STORED_HUT_SCHEMA, with_sequential_ids("hut_id", records)
    )


def message(value: str | dict | None, second: float = 0) -> dict:
    """Build a message whose payload is raw text or a JSON-encoded reading."""
    if isinstance(value, dict):
        event = {name: value[name] for name in schemas.GPS_EVENT_SCHEMA.names}
        value = json.dumps(event, default=datetime.isoformat)
    payload = None if value is None else value.encode()
    return {"value": payload, "topic_partition": 0, "received_at": timestamp_at(second)}


def messages(spark: SparkSession, *values: str | dict | None) -> DataFrame:
    """Create a DataFrame of messages received one second apart, with IDs starting at 1."""
    records = (message(value, second) for second, value in enumerate(values))
    return table(
        spark, schemas.MESSAGE_SCHEMA, with_sequential_ids("message_id", records)
    )


def write_tables(data_dir: Path, **records: Iterable[dict | tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, records.get(name, ())),
            table_location(str(data_dir), name),
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            # Load into memory: Parquet statistics omit NaN, which would break predicate pushdown.
            conn.register("source", pq.read_table(table_location(data_dir, name)))
            conn.execute(f"CREATE TABLE {name} AS FROM source")
        return pa.table(conn.sql(statement))


def rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(_values(column) for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def _values(column: pa.ChunkedArray) -> list:
    is_timestamp = pa.types.is_timestamp(column.type)
    return (
        column.cast(pa.timestamp("us", "UTC")) if is_timestamp else column
    ).to_pylist()


def _sort_key(row: tuple) -> tuple:
    """Order by non-float values first, so that floating-point error cannot reorder rows."""
    exact_keys = [(0, 0) if v is None or isinstance(v, float) else (1, v) for v in row]
    float_keys = [
        (1, 0) if v != v else (2, round(v, 6)) for v in row if isinstance(v, float)
    ]
    return exact_keys, [v is None for v in row], float_keys


def assert_rows(
    actual: DataFrame, expected: pa.Table | Iterable[tuple], within: float = 1e-8
) -> None:
    """Assert that the rows match in any order, allowing for floating-point error."""

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return (a != a and b != b) or math.isclose(
                a, b, rel_tol=1e-11, abs_tol=within
            )
        return a == b

    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(spark: SparkSession, data_dir: str, name: str) -> int:
    """Assert that a query's columns and rows match its reference SQL, and return the row count."""
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, SQL_BY_QUERY[name])
    assert result_df.columns == expected.column_names
    assert_rows(result_df, expected)
    return expected.num_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopped_at_move(number: int) -> Iterator[None]:
    """Inject a failure just before the nth file or folder move and expect the job to raise it."""
    original_move = Folder.move
    call_counter = count(1)

    def move_or_fail(folder: Folder, name: str, new_name: str) -> None:
        if next(call_counter) == number:
            raise InterruptedError("power cut")
        original_move(folder, name, new_name)

    with patch.object(Folder, "move", move_or_fail), pytest.raises(InterruptedError):
        yield


def capture_executed_plans(spark: SparkSession, job: Callable[[], object]) -> list[str]:
    """Run ``job`` and return the plan of every DataFrame it writes, checkpoints or collects."""
    df_class, plans = type(spark.range(0)), []

    def with_plan_capture(action: Callable) -> Callable:
        def explain_and_run(df: DataFrame):
            with redirect_stdout(StringIO()) as buffer:
                df.explain("formatted")
            plans.append(buffer.getvalue())
            return action(df)

        return explain_and_run

    action_names = ("checkpoint", "collect", "toArrow")
    actions = {
        name: with_plan_capture(getattr(df_class, name)) for name in action_names
    }
    with patch.multiple(
        df_class, write=property(with_plan_capture(df_class.write.fget)), **actions
    ):
        job()
    return plans


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate losing an executor by dropping its shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(False)
