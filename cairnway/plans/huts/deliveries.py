"""Ingest CSV deliveries: validate records and upsert them into the stored catalogue.

``records`` are the raw string records returned by ``hut_csv.read_records``.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.payloads import HUT_MESSAGE_FIELDS, hut_payload
from cairnway.plans.huts.catalogue import HUT_KEY
from cairnway.schemas import HUT_SCHEMA, STORED_HUT_SCHEMA, extend_schema
from cairnway.sources.hut_csv import NUMERIC_FIELDS, cast_field, cast_fields
from cairnway.sources.stored import StoredTable

ACCEPTED = "ok"

_NON_KEY_FIELDS = [name for name in HUT_SCHEMA.names if name not in HUT_KEY]


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _any_null(columns: Iterable[str]) -> Column:
    return _any(F.col(name).isNull() for name in columns)


def verdict() -> Column:
    """Return a record's first validation error, or ``ok`` if it is valid."""
    cast_failures = (
        F.col(f.name).isNotNull() & cast_field(f).isNull() for f in NUMERIC_FIELDS
    )
    return (
        F.when(F.col("ragged_record").isNotNull(), "field_count")
        .when(_any(cast_failures), "bad_number")
        .when(_any_null(HUT_MESSAGE_FIELDS), "missing_required")
        .otherwise(ACCEPTED)
    )


class ValidationResult:
    """The ``accepted`` and ``quarantine`` tables. Each delivered record goes to exactly one.

    The quarantine keeps the raw strings so that records can be corrected and resubmitted. Files
    are identified by path, or by a ``long`` id if they are labelled uploads.
    """

    def __init__(
        self, spark: SparkSession, location: str, file_id_type: str = "string"
    ):
        string_fields = ", ".join(
            f"`{name}` string"
            for name in ("verdict", *HUT_SCHEMA.names, "ragged_record")
        )
        file_id = f"file_id {file_id_type}"
        self.accepted = StoredTable(
            spark, f"{location}/accepted", extend_schema(HUT_SCHEMA, file_id)
        )
        self.quarantine = StoredTable(
            spark, f"{location}/quarantine", f"{file_id}, {string_fields}"
        )

    def load(self, records: DataFrame, name: str) -> None:
        """Validate a batch and route its records to the two tables. Idempotent per ``name``."""
        validated = records.withColumn("verdict", verdict())
        is_valid = F.col("verdict") == ACCEPTED
        self.accepted.append(
            validated.where(is_valid).select("file_id", *cast_fields()), tag=name
        )
        self.quarantine.append(validated.where(~is_valid), tag=name)

    def account(self) -> DataFrame:
        """Count ``records`` by file and validation verdict."""
        accepted = self.accepted.read().select(
            "file_id", F.lit(ACCEPTED).alias("verdict")
        )
        records = accepted.union(self.quarantine.read().select("file_id", "verdict"))
        return records.groupBy("file_id", "verdict").agg(F.count("*").alias("records"))


def _union_versions(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Union stored rows with typed records. The ``sent`` sort key is null for stored rows."""
    delivery_order = F.struct("uploaded_at", "file_id", "position").alias("sent")
    return stored.select(*STORED_HUT_SCHEMA.names).unionByName(
        records.select(delivery_order, *cast_fields()), allowMissingColumns=True
    )


def _get_latest_per_source(versions: DataFrame, fields: list[str]) -> DataFrame:
    """Return ``fields`` of the latest ``stored`` row and ``delivered`` record per non-null key.

    A single aggregation replaces two deduplications and a full outer join, and combines
    duplicates map-side before the shuffle.
    """
    stored_order = F.when(F.col("sent").isNull(), F.struct("hut_id"))
    return (
        versions.where(~_any_null(HUT_KEY))
        .groupBy(*HUT_KEY)
        .agg(
            F.max("hut_id").alias("hut_id"),
            F.max_by(F.struct(*fields), stored_order).alias("stored"),
            F.max_by(F.struct(*fields), "sent").alias("delivered"),
        )
    )


def merged(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest record per key, falling back to the stored row with the highest id.

    Records are ordered by upload time, file and position. A hut keeps its stored ``hut_id``, and
    ``origin`` indicates which inputs contain its key. Rows with a null key column are dropped.
    """
    origin = (
        F.when(F.col("delivered").isNull(), "stored")
        .when(F.col("stored").isNull(), "delivered")
        .otherwise("both")
    )
    return (
        _get_latest_per_source(_union_versions(stored, records), _NON_KEY_FIELDS)
        .select(
            "*",
            origin.alias("origin"),
            F.coalesce("delivered", "stored").alias("winner"),
        )
        .select("*", "winner.*")
        .select(*STORED_HUT_SCHEMA.names, "origin")
    )


class Catalogue:
    """The stored catalogue, ``huts``, and a ``set_aside`` table for rows with a null key column."""

    def __init__(self, spark: SparkSession, location: str):
        self.huts = StoredTable(
            spark, f"{location}/huts", extend_schema(STORED_HUT_SCHEMA, "origin string")
        )
        self.set_aside = StoredTable(spark, f"{location}/set_aside", STORED_HUT_SCHEMA)

    def upsert(
        self, records: DataFrame, name: str, initial: DataFrame | None = None
    ) -> None:
        """Upsert a named batch of records. Reapplying it leaves all hut fields unchanged.

        ``initial`` seeds the catalogue if the table has not been written yet.
        """
        self.huts.recover()
        stored = self.huts.read() if initial is None or self.huts.exists() else initial
        self.set_aside.append(
            _union_versions(stored, records).where(_any_null(HUT_KEY)), tag=name
        )
        self.huts.replace(merged(stored, records))


def detect_changes(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return delivered huts that are new or changed status, each with its message ``value``."""
    is_new = F.col("stored").isNull()
    return (
        _get_latest_per_source(_union_versions(stored, records), ["status"])
        .where(
            F.col("delivered").isNotNull()
            & ~F.col("delivered").eqNullSafe(F.col("stored"))
        )
        .withColumn("status", F.col("delivered.status"))
        .select(
            *HUT_KEY,
            F.when(is_new, "new").otherwise("status").alias("change"),
            F.col("stored.status").alias("old_status"),
            F.col("status").alias("new_status"),
            hut_payload().alias("value"),
        )
    )
