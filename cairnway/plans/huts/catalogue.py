"""Hut catalogue filters and reports. Strings are compared exactly, and nulls never match."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.schemas import HUT_SCHEMA
from cairnway.sources.hut_csv import NUMERIC_FIELDS

log = logging.getLogger(__name__)

# The status of a hut that is in service, and the states that the report lists.
ENABLED = "T"
REPORT_STATES = (
    "Washington",
    "Colorado",
    "California",
    "Oregon",
    "Wyoming",
    "Montana",
    "New Mexico",
)

# Natural key of a hut in files and messages, which have no id.
HUT_KEY = ("system", "name", "state")

WHITE_SPACE = r"[ \t\r\n]"


def is_enabled() -> Column:
    return F.col("status") == ENABLED


def enabled(huts: DataFrame, *, cache: bool = False) -> DataFrame:
    """Return the huts in service. Set ``cache`` to reuse the result across several queries."""
    enabled_huts = huts.where(is_enabled())
    return enabled_huts.cache() if cache else enabled_huts


def filter_by_states(huts: DataFrame, *states: str) -> DataFrame:
    return huts.where(F.col("state").isin(*states))


def deduplicate_by_id(huts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``hut_id`` and ``columns``, dropping exact duplicates caused by repeated loads."""
    return huts.select("hut_id", *columns).distinct()


def build_report(huts: DataFrame, states: Sequence[str] = REPORT_STATES) -> DataFrame:
    """Return a ``hut_count`` per ``metric``: all huts, enabled huts, and enabled huts per state.

    All the counts come from one scan of two columns. A state without huts reports 0.
    """
    counts = {
        "total": F.count("*"),
        "enabled": F.count_if(is_enabled()),
        **_enabled_counts_by_state(states),
    }
    return _aggregate_counts_to_rows(huts, counts, "metric")


def state_counts(huts: DataFrame, states: Sequence[str] = REPORT_STATES) -> DataFrame:
    """Return the ``hut_count`` of enabled huts in each listed ``state``, or 0 if it has none."""
    return _aggregate_counts_to_rows(huts, _enabled_counts_by_state(states), "state")


def _enabled_counts_by_state(states: Sequence[str]) -> dict[str, Column]:
    return {
        state: F.count_if(is_enabled() & (F.col("state") == state)) for state in states
    }


def _aggregate_counts_to_rows(
    huts: DataFrame, counts: dict[str, Column], label: str
) -> DataFrame:
    rows = (
        F.struct(F.lit(name).alias(label), n.alias("hut_count"))
        for name, n in counts.items()
    )
    return huts.agg(F.array(*rows).alias("counts")).select(F.inline("counts"))


def log_report_counts(counts: DataFrame) -> None:
    """Collect and log the small result of ``build_report``."""
    for metric, hut_count in counts.collect():
        log.info("%s huts: %d", metric, hut_count)


def compute_capacity_rollup(huts: DataFrame) -> DataFrame:
    """Roll up hut counts, beds and mean elevation per state and operator, per state, and overall.

    ``level`` distinguishes a subtotal from a group whose state or operator is null. Only enabled
    huts with a positive capacity contribute beds.
    """
    huts = deduplicate_by_id(huts, "state", "system", "status", "capacity", "elevation")
    beds = F.when(is_enabled() & (F.col("capacity") > 0), F.col("capacity")).otherwise(
        0
    )
    level = (
        F.when(F.grouping("state") == 1, "all")
        .when(F.grouping("system") == 1, "state")
        .otherwise("system")
    )
    measures = ["huts", "enabled_huts", "enabled_beds", "avg_elevation"]
    # A rollup of empty input has no grand total, so add an all-null row that affects no measure.
    placeholder_row = huts.sparkSession.range(1).select()
    return (
        huts.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("state", "system")
        .agg(
            level.alias("level"),
            F.count("hut_id").alias("huts"),
            F.count_if(is_enabled()).alias("enabled_huts"),
            F.sum(beds).alias("enabled_beds"),
            F.avg("elevation").alias("avg_elevation"),
        )
        .where((F.col("huts") > 0) | (F.col("level") == "all"))
        .select("level", "state", "system", *measures)
    )


def compute_field_completeness(huts: DataFrame) -> DataFrame:
    """Count null, blank and distinct values for each hut field, by state."""
    # Add 0 so that -0.0 and 0.0 cast to the same string.
    numeric_casts = {
        field.name: (F.col(field.name) + 0).cast("string") for field in NUMERIC_FIELDS
    }
    string_df = deduplicate_by_id(huts, *HUT_SCHEMA.names).withColumns(
        {**numeric_casts, "group": F.col("state")}
    )
    unpivoted = string_df.unpivot("group", HUT_SCHEMA.names, "field", "value")
    value = F.col("value")
    huts_with_value = F.col("count")

    def count_huts_where(condition: Column) -> Column:
        return F.sum(F.when(condition, huts_with_value).otherwise(0))

    return (
        unpivoted.groupBy("group", "field", "value")
        .count()
        .groupBy(F.col("group").alias("state"), "field")
        .agg(
            F.sum(huts_with_value).alias("huts"),
            count_huts_where(value.isNull()).alias("null_count"),
            count_huts_where(value.rlike(rf"\A{WHITE_SPACE}*\z")).alias("blank_count"),
            F.count(value).alias("distinct_count"),
        )
    )
