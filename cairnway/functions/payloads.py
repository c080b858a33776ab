"""Encoding and decoding of pipe-delimited hut messages and JSON GPS events."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.values import expand_struct, holds, once
from cairnway.schemas import GPS_EVENT_SCHEMA
from cairnway.settings import MOST_EPOCH_SECONDS

# Hut message format: field order, delimiter and null placeholder.
HUT_MESSAGE_FIELDS = ("status", "system", "name", "state")
SEPARATOR = "|"
NULL_PLACEHOLDER = "null"

# Schema used to parse JSON GPS messages.
GPS_JSON_FIELDS = """
    vehicle string, latitude double, longitude double, speed double, heading double,
    timestamp string
"""

# Matches the start of a non-string JSON value.
_MAYBE_NON_STRING_PATTERN = r"\A(?:[-\d{\[]|true|false)"

# The output timestamp format, the ISO-8601 timestamps that Spark casts directly, and the wider
# set of accepted variants, which may omit separators or seconds, or use a decimal comma.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSxxx"
_FULL_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-][\d:]++)\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d++))?)?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def cast_messages_to_string(messages_df: DataFrame) -> DataFrame:
    """Select only ``key`` and ``value``, cast to UTF-8 strings."""
    return messages_df.select(
        F.col("key").cast("string"), F.col("value").cast("string")
    )


def to_keyless_messages(df: DataFrame, value: Column) -> DataFrame:
    """Build one message per row, with a null key to distribute messages across all partitions."""
    return df.select(F.lit(None).cast("string").alias("key"), value.alias("value"))


def hut_payload() -> Column:
    """Serialise a hut message. Fields are not escaped, so a pipe in a name adds an extra field."""
    fields = (F.coalesce(name, F.lit(NULL_PLACEHOLDER)) for name in HUT_MESSAGE_FIELDS)
    return F.concat_ws(SEPARATOR, *fields)


def decode_huts(messages_df: DataFrame) -> DataFrame:
    """Parse hut messages that have exactly four fields, keeping their ID and arrival time."""
    parts = F.split(F.col("value").cast("string"), re.escape(SEPARATOR))
    return messages_df.where(F.size(parts) == len(HUT_MESSAGE_FIELDS)).select(
        "message_id",
        "received_at",
        *(
            F.get(parts, index).alias(name)
            for index, name in enumerate(HUT_MESSAGE_FIELDS)
        ),
    )


def gps_payload() -> Column:
    """Serialise all six GPS fields as JSON, with the UTC timestamp truncated to milliseconds."""
    options = {
        "timestampFormat": TIMESTAMP_FORMAT,
        "timeZone": "UTC",
        "ignoreNullFields": "false",
    }
    return F.to_json(F.struct(*GPS_EVENT_SCHEMA.names), options)


def decode_gps(
    messages_df: DataFrame, *passthrough_cols: Column | str, non_finite: bool = False
) -> DataFrame:
    """Parse JSON messages, returning ``passthrough_cols`` and the six GPS fields.

    Missing or mistyped fields become null and a malformed message yields six nulls; no rows are
    dropped. Timestamps are ISO-8601 strings with a time zone, or integer epoch seconds. JSON has no
    NaN or infinity, so the publisher writes them as strings; set ``non_finite`` to accept these.
    """
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(non_finite).lower(),
    }
    value = F.col("value").cast("string")
    vehicle = F.col("vehicle")
    raw_ts = F.col("timestamp")

    def is_json_string(field: str) -> Column:
        """Reparse a field as a variant to check its type; Spark coerces any JSON value to string."""
        variant = F.from_json(F.col("_json"), f"`{field}` variant", options)[field]
        return F.schema_of_variant(variant) == "STRING"

    seconds = raw_ts.try_cast("long")
    max_seconds = MOST_EPOCH_SECONDS.get(messages_df.sparkSession)
    is_epoch = holds(seconds.between(-max_seconds, max_seconds)) & ~is_json_string(
        "timestamp"
    )
    validated_cols = {
        "vehicle": F.when(
            ~vehicle.rlike(_MAYBE_NON_STRING_PATTERN) | is_json_string("vehicle"),
            vehicle,
        ),
        "timestamp": F.when(
            raw_ts.rlike(_FULL_TIMESTAMP_PATTERN), raw_ts.try_cast("timestamp_ltz")
        )
        .when(
            raw_ts.rlike(_ISO_TIMESTAMP_PATTERN),
            _expand_iso_timestamp(raw_ts).try_cast("timestamp_ltz"),
        )
        .when(is_epoch, F.timestamp_seconds(seconds)),
    }
    # The parser ignores trailing content after the first object. To detect it, parse the message
    # in an array followed by a sentinel, and accept it only if the sentinel is the second element.
    sentinel = F.xxhash64(value).cast("string")
    items = F.col("_items")
    json_array = F.concat(
        F.lit("["), value, F.lit(',{"vehicle":"'), sentinel, F.lit('"}]')
    )
    parsed = once(
        F.from_json(json_array, f"array<struct<{GPS_JSON_FIELDS}>>", options)
    ).alias("_items")
    is_fully_parsed = F.get(items, 1)["vehicle"] == F.xxhash64("_json").cast("string")
    events_df = (
        messages_df.select(*passthrough_cols, value.alias("_json"), parsed)
        .select("*", expand_struct(F.when(is_fully_parsed, F.get(items, 0))))
        .withColumns(validated_cols)
    )
    return events_df.select(
        *events_df.columns[: len(passthrough_cols)],
        expand_struct(F.struct(*GPS_EVENT_SCHEMA.names)),
    )


def _expand_iso_timestamp(raw_ts: Column) -> Column:
    expanded = F.regexp_replace(
        raw_ts, _ISO_TIMESTAMP_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"
    )
    return F.regexp_replace(expanded, ":(?=[:.])", ":00")


def is_unreadable() -> Column:
    """Check whether every decoded field of a GPS message is null."""
    return F.expr(" AND ".join(f"`{name}` IS NULL" for name in GPS_EVENT_SCHEMA.names))
