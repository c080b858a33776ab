"""DuckDB SQL fragments shared by the ``sql`` modules.

The reference SQL favours obvious correctness over performance: it compares all pairs and sorts
whole tables, where the Spark jobs use grids and slices. It expects each table to be registered as
a view of the same name, and returns timezone-naive UTC timestamps.
"""

from __future__ import annotations

GPS_FIELDS = "vehicle, latitude, longitude, speed, heading, timestamp"
HAS_VEHICLE_AND_TIMESTAMP = "vehicle IS NOT NULL AND timestamp IS NOT NULL"
TRACK_WINDOW = "track AS (PARTITION BY vehicle ORDER BY timestamp, reading_id)"

# Parquet statistics exclude NaN, so DuckDB may treat a range check alone as always true.
HAS_VALID_POSITION = (
    "isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180"
)


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def period(timestamp: str, period_s: int | str = 30) -> str:
    """Return SQL for the start of the epoch-aligned period containing ``timestamp``."""
    return f"time_bucket(to_seconds({period_s}), {timestamp}, TIMESTAMP '1970-01-01')"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def metres(left: str, right: str) -> str:
    """Return SQL for the haversine distance between rows or structs with latitude and longitude."""
    a = f"""least(1, pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2))"""
    distance = f"2 * 6371000 * atan2(sqrt({a}), sqrt(1 - {a}))"
    return f"(CASE WHEN {left}.latitude + {right}.latitude IS NOT NULL THEN {distance} END)"


def at_base(row: str) -> str:
    """Return a SQL predicate that checks whether a row is within 10 m of a base point.

    The row must have a valid position, and the query must include ``BASE_POINTS_CTE``.
    """
    return f"EXISTS (FROM base WHERE {metres(row, 'base')} <= 10)"


READINGS_CTE = f"""
readings AS (
    SELECT * REPLACE ({to_utc("timestamp")} AS timestamp, {to_utc("received_at")} AS received_at)
    FROM gps_readings
),
fixes AS MATERIALIZED (FROM readings WHERE {HAS_VEHICLE_AND_TIMESTAMP} AND {HAS_VALID_POSITION}),
speeds AS (FROM readings WHERE {HAS_VEHICLE_AND_TIMESTAMP} AND speed BETWEEN 0 AND 300)"""

BASE_POINTS_CTE = f"""
base AS MATERIALIZED (
    FROM (SELECT point_id, base_lat AS latitude, base_lon AS longitude FROM base_points)
    WHERE {HAS_VALID_POSITION}
)"""

CIRCLES_CTE = f"""
circles AS MATERIALIZED (
    FROM (SELECT * REPLACE (coalesce(radius_m, 10) AS radius_m) FROM site_points)
    WHERE {HAS_VALID_POSITION} AND isfinite(radius_m) AND radius_m >= 0
),
sites AS (FROM circles WHERE site_id IS NOT NULL)"""

LOCATED_HUTS_CTE = f"""
located AS MATERIALIZED (SELECT DISTINCT * FROM huts WHERE {HAS_VALID_POSITION}),
open_huts AS (FROM located WHERE status = 'T')"""

HUT_MESSAGES_CTE = f"""
hut_messages AS (
    SELECT message_id, {to_utc("received_at")} AS received_at,
           parts[1] AS status, parts[2] AS system, parts[3] AS name, parts[4] AS state
    FROM (SELECT *, string_split(decode(value), '|') AS parts FROM hut_topic)
    WHERE len(parts) = 4
)"""


def _json_number(field: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN TRY_CAST(body ->> '$.{field}' AS DOUBLE) END AS {field}"""


GPS_EVENTS_CTE = f"""
gps_events AS MATERIALIZED (
    SELECT message_id, topic_partition, {to_utc("received_at")} AS received_at,
           coalesce(octet_length(value), 0) AS size,
           CASE WHEN json_type(body, '$.vehicle') = 'VARCHAR' THEN body ->> '$.vehicle' END
               AS vehicle,
           {", ".join(map(_json_number, ["latitude", "longitude", "speed", "heading"]))},
           CASE WHEN json_type(body, '$.timestamp') = 'VARCHAR'
                THEN {to_utc("TRY_CAST(body ->> '$.timestamp' AS TIMESTAMPTZ)")}
                WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY(make_timestamp((body ->> '$.timestamp')::BIGINT * 1000000))
           END AS timestamp
    FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS body
          FROM gps_topic)
),
placed_events AS MATERIALIZED (FROM gps_events WHERE {HAS_VALID_POSITION})"""
