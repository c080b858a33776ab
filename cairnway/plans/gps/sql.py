"""DuckDB reference SQL for the GPS data queries."""

from __future__ import annotations

from cairnway.plans.sql import (
    HAS_VEHICLE_AND_TIMESTAMP,
    GPS_EVENTS_CTE,
    GPS_FIELDS,
    HAS_VALID_POSITION,
    READINGS_CTE,
    period,
    seconds,
)


def round_half_up(number: str, decimals: int) -> str:
    """Build SQL that rounds a number's shortest decimal form, with ties away from zero."""
    as_decimal = f"TRY_CAST(({number})::VARCHAR AS DECIMAL(38, 24))"
    return f"coalesce(round({as_decimal}, {decimals})::VARCHAR::DOUBLE, {number})"


_WRAPPED_HEADING = """CASE WHEN NOT isfinite(heading) THEN 'NaN'::DOUBLE
    WHEN heading % 360 < 0 THEN (heading % 360 + 360) % 360 ELSE heading % 360 END"""

GPS_NORMALIZE = f"""
WITH {READINGS_CTE}
SELECT reading_id, vehicle, {round_half_up("latitude", 6)} AS latitude,
       {round_half_up("longitude", 6)} AS longitude, {round_half_up("speed", 2)} AS speed,
       {round_half_up(_WRAPPED_HEADING, 2)} AS heading, timestamp
FROM readings
"""

GPS_JSON_DECODE = (
    f"WITH {GPS_EVENTS_CTE} SELECT message_id, {GPS_FIELDS} FROM gps_events"
)

GPS_FEED_HEALTH = f"""
WITH {GPS_EVENTS_CTE}
SELECT topic_partition, {period("received_at", 3600)} AS hour_start, count(*) AS messages,
       sum(size)::BIGINT AS value_bytes,
       count(*) FILTER (vehicle IS NULL AND timestamp IS NULL
                        AND coalesce(latitude, longitude, speed, heading) IS NULL) AS unreadable,
       count(DISTINCT vehicle) AS vehicles,
       count(*) FILTER ({seconds("timestamp", "received_at")} > 5) AS delayed,
       max({seconds("timestamp", "received_at")}) AS max_delay_s
FROM gps_events GROUP BY ALL
"""

_DEDUP_CLAUSES = f"""
FROM readings WHERE {HAS_VEHICLE_AND_TIMESTAMP}
WINDOW instant AS (PARTITION BY vehicle, timestamp)
QUALIFY row_number() OVER (instant ORDER BY received_at DESC, reading_id DESC) = 1
"""

GPS_DEDUP = f"""
WITH {READINGS_CTE}
SELECT reading_id, {GPS_FIELDS}, count(*) OVER instant AS copies,
       count(DISTINCT (latitude, longitude, speed, heading)) OVER instant > 1 AS conflicting
{_DEDUP_CLAUSES}
"""

GPS_ARCHIVE_MERGE = f"""
WITH {READINGS_CTE}
SELECT reading_id, {GPS_FIELDS}, timestamp::DATE AS event_date,
       min(received_at::DATE) OVER instant AS first_load,
       max(received_at::DATE) OVER instant AS last_load
{_DEDUP_CLAUSES}
"""

VEHICLE_DEVICE_FAULTS = f"""
WITH {READINGS_CTE}
SELECT vehicle, count(*) AS readings, count(*) - count(timestamp) AS no_timestamp,
       count(*) FILTER (({HAS_VALID_POSITION} AND abs(latitude) + abs(longitude) > 0) IS NOT TRUE)
           AS no_position,
       count(*) FILTER ((speed BETWEEN 0 AND 300) IS NOT TRUE) AS bad_speed,
       count(*) FILTER ((heading >= 0 AND heading < 360) IS NOT TRUE) AS bad_heading,
       count(*) FILTER (timestamp > received_at) AS clock_ahead,
       count(*) FILTER (received_at > timestamp + INTERVAL 5 SECOND) AS delayed
FROM readings GROUP BY vehicle
"""

VEHICLE_NAME_VARIANTS = """
SELECT vehicle,
       first_value(vehicle) OVER (
           PARTITION BY lower(trim(vehicle, ' ')) ORDER BY count(*) DESC, vehicle) AS usual_name,
       count(*) AS readings
FROM gps_readings GROUP BY vehicle QUALIFY vehicle <> usual_name
"""
