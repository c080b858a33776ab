"""DuckDB reference queries for the final output of the replayed streaming jobs."""

from __future__ import annotations

from cairnway.plans.gps.sql import GPS_NORMALIZE
from cairnway.plans.huts.sql import HUT_PUBLISH
from cairnway.plans.sql import (
    HAS_VEHICLE_AND_TIMESTAMP,
    BASE_POINTS_CTE,
    CIRCLES_CTE,
    GPS_EVENTS_CTE,
    GPS_FIELDS,
    HUT_MESSAGES_CTE,
    LOCATED_HUTS_CTE,
    HAS_VALID_POSITION,
    at_base,
    metres,
    period,
    seconds,
)

_WINDOW_COLUMNS = f"{period('timestamp')} AS window_start, window_start + INTERVAL 30 SECOND AS window_end"
_STATISTICS = "count(*) AS event_count, avg(speed) AS avg_speed"


def _with_high_watermark(relation: str, per: str = "true") -> str:
    """Build a subquery adding ``front``, the maximum event timestamp received on any earlier day.

    Uses a self-join because RANGE frames can give nondeterministic results in DuckDB 2.0.
    """
    return f"""(
        WITH given AS (SELECT *, {per} AS owner, received_at::DATE AS day FROM {relation}),
        days AS (SELECT owner, day, max(timestamp) AS latest FROM given GROUP BY ALL),
        fronts AS (
            SELECT owner, days.day, max(earlier.latest) AS front
            FROM days JOIN days earlier USING (owner) WHERE earlier.day < days.day GROUP BY ALL
        )
        FROM given LEFT JOIN fronts USING (owner, day)
    )"""


def _is_window_closed_by(relation: str) -> str:
    """Build a predicate for whether the final watermark of ``relation`` has closed a window."""
    return f"window_end + INTERVAL 5 SECOND <= (SELECT max(timestamp) FROM {relation})"


HUT_SUBSCRIBE = "SELECT decode(key) AS key, decode(value) AS value FROM hut_topic"

HUT_FEED_END_TO_END = f"""
SELECT value, 2 * count(*) AS times_received FROM ({HUT_PUBLISH}) GROUP BY value
"""

STREAM_HUT_REPORT = f"""
WITH {HUT_MESSAGES_CTE}
SELECT state, count(*) AS huts, count(*) FILTER (status = 'T') AS enabled_huts
FROM (FROM hut_messages QUALIFY row_number() OVER (
          PARTITION BY system, name, state ORDER BY received_at DESC, message_id DESC) = 1)
GROUP BY state
"""

STREAM_GPS_RAW = f"WITH {GPS_EVENTS_CTE} SELECT {GPS_FIELDS} FROM gps_events"

STREAM_GEOFENCE = f"""
WITH {GPS_EVENTS_CTE}, {BASE_POINTS_CTE} SELECT {GPS_FIELDS} FROM placed_events e WHERE {at_base("e")}
"""

GPS_SUBSCRIBE = f"""
WITH {GPS_EVENTS_CTE}, {BASE_POINTS_CTE}
SELECT 'raw' AS branch, {GPS_FIELDS} FROM gps_events
UNION ALL BY NAME
SELECT 'nearby' AS branch, {GPS_FIELDS} FROM placed_events e WHERE {at_base("e")}
UNION ALL BY NAME
SELECT 'windows' AS branch, vehicle, window_start AS timestamp, {_STATISTICS}
FROM (SELECT *, {_WINDOW_COLUMNS} FROM gps_events)
WHERE {_is_window_closed_by("gps_events")} GROUP BY vehicle, window_start
"""

GPS_FEED_END_TO_END = f"""
WITH {BASE_POINTS_CTE},
published AS MATERIALIZED (
    SELECT * REPLACE (date_trunc('millisecond', timestamp) AS timestamp) FROM ({GPS_NORMALIZE})
),
placed AS MATERIALIZED (FROM published WHERE {HAS_VALID_POSITION}),
near AS (SELECT reading_id, true AS is_near FROM placed WHERE {at_base("placed")})
SELECT window_start, window_end, vehicle, {_STATISTICS}, count(is_near) AS near_count
FROM (SELECT *, {_WINDOW_COLUMNS} FROM published) LEFT JOIN near USING (reading_id)
WHERE {_is_window_closed_by("published")} GROUP BY ALL
"""

STREAM_SPEED_WINDOWS = f"""
WITH {GPS_EVENTS_CTE}
SELECT window_start, window_end, vehicle, {_STATISTICS}
FROM (SELECT *, {_WINDOW_COLUMNS} FROM {_with_high_watermark("gps_events")})
WHERE {_is_window_closed_by("gps_events")} AND (window_end + INTERVAL 5 SECOND <= front) IS NOT TRUE
GROUP BY ALL
"""

STREAM_LATE_DATA = f"""
WITH {GPS_EVENTS_CTE}
SELECT window_start, vehicle, count(*) FILTER (is_late IS NOT TRUE) AS counted,
       count(*) FILTER (is_late) AS lost
FROM (SELECT *, {_WINDOW_COLUMNS}, window_end + INTERVAL 5 SECOND <= front AS is_late
      FROM {_with_high_watermark("gps_events")})
GROUP BY ALL HAVING lost > 0
"""

STREAM_SLIDING_SPEED = f"""
WITH {GPS_EVENTS_CTE},
windowed AS (
    SELECT *, {period("timestamp")} - to_seconds(back) AS window_start,
           window_start + INTERVAL 120 SECOND AS window_end
    FROM (SELECT *, unnest([0, 30, 60, 90]) AS back FROM gps_events)
)
SELECT window_start, window_end, vehicle, {_STATISTICS}, max(speed) AS max_speed
FROM windowed WHERE {_is_window_closed_by("gps_events")} GROUP BY ALL
"""

STREAM_SITE_WINDOWS = f"""
WITH {GPS_EVENTS_CTE}, {CIRCLES_CTE},
covered AS (
    SELECT DISTINCT message_id, site_id, speed, {_WINDOW_COLUMNS}
    FROM placed_events e JOIN sites ON {metres("e", "sites")} <= radius_m
)
SELECT site_id, window_start, {_STATISTICS}
FROM covered WHERE {_is_window_closed_by("placed_events")} GROUP BY ALL
"""

STREAM_VEHICLE_SESSIONS = f"""
WITH {GPS_EVENTS_CTE},
paced AS (
    SELECT *, {seconds("lag(timestamp) OVER track", "timestamp")} AS pause
    FROM gps_events WHERE {HAS_VEHICLE_AND_TIMESTAMP}
    WINDOW track AS (PARTITION BY vehicle ORDER BY timestamp, message_id)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 300) OVER (PARTITION BY vehicle ORDER BY timestamp) AS spell
    FROM paced
)
SELECT vehicle, min(timestamp) AS first_seen, max(timestamp) AS last_seen, {_STATISTICS}
FROM numbered GROUP BY vehicle, spell
HAVING last_seen + INTERVAL 305 SECOND <= (SELECT max(timestamp) FROM paced)
"""

STREAM_GPS_DEDUP = f"""
WITH {GPS_EVENTS_CTE}, used AS (FROM gps_events WHERE {HAS_VEHICLE_AND_TIMESTAMP})
SELECT DISTINCT {GPS_FIELDS} FROM {_with_high_watermark("used")}
WHERE (timestamp + INTERVAL 48 HOUR <= front) IS NOT TRUE
"""

GPS_INGEST_QUARANTINE = f"""
WITH {GPS_EVENTS_CTE}
SELECT message_id,
       CASE WHEN vehicle IS NULL AND timestamp IS NULL
             AND coalesce(latitude, longitude, speed, heading) IS NULL THEN 'unreadable'
            WHEN coalesce(vehicle, '') = '' THEN 'no_vehicle'
            WHEN timestamp IS NULL THEN 'no_timestamp'
            WHEN ({HAS_VALID_POSITION}) IS NOT TRUE THEN 'bad_position'
            WHEN (isfinite(speed) AND isfinite(heading)) IS NOT TRUE THEN 'bad_motion'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'ok' THEN timestamp::DATE END AS event_date
FROM gps_events
"""

STREAM_LATEST_POSITION = f"""
WITH {GPS_EVENTS_CTE}
SELECT {GPS_FIELDS}, message_id, count(*) OVER (PARTITION BY vehicle) AS event_count
FROM placed_events WHERE {HAS_VEHICLE_AND_TIMESTAMP}
QUALIFY row_number() OVER (PARTITION BY vehicle ORDER BY timestamp DESC, message_id DESC) = 1
"""

STREAM_FENCE_TRANSITIONS = f"""
WITH {GPS_EVENTS_CTE}, {BASE_POINTS_CTE},
used AS (FROM placed_events WHERE {HAS_VEHICLE_AND_TIMESTAMP}),
fresh AS (FROM {_with_high_watermark("used", per="vehicle")} WHERE (timestamp <= front) IS NOT TRUE)
SELECT message_id, vehicle, timestamp, if(inside, 'enter', 'exit') AS transition
FROM (SELECT *, {at_base("fresh")} AS inside FROM fresh)
QUALIFY inside <> lag(inside, 1, false) OVER (PARTITION BY vehicle ORDER BY timestamp, message_id)
"""

STREAM_DISABLED_HUT_ALERTS = f"""
WITH {GPS_EVENTS_CTE}, {HUT_MESSAGES_CTE}, {LOCATED_HUTS_CTE},
visits AS MATERIALIZED (
    SELECT e.*, hut_id, status, [coalesce(system, 'null'), coalesce(name, 'null'),
                                 coalesce(state, 'null')] AS hut
    FROM placed_events e JOIN located h
        ON abs(e.latitude - h.latitude) < 0.001 AND {metres("e", "h")} <= 100
    WHERE {HAS_VEHICLE_AND_TIMESTAMP}
)
SELECT v.message_id, hut_id, vehicle, timestamp, m.message_id AS status_message_id
FROM visits v LEFT JOIN hut_messages m
    ON hut = [m.system, m.name, m.state] AND m.received_at <= least(timestamp, v.received_at)
QUALIFY row_number() OVER (
            PARTITION BY v.message_id, hut_id ORDER BY m.received_at DESC, m.message_id DESC) = 1
    AND coalesce(m.status, v.status) IS DISTINCT FROM 'T'
"""
