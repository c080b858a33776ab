"""DuckDB SQL reference implementations of the track queries."""

from __future__ import annotations

from cairnway.plans.gps.sql import round_half_up
from cairnway.plans.sql import (
    HAS_VEHICLE_AND_TIMESTAMP,
    HAS_VALID_POSITION,
    READINGS_CTE,
    TRACK_WINDOW,
    metres,
    period,
    seconds,
)

_READING_STRUCT = (
    "struct_pack(reading_id, timestamp, latitude, longitude, speed, heading)"
)


def build_steps_cte(source: str) -> str:
    """Build the ``steps`` CTE, which pairs each row with its neighbours in the track.

    ``here``, ``earlier`` and ``later`` hold the current, previous and next readings, and
    ``step_s`` the seconds since the previous one.
    """
    return f"""
    steps AS MATERIALIZED (
        SELECT *, {seconds("earlier.timestamp", "timestamp")} AS step_s
        FROM (SELECT *, {_READING_STRUCT} AS here, lag({_READING_STRUCT}) OVER track AS earlier,
                     lead({_READING_STRUCT}) OVER track AS later
              FROM {source} WINDOW {TRACK_WINDOW})
    )"""


def build_runs_cte(source: str, member: str, continues: str) -> str:
    """Build the ``runs`` CTE, which assigns a ``run`` number to each row matching ``member``."""
    return f"""
    runs AS (
        SELECT *, sum((({continues}) IS NOT TRUE)::INT) OVER track AS run
        FROM {source} WHERE {member} WINDOW {TRACK_WINDOW}
    )"""


def _project_position(row: str, duration: str) -> str:
    km = f"{row}.speed * {duration} / 3600"
    return f"""struct_pack(
        latitude := {row}.latitude + {km} * cos(radians({row}.heading)) / 111,
        longitude := {row}.longitude
            + {km} * sin(radians({row}.heading)) / (111 * cos(radians({row}.latitude))))"""


def _is_valid_anchor(row: str) -> str:
    return f"""abs({row}.latitude) < 90 AND abs({row}.longitude) <= 180
        AND {row}.speed BETWEEN 0 AND 300
        AND isfinite({row}.latitude + {row}.longitude + {row}.heading)"""


POSITION_PROJECT = f"""
SELECT reading_id, goal.latitude AS next_latitude, goal.longitude AS next_longitude
FROM (
    SELECT reading_id,
           CASE WHEN {HAS_VALID_POSITION} AND abs(latitude) < 90
                 AND isfinite(speed) AND isfinite(heading) THEN {_project_position("r", "1")} END AS goal
    FROM gps_readings r
)
"""

TRACK_RECONSTRUCT = f"""
WITH {READINGS_CTE},
moves AS (
    SELECT reading_id, vehicle, timestamp, start_lat, start_lon,
           if(isfinite(speed) AND isfinite(heading), speed / 3600, 0) AS km,
           if(isfinite(heading), radians(heading), 0) AS direction
    FROM readings JOIN track_starts USING (vehicle) WHERE timestamp IS NOT NULL
),
northings AS (
    SELECT *, start_lat + sum(km * cos(direction) / 111) OVER track AS lat FROM moves WINDOW {TRACK_WINDOW}
),
departures AS (
    SELECT *, coalesce(lag(lat) OVER track, start_lat) AS from_lat FROM northings WINDOW {TRACK_WINDOW}
),
eastings AS (
    SELECT *,
           start_lon + sum(km * sin(direction) / (111 * cos(radians(from_lat)))) OVER track AS lon
    FROM departures WINDOW {TRACK_WINDOW}
)
SELECT reading_id, vehicle, timestamp,
       {round_half_up("lat", 6)} AS latitude, {round_half_up("lon", 6)} AS longitude
FROM eastings
"""

DEAD_RECKONING_ERROR = f"""
WITH {READINGS_CTE}, {build_steps_cte("fixes")},
guesses AS MATERIALIZED (
    SELECT vehicle, here, {_project_position("earlier", "step_s")} AS guess
    FROM steps WHERE step_s > 0 AND step_s <= 60 AND {_is_valid_anchor("earlier")}
)
SELECT vehicle, count(*) AS pairs, median(error) AS median_error_m,
       count(*) FILTER (error > 10) AS over_10m
FROM (SELECT vehicle, {metres("guess", "here")} AS error FROM guesses) GROUP BY vehicle
"""

TRACK_GAP_FILL = f"""
WITH {READINGS_CTE},
anchored AS (
    SELECT *, last_value(CASE WHEN {_is_valid_anchor("r")} THEN {_READING_STRUCT} END IGNORE NULLS) OVER track AS seen
    FROM readings r WHERE {HAS_VEHICLE_AND_TIMESTAMP} WINDOW {TRACK_WINDOW}
),
lost AS (
    SELECT reading_id, {seconds("seen.timestamp", "timestamp")} AS age,
           CASE WHEN age <= 60 THEN seen END AS anchor
    FROM anchored WHERE ({HAS_VALID_POSITION}) IS NOT TRUE
)
SELECT reading_id, anchor.reading_id AS anchor_id, unnest({_project_position("anchor", "age")}) FROM lost
"""

TRACK_SEGMENTS = f"""
WITH {READINGS_CTE}, {build_steps_cte("fixes")}
SELECT reading_id, vehicle, earlier.reading_id AS previous_id, step_s AS seconds,
       {metres("earlier", "here")} AS distance_m,
       3.6 * distance_m / nullif(step_s, 0) AS implied_speed
FROM steps WHERE step_s IS NOT NULL
"""

TRACK_SPIKES = f"""
WITH {READINGS_CTE}, {build_steps_cte("fixes")}
SELECT reading_id, vehicle, timestamp,
       {metres("earlier", "here")} AS from_previous_m, {metres("here", "later")} AS to_next_m
FROM steps
WHERE from_previous_m > 500 AND to_next_m > 500 AND {metres("earlier", "later")} <= 500
  AND {seconds("earlier.timestamp", "later.timestamp")} <= 60
"""

HARSH_MANOEUVRES = f"""
WITH {READINGS_CTE}, {build_steps_cte("speeds")},
rates AS (
    SELECT *, (speed - earlier.speed) / step_s AS gain,
           (180 - abs(abs(heading - earlier.heading) % 360 - 180)) / step_s AS turn
    FROM steps WHERE step_s BETWEEN 1 AND 10
)
SELECT reading_id, 'accelerate' AS kind, vehicle, timestamp, gain AS rate FROM rates WHERE gain > 9
UNION ALL SELECT reading_id, 'brake', vehicle, timestamp, -gain FROM rates WHERE gain < -9
UNION ALL SELECT reading_id, 'turn', vehicle, timestamp, turn FROM rates
WHERE speed >= 50 AND isfinite(heading) AND isfinite(earlier.heading) AND turn > 15
"""

VEHICLE_TRIPS = f"""
WITH {READINGS_CTE}, {build_steps_cte("fixes")}, {build_runs_cte("steps", "true", "step_s <= 300")}
SELECT vehicle, run::INT AS trip_no, min(timestamp) AS start_time, max(timestamp) AS end_time,
       first(latitude ORDER BY timestamp, reading_id) AS start_latitude,
       first(longitude ORDER BY timestamp, reading_id) AS start_longitude,
       last(latitude ORDER BY timestamp, reading_id) AS end_latitude,
       last(longitude ORDER BY timestamp, reading_id) AS end_longitude,
       count(*) AS fixes,
       coalesce(sum(step_m) FILTER (step_s > 0 AND step_s <= 300 AND 3.6 * step_m / step_s <= 300),
                0) AS distance_m
FROM (SELECT *, {metres("earlier", "here")} AS step_m FROM runs) GROUP BY vehicle, run
"""

VEHICLE_STOPS = f"""
WITH {READINGS_CTE}, {build_steps_cte("(FROM fixes WHERE speed BETWEEN 0 AND 300)")},
{build_runs_cte("steps", "speed < 2", "earlier.speed < 2 AND step_s <= 60")}
SELECT vehicle, min(timestamp) AS start_time, max(timestamp) AS end_time,
       {seconds("start_time", "end_time")} AS seconds, count(*) AS fixes,
       first(latitude ORDER BY timestamp, reading_id) AS latitude,
       first(longitude ORDER BY timestamp, reading_id) AS longitude
FROM runs GROUP BY vehicle, run HAVING seconds >= 60
"""

SPEEDING_EPISODES = f"""
WITH {READINGS_CTE}, {build_steps_cte("speeds")},
{build_runs_cte("steps", "speed > 100", "earlier.speed > 100 AND step_s <= 30")}
SELECT vehicle, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS readings,
       avg(speed) AS avg_speed, max(speed) AS max_speed,
       first(timestamp ORDER BY speed DESC, timestamp) AS peak_time
FROM runs GROUP BY vehicle, run HAVING {seconds("start_time", "end_time")} >= 10
"""

REPORTING_GAPS = f"""
WITH {READINGS_CTE}, {build_steps_cte(f"(FROM readings WHERE {HAS_VEHICLE_AND_TIMESTAMP})")}
SELECT vehicle, earlier.timestamp AS gap_start, timestamp AS gap_end, step_s AS gap_seconds
FROM steps WHERE step_s > 30
"""

_DEDUPLICATED_FIXES = """(
    FROM fixes QUALIFY reading_id = max(reading_id) OVER (PARTITION BY vehicle, timestamp)
)"""


def _interpolate_position(start: str, end: str, time: str) -> str:
    """Build SQL to interpolate between two fixes at ``time``, along the shorter longitude arc."""
    elapsed = seconds(f"{start}.timestamp", time)
    fraction = f"({elapsed} / {seconds(f'{start}.timestamp', f'{end}.timestamp')})"
    lon_delta = f"({end}.longitude - {start}.longitude)"
    return f"""struct_pack(
        latitude := {start}.latitude + ({end}.latitude - {start}.latitude) * {fraction},
        longitude := {start}.longitude + ({lon_delta} - 360 * ceil(({lon_delta} - 180) / 360)) * {fraction})"""


TRACK_RESAMPLE = f"""
WITH {READINGS_CTE}, {build_steps_cte(_DEDUPLICATED_FIXES)},
marks AS (
    SELECT *, unnest(range({period("earlier.timestamp")}, timestamp, INTERVAL 30 SECOND)) AS mark
    FROM steps WHERE step_s <= 60
)
SELECT vehicle, mark, spot.latitude,
       spot.longitude - 360 * floor((spot.longitude + 180) / 360) AS longitude
FROM (SELECT *, {_interpolate_position("earlier", "here", "mark")} AS spot FROM marks)
WHERE mark >= earlier.timestamp
"""

TRACK_SIMPLIFY = f"""
WITH RECURSIVE {READINGS_CTE},
points AS MATERIALIZED (
    SELECT vehicle, {period("timestamp", 3600)} AS hour,
           struct_pack(timestamp, reading_id, latitude, longitude) AS fix
    FROM {_DEDUPLICATED_FIXES}
),
spans(vehicle, hour, opening, closing) AS (
    SELECT vehicle, hour, min(fix), max(fix) FROM points GROUP BY ALL
    UNION ALL
    SELECT vehicle, hour, unnest([opening, fix]), unnest([fix, closing])
    FROM (
        SELECT *, {metres("fix", "spot")} AS error
        FROM (SELECT *, {_interpolate_position("opening", "closing", "fix.timestamp")} AS spot
              FROM spans JOIN points USING (vehicle, hour)
              WHERE fix.timestamp > opening.timestamp AND fix.timestamp < closing.timestamp)
        QUALIFY row_number() OVER (
            PARTITION BY opening.reading_id ORDER BY error DESC, fix.timestamp) = 1
    )
    WHERE error > 10
)
SELECT DISTINCT fix.reading_id, vehicle, fix.timestamp, fix.latitude, fix.longitude
FROM (SELECT vehicle, unnest([opening, closing]) AS fix FROM spans)
"""
