"""DuckDB reference SQL for the geospatial queries."""

from __future__ import annotations

from cairnway.plans.sql import (
    BASE_POINTS_CTE,
    CIRCLES_CTE,
    GPS_FIELDS,
    LOCATED_HUTS_CTE,
    HAS_VALID_POSITION,
    READINGS_CTE,
    TRACK_WINDOW,
    at_base,
    metres,
    period,
    seconds,
)
from cairnway.plans.tracks.sql import build_runs_cte, build_steps_cte

_VALID_POSITIONS_CTE = (
    f"placed AS MATERIALIZED (FROM readings WHERE {HAS_VALID_POSITION})"
)
_FLAGGED_FIXES_CTE = f"{READINGS_CTE}, {BASE_POINTS_CTE}, flagged AS (SELECT *, {at_base('f')} AS inside FROM fixes f)"

# Label each node with its lowest reachable node. The ``links`` edges must include self-loops.
_CONNECTED_COMPONENTS_CTE = """
reachable(node, other) AS (
    FROM links
    UNION
    SELECT reachable.node, links.other FROM reachable JOIN links ON links.node = reachable.other
),
components AS (SELECT node, min(other) AS lowest FROM reachable GROUP BY node)"""

GEOFENCE_HITS = f"""
WITH {READINGS_CTE}, {BASE_POINTS_CTE}, {_VALID_POSITIONS_CTE}
SELECT reading_id, {GPS_FIELDS} FROM placed WHERE {at_base("placed")}
"""

GPS_BASE_DISTANCE = f"""
WITH {READINGS_CTE}, {BASE_POINTS_CTE}, {_VALID_POSITIONS_CTE},
nearest AS (
    SELECT reading_id, point_id, {metres("placed", "base")} AS distance_m
    FROM placed JOIN base ON true
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY distance_m, point_id) = 1
)
SELECT reading_id, point_id, distance_m FROM readings LEFT JOIN nearest USING (reading_id)
"""

BASE_VISITS = f"""
WITH {_FLAGGED_FIXES_CTE}, {build_steps_cte("flagged")},
sides AS (SELECT *, lag(inside) OVER track AS was_inside FROM steps WINDOW {TRACK_WINDOW}),
{build_runs_cte("sides", "inside", "was_inside AND step_s <= 300")}
SELECT vehicle, run::INT AS visit_no, min(timestamp) AS entered_at,
       max(timestamp) AS last_inside_at,
       last(CASE WHEN {seconds("timestamp", "later.timestamp")} <= 300 THEN later.timestamp END
            ORDER BY timestamp, reading_id) AS left_at,
       count(*) AS fixes
FROM runs GROUP BY vehicle, run
"""

BASE_OCCUPANCY = f"""
WITH {_FLAGGED_FIXES_CTE},
seen AS (
    SELECT {period("timestamp")} AS window_start, vehicle, count(*) FILTER (inside) AS hits
    FROM flagged GROUP BY ALL
)
SELECT now.window_start, sum(now.hits)::BIGINT AS hits, count(*) FILTER (now.hits > 0) AS vehicles,
       count(*) FILTER (now.hits > 0 AND coalesce(earlier.hits, 0) = 0) AS arrivals,
       count(*) AS fleet_vehicles
FROM seen now LEFT JOIN seen earlier
    ON earlier.vehicle = now.vehicle
   AND earlier.window_start = now.window_start - INTERVAL 30 SECOND
GROUP BY now.window_start HAVING sum(now.hits) > 0
"""

VEHICLE_DAILY_SUMMARY = f"""
WITH {_FLAGGED_FIXES_CTE}, {build_steps_cte("flagged")},
onward AS (
    SELECT *, {seconds("timestamp", "later.timestamp")} AS s, {metres("here", "later")} AS m,
           s > 0 AND s <= 60 AND 3.6 * m / s <= 300 AS counts
    FROM steps
)
SELECT vehicle, timestamp::DATE AS day, count(*) AS fixes, count(*) FILTER (inside) AS base_fixes,
       sum(if(counts, m, 0)) AS distance_m,
       sum(if(counts AND speed BETWEEN 2 AND 300, s, 0)) AS moving_seconds,
       sum(if(counts AND speed >= 0 AND speed < 2, s, 0)) AS idle_seconds
FROM onward GROUP BY ALL
"""

SITE_GEOFENCE_HITS = f"""
WITH {READINGS_CTE}, {CIRCLES_CTE}, {_VALID_POSITIONS_CTE}
SELECT reading_id, site_id, point_id, {metres("placed", "sites")} AS distance_m
FROM placed JOIN sites ON {metres("placed", "sites")} <= radius_m
QUALIFY row_number() OVER (PARTITION BY reading_id, site_id ORDER BY distance_m, point_id) = 1
"""

_SITE_HITS_CTE = f"""
{READINGS_CTE}, {CIRCLES_CTE},
covered AS (
    SELECT reading_id, vehicle, timestamp, site_id, point_id, {metres("fixes", "sites")} AS apart
    FROM fixes JOIN sites ON {metres("fixes", "sites")} <= radius_m
)"""

SITE_USAGE = f"""
WITH {_SITE_HITS_CTE}
SELECT site_id, count(DISTINCT reading_id) AS fixes, count(DISTINCT vehicle) AS vehicles,
       count(DISTINCT timestamp::DATE) AS days, max(timestamp) AS last_seen
FROM (SELECT DISTINCT site_id FROM site_points WHERE site_id IS NOT NULL)
LEFT JOIN covered USING (site_id) GROUP BY site_id
"""

SITE_VISITS = f"""
WITH {_SITE_HITS_CTE},
paced AS (
    SELECT *, {seconds("lag(timestamp) OVER at_site", "timestamp")} AS pause
    FROM (SELECT DISTINCT site_id, vehicle, timestamp, reading_id FROM covered)
    WINDOW at_site AS (PARTITION BY site_id, vehicle ORDER BY timestamp, reading_id)
),
stays AS (
    SELECT *, count(*) FILTER (pause > 300) OVER (
        PARTITION BY site_id, vehicle ORDER BY timestamp) AS stay
    FROM paced
)
SELECT site_id, vehicle, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       {seconds("first_seen", "last_seen")} AS seconds, count(*) AS fixes
FROM stays GROUP BY site_id, vehicle, stay
"""

SITE_FLOWS = f"""
WITH {_SITE_HITS_CTE},
at_sites AS (
    FROM covered QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY apart, point_id) = 1
),
moves AS (
    SELECT vehicle, lag(site_id) OVER track AS from_site_id, site_id AS to_site_id,
           {seconds("lag(timestamp) OVER track", "timestamp")} AS took
    FROM at_sites WINDOW {TRACK_WINDOW}
)
SELECT from_site_id, to_site_id, count(*) AS transfers, count(DISTINCT vehicle) AS vehicles,
       avg(took) AS avg_seconds
FROM moves WHERE from_site_id <> to_site_id AND took <= 1800 GROUP BY ALL
"""

FENCE_ZONES = f"""
WITH RECURSIVE {CIRCLES_CTE},
links AS MATERIALIZED (
    SELECT a.point_id AS node, b.point_id AS other
    FROM circles a JOIN circles b ON {metres("a", "b")} <= a.radius_m + b.radius_m
),
{_CONNECTED_COMPONENTS_CTE}
SELECT point_id, lowest AS zone_id, count(*) OVER same_zone AS zone_points,
       count(DISTINCT site_id) OVER same_zone AS zone_sites
FROM circles JOIN components ON node = point_id WINDOW same_zone AS (PARTITION BY lowest)
"""

HUT_VEHICLE_TRAFFIC = f"""
WITH {READINGS_CTE}, {LOCATED_HUTS_CTE}
SELECT hut_id, timestamp::DATE AS day, count(*) AS fixes, count(DISTINCT vehicle) AS vehicles,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM fixes f JOIN open_huts h ON {metres("f", "h")} <= 100 GROUP BY ALL
"""

VEHICLE_NEAREST_HUT = f"""
WITH {READINGS_CTE}, {LOCATED_HUTS_CTE},
last_fixes AS (
    FROM fixes
    QUALIFY row_number() OVER (PARTITION BY vehicle ORDER BY timestamp DESC, reading_id DESC) = 1
)
SELECT vehicle, reading_id, hut_id, {metres("f", "h")} AS distance_m
FROM last_fixes f LEFT JOIN open_huts h ON true
QUALIFY row_number() OVER (PARTITION BY vehicle ORDER BY distance_m, hut_id) = 1
"""

VEHICLE_ENCOUNTERS = f"""
WITH {READINGS_CTE},
positions AS (
    SELECT *, {period("timestamp")} AS window_start FROM fixes
    QUALIFY row_number() OVER (
        PARTITION BY vehicle, window_start ORDER BY timestamp DESC, reading_id DESC) = 1
),
meetings AS (
    SELECT a.vehicle AS vehicle_a, b.vehicle AS vehicle_b, window_start,
           epoch(window_start) / 30
               - row_number() OVER (PARTITION BY a.vehicle, b.vehicle ORDER BY window_start) AS run
    FROM positions a JOIN positions b USING (window_start)
    WHERE a.vehicle < b.vehicle AND {metres("a", "b")} <= 50
)
SELECT vehicle_a, vehicle_b, count(*) AS windows, min(window_start) AS first_window,
       max(window_start) AS last_window, max(run_length) AS longest_run
FROM (SELECT *, count(*) OVER (PARTITION BY vehicle_a, vehicle_b, run) AS run_length FROM meetings)
GROUP BY ALL
"""

TRAFFIC_GRID = f"""
WITH {READINGS_CTE}
SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_lat,
       floor(longitude * cells_per_degree)::BIGINT AS cell_lon,
       count(*) AS fixes, count(DISTINCT vehicle) AS vehicles,
       count(*) FILTER (speed >= 0 AND speed < 2) AS standing_fixes,
       avg(speed) FILTER (speed BETWEEN 2 AND 300) AS avg_moving_speed
FROM (SELECT *, unnest([10, 100, 1000]) AS cells_per_degree FROM fixes) GROUP BY ALL
"""

STOP_HOTSPOTS = f"""
WITH RECURSIVE {READINGS_CTE},
standing AS (
    SELECT *, [floor(latitude * 5000)::BIGINT, floor(longitude * 5000)::BIGINT] AS node
    FROM fixes WHERE speed >= 0 AND speed < 2
),
dense AS (SELECT node FROM standing GROUP BY node HAVING count(*) >= 10),
links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM dense a JOIN dense b ON abs(a.node[1] - b.node[1]) <= 1 AND abs(a.node[2] - b.node[2]) <= 1
),
{_CONNECTED_COMPONENTS_CTE}
SELECT lowest[1] AS cell_lat, lowest[2] AS cell_lon, count(DISTINCT node) AS cells,
       count(*) AS fixes, count(DISTINCT vehicle) AS vehicles,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM standing JOIN components USING (node) GROUP BY lowest
"""

UNFENCED_HOTSPOTS = f"""
WITH {BASE_POINTS_CTE}, {CIRCLES_CTE}, hotspots AS MATERIALIZED ({STOP_HOTSPOTS})
FROM hotspots h
WHERE NOT {at_base("h")} AND NOT EXISTS (FROM sites WHERE {metres("h", "sites")} <= radius_m)
"""


def _unit_vector(row: str) -> str:
    lat = f"radians({row}.latitude)"
    lon = f"radians({row}.longitude)"
    return f"[cos({lat}) * cos({lon}), cos({lat}) * sin({lon}), sin({lat})]::DOUBLE[3]"


def _subtract_vectors(left: str, right: str) -> str:
    return f"[{', '.join(f'{left}[{axis}] - {right}[{axis}]' for axis in (1, 2, 3))}]::DOUBLE[3]"


SITE_MISSED_PASSES = f"""
WITH {READINGS_CTE}, {CIRCLES_CTE},
paired AS (SELECT f AS fix, lag(f) OVER track AS prior FROM fixes f WINDOW {TRACK_WINDOW}),
paths AS MATERIALIZED (
    SELECT *, {_unit_vector("prior")} AS a, {_unit_vector("fix")} AS b,
           array_cross_product(a, {_subtract_vectors("b", "a")}) AS pole,
           {seconds("prior.timestamp", "fix.timestamp")} AS seconds,
           {metres("prior", "fix")} AS length_m
    FROM paired WHERE seconds > 0 AND seconds <= 60 AND length_m * 3.6 / seconds <= 300
),
near AS MATERIALIZED (
    SELECT paths.*, site_id, radius_m, {_unit_vector("s")} AS p,
           least({metres("prior", "s")}, {metres("fix", "s")}) <= radius_m AS covers_fix
    FROM paths JOIN sites s ON abs(fix.latitude - s.latitude) * 111000 <= length_m + radius_m
    WHERE length_m > 0
)
SELECT fix.reading_id, site_id, prior.reading_id AS previous_id, fix.vehicle, fix.timestamp
FROM near GROUP BY ALL
HAVING NOT bool_or(covers_fix) AND bool_or(
    array_inner_product({_subtract_vectors("p", "a")}, array_cross_product(pole, a)) > 0
    AND array_inner_product({_subtract_vectors("p", "b")}, array_cross_product(pole, b)) < 0
    AND abs(array_inner_product({_subtract_vectors("p", "a")}, pole))
        <= sin(radius_m / 6371000) * sqrt(array_inner_product(pole, pole)))
"""
