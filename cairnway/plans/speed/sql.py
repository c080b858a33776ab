"""DuckDB reference SQL for the speed queries."""

from __future__ import annotations

from cairnway.plans.gps.sql import round_half_up
from cairnway.plans.sql import READINGS_CTE, period, seconds

_WINDOWED_CTE = f"""
{READINGS_CTE},
windowed AS (
    SELECT *, {period("timestamp")} AS window_start, window_start + INTERVAL 30 SECOND AS window_end
    FROM readings WHERE timestamp IS NOT NULL
),
usable AS (FROM windowed WHERE vehicle IS NOT NULL AND speed BETWEEN 0 AND 300)"""

SPEED_WINDOWS = f"""
WITH {_WINDOWED_CTE}
SELECT window_start, window_end, vehicle, count(*) AS event_count, avg(speed) AS avg_speed
FROM windowed GROUP BY ALL
"""

SPEED_ROLLUP = f"""
WITH {_WINDOWED_CTE}
SELECT period_s, {period("timestamp", "period_s")} AS period_start, vehicle,
       count(*) AS event_count, count(DISTINCT window_start) AS active_windows,
       avg(speed) AS avg_speed, min(speed) AS min_speed, max(speed) AS max_speed
FROM (SELECT *, unnest([300, 3600, 86400]) AS period_s FROM windowed) GROUP BY ALL
"""

MOTION_WINDOWS = f"""
WITH {_WINDOWED_CTE},
held AS (
    SELECT *, CASE WHEN isfinite(heading) THEN radians(heading) END AS direction,
           coalesce(lead(timestamp) OVER (
               PARTITION BY vehicle, window_start ORDER BY timestamp, reading_id), window_end)
               AS held_until
    FROM usable
),
sums AS (
    SELECT window_start, vehicle, sum(sin(direction)) AS east, sum(cos(direction)) AS north,
           sum(speed * {seconds("timestamp", "held_until")})
               / sum({seconds("timestamp", "held_until")}) AS weighted_speed
    FROM held GROUP BY ALL
)
SELECT window_start, vehicle, weighted_speed,
       CASE WHEN sqrt(east * east + north * north) >= 0.001
            THEN ({round_half_up("degrees(atan2(east, north))", 6)} + 360) % 360 END AS mean_heading
FROM sums
"""

FASTEST_VEHICLES_HOURLY = f"""
WITH {_WINDOWED_CTE},
means AS (
    SELECT {period("window_start", 3600)} AS hour_start, vehicle, window_start,
           {round_half_up("avg(speed)", 6)} AS avg_speed
    FROM usable GROUP BY vehicle, window_start HAVING count(*) >= 3
),
best AS (
    FROM means QUALIFY row_number() OVER (
        PARTITION BY hour_start, vehicle ORDER BY avg_speed DESC, window_start) = 1
)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY avg_speed DESC, vehicle)::INT
           AS speed_rank,
       vehicle, window_start, avg_speed
FROM best QUALIFY speed_rank <= 5
"""

LATENESS_ALLOWANCE_AUDIT = f"""
WITH {_WINDOWED_CTE},
fronts AS (
    SELECT received_at, max(max(timestamp)) OVER (
        ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM windowed GROUP BY received_at
),
fronted AS MATERIALIZED (FROM windowed JOIN fronts USING (received_at))
SELECT allowance_s, (SELECT count(*) FROM windowed) AS readings, count(reading_id) AS dropped,
       count(DISTINCT (window_start, vehicle)) FILTER (reading_id IS NOT NULL) AS windows_affected
FROM unnest([0, 5, 30, 300, 3600, 86400]) AS allowances(allowance_s)
LEFT JOIN fronted ON window_end + to_seconds(allowance_s) <= front
GROUP BY allowance_s
"""

SPEED_WINDOWS_REPAIR = f"""
WITH {_WINDOWED_CTE}
SELECT window_start, vehicle,
       count(*) FILTER (NOT late) AS old_count, avg(speed) FILTER (NOT late) AS old_avg_speed,
       count(*) AS new_count, avg(speed) AS new_avg_speed
FROM (SELECT *, received_at >= window_end + INTERVAL 5 SECOND AS late FROM windowed)
GROUP BY ALL HAVING bool_or(late)
"""
