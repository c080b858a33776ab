"""DuckDB SQL reference implementations of the hut queries."""

from __future__ import annotations

from cairnway.plans.sql import HUT_MESSAGES_CTE, LOCATED_HUTS_CTE, metres, to_utc
from cairnway.schemas import HUT_SCHEMA

_FIELDS = ", ".join(HUT_SCHEMA.names)
_STATES = "['Washington', 'Colorado', 'California', 'Oregon', 'Wyoming', 'Montana', 'New Mexico']"
_HAS_KEY = "system IS NOT NULL AND name IS NOT NULL AND state IS NOT NULL"
_PAYLOAD = """concat_ws('|', coalesce(status, 'null'), coalesce(system, 'null'),
    coalesce(name, 'null'), coalesce(state, 'null'))"""

_NUMBER_PATTERNS = {
    "int": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
}
_NUMBERS = {
    field.name: f"""CASE WHEN regexp_full_match({field.name}, '{_NUMBER_PATTERNS[kind]}')
        THEN TRY_CAST({field.name} AS {kind}) END"""
    for field in HUT_SCHEMA
    if (kind := field.dataType.simpleString()) in _NUMBER_PATTERNS
}
_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]|\\.)*"'

_RECORDS_CTE = rf"""
lines AS (
    SELECT file_id, uploaded_at, generate_subscripts(found, 1) AS line_no, unnest(found) AS line
    FROM (SELECT *, regexp_extract_all(content, '(?s)(?:{_QUOTED_FIELD_PATTERN}|[^"\r\n])+') AS found
          FROM hut_files)
),
cells AS (
    SELECT *, [
        nullif(CASE WHEN cell LIKE '"%' THEN regexp_replace(cell[2:-2], '\\(["\\])', '\1', 'g')
                    ELSE cell END, '')
        FOR cell IN regexp_extract_all(line || ',', '(?s)({_QUOTED_FIELD_PATTERN}|[^,]*),', 1)
    ] AS cells
    FROM lines WHERE line_no > 1
),
texts AS MATERIALIZED (
    SELECT file_id, uploaded_at, line_no, len(cells) AS field_count,
           {", ".join(f"cells[{n}] AS {name}" for n, name in enumerate(HUT_SCHEMA.names, 1))}
    FROM cells
),
records AS (
    SELECT * REPLACE ({", ".join(f"{value} AS {name}" for name, value in _NUMBERS.items())})
    FROM texts
)"""

_STORED_AND_DELIVERED_CTE = f"""
{_RECORDS_CTE},
kept AS (
    FROM huts WHERE {_HAS_KEY}
    QUALIFY row_number() OVER (PARTITION BY system, name, state ORDER BY hut_id DESC) = 1
),
delivered AS (
    FROM records WHERE {_HAS_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY system, name, state ORDER BY uploaded_at DESC, file_id DESC, line_no DESC) = 1
)"""

HUT_CSV_SCAN = f"WITH {_RECORDS_CTE} SELECT {_FIELDS} FROM records"

HUT_REPORT = f"""
WITH {_RECORDS_CTE}
SELECT 'total' AS metric, count(*) AS hut_count FROM records
UNION ALL SELECT 'enabled', count(*) FROM records WHERE status = 'T'
UNION ALL SELECT listed, (SELECT count(*) FROM records WHERE status = 'T' AND state = listed)
FROM unnest({_STATES}) AS states(listed)
"""

HUT_PUBLISH = f"""
WITH {_RECORDS_CTE}
SELECT NULL::VARCHAR AS key, {_PAYLOAD} AS value FROM records WHERE state = 'New Mexico'
"""

HUTS_ENABLED = f"SELECT hut_id, {_FIELDS} FROM huts WHERE status = 'T'"

HUTS_IN_STATE = f"SELECT hut_id, {_FIELDS} FROM huts WHERE state = 'New Mexico'"

HUTS_ENABLED_BY_STATE = f"{HUTS_ENABLED} AND list_contains({_STATES}, state)"

HUT_STATE_COUNTS = f"""
SELECT listed AS state,
       (SELECT count(*) FROM huts WHERE status = 'T' AND huts.state = listed) AS hut_count
FROM unnest({_STATES}) AS states(listed)
"""

HUT_ENVELOPES = f"""
SELECT hut_id, NULL::VARCHAR AS key, {_PAYLOAD} AS value, NULL::VARCHAR[] AS headers,
       'huts' AS topic, 0 AS partition
FROM huts
"""

HUT_CSV_QUARANTINE = f"""
WITH {_RECORDS_CTE}
SELECT file_id,
       CASE WHEN field_count <> 17 THEN 'field_count'
            WHEN {" OR ".join(f"({n} IS NOT NULL AND {v} IS NULL)" for n, v in _NUMBERS.items())}
                THEN 'bad_number'
            WHEN status IS NULL OR NOT ({_HAS_KEY}) THEN 'missing_required'
            ELSE 'ok' END AS verdict,
       count(*) AS records
FROM texts GROUP BY ALL
"""

HUT_CATALOG_UPSERT = f"""
WITH {_STORED_AND_DELIVERED_CTE}
SELECT hut_id, {_FIELDS}, if(hut_id IS NULL, 'delivered', 'both') AS origin
FROM delivered LEFT JOIN (SELECT hut_id, system, name, state FROM kept) USING (system, name, state)
UNION ALL
SELECT hut_id, {_FIELDS}, 'stored' FROM kept ANTI JOIN delivered USING (system, name, state)
"""

HUT_CHANGE_PUBLISH = f"""
WITH {_STORED_AND_DELIVERED_CTE}
SELECT system, name, state, if(hut_id IS NULL, 'new', 'status') AS change,
       old_status, status AS new_status, {_PAYLOAD} AS value
FROM delivered
LEFT JOIN (SELECT hut_id, system, name, state, status AS old_status FROM kept)
    USING (system, name, state)
WHERE hut_id IS NULL OR old_status IS DISTINCT FROM status
"""

HUT_CSV_EXPORT = f"""
SELECT {", ".join(n if n in _NUMBERS else f"nullif({n}, '') AS {n}" for n in HUT_SCHEMA.names)}
FROM (SELECT DISTINCT * FROM huts)
"""

HUT_CAPACITY_ROLLUP = """
SELECT CASE grouping(state, system) WHEN 0 THEN 'system' WHEN 1 THEN 'state' ELSE 'all' END
           AS level,
       state, system, count(*) AS huts, count(*) FILTER (status = 'T') AS enabled_huts,
       coalesce(sum(capacity) FILTER (status = 'T' AND capacity > 0), 0)::BIGINT AS enabled_beds,
       avg(elevation) AS avg_elevation
FROM (SELECT DISTINCT * FROM huts) GROUP BY ROLLUP (state, system)
"""

HUT_FIELD_COMPLETENESS = " UNION ALL ".join(rf"""
    SELECT state, '{name}' AS field, count(*) AS huts, count(*) - count({name}) AS null_count,
           count(*) FILTER (regexp_full_match({name}::VARCHAR, '[ \t\r\n]*')) AS blank_count,
           count(DISTINCT {name}) AS distinct_count
    FROM (SELECT DISTINCT * FROM huts) GROUP BY state
    """ for name in HUT_SCHEMA.names)

HUT_DUPLICATE_LISTINGS = rf"""
WITH {LOCATED_HUTS_CTE},
named AS (
    SELECT *, trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' ') AS match_name
    FROM located
)
SELECT a.hut_id AS hut_id_a, b.hut_id AS hut_id_b, match_name, {metres("a", "b")} AS distance_m
FROM named a JOIN named b USING (match_name)
WHERE match_name <> '' AND a.hut_id < b.hut_id AND distance_m <= 100
"""

HUT_NEAREST_NEIGHBOURS = f"""
WITH {LOCATED_HUTS_CTE},
pairs AS (
    SELECT a.hut_id, b.hut_id AS neighbour_id, {metres("a", "b")} AS distance_m
    FROM located a JOIN open_huts b ON a.hut_id <> b.hut_id
)
SELECT hut_id,
       row_number() OVER (PARTITION BY hut_id ORDER BY distance_m, neighbour_id)::INT
           AS neighbour_rank,
       neighbour_id, distance_m
FROM pairs WHERE distance_m <= 2000 QUALIFY neighbour_rank <= 3
"""

HUT_SHORTEST_APPROACH = f"""
WITH RECURSIVE {LOCATED_HUTS_CTE},
direct AS (
    SELECT hut_id, CASE WHEN isfinite(mileage_one_way) AND mileage_one_way >= 0
                        THEN mileage_one_way * 1609.344 END AS direct_m
    FROM open_huts
),
hops AS MATERIALIZED (
    SELECT a.hut_id AS source, b.hut_id AS target, {metres("a", "b")} AS length
    FROM open_huts a JOIN open_huts b ON {metres("a", "b")} <= 1000
),
best(hut_id, approach_m) USING KEY (hut_id) AS (
    FROM direct WHERE direct_m IS NOT NULL
    UNION ALL
    SELECT target, min(best.approach_m + length)
    FROM best JOIN hops ON source = best.hut_id
    LEFT JOIN recurring.best known ON known.hut_id = target
    WHERE known.approach_m IS NULL OR best.approach_m + length < known.approach_m
    GROUP BY target
)
SELECT hut_id, direct_m, approach_m FROM direct LEFT JOIN best USING (hut_id)
"""

HUT_TOPIC_RECONCILE = f"""
WITH expected AS (
    SELECT {_PAYLOAD} AS value, count(DISTINCT hut_id) AS listed
    FROM huts WHERE state = 'New Mexico' GROUP BY ALL
),
published AS (
    SELECT decode(hut_topic.value) AS value, count(*) AS sent,
           {to_utc("max(received_at)")} AS last_received
    FROM hut_topic WHERE ends_with(decode(hut_topic.value), '|New Mexico') GROUP BY 1
)
SELECT value, coalesce(listed, 0) AS catalog_count, coalesce(sent, 0) AS topic_count,
       CASE WHEN sent IS NULL THEN 'unpublished' WHEN listed IS NULL THEN 'stale'
            WHEN sent > listed THEN 'repeated' ELSE 'published' END AS verdict,
       last_received
FROM expected FULL JOIN published USING (value)
"""

HUT_STATUS_HISTORY = f"""
WITH {HUT_MESSAGES_CTE},
marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (
        PARTITION BY system, name, state ORDER BY received_at, message_id) AS changed
    FROM hut_messages
),
numbered AS (
    SELECT *, sum(changed::INT) OVER (
        PARTITION BY system, name, state ORDER BY received_at, message_id)::INT AS version
    FROM marked
)
SELECT system, name, state, version, status, min(received_at) AS valid_from,
       lead(min(received_at)) OVER (PARTITION BY system, name, state ORDER BY version) AS valid_to,
       count(*) AS messages
FROM numbered GROUP BY system, name, state, version, status
"""
