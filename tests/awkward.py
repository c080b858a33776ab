"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted messages and files.
"""

from __future__ import annotations

import math
from random import Random

from cairnway.schemas import HUT_SCHEMA
from tests.support import (
    INF,
    NAN,
    timestamp_at,
    metres_to_degrees,
    message,
    with_sequential_ids,
    make_reading,
)

YARD_POSITION = (48.1, 11.5)
PLACES = [
    YARD_POSITION,
    (-16.8, 180.0),
    (89.9999, 30.0),
    (-90.0, 0.0),
    (0.0, 0.0),
    (78.2, -179.9995),
]

VEHICLES = ["van", "Van", " van ", "", None, "vän", "\uffee", "\U0001f69a", "7", "true"]
INVALID_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (NAN, NAN),
    (INF, 0.0),
    (91.0, 0.0),
    (0.0, -180.1),
]
EDGE_CASE_SPEEDS = [None, NAN, INF, -5.0, -0.0, 2.0, 100.0, 300.0, 655.35, 1.005]
EDGE_CASE_HEADINGS = [None, NAN, -INF, -400.0, 360.0, 359.996, 725.0, -0.0]

# Time steps at and just above the thresholds used by the jobs.
EDGE_CASE_STEPS_S = [
    0,
    0,
    0.001,
    1,
    10,
    30,
    30.001,
    60,
    60.001,
    300,
    300.001,
    1800,
    50_000,
]
DELAYS_S = [0.2] * 12 + [-3, 5, 35, 400, 4000, 90_000, 200_000]

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "null",
    "a|b",
    'say "hi", ok',
    "a\nb",
    "a\r\nb",
    "é\t",
    "back\\slash\\",
]

CORRUPT_MESSAGES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "12",
    "not json",
    '{"vehicle": "van", "latitude": 48.1',
    "{'vehicle': 'van'}",
    '[{"vehicle": "van"}]',
    '{"Vehicle": "van", "SPEED": 3}',
    '{"vehicle": 7, "speed": "12", "heading": true, "latitude": [1], "longitude": 5}',
    '{"vehicle": {"id": "van"}, "speed": "NaN", "timestamp": "soon"}',
    '{"extra": {"vehicle": "van", "speed": 1}, "heading": 1e2}',
    '{"vehicle": "van", "timestamp": "1740960000"}',
    '{"vehicle": "van", "timestamp": 1740960000.5}',
    '{"vehicle": "van", "timestamp": "2025-02-30T00:00:00Z"}',
    '{"vehicle": "van", "speed": 0.0, "timestamp": 1740960060}',
    '{"timestamp": "2025-03-03T00:01:00Z",\n "speed": -0.0, "vehicle": "van"}',
    '{"vehicle": "v\\u0061n", "speed": 0, "timestamp": "2025-03-02T17:01:00.000-07:00"}',
]


def tables(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)
    huts = _generate_huts(rng)
    events = [_reading_to_message(reading) for reading in _generate_readings(rng)]
    distant_parked_readings = [make_reading("Van", i, speed=0.0) for i in range(12)]
    readings = (
        _generate_readings(rng) + _generate_epoch_readings() + distant_parked_readings
    )
    return {
        "gps_readings": _with_random_ids("reading_id", readings, rng),
        "gps_topic": _with_random_ids(
            "message_id", events + [*map(message, CORRUPT_MESSAGES)], rng
        ),
        "track_starts": [
            (vehicle, *near(rng, YARD_POSITION, 50))
            for vehicle in ("van", "", "vän", "idle")
        ],
        "base_points": [
            (9, *YARD_POSITION),
            (3, *YARD_POSITION),
            *((-i, *near(rng, YARD_POSITION, 20)) for i in range(4)),
        ],
        "site_points": _with_random_ids("point_id", _generate_site_points(rng), rng),
        "huts": (hut_rows := _with_random_ids("hut_id", huts, rng))
        + hut_rows[:15]
        + hut_rows[:1] * 20,
        "hut_files": _generate_hut_files(rng, huts),
        "hut_topic": _with_random_ids(
            "message_id", _generate_hut_messages(rng, huts), rng
        ),
    }


def generate_skewed_tables(seed: int = 2) -> dict[str, list]:
    """Generate the edge-case tables with spatial skew.

    Most huts, site points and readings have distinct positions within a single hotspot. At a
    second location, dozens of sites share identical circles.
    """
    rng, records_by_table = Random(seed), tables(seed)

    def add_hotspot_rows(
        table_name: str, id_column: str, within_m: float, **choices: list
    ) -> None:
        for row_id in range(1, 701):
            latitude, longitude = near(
                rng, PLACES[1], rng.choice([within_m, within_m / 9])
            )
            overrides = {field: rng.choice(values) for field, values in choices.items()}
            position = {id_column: row_id, "latitude": latitude, "longitude": longitude}
            records_by_table[table_name].append(
                {**rng.choice(records_by_table[table_name]), **position, **overrides}
            )

    add_hotspot_rows("gps_readings", "reading_id", 170)
    add_hotspot_rows(
        "site_points",
        "point_id",
        30,
        site_id=[70] * 9 + [71],
        radius_m=[0.0, 2.0, None, 25.0],
    )
    add_hotspot_rows(
        "huts", "hut_id", 60, status=["T"], mileage_one_way=[None, 0.01, 0.02, 3.0, 8.0]
    )
    for point_id in range(1000, 1060):
        circle = {
            "latitude": YARD_POSITION[0],
            "longitude": YARD_POSITION[1] + point_id % 2 / 1e4,
            "radius_m": 20.0,
        }
        records_by_table["site_points"].append(
            {**circle, "point_id": point_id, "site_id": point_id % 43 + 2}
        )
    return records_by_table


def near(
    rng: Random, origin: tuple[float, float], within_m: float
) -> tuple[float, float]:
    """Return a random position within roughly ``within_m`` of ``origin``, wrapping at the poles."""
    lat = origin[0] + metres_to_degrees(rng.uniform(-within_m, within_m))
    lat = math.copysign(180, lat) - lat if abs(lat) > 90 else lat
    lon = origin[1] + metres_to_degrees(rng.uniform(-within_m, within_m)) / math.cos(
        math.radians(lat)
    )
    return lat, (lon + 180) % 360 - 180


def _maybe_edge_case(
    rng: Random, edge_cases: list, default: object, probability: float = 0.08
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_random_ids(id_column: str, records: list[dict], rng: Random) -> list[dict]:
    ids = rng.sample(range(-len(records), len(records)), len(records))
    return [
        {**record, id_column: base_id * 2**40} for record, base_id in zip(records, ids)
    ]


def _generate_readings(rng: Random) -> list[dict]:
    readings = []
    for vehicle in VEHICLES + ["van"] * 3:
        offset_s = 86_000 + rng.randrange(60)
        origin = YARD_POSITION
        base_speed = 0.0
        for _ in range(80):
            offset_s += _maybe_edge_case(rng, EDGE_CASE_STEPS_S, 5, 0.12)
            origin = _maybe_edge_case(rng, PLACES, origin, 0.04)
            base_speed = _maybe_edge_case(rng, [0.0, 0.0, 60.0, 120.0], base_speed)
            position = near(rng, _maybe_edge_case(rng, PLACES, origin, 0.02), 30)
            latitude, longitude = _maybe_edge_case(
                rng, INVALID_POSITIONS + PLACES, position
            )
            reading = {
                "vehicle": vehicle,
                "latitude": latitude,
                "longitude": longitude,
                "speed": _maybe_edge_case(
                    rng, EDGE_CASE_SPEEDS, base_speed + rng.random()
                ),
                "heading": _maybe_edge_case(
                    rng, EDGE_CASE_HEADINGS, rng.uniform(0, 360)
                ),
                "timestamp": _maybe_edge_case(
                    rng, [None], timestamp_at(offset_s), 0.02
                ),
                "received_at": timestamp_at(offset_s + rng.choice(DELAYS_S)),
            }
            redelivered_at = timestamp_at(offset_s + rng.choice(DELAYS_S))
            duplicate_options = [
                [reading],
                [{**reading, "speed": 1.5, "received_at": redelivered_at}],
            ]
            readings += [reading, *_maybe_edge_case(rng, duplicate_options, [])]
    return readings + [readings[-1]] * 40


def _generate_epoch_readings() -> list[dict]:
    pre_epoch_offset_s = -timestamp_at(0).timestamp() - 42.000001
    valid_fields = {
        "vehicle": "van",
        "latitude": YARD_POSITION[0],
        "speed": 1.0,
        "heading": 5.0,
    }
    return [
        {
            **valid_fields,
            "longitude": YARD_POSITION[1] + i / 1e4,
            "timestamp": event_time,
            "received_at": timestamp_at(90_000),
        }
        for i in range(10)
        if (event_time := timestamp_at(pre_epoch_offset_s + 7 * i))
    ]


def _reading_to_message(reading: dict) -> dict:
    non_finite_as_null = {
        field: None for field, v in reading.items() if v != v or v in (INF, -INF)
    }
    return {
        **message(reading | non_finite_as_null),
        "received_at": reading["received_at"],
    }


def _generate_site_points(rng: Random) -> list[dict]:
    radii = [None, None, 3.0, 8.0, 15.0, 40.0]
    points = []
    for i, origin in enumerate(PLACES[1:] * 14):
        latitude, longitude = _maybe_edge_case(
            rng, INVALID_POSITIONS, near(rng, origin, 90)
        )
        points.append(
            {
                "site_id": _maybe_edge_case(rng, [None, 99], i % 10),
                "latitude": latitude,
                "longitude": longitude,
                "radius_m": _maybe_edge_case(
                    rng, [0.0, -1.0, NAN, INF, 900.0], rng.choice(radii)
                ),
            }
        )
    zero_radius = {"site_id": 50, "latitude": 0.0, "longitude": 0.0, "radius_m": 0.0}
    large_radius = {
        "site_id": 1,
        "latitude": -70.0,
        "longitude": 10.0,
        "radius_m": 2_500_000.0,
    }
    return (
        points
        + points[:1] * 10
        + [zero_radius, zero_radius, large_radius, {"site_id": 51, "radius_m": -1.0}]
    )


def _generate_huts(rng: Random) -> list[dict]:
    huts = []
    for origin in PLACES * 25:
        position = near(rng, origin, rng.choice([60, 3000, 3000]))
        latitude, longitude = _maybe_edge_case(
            rng, INVALID_POSITIONS + [YARD_POSITION] * 9, position, 0.2
        )
        string_defaults = {
            field.name: rng.choice(EDGE_CASE_STRINGS) for field in HUT_SCHEMA
        }
        huts.append(
            {
                **string_defaults,
                "status": _maybe_edge_case(rng, ["F", "F", "t", "T ", None], "T", 0.3),
                "system": _maybe_edge_case(rng, EDGE_CASE_STRINGS, "North", 0.3),
                "name": rng.choice(
                    ["Äspen Hut", " äspen \t HUT\n", "Aspen Hut", *EDGE_CASE_STRINGS]
                ),
                "state": rng.choice(
                    ["New Mexico"] * 3 + ["Colorado", "new mexico", "", None]
                ),
                "elevation": _maybe_edge_case(
                    rng, [None, 2**31 - 1], rng.randrange(12_000)
                ),
                "latitude": latitude,
                "longitude": longitude,
                "mileage_one_way": rng.choice(
                    [None, None, -1.0, NAN, INF, 0.0, -0.0, 2.5, 9.0]
                ),
                "elevation_gain": rng.choice([None, -5, 900]),
                "capacity": rng.choice([None, -1, 0, 8, 2**31 - 1]),
            }
        )
    return huts


def csv_line(values: list) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        if any(char in text for char in ',"\\\r\n'):
            return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return text

    return ",".join(map(format_field, values))


def _generate_hut_files(rng: Random, huts: list[dict]) -> list[dict]:
    def generate_csv_record() -> str:
        hut = dict(rng.choice(huts), status=rng.choice(["T", "F", None]))
        hut["name"] = _maybe_edge_case(rng, ["New Hut"], hut["name"])
        hut["elevation"] = _maybe_edge_case(
            rng, ["9,100", "12.0", " 5", "+7", 2**31], 100, 0.3
        )
        hut["mileage_one_way"] = _maybe_edge_case(
            rng, ["4.5 mi", "4.5f", ".5", "1e2"], 2.5, 0.3
        )
        values = [hut[name] for name in HUT_SCHEMA.names]
        return csv_line(
            _maybe_edge_case(
                rng, [values[:4], values[:16], values + ["x"]], values, 0.2
            )
        )

    files = []
    for num_records in (0, 1, 5, 20, 20, 60):
        header = rng.choice(["", "\ufeff"]) + ",".join(HUT_SCHEMA.names).upper()
        lines = [
            header,
            *(
                _maybe_edge_case(rng, [""], generate_csv_record())
                for _ in range(num_records)
            ),
        ]
        content = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
        content = rng.choice([content, content.rstrip("\r\n")])
        files.append(
            {
                "file_name": "a/b.csv",
                "uploaded_at": timestamp_at(num_records % 4),
                "content": content,
            }
        )
    return with_sequential_ids(
        "file_id",
        files + [{"file_name": "", "uploaded_at": timestamp_at(0), "content": ""}],
    )


def _generate_hut_messages(rng: Random, huts: list[dict]) -> list[dict]:
    def build_payload(hut: dict) -> str:
        fields = [rng.choice("TTF"), hut["system"], hut["name"], hut["state"]]
        return "|".join("null" if field is None else field for field in fields)

    flapping_hut = {"system": "North", "name": "Flap", "state": "New Mexico"}
    payloads = [build_payload(hut) for hut in huts * 2 + [flapping_hut] * 100] + [
        None,
        "",
        "|||",
        "T|x",
    ]
    messages = [message(payload, rng.randrange(40) * 5000) for payload in payloads]
    return [{**msg, "key": rng.choice([None, b"", b"k"])} for msg in messages]
