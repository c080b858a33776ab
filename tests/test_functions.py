"""Test column expressions for geometry, event time, precision and message formats."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cairnway.functions import event_time, geo, payloads
from cairnway.functions.geo import Position
from cairnway.plans.gps import events
from cairnway.schemas import GPS_EVENT_SCHEMA, HUT_SCHEMA, conform_to_schema
from tests.support import (
    INF,
    NAN,
    assert_rows,
    timestamp_at,
    huts,
    limits,
    messages,
    metres,
    make_reading,
    readings,
    rows,
    table,
)

ALL_NULLS = (None,) * 6


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "double", within: float = 0
) -> None:
    """Assert that ``expression`` maps each key of ``cases`` (input columns a to d) to its value."""
    inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
    schema = "n int, " + ", ".join(f"{name} {data_type}" for name in "abcd")
    input_df = table(spark, schema, [(n, *values) for n, values in enumerate(inputs)])
    assert_rows(input_df.select("n", expression), enumerate(cases.values()), within)


def test_distance_matches_known_values(spark):
    cases = {
        (37.0, -122.0, 37.0, -122.0): 0.0,
        (0.0, 0.0, 1.0, 0.0): 111_194.927,
        (0.0, 179.99996, 0.0, -179.99996): 8.896,
        (90.0, 0.0, 90.0, 120.0): 0.0,
        (0.0, 0.0, 0.0, 180.0): 20_015_086.796,
        (0.08, 0.0, -0.08, 180.0): 20_015_086.796,
        (None, 0.0, 0.0, 0.0): None,
        (0.0, NAN, 0.0, 0.0): None,
        (0.0, 0.0, INF, 0.0): None,
    }
    assert_expression_results(
        spark,
        geo.distance_m(Position("a", "b"), Position("c", "d")),
        cases,
        within=0.001,
    )


positions = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(positions, positions), min_size=20, max_size=40))
def test_distance_is_symmetric_and_matches_vector_angle_formula(spark, pairs):
    cases = {(*start, *end): metres(start, end) for start, end in pairs}
    cases |= {(*end, *start): metres(start, end) for start, end in pairs}
    # For nearly antipodal points, the haversine formula is only accurate to a few decimetres.
    assert_expression_results(
        spark, geo.distance_m(Position("a", "b"), Position("c", "d")), cases, within=0.3
    )


def test_dead_reckoning_projects_position_one_second_ahead(spark):
    lat, lon = geo.dead_reckon(Position(37.7749, -122.4194), 50.0, "a", 1.0)
    assert_expression_results(
        spark, lat, {0.0: 37.775025, 90.0: 37.7749, 540.0: 37.774775}, within=1e-6
    )
    assert_expression_results(
        spark, lon, {0.0: -122.4194, 90.0: -122.419242}, within=1e-6
    )


def test_angles_wrap(spark):
    assert_expression_results(
        spark, geo.wrap_heading("a"), {-1.5: 358.5, -400.0: 320.0, 360.0: 0.0, 0.1: 0.1}
    )
    assert_expression_results(
        spark, geo.wrap_longitude("a"), {180.0: -180.0, -181.0: 179.0, 0.1: 0.1}
    )
    assert_expression_results(
        spark,
        geo.heading_difference("a", "b"),
        {(359.0, 1.0): 2.0, (-400.0, 725.0): 45.0},
    )
    assert_expression_results(
        spark,
        geo.longitude_difference("a", "b"),
        {(179.0, -179.0): 2.0, (90.0, -90.0): 180.0},
    )


def test_periods_are_end_exclusive_and_support_pre_epoch_timestamps(spark):
    just_before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    expected_starts = {
        timestamp_at(29.999999): timestamp_at(0),
        timestamp_at(30): timestamp_at(30),
        just_before_epoch: just_before_epoch.replace(second=30, microsecond=0),
        None: None,
    }
    assert_expression_results(
        spark, event_time.period_start("a", 30), expected_starts, "timestamp"
    )
    expected_dates = {
        timestamp_at(0): date(2025, 3, 3),
        timestamp_at(-1): date(2025, 3, 2),
        just_before_epoch: date(1969, 12, 31),
    }
    assert_expression_results(
        spark, event_time.utc_date("a"), expected_dates, "timestamp"
    )


def test_normalise_wraps_heading_then_rounds_half_away_from_zero(spark):
    raw_df = readings(
        spark,
        make_reading(
            "a",
            0,
            latitude=1.0000005,
            longitude=-1.0000005,
            speed=1.005,
            heading=359.996,
        ),
        make_reading(
            "a", 0, latitude=NAN, longitude=None, speed=-0.125, heading=-400.0
        ),
        make_reading("a", 0, latitude=INF, longitude=500.0, speed=-INF, heading=INF),
    )
    assert_rows(
        events.normalise(raw_df).select(
            "reading_id", "latitude", "longitude", "speed", "heading"
        ),
        [
            (1, 1.000001, -1.000001, 1.01, 360.0),
            (2, NAN, None, -0.13, 320.0),
            (3, INF, 500.0, -INF, NAN),
        ],
        within=0,
    )


def test_gps_message_has_all_fields_in_order_and_utc_millisecond_timestamp(spark):
    readings_df = readings(
        spark, make_reading('vän "7"', 5.120999, speed=None, heading=-1.5)
    )
    [(key, value)] = rows(events.as_messages(readings_df))
    assert key is None
    assert list(json.loads(value).items()) == [
        ("vehicle", 'vän "7"'),
        ("latitude", 40.0),
        ("longitude", -105.0),
        ("speed", None),
        ("heading", 358.5),
        ("timestamp", "2025-03-03T00:00:05.120+00:00"),
    ]


def test_decode_gps_keeps_all_messages_and_parsable_fields(spark):
    def make_event(**fields) -> tuple:
        return tuple(fields.get(name) for name in GPS_EVENT_SCHEMA.names)

    # Synthetic messages, including deliberately malformed ones.
    cases = {
        None: ALL_NULLS,
        "": ALL_NULLS,
        "junk": ALL_NULLS,
        '{"vehicle": "a", "speed": 1': ALL_NULLS,
        '[{"vehicle": "a"}]': ALL_NULLS,
        '{"Vehicle": "a", "more": {"speed": 1}}': ALL_NULLS,
        '{"vehicle": "a", "speed": "12", "heading": 3}': make_event(
            vehicle="a", heading=3.0
        ),
        '{"vehicle": 7, "speed": true, "latitude": 1e1}': make_event(latitude=10.0),
        '{"vehicle": "7", "speed": "NaN"}': make_event(vehicle="7"),
        '{"timestamp": "2025-03-03T00:00:01Z"}': make_event(timestamp=timestamp_at(1)),
        '{"timestamp": "2025-03-02T17:00:01.5-07:00"}': make_event(
            timestamp=timestamp_at(1.5)
        ),
        '{"timestamp": 1740960002}': make_event(timestamp=timestamp_at(2)),
        '{"timestamp": "2025-03-03T00:01Z"}': make_event(timestamp=timestamp_at(60)),
        '{"timestamp": "2025-03-03T01:02+01:00"}': make_event(
            timestamp=timestamp_at(120)
        ),
        '{"timestamp": "20250303T000103Z"}': make_event(timestamp=timestamp_at(63)),
        '{"timestamp": "20250303T02-0130"}': make_event(
            timestamp=timestamp_at(3.5 * 3600)
        ),
        '{"timestamp": "2025-03-03T00:00:46,120Z"}': make_event(
            timestamp=timestamp_at(46.12)
        ),
        '{"timestamp": 9223372036855, "speed": 1}': make_event(speed=1.0),
        '{"vehicle": "a", "speed": 1} junk': ALL_NULLS,
        '{"vehicle": "a", "speed": 1}{"vehicle": "b"': ALL_NULLS,
        '{"vehicle": "a"}, {"vehicle": "b"}': ALL_NULLS,
        '{"vehicle": "a"}, {}] junk': ALL_NULLS,
        ' {"vehicle": "a"}\n': make_event(vehicle="a"),
        '{"timestamp": "2025", "speed": 2}': make_event(speed=2.0),
        '{"timestamp": "2025-03-03T00:00:01", "speed": 3}': make_event(speed=3.0),
    }
    decoded_df = payloads.decode_gps(messages(spark, *cases), "message_id")
    assert_rows(decoded_df, [(n, *event) for n, event in enumerate(cases.values(), 1)])


def test_epoch_seconds_limit_applies_only_when_configured(spark):
    def decode_epoch_seconds() -> list[tuple]:
        decoded_df = payloads.decode_gps(
            messages(spark, '{"timestamp": 1741594546120}')
        )
        return rows(decoded_df.select(F.unix_seconds("timestamp")))

    assert decode_epoch_seconds() == [(1741594546120,)]
    with limits(spark, most_epoch_seconds=253_402_300_799):
        assert decode_epoch_seconds() == [(None,)]


def test_hut_payload_writes_literal_nulls_and_does_not_escape(spark):
    huts_df = huts(spark, {"status": "T", "system": None, "name": " a|b", "state": ""})
    assert rows(huts_df.select(payloads.hut_payload())) == [("T|null| a|b|",)]


def test_decode_huts_requires_exactly_four_fields(spark):
    messages_df = messages(spark, "T|null|a|", "T|a|b", "T|a|b|c|d", None, "")
    decoded_df = payloads.decode_huts(messages_df).select(*payloads.HUT_MESSAGE_FIELDS)
    assert rows(decoded_df) == [("T", "null", "a", "")]


def test_conform_to_schema_reorders_casts_and_reports_missing_columns(spark):
    strings_df = spark.range(1).select(
        "id", *(F.lit("7").alias(name) for name in reversed(HUT_SCHEMA.names))
    )
    assert conform_to_schema(strings_df, HUT_SCHEMA).dtypes == [
        (f.name, f.dataType.simpleString()) for f in HUT_SCHEMA
    ]
    with pytest.raises(ValueError, match="state, dogs"):
        conform_to_schema(strings_df.drop("dogs", "state"), HUT_SCHEMA)
