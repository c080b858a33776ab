"""Test the output and idempotency of batch jobs that maintain stored tables."""

from __future__ import annotations

from datetime import date

import pytest

from cairnway.functions.payloads import cast_messages_to_string
from cairnway.plans.gps.activity import ActivitySummaries
from cairnway.plans.gps.archive import Archive
from cairnway.plans.huts import deliveries
from cairnway.plans.huts.messages import publish_changes
from cairnway.plans.places.base import build_base_geofence
from cairnway.plans.places.daily import DailySummaries, daily_summary
from cairnway.plans.speed.lateness import WindowStore
from cairnway.plans.speed.windows import compute_window_statistics
from cairnway.schemas import BASE_POINT_SCHEMA
from cairnway.sources.hut_csv import read_records
from cairnway.sources.tables import split_by_day_received
from cairnway.sources.topics import FolderTopic
from tests.support import (
    NAN,
    assert_rows,
    timestamp_at,
    metres_to_degrees,
    huts,
    make_reading,
    readings,
    rows,
    stopped_at_move,
    table,
)

SECONDS_PER_DAY = 86_400


def create_csv_batch(spark, tmp_path, *lines: str):
    """Write a test CSV and read it back, padding lines that end in a comma to 17 fields."""
    padded_lines = (
        line + "," * (16 - line.count(",")) if line.endswith(",") else line
        for line in lines
    )
    (tmp_path / "huts.csv").write_text("\n".join(["header", *padded_lines]))
    return read_records(spark, str(tmp_path / "huts.csv"))


def hut(status: str | None, name: str | None) -> dict:
    return {
        "status": status,
        "system": "North",
        "name": name,
        "state": "Utah",
        "elevation": 1,
    }


def test_ingestion_quarantines_raw_invalid_records_and_is_idempotent(spark, tmp_path):
    lines = [
        "T,North,Aspen,Utah,9100,",
        "T,North,Birch,Utah,high,",
        "T,,Cedar,Utah,",
        "T,N,Dune",
    ]
    validation_result = deliveries.ValidationResult(
        spark, str(tmp_path / "intake"), "string"
    )
    for _ in range(2):
        validation_result.load(create_csv_batch(spark, tmp_path, *lines), "monday")
    assert rows(validation_result.accepted.read().select("name", "elevation")) == [
        ("Aspen", 9100)
    ]
    assert rows(
        validation_result.quarantine.read().select(
            "verdict", "elevation", "ragged_record"
        )
    ) == [
        ("bad_number", "high", None),
        ("field_count", None, "T,N,Dune"),
        ("missing_required", None, None),
    ]


def test_catalogue_upsert_is_idempotent(spark, tmp_path):
    catalogue = deliveries.Catalogue(spark, str(tmp_path / "catalogue"))
    existing_df = huts(
        spark, hut("T", "Aspen"), hut("F", "Aspen"), hut("T", "Birch"), hut("T", None)
    )
    lines = [
        "F,North,Aspen,Utah,5,",
        "T,North,Aspen,Utah,",
        "T,North,Cedar,Utah,7,",
        "F,,Dune,",
    ]
    for _ in range(2):
        catalogue.upsert(
            create_csv_batch(spark, tmp_path, *lines), "monday", initial=existing_df
        )
        assert rows(
            catalogue.huts.read().select("name", "hut_id", "status", "elevation")
        ) == [
            ("Aspen", 2, "T", None),
            ("Birch", 3, "T", 1),
            ("Cedar", None, "T", 7),
        ]
        rejected_df = catalogue.set_aside.read().select("hut_id", "name")
        assert rows(rejected_df) == [(None, "Dune"), (4, None)]


def test_publishes_only_new_or_changed_records(spark, tmp_path):
    topic = FolderTopic(str(tmp_path), "topic")
    existing_df = huts(spark, hut("T", "Same"), hut(None, "Blank"), hut("T", "Closed"))
    lines = [
        "T,North,Same,Utah",
        ",North,Blank,Utah",
        "F,North,Closed,Utah",
        ",North,New,Utah",
    ]
    publish_changes(existing_df, create_csv_batch(spark, tmp_path, *lines), topic)
    expected = [(None, "F|North|Closed|Utah"), (None, "null|North|New|Utah")]
    assert rows(cast_messages_to_string(topic.read(spark))) == expected


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    archive = Archive(spark, str(tmp_path))
    archive.load(
        readings(
            spark,
            make_reading("a", 0),
            make_reading("a", SECONDS_PER_DAY),
            make_reading("b", SECONDS_PER_DAY),
        )
    )
    return archive


def corrections(spark):
    return readings(
        spark,
        make_reading(
            "a",
            SECONDS_PER_DAY,
            speed=None,
            received_at=timestamp_at(2 * SECONDS_PER_DAY),
        ),
        make_reading("a", 2 * SECONDS_PER_DAY),
    )


def assert_archive_corrected(archive: Archive) -> None:
    days = [date(2025, 3, day) for day in (3, 4, 5)]
    archive_df = archive.read().select(
        "vehicle", "event_date", "first_load", "last_load", "speed"
    )
    assert rows(archive_df) == [
        ("a", days[0], days[0], days[0], 36.0),
        ("a", days[1], days[1], days[2], None),
        ("a", days[2], days[2], days[2], 36.0),
        ("b", days[1], days[1], days[1], 36.0),
    ]


def test_load_rewrites_only_affected_partitions_and_is_idempotent(
    spark, strategy, archive
):
    unaffected_files = archive.table.read(["2025-03-03"]).inputFiles()
    for batch_df in (corrections(spark), corrections(spark), readings(spark)):
        archive.load(batch_df)
        assert_archive_corrected(archive)
    assert archive.table.read(["2025-03-03"]).inputFiles() == unaffected_files


def test_load_interrupted_before_commit_can_be_retried(spark, archive):
    rows_before = rows(archive.read())
    with stopped_at_move(1):
        archive.load(corrections(spark))
    assert rows(archive.read()) == rows_before
    archive.load(corrections(spark))
    assert_archive_corrected(archive)


def test_load_interrupted_between_partitions_recovers_on_next_run(
    spark, archive, tmp_path
):
    with stopped_at_move(3):
        archive.load(corrections(spark))
    Archive(spark, str(tmp_path)).load(corrections(spark))
    assert_archive_corrected(archive)
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_repaired_windows_match_full_recomputation(spark, tmp_path):
    readings_df = readings(
        spark,
        make_reading("a", 1, speed=10.0, received_at=timestamp_at(34.999)),
        make_reading("a", 2, speed=40.0, received_at=timestamp_at(35)),
        make_reading("a", 3, speed=None, received_at=timestamp_at(SECONDS_PER_DAY)),
        make_reading(None, 31, speed=NAN, received_at=timestamp_at(SECONDS_PER_DAY)),
        make_reading("a", SECONDS_PER_DAY),
        make_reading("a", None),
    )
    store = WindowStore(spark, str(tmp_path))
    store.store_on_time(readings_df)
    assert rows(store.statistics()) == [
        (timestamp_at(0), "a", 1, 10.0),
        (timestamp_at(SECONDS_PER_DAY), "a", 1, 36.0),
    ]
    for _ in range(2):
        store.repair(readings_df)
        assert_rows(
            store.statistics(),
            rows(compute_window_statistics(readings_df).drop("window_end")),
        )


@pytest.fixture(scope="module")
def three_days(spark):
    """Return readings where several arrive a day or two late, one timestamped just after midnight."""

    def build_reading(
        vehicle: str, event_second: float, arrival_day: int, north_m: float = 0.0
    ) -> dict:
        received_at = timestamp_at(
            max(event_second + 1, arrival_day * SECONDS_PER_DAY + 100)
        )
        return make_reading(
            vehicle,
            event_second,
            received_at=received_at,
            latitude=40 + metres_to_degrees(north_m),
        )

    return readings(
        spark,
        *(
            build_reading("a", 200, 0),
            build_reading("b", 210, 0),
            build_reading("a", SECONDS_PER_DAY - 10, 0),
        ),
        *(build_reading("a", 205, 1, 50), build_reading("c", SECONDS_PER_DAY + 500, 1)),
        *(
            build_reading("a", 202, 2, 90),
            build_reading("a", SECONDS_PER_DAY + 10, 2, 100),
            build_reading("c", 2 * SECONDS_PER_DAY + 300, 2),
        ),
    )


@pytest.fixture(scope="module")
def loads(three_days):
    """Return each arrival day's batch twice, followed by a replay of the first batch."""
    daily_batches = split_by_day_received(three_days)
    return [batch_df for batch_df in daily_batches for _ in range(2)] + daily_batches[
        :1
    ]


def test_incremental_activity_summary_matches_full_load(
    spark, tmp_path, three_days, loads
):
    full_summaries = ActivitySummaries(spark, f"{tmp_path}/at_once")
    full_summaries.summarise(three_days)
    for batch_df in loads:
        (
            incremental_summaries := ActivitySummaries(spark, f"{tmp_path}/daily")
        ).summarise(batch_df)
    assert rows(incremental_summaries.active_vehicles()) == rows(
        full_summaries.active_vehicles()
    )
    assert rows(incremental_summaries.active_vehicles())[0] == ("all", None, 8, 3)


def test_incremental_window_repair_matches_backfill(spark, tmp_path, three_days, loads):
    for batch_df in loads:
        store = WindowStore(spark, str(tmp_path))
        store.store_on_time(batch_df)
        store.repair(batch_df)
    assert_rows(
        store.statistics(),
        rows(compute_window_statistics(three_days).drop("window_end")),
    )
    assert rows(store.statistics())[0] == (timestamp_at(180), "a", 3, 36.0)


def test_incremental_daily_summary_matches_full_load(
    spark, tmp_path, three_days, loads
):
    geofence = build_base_geofence(table(spark, BASE_POINT_SCHEMA, [(1, 40.0, -105.0)]))
    for batch_df in loads:
        DailySummaries(spark, str(tmp_path)).load(batch_df, geofence)
    expected_df = daily_summary(three_days, geofence)
    assert_rows(
        spark.read.parquet(str(tmp_path)).select(*expected_df.columns),
        rows(expected_df),
    )
    assert rows(expected_df)[0] == (
        "a",
        date(2025, 3, 3),
        4,
        2,
        pytest.approx(230.0),
        25.0,
        0.0,
    )
