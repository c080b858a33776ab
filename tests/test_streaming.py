"""Watermarks, restarts and failures of the streaming jobs."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from cairnway.plans.places.base import build_base_geofence
from cairnway.plans.places.sites import build_site_circles
from cairnway.schemas import BASE_POINT_SCHEMA, SITE_POINT_SCHEMA
from cairnway.sources.stored import OutputFolder
from cairnway.sources.topics import EARLIEST, LATEST, FolderTopic
from cairnway.streaming import gps, huts, outputs, runs, vehicles
from cairnway.streaming.replay import Replay
from cairnway.streaming.runs import Branch, Run
from tests import awkward
from tests.support import (
    SQL_BY_QUERY,
    assert_rows,
    timestamp_at,
    limits,
    messages,
    make_reading,
    rows,
    run_sql,
    table,
    write_tables,
)

SECONDS_PER_HOUR = 3600


class Rig:
    """A topic, a checkpoint and output tables in a test's own folder."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.topic = FolderTopic(str(folder), "topic")
        self.run = Run(f"{folder}/checkpoint", until_caught_up=True, state_partitions=2)

    def send(self, *values) -> None:
        self.topic.restore(messages(self.spark, *values).coalesce(1))

    def stream(self, start: str = EARLIEST):
        return self.topic.subscribe(self.spark, self.run.checkpoint, start)

    def output(self, name: str):
        return outputs.parquet(f"{self.folder}/{name}")

    def branch(self, stream) -> Branch:
        return Branch("out", stream, self.output("out"))

    def stored(self, branch: Branch) -> list[tuple]:
        location = f"{self.folder}/{branch.name}"
        return rows(outputs.read_appended(self.spark, location, branch.rows.schema))

    def deliver(self, branch: Branch, *values) -> int:
        """Send messages and run the branch anew. Returns how many rows of state it then holds."""
        self.send(*values)
        with self.run.start([branch]) as running:
            running.wait()
            return sum(
                s.numRowsTotal for s in running.queries[0].lastProgress.stateOperators
            )


@pytest.fixture
def rig(spark, tmp_path) -> Rig:
    return Rig(spark, tmp_path)


@pytest.fixture
def fence(spark):
    return build_base_geofence(
        table(spark, BASE_POINT_SCHEMA, [(1, 40.0, -105.0), (2, 40.0, -105.00001)])
    )


def test_windows_close_by_the_latest_time_of_any_vehicle_and_survive_restarts(rig):
    steps = [
        (
            [
                ("a", 0, 50),
                ("a", 10, 52),
                ("b", 29.999, 40),
                ("a", 30, 60),
                ("a", None, 99),
            ],
            [],
        ),
        ([("a", 34.999, 62)], []),
        ([("a", 5, 54), ("b", 20, None)], []),
        (
            [("a", 35, 64)],
            [
                (timestamp_at(0), timestamp_at(30), "a", 3, 52.0),
                (timestamp_at(0), timestamp_at(30), "b", 2, 40.0),
            ],
        ),
        ([("a", 15, 999)], []),
        ([("b", 65, 10)], [(timestamp_at(30), timestamp_at(60), "a", 3, 62.0)]),
    ]
    windows = rig.branch(gps.speed_windows(rig.stream()))
    emitted = []
    for events, closed in steps:
        state = rig.deliver(
            windows, *(make_reading(v, second, speed=s) for v, second, s in events)
        )
        emitted += closed
        assert rig.stored(windows) == emitted
    assert state == 1


def test_the_first_delivery_loses_nothing_however_early_its_clocks(rig):
    epoch = -timestamp_at(0).timestamp()
    branches = [
        Branch("windows", gps.speed_windows(rig.stream()), rig.output("windows")),
        Branch(
            "sevens", gps.speed_windows(rig.stream(), window_s=77), rig.output("sevens")
        ),
        Branch(
            "distinct", gps.deduplicate_events(rig.stream()), rig.output("distinct")
        ),
        gps.sessions(rig.stream(), rig.output("sessions")),
    ]
    rig.send(
        make_reading("a", epoch - 40), make_reading("a", epoch), make_reading("a", 0)
    )
    rig.run.execute(branches)
    windows, sevens, distinct, sessions = map(rig.stored, branches)
    assert [row[0] for row in windows] == [
        timestamp_at(epoch - 60),
        timestamp_at(epoch),
    ]
    assert [row[0] for row in sevens] == [timestamp_at(epoch - 77), timestamp_at(epoch)]
    assert [row[-1] for row in distinct] == [
        timestamp_at(epoch - 40),
        timestamp_at(epoch),
        timestamp_at(0),
    ]
    assert sessions == [("a", timestamp_at(epoch - 40), timestamp_at(epoch), 2, 36.0)]


def test_a_micro_batch_does_not_shuffle_a_large_index_of_sites(rig):
    points = table(
        rig.spark, SITE_POINT_SCHEMA, [(1, 7, 40.0, -105.0), (2, 7, 40.0, -105.00001)]
    )
    with limits(rig.spark, broadcast_bytes=-1):
        windows = rig.branch(gps.site_windows(rig.stream(), build_site_circles(points)))
    rig.send(make_reading("a", 0), make_reading("far away", 35, longitude=9.0))
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with rig.run.start([replace(windows, settings=no_broadcast)]) as running:
        running.wait()
        plan = running.queries[0]._jsq.explainInternal(False)
    assert rig.stored(windows) == [(7, timestamp_at(0), 1, 36.0)]
    assert (
        plan.count("SortMergeJoin") == 2
        and "Exchange hashpartitioning(_table" not in plan
    )


def test_a_large_index_of_sites_is_not_broadcast_however_small_its_file(rig):
    location = f"{rig.folder}/points"
    table(rig.spark, SITE_POINT_SCHEMA, [(1, 7, 40.0, -105.0)]).write.parquet(location)
    with limits(rig.spark, broadcast_bytes=-1):
        sites = build_site_circles(rig.spark.read.parquet(location))
        windows = rig.branch(gps.site_windows(rig.stream(), sites))
    rig.send(make_reading("a", 0), make_reading("far away", 35, longitude=9.0))
    with rig.run.start([windows]) as running:
        running.wait()
        plan = running.queries[0]._jsq.explainInternal(False)
    assert rig.stored(windows) == [(7, timestamp_at(0), 1, 36.0)]
    assert (
        plan.count("SortMergeJoin") == 2
        and "Exchange hashpartitioning(_table" not in plan
    )


def test_a_session_spans_restarts_and_closes_after_the_pause_and_the_lateness(rig):
    sessions = gps.sessions(rig.stream(), rig.output("sessions"))
    rig.deliver(sessions, make_reading("a", 0, speed=10.0))
    rig.deliver(
        sessions, make_reading("a", 300, speed=None), make_reading("b", 604.999)
    )
    assert rig.stored(sessions) == []
    assert rig.deliver(sessions, make_reading("b", 605)) == 1
    assert rig.stored(sessions) == [("a", timestamp_at(0), timestamp_at(300), 2, 10.0)]


def test_copies_are_recognised_for_48_hours_and_then_forgotten(rig):
    distinct = rig.branch(
        gps.deduplicate_events(rig.stream()).select("timestamp", "speed")
    )
    rig.deliver(
        distinct, make_reading("a", 0), make_reading("a", 0), make_reading("a", 1)
    )
    rig.deliver(
        distinct,
        make_reading("a", 0),
        make_reading("a", 0, speed=1.0),
        make_reading("a", 48 * SECONDS_PER_HOUR),
    )
    state = rig.deliver(distinct, make_reading("a", 0, speed=2.0), make_reading("a", 1))
    expected = [
        (timestamp_at(0), 1.0),
        (timestamp_at(0), 36.0),
        (timestamp_at(1), 36.0),
        (timestamp_at(48 * SECONDS_PER_HOUR), 36.0),
    ]
    assert rig.stored(distinct) == expected and state == 2


def test_a_flood_of_copies_is_merged_before_it_reaches_the_state(rig):
    distinct = rig.branch(gps.deduplicate_events(rig.stream()))
    rig.send(*[make_reading("a", 0, speed=None)] * 500)
    with rig.run.start([distinct]) as running:
        running.wait()
        [state] = running.queries[0].recentProgress[0].stateOperators
    assert (
        len(rig.stored(distinct)) == 1
        and state.customMetrics["numDroppedDuplicateRows"] == 0
    )


def test_on_a_cluster_the_state_is_kept_on_disk(rig, monkeypatch):
    monkeypatch.setattr(runs, "is_local", lambda spark: False)
    windows = rig.branch(gps.speed_windows(rig.stream()))
    rig.deliver(windows, make_reading("a", 0))
    rig.deliver(windows, make_reading("a", 1), make_reading("a", 35))
    assert rig.stored(windows) == [(timestamp_at(0), timestamp_at(30), "a", 2, 36.0)]
    assert list(rig.folder.glob("checkpoint/out/state/**/*.changelog"))


def test_a_new_subscriber_skips_the_history_but_nothing_after_its_first_start(rig):
    rig.send("history")
    for value in ("while running", "while stopped"):
        tail = huts.tail(rig.stream(LATEST), rig.output("tail"))
        rig.send(value)
    rig.run.execute([tail])
    assert rig.stored(tail) == [(None, "while running"), (None, "while stopped")]


def test_each_branch_resumes_from_its_own_position(rig, fence):
    raw, nearby, windows = gps.build_subscriber_branches(
        rig.stream(), fence, rig.output
    )
    rig.deliver(raw, make_reading("a", 0), "made up, and not JSON")
    rig.send(make_reading("a", 35, latitude=41.0))
    with replace(rig.run, until_caught_up=False).start(
        [raw, nearby, windows]
    ) as running:
        running.catch_up()
        assert {query.name for query in rig.spark.streams.active} == {
            "raw",
            "nearby",
            "windows",
        }
    assert [len(rig.stored(branch)) for branch in (raw, nearby, windows)] == [3, 1, 1]


def test_a_failing_branch_stops_the_others_and_is_raised(rig, fence):
    raw, nearby, windows = gps.build_subscriber_branches(
        rig.stream(), fence, rig.output
    )
    failing = replace(
        nearby, rows=nearby.rows.selectExpr("string(raise_error('no room')) AS x")
    )
    rig.send(make_reading("a", 0))
    with pytest.raises(StreamingQueryException, match="no room"):
        replace(rig.run, until_caught_up=False).execute([raw, windows, failing])
    assert rig.spark.streams.active == []


def test_starting_a_stream_leaves_the_sessions_settings_alone(rig):
    before = rig.spark.conf.getAll
    rig.deliver(
        gps.sessions(rig.stream(), rig.output("sessions")), make_reading("a", 0)
    )
    assert rig.spark.conf.getAll == before


@pytest.mark.parametrize("shown", [0, 4, 50])
def test_a_console_fetches_only_the_rows_that_it_prints(
    rig, monkeypatch, capsys, shown
):
    frame, fetched = type(rig.spark.range(0)), []

    def watched(fetch):
        def recorded(self):
            found = list(fetch(self))
            fetched.extend(found)
            return found if fetch.__name__ == "collect" else iter(found)

        return recorded

    rig.send(*(f"T|N|Hut {number % 30}|Utah" for number in range(60)))
    branch = huts.tail(
        rig.stream().dropDuplicates(["value"]), outputs.console_sink(shown)
    )
    for name in ("collect", "toLocalIterator"):
        monkeypatch.setattr(frame, name, watched(getattr(frame, name)))
    rig.run.execute([branch])
    printed = capsys.readouterr().out
    assert len(fetched) == printed.count("|Utah") == min(shown, 30)
    assert (
        f"and {30 - shown} more rows" in printed
        if shown < 30
        else "more rows" not in printed
    )
    assert rig.deliver(branch, "T|N|Hut 30|Utah") == 31


def test_bad_messages_are_quarantined_with_their_bytes(rig):
    valid, quarantine = gps.build_ingest_branches(rig.stream(), str(rig.folder))
    rig.send(make_reading("a", -1), make_reading("a", 0), "made up, and not JSON")
    rig.run.execute([valid, quarantine])
    assert rig.stored(quarantine) == [(3, "unreadable", None, b"made up, and not JSON")]
    dates = sorted(path.name for path in (rig.folder / "valid").glob("event_date=*"))
    assert dates == ["event_date=2025-03-02", "event_date=2025-03-03"]


@pytest.fixture(params=["before", "after"])
def crash_once(request, monkeypatch):
    """Arm a failure just before or just after the next write to the named table."""
    write = OutputFolder.write

    def arm(name: str) -> None:
        def crash(self, *arguments):
            if not self.folder.location.endswith(name):
                return write(self, *arguments)
            monkeypatch.undo()
            if request.param == "after":
                write(self, *arguments)
            raise InterruptedError("power cut")

        monkeypatch.setattr(OutputFolder, "write", crash)

    return arm


def publish_and_recover(rig, branch, *values) -> None:
    with pytest.raises(StreamingQueryException, match="power cut"):
        rig.deliver(branch, *values)
    rig.run.execute([branch])


def test_a_repeated_batch_counts_once_and_late_events_move_nothing(rig, crash_once):
    positions = vehicles.LatestPositions(rig.spark, f"{rig.folder}/positions")
    branch = positions.branch(rig.stream())
    rig.deliver(branch, make_reading("a", 9, latitude=1.0))
    crash_once("positions")
    publish_and_recover(rig, branch, make_reading("a", 5, latitude=2.0))
    assert rows(positions.table.read().select("latitude", "event_count")) == [(1.0, 2)]


def test_a_repeated_batch_raises_each_alert_once(rig, fence, crash_once):
    alerts = vehicles.GeofenceAlerts(rig.spark, str(rig.folder))
    branch = alerts.branch(rig.stream(), fence)
    away = {"latitude": 41.0}
    rig.deliver(branch, make_reading("a", 10))
    late = make_reading("a", 10, **away)
    leaves = make_reading("a", 20, **away)
    returns = make_reading("a", 30)
    crash_once("sides")
    publish_and_recover(rig, branch, returns, late, leaves)
    found = rows(alerts.transitions.read().select("timestamp", "transition"))
    assert found == [
        (timestamp_at(10), "enter"),
        (timestamp_at(20), "exit"),
        (timestamp_at(30), "enter"),
    ]


def test_the_live_report_follows_each_huts_latest_status(rig, crash_once):
    report = huts.LiveReport(rig.spark, str(rig.folder))
    branch = report.branch(rig.stream())
    rig.deliver(branch, "T|N|Aspen|Utah", "T|N|Birch|Utah")
    assert rows(report.counts.read()) == [("Utah", 2, 2)]
    crash_once("statuses")
    # Each delivery's messages arrive at 0, 1, 2 seconds, so this news of Birch is the older.
    publish_and_recover(rig, branch, "F|N|Birch|Utah", "F|N|Aspen|Utah")
    assert rows(report.counts.read()) == [("Utah", 2, 1)]


def test_the_order_of_deliveries_does_not_matter_to_the_current_state(spark, tmp_path):
    data_dir = write_tables(tmp_path, **awkward.tables())
    report = huts.LiveReport(spark, f"{tmp_path}/report")
    positions = vehicles.LatestPositions(spark, f"{tmp_path}/positions")
    for topic, job in {"hut_topic": report, "gps_topic": positions}.items():
        replay = Replay(spark, data_dir, topic)
        replay.play(job.branch(replay.subscribe()), deliveries=replay.in_parts(2)[::-1])
    assert_rows(
        report.counts.read(), run_sql(data_dir, SQL_BY_QUERY["stream_hut_report"])
    )
    assert_rows(
        positions.table.read(),
        run_sql(data_dir, SQL_BY_QUERY["stream_latest_position"]),
    )
