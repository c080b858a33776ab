"""End-to-end tests for each CLI command, from arguments to stored output."""

from __future__ import annotations

import logging
import os
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

import cairnway
from cairnway import cli
from cairnway.cli.options import BROKER_ENV_VAR
from cairnway.functions.payloads import cast_messages_to_string
from cairnway.sources.hut_csv import read_huts
from cairnway.sources.topics import FolderTopic, KafkaTopic
from tests.support import (
    timestamp_at,
    messages,
    with_sequential_ids,
    make_reading,
    rows,
    write_tables,
)

# Synthetic data. All locations and brokers in this module are fictional too.
HUTS_CSV = """status,system,name,state
T,North,Aspen,Colorado,,,,,,,,,,,,,
t,North,Birch,Colorado
F,South,Cedar,New Mexico
T,,Dune,New Mexico
T,East,Elm,Idaho
,East,Fir,
"""

STREAM_ARGS = "--topic-folder {0} --checkpoint {0}/checkpoint --until-caught-up"
STREAM_FROM_EARLIEST_ARGS = (
    f"{STREAM_ARGS} --start earliest --state-partitions 2 --output {{0}}/out"
)
READINGS_ARGS = "--readings {0}/gps_readings.parquet"
GEOFENCE_ARGS = "--base-points {0}/base_points.parquet"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that replaces {0} with a directory of small test inputs."""
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: spark)
    (tmp_path / "huts.csv").write_text(HUTS_CSV)
    late_reading = make_reading("a", 2, received_at=timestamp_at(99))
    distant_reading = make_reading("a", 900, latitude=1.0)
    write_tables(
        tmp_path,
        gps_readings=with_sequential_ids(
            "reading_id", [make_reading("a", 1), late_reading, distant_reading]
        ),
        base_points=[(1, 40.0, -105.0)],
        site_points=[(1, 7, 40.0, -105.0)],
        huts=[(1, "F", "East", "Elm", "Idaho", None, 40.0, -105.0)],
    )
    return lambda line: cli.main(shlex.split(line.format(tmp_path)))


@pytest.fixture
def read(run, spark, tmp_path):
    """Return a function that reads the rows of a job's output table in {0}/out."""

    def read_output_rows(kind: str) -> list[tuple]:
        run(f"read {kind} --table {{0}}/out --output {{0}}/{kind}-copy")
        return rows(spark.read.parquet(f"{tmp_path}/{kind}-copy"))

    return read_output_rows


@pytest.mark.parametrize(
    "line",
    [
        "hut-publish --files x",
        "hut-subscribe --checkpoint x",
        "gps-publish --readings x",
        "gps-subscribe --checkpoint x --base-points x",
    ],
)
def test_topic_job_fails_fast_without_broker(line, monkeypatch, capsys):
    monkeypatch.delenv(BROKER_ENV_VAR, raising=False)
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit):
        cli.main(line.split())
    assert BROKER_ENV_VAR in capsys.readouterr().err


def test_reads_broker_from_env_var(monkeypatch):
    monkeypatch.setenv(BROKER_ENV_VAR, "broker.example")
    args = cli.parse("gps-publish --readings x --kafka-option a=b=c".split())
    assert args.topic == KafkaTopic("broker.example", "events", {"a": "b=c"})


def test_report_logs_nine_counts(run, caplog):
    with caplog.at_level(logging.INFO, "cairnway"):
        run("hut-report --files {0}/huts.csv")
    lines = [
        record.message
        for record in caplog.records
        if record.name.startswith("cairnway")
    ]
    assert len(lines) == 9
    assert [line for line in lines if not line.endswith(": 0")] == [
        "total huts: 6",
        "enabled huts: 3",
        "Colorado huts: 1",
        "New Mexico huts: 1",
    ]


@pytest.mark.parametrize(("header_end", "record_end"), [("\r\n", "\n"), ("\n", "\r\n")])
def test_report_handles_mixed_line_endings(
    run, strategy, tmp_path, caplog, header_end, record_end
):
    content = f"status{header_end}" + f"T{record_end}" * 3 + record_end
    (tmp_path / "mixed.csv").write_bytes(content.encode())
    with caplog.at_level(logging.INFO, "cairnway"):
        run("hut-report --files {0}/mixed.csv")
    assert {"total huts: 3", "enabled huts: 3"} <= set(caplog.messages)


def test_subscribers_consume_published_huts(run, read, spark, tmp_path):
    run("hut-publish --files {0}/huts.csv --topic-folder {0}")
    run(f"hut-subscribe {STREAM_FROM_EARLIEST_ARGS}")
    run(f"hut-live-report {STREAM_FROM_EARLIEST_ARGS}")
    expected_messages = [
        (None, "F|South|Cedar|New Mexico"),
        (None, "T|null|Dune|New Mexico"),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out/tail")) == expected_messages
    assert read("hut-counts") == [("New Mexico", 2, 1)]


def test_delivery_is_validated_published_upserted_and_exported(
    run, read, spark, tmp_path
):
    delivery_args = "--files {0}/huts.csv --name monday"
    run(f"hut-intake {delivery_args} --output {{0}}/out")
    run(
        "hut-publish-changes --files {0}/huts.csv --huts {0}/huts.parquet --topic-folder {0}"
    )
    run(
        f"hut-upsert {delivery_args} --catalogue {{0}}/out --initial {{0}}/huts.parquet"
    )
    run("hut-export --catalogue {0}/out --output {0}/export")
    expected_counts = {
        "accepted-huts": 1,
        "quarantined-huts": 5,
        "catalogue": 4,
        "set-aside-huts": 2,
    }
    assert {kind: len(read(kind)) for kind in expected_counts} == expected_counts
    assert (
        len(
            rows(
                cast_messages_to_string(FolderTopic(str(tmp_path), "huts").read(spark))
            )
        )
        == 4
    )
    exported_df = read_huts(spark, f"{tmp_path}/export").select("name", "status")
    assert rows(exported_df) == [
        ("Aspen", "T"),
        ("Birch", "t"),
        ("Cedar", "F"),
        ("Elm", "T"),
    ]


@pytest.mark.parametrize(
    ("line", "kind", "count"),
    [
        ("gps-archive", "archive", 3),
        ("gps-activity", "activity", 3),
        (f"daily-summary {GEOFENCE_ARGS}", "daily-summary", 1),
        ("windows-store", "windows", 2),
        ("windows-repair", "windows", 1),
    ],
)
def test_gps_batch_jobs_write_output_tables(run, read, line, kind, count):
    run(f"{line} {READINGS_ARGS} --table {{0}}/out")
    assert len(read(kind)) == count


@pytest.mark.parametrize(
    ("line", "kind", "count"),
    [
        ("gps-positions", "positions", 1),
        (f"gps-fence-alerts {GEOFENCE_ARGS}", "fence-alerts", 2),
        ("gps-hut-alerts --huts {0}/huts.parquet", "hut-alerts", 2),
    ],
)
def test_subscribers_write_output_tables(run, read, line, kind, count):
    run(f"gps-publish {READINGS_ARGS} --topic-folder {{0}}")
    run(f"{line} {STREAM_FROM_EARLIEST_ARGS}")
    assert len(read(kind)) == count


@pytest.mark.parametrize(
    ("line", "counts"),
    {
        f"gps-subscribe {GEOFENCE_ARGS}": {"raw": 3, "nearby": 2, "windows": 1},
        "gps-subscribe --point 1 -105 --point 2 2": {"nearby": 1},
        "gps-ingest": {"valid": 3},
        "gps-distinct": {"distinct": 3},
        "gps-sliding-speed --window 60": {"sliding_speed": 2},
        "gps-site-windows --site-points {0}/site_points.parquet": {"site_windows": 1},
        "gps-sessions": {"sessions": 1},
    }.items(),
)
def test_subscribers_consume_published_readings(run, spark, tmp_path, line, counts):
    run(f"gps-publish {READINGS_ARGS} --topic-folder {{0}}")
    run(f"{line} {STREAM_FROM_EARLIEST_ARGS}")
    assert {
        name: spark.read.parquet(f"{tmp_path}/out/{name}").count() for name in counts
    } == counts


def test_stream_with_output_path_resumes_from_default_checkpoint(run, spark, tmp_path):
    for value in ("first", "second"):
        FolderTopic(str(tmp_path), "huts").restore(messages(spark, value))
        run(
            "hut-subscribe --topic-folder {0} --until-caught-up --start earliest --output {0}/out"
        )
    assert rows(spark.read.parquet(f"{tmp_path}/out/tail")) == [
        (None, "first"),
        (None, "second"),
    ]


def test_relay_publishes_each_file_once(run, spark, tmp_path):
    for _ in range(2):
        run(f"gps-relay {READINGS_ARGS} {STREAM_ARGS}")
    assert FolderTopic(str(tmp_path), "events").read(spark).count() == 3


def test_query_prints_or_writes_result(run, spark, tmp_path, capsys):
    run("query hut_envelopes --tables {0}")
    assert "F|East|Elm|Idaho" in capsys.readouterr().out
    run("query geofence_hits --tables {0} --output {0}/hits")
    assert spark.read.parquet(f"{tmp_path}/hits").count() == 2


def test_show_option_limits_printed_rows(run, spark, tmp_path, capsys):
    FolderTopic(str(tmp_path), "huts").restore(messages(spark, *["T|a|b|c"] * 30))
    run(f"hut-subscribe {STREAM_ARGS} --start earliest --show 4")
    stdout = capsys.readouterr().out
    assert stdout.count("T|a|b|c") == 4 and "26 more rows" in stdout


def test_subscriber_subprocess_prints_untruncated_output_and_removes_temp_files(
    spark, tmp_path
):
    values = [f"T|{'a long name ' * 20}|{i}|" for i in range(100)]
    FolderTopic(str(tmp_path), "huts").restore(messages(spark, *values))
    (tmp_path / "temporary").mkdir()
    options = "--until-caught-up --start earliest --master local[2]"
    line = f"hut-subscribe --topic-folder {tmp_path} {options}"
    process = subprocess.run(
        [sys.executable, "-m", "cairnway", *shlex.split(line)],
        cwd=Path(cairnway.__file__).parents[1],
        env=os.environ | {"TMPDIR": str(tmp_path / "temporary")},
        capture_output=True,
        text=True,
        timeout=180,
        check=True,
    )
    assert all(value in process.stdout for value in values)
    assert not list((tmp_path / "temporary").glob("cairnway*"))
