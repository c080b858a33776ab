"""Test stored tables, scratch space and topics."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cairnway.functions.payloads import cast_messages_to_string
from cairnway.schemas import MESSAGE_SCHEMA
from cairnway.session import AWS_DEFAULT_CREDENTIALS, build_object_store_settings
from cairnway.sources import scratch
from cairnway.sources.stored import StoredTable
from cairnway.sources.topics import LATEST, FolderTopic, KafkaTopic, open_topic
from cairnway.streaming.state import KeyedState
from tests.support import timestamp_at, limits, rows, stopped_at_move, table

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def create_numbers_df(spark, *values: int):
    return table(spark, "n long", [(value,) for value in values])


def list_files(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("*") if path.is_file()}


def test_table_can_be_overwritten_from_itself(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "table"), "n long")
    assert not stored_table.exists() and rows(stored_table.read()) == []
    stored_table.replace(create_numbers_df(spark, 1, 2))
    stored_table.replace(stored_table.read().selectExpr("n * 10 AS n"), tag="a")
    stored_table.replace(stored_table.read().selectExpr("n * 10 AS n"), tag="a")
    assert (
        rows(stored_table.read())
        == rows(spark.read.parquet(f"{tmp_path}/table"))
        == [(10,), (20,)]
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), "n long")
    stored_table.replace(create_numbers_df(spark, 1))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('out of luck')) AS n"
    )
    with pytest.raises(Exception, match="out of luck"):
        stored_table.replace(failing_df, "a")
    assert rows(stored_table.read()) == [(1,)]
    stored_table.replace(create_numbers_df(spark, 2), "a")
    assert rows(stored_table.read()) == [(2,)]


@pytest.mark.parametrize("move", range(1, 8))
def test_write_interrupted_at_any_file_move_applies_exactly_once(spark, tmp_path, move):
    def double_values() -> None:
        stored_table = StoredTable(spark, str(tmp_path), "n long, day date", "day")
        stored_table.recover()
        stored_table.replace(
            stored_table.read().withColumn("n", F.col("n") * 2), "doubling"
        )

    initial_df = table(spark, "n long, day date", [(1, MONDAY), (2, TUESDAY)])
    StoredTable(spark, str(tmp_path), initial_df.schema, "day").replace(initial_df)
    with stopped_at_move(move):
        double_values()
    if move > 1:
        with pytest.raises(RuntimeError, match="rerun"):
            StoredTable(spark, str(tmp_path), initial_df.schema, "day").read()
    double_values()
    assert rows(spark.read.parquet(str(tmp_path))) == [(2, MONDAY), (4, TUESDAY)]


def test_cleanup_deletes_only_files_from_current_run(spark, tmp_path):
    (tmp_path / "_notes").write_text("kept")
    StoredTable(spark, str(tmp_path), "n long").replace(create_numbers_df(spark, 1))
    second_run_table = StoredTable(spark, str(tmp_path), "n long")
    for value in (2, 3, 4):
        second_run_table.replace(create_numbers_df(spark, value))
    all_files_df = spark.read.parquet(*map(str, tmp_path.rglob("part-*")))
    assert rows(all_files_df) == [(1,), (4,)] and (tmp_path / "_notes").exists()
    assert rows(spark.read.parquet(str(tmp_path))) == [(4,)]


def test_replace_rejects_table_written_by_another_job(spark, tmp_path):
    create_numbers_df(spark, 1).write.parquet(f"{tmp_path}/theirs")
    with pytest.raises(ValueError, match="another job"):
        StoredTable(spark, f"{tmp_path}/theirs", "n long").replace(
            create_numbers_df(spark, 2)
        )
    assert rows(spark.read.parquet(f"{tmp_path}/theirs")) == [(1,)]


def test_append_is_idempotent_per_tag(spark, tmp_path):
    log_table = StoredTable(spark, str(tmp_path), "n long")
    for value, tag in enumerate(["week-1", "week", "1", "week-1"]):
        log_table.append(create_numbers_df(spark, value), tag)
    assert rows(log_table.read()) == [(0,), (1,), (2,)]
    with pytest.raises(ValueError, match="letters"):
        log_table.append(create_numbers_df(spark, 9), "../elsewhere")


@pytest.mark.parametrize("replace", [True, False])
def test_file_count_stays_bounded_across_micro_batches(spark, tmp_path, replace):
    def write_batch(folder: str) -> None:
        Path(folder).mkdir()
        if replace:
            Path(folder, "bucket=0").mkdir()
            Path(folder, "bucket=0", "part-0").touch()

    stored_table = StoredTable(spark, str(tmp_path), "n long, bucket int", "bucket")
    path_counts = []
    for batch_id in range(100):
        stored_table.write(write_batch, replace, f"stream@{batch_id}")
        path_counts.append(len(list(tmp_path.rglob("*"))))
    assert max(path_counts) == path_counts[1] and stored_table.has("stream@99")


def test_upsert_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    def sum_by_key(versions_df):
        return versions_df.groupBy("key").agg(F.sum("n").alias("n"))

    state = KeyedState(spark, str(tmp_path), "key long, n long", ["key"], sum_by_key)
    with limits(spark, state_buckets=5):
        state.upsert(spark.range(40).selectExpr("id AS key", "1L AS n"), "stream@0")
    files_before = list_files(tmp_path)
    updates_df = table(spark, "key long, n long", [(7, 10)])
    assert len(state.near(updates_df).inputFiles()) == 1
    for _ in range(2):
        state.upsert(updates_df, "stream@1")
    assert (
        len(
            [
                path
                for path in list_files(tmp_path) - files_before
                if path.suffix == ".parquet"
            ]
        )
        == 1
    )
    assert rows(state.read()) == [(key, 11 if key == 7 else 1) for key in range(40)]


def test_replace_overwrites_only_partitions_present_in_input(spark, tmp_path):
    schema = "n long, day date"
    stored_table = StoredTable(spark, str(tmp_path), schema, "day")
    stored_table.replace(
        table(spark, schema, [(1, MONDAY), (2, TUESDAY), (3, TUESDAY)])
    )
    monday_files = list_files(tmp_path / f"day={MONDAY}")
    StoredTable(spark, str(tmp_path), schema, "day").replace(
        table(spark, schema, [(4, TUESDAY)])
    )
    assert rows(spark.read.parquet(str(tmp_path))) == [(1, MONDAY), (4, TUESDAY)]
    assert list_files(tmp_path / f"day={MONDAY}") == monday_files
    assert all(
        f"day={TUESDAY}" in file
        for file in stored_table.read([str(TUESDAY)]).inputFiles()
    )


def test_scratch_tables_use_folder_from_session_config(spark, tmp_path):
    scratch.get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    with scratch.ScratchTable(create_numbers_df(session, 1)) as scratch_df:
        assert (
            rows(scratch_df) == [(1,)] and str(tmp_path) in scratch_df.inputFiles()[0]
        )
    assert list(tmp_path.iterdir()) == []


def test_cluster_requires_shared_folder_setting():
    spark_context = SimpleNamespace(
        master="k8s://example", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_object_store_options_map_to_hadoop_settings():
    assert build_object_store_settings(
        {"endpoint": "store.example"}, default_credentials=True
    ) == {
        "spark.hadoop.fs.s3a.endpoint": "store.example",
        "spark.hadoop.fs.s3a.aws.credentials.provider": AWS_DEFAULT_CREDENTIALS,
    }


def test_open_topic_requires_broker_or_folder():
    assert open_topic("t", broker="broker.example") == KafkaTopic("broker.example", "t")
    assert open_topic("t", broker="broker.example", root="here") == FolderTopic(
        "here", "t"
    )
    with pytest.raises(ValueError, match="broker"):
        open_topic("t", broker="")


def test_republishing_appends_messages(spark, tmp_path: Path):
    topic = FolderTopic(str(tmp_path), "t")
    assert rows(topic.read(spark)) == []
    messages_df = table(
        spark,
        "key string, value string, partition int",
        [(None, "é", 0), ("k", None, 0)],
    )
    topic.publish(messages_df)
    topic.publish(messages_df)
    assert (
        rows(cast_messages_to_string(topic.read(spark)))
        == [(None, "é")] * 2 + [("k", None)] * 2
    )
    assert topic.read(spark).agg(F.count_distinct("message_id")).first()[0] == 4


def test_kafka_options_and_records(spark):
    topic = KafkaTopic("broker.example", "t", {"kafka.security.protocol": "SSL"})
    common_options = {
        "kafka.bootstrap.servers": "broker.example",
        "kafka.security.protocol": "SSL",
    }
    assert topic.write_options() == {**common_options, "topic": "t"}
    assert topic.read_options(LATEST) == {
        **common_options,
        "subscribe": "t",
        "startingOffsets": "latest",
    }

    schema = "offset long, partition int, key binary, value binary, timestamp timestamp"
    records = [
        (5, 0, None, b"a", timestamp_at(1)),
        (5, 1, None, b"b", timestamp_at(1)),
        (6, 0, None, b"c", timestamp_at(1)),
    ]
    messages_df = topic.as_messages(table(spark, schema, records))
    assert messages_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in MESSAGE_SCHEMA
    ]
    assert [row[2] for row in rows(messages_df)] == [b"a", b"b", b"c"]
    assert len({row[0] for row in rows(messages_df)}) == 3
