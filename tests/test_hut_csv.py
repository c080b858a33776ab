"""Test reading and writing hut CSV files. The files are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import pytest

from cairnway.schemas import HUT_SCHEMA, HUT_FILE_SCHEMA
from cairnway.sources import hut_csv
from cairnway.sources.hut_csv import CsvDialect
from tests.awkward import csv_line
from tests.support import INF, NAN, assert_rows, timestamp_at, limits, rows, table


def write_csv_folder(tmp_path, *contents: str) -> str:
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
    return tmp_path.as_uri()


def pad_hut_fields(*fields: object) -> tuple:
    return (*fields, *[None] * (len(HUT_SCHEMA) - len(fields)))


def test_maps_fields_by_position_regardless_of_header_and_line_endings(
    spark, strategy, tmp_path
):
    location = write_csv_folder(
        tmp_path,
        '\ufeffa,b\r\nT,"x, y","two\nlines", Utah \r\n\r\nF,"",,"say \\"hi\\""\r\n',
        "\nSTATE,status\nT,5' 2\" high\n" + "F" + "," * 16 + "last,extra",
        "only a header",
        "",
    )
    assert_rows(
        hut_csv.read_huts(spark, location),
        [
            pad_hut_fields("T", "x, y", "two\nlines", " Utah "),
            pad_hut_fields("F", None, None, 'say "hi"'),
            pad_hut_fields("T", "5' 2\" high"),
            ("F", *[None] * 15, "last"),
        ],
    )


@pytest.fixture(params=["files", "long_files", "uploads"])
def read_exactly(request, spark, tmp_path):
    """Return a CSV reader for each read path: small files, large files and uploads."""

    def read_contents(*contents: str):
        if request.param == "files":
            return hut_csv.read_huts(spark, write_csv_folder(tmp_path, *contents))
        if request.param == "long_files":
            with limits(spark, long_file_bytes=0):
                return hut_csv.read_huts(spark, write_csv_folder(tmp_path, *contents))
        uploads_df = table(
            spark, HUT_FILE_SCHEMA, [{"content": content} for content in contents]
        )
        hut_csv.unpack_uploads(uploads_df, str(tmp_path))
        return hut_csv.read_huts(spark, str(tmp_path))

    return read_contents


def test_preserves_line_breaks_in_quoted_fields(read_exactly):
    record = 'T,"a\r\nb","c\nd","e\rf"'
    huts_df = read_exactly(f"h\r\n{record}\r\n", f"h\n{record}\n")
    assert_rows(huts_df, [pad_hut_fields("T", "a\r\nb", "c\nd", "e\rf")] * 2)


def test_handles_mixed_line_endings_in_one_file(read_exactly):
    huts_df = read_exactly('h\r\nT,a\nT,"b"\nT,c\r\n\n', 'h\nF,a\r\nF,"b"\r\nF,c\n\r\n')
    assert_rows(
        huts_df, [pad_hut_fields(status, name) for status in "TF" for name in "abc"]
    )


def test_small_and_large_file_readers_agree_on_random_input(spark, tmp_path):
    rng = Random(3)
    tokens = ["a", " ", ",", ",", '"', '"', "\\", "\n", "\n", "\r\n", "\r", "#"]
    contents = ("".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(200))
    location = write_csv_folder(tmp_path, *contents)
    results = []
    for threshold in (0, 1000):
        with limits(spark, long_file_bytes=threshold):
            records_df = hut_csv.read_records(spark, location).orderBy(
                "file_id", "position"
            )
            results.append(records_df.drop("position").collect())
    assert len(results[0]) > 200 and results[0] == results[1]


def test_unclosed_quote_consumes_rest_of_file_up_to_record_size_limit(
    spark, strategy, tmp_path
):
    location = write_csv_folder(tmp_path, 'h\nF,a\nT,"b\n' + "T,c\n" * 30)
    expected = [pad_hut_fields("F", "a"), pad_hut_fields("T", "b" + "\nT,c" * 30)]
    assert rows(hut_csv.read_huts(spark, location)) == expected
    with limits(spark, longest_record_bytes=50), pytest.raises(
        Exception, match="2 of .*/0.csv"
    ):
        hut_csv.read_huts(spark, location).collect()


def test_unpack_uploads_preserves_content(spark, tmp_path):
    hut_csv.unpack_uploads(
        table(spark, HUT_FILE_SCHEMA, [{"content": "h\r\nT\nF\r\n"}]), str(tmp_path)
    )
    assert b"".join(map(Path.read_bytes, tmp_path.glob("part-*"))) == b"h\r\nT\nF\r\n\n"


def test_unparsable_number_nulls_only_that_field(spark, tmp_path):
    cases = [
        ("+7", "-.5", 7, -0.5),
        ("9,100", "4.5 mi", None, None),
        ("12.0", "1e2", None, 100.0),
        ("2147483648", "4.5f", None, None),
        (" 5", "NaN", None, None),
    ]
    lines = [csv_line([str(n), "", "", "", *case[:2]]) for n, case in enumerate(cases)]
    huts_df = hut_csv.read_huts(
        spark, write_csv_folder(tmp_path, "\n".join(["header", *lines]))
    )
    expected = [(str(n), *case[2:]) for n, case in enumerate(cases)]
    assert rows(huts_df.select("status", "elevation", "latitude")) == expected


def test_parses_doubled_quotes_with_quote_escape_dialect(spark, strategy, tmp_path):
    location = write_csv_folder(tmp_path, 'header\nT,"say ""hi"",\nok",name\n')
    huts_df = hut_csv.read_huts(spark, location, CsvDialect(escape='"'))
    assert rows(huts_df) == [pad_hut_fields("T", 'say "hi",\nok', "name")]


@pytest.mark.parametrize("multi_line", [True, False])
def test_splits_large_file_across_tasks_and_preserves_order(
    spark, tmp_path, multi_line
):
    rng = Random(5)
    newline_tokens = ["\n", "\n\n", "\r\n", "\nT,x\n"] if multi_line else []
    tokens = ["a", ",", '"', "\\", '","', *newline_tokens]
    records = [
        (str(n), *("".join(rng.choices(tokens, k=5)) for _ in range(3)))
        for n in range(400)
    ]
    location = write_csv_folder(
        tmp_path, "\n".join(["header", *map(csv_line, records)])
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    with limits(session, long_file_bytes=5000, hot_key_rows=20):
        records_df = hut_csv.read_records(
            session, location, CsvDialect(multi_line=multi_line)
        )
        sorted_rows = (
            records_df.orderBy("position")
            .select(*HUT_SCHEMA.names[:4], "position.*")
            .collect()
        )
    assert [tuple(row[:4]) for row in sorted_rows] == records
    assert len({row.file_block_start for row in sorted_rows}) > 5


def test_records_include_source_metadata(spark, tmp_path):
    location = write_csv_folder(tmp_path, "header\nT,too short\n" + "F" + "," * 16)
    os.utime(tmp_path / "0.csv", (timestamp_at(7).timestamp(),) * 2)
    records = (
        hut_csv.read_records(spark, location).orderBy("position").toArrow().to_pylist()
    )
    assert [r["ragged_record"] is not None for r in records] == [True, False]
    assert all(
        r["file_id"].endswith("/0.csv") and r["uploaded_at"] == timestamp_at(7)
        for r in records
    )


def test_unpack_uploads_preserves_ids_and_timestamps(spark, tmp_path):
    uploads = [
        (-4, "../x", timestamp_at(0.000001), "h\r\nT\r\n"),
        (2**62, "x", timestamp_at(-2e9), "h\nF"),
    ]
    hut_csv.unpack_uploads(
        table(spark, HUT_FILE_SCHEMA, uploads), str(tmp_path), labelled=True
    )
    records_df = hut_csv.read_records(spark, str(tmp_path), labelled=True)
    assert rows(records_df.select("file_id", "uploaded_at", "status")) == [
        (-4, timestamp_at(0.000001), "T"),
        (2**62, timestamp_at(-2e9), "F"),
    ]


def test_export_round_trips(spark, strategy, tmp_path):
    texts = [
        " x ",
        "\t",
        '"',
        "\\",
        '\\"',
        "a\\b",
        "a\r\nb",
        "\r",
        "\n",
        "#",
        "é😀",
        "x" * 60_000,
    ]
    numbers = [NAN, INF, -INF, 1e-300, 0.1 + 0.2, None]
    hut_rows = [pad_hut_fields(text, text, None, text, -(2**31)) for text in texts]
    hut_rows += [
        pad_hut_fields(None, None, None, None, None, number) for number in numbers
    ]
    hut_rows += [(*[None] * 16, text) for text in texts]
    hut_csv.export_huts(
        table(spark, HUT_SCHEMA, [*hut_rows, pad_hut_fields("")]), str(tmp_path)
    )
    assert_rows(
        hut_csv.read_huts(spark, str(tmp_path)), [*hut_rows, pad_hut_fields()], within=0
    )


def test_export_overwrites_previous_export(spark, tmp_path):
    for status in "TF":
        hut_csv.export_huts(
            table(spark, HUT_SCHEMA, [pad_hut_fields(status)]), str(tmp_path)
        )
    assert rows(hut_csv.read_huts(spark, str(tmp_path))) == [pad_hut_fields("F")]
    assert rows(spark.read.csv(str(tmp_path), header=True).select("status")) == [("F",)]


def test_extra_file_in_export_directory_is_read_and_not_overwritten(spark, tmp_path):
    location = write_csv_folder(tmp_path, "header\nadded")
    for status in "TF":
        hut_csv.export_huts(
            table(spark, HUT_SCHEMA, [pad_hut_fields(status)]), location
        )
    assert rows(hut_csv.read_huts(spark, location)) == [
        pad_hut_fields("F"),
        pad_hut_fields("added"),
    ]
