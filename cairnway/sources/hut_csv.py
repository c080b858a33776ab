"""Read and write hut catalogue files: CSV with a header and 17 hut fields mapped by position."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from cairnway.functions.values import expand_struct
from cairnway.operators.records import split_file_records, assemble_line_records
from cairnway.schemas import HUT_SCHEMA
from cairnway.settings import LONG_FILE_BYTES
from cairnway.sources.stored import OutputFolder

NUMERIC_FIELDS = [field for field in HUT_SCHEMA if field.dataType != StringType()]

# Accepted numeric formats. Spark's parser would also accept padding, hexadecimal and "4.5f".
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
_NON_FINITE_PATTERN = r"NaN|-?Infinity"

# Captures the id and upload time (epoch microseconds) from the end of a labelled upload's path.
_UPLOAD_PATH_PATTERN = r"/upload=(-?[0-9]+)_(-?[0-9]+)/[^/]*\z"


@dataclass(frozen=True)
class CsvDialect:
    """Format options for a set of CSV files.

    ``escape`` precedes a quote inside a quoted field; pass ``'"'`` for doubled quotes.
    ``multi_line`` allows line breaks inside quotes. Each file is then read by one task, except that
    files larger than ``spark.cairnway.longFileBytes`` are split at the cost of a shuffle.
    ``non_finite`` accepts ``NaN`` and ``Infinity`` as numbers; these only occur in exports.
    """

    escape: str = "\\"
    multi_line: bool = True
    non_finite: bool = False


DELIVERY_DIALECT = CsvDialect()
EXPORT_DIALECT = CsvDialect(non_finite=True)


def read_huts(
    spark: SparkSession, location: str, dialect: CsvDialect = DELIVERY_DIALECT
) -> DataFrame:
    """Read typed hut records from a CSV file, folder or export, without schema inference.

    Empty and missing fields are null, extra ones are dropped, and an invalid number nulls
    only its own field. Each line may end in LF or CRLF, and quoted line breaks are preserved.
    """
    dialect = _resolve_dialect(spark, location, dialect)
    return _scan_csv(spark, location, dialect, HUT_SCHEMA.names).select(
        *cast_fields(dialect)
    )


def read_records(
    spark: SparkSession,
    location: str,
    dialect: CsvDialect = DELIVERY_DIALECT,
    *,
    labelled: bool = False,
) -> DataFrame:
    """Read the 17 fields as strings, along with each record's source metadata.

    ``ragged_record`` holds the raw record if it has too few or too many fields. ``position``
    increases within a file. ``file_id`` and ``uploaded_at`` are the file's path and modification
    time, or the upload's id and time for a ``labelled`` folder written by ``unpack_uploads``.
    """
    dialect = _resolve_dialect(spark, location, dialect)
    records = _scan_csv(spark, location, dialect, [*HUT_SCHEMA.names, "ragged_record"])
    if not labelled:
        return records
    file_id, micros = (
        F.regexp_extract("file_id", _UPLOAD_PATH_PATTERN, group).cast("long")
        for group in (1, 2)
    )
    return records.withColumns(
        {"file_id": file_id, "uploaded_at": F.timestamp_micros(micros)}
    )


def _resolve_dialect(
    spark: SparkSession, location: str, default: CsvDialect
) -> CsvDialect:
    folder = OutputFolder(spark, location)
    folder.require_complete()
    return EXPORT_DIALECT if folder.is_kept() else default


def _scan_csv(
    spark: SparkSession, location: str, dialect: CsvDialect, columns: list[str]
) -> DataFrame:
    """Read CSV records as string columns with source metadata."""
    schema = ", ".join(f"`{name}` string" for name in columns)
    csv_options = {
        "escape": dialect.escape,
        "columnNameOfCorruptRecord": "ragged_record",
    }
    if not dialect.multi_line:
        # Column pruning prevents the parser from detecting records with the wrong field count.
        reader = spark.read.options(
            columnPruning="ragged_record" not in columns, **csv_options
        )
        return reader.csv(location, schema, header=True).select(
            *_source_metadata_columns(), *columns
        )

    files = spark.read.text(location, wholetext=True)
    is_large_file = F.col("_metadata.file_size") > LONG_FILE_BYTES.get(spark)
    contents = files.where(~is_large_file).select(
        *_source_metadata_columns(), F.col("value").alias("content")
    )
    records = split_file_records(contents.drop("position"), "file_id", dialect.escape)
    records = records.withColumn("position", _position(F.lit(0).cast("long")))

    lines = spark.read.text(location, lineSep="\n").where(is_large_file)
    if not lines.isEmpty():
        lines = lines.select(*_source_metadata_columns(), F.col("value").alias("line"))
        large_file_records = assemble_line_records(
            lines, ["file_id", "uploaded_at"], dialect.escape
        )
        records = records.unionByName(large_file_records)
    return records.select(
        "*", expand_struct(F.from_csv("record", schema, csv_options))
    ).drop("record")


def _position(block_start: Column) -> Column:
    row_id = F.monotonically_increasing_id()
    return F.struct(block_start.alias("file_block_start"), row_id.alias("row"))


def _source_metadata_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"),
        _position(F.col("_metadata.file_block_start")).alias("position"),
    ]


def cast_fields(dialect: CsvDialect = DELIVERY_DIALECT) -> list[Column]:
    """Cast the 17 hut columns from strings to their schema types."""
    return [cast_field(field, dialect) for field in HUT_SCHEMA]


def cast_field(field: StructField, dialect: CsvDialect = DELIVERY_DIALECT) -> Column:
    raw_value = F.col(field.name)
    if field not in NUMERIC_FIELDS:
        return raw_value
    pattern = _INTEGER_PATTERN
    if field.dataType == DoubleType():
        pattern = (
            f"{_DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}"
            if dialect.non_finite
            else _DECIMAL_PATTERN
        )
    parsed_value = F.when(
        raw_value.rlike(rf"\A({pattern})\z"),
        raw_value.try_cast(field.dataType.simpleString()),
    )
    return parsed_value.alias(field.name)


def export_huts(huts: DataFrame, location: str) -> None:
    """Write huts as CSV files that round-trip through ``read_huts``.

    The new files replace any earlier export at ``location`` once they are complete.
    """
    writer = (
        huts.select(*HUT_SCHEMA.names)
        .write.options(header=True, quoteAll=True, escape=EXPORT_DIALECT.escape)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    )
    OutputFolder(huts.sparkSession, location).write(writer.csv, replace=True)


def unpack_uploads(uploads: DataFrame, folder: str, *, labelled: bool = False) -> None:
    """Write a table of uploaded file contents to ``folder``, one CSV file per row.

    If ``labelled``, each file's subfolder encodes its id and upload time for ``read_records``.
    A flat folder is faster to write and list, and is sufficient for ``read_huts``. The
    content is written unchanged, followed by a line feed.
    """
    if labelled:
        label = F.concat_ws("_", "file_id", F.unix_micros("uploaded_at"))
        # Spark commits and lists each top-level partition separately, so limit each task to a few.
        bucket = F.concat_ws(
            "_", F.spark_partition_id(), F.pmod(F.xxhash64("file_id"), F.lit(8))
        )
        labelled_df = uploads.select(
            bucket.alias("shelf"), label.alias("upload"), "content"
        )
        writer = labelled_df.write.partitionBy("shelf", "upload")
    else:
        writer = uploads.select("content").write.option("maxRecordsPerFile", 1)
    writer.mode("append").text(folder)
