"""Split CSV files into records, either a whole file at a time or in parallel for large files.

Both paths use the same grammar, so the records never depend on file size. A record ends at an
unquoted LF or CRLF. Empty lines are skipped, and the first record is the header. An unterminated
quote consumes the rest of the file.

Whether a line starts a record depends on the preceding lines, but its effect on the quote state
can be computed independently: it sets the state to open, resets it to closed, toggles it, or
leaves it unchanged. Running sums over these transitions give the state after each line.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.operators.sequences import order_within_keys
from cairnway.settings import LONGEST_RECORD_BYTES
from cairnway.sources.scratch import materialize


def split_file_records(files: DataFrame, file_col: str, escape: str) -> DataFrame:
    """Explode each file's ``content`` into one row per ``record``, in order, skipping the header.

    Other columns are preserved. ``file_col`` identifies the file in error messages.
    """
    field = f'(?:{_unclosed_field_pattern(escape)}"?+)?+[^,\\n]*+'
    content = F.regexp_replace("content", r"\A\uFEFF|\n\z", "")
    pattern = rf"(?s)\G(?:\r?+(?:\n|\z))*+(?!\z)({field}(?:,{field})*+)"
    matches = F.posexplode(F.regexp_extract_all(content, F.lit(pattern), 1)).alias(
        "number", "text"
    )
    text = _enforce_record_size_limit(
        files, F.col("text"), F.octet_length("text"), file_col
    )
    return (
        files.select("*", matches)
        .withColumn("record", _strip_carriage_return(text))
        .where(F.col("number") > 0)
        .drop("content", "number", "text")
    )


def assemble_line_records(
    lines: DataFrame, file_cols: Sequence[str], escape: str
) -> DataFrame:
    """Assemble lines into rows of ``file_cols``, ``position`` and ``record``, skipping the header.

    ``lines`` must contain ``file_cols``, the ``line`` without its line feed, and its ``position``
    in the file.
    """
    line = F.col("line")
    unterminated_pattern = _unterminated_record_pattern(escape)
    line_metadata = {
        "opens": line.rlike(unterminated_pattern),
        "keeps_open": F.concat(F.lit('"'), line).rlike(unterminated_pattern),
        "is_empty": line.isin("", "\r"),
        "size": F.octet_length(line).cast("long") + 1,
    }
    opens = F.col("opens")
    keeps_open = F.col("keeps_open")
    flips = F.col("flips")
    in_quotes = (F.zeroifnull("settled") + flips) % 2 != 0
    ends_record = ~in_quotes & ~F.col("is_empty")
    pending_bytes = F.col("offset") - F.zeroifnull("closed_at") - 1
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "line")))["line"]
    text = _enforce_record_size_limit(
        lines, F.col("text"), F.octet_length("text"), file_cols[0]
    )
    return (
        order_within_keys(
            materialize(lines.withColumns(line_metadata)), file_cols, ["position"]
        )
        .running_sums(flips=(opens & ~keeps_open).cast("long"), offset=F.col("size"))
        .last_known(settled=F.when(opens == keeps_open, opens.cast("long") - flips))
        .running_sums(ended=ends_record.cast("long"))
        .last_known(closed_at=F.when(~in_quotes, F.col("offset")))
        .rows.where(in_quotes | ends_record)
        .withColumn("number", F.col("ended") - ends_record.cast("long"))
        .withColumn(
            "line", _enforce_record_size_limit(lines, line, pending_bytes, file_cols[0])
        )
        .groupBy(*file_cols, "number")
        .agg(
            F.min("position").alias("position"),
            F.array_join(sorted_lines, "\n").alias("text"),
        )
        .withColumn("record", _strip_carriage_return(text))
        .where(F.col("number") > 0)
        .drop("number", "text")
    )


def _enforce_record_size_limit(
    df: DataFrame, text: Column, size: Column, file_col: str
) -> Column:
    """Return ``text``, failing the query if ``size`` exceeds the per-record byte limit."""
    limit = LONGEST_RECORD_BYTES.get(df.sparkSession)
    message = f"record %d of %s is longer than {limit} bytes; does one of its quotes never close?"
    error = F.raise_error(F.format_string(message, "number", file_col))
    return F.when(size > limit, error).otherwise(text)


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _unterminated_record_pattern(escape: str) -> str:
    """Return a regex matching a partial record that ends inside a quoted field."""
    field = f'(?:{_unclosed_field_pattern(escape)}"|(?!"))[^,]*+'
    return rf"(?s)\A(?:{field},)*+{_unclosed_field_pattern(escape)}\z"


def _unclosed_field_pattern(escape: str) -> str:
    """Return a regex matching a quoted field, excluding its closing quote."""
    escape_re = re.escape(escape)
    return (
        '"(?:[^"]++|"")*+'
        if escape == '"'
        else f'"(?:[^"{escape_re}]++|{escape_re}.?)*+'
    )
