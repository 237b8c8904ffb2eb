"""Parse CSV files whose full contents are stored in a string column and whose headers vary between files.

Spark's CSV reader matches columns by position, provides no line numbers and cannot read from a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
)

from tillcast.functions.parsing import csv_fields, field_text

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
LINES_PER_CHUNK = 5_000


def parse_csv_lines(
    files_df: DataFrame, text_col: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Explode each file into one row per non-empty line after the header.

    Each row keeps its file's other columns and adds ``line_no`` (the header is line 1), ``raw_line``, and the
    ``header`` and ``fields`` arrays used by :func:`field` and :func:`matches_header_field_count`. Files are split
    into chunks and repartitioned so that a very large file is not parsed by a single task.
    """
    file_cols = files_df.drop(text_col).columns
    chunk_starts = sequence(lit(2), size("lines"), lit(lines_per_chunk))
    chunks = when(
        size("lines") > 1,
        transform(chunk_starts, lambda start: F.slice("lines", start, lines_per_chunk)),
    )
    line_no = 2 + col("chunk_no") * lines_per_chunk + col("offset")
    return (
        files_df.select(
            *file_cols,
            split(text_col, r"\r?\n").alias("lines"),
            parse_csv_header(col(text_col)).alias("header"),
        )
        .select(*file_cols, "header", posexplode(chunks).alias("chunk_no", "chunk"))
        .repartition(*file_cols, "chunk_no")
        .select(
            *file_cols,
            "header",
            "chunk_no",
            posexplode("chunk").alias("offset", "raw_line"),
        )
        .where(col("raw_line") != "")
        .select(
            *file_cols,
            "header",
            line_no.alias("line_no"),
            "raw_line",
            csv_fields(col("raw_line")).alias("fields"),
        )
    )


def parse_csv_header(text: Column) -> Column:
    """Parse the first line of a file into an array of column names."""
    first_line = regexp_replace(
        substring_index(text, "\n", 1), rf"\A{BYTE_ORDER_MARK}|\r\z", ""
    )
    return transform(csv_fields(first_line), field_text)


def field(name: Column | str) -> Column:
    """Look up a line's field by header name, returning null if the file has no such column."""
    return field_text(get("fields", array_position("header", name).cast("int") - 1))


def matches_header_field_count() -> Column:
    """Check whether a line has the same number of fields as its header."""
    return size("fields") == size("header")
