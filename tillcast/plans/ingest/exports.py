"""Lenient import and strict all-or-nothing validation of the independent shops' CSV exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    format_string,
    isnull,
    lit,
    min_by,
    nullif,
    size,
    struct,
    when,
)

from tillcast.functions.numeric import recode
from tillcast.functions.parsing import dotted_date, iso_date, require_parsed
from tillcast.operators.checks import check_never, checked_in_passing
from tillcast.operators.columns import coerce, ensure_columns
from tillcast.operators.enrich import join_dimension
from tillcast.operators.ordering import rank_within
from tillcast.operators.panel import union_with_source
from tillcast.plans.ingest.staging import (
    STATION_HEADERS,
    is_ok,
    add_parse_status,
    rejected_lines,
)
from tillcast.sources.csv_text import (
    parse_csv_header,
    parse_csv_lines,
    field,
    matches_header_field_count,
)
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_table

LINEAGE_COLUMNS = ["file_id", "line_no", "shop_id", "town_id"]
VALUE_SCHEMA = (
    "row_id bigint, product_group int, revenue double, cloud_cover double, temperature double, wind_speed double, "
    "precipitation double, weather_code int, day_name string, name_en string, name_local string"
)
VALUE_COLUMNS = ["row_date", *(column.split()[0] for column in VALUE_SCHEMA.split(","))]

# Mapping from column name to CSV header for each table that a shop exports as `<table>.csv`.
EXPORTED_TABLES = {
    "turnover": {
        "row_date": "Datum",
        "row_id": "id",
        "product_group": "Warengruppe",
        "revenue": "Umsatz",
    },
    "forecast_requests": {
        "row_date": "Datum",
        "row_id": "id",
        "product_group": "Warengruppe",
    },
    **{
        f"weather_{station}": {
            column.replace("obs_date", "row_date"): header
            for column, header in headers.items()
        }
        for station, headers in STATION_HEADERS.items()
    },
    "festival_days": {"row_date": "Datum"},
    "holidays": {
        "row_date": "Date",
        "day_name": "Day of Week",
        "name_en": "Holiday Name (English)",
        "name_local": "Holiday Name (German)",
    },
}

# Line-level errors, most severe first, and the tables whose dates must be unique.
LINE_ERRORS = ["bad_shape", "bad_date", "no_revenue", "repeated_date"]
LOOKUP_TABLES = ["weather_main", "festival_days"]


def parse_exports(files: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the exported files into one row per line, with ``table_name``, typed values and ``status``.

    With ``strict``, evaluating the result raises on an unparseable date, reporting its file and line number.
    """
    raw_values = {
        column: nullif(field(_source_header(column)), lit(""))
        for column in VALUE_COLUMNS
    }
    parsed_date = when(col("table_name") == "holidays", dotted_date(col("row_date")))
    parsed_date = parsed_date.otherwise(iso_date(col("row_date")))
    if strict:
        location = format_string(
            "%s (file %d), line %d", "file_name", "file_id", "line_no"
        )
        parsed_date = require_parsed(
            parsed_date,
            format_string("Unreadable date '%s' in %s", "row_date", location),
        )
    lines = coerce(
        parse_csv_lines(_filter_known_files(files), "csv_text").withColumns(raw_values),
        VALUE_SCHEMA,
        exact=True,
    )
    typed = {
        "row_date": when(matches_header_field_count(), parsed_date),
        "weather_code": col("weather_code").cast("long"),
    }
    error = when(~matches_header_field_count(), "bad_shape").when(
        isnull("row_date"), "bad_date"
    )
    return add_parse_status(lines.withColumns(typed), error)


def import_tables(outputs: OutputStore, data_dir: str) -> dict[str, DataFrame]:
    """Store the readable lines as ``imported/<table>`` and the others as ``quarantine/export_lines``."""
    lines = materialize(
        parse_exports(read_table(outputs.spark, data_dir, "csv_exports"))
    )
    tables = {
        f"imported/{name}": lines.where(is_ok() & (col("table_name") == name)).select(
            *LINEAGE_COLUMNS, *columns
        )
        for name, columns in EXPORTED_TABLES.items()
    }
    stored = outputs.store_all(
        tables | {"quarantine/export_lines": rejected_lines(lines)}
    )
    return dict(zip(EXPORTED_TABLES, stored.values()))


def import_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the independent shops' CSV exports into six typed tables with shop, file and line lineage.

    A line must have the same field count as its header and a valid date. Empty, unparseable or missing values become
    null, and files with unknown names are ignored. Returns the union of all six tables.
    """
    tables = import_tables(OutputStore(spark, output_dir), data_dir)
    aligned = {
        name: ensure_columns(table, dict.fromkeys(VALUE_COLUMNS, lit(None)))
        for name, table in tables.items()
    }
    return union_with_source(aligned, "table_name").select(
        *LINEAGE_COLUMNS, "table_name", *VALUE_COLUMNS
    )


def strict_export_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Accept a shop's export only if it has all six files, valid dates, non-null revenue and unique lookup dates.

    Each file's ``verdict`` is its most severe error, returned with the count of affected lines and the first line
    number. Reports ``missing_exports`` per shop. With ``strict``, any validation failure raises an error instead.
    """
    files = read_table(spark, data_dir, "csv_exports")
    results = materialize(
        join_dimension(
            _find_file_errors(files),
            _most_severe_line_errors(files, strict),
            ["file_id"],
        )
    )
    no_file_error = isnull("file_fault")
    results = results.select(
        "file_id",
        "shop_id",
        "table_name",
        coalesce("file_fault", "line_fault", lit("ok")).alias("verdict"),
        coalesce(when(no_file_error, col("n_faults")), lit(0)).alias("n_faults"),
        when(no_file_error, col("first_line")).alias("first_line"),
    )
    missing_tables = array_except(
        lit(list(EXPORTED_TABLES)), collect_set(_table_name())
    )
    missing_exports = files.groupBy("shop_id").agg(
        explode(missing_tables).alias("table_name")
    )
    n_valid_tables = count_distinct(when(col("verdict") == "ok", col("table_name")))
    is_valid = (n_valid_tables == len(EXPORTED_TABLES)) & (count("*") == n_valid_tables)
    shops = results.groupBy("shop_id").agg(is_valid.alias("accepted"))
    if strict:
        check_never(results, col("verdict") != "ok", "Some exported files are faulty")
        check_never(missing_exports, lit(True), "Some exports lack a file")
        check_never(shops, ~col("accepted"), "Some exports have two files of one name")
    OutputStore(spark, output_dir).report("missing_exports", missing_exports)
    return join_dimension(results, shops, ["shop_id"])


def _table_name() -> Column:
    return recode(col("file_name"), {f"{name}.csv": name for name in EXPORTED_TABLES})


def _filter_known_files(files: DataFrame) -> DataFrame:
    return (
        files.drop("received_at")
        .withColumn("table_name", _table_name())
        .dropna(subset="table_name")
    )


def _source_header(column: str) -> Column:
    """Return the CSV header for ``column`` in the row's table, or null if that table has no such column."""
    header_by_table = {
        name: headers[column]
        for name, headers in EXPORTED_TABLES.items()
        if column in headers
    }
    return recode(col("table_name"), header_by_table)


def _find_file_errors(files: DataFrame) -> DataFrame:
    required_headers = array_compact(
        array(_source_header("row_date"), _source_header("revenue"))
    )
    error = when(coalesce("csv_text", lit("")) == "", "empty")
    error = error.when(
        size(array_except(required_headers, parse_csv_header(col("csv_text")))) > 0,
        "no_column",
    )
    return _filter_known_files(files).select(
        "file_id", "shop_id", "table_name", error.alias("file_fault")
    )


def _most_severe_line_errors(files: DataFrame, strict: bool) -> DataFrame:
    """Return ``line_fault``, ``n_faults`` and ``first_line`` for the most severe error in each file with invalid lines."""
    parsed = parse_exports(files, strict).select(
        "file_id", "line_no", "table_name", "status", "row_date", "revenue"
    )
    with checked_in_passing():
        lines = materialize(parsed)

    table_name = col("table_name")
    ok_lines = lines.where(is_ok())
    lookups = ok_lines.where(table_name.isin(LOOKUP_TABLES))
    ranked = lookups.withColumn(
        "mention", rank_within(["file_id", "row_date"], "line_no")
    )
    violations = {
        "no_revenue": ok_lines.where((table_name == "turnover") & isnull("revenue")),
        "repeated_date": ranked.where("mention > 1").drop("mention"),
    }
    errors = (
        lines.where(~is_ok())
        .unionByName(union_with_source(violations, "status"))
        .groupBy("file_id", col("status").alias("line_fault"))
        .agg(count("*").alias("n_faults"), F.min("line_no").alias("first_line"))
    )
    severity_rank = array_position(lit(LINE_ERRORS), col("line_fault"))
    most_severe = min_by(struct("line_fault", "n_faults", "first_line"), severity_rank)
    return (
        errors.groupBy("file_id")
        .agg(most_severe.alias("gravest"))
        .select("file_id", "gravest.*")
    )
