"""Parse raw shop and weather station CSV files into typed staging tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, isnull, when

from tillcast.functions.parsing import code_number, decimal_number, iso_date
from tillcast.operators.panel import union_with_source
from tillcast.sources.csv_text import parse_csv_lines, field, matches_header_field_count
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_table

# Mappings from staged column name to source CSV header, per file type.
TURNOVER_HEADERS = {
    "sale_date": "Datum",
    "product_group": "Warengruppe",
    "revenue": "Umsatz",
}
STATION_HEADERS = {
    "main": {
        "obs_date": "Datum",
        "cloud_cover": "Bewoelkung",
        "temperature": "Temperatur",
        "wind_speed": "Windgeschwindigkeit",
        "weather_code": "Wettercode",
    },
    "second": {
        "obs_date": "Date",
        "temperature": "Temperature",
        "wind_speed": "Wind Speed",
        "cloud_cover": "Cloud Cover",
        "precipitation": "Precipitation",
    },
}
STATION_MEASURES = ["cloud_cover", "temperature", "wind_speed", "precipitation"]


def is_ok() -> Column:
    """Return a predicate that is true for successfully parsed lines."""
    return col("status") == "ok"


def parse_turnover_files(files_df: DataFrame) -> DataFrame:
    """Parse shop CSV files into one row per line, with typed values, a parse ``status`` and file metadata."""
    raw_fields = {
        column: when(matches_header_field_count(), field(header))
        for column, header in TURNOVER_HEADERS.items()
    }
    typed_fields = {
        "sale_date": iso_date(col("sale_date")),
        "product_group": code_number(col("product_group")),
        "revenue": decimal_number(col("revenue")),
        "states_revenue": col("revenue") != "",
    }
    parse_error = (
        when(~matches_header_field_count(), "bad_shape")
        .when(isnull("sale_date"), "bad_date")
        .when(isnull("product_group"), "bad_group")
        .when(isnull("revenue") & col("states_revenue"), "bad_revenue")
    )
    return add_parse_status(
        parse_csv_lines(files_df, "csv_text")
        .withColumns(raw_fields)
        .withColumns(typed_fields),
        parse_error,
    ).drop("states_revenue")


def parse_weather_files(files_df: DataFrame) -> DataFrame:
    """Parse weather CSV files into one row per line, with ``station``, typed values, ``status`` and file metadata."""
    main = STATION_HEADERS["main"]
    second = STATION_HEADERS["second"]
    is_main = array_contains("header", main["obs_date"])
    raw_fields = {
        column: field(when(is_main, main.get(column)).otherwise(second.get(column)))
        for column in main | second
    }
    typed_fields = {
        "station": when(is_main, "main").otherwise("second"),
        "obs_date": iso_date(col("obs_date")),
        "weather_code": code_number(col("weather_code")).cast("long"),
        **{measure: decimal_number(col(measure)) for measure in STATION_MEASURES},
    }
    parse_error = when(~matches_header_field_count(), "bad_shape").when(
        isnull("obs_date"), "bad_date"
    )
    return add_parse_status(
        parse_csv_lines(files_df, "csv_text")
        .withColumns(raw_fields)
        .withColumns(typed_fields),
        parse_error,
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with the source location, raw text and status needed to fix them."""
    return parsed_df.where(~is_ok()).select(
        "file_id", "file_name", "line_no", "raw_line", "status"
    )


def stage_turnover_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw shop CSV files into one typed table and quarantine malformed lines.

    Writes ``staged_turnover`` and ``quarantine/turnover_lines`` (with raw text and status). Returns all lines.
    """
    parsed_df = materialize(
        parse_turnover_files(read_table(spark, data_dir, "turnover_files"))
    )
    columns = ["file_id", "line_no", "shop_id", *TURNOVER_HEADERS]
    OutputStore(spark, output_dir).store_all(
        {
            "staged_turnover": parsed_df.where(is_ok()).select(columns),
            "quarantine/turnover_lines": rejected_lines(parsed_df),
        }
    )
    return parsed_df.select(*columns, "status")


def stage_weather_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw CSV files of both weather station types, whose headers differ, into typed tables.

    Writes ``staged_weather_main``, ``staged_weather_second`` and ``quarantine/weather_lines``. Returns the
    valid lines of both types. The date is the only required value; unparseable measures become null.
    """
    parsed_df = materialize(
        parse_weather_files(read_table(spark, data_dir, "weather_files"))
    )
    metadata_cols = ["file_id", "line_no", "town_id"]
    tables = {
        f"staged_weather_{station}": parsed_df.where(
            is_ok() & (col("station") == station)
        ).select(*metadata_cols, *headers)
        for station, headers in STATION_HEADERS.items()
    }
    stored_tables = OutputStore(spark, output_dir).store_all(
        tables | {"quarantine/weather_lines": rejected_lines(parsed_df)}
    )
    staged_df = union_with_source(
        {
            station: stored_tables[f"staged_weather_{station}"]
            for station in STATION_HEADERS
        },
        "station",
    )
    return staged_df.select(
        *metadata_cols, "station", "obs_date", *STATION_MEASURES, "weather_code"
    )


def add_parse_status(parsed_df: DataFrame, fault: Column) -> DataFrame:
    """Set ``status`` to the error code from ``fault``, or ``ok``. Only malformed lines keep their raw text."""
    status_df = parsed_df.withColumn("status", fault.otherwise("ok")).drop(
        "header", "fields"
    )
    return status_df.withColumn("raw_line", when(~is_ok(), col("raw_line")))
