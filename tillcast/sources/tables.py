"""Schemas of the retail chain's raw tables, with batch, streaming and CSV readers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.errors import DataCheckError
from tillcast.sources import files

SCHEMAS = {
    "turnover": (
        "row_id bigint, town_id bigint, shop_id bigint, sale_date date, product_group int, revenue double, "
        "received_at timestamp"
    ),
    "forecast_requests": "row_id bigint, town_id bigint, shop_id bigint, sale_date date, product_group int",
    "past_forecasts": "row_id bigint, model string, predicted double",
    "weather_main": (
        "town_id bigint, obs_date date, cloud_cover double, temperature double, wind_speed double, "
        "weather_code bigint"
    ),
    "weather_second": (
        "town_id bigint, obs_date date, temperature double, wind_speed double, cloud_cover double, "
        "precipitation double"
    ),
    "festival_days": "town_id bigint, event_date date, is_event int",
    "turnover_files": (
        "file_id bigint, shop_id bigint, file_name string, received_at timestamp, csv_text string"
    ),
    "weather_files": (
        "file_id bigint, town_id bigint, file_name string, received_at timestamp, csv_text string"
    ),
    "csv_exports": (
        "file_id bigint, shop_id bigint, town_id bigint, file_name string, received_at timestamp, csv_text string"
    ),
    "holidays": "date_text string, day_name string, name_en string, name_local string",
    "weather_codes": (
        "weather_code bigint, description_local string, description_en string, weather_class string, "
        "rating string"
    ),
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string."""
    return StructType.fromDDL(schema).names


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        _resolve_table_path(spark, data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream with its declared schema."""
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a path to a single file, so use a glob that matches only this path.
    escaped_path = re.sub(
        r"[*?\[\]{}\\]", r"\\\g<0>", _resolve_table_path(spark, data_dir, name)
    )
    return reader.parquet(escaped_path.removesuffix(".parquet") + "[.]parquet")


def check_table_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``DataCheckError`` if a declared column is missing from the stored table or has a different type.

    Reading with an explicit schema would silently fill a missing column with nulls.
    """
    actual_types = dict(
        spark.read.parquet(_resolve_table_path(spark, data_dir, name)).dtypes
    )
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'absent')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise DataCheckError(
            f"Table {name} does not match its schema: {'; '.join(mismatches)}"
        )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with a header row, failing if a header or value does not match the schema."""
    files.require_path(spark, path, "the CSV input")
    return spark.read.csv(
        str(path), schema, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    files.require_path(spark, path, f"the input table {name}")
    return path
