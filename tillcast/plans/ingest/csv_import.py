"""Import plain CSV exports, often from a single shop, as raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    current_timestamp,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from tillcast.errors import DataCheckError
from tillcast.operators.columns import coerce, ensure_columns
from tillcast.plans.ingest.staging import STATION_HEADERS, TURNOVER_HEADERS
from tillcast.session import run_concurrently
from tillcast.sources import files
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import create_literal_df
from tillcast.sources.tables import SCHEMAS, column_names

# Alternative CSV headers accepted for each table's columns.
EXPORT_HEADERS = {
    "turnover": {"row_id": "id"} | TURNOVER_HEADERS,
    "forecast_requests": {"row_id": "id"} | TURNOVER_HEADERS,
    "weather_main": STATION_HEADERS["main"],
    "weather_second": STATION_HEADERS["second"],
    "festival_days": {"event_date": "Datum"},
    "holidays": {
        "date_text": "Date",
        "day_name": "Day of Week",
        "name_en": "Holiday Name (English)",
        "name_local": "Holiday Name (German)",
    },
    "weather_codes": {
        "weather_code": "Wettercode",
        "description_local": "description_DE",
        "description_en": "description_EN",
        "weather_class": "class",
        "rating": "subjective classification",
    },
}

# Columns that must be non-null for a row to be valid.
REQUIRED_COLUMNS = {
    "turnover": [
        "row_id",
        "town_id",
        "shop_id",
        "sale_date",
        "product_group",
        "received_at",
    ],
    "forecast_requests": ["row_id", "town_id", "shop_id", "sale_date", "product_group"],
    "weather_main": ["town_id", "obs_date"],
    "weather_second": ["town_id", "obs_date"],
    "festival_days": ["town_id", "event_date"],
    "holidays": ["date_text"],
    "weather_codes": ["weather_code"],
}


def import_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    town_id: int = 1,
    shop_id: int = 1,
) -> DataFrame:
    """Convert CSV exports named ``<table>.csv`` to raw tables, so that other jobs can use ``output_dir`` as input.

    Only ``turnover.csv`` is required; a table with no export is left unchanged or created empty. ``town_id`` and
    ``shop_id`` are the defaults for exports without those columns. Rows missing a required value are written to
    ``quarantine/<table>`` with their raw values.
    """
    files.require_path(spark, f"{data_dir}/turnover.csv", "the turnover export")
    outputs = OutputStore(spark, output_dir)
    place = {"town_id": lit(town_id), "shop_id": lit(shop_id)}
    counts = run_concurrently(
        spark,
        (
            partial(_import_table, outputs, data_dir, name, place)
            for name in EXPORT_HEADERS
        ),
    )
    return create_literal_df(
        spark, counts, "table_name string, n_imported bigint, n_rejected bigint"
    )


def _import_table(
    outputs: OutputStore, data_dir: str, name: str, place: dict[str, Column]
) -> tuple[str, int, int]:
    spark = outputs.spark
    path = f"{data_dir}/{name}.csv"
    columns = column_names(SCHEMAS[name])
    if not files.exists(spark, path):
        create_literal_df(spark, [], SCHEMAS[name]).write.parquet(
            outputs.path(f"{name}.parquet"), mode="ignore"
        )
        return name, 0, 0

    raw = spark.read.csv(path, header=True, escape='"')
    renamed = raw.withColumnsRenamed(
        {header: column for column, header in EXPORT_HEADERS[name].items()}
    )
    row_id = xxhash64("as_read", *place.values())
    defaults = place | {
        "row_id": row_id,
        "received_at": current_timestamp(),
        "is_event": lit(1),
    }
    with_defaults = ensure_columns(
        renamed.withColumn("as_read", to_json(struct("*"))), defaults
    )
    if missing := [
        column
        for column in REQUIRED_COLUMNS[name]
        if column not in with_defaults.columns
    ]:
        raise DataCheckError(f"{path} has no column for {missing}")

    typed = coerce(
        ensure_columns(with_defaults, dict.fromkeys(columns, lit(None))), SCHEMAS[name]
    )
    is_invalid = array_contains(array(*map(isnull, REQUIRED_COLUMNS[name])), True)
    imported = outputs.store(
        f"{name}.parquet", typed.where(~is_invalid).select(columns)
    )
    rejected = outputs.store(
        f"quarantine/{name}", typed.where(is_invalid).select("as_read")
    )
    return name, imported.count(), rejected.count()
