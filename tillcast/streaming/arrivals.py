"""Streaming ingestion jobs for raw files, bookings and forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, weekday

from tillcast.functions.calendar import utc_date
from tillcast.models.learners import forecast_with
from tillcast.operators.enrich import flag_events
from tillcast.operators.ordering import top_k
from tillcast.periods import Period
from tillcast.plans.forecasts.baseline import WeatherBaseline, build_baseline_features
from tillcast.plans.ingest.staging import is_ok, parse_turnover_files, rejected_lines
from tillcast.plans.inputs import WEATHER, Inputs
from tillcast.sources import files
from tillcast.sources.merge_table import (
    DEFAULT_BUCKETS,
    MergeTable,
    by_hash,
    partition_by_month,
)
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import column_names, stream_table
from tillcast.streaming.sinks import (
    write_batch_partition,
    process_micro_batches,
    read_batch_partitions,
)

FILE_KEYS = ["shop_id", "file_name"]
FILE_SCHEMA = "file_id bigint, shop_id bigint, file_name string, received_at timestamp"
LINE_SCHEMA = (
    "file_id bigint, line_no int, shop_id bigint, file_name string, sale_date date, product_group int, "
    "revenue double, received_at timestamp"
)
ENRICHED_SCHEMA = (
    "row_id bigint, town_id bigint, shop_id bigint, sale_date date, product_group int, revenue double, "
    "cloud_cover double, temperature double, wind_speed double, weather_code bigint, is_holiday int, is_festival int, "
    "day_of_week int"
)
FORECAST_RESPONSE_SCHEMA = "row_id bigint, forecast double, n_filled int"
BASELINE_MODEL_FILE = "weather_baseline.json"


def stream_file_restage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Load incoming CSV files into ``restaged_lines``, keeping only the latest version per shop and file name.

    Even an empty file supersedes earlier versions, so ``current_files`` tracks the latest version of each file. Its
    ``buckets`` count is fixed by the first run. Each batch ranks only its own file keys and rewrites only their
    buckets. Lines are partitioned by the month their file was received; malformed lines go to
    ``quarantine/restaged_lines``.
    """
    outputs = OutputStore(spark, output_dir)
    lines_table = MergeTable(
        spark,
        outputs.path("restaged_lines"),
        LINE_SCHEMA,
        partition_by_month(utc_date("received_at")),
    )
    file_partitioning = by_hash(
        FILE_KEYS, outputs.settle("current_files/buckets", lambda: buckets)
    )
    files_table = MergeTable(
        spark, outputs.path("current_files"), FILE_SCHEMA, file_partitioning
    )

    def restage_batch(load_id: str, batch_df: DataFrame) -> None:
        versions_df = materialize(batch_df.select(files_table.columns))
        affected_buckets = files_table.partitions_of(versions_df)
        existing_df = files_table.read(affected_buckets)
        matched_df = existing_df.join(
            versions_df.select(FILE_KEYS).distinct(), FILE_KEYS, "left_semi"
        )
        latest_df = materialize(
            _get_latest_file_versions(matched_df.unionByName(versions_df))
        )
        superseded_df = matched_df.join(latest_df, "file_id", "left_anti")
        new_df = latest_df.join(matched_df, "file_id", "left_anti")
        parsed_df = materialize(
            parse_turnover_files(flag_events(batch_df, new_df, ["file_id"], "is_new"))
        )
        write_batch_partition(
            outputs, "quarantine/restaged_lines", load_id, rejected_lines(parsed_df)
        )

        affected_partitions = lines_table.partitions_of(
            superseded_df.unionByName(new_df)
        )
        retained_df = lines_table.read(affected_partitions).join(
            superseded_df, "file_id", "left_anti"
        )
        inserts_df = parsed_df.where(is_ok() & (col("is_new") == 1)).select(
            retained_df.columns
        )
        lines_table.replace(load_id, affected_partitions, retained_df.union(inserts_df))
        # Commit current_files last, so that an interrupted batch can be replayed against the previous versions.
        files_table.replace(
            load_id,
            affected_buckets,
            existing_df.join(latest_df, FILE_KEYS, "left_anti").unionByName(latest_df),
        )

    process_micro_batches(
        outputs,
        "restaged_lines",
        stream_table(spark, data_dir, "turnover_files", files_per_batch),
        restage_batch,
    )
    return lines_table.read().drop("received_at")


def stream_enrich_turnover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich incoming bookings with weather, events and weekday, and append them to ``enriched_turnover``.

    Bookings with null revenue go to ``quarantine/null_revenue_stream``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = OutputStore(spark, output_dir)

    def enrich_batch(load_id: str, batch_df: DataFrame) -> None:
        valid_df = _add_date_pruning_filter(batch_df).where(col("revenue").isNotNull())
        enriched_df = inputs.with_holidays(inputs.with_conditions(valid_df))
        enriched_df = enriched_df.withColumn("day_of_week", weekday("sale_date"))
        write_batch_partition(
            outputs,
            "enriched_turnover",
            load_id,
            enriched_df.select(column_names(ENRICHED_SCHEMA)),
        )
        write_batch_partition(
            outputs,
            "quarantine/null_revenue_stream",
            load_id,
            batch_df.where(isnull("revenue")),
        )

    process_micro_batches(
        outputs,
        "enriched_turnover",
        stream_table(spark, data_dir, "turnover", files_per_batch),
        enrich_batch,
    )
    return read_batch_partitions(outputs, "enriched_turnover", ENRICHED_SCHEMA)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming forecast requests with the weather baseline and append the results to ``request_forecasts``.

    The first run fits and saves the model; later runs only load it. ``n_filled`` counts the missing weather
    readings per request that were imputed with the training median.
    """
    inputs = Inputs(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    model_path = outputs.path(BASELINE_MODEL_FILE)
    if not files.exists(spark, model_path):
        WeatherBaseline.fit(build_baseline_features(inputs)).save(spark, model_path)
    model = WeatherBaseline.load(spark, model_path)

    def score_batch(load_id: str, batch_df: DataFrame) -> None:
        requests_df = inputs.with_conditions(_add_date_pruning_filter(batch_df))
        features_df = requests_df.withColumn(
            "n_filled", sum(isnull(name).cast("int") for name in WEATHER)
        )
        forecasts_df = forecast_with(features_df, {"forecast": model})
        write_batch_partition(
            outputs,
            "request_forecasts",
            load_id,
            forecasts_df.select(column_names(FORECAST_RESPONSE_SCHEMA)),
        )

    requests_stream = stream_table(
        spark, data_dir, "forecast_requests", files_per_batch
    )
    process_micro_batches(outputs, "request_forecasts", requests_stream, score_batch)
    return read_batch_partitions(outputs, "request_forecasts", FORECAST_RESPONSE_SCHEMA)


def _add_date_pruning_filter(batch_df: DataFrame) -> DataFrame:
    """Filter a batch to its own date range. This drops no rows, but lets Spark skip weather data for other dates."""
    return batch_df.where(
        Period(*batch_df.agg(F.min("sale_date"), F.max("sale_date")).first()).contains()
    )


def _get_latest_file_versions(versions_df: DataFrame) -> DataFrame:
    return top_k(
        versions_df, [desc("received_at"), desc("file_id")], 1, by=FILE_KEYS
    ).drop("position")
