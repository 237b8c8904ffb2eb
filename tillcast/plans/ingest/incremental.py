"""Incremental updates to stored tables. A merge rewrites only the affected month partitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from tillcast.functions.calendar import utc_date
from tillcast.operators.checks import check_unique
from tillcast.operators.ordering import top_k
from tillcast.operators.panel import to_panel
from tillcast.plans.ingest.staging import is_ok, parse_weather_files
from tillcast.plans.inputs import SHOP_SERIES, WEATHER, Inputs
from tillcast.sources.merge_table import MergeTable, partition_by_month
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import SCHEMAS

READING_KEY = ["town_id", "obs_date"]
LINEAGE_SCHEMA = "origin struct<received_at: timestamp, file_id: bigint, line_no: int>"
LEDGER_SCHEMA = "file_id bigint, received_at timestamp"
PANEL_SCHEMA = (
    "shop_id bigint, product_group int, sale_date date, revenue double, n_rows bigint"
)
LOAD_CUTOFFS = (date(2018, 5, 1), date(2018, 6, 1), date(2018, 7, 1))


def weather_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected readings from the main stations into the ``weather`` table.

    The latest line for a town and date overwrites all its measurements, regardless of the order in which files are
    processed. ``change_kind`` records whether a row was ``inserted``, ``updated`` or ``kept``. Merged files are
    recorded in ``weather_files`` and skipped by later runs.
    """
    inputs = Inputs(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    schema = f"{SCHEMAS['weather_main']}, change_kind string, {LINEAGE_SCHEMA}"
    table = MergeTable(
        spark, outputs.path("weather"), schema, partition_by_month("obs_date")
    )
    ledger = MergeTable(
        spark,
        outputs.path("weather_files"),
        LEDGER_SCHEMA,
        partition_by_month(utc_date("received_at")),
    )
    if not table.version():
        initial = (
            inputs.weather()
            .withColumnRenamed("sale_date", "obs_date")
            .withColumn("change_kind", lit("kept"))
        )
        table.replace(
            "start", (), table.read().unionByName(initial, allowMissingColumns=True)
        )

    new_files = inputs.table("weather_files").join(
        ledger.read(), "file_id", "left_anti"
    )
    if not new_files.isEmpty():
        lines = materialize(parse_weather_files(new_files)).where(
            is_ok() & (col("station") == "main")
        )
        updates = lines.select(
            *READING_KEY,
            *WEATHER,
            struct("received_at", "file_id", "line_no").alias("origin"),
        )
        load_id = f"readings-{table.version()}"
        table.merge(
            load_id,
            top_k(updates, [desc("origin")], 1, by=READING_KEY),
            _upsert_readings,
        )
        # Update the ledger last: if the run fails earlier, the same lines are reprocessed and the upsert is idempotent.
        ledger.merge(load_id, new_files.select(ledger.columns), DataFrame.union)
    merged = table.read().drop("origin")
    check_unique(merged, READING_KEY, "The stored weather table")
    return merged


def get_panel_table(outputs: OutputStore) -> MergeTable:
    """Return the ``daily_panel`` table maintained by :func:`panel_incremental_merge`."""
    return MergeTable(
        outputs.spark,
        outputs.path("daily_panel"),
        PANEL_SCHEMA,
        partition_by_month("sale_date"),
    )


def merge_bookings(panel: MergeTable, load: str, bookings: DataFrame) -> None:
    """Merge a load of bookings, including late arrivals, into the daily totals. Skip load IDs already applied."""
    panel.merge(
        load,
        to_panel(bookings, SHOP_SERIES, count("*").alias("n_rows")),
        _merge_into_panel,
    )


def panel_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally update the daily panel from bookings, batched into loads by the UTC date they were received.

    Each load's ID is its high watermark, where the next load starts. An interrupted run therefore resumes, and a
    later run adds the bookings received since, regardless of its cutoffs. Bookings that arrive behind the watermark
    are detected by comparing row counts, and their month partitions are recomputed.
    """
    turnover = Inputs(spark, data_dir).table("turnover")
    received_at = col("received_at")
    panel = get_panel_table(OutputStore(spark, output_dir))
    watermark = max(
        (datetime.fromisoformat(load.split()[0]) for load in panel.applied_loads()),
        default=None,
    )
    if watermark is not None:
        _reconcile(
            panel,
            f"{watermark.isoformat()} recount {panel.version()}",
            turnover.where(received_at < watermark),
        )
    for next_watermark in _load_watermarks(turnover, cutoffs):
        if watermark is None or watermark < next_watermark:
            unmerged = (
                turnover
                if watermark is None
                else turnover.where(received_at >= watermark)
            )
            merge_bookings(
                panel,
                next_watermark.isoformat(),
                unmerged.where(received_at < next_watermark),
            )
            watermark = next_watermark
    return panel.read()


def _load_watermarks(turnover: DataFrame, cutoffs: Sequence[date]) -> list[datetime]:
    """Return the cutoffs up to the latest ``received_at``, followed by the timestamp one microsecond after it."""
    (latest_micros,) = turnover.agg(unix_micros(F.max("received_at"))).first()
    if latest_micros is None:
        return []
    end = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=latest_micros + 1)
    return sorted(
        {end, *(min(datetime.combine(day, time(), UTC), end) for day in cutoffs)}
    )


def _reconcile(panel: MergeTable, load: str, expected: DataFrame) -> None:
    """Rebuild month partitions in which the panel counts fewer bookings than expected. Counting reads only the dates."""
    month = panel.partition.alias("month")
    deltas = expected.select(month, lit(1).alias("n_rows")).union(
        panel.read().select(month, -col("n_rows"))
    )
    stale_months = [
        row.month
        for row in deltas.groupBy("month").sum("n_rows").collect()
        if row[1] > 0
    ]
    if stale_months:
        rebuilt = to_panel(
            expected.where(panel.partition.isin(stale_months)),
            SHOP_SERIES,
            count("*").alias("n_rows"),
        )
        panel.replace(load, list(map(str, stale_months)), rebuilt)


def _upsert_readings(stored: DataFrame, readings: DataFrame) -> DataFrame:
    value_cols = [*WEATHER, "origin"]
    reading = col("reading")
    incoming = readings.select(*READING_KEY, struct(*value_cols).alias("reading"))
    is_newer = reading.isNotNull() & (
        isnull("origin") | (reading["origin"] > col("origin"))
    )
    base_kind = coalesce("change_kind", lit("inserted"))
    change_kind = when(is_newer & (base_kind == "kept"), "updated").otherwise(base_kind)
    latest = (
        when(is_newer, reading[name]).otherwise(col(name)).alias(name)
        for name in value_cols
    )
    return stored.join(incoming, READING_KEY, "full").select(
        *READING_KEY, *latest, change_kind.alias("change_kind")
    )


def _merge_into_panel(stored: DataFrame, load: DataFrame) -> DataFrame:
    return to_panel(
        stored.unionByName(load), SHOP_SERIES, F.sum("n_rows").alias("n_rows")
    )
