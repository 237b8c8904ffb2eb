"""Readers and enrichment joins for the raw input tables, and constants shared by all jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, try_divide, unix_date

from tillcast.functions.parsing import dotted_date
from tillcast.operators.encode import one_hot_encode
from tillcast.operators.enrich import (
    DAYS_PER_BLOCK,
    add_event_distance,
    flag_events,
    join_dimension,
    join_copartitioned,
)
from tillcast.operators.holidays import GOOD_FRIDAY, add_feast, holiday_names
from tillcast.operators.panel import SeriesSpec, union_with_source, to_panel, union_all
from tillcast.operators.placement import SLOT_COL, SlotPartitioner, estimate_partitions
from tillcast.operators.skew import SALT_COL, Salting
from tillcast.periods import SPLITS, Period, Splits
from tillcast.session import get_shuffle_partitions
from tillcast.sources.tables import read_table

BOOKING_COLUMNS = [
    "row_id",
    "town_id",
    "shop_id",
    "sale_date",
    "product_group",
    "revenue",
]
BOOKING_ORDER = ["sale_date", "shop_id", "product_group", "row_id"]
TOWN_DAY_KEYS = ["town_id", "sale_date"]
WEATHER = ["cloud_cover", "temperature", "wind_speed", "weather_code"]
WEATHER_MEASURES = ["cloud_cover", "temperature", "wind_speed"]
SECOND_STATION_COLUMNS = [
    "temperature_2",
    "wind_speed_2",
    "cloud_cover_2",
    "precipitation_2",
]
EVENT_FLAGS = {"holiday": "is_holiday", "festival": "is_festival"}

SHOPS = SeriesSpec(("shop_id",))
SHOP_SERIES = SeriesSpec(("shop_id", "product_group"))
TOWN_SERIES = SeriesSpec(("town_id", "shop_id", "product_group"))
PARTITIONED_SERIES = SeriesSpec((*SHOP_SERIES.keys, "town_id", SLOT_COL))

# Product group names by ID.
GROUP_NAMES = {
    1: "Bread",
    2: "Rolls",
    3: "Croissant",
    4: "Confectionery",
    5: "Cake",
    6: "Seasonal Bread",
}


def group_indicators() -> dict[str, Column]:
    """Return one-hot columns ``group_2`` to ``group_6``. Group 1 is the reference level, absorbed by the intercept."""
    return one_hot_encode("product_group", list(GROUP_NAMES)[1:], "group")


def rows_per_day(df: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Count ``n_rows`` per town and date. Where possible, join weather to this aggregate, not to every booking."""
    return df.groupBy(*TOWN_DAY_KEYS, *extra_keys).agg(count("*").alias("n_rows"))


def revenue_per_day(bookings: DataFrame, *extra_keys: str) -> DataFrame:
    """Like :func:`rows_per_day`, plus the partial aggregates that :func:`mean_revenue_by` needs."""
    aggregates = (
        count("*").alias("n_rows"),
        count("revenue").alias("n_known"),
        F.sum("revenue").alias("revenue"),
    )
    return bookings.groupBy(*TOWN_DAY_KEYS, *extra_keys).agg(*aggregates)


def mean_revenue_by(daily_df: DataFrame, by: list[str]) -> DataFrame:
    """Roll up the output of :func:`revenue_per_day` into the booking count ``n_rows`` and ``mean_revenue``."""
    mean = try_divide(F.sum("revenue"), F.sum("n_known"))
    return daily_df.groupBy(by).agg(
        F.sum("n_rows").alias("n_rows"), mean.alias("mean_revenue")
    )


@dataclass(frozen=True)
class ShopPanel:
    """A daily revenue ``table`` partitioned by shop, so that windows over ``PARTITIONED_SERIES`` need no shuffle.

    Town-day data is much smaller than the panel, so joins replicate it to the panel's partitions.
    """

    table: DataFrame
    bookings: DataFrame
    slots: SlotPartitioner

    @classmethod
    def of(cls, bookings: DataFrame) -> ShopPanel:
        """Build the panel by summing revenue per town, shop, product group and date."""
        partitioner = SlotPartitioner.by_hash(SHOPS.keys, estimate_partitions(bookings))
        return cls(
            to_panel(partitioner.deal(bookings), PARTITIONED_SERIES),
            bookings,
            partitioner,
        )

    def with_days(
        self, town_day_df: DataFrame, on: Sequence[str] = TOWN_DAY_KEYS
    ) -> DataFrame:
        """Join the panel with ``town_day_df``, which must be unique on the join keys ``on``."""
        return join_copartitioned(
            self.table,
            self.slots.deal_copies(town_day_df, self.bookings, *TOWN_DAY_KEYS),
            on,
        )


@dataclass(frozen=True)
class Inputs:
    """The raw tables in one data directory, and the date splits used for forecasting.

    The ``with_`` methods add columns and never add or drop rows. They first detect skewed town-day keys and
    salt them, unless ``daily`` indicates that the input is already aggregated per day.
    """

    spark: SparkSession
    data_dir: str
    splits: Splits = SPLITS

    def table(self, name: str) -> DataFrame:
        """Read a raw table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def bookings(self, period: Period | None = None) -> DataFrame:
        """Return the ``turnover`` rows, including duplicates and rows with null revenue."""
        return _filter_to_period(self.table("turnover").select(BOOKING_COLUMNS), period)

    def takings(self, period: Period | None = None) -> DataFrame:
        """Return the bookings with non-null revenue."""
        return self.bookings(period).where(col("revenue").isNotNull())

    def requests(self, period: Period | None = None) -> DataFrame:
        """Return the shop, product group and date combinations to forecast."""
        return _filter_to_period(self.table("forecast_requests"), period)

    def bookings_and_requests(self, horizon: Period | None = None) -> DataFrame:
        """Union all bookings (``source`` is ``train``) with the requests (``source`` is ``test``, revenue is null)."""
        return union_with_source(
            {"train": self.bookings(), "test": self.requests(horizon)}, "source"
        )

    def weather(self) -> DataFrame:
        """Return the main station's readings, deduplicated to one row per town and ``sale_date``."""
        return (
            self._readings("weather_main")
            .groupBy(TOWN_DAY_KEYS)
            .agg(*_dedup_aggregates(WEATHER))
        )

    def festivals(self) -> DataFrame:
        """Return the town and ``sale_date`` of each festival day. May contain duplicates."""
        return self.table("festival_days").select(
            "town_id", col("event_date").alias("sale_date")
        )

    def conditions(
        self, second_station: bool = False, by_town: bool = False
    ) -> DataFrame:
        """Return one row per town and date with weather readings or a festival; ``is_festival`` is 1 or null.

        If ``by_town`` is set, the result is partitioned by town.
        """
        sources_df, aggregates = self._condition_sources(second_station)
        if by_town:
            sources_df = sources_df.repartition(
                estimate_partitions(sources_df), "town_id"
            )
        return sources_df.groupBy(TOWN_DAY_KEYS).agg(*aggregates)

    def listed_holidays(self) -> DataFrame:
        """Return the manually maintained holiday list with a parsed ``holiday_date``, null if unparseable."""
        return self.table("holidays").withColumn(
            "holiday_date", dotted_date(col("date_text"))
        )

    def completed_holidays(self) -> DataFrame:
        """Return holidays with a valid date, adding Good Friday for each year of the splits if none is listed."""
        return add_feast(
            self.listed_holidays(), GOOD_FRIDAY, self.splits.window.years
        ).dropna(subset="holiday_date")

    def with_weather(self, df: DataFrame, daily: bool = False) -> DataFrame:
        """Add the main station's readings."""
        return _join_on_town_day(df, self.weather(), daily)

    def with_festivals(self, df: DataFrame, daily: bool = False) -> DataFrame:
        """Add ``is_festival``."""
        return flag_events(
            df, self.festivals(), TOWN_DAY_KEYS, "is_festival", skewed=not daily
        )

    def with_festival_distance(self, df: DataFrame, daily: bool = False) -> DataFrame:
        """Add ``days_to_festival``, capped at 365."""
        festivals = self.festivals()
        return add_event_distance(
            df,
            festivals,
            ["town_id"],
            "sale_date",
            "days_to_festival",
            skewed=not daily,
        )

    def with_holidays(self, df: DataFrame) -> DataFrame:
        """Add ``is_holiday`` using only the manually maintained holiday list."""
        return flag_events(
            df,
            holiday_names(self.listed_holidays(), "sale_date"),
            ["sale_date"],
            "is_holiday",
        )

    def with_events(self, df: DataFrame) -> DataFrame:
        """Add ``is_festival`` and ``is_holiday``."""
        return self.with_holidays(self.with_festivals(df))

    def with_conditions(
        self, df: DataFrame, daily: bool = False, second_station: bool = False
    ) -> DataFrame:
        """Add the main station's readings, ``is_festival`` and, optionally, the second station's daily means."""
        if daily:
            return join_dimension(
                df, self.conditions(second_station), TOWN_DAY_KEYS
            ).fillna({"is_festival": 0})
        return self.join_conditions(df, Salting.fit(df, TOWN_DAY_KEYS), second_station)

    def join_conditions(
        self, df: DataFrame, salting: Salting | None, second_station: bool = False
    ) -> DataFrame:
        """Like :meth:`with_conditions`, but with ``salting`` precomputed from the row counts per town and date.

        Each side is shuffled once. Consecutive dates are kept in the same partition, which compresses much better.
        """
        sources_df, aggregates = self._condition_sources(second_station)
        num_partitions = estimate_partitions(df, sources_df)
        salt_cols = []
        if salting:
            df = salting.divide(df)
            sources_df = salting.repeat(sources_df)
            num_partitions = max(num_partitions, get_shuffle_partitions(self.spark))
            salt_cols = [SALT_COL]
        partitioner = SlotPartitioner.by_hash(
            ["town_id", floor(unix_date("sale_date") / DAYS_PER_BLOCK), *salt_cols],
            num_partitions,
        )
        conditions_df = (
            partitioner.deal(sources_df)
            .groupBy(*TOWN_DAY_KEYS, *salt_cols, SLOT_COL)
            .agg(*aggregates)
        )
        joined_df = join_copartitioned(
            partitioner.deal(df), conditions_df, [*TOWN_DAY_KEYS, *salt_cols]
        )
        return joined_df.drop(SLOT_COL, SALT_COL).fillna({"is_festival": 0})

    def _condition_sources(
        self, second_station: bool
    ) -> tuple[DataFrame, list[Column]]:
        """Return the union of all sources and the aggregates that reduce it to one row per town and date."""
        sources = [
            self._readings("weather_main"),
            self.festivals().withColumn("is_festival", lit(1)),
        ]
        aggregates = _dedup_aggregates([*WEATHER, "is_festival"])
        if second_station:
            rename_map = {
                name.removesuffix("_2"): name for name in SECOND_STATION_COLUMNS
            }
            sources.append(
                self._readings("weather_second").withColumnsRenamed(rename_map)
            )
            aggregates += [avg(name).alias(name) for name in SECOND_STATION_COLUMNS]
        return union_all(sources), aggregates

    def _readings(self, table_name: str) -> DataFrame:
        return self.table(table_name).withColumnRenamed("obs_date", "sale_date")


def _join_on_town_day(df: DataFrame, dimension_df: DataFrame, daily: bool) -> DataFrame:
    return join_dimension(
        df,
        dimension_df,
        TOWN_DAY_KEYS,
        None if daily else Salting.fit(df, TOWN_DAY_KEYS),
    )


def _filter_to_period(df: DataFrame, period: Period | None) -> DataFrame:
    return df.where(period.contains()) if period else df


def _dedup_aggregates(columns: list[str]) -> list[Column]:
    return [F.max(name).alias(name) for name in columns]
