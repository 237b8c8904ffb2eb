"""Operations on holiday tables with the columns ``holiday_date``, ``day_name``, ``name_en`` and ``name_local``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, date_add, explode, lit

from tillcast.functions.calendar import day_name, easter_sunday

HOLIDAY_COLUMNS = ["holiday_date", "day_name", "name_en", "name_local"]


@dataclass(frozen=True)
class MovableFeast:
    """A holiday that falls a fixed number of days from Easter Sunday."""

    name_en: str
    name_local: str
    days_after_easter: int

    def date_in(self, year: Column) -> Column:
        """Return the date of the feast in the given year."""
        return date_add(easter_sunday(year), self.days_after_easter)

    def is_named(self) -> Column:
        """Return a predicate for whether ``name_en`` contains the feast's English name."""
        return col("name_en").contains(self.name_en)


GOOD_FRIDAY = MovableFeast("Good Friday", "Karfreitag", -2)


def add_feast(holidays_df: DataFrame, feast: MovableFeast, years: range) -> DataFrame:
    """Append the feast for each year, flagged ``is_added``, unless any existing ``name_en`` contains its name."""
    match_count_df = holidays_df.agg(count_if(feast.is_named()).alias("mentions"))
    added_df = (
        match_count_df.where(col("mentions") == 0)
        .select(explode(lit(list(years))).alias("year"))
        .select(feast.date_in(col("year")).alias("holiday_date"))
        .select(
            "holiday_date",
            day_name("holiday_date"),
            lit(feast.name_en),
            lit(feast.name_local),
        )
    )
    existing_df = holidays_df.select(HOLIDAY_COLUMNS).withColumn("is_added", lit(False))
    return existing_df.union(added_df.withColumn("is_added", lit(True)))


def holiday_names(holidays_df: DataFrame, date_col: str) -> DataFrame:
    """Deduplicate to one ``holiday_name`` per date, keeping the English name that sorts first.

    Rows with a null date or name are dropped. The result is bounded by the number of calendar days regardless of
    the number of shops, so it has a broadcast hint.
    """
    grouped_by_date = holidays_df.dropna(subset=["holiday_date", "name_en"]).groupBy(
        col("holiday_date").alias(date_col)
    )
    return broadcast(grouped_by_date.agg(F.min("name_en").alias("holiday_name")))
