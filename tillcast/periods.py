"""Date ranges for training, validation and forecasting."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillcast.errors import DataCheckError


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a string of the form ``2018-08-01..2019-07-31``."""
        first, last = map(date.fromisoformat, text.split(".."))
        if last < first:
            raise DataCheckError(f"The period {text} ends before it starts")
        return cls(first, last)

    def contains(self, column: str = "sale_date") -> Column:
        """Return a predicate for ``column`` being within the range. It is pushed down to Parquet scans."""
        return col(column).between(self.first, self.last)

    @property
    def years(self) -> range:
        """The calendar years that overlap the range."""
        return range(self.first.year, self.last.year + 1)


@dataclass(frozen=True)
class Splits:
    """The training, validation and test (forecast) periods. Each must end before the next starts."""

    train: Period
    validation: Period
    test: Period

    def __post_init__(self) -> None:
        for name, period in self.named.items():
            if period.last < period.first:
                raise DataCheckError(
                    f"The {name} period {period} ends before it starts"
                )
        for (name, period), (next_name, next_period) in pairwise(self.named.items()):
            if next_period.first <= period.last:
                raise DataCheckError(
                    f"The {name} period {period} must end before the {next_name} period {next_period}"
                )

    def __str__(self) -> str:
        return ",".join(map(str, self.named.values()))

    @classmethod
    def parse(cls, text: str) -> Splits:
        """Parse three comma-separated periods."""
        return cls(*map(Period.parse, text.split(",")))

    @property
    def named(self) -> dict[str, Period]:
        """The periods in chronological order, keyed by their ``split`` column value."""
        return {"train": self.train, "validation": self.validation, "test": self.test}

    @property
    def window(self) -> Period:
        """The full range from the first training date to the last test date."""
        return Period(self.train.first, self.test.last)


TRAINING = Period(date(2013, 7, 1), date(2017, 7, 31))
VALIDATION = Period(date(2017, 8, 1), date(2018, 7, 31))
TEST = Period(date(2018, 8, 1), date(2019, 7, 31))
SPLITS = Splits(TRAINING, VALIDATION, TEST)

# LABELLED covers the years with known revenue; WORKING also includes the forecast year.
LABELLED = Period(TRAINING.first, VALIDATION.last)
WORKING = SPLITS.window

# Backtest splits that end one year earlier, so the test period has known revenue.
REPLAY = Splits(
    Period(TRAINING.first, date(2016, 7, 31)),
    Period(date(2016, 8, 1), TRAINING.last),
    VALIDATION,
)

# Date range of the seasonal reports.
SEASONAL_STUDY = Period(date(2013, 7, 1), date(2019, 7, 30))

# Forecast horizon of the six-model forecaster.
SHORT_HORIZON = Period(date(2018, 8, 1), date(2018, 12, 28))

# First test date of the study comparing the linear model with a neural network.
STUDY_CUTOFF = date(2018, 1, 1)

# Initial load date of the shop model store. By then, all ``LABELLED`` bookings are available except late arrivals.
FIRST_REFRESH = date(2018, 8, 2)
