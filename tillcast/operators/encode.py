"""Feature encoding and scaling. Parameters fitted on one DataFrame are fixed and can be applied to any other."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    get,
    greatest,
    lit,
    stddev_pop,
    when,
)

from tillcast.errors import DataCheckError
from tillcast.functions.numeric import FLOAT_TOLERANCE
from tillcast.operators.quantiles import melt

MAX_LEVELS = 10_000


def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Return the sorted distinct non-null values of same-typed columns. Raise if the total exceeds ``MAX_LEVELS``."""
    levels_df = df.unpivot([], list(columns), "name", "level").dropna().distinct()
    level_rows = levels_df.limit(MAX_LEVELS + 1).collect()
    if len(level_rows) > MAX_LEVELS:
        raise DataCheckError(
            f"The columns {list(columns)} have over {MAX_LEVELS} values, too many to encode"
        )
    return {
        column: sorted(level for name, level in level_rows if name == column)
        for column in columns
    }


def one_hot_encode(
    column: str, levels: Iterable, prefix: str | None = None
) -> dict[str, Column]:
    """Build a 0/1 column ``<prefix>_<level>`` for each level. Any other value, including null, encodes as all zeros."""
    return {
        f"{prefix or column}_{level}": col(column).eqNullSafe(level).cast("int")
        for level in levels
    }


def interaction_terms(
    flags: Iterable[str], features: Mapping[str, Column]
) -> dict[str, Column]:
    """Build the product column ``<flag>_x_<feature>`` for each combination of flag and feature."""
    return {
        f"{flag}_x_{name}": col(flag) * feature
        for flag in flags
        for name, feature in features.items()
    }


def decode_one_hot(indicators: Column, levels: Sequence[int]) -> Column:
    """Decode an indicator array for ``levels[1:]`` to its level, or to the first level if no indicator is set."""
    return get(
        lit(list(levels)).cast("array<int>"), array_position(indicators, 1).cast("int")
    )


@dataclass(frozen=True)
class Scaler:
    """Standardises columns by mean and population standard deviation; MLlib uses the sample standard deviation."""

    means: dict[str, float | None]
    scales: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit on the non-null values. A constant column gets scale 1, and an all-null column scales to null."""
        mean = avg("value")
        stddev = stddev_pop("value")
        scale = when(
            stddev > FLOAT_TOLERANCE * greatest(F.abs(mean), lit(1.0)), stddev
        ).otherwise(1.0)
        means = dict.fromkeys(columns)
        scales = dict.fromkeys(columns, 1.0)
        for column_index, *stats in (
            melt(df, columns).groupBy("column_no").agg(mean, scale).collect()
        ):
            means[columns[column_index]], scales[columns[column_index]] = stats
        return cls(means, scales)

    def columns(self) -> dict[str, Column]:
        """Return the standardised column expressions, keyed by their original names."""
        return {
            name: (col(name) - lit(mean)) / self.scales[name]
            for name, mean in self.means.items()
        }
