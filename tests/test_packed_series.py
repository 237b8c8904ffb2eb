"""History features on packed series match their window function equivalents and are never materialised."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, median

from tests.helpers import assert_same_rows
from tillcast.operators import history, packed
from tillcast.operators.impute import fit_medians
from tillcast.operators.packed import PackedSeries
from tillcast.operators.panel import SeriesSpec
from tillcast.sources.scratch import create_literal_df

SERIES = SeriesSpec(("key",), "day", "x")
START = date(2017, 7, 1)


@pytest.fixture(scope="module")
def panel(spark):
    """Synthetic series: long with nulls, constant, short, all-null, containing NaN, and one with a null key."""
    rng = np.random.default_rng(3)
    long_series = [
        None if rng.random() < 0.3 else value
        for value in rng.normal(0, 50, 300).tolist()
    ]
    series = {
        0: long_series,
        1: [0.1] * 40,
        2: [7.0],
        3: [None] * 3,
        4: [1.0, np.nan, 2.0],
        5: [4.0, 5.0],
        None: long_series[:9],
    }
    rows = [
        (key, START + timedelta(day), x)
        for key, values in series.items()
        for day, x in enumerate(values)
    ]
    return create_literal_df(
        spark, rows[::-1], "key int, day date, x double"
    ).withColumn("known", col("x").isNotNull())


def test_packed_series_features_match_window_features(panel, monkeypatch):
    def build_features(series):
        rolling_features = {
            "gated": history.rolling(series, "mean", 7, min_values=3, shift=0)
        }
        return (
            history.lag_features(series, [1, 28])
            | history.rolling_summaries(series, [7])
            | rolling_features
        )

    def smooth_and_fill(table):
        smoothed = history.add_ewma(
            history.add_ewma(table, SERIES, [7], 0), SERIES, [28], fade_over_nulls=False
        )
        return history.fill_nearest(
            smoothed, ["key", "known"], "day", ["lag_28", "std_7", "ewma_28"]
        )

    monkeypatch.setattr(packed, "ROWS_PER_BLOCK", 320)
    packed_series = PackedSeries.of(panel, SERIES)
    actual_df = smooth_and_fill(
        packed_series.with_features(build_features(packed_series))
    ).rows()
    expected_df = smooth_and_fill(panel.withColumns(build_features(SERIES)))
    # Replace NaN with a sentinel value, since NaN never compares equal.
    assert_same_rows(
        *(df.replace(float("nan"), 1e99).toArrow() for df in (actual_df, expected_df))
    )


def test_packed_series_medians_are_exact(panel):
    packed_series = PackedSeries.of(panel, SERIES)
    non_null_series = packed_series.with_features(
        history.lag_features(packed_series, [1, 2, 3, 400])
    ).where("known")
    columns = ["x", "lag_1", "lag_2", "lag_3"]
    expected = dict(
        zip(columns, non_null_series.rows().agg(*map(median, columns)).first())
    )
    assert fit_medians(
        non_null_series, [*columns, "lag_400"], default=None
    ) == pytest.approx(expected, rel=1e-12)
