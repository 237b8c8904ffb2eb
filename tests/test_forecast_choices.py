"""Test champion selection, demand regimes and prediction intervals on synthetic series with hand-computed results."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    assert_same_rows,
    to_pandas,
    get_formatted_plan,
    read_csv_folder,
    run_sql,
    write_tables,
)
from tests.odd_tables import utc_timestamp, days
from tillcast.errors import DataCheckError
from tillcast.operators.conformal import add_prediction_intervals
from tillcast.operators.panel import SeriesSpec
from tillcast.operators.regimes import demand_regime
from tillcast.plans.forecasts.ranges import forecast_intervals
from tillcast.plans.forecasts.ranges_sql import PREDICTION_INTERVALS
from tillcast.plans.scoring.strengths import champion_forecast
from tillcast.sources.scratch import create_literal_df

SERIES = SeriesSpec(("name",), "day", "sold")


def test_champion_selection_uses_only_revenue_known_before_month_start(spark, tmp_path):
    january, february, march = (date(2018, month, 1) for month in (1, 2, 3))
    sales = [
        (1, 1, 1, january, 1, 10.0, utc_timestamp(february, -0.001)),
        (2, 1, 1, january, 1, 100.0, utc_timestamp(february)),
        (3, 1, 1, february, 1, None, utc_timestamp(february)),
        (4, 1, 1, february, 1, 5.0, utc_timestamp(january)),
        *[(5, 1, 1, march, 1, 7.0, utc_timestamp(march))] * 2,
    ]
    predictions_by_model = {
        "linear": {1: 14, 2: 100, 3: 1, 5: 2, 99: 1},
        "forest": {1: 11, 2: 0, 3: -3, 5: 3},
        "a": {3: 8, 4: 6},
        "B": {4: 9, 5: None},
    }
    predictions = [
        (row_id, model, value)
        for model, values_by_id in predictions_by_model.items()
        for row_id, value in values_by_id.items()
    ]
    data_dir = write_tables(
        tmp_path / "in", turnover=sales, past_forecasts=predictions * 2
    )

    result_df = champion_forecast(spark, data_dir, tmp_path).select(
        "row_id", "model", "n_past", "past_mae", "forecast"
    )
    assert sorted(result_df.collect()) == [
        (1, "linear", 0, None, 14),
        (2, "linear", 0, None, 100),
        (3, "forest", 1, 1, 0),
        (4, "B", 0, None, 9),
        (5, "linear", 2, 2, 2),
    ]
    assert list(read_csv_folder(tmp_path / "forecasts/champion").umsatz) == [
        14,
        100,
        0,
        9,
        2,
    ]
    choices = read_csv_folder(tmp_path / "reports/champion/choices")
    assert dict(zip(choices.model, choices.chosen_pct)) == {
        "B": 20,
        "forest": 20,
        "linear": 60,
    }
    forest_metrics = (
        read_csv_folder(tmp_path / "reports/champion/errors")
        .set_index("model")
        .loc["forest"]
    )
    assert list(forest_metrics[["n", "model_mae", "champion_mae", "mae_gain"]]) == [
        3,
        35,
        3,
        32,
    ]


def test_demand_regime_requires_both_baselines_and_deviation_above_tolerance(spark):
    sales_by_regime = {
        "spike": [100] * 7 + [125.01],
        "stable": [100] * 7 + [125],
        "drop": [-100] * 7 + [-126],
        "mixed": [300] + [100] * 6 + [300],
        "no_history": [100] * 6 + [900],
    }
    rows = [
        (name, day, sold)
        for name, sales in sales_by_regime.items()
        for day, sold in enumerate(sales, 8 - len(sales))
    ]
    df = create_literal_df(spark, rows, "name string, day int, sold double")
    regime_columns = {
        "regime": demand_regime(SERIES),
        "lenient": demand_regime(SERIES, tolerance_pct=200),
    }
    last_day_rows = to_pandas(df.withColumns(regime_columns).where("day = 7"))
    assert list(last_day_rows.regime) == list(last_day_rows.name) and set(
        last_day_rows.lenient
    ) == {"stable", "no_history"}


class TestRanges:
    @pytest.fixture
    def errors(self, spark):
        """Series with calibration errors (before day 0) of 1 to n or a constant, and an absolute error of 19 on day 0."""
        calibration_errors = {str(n): range(1, n + 1) for n in (0, 18, 19, 100)} | {
            "equal": [2] * 40
        }
        rows = [
            (name, -day, 50 + error, 50)
            for name, series_errors in calibration_errors.items()
            for day, error in enumerate(series_errors, 1)
        ]
        rows += [(name, 0, 31, 50) for name in calibration_errors]
        return create_literal_df(
            spark, rows, "name string, day int, sold double, predicted double"
        )

    def test_half_width_is_conformal_quantile_of_errors(self, errors):
        intervals_df = add_prediction_intervals(errors, SERIES, col("day") < 0)
        assert (
            get_formatted_plan(intervals_df).count(") Exchange")
            == get_formatted_plan(intervals_df).count(") Sort")
            == 1
        )
        assert {row.name: row[4:] for row in intervals_df.collect()} == {
            "0": (0, None, None, None, None),
            "18": (18, None, None, None, None),
            "19": (19, 19, 31, 69, True),
            "100": (100, 96, 0, 146, True),
            "equal": (40, 2, 48, 52, False),
        }

    def test_half_width_is_exact_for_custom_coverage_level(self, errors):
        intervals_df = add_prediction_intervals(
            errors, SERIES, col("day") < 0, level=55
        )
        assert dict(intervals_df.select("name", "half_width").collect())["19"] == 11
        with pytest.raises(DataCheckError, match="percentage"):
            add_prediction_intervals(errors, SERIES, col("day") < 0, level=100)

    def test_job_matches_reference_sql_and_reports_coverage(
        self, spark, data_dir, tmp_path
    ):
        result = forecast_intervals(spark, data_dir, tmp_path).toArrow()
        predictions = pq.read_table(tmp_path / "predictions")
        assert_same_rows(
            result, run_sql(data_dir, PREDICTION_INTERVALS, predictions=predictions)
        )

        intervals = result.drop_null().to_pandas()
        report = read_csv_folder(tmp_path / "reports/interval_coverage").dropna()
        np.testing.assert_allclose(
            report.covered_pct,
            100 * intervals.groupby("product_group").is_covered.mean(),
        )
        np.testing.assert_allclose(
            report.mean_width,
            intervals.eval("upper - lower").groupby(intervals.product_group).mean(),
        )
        assert intervals.is_covered.mean() > 0.9

    def test_cutoff_is_configurable(self, spark, sample_dir):
        result = to_pandas(
            forecast_intervals(spark, sample_dir, cutoff=date(2018, 7, 2))
        )
        assert min(result.sale_date) in days("2018-07-02", "2018-07-04")
