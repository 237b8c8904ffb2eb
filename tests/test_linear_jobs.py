"""Compare the linear model jobs with NumPy reference fits on tables built by the reference SQL."""

import math
import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import plain_models as plain
from tests.helpers import to_pandas, read_csv_folder, run_sql, run_sql_to_pandas
from tillcast.periods import REPLAY
from tillcast.plans.features.regression_sql import REGRESSION_FEATURES
from tillcast.plans.forecasts import baseline, linear
from tillcast.plans.forecasts.history_models_sql import HISTORY_TABLE
from tillcast.plans.ingest.master_sql import MASTER_TABLE
from tillcast.plans.inputs import SHOP_SERIES, WEATHER
from tillcast.streaming.arrivals import stream_score_requests


def filter_to_period(pdf, period):
    return pdf[pdf.sale_date.between(period.first, period.last)]


def assert_close(actual, expected):
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), rtol=1e-7, atol=1e-7
    )


@pytest.fixture(scope="module")
def history(odd_dir):
    return run_sql_to_pandas(odd_dir, HISTORY_TABLE).sort_values(
        SHOP_SERIES.grain, ignore_index=True
    )


class ReferenceSpecSearch:
    """Reference implementation of the model specification search, using the pseudo-inverse of full design matrices."""

    def __init__(self, data_dir):
        features_pdf = run_sql_to_pandas(data_dir, REGRESSION_FEATURES)
        self.table = features_pdf.fillna(
            dict.fromkeys(features_pdf.columns.drop("revenue"), 0)
        )
        labelled = self.table.dropna()
        self.training = labelled[labelled.split == "train"]
        self.validation = labelled[labelled.split == "validation"]
        self.best = min(linear.SPECS, key=lambda spec: self.scores(spec)[0])

    def design(self, spec, pdf, train_pdf):
        indicators = {
            f"group_{level}": pdf.product_group == level
            for level in sorted(set(train_pdf.product_group))[1:]
        }
        flags = ("is_holiday", "is_festival")
        interactions = {
            f"{flag}_x_{name}": pdf[flag] * indicators[name]
            for flag in flags
            for name in indicators
        }
        return (
            pdf[linear.SPECS[spec]]
            .assign(const=1, **indicators, **interactions)
            .astype(float)
        )

    def predict(self, spec, pdf, train_pdf):
        coefficients = np.linalg.lstsq(
            self.design(spec, train_pdf, train_pdf), train_pdf.revenue
        )[0]
        return self.design(spec, pdf, train_pdf) @ coefficients

    def residual_and_rank(self, spec):
        residuals = self.training.revenue - self.predict(
            spec, self.training, self.training
        )
        return residuals @ residuals, np.linalg.matrix_rank(
            self.design(spec, self.training, self.training)
        )

    def scores(self, spec):
        actual = self.validation.revenue
        predicted = self.predict(spec, self.validation, self.training)
        mae, rmse, mape = plain.compute_error_metrics(actual, predicted)
        safe_mape = 100 * np.mean(
            np.abs(actual - predicted) / np.maximum(np.abs(actual), 1e-6)
        )
        (rss, rank), n = self.residual_and_rank(spec), len(self.training)
        deviance = n * (math.log(2 * math.pi * rss / n) + 1)
        return [
            mae,
            rmse,
            safe_mape,
            mape,
            deviance + 2 * rank,
            deviance + rank * math.log(n),
        ]

    def forecast(self):
        test_pdf = self.table[self.table.split == "test"]
        ids = [
            f"{day:%y%m%d}{group}"
            for day, group in zip(test_pdf.sale_date, test_pdf.product_group)
        ]
        predicted = self.predict(
            self.best, test_pdf, pd.concat([self.training, self.validation])
        )
        return test_pdf[["town_id", "shop_id"]].assign(
            id=ids, forecast=predicted.clip(lower=0)
        )


@pytest.fixture(scope="module")
def search(odd_dir):
    return ReferenceSpecSearch(odd_dir)


def assert_same_forecast(actual, expected):
    sort_keys = ["town_id", "shop_id", "id"]
    pd.testing.assert_frame_equal(
        *(pdf.sort_values(sort_keys, ignore_index=True) for pdf in (actual, expected)),
        rtol=1e-7,
    )


class TestSpecSearch:
    def test_spec_comparison_matches_reference(self, spark, odd_dir, search):
        result = linear.linear_spec_search(spark, odd_dir).collect()
        split_sizes = len(search.training), len(search.validation)
        assert [row.spec for row in result] == list(linear.SPECS)
        assert_close(
            [row[1:] for row in result],
            [[*split_sizes, *search.scores(s), s == search.best] for s in linear.SPECS],
        )

    def test_summary_omits_all_zero_terms(self, spark, odd_dir, search):
        x = search.design(search.best, search.training, search.training)
        y = search.training.revenue
        x_pinv, (rss, rank) = np.linalg.pinv(x), search.residual_and_rank(search.best)
        std_errors = np.sqrt(rss / (len(y) - rank) * (x_pinv**2).sum(axis=1))
        expected = pd.DataFrame(
            {"coefficient": x_pinv @ y, "std_error": std_errors}, x.columns
        )[x.any()].sort_index()
        result = (
            to_pandas(linear.linear_model_summary(spark, odd_dir))
            .set_index("term")
            .sort_index()
        )
        assert list(result.index) == list(expected.index) and len(result) < len(
            x.columns
        )
        assert_close(result[expected.columns], expected)
        assert_close(result.t_value, expected.coefficient / expected.std_error)
        assert_close(result.r2.unique(), [1 - rss / (len(y) * y.var(ddof=0))])
        np.testing.assert_allclose(
            result.p_value,
            [math.erfc(abs(t) / math.sqrt(2)) for t in result.t_value],
            atol=1e-3,
        )

    def test_submission_matches_reference(self, spark, odd_dir, search, tmp_path):
        result = to_pandas(linear.linear_forecast_submission(spark, odd_dir, tmp_path))
        assert_same_forecast(result, search.forecast())
        submission = read_csv_folder(tmp_path / "forecasts/linear", dtype={"id": str})
        assert list(submission.columns) == ["shop_id", "id", "umsatz"]
        assert list(zip(submission.shop_id, submission.id)) == sorted(
            zip(result.shop_id, result.id)
        )
        assert {path.name for path in tmp_path.glob("reports/*")} == {
            "splits",
            "spec_comparison",
            "best_spec_summary",
        }


class TestWeatherBaseline:
    @pytest.fixture
    def rows(self, odd_dir):
        master_pdf = run_sql_to_pandas(odd_dir, MASTER_TABLE).sort_values("row_id")
        master_pdf["n_filled"] = master_pdf[WEATHER].isna().sum(axis=1)
        return master_pdf.fillna(master_pdf.dropna(subset="revenue")[WEATHER].median())

    def test_fits_on_training_rows_only(self, spark, odd_dir, rows, tmp_path):
        result = to_pandas(
            baseline.weather_baseline_model(spark, odd_dir, tmp_path)
        ).sort_values("row_id")
        labelled = rows.dropna(subset="revenue")
        test_pdf = result[result.split == "test"]
        model = plain.fit_standardised(
            labelled[~labelled.row_id.isin(test_pdf.row_id)], baseline.FEATURES
        )
        assert_close(
            result.predicted, plain.design(labelled, baseline.FEATURES) @ model
        )
        assert len(test_pdf) / len(result) == pytest.approx(0.2, abs=0.01)
        metrics = (
            read_csv_folder(tmp_path / "reports/baseline_metrics")
            .set_index("metric")
            .value
        )
        assert_close(
            metrics[["MAE", "RMSE"]],
            plain.compute_error_metrics(test_pdf.revenue, test_pdf.predicted)[:2],
        )

    def test_scores_streaming_requests(self, spark, odd_dir, rows):
        result = to_pandas(stream_score_requests(spark, odd_dir)).sort_values("row_id")
        requests = rows[rows.source == "test"]
        model = plain.fit_standardised(rows.dropna(subset="revenue"), baseline.FEATURES)
        assert list(zip(result.row_id, result.n_filled)) == list(
            zip(requests.row_id, requests.n_filled)
        )
        assert_close(
            result.forecast, plain.forecast(requests, baseline.FEATURES, model)
        )


def test_replay_scores_point_in_time_forecast(spark, odd_dir, tmp_path):
    snapshot_dir = shutil.copytree(odd_dir, tmp_path / "then")
    test_period_sql = f"FROM turnover WHERE sale_date BETWEEN '{REPLAY.test.first}' AND '{REPLAY.test.last}'"
    requests_sql = f"SELECT DISTINCT 0::BIGINT AS row_id, town_id, shop_id, sale_date, product_group {test_period_sql}"
    pq.write_table(
        run_sql(odd_dir, requests_sql), snapshot_dir / "forecast_requests.parquet"
    )
    history_sql = f"FROM turnover WHERE sale_date < '{REPLAY.test.first}'"
    pq.write_table(run_sql(odd_dir, history_sql), snapshot_dir / "turnover.parquet")
    actuals = run_sql_to_pandas(
        odd_dir,
        "SELECT town_id, shop_id, product_group, strftime(sale_date, '%y%m%d') || product_group AS id, "
        f"(sale_date - DATE '{REPLAY.test.first}') // 7 + 1 AS week, round(sum(revenue), 2) AS actual {test_period_sql} "
        "GROUP BY ALL",
    )
    joined_pdf = to_pandas(
        linear.linear_forecast_submission(spark, str(snapshot_dir), splits=REPLAY)
    ).merge(actuals.dropna())
    expected = [
        [
            *key,
            len(group),
            (group.forecast - group.actual).mean(),
            *plain.compute_error_metrics(group.actual, group.forecast),
        ]
        for key, group in joined_pdf.groupby(["product_group", "week"])
    ]
    assert_close(
        sorted(
            linear.forecast_horizon_replay(spark, odd_dir, tmp_path)
            .drop("spec")
            .collect()
        ),
        expected,
    )
    assert list(read_csv_folder(tmp_path / "forecasts/linear").columns) == [
        "shop_id",
        "id",
        "Umsatz",
    ]
