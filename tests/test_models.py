"""Test linear models and neural networks on synthetic data with a known signal, using NumPy and holdout error."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import to_pandas
from tillcast.errors import DataCheckError
from tillcast.models import linear
from tillcast.models.inference import RegressionSummary

FEATURES = ["a", "b", "twice_a", "flat", "zero", "year"]


@pytest.fixture(scope="module")
def moments(planted):
    return linear.compute_moments(planted, FEATURES, "y")


@pytest.fixture(scope="module")
def matrices(planted):
    pdf = to_pandas(planted)
    return pdf[FEATURES].to_numpy(float), pdf.y.to_numpy()


class TestLinear:
    def test_merged_group_moments_match_global_moments(self, planted, moments):
        merged = linear.merge_moments(
            FEATURES,
            linear.compute_moments_by_group(
                planted, FEATURES, "y", col("year")
            ).values(),
        )
        assert merged.n == moments.n
        np.testing.assert_allclose(merged.scatter, moments.scatter, atol=1e-7)

    def test_least_squares_has_minimum_norm_on_standardised_features(
        self, moments, matrices
    ):
        x, y = matrices
        scales = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
        expected = (
            np.linalg.lstsq((x - x.mean(axis=0)) / scales, y - y.mean())[0] / scales
        )
        np.testing.assert_allclose(
            linear.fit_least_squares(moments).slopes, expected, atol=1e-9
        )

    def test_regression_matches_pseudo_inverse_for_rank_deficient_design(
        self, moments, matrices
    ):
        x = np.column_stack([np.ones(len(matrices[1])), matrices[0]])
        y = matrices[1]
        x_pinv = np.linalg.pinv(x, rcond=1e-12)
        residual_variance = np.sum((y - x @ x_pinv @ y) ** 2) / (len(y) - 4)
        expected = np.column_stack(
            [x_pinv @ y, np.sqrt(residual_variance * (x_pinv**2).sum(axis=1))]
        )
        summary = RegressionSummary.fit(moments)
        assert summary.rank == 4
        assert [term.name for term in summary.terms()] == [
            "const",
            "a",
            "b",
            "twice_a",
            "flat",
            "year",
        ]
        np.testing.assert_allclose(
            [term[1:3] for term in summary.terms()],
            np.delete(expected, 5, axis=0),
            rtol=1e-6,
        )

    def test_fit_with_zero_residual_dof_has_no_standard_errors(self, planted):
        summary = RegressionSummary.fit(
            linear.compute_moments(planted.where("id < 2"), ["a"], "y")
        )
        assert summary.aic is None and all(
            term.std_error is None for term in summary.terms()
        )

    @pytest.mark.parametrize("penalty", [0.01, 1.0, 100.0])
    def test_lasso_satisfies_kkt_conditions(self, moments, matrices, penalty):
        x, y = matrices
        model = linear.fit_lasso(moments, penalty)
        negative_gradient = (
            (x - x.mean(axis=0)).T @ (y - x @ model.slopes - model.intercept) / len(y)
        )
        is_active = model.slopes != 0
        np.testing.assert_allclose(
            negative_gradient[is_active],
            penalty * np.sign(model.slopes[is_active]),
            rtol=1e-3,
        )
        assert np.all(np.abs(negative_gradient[~is_active]) <= penalty)

    def test_fit_raises_on_empty_input(self, planted):
        with pytest.raises(DataCheckError, match="no rows"):
            linear.ridge(linear.compute_moments(planted.where("id < 0"), FEATURES, "y"))

    def test_per_key_fit_uses_all_rows_when_keys_exceed_task_buffer(
        self, spark, configure
    ):
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2100"})
        df = (
            spark.range(4_200, numPartitions=1)
            .withColumn("key", col("id") % 2_100)
            .withColumn("y", lit(2.0))
        )
        models = to_pandas(linear.fit_ridge_per_key(df, "key", ["id"], "y"))
        assert (
            len(models) == 2_100
            and set(models.n_train) == {2}
            and set(models.intercept) == {2.0}
        )


def test_lasso_raises_when_not_converged(planted, monkeypatch):
    monkeypatch.setattr(linear, "MAX_LASSO_SWEEPS", 1)
    with pytest.raises(DataCheckError, match="duality gap"):
        linear.fit_lasso(linear.compute_moments(planted, FEATURES, "y"), penalty=0.001)
