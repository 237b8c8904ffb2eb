"""Least squares, ridge and lasso regression, all solved from a single distributed pass over the data.

The pass computes sufficient statistics as :class:`Moments`. These can be merged and restricted to a subset of features,
so additional folds, feature sets and penalties need no extra pass. Features and target must not be null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillcast.errors import DataCheckError
from tillcast.functions.numeric import sum_columns
from tillcast.operators.moments import pair_moments
from tillcast.session import ship_with_tasks

# Standardised features are treated as collinear along any direction whose eigenvalue is below this threshold.
RANK_TOLERANCE = 1e-11
LASSO_TOLERANCE = 1e-9
MAX_LASSO_SWEEPS = 10_000


@dataclass(frozen=True)
class Moments:
    """The row count, means and centred cross products of the features and target, with the target last."""

    features: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def from_pairs(
        cls, features: Sequence[str], pairs: Iterable[Mapping] = ()
    ) -> Moments:
        """Build moments from one group's ``pair_moments`` rows, or empty moments if there are none."""
        n = 0
        mean = np.zeros(len(features) + 1)
        scatter = np.zeros((len(features) + 1,) * 2)
        for pair in pairs:
            i, j, n = pair["i"], pair["j"], pair["n"]
            mean[i] = pair["mean_i"]
            scatter[i, j] = scatter[j, i] = pair["scatter_ij"]
        return cls(tuple(features), n, mean, scatter)

    def __add__(self, other: Moments) -> Moments:
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            self.features,
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )

    def select(self, features: Sequence[str]) -> Moments:
        """Return the moments for a subset of the features."""
        indices = [
            *(self.features.index(name) for name in features),
            len(self.features),
        ]
        return Moments(
            tuple(features),
            self.n,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    @property
    def gram(self) -> np.ndarray:
        """The Gram matrix of the centred features."""
        return self.scatter[:-1, :-1]

    @property
    def with_target(self) -> np.ndarray:
        """The centred cross products of the features with the target."""
        return self.scatter[:-1, -1]

    def squared_error(self, slopes: np.ndarray) -> float:
        """Return the residual sum of squares for the given slopes and their optimal intercept."""
        return max(
            0.0,
            float(
                self.scatter[-1, -1]
                - 2 * slopes @ self.with_target
                + slopes @ self.gram @ slopes
            ),
        )

    def model(self, slopes: np.ndarray) -> LinearModel:
        """Build a model from the given slopes and their optimal intercept."""
        if not self.n:
            raise DataCheckError("There are no rows to fit a model on")
        intercept = float(self.mean[-1] - slopes @ self.mean[:-1])
        return LinearModel(intercept, dict(zip(self.features, (slopes + 0.0).tolist())))


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    @property
    def slopes(self) -> np.ndarray:
        """The coefficients in feature order."""
        return np.array(list(self.coefficients.values()))

    def terms(self, intercept_name: str = "intercept") -> list[tuple[str, float]]:
        """Return ``(term, coefficient)`` pairs, starting with the intercept."""
        return [(intercept_name, self.intercept), *self.coefficients.items()]

    def prediction(self) -> Column:
        """Return the prediction as a native column expression, which also works on streaming DataFrames."""
        return (
            sum_columns(col(name) * slope for name, slope in self.coefficients.items())
            + self.intercept
        )

    def transform(self, df: DataFrame, output: str) -> DataFrame:
        """Add the prediction as the column ``output``."""
        return df.withColumn(output, self.prediction())


def compute_moments_by_group(
    df: DataFrame, features: Sequence[str], target: str, group: Column
) -> dict[int, Moments]:
    """Compute the moments for each value of ``group``, which must have low cardinality, such as a fold number."""
    pairs_df = pair_moments(df, [*features, target], group).select(
        "group", "i", "j", "n", "mean_i", "scatter_ij"
    )
    pairs_by_group: dict[int, list[dict]] = {}
    for pair in pairs_df.toArrow().to_pylist():
        pairs_by_group.setdefault(pair["group"], []).append(pair)
    return {
        key: Moments.from_pairs(features, pairs_by_group[key])
        for key in sorted(pairs_by_group)
    }


def compute_moments(df: DataFrame, features: Sequence[str], target: str) -> Moments:
    """Compute the moments over all rows."""
    return merge_moments(
        features, compute_moments_by_group(df, features, target, lit(0)).values()
    )


def merge_moments(
    features: Sequence[str], partial_moments: Iterable[Moments]
) -> Moments:
    """Merge the moments of any number of disjoint sets of rows."""
    return sum(partial_moments, Moments.from_pairs(features))


def invert_gram(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return a generalised inverse of the Gram matrix and a matrix whose columns span its null space.

    Features are standardised first so that collinearity detection does not depend on their units.
    """
    norms = np.sqrt(np.maximum(np.diag(moments.gram), 0.0))
    has_variance = norms > 0
    scales = np.where(has_variance, norms, 1.0)
    eigenvalues, directions = np.linalg.eigh(
        (moments.gram / np.outer(scales, scales))[np.ix_(has_variance, has_variance)]
    )
    identity = np.eye(len(scales))
    directions = identity[:, has_variance] @ directions / scales[:, None]
    is_nonzero = eigenvalues > RANK_TOLERANCE
    inverse = (
        directions[:, is_nonzero]
        / eigenvalues[is_nonzero]
        @ directions[:, is_nonzero].T
    )
    return inverse, np.hstack([directions[:, ~is_nonzero], identity[:, ~has_variance]])


def fit_least_squares(moments: Moments) -> LinearModel:
    """Fit minimum-norm least squares on standardised features with a free intercept; constant features get 0."""
    inverse, _ = invert_gram(moments)
    return moments.model(inverse @ moments.with_target)


def ridge(moments: Moments, penalty: float = 10.0) -> LinearModel:
    """Minimise the residual sum of squares plus ``penalty`` times the squared L2 norm of the unscaled coefficients."""
    penalised_gram = moments.gram + penalty * np.eye(len(moments.features))
    return moments.model(np.linalg.solve(penalised_gram, moments.with_target))


def fit_lasso(moments: Moments, penalty: float = 1.0) -> LinearModel:
    """Minimise :func:`lasso_objective` by coordinate descent until the duality gap is within tolerance."""
    gram = moments.gram
    threshold = penalty * moments.n
    slopes = np.zeros(len(moments.features))
    for _ in range(MAX_LASSO_SWEEPS):
        for j in np.flatnonzero(np.diag(gram) > 0):
            partial_residual_corr = (
                moments.with_target[j] - gram[j] @ slopes + gram[j, j] * slopes[j]
            )
            slopes[j] = (
                partial_residual_corr
                - min(max(partial_residual_corr, -threshold), threshold)
            ) / gram[j, j]
        if _lasso_has_converged(moments, slopes, threshold):
            return moments.model(slopes)
        slopes = _active_set_step(moments, slopes, threshold)
    raise DataCheckError(
        f"The lasso's duality gap is still open after {MAX_LASSO_SWEEPS} sweeps"
    )


def lasso_objective(
    moments: Moments, model: LinearModel, penalty: float = 1.0
) -> float:
    """Return half the mean squared error plus ``penalty`` times the L1 norm of the unscaled coefficients."""
    return moments.squared_error(model.slopes) / (2 * moments.n) + penalty * float(
        np.abs(model.slopes).sum()
    )


def fit_ridge_per_key(
    df: DataFrame, key: str, features: Sequence[str], target: str, penalty: float = 10.0
) -> DataFrame:
    """Fit one ridge model per value of an integer key, returning ``n_train``, ``intercept`` and ``slopes``.

    Tasks receive only each key's moments, never its rows, so this scales to any number of keys and rows per key.
    """

    @ship_with_tasks
    def fit_group(group_pairs: pa.Table) -> pa.Table:
        moments = Moments.from_pairs(features, group_pairs.to_pylist())
        model = ridge(moments, penalty)
        model_columns = {
            "n_train": [moments.n],
            "intercept": [model.intercept],
            "slopes": [model.slopes],
        }
        return pa.table({key: group_pairs["group"][:1], **model_columns})

    pairs_df = pair_moments(df, [*features, target], col(key)).select(
        "group", "i", "j", "n", "mean_i", "scatter_ij"
    )
    schema = f"{key} bigint, n_train bigint, intercept double, slopes array<double>"
    return pairs_df.groupBy("group").applyInArrow(fit_group, schema)


def predict_per_key(features: Sequence[str]) -> Column:
    """Return the prediction column for rows joined to their model from :func:`fit_ridge_per_key`."""
    return sum_columns(
        col(name) * col("slopes")[i] for i, name in enumerate(features)
    ) + col("intercept")


def _active_set_step(
    moments: Moments, slopes: np.ndarray, threshold: float
) -> np.ndarray:
    """Step towards the optimum for the current signs, removing slopes from the active set as they reach 0.

    Lags and rolling means are so highly correlated that coordinate descent alone would take thousands of sweeps.
    """
    slopes = slopes.copy()
    while (active := np.flatnonzero(slopes)).size:
        gram = moments.gram[np.ix_(active, active)]
        active_slopes = slopes[active]
        neg_gradient = (
            moments.with_target[active]
            - gram @ active_slopes
            - threshold * np.sign(active_slopes)
        )
        step = np.linalg.solve(
            gram + RANK_TOLERANCE * np.diag(np.diag(gram)), neg_gradient
        )
        zero_crossing_ratios = -step / active_slopes
        slopes[active] += step / max(1.0, zero_crossing_ratios.max())
        if zero_crossing_ratios.max() < 1:
            break
        slopes[active[zero_crossing_ratios.argmax()]] = 0.0
    return slopes


def _lasso_has_converged(
    moments: Moments, slopes: np.ndarray, threshold: float
) -> bool:
    squared_error = moments.squared_error(slopes)
    max_abs_gradient = np.abs(moments.with_target - moments.gram @ slopes).max()
    dual_scale = 1.0 if max_abs_gradient <= threshold else threshold / max_abs_gradient
    primal_objective = squared_error / 2 + threshold * np.abs(slopes).sum()
    dual_objective = (
        dual_scale * (moments.scatter[-1, -1] - slopes @ moments.with_target)
        - dual_scale**2 * squared_error / 2
    )
    return primal_objective - dual_objective <= LASSO_TOLERANCE * primal_objective
