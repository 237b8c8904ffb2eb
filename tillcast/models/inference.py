"""Ordinary least squares with standard errors and information criteria, with support for collinear features."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillcast.functions.student import two_sided_p_value
from tillcast.models.linear import LinearModel, Moments, invert_gram


class RegressionTerm(NamedTuple):
    """One row of a regression table. Undefined statistics are ``None``."""

    name: str
    coefficient: float
    std_error: float | None
    t_value: float | None
    p_value: float | None


@dataclass(frozen=True)
class RegressionSummary:
    """The minimum-norm least-squares fit, where the norm covers the unscaled coefficients and the intercept."""

    moments: Moments
    model: LinearModel
    rank: int
    variance_factors: np.ndarray

    @classmethod
    def fit(cls, moments: Moments) -> RegressionSummary:
        """Solve the well-conditioned centred problem, then project out the null-space component."""
        gram_inverse, null_directions = invert_gram(moments)
        centred_fit = moments.model(gram_inverse @ moments.with_target)

        # Changing the slopes by v changes the intercept by -mean @ v.
        slopes_to_params = np.vstack(
            [-moments.mean[:-1], np.eye(len(moments.features))]
        )
        full_inverse = slopes_to_params @ gram_inverse @ slopes_to_params.T
        full_inverse[0, 0] += 1 / moments.n
        null_space, _ = np.linalg.qr(slopes_to_params @ null_directions)
        projection = np.eye(len(slopes_to_params)) - null_space @ null_space.T

        slopes = (projection @ np.append(centred_fit.intercept, centred_fit.slopes))[1:]
        pseudo_inverse = projection @ full_inverse @ projection
        return cls(
            moments,
            moments.model(slopes),
            len(projection) - null_directions.shape[1],
            np.diag(pseudo_inverse),
        )

    @property
    def squared_error(self) -> float:
        """The residual sum of squares on the training rows."""
        return (
            self.moments.squared_error(self.model.slopes)
            if self.moments.n > self.rank
            else 0.0
        )

    @property
    def r2(self) -> float | None:
        """The coefficient of determination (R-squared) on the training rows."""
        total_sum_squares = float(self.moments.scatter[-1, -1])
        return 1 - self.squared_error / total_sum_squares if total_sum_squares else None

    @property
    def aic(self) -> float | None:
        """The Akaike information criterion."""
        return self._criterion(2.0)

    @property
    def bic(self) -> float | None:
        """The Bayesian information criterion."""
        return self._criterion(math.log(self.moments.n))

    def terms(self) -> list[RegressionTerm]:
        """Return the terms for the intercept ``const`` and each feature that is nonzero in some training row."""
        is_used = [
            True,
            *((np.diag(self.moments.gram) != 0) | (self.moments.mean[:-1] != 0)),
        ]
        rows = zip(self.model.terms("const"), self.variance_factors, is_used)
        return [
            self._term(name, coefficient, factor)
            for (name, coefficient), factor, used in rows
            if used
        ]

    def _term(
        self, name: str, coefficient: float, variance_factor: float
    ) -> RegressionTerm:
        dof = self.moments.n - self.rank
        std_error = (
            math.sqrt(self.squared_error / dof * max(variance_factor, 0.0))
            if dof > 0
            else None
        )
        if not std_error:
            return RegressionTerm(name, coefficient, std_error, None, None)
        return RegressionTerm(
            name,
            coefficient,
            std_error,
            coefficient / std_error,
            two_sided_p_value(coefficient / std_error, dof),
        )

    def _criterion(self, penalty_per_parameter: float) -> float | None:
        if not self.squared_error:
            return None
        n = self.moments.n
        return (
            n * (math.log(2 * math.pi * self.squared_error / n) + 1)
            + penalty_per_parameter * self.rank
        )
