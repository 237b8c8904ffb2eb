"""Student's t p-values and critical values for confidence intervals and significance tests; Spark SQL has neither.

Formula numbers refer to Abramowitz and Stegun, *Handbook of Mathematical Functions*.
"""

from __future__ import annotations

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when

# Above these degrees of freedom, the asymptotic approximations are accurate to about ten decimal places.
MAX_EXACT_CRITICAL_DOF = 120
MAX_EXACT_TAIL_DOF = 20_000


def two_sided_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value of the statistic ``t`` (formulas 26.7.3, 26.7.4 and 26.7.8)."""
    if dof > MAX_EXACT_TAIL_DOF:
        z = abs(t) * (1 - 1 / (4 * dof)) / math.sqrt(1 + t * t / (2 * dof))
        return math.erfc(z / math.sqrt(2))
    theta = math.atan(abs(t) / math.sqrt(dof))
    cos_theta, is_odd = math.cos(theta), dof % 2
    term, series_sum = cos_theta**is_odd, 0.0
    for power in range(is_odd, dof - 1, 2):
        series_sum += term
        term *= cos_theta * cos_theta * (power + 1) / (power + 2)
    scaled_sum = math.sin(theta) * series_sum
    return max(0.0, 1 - ((theta + scaled_sum) * 2 / math.pi if is_odd else scaled_sum))


def critical_value(dof: Column, level: float = 0.95) -> Column:
    """Return the two-sided critical t value at confidence ``level``, or null if ``dof`` is less than 1.

    Small samples use a lookup in a literal array; larger ones use the asymptotic expansion in formula 26.7.5.
    """
    z = NormalDist().inv_cdf((1 + level) / 2)
    expansion = lit(
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160
    )
    expansion = expansion / dof + (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
    expansion = expansion / dof + (5 * z**5 + 16 * z**3 + 3 * z) / 96
    expansion = expansion / dof + (z**3 + z) / 4
    exact = get(lit(_exact_critical_values(level)), (dof - 1).cast("int"))
    return when(dof > MAX_EXACT_CRITICAL_DOF, expansion / dof + z).otherwise(exact)


@cache
def _exact_critical_values(level: float) -> list[float]:
    return [
        _invert_p_value(1 - level, dof) for dof in range(1, MAX_EXACT_CRITICAL_DOF + 1)
    ]


def _invert_p_value(p: float, dof: int) -> float:
    """Find the t value for p-value ``p`` by bisection on arctan(t), which has a bounded range."""
    low, high = 0.0, math.pi / 2
    while low < (mid := (low + high) / 2) < high:
        low, high = (
            (mid, high) if two_sided_p_value(math.tan(mid), dof) > p else (low, mid)
        )
    return math.tan(mid)
