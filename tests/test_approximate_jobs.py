"""Compare jobs that use sketches or resampling with exact statistics from the full dataset."""

import numpy as np
import pytest

from tests.helpers import run_sql_to_pandas
from tillcast.plans.reports.profiles import approx_town_profile

NON_NULL_REVENUE_SQL = "FROM turnover WHERE revenue IS NOT NULL"


def test_approx_town_profile_is_within_tolerance_of_exact_stats(spark, data_dir):
    town_groups = run_sql_to_pandas(data_dir, NON_NULL_REVENUE_SQL).groupby("town_id")
    for profile, (town_id, town_pdf) in zip(
        sorted(approx_town_profile(spark, data_dir).collect()), town_groups, strict=True
    ):
        revenue, n = town_pdf.revenue, len(town_pdf)
        assert profile[:5] == pytest.approx(
            (town_id, n, revenue.min(), revenue.max(), revenue.mean())
        )
        for probability, quartile in (
            (0.25, profile.q1),
            (0.5, profile.median),
            (0.75, profile.q3),
        ):
            assert (revenue < quartile).sum() <= (probability + 0.01) * n + 1
            assert (revenue <= quartile).sum() >= (probability - 0.01) * n - 1
        distinct_counts = tuple(town_pdf[["shop_id", "sale_date", "revenue"]].nunique())
        assert (profile.n_shops, profile.n_dates, profile.n_amounts) == pytest.approx(
            distinct_counts, rel=0.05
        )
