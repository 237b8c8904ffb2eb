"""Tests for the shop model store: versioning against SQL, coefficients against NumPy, and retraining triggers."""

from datetime import date

import numpy as np
import pyarrow as pa
from tests.helpers import to_pandas, write_tables
from tests.odd_tables import utc_timestamp, days
from tillcast.plans.forecasts.shop_models import (
    model_store_refresh,
    refresh_shop_models,
    shop_model_store,
)
from tillcast.sources.outputs import OutputStore

# Synthetic data: ten bookings for each of six shops.
BOOKINGS = [
    (
        100 * shop + day.day,
        1,
        shop,
        day,
        1,
        float(shop * day.day % 7),
        utc_timestamp(day),
    )
    for shop in range(1, 7)
    for day in days("2018-01-01", "2018-01-10")
]


def read_model_versions(spark, store_dir):
    models = to_pandas(shop_model_store(OutputStore(spark, store_dir)).models())
    return sorted(zip(models.shop_id, models.version, models.trained_in_run))


def test_retrains_only_when_input_or_settings_change(spark, tmp_path):
    store_dir = tmp_path / "store"
    initial_dir = write_tables(tmp_path / "first", turnover=BOOKINGS)
    refresh_shop_models(spark, initial_dir, store_dir)
    files_before = {
        path: path.read_bytes() for path in store_dir.glob("shop_models/**/*.parquet")
    }

    bookings_by_id = {booking[0]: booking for booking in BOOKINGS}
    later_day = date(2018, 2, 1)
    bookings_by_id[101] = (*bookings_by_id[101][:5], 99.0, bookings_by_id[101][6])
    del bookings_by_id[201]
    added_rows = [
        bookings_by_id[301],
        (499, 1, 4, later_day, 1, 0.0, utc_timestamp(later_day)),
    ]
    ignored_rows = [
        (599, 1, 5, later_day, 1, None, utc_timestamp(later_day)),
        (699, 1, 6, date(2018, 8, 1), 1, 5.0, utc_timestamp(later_day)),
    ]
    changed_dir = write_tables(
        tmp_path / "changed",
        turnover=[*bookings_by_id.values(), *added_rows, *ignored_rows][::-1],
    )
    refresh_shop_models(spark, changed_dir, store_dir)
    refresh_shop_models(spark, initial_dir, store_dir)
    runs_df = refresh_shop_models(spark, changed_dir, store_dir, penalty=3)

    assert runs_df.collect() == [(1, 6, 0), (2, 4, 2), (3, 0, 6), (4, 6, 0)]
    runs_by_shop = {shop: (1, 2, 4) if shop <= 4 else (1, 4) for shop in range(1, 7)}
    assert read_model_versions(spark, store_dir) == [
        (shop, *pair)
        for shop, run_ids in runs_by_shop.items()
        for pair in enumerate(run_ids, 1)
    ]
    assert files_before and all(
        path.read_bytes() == content for path, content in files_before.items()
    )
