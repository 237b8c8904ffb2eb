"""DuckDB SQL for the versions in the shop model store after the initial load and one refresh."""

from tillcast.plans.inputs_sql import LABELLED

MODEL_VERSIONS = f"""
WITH bookings AS (
    SELECT *, epoch_us(received_at) < epoch_us(TIMESTAMP '2018-08-02') AS is_early
    FROM turnover WHERE revenue IS NOT NULL AND {LABELLED}
), seen AS (
    SELECT *, 1 AS trained_in_run FROM bookings WHERE is_early
    UNION ALL
    SELECT *, 2 FROM bookings WHERE shop_id IN (SELECT shop_id FROM bookings WHERE NOT is_early)
)
SELECT shop_id, row_number() OVER (PARTITION BY shop_id ORDER BY trained_in_run)::INT AS version, n_train,
       trained_in_run, trained_in_run = max(trained_in_run) OVER (PARTITION BY shop_id) AS is_current
FROM (SELECT shop_id, trained_in_run, count(DISTINCT (product_group, sale_date)) AS n_train FROM seen GROUP BY ALL)
"""
