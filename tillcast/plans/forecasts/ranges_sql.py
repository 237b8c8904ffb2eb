"""DuckDB SQL for the one-step-ahead prediction intervals. Expects the stored ``predictions`` as a view."""

PREDICTION_INTERVALS = """
WITH calibration AS (
    SELECT shop_id, product_group, count(*) AS n,
           list(abs(revenue - predicted) ORDER BY abs(revenue - predicted))[(95 * (n + 1) + 99) // 100] AS half_width
    FROM predictions WHERE sale_date < DATE '2018-01-01' GROUP BY shop_id, product_group
)
SELECT *, round(revenue, 6) BETWEEN round(lower, 6) AND round(upper, 6) AS is_covered
FROM (SELECT predictions.*, coalesce(n, 0) AS n_calibration, half_width,
             if(predicted < half_width, 0, predicted - half_width) AS lower, predicted + half_width AS upper
      FROM predictions LEFT JOIN calibration USING (shop_id, product_group) WHERE sale_date >= DATE '2018-01-01')
"""
