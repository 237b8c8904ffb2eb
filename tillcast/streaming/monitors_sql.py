"""DuckDB SQL for the expected output of the monitoring streams once all bookings have been processed."""

from tillcast.plans.inputs_sql import ERROR_METRICS, PANEL, TRAINING
from tillcast.plans.reports.unusual_days_sql import IQR_FENCES
from tillcast.plans.scoring.handed_in_sql import PREDICTIONS_WITH_ACTUALS

DAILY_TOTALS = """
SELECT shop_id, sale_date, count(*) AS n_rows,
       count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE > sale_date + 1) AS n_late,
       round(sum(revenue), 2) AS total, coalesce(total = 0, false) AS is_closed
FROM turnover GROUP BY shop_id, sale_date
"""

SERIES_STATE = f"""
SELECT shop_id, product_group, max(sale_date) AS last_date,
       max(revenue) FILTER (age = 1) AS lag_1, max(revenue) FILTER (age = 7) AS lag_7,
       max(revenue) FILTER (age = 14) AS lag_14,
       if(count(revenue) FILTER (age <= 7) >= 3, avg(revenue) FILTER (age <= 7), NULL) AS roll_mean_7,
       if(count(revenue) >= 7, avg(revenue), NULL) AS roll_mean_28,
       if(count(revenue) >= 7, stddev_samp(revenue), NULL) AS roll_std_28
FROM (SELECT *, row_number() OVER (PARTITION BY shop_id, product_group ORDER BY sale_date DESC) AS age FROM ({PANEL}))
WHERE age <= 28 GROUP BY shop_id, product_group
"""

OUTLIER_ALERTS = f"""
WITH open_days AS (
    SELECT shop_id, sale_date, round(sum(revenue), 2) AS total FROM turnover GROUP BY ALL HAVING total <> 0
)
SELECT *, if(total < lower_fence, 'low', 'high') AS direction
FROM open_days JOIN (SELECT shop_id, {IQR_FENCES} FROM open_days WHERE {TRAINING} GROUP BY ALL) USING (shop_id)
WHERE sale_date > DATE '2017-07-31' AND total NOT BETWEEN lower_fence AND upper_fence
"""

MONTHLY_ERRORS = f"""
SELECT model, product_group, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS n, {ERROR_METRICS}
FROM ({PREDICTIONS_WITH_ACTUALS}) GROUP BY ALL
"""
