"""DuckDB SQL for champion selection among the submitted models and for their errors by demand regime."""

from tillcast.plans.inputs_sql import PREVIOUS_7_ROWS, SHOP_SERIES_WINDOW
from tillcast.plans.scoring.handed_in_sql import RESIDUALS

CHAMPION_FORECASTS = """
WITH candidates AS (
    SELECT DISTINCT row_id, shop_id, product_group, sale_date, revenue AS actual, epoch_us(received_at) AS received,
           model, greatest(predicted, 0) AS forecast, date_trunc('month', sale_date)::TIMESTAMP AS month_start
    FROM past_forecasts JOIN turnover USING (row_id) WHERE predicted IS NOT NULL
), recorded AS (
    SELECT own.row_id, own.shop_id, own.product_group, own.sale_date, own.actual, own.model, own.forecast,
           count(past.actual) AS n_past, avg(abs(past.actual - past.forecast)) AS past_mae
    FROM candidates own LEFT JOIN candidates past
      ON past.shop_id = own.shop_id AND past.product_group = own.product_group AND past.model = own.model
     AND past.sale_date < own.month_start AND past.received < epoch_us(own.month_start)
    GROUP BY ALL
)
FROM recorded
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY round(past_mae, 6) NULLS LAST, model <> 'linear', model) = 1
"""

_DEVIATION_SIGNS = ", ".join(
    f"if(round(abs(total - {reference_col}), 6) > round(abs({reference_col}) / 4, 6), sign(total - {reference_col}), 0)"
    for reference_col in ("week_ago", "week_mean")
)

ERRORS_BY_REGIME = f"""
WITH days AS (
    SELECT shop_id, product_group, sale_date, sum(revenue) AS total
    FROM (SELECT DISTINCT row_id, shop_id, product_group, sale_date, revenue FROM turnover WHERE revenue IS NOT NULL)
    GROUP BY ALL
), compared AS (
    SELECT *, [{_DEVIATION_SIGNS}] AS sides
    FROM (SELECT *, lag(total, 7) OVER series AS week_ago, avg(total) OVER {PREVIOUS_7_ROWS} AS week_mean
          FROM days WINDOW {SHOP_SERIES_WINDOW})
)
SELECT product_group,
       CASE WHEN week_ago IS NULL THEN 'no_history' WHEN sides = [1, 1] THEN 'spike' WHEN sides = [-1, -1] THEN 'drop'
            WHEN sides = [0, 0] THEN 'stable' ELSE 'mixed' END AS regime,
       count(*) AS n, avg(linear - actual) AS linear_bias, avg(network - actual) AS network_bias,
       avg(abs(linear - actual)) AS linear_mae, avg(abs(network - actual)) AS network_mae,
       linear_mae - network_mae AS gain,
       count(*) FILTER (round(abs(network - actual), 6) < round(abs(linear - actual), 6)) AS n_network_better
FROM ({RESIDUALS}) JOIN compared USING (shop_id, product_group, sale_date) GROUP BY product_group, regime
"""
