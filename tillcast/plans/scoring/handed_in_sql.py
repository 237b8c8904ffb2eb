"""DuckDB SQL for evaluating, blending and exporting the submitted forecasts."""

from tillcast.plans.inputs_sql import ERROR_METRICS
from tillcast.plans.reports.relations_sql import GRID_TEMPLATE

_PREDICTIONS = "SELECT DISTINCT * FROM past_forecasts WHERE predicted IS NOT NULL"
_CLIPPED_PREDICTIONS = (
    f"SELECT row_id, model, greatest(predicted, 0) AS predicted FROM ({_PREDICTIONS})"
)
_ACTUALS = """
SELECT DISTINCT row_id, town_id, shop_id, product_group, sale_date, revenue AS actual
FROM turnover WHERE revenue IS NOT NULL
"""
PREDICTIONS_WITH_ACTUALS = f"FROM ({_PREDICTIONS}) JOIN ({_ACTUALS}) USING (row_id)"
_PAIRED_PREDICTIONS_WITH_ACTUALS = f"""
FROM ({_ACTUALS})
JOIN (SELECT row_id, predicted AS linear FROM ({_PREDICTIONS}) WHERE model = 'linear') USING (row_id)
JOIN (SELECT row_id, predicted AS network FROM ({_PREDICTIONS}) WHERE model = 'network') USING (row_id)
"""

MODEL_SCORECARD = f"""
SELECT model, n, n_zero, mean_predicted, mae, rmse, r2, if(n > 19, 1 - (1 - r2) * (n - 1) / (n - 19), NULL) AS adj_r2,
       mape, safe_mape, shifted_mape, row_number() OVER (ORDER BY mae, rmse, model)::INT AS position
FROM (SELECT model, count(*) AS n, count(*) FILTER (actual = 0) AS n_zero, avg(predicted) AS mean_predicted, {ERROR_METRICS},
             1 - avg((actual - predicted) ^ 2) / nullif(var_pop(actual), 0) AS r2,
             100 * avg(abs(actual - predicted) / greatest(abs(actual), 1e-6)) AS safe_mape,
             100 * avg(abs((actual - predicted) / (actual + 1e-10))) AS shifted_mape
      FROM ({PREDICTIONS_WITH_ACTUALS}) GROUP BY model)
"""

SERIES_ERRORS = f"""
SELECT *, row_number() OVER (PARTITION BY shop_id, product_group ORDER BY round(mae, 6), round(rmse, 6), model) = 1
          AS is_best
FROM (SELECT shop_id, product_group, model, count(*) AS n, {ERROR_METRICS} FROM ({PREDICTIONS_WITH_ACTUALS}) GROUP BY ALL)
"""

GROUP_GAINS = f"""
SELECT *, row_number() OVER (PARTITION BY town_id ORDER BY round(gain, 6) DESC, product_group) = 1 AS is_best,
       row_number() OVER (PARTITION BY town_id ORDER BY round(gain, 6), product_group) = 1 AS is_worst
FROM (SELECT town_id, product_group, count(*) AS n, sqrt(avg((actual - linear) ^ 2)) AS linear_rmse,
             sqrt(avg((actual - network) ^ 2)) AS network_rmse, linear_rmse - network_rmse AS gain
      FROM ({_PAIRED_PREDICTIONS_WITH_ACTUALS}) GROUP BY town_id, product_group)
"""

BEST_AND_WORST_CASES = f"""
SELECT town_id, case_name, row_id, shop_id, product_group, sale_date, actual, linear, network, gain, network_error
FROM (SELECT *, round(abs(actual - linear) - abs(actual - network), 6) AS gain,
             round(abs(actual - network), 6) AS network_error,
             unnest(['best_gain', 'worst_gain', 'worst_error']) AS case_name
      FROM ({_PAIRED_PREDICTIONS_WITH_ACTUALS}))
QUALIFY row_number() OVER (
    PARTITION BY town_id, case_name
    ORDER BY CASE case_name WHEN 'best_gain' THEN -gain WHEN 'worst_gain' THEN gain ELSE -network_error END, row_id) = 1
"""

RESIDUALS = f"""
SELECT row_id, shop_id, product_group, sale_date,
       row_number() OVER (PARTITION BY shop_id, product_group ORDER BY sale_date, row_id)::INT AS position,
       actual, linear, network, actual - linear AS linear_residual, actual - network AS network_residual,
       linear - network AS model_gap
FROM ({_PAIRED_PREDICTIONS_WITH_ACTUALS})
"""

PREDICTION_GRID = f"""
WITH points AS (SELECT model AS name, actual AS x, predicted AS y FROM ({PREDICTIONS_WITH_ACTUALS}))
SELECT name AS model, x_bin AS actual_bin, y_bin AS predicted_bin, x_from AS actual_from, y_from AS predicted_from, n
FROM ({GRID_TEMPLATE})
"""

BLENDED_FORECASTS = f"""
WITH weights AS (
    SELECT model, 1 / nullif(avg(abs((actual - predicted) / actual)), 0) AS weight
    FROM ({_CLIPPED_PREDICTIONS}) JOIN ({_ACTUALS}) USING (row_id) WHERE actual <> 0 GROUP BY model
)
SELECT row_id, count(*)::INT AS n_models, avg(predicted) AS mean_blend,
       sum(predicted * weight) / sum(weight) AS weighted_blend
FROM ({_CLIPPED_PREDICTIONS}) LEFT JOIN weights USING (model) GROUP BY row_id
"""

SUBMISSION_SUMMARY = f"""
SELECT model, count(*) AS n, count(*) FILTER (predicted = 0) AS n_zero,
       count(*) FILTER (row_id NOT IN (SELECT row_id FROM turnover)) AS n_unknown,
       avg(predicted) AS mean, stddev_samp(predicted) AS std, min(predicted) AS min_value,
       median(predicted) AS median, max(predicted) AS max_value
FROM ({_CLIPPED_PREDICTIONS}) GROUP BY model
"""
