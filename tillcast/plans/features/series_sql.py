"""DuckDB SQL for the daily panel and its lag, rolling window and EWMA features."""

from tillcast.plans.inputs_sql import PANEL, SHOP_SERIES_WINDOW

ALL_LAGS = ", ".join(
    f"lag(revenue, {offset}) OVER series AS lag_{offset}"
    for offset in (1, 2, 3, 7, 14, 21, 28)
)
STATISTICS = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}

DAILY_PANEL = """
SELECT shop_id, product_group, sale_date, revenue, n_rows, shop_total, coalesce(shop_total = 0, false) AS is_closed
FROM (SELECT shop_id, product_group, sale_date, sum(revenue) AS revenue, count(*) AS n_rows FROM turnover GROUP BY ALL)
JOIN (SELECT shop_id, sale_date, round(sum(revenue), 2) AS shop_total FROM turnover GROUP BY ALL)
USING (shop_id, sale_date)
"""

_LAG_BY_DAYS = """
(SELECT revenue FROM panel
 WHERE shop_id = p.shop_id AND product_group = p.product_group AND sale_date = p.sale_date - {})
"""

SERIES_LAGS = f"""
WITH panel AS ({PANEL})
SELECT *, {ALL_LAGS}, {_LAG_BY_DAYS.format(7)} AS same_day_last_week, {_LAG_BY_DAYS.format(28)} AS same_day_last_month
FROM panel p WINDOW {SHOP_SERIES_WINDOW}
"""

_ROLLING_COLUMNS = ", ".join(
    f"{agg_func}(revenue) OVER (series ROWS {window_size - 1} PRECEDING) AS {name}_{window_size}"
    for window_size in (7, 14, 28)
    for name, agg_func in STATISTICS.items()
)

ROLLING_STATISTICS = f"""
SELECT *, {_ROLLING_COLUMNS},
       CASE WHEN count(revenue) OVER (series ROWS 29 PRECEDING) = 30
            THEN avg(revenue) OVER (series ROWS 29 PRECEDING) END AS trend_30
FROM ({PANEL}) WINDOW {SHOP_SERIES_WINDOW}
"""

_EWMA_STEP = "((1 - {0}) ^ gap * {1} + {0} * known.revenue) / ((1 - {0}) ^ gap + {0})"

EXPONENTIAL_MEANS = f"""
WITH RECURSIVE panel AS (SELECT *, row_number() OVER series AS row_no FROM ({PANEL}) WINDOW {SHOP_SERIES_WINDOW}),
known AS MATERIALIZED (
    SELECT *, row_number() OVER series AS step, row_no - lag(row_no) OVER series AS gap
    FROM panel WHERE revenue IS NOT NULL WINDOW {SHOP_SERIES_WINDOW}
), means AS (
    SELECT shop_id, product_group, sale_date, step, revenue AS ewma_7, revenue AS ewma_28 FROM known WHERE step = 1
    UNION ALL
    SELECT known.shop_id, known.product_group, known.sale_date, known.step,
           {_EWMA_STEP.format("2 / 8", "ewma_7")}, {_EWMA_STEP.format("2 / 29", "ewma_28")}
    FROM means JOIN known
      ON known.shop_id = means.shop_id AND known.product_group = means.product_group AND known.step = means.step + 1
)
SELECT shop_id, product_group, sale_date, revenue, ewma_7, ewma_28
FROM panel ASOF LEFT JOIN means USING (shop_id, product_group, sale_date)
"""

WHOLE_TABLE_LAGS = f"""
SELECT shop_id, product_group, sale_date, row_number() OVER whole AS position, revenue,
       lag(revenue, 1) OVER whole AS lag_1, lag(revenue, 7) OVER whole AS lag_7,
       CASE WHEN count(revenue) OVER (whole ROWS 6 PRECEDING) = 7
            THEN avg(revenue) OVER (whole ROWS 6 PRECEDING) END AS rolling_7
FROM ({PANEL}) WINDOW whole AS (ORDER BY shop_id, product_group, sale_date)
"""
