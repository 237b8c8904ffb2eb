"""DuckDB SQL for per-shop reports on closed days, outlier days and missing dates."""

from tillcast.plans.inputs_sql import BOOKINGS_WITH_EVENTS, LABELLED

IQR_FENCES = """
round(quantile_cont(total, 0.25) - 1.5 * (quantile_cont(total, 0.75) - quantile_cont(total, 0.25)), 6) AS lower_fence,
round(quantile_cont(total, 0.75) + 1.5 * (quantile_cont(total, 0.75) - quantile_cont(total, 0.25)), 6) AS upper_fence
"""
_DAILY_TOTALS = f"""
SELECT shop_id, sale_date, coalesce(round(sum(revenue), 2), 0) AS total, max(is_holiday) = 1 AS is_holiday,
       max(is_festival) = 1 AS is_festival
FROM ({BOOKINGS_WITH_EVENTS}) WHERE {LABELLED} GROUP BY ALL
"""

CLASSIFIED_DAYS = f"""
WITH days AS ({_DAILY_TOTALS}),
shops AS (
    SELECT shop_id, {IQR_FENCES}, avg(total) AS mean, if(min(total) < max(total), stddev_pop(total), NULL) AS deviation
    FROM days WHERE total <> 0 GROUP BY ALL
)
SELECT days.*, total = 0 AS is_closed,
       CASE WHEN is_closed THEN 'none' WHEN total < lower_fence THEN 'low' WHEN total > upper_fence THEN 'high'
            ELSE 'none' END AS outlier_type,
       if(is_closed, NULL, (total - mean) / deviation) AS z_score, coalesce(abs(z_score) > 3, false) AS is_z_outlier,
       CASE WHEN is_closed THEN 'closed' WHEN outlier_type <> 'none' THEN if(is_holiday, 'holiday_outlier', 'outlier')
            ELSE if(is_holiday, 'holiday', 'normal') END AS day_class
FROM days LEFT JOIN shops USING (shop_id)
"""

DAY_TYPE_SUMMARY = f"""
WITH classified AS ({CLASSIFIED_DAYS})
SELECT shop_id, lower_fence, upper_fence, count(*) FILTER (NOT is_closed) AS n_open,
       count(*) FILTER (is_closed) AS n_closed, count(*) FILTER (is_holiday) AS n_holidays,
       count(*) FILTER (outlier_type <> 'none') AS n_outliers, count(*) FILTER (is_z_outlier) AS n_z_outliers,
       count(*) FILTER (is_holiday AND outlier_type = 'low') AS n_low_holidays,
       count(*) FILTER (is_holiday AND outlier_type = 'high') AS n_high_holidays
FROM classified LEFT JOIN (SELECT shop_id, {IQR_FENCES} FROM classified WHERE NOT is_closed GROUP BY ALL) USING (shop_id)
GROUP BY ALL
"""

OUTLIER_BREAKDOWN = f"""
SELECT shop_id, dimension, level, count(*) FILTER (outlier_type = 'low') AS n_low,
       count(*) FILTER (outlier_type = 'high') AS n_high, count(*) AS n_outliers
FROM (SELECT *, unnest(['weekday', 'holiday', 'festival']) AS dimension,
             unnest([dayname(sale_date), if(is_holiday, 'yes', 'no'), if(is_festival, 'yes', 'no')]) AS level
      FROM ({CLASSIFIED_DAYS}) WHERE outlier_type <> 'none')
GROUP BY ALL
"""

EXTREME_OUTLIER_DAYS = f"""
SELECT shop_id, side,
       row_number() OVER (PARTITION BY shop_id, side ORDER BY if(side = 'lowest', total, -total), sale_date)::INT
           AS position,
       sale_date, total, dayname(sale_date) AS day_name
FROM (SELECT *, unnest(['highest', 'lowest']) AS side FROM ({CLASSIFIED_DAYS}) WHERE outlier_type <> 'none')
QUALIFY position <= 10
"""

SHOP_CALENDAR = f"""
WITH days AS ({_DAILY_TOTALS}),
pages AS (
    SELECT *, unnest(generate_series(date_trunc('month', opened), last_day(ended), INTERVAL 1 DAY))::DATE AS sale_date
    FROM (SELECT shop_id, {IQR_FENCES}, min(sale_date) AS opened, max(sale_date) AS ended FROM days GROUP BY ALL)
)
SELECT shop_id, sale_date AS calendar_date,
       ((sale_date - date_trunc('week', date_trunc('month', sale_date))::DATE) // 7)::INT AS week_row,
       (isodow(sale_date) - 1)::INT AS day_of_week, total,
       CASE WHEN total IS NULL THEN 'no_data' WHEN is_holiday THEN 'holiday' WHEN is_festival THEN 'festival'
            ELSE 'regular' END AS status,
       coalesce(total NOT BETWEEN lower_fence AND upper_fence, false) AS is_outlier
FROM pages LEFT JOIN days USING (shop_id, sale_date)
"""

MISSING_DATES = f"""
SELECT shop_id, sale_date AS missing_date, dayname(sale_date) AS day_name
FROM (SELECT shop_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
      FROM turnover WHERE {LABELLED} GROUP BY shop_id)
ANTI JOIN turnover USING (shop_id, sale_date)
"""

RECURRING_GAPS = f"""
SELECT *, n_years >= total_years - 1 AS in_most_years, n_years = total_years AS in_all_years
FROM (SELECT shop_id, strftime(missing_date, '%m-%d') AS month_day, list_sort(list(year(missing_date)::INT)) AS years,
             count(*)::INT AS n_years, min(missing_date) AS first_date
      FROM ({MISSING_DATES}) GROUP BY ALL HAVING count(*) > 1)
JOIN (SELECT shop_id, count(DISTINCT year(sale_date))::INT AS total_years FROM turnover WHERE {LABELLED} GROUP BY ALL)
USING (shop_id)
"""

_YEAR_INDICATORS = ", ".join(
    f"max((year(missing_date) = {year})::INT) AS y{year}" for year in range(2013, 2019)
)

GAP_MATRIX = f"""
SELECT shop_id, strftime(missing_date, '%m-%d') AS month_day, {_YEAR_INDICATORS}, missing_in_month
FROM (SELECT *, count(*) OVER (PARTITION BY shop_id, month(missing_date)) AS missing_in_month FROM ({MISSING_DATES}))
GROUP BY ALL
"""
