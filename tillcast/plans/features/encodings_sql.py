"""DuckDB SQL for the booking-level calendar features and product group encodings."""

from tillcast.plans.inputs_sql import BOOKINGS_WITH_EVENTS, CYCLES, TRAINING, WEEKDAY

CALENDAR_COLUMNS = f"""
year(sale_date)::INT AS year, month(sale_date)::INT AS month, day(sale_date)::INT AS day, {WEEKDAY} AS day_of_week,
dayofyear(sale_date)::INT AS day_of_year, week(sale_date)::INT AS iso_week, quarter(sale_date)::INT AS quarter,
[1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month(sale_date)] AS season,
sin(2 * pi() * month(sale_date) / 12) AS month_sin, cos(2 * pi() * month(sale_date) / 12) AS month_cos, {CYCLES},
(isodow(sale_date) >= 6)::INT AS is_weekend, (day(sale_date) = 1)::INT AS is_month_start,
(day(sale_date + 1) = 1)::INT AS is_month_end,
(strftime(sale_date, '%m-%d') >= '12-20' OR strftime(sale_date, '%m-%d') <= '01-06')::INT AS is_holiday_season,
(month(sale_date) IN (3, 4) AND isodow(sale_date) IN (6, 7, 1))::INT AS is_easter_period
"""

CALENDAR_FEATURES = f"""
SELECT row_id, sale_date, {CALENDAR_COLUMNS}, dayname(sale_date) AS day_name, monthname(sale_date) AS month_name,
       strftime(sale_date, '%m-%d') AS month_day, strftime(sale_date, '%y%m%d') || product_group AS text_id
FROM turnover
"""

EVENT_DESIGN_MATRIX = f"""
SELECT row_id, is_holiday, is_festival,
       [(level = product_group)::INT FOR level IN levels[2:]] AS indicators,
       [(level = product_group)::INT * is_holiday FOR level IN levels[2:]] AS holiday_terms,
       [(level = product_group)::INT * is_festival FOR level IN levels[2:]] AS festival_terms,
       if(list_contains(levels, product_group), product_group, levels[1]) AS decoded_group
FROM (SELECT *, (SELECT coalesce(list_sort(list(DISTINCT product_group)), []) FROM turnover WHERE {TRAINING}) AS levels
      FROM ({BOOKINGS_WITH_EVENTS}))
"""
