"""DuckDB SQL for the data quality checks on the raw tables."""

from tillcast.plans.inputs_sql import PARSED_HOLIDAYS, WEATHER

_DUPLICATE_KEY_CHECK = "SELECT '{0}', 'repeated_key', count(*) FROM (SELECT 1 FROM {0} GROUP BY {1} HAVING count(*) > 1)"

RULE_VIOLATIONS = f"""
SELECT *, violations = 0 AS passed FROM (
    SELECT 'turnover' AS table_name, 'null_revenue' AS check_name, count(*) AS violations
    FROM turnover WHERE revenue IS NULL
    UNION ALL SELECT 'turnover', 'no_weather', count(*) FROM turnover ANTI JOIN ({WEATHER}) USING (town_id, sale_date)
    UNION ALL SELECT 'holidays', 'invalid_date', count(*) FROM ({PARSED_HOLIDAYS}) WHERE holiday_date IS NULL
    UNION ALL SELECT 'holidays', 'repeated_key', count(*)
              FROM (SELECT 1 FROM ({PARSED_HOLIDAYS}) GROUP BY holiday_date HAVING count(holiday_date) > 1)
    UNION ALL {_DUPLICATE_KEY_CHECK.format("turnover", "shop_id, product_group, sale_date")}
    UNION ALL {_DUPLICATE_KEY_CHECK.format("forecast_requests", "shop_id, product_group, sale_date")}
    UNION ALL {_DUPLICATE_KEY_CHECK.format("weather_main", "town_id, obs_date")}
    UNION ALL {_DUPLICATE_KEY_CHECK.format("weather_second", "town_id, obs_date")}
    UNION ALL {_DUPLICATE_KEY_CHECK.format("festival_days", "town_id, event_date")}
)
"""

OVERLAP_PER_SHOP = """
SELECT shop_id,
       (SELECT count(*) FROM turnover WHERE shop_id = s.shop_id) AS n_train,
       (SELECT count(*) FROM forecast_requests WHERE shop_id = s.shop_id) AS n_test,
       (SELECT max(sale_date) FROM turnover WHERE shop_id = s.shop_id) AS last_train_date,
       (SELECT min(sale_date) FROM forecast_requests WHERE shop_id = s.shop_id) AS first_test_date,
       (SELECT count(DISTINCT row_id) FROM turnover SEMI JOIN forecast_requests USING (shop_id, row_id)
        WHERE shop_id = s.shop_id) AS shared_ids,
       (SELECT count(DISTINCT sale_date) FROM turnover SEMI JOIN forecast_requests USING (shop_id, sale_date)
        WHERE shop_id = s.shop_id) AS shared_dates
FROM (SELECT shop_id FROM turnover UNION SELECT shop_id FROM forecast_requests) s
"""
