"""DuckDB SQL for the chronological splits of the bookings."""

from tillcast.plans.inputs_sql import TRAIN_AND_TEST_ROWS, NON_NULL_PANEL, SPLIT

SPLIT_AUDIT = f"""
SELECT shop_id, {SPLIT} AS split, count(*) AS n_rows, count(DISTINCT sale_date) AS n_dates,
       min(sale_date) AS first_date, max(sale_date) AS last_date, 100 * avg((revenue IS NULL)::INT) AS missing_pct
FROM ({TRAIN_AND_TEST_ROWS}) GROUP BY ALL
"""

FRACTION_SPLIT = f"""
SELECT *, if(position <= 4 * count(*) OVER () // 5, 'train', 'test') AS split
FROM (SELECT *, row_number() OVER (ORDER BY sale_date, shop_id, product_group) AS position FROM ({NON_NULL_PANEL}))
"""

EXPANDING_FOLDS = """
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY sale_date) - 1 AS place,
           count(*) OVER (PARTITION BY shop_id) AS n
    FROM (SELECT shop_id, sale_date, count(*) AS n_rows FROM turnover WHERE revenue IS NOT NULL GROUP BY ALL)
), sides AS (
    SELECT *, place < n - (5 - fold) * (n // 6) AS trains
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM days)
    WHERE n >= 6 AND place < n - (4 - fold) * (n // 6)
)
SELECT shop_id, fold, max(sale_date) FILTER (trains) AS train_end,
       min(sale_date) FILTER (NOT trains) AS val_start, max(sale_date) AS val_end,
       (sum(n_rows) FILTER (trains))::BIGINT AS n_train, (sum(n_rows) FILTER (NOT trains))::BIGINT AS n_val
FROM sides GROUP BY ALL
"""

_TABLE_END_TEMPLATE = """
SELECT '{0}' AS side,
       row_number() OVER (ORDER BY sale_date {1}, shop_id {1}, product_group {1}, row_id {1})::INT AS position,
       row_id, shop_id, sale_date, product_group, revenue
FROM turnover QUALIFY position <= 10
"""

TABLE_ENDS = f"({_TABLE_END_TEMPLATE.format('head', 'ASC')}) UNION ALL ({_TABLE_END_TEMPLATE.format('tail', 'DESC')})"
