"""DuckDB SQL for the training table of the history models."""

from tillcast.plans.inputs_sql import (
    NON_NULL_PANEL,
    PREVIOUS_7_ROWS,
    PREVIOUS_28_ROWS,
    SHOP_SERIES_WINDOW,
    WEEKDAY,
)

_LAGS = ", ".join(
    f"lag(revenue, {offset}, 0) OVER series AS lag_{offset}" for offset in (1, 7, 14)
)
_GROUP_INDICATORS = ", ".join(
    f"(product_group = {group_id})::INT AS group_{group_id}" for group_id in range(2, 7)
)

HISTORY_TABLE = f"""
SELECT *, {_LAGS},
       if(count(*) OVER {PREVIOUS_7_ROWS} >= 3, avg(revenue) OVER {PREVIOUS_7_ROWS}, 0) AS roll_mean_7,
       if(count(*) OVER {PREVIOUS_28_ROWS} >= 7, avg(revenue) OVER {PREVIOUS_28_ROWS}, 0) AS roll_mean_28,
       {WEEKDAY} AS day_of_week, month(sale_date)::INT AS month, {_GROUP_INDICATORS}
FROM ({NON_NULL_PANEL}) WINDOW {SHOP_SERIES_WINDOW}
"""
