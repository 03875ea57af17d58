"""DuckDB SQL for the output of the streaming jobs once all input has been processed."""

from orderlens.queries.dashboard_sql import REGION_MEASURES_SELECT
from orderlens.queries.inputs_sql import CLEAN_COLUMNS, CORRECTED_LINES, build_lines_cte
from orderlens.queries.reports_sql import SALES, select_top_five_products

_WITH_MESSAGES = build_lines_cte("(SELECT DISTINCT * FROM order_feed)")

STREAM_LOAD_FEED = f"{_WITH_MESSAGES} SELECT message_id, {CLEAN_COLUMNS} FROM lines"

STREAM_MONTHLY_TREND = f"""{_WITH_MESSAGES}
SELECT order_year, order_month, month_name, count(*) AS line_count, {SALES}
FROM lines GROUP BY ALL"""

STREAM_MEASURES_BY_REGION = _WITH_MESSAGES + REGION_MEASURES_SELECT

STREAM_TOP_PRODUCTS_PER_REGION = _WITH_MESSAGES + select_top_five_products("region")

STREAM_DAILY_ARRIVALS = f"""{_WITH_MESSAGES}
SELECT sent_day, count(*) AS line_count, {SALES}, count(*) - count(ship_mode) AS missing_ship_modes,
       count(*) FILTER (order_date < sent_day) AS backdated_lines
FROM (SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_day FROM lines) GROUP BY sent_day"""

STREAM_MERGE_CHANGES = f"SELECT * FROM {CORRECTED_LINES}"
