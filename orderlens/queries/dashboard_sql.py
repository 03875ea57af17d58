"""DuckDB reference SQL for the dashboard's measures and visuals."""

from orderlens.queries.inputs_sql import WITH_LINES, safe_divide, total
from orderlens.queries.reports_sql import PROFIT, SALES

_ORDER_COUNT = "nullif(count(DISTINCT order_id) + (count(*) > count(order_id))::INT, 0)"
_MARGIN = f"{safe_divide('sum(profit)', 'sum(sale_price)')} AS margin_ratio"
_BASE_MEASURES = f"""{SALES}, {PROFIT}, {_ORDER_COUNT} AS total_orders,
    sum(quantity)::BIGINT AS total_quantity, {_MARGIN},
    {safe_divide("sum(sale_price)", _ORDER_COUNT)} AS avg_order_value"""


def _conditional_sales(condition: str, alias: str) -> str:
    return f"{total(f'CASE WHEN {condition} THEN sale_price END')} AS {alias}"


YEARLY_SALES = ", ".join(
    _conditional_sales(f"order_year = {year}", f"sales_{year}") for year in (2022, 2023)
)
YOY_GROWTH = (
    f"{safe_divide('coalesce(sales_2023, 0) - sales_2022', 'sales_2022')} AS yoy_growth"
)
GROWTH = """CASE WHEN coalesce(sales_2022, sales_2023) IS NOT NULL
    THEN (coalesce(sales_2023, 0) - coalesce(sales_2022, 0))::DECIMAL(20,2) END AS growth"""

REGION_MEASURES_SELECT = f"""
SELECT *, {YOY_GROWTH}
FROM (SELECT region, {_BASE_MEASURES}, {YEARLY_SALES} FROM lines GROUP BY region)"""

MEASURES_OVERALL = f"""{WITH_LINES}
SELECT *, {YOY_GROWTH} FROM (SELECT {_BASE_MEASURES}, {YEARLY_SALES} FROM lines)"""

MEASURES_BY_REGION = WITH_LINES + REGION_MEASURES_SELECT

MEASURES_BY_CATEGORY_YEAR = f"""{WITH_LINES}
SELECT own.*, sales_2022, sales_2023, {YOY_GROWTH}
FROM (SELECT category, order_year, {_BASE_MEASURES} FROM lines GROUP BY category, order_year) own
JOIN (SELECT category, {YEARLY_SALES} FROM lines GROUP BY category) whole
  ON own.category IS NOT DISTINCT FROM whole.category"""

SLICER_CUBE = f"""{WITH_LINES}
SELECT grouping(order_year) = 1 AS all_years, grouping(region) = 1 AS all_regions,
       grouping(category) = 1 AS all_categories, order_year, region, category, {SALES}, {PROFIT},
       sum(quantity)::BIGINT AS total_quantity, {_ORDER_COUNT} AS total_orders, {_MARGIN}
FROM lines GROUP BY CUBE (order_year, region, category) HAVING count(*) > 0"""


def _slicer_predicate(list_column: str, value_column: str) -> str:
    return f"(coalesce(len({list_column}), 0) = 0 OR list_position({list_column}, {value_column}) IS NOT NULL)"


_WITH_SELECTED = f"""{WITH_LINES},
any_year AS (
    SELECT * FROM slicer_sets JOIN lines
    ON {_slicer_predicate("regions", "region")} AND {_slicer_predicate("categories", "category")}
),
selected AS (SELECT * FROM any_year WHERE {_slicer_predicate("order_years", "order_year")})"""

KPI_CARDS_SLICED = f"""{_WITH_SELECTED}
SELECT selection_id, total_sales, total_profit, margin_ratio, total_orders, {YOY_GROWTH}
FROM slicer_sets
LEFT JOIN (SELECT selection_id, {_BASE_MEASURES} FROM selected GROUP BY selection_id)
    USING (selection_id)
LEFT JOIN (SELECT selection_id, {YEARLY_SALES} FROM any_year GROUP BY selection_id)
    USING (selection_id)"""


def _sliced_sales(group_keys: str) -> str:
    return f"{_WITH_SELECTED} SELECT selection_id, {group_keys}, {SALES} FROM selected GROUP BY ALL"


MONTHLY_TREND_SLICED = f"""{_sliced_sales("order_year, order_month, month_name")}
ORDER BY 1, 2 NULLS FIRST, 3"""
SALES_BY_CATEGORY_SLICED = _sliced_sales("category")
SALES_BY_STATE_SLICED = _sliced_sales("state")
SALES_BY_REGION_SLICED = _sliced_sales("region")
SALES_BY_SEGMENT_SLICED = f"""
SELECT *, {safe_divide("total_sales", "sum(total_sales) OVER (PARTITION BY selection_id)")} AS share
FROM ({_sliced_sales("segment")})"""

TOP_PRODUCTS_TIES = f"""{WITH_LINES}
SELECT * FROM (SELECT product_id, {SALES} FROM lines GROUP BY ALL) WHERE total_sales IS NOT NULL
QUALIFY rank() OVER (ORDER BY total_sales DESC) <= 10 ORDER BY 2 DESC, 1 NULLS FIRST"""

TOP_PRODUCTS_PER_REGION_TIES = f"""{WITH_LINES}
SELECT *, rank() OVER (PARTITION BY region ORDER BY coalesce(sales, 0) DESC)::INT AS rn
FROM (SELECT region, product_id, {total("sale_price")} AS sales FROM lines GROUP BY ALL)
QUALIFY rn <= 5"""

BEST_MONTH_PER_CATEGORY_TIES = f"""{WITH_LINES},
months AS (
    SELECT category, order_year, month_name, {total("sale_price")} AS month_sales
    FROM lines GROUP BY ALL
)
SELECT *, 1 AS rn FROM months m
WHERE NOT EXISTS (SELECT 1 FROM months o WHERE o.category IS NOT DISTINCT FROM m.category
                  AND coalesce(o.month_sales, 0) > coalesce(m.month_sales, 0))"""

SUBCATEGORY_GROWTH_NULLS = f"""{WITH_LINES}
SELECT *, {GROWTH} FROM (SELECT sub_category, {YEARLY_SALES} FROM lines GROUP BY ALL)
ORDER BY 4 DESC NULLS LAST, 1 NULLS FIRST"""

PROFIT_BY_SUBCATEGORY = (
    f"{WITH_LINES} SELECT sub_category, {PROFIT} FROM lines GROUP BY ALL"
)

MONTH_YEAR_MATRIX = f"""{WITH_LINES}
SELECT order_month, month_name,
       {", ".join(_conditional_sales(f"order_year = {year}", f"sales_{year}") for year in range(2021, 2025))},
       {_conditional_sales("coalesce(order_year, 0) NOT BETWEEN 2021 AND 2024", "sales_other")}
FROM lines GROUP BY ALL ORDER BY 1 NULLS FIRST"""

SHIP_MODE_PERFORMANCE = (
    f"{WITH_LINES} SELECT ship_mode, {SALES}, {PROFIT} FROM lines GROUP BY ALL"
)

DISCOUNT_PROFIT_POINTS = f"""{WITH_LINES}
SELECT category, discount, profit, count(*) AS order_lines FROM lines GROUP BY ALL"""

DISCOUNT_PROFIT_BY_CATEGORY = f"""{WITH_LINES}
SELECT category, {total("discount")} AS discount, {total("profit")} AS profit,
       count(*) AS order_lines
FROM lines GROUP BY category"""

_SHIP_MODES = ("Ground", "Express", "Overnight", "Pickup")

SEGMENT_SHIP_MODE_MATRIX = f"""{WITH_LINES}
SELECT segment, {", ".join(_conditional_sales(f"ship_mode = '{mode}'", mode.lower()) for mode in _SHIP_MODES)},
       {_conditional_sales(f"ship_mode NOT IN {_SHIP_MODES}", "other_mode")}, {_conditional_sales("ship_mode IS NULL", "no_mode")}
FROM lines GROUP BY ALL"""

MATRIX_TOTALS = f"""{WITH_LINES}
SELECT 'cell' AS grain, segment, ship_mode, {SALES} FROM lines GROUP BY segment, ship_mode
UNION ALL SELECT 'segment', segment, NULL, {SALES} FROM lines GROUP BY segment
UNION ALL SELECT 'ship_mode', NULL, ship_mode, {SALES} FROM lines GROUP BY ship_mode
UNION ALL SELECT 'all', NULL, NULL, {SALES} FROM lines HAVING count(*) > 0"""
