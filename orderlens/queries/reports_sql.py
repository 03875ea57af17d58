"""DuckDB SQL for the nine business reports."""

from orderlens.queries.inputs_sql import WITH_LINES, divide_half_up, total

SALES = f"{total('sale_price')} AS total_sales"
PROFIT = f"{total('profit')} AS total_profit"
MARGIN_PERCENT = (
    f"{divide_half_up('100 * sum(profit)', 'sum(sale_price)')} AS profit_margin_pct"
)


def _sales_or_zero(year: int) -> str:
    return f"{total(f'if(order_year = {year}, sale_price, 0)')} AS sales_{year}"


def select_top_five_products(group_by: str) -> str:
    return f"""
SELECT {group_by}, product_id, {SALES},
       row_number() OVER (
           PARTITION BY {group_by} ORDER BY sum(sale_price) DESC NULLS LAST, product_id NULLS FIRST
       )::INT AS rn
FROM lines GROUP BY {group_by}, product_id QUALIFY rn <= 5"""


TOP_PRODUCTS = f"""{WITH_LINES}
SELECT product_id, {SALES} FROM lines GROUP BY ALL
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST LIMIT 10"""

TOP_PRODUCTS_PER_REGION = (
    f"{WITH_LINES} {select_top_five_products('region')} ORDER BY 1 NULLS FIRST, 4"
)

MONTHLY_SALES_BY_YEAR = f"""{WITH_LINES}
SELECT order_month, {_sales_or_zero(2022)}, {_sales_or_zero(2023)}
FROM lines GROUP BY ALL ORDER BY 1 NULLS FIRST"""

BEST_MONTH_PER_CATEGORY = f"""{WITH_LINES}
SELECT DISTINCT ON (category) *
FROM (SELECT category, order_year_month, {total("sale_price")} AS sales FROM lines GROUP BY ALL)
ORDER BY sales DESC NULLS LAST, order_year_month NULLS FIRST"""

SUBCATEGORY_GROWTH = f"""{WITH_LINES}
SELECT *, (sales_2023 - sales_2022)::DECIMAL(20,2) AS sales_growth
FROM (SELECT sub_category, {_sales_or_zero(2022)}, {_sales_or_zero(2023)} FROM lines GROUP BY ALL)
ORDER BY 4 DESC NULLS LAST, 1 NULLS FIRST"""

PROFIT_MARGIN = f"""{WITH_LINES}
SELECT category, sub_category, {SALES}, {PROFIT}, {MARGIN_PERCENT}
FROM lines GROUP BY ALL ORDER BY 5 DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST"""

DISCOUNT_BAND_PROFIT = f"""{WITH_LINES}
SELECT discount_band, count(*) AS order_lines,
       {divide_half_up("sum(profit)", "count(profit)")} AS avg_profit, {PROFIT}
FROM lines GROUP BY ALL ORDER BY 1"""

TOP_STATES = f"""{WITH_LINES}
SELECT state, {SALES}, {PROFIT}, count(DISTINCT order_id) AS orders FROM lines GROUP BY ALL
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST LIMIT 10"""

SEGMENT_SHIP_MODE = f"""{WITH_LINES}
SELECT segment, ship_mode, {SALES}, {PROFIT} FROM lines GROUP BY ALL
ORDER BY 1 NULLS FIRST, 3 DESC NULLS LAST, 2 NULLS FIRST"""
