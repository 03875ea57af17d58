"""DuckDB reference SQL for the detailed analyses."""

from orderlens.queries.dashboard_sql import GROWTH, YEARLY_SALES, YOY_GROWTH
from orderlens.queries.inputs_sql import WITH_LINES, safe_divide, total
from orderlens.queries.reports_sql import (
    MARGIN_PERCENT,
    PROFIT,
    SALES,
    select_top_five_products,
)

_LOSS_COUNTS = "count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_lines"
_PLACE_TOTALS = f"{SALES}, {PROFIT}, count(DISTINCT order_id) AS orders"

TOP_PRODUCTS_PER_STATE_MONTH = WITH_LINES + select_top_five_products(
    "state, order_year_month"
)

PRODUCT_GROWTH = f"""{WITH_LINES},
best AS (
    SELECT DISTINCT ON (product_id) product_id AS best_of, order_year_month AS best_month,
           {total("sale_price")} AS best_month_sales
    FROM lines WHERE order_date IS NOT NULL AND sale_price IS NOT NULL
    GROUP BY product_id, order_year_month ORDER BY best_month_sales DESC, best_month
)
SELECT product_id, sales_2022, sales_2023, {GROWTH}, {YOY_GROWTH}, best_month, best_month_sales
FROM (SELECT product_id, {YEARLY_SALES} FROM lines GROUP BY ALL)
LEFT JOIN best ON product_id IS NOT DISTINCT FROM best_of"""

PRODUCT_REVENUE_PARETO = f"""{WITH_LINES}
SELECT *, row_number() OVER ranked AS rn,
       (sum(total_sales) OVER ranked)::DECIMAL(20,2) AS running_sales,
       {safe_divide("sum(total_sales) OVER ranked", "sum(total_sales) OVER ()")} AS running_share
FROM (SELECT product_id, {SALES} FROM lines GROUP BY ALL) WHERE total_sales IS NOT NULL
WINDOW ranked AS (ORDER BY total_sales DESC, product_id NULLS FIRST)"""

LOSS_MAKING_PRODUCTS = f"""{WITH_LINES}
SELECT product_id, {_LOSS_COUNTS}, {SALES}, {total("discount")} AS total_discount, {PROFIT},
       sum(list_price) >= sum(cost_price) AS caused_by_discount
FROM lines WHERE profit IS NOT NULL GROUP BY product_id HAVING sum(profit) < 0"""

GEOGRAPHY_DRILLDOWN = f"""{WITH_LINES},
places AS (
    SELECT (3 - grouping(region) - grouping(state) - grouping(city))::INT AS depth,
           region, state, city, {_PLACE_TOTALS}
    FROM lines GROUP BY ROLLUP (region, state, city)
)
SELECT child.*, {safe_divide("child.total_sales", "parent.total_sales")} AS parent_share
FROM places child JOIN places parent
  ON parent.depth = child.depth - 1
 AND parent.region IS NOT DISTINCT FROM CASE WHEN child.depth > 1 THEN child.region END
 AND parent.state IS NOT DISTINCT FROM CASE WHEN child.depth > 2 THEN child.state END"""

TOP_STATES_COLLATED = f"""{WITH_LINES}
SELECT lower(rtrim(state, ' ')) AS state_key, {_PLACE_TOTALS}, count(DISTINCT state) AS spellings
FROM lines GROUP BY ALL ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST LIMIT 10"""

DISCOUNT_BAND_BY_SUBCATEGORY = f"""{WITH_LINES}
SELECT category, sub_category, discount_band, {_LOSS_COUNTS}, {SALES}, {PROFIT}, {MARGIN_PERCENT}
FROM lines GROUP BY ALL"""


def _category_sales_subquery(condition: str) -> str:
    return f"""(SELECT {total("o.total_sales")} FROM months o
        WHERE o.category IS NOT DISTINCT FROM m.category AND {condition})"""


MONTHLY_CHANGE_BY_CATEGORY = f"""{WITH_LINES},
months AS (
    SELECT category, order_year, order_month, order_year * 12 + order_month AS month_no, {SALES}
    FROM lines WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT category, order_year, order_month, total_sales,
       {_category_sales_subquery("o.month_no = m.month_no - 1")} AS prior_month_sales,
       {_category_sales_subquery("o.month_no = m.month_no - 12")} AS prior_year_sales,
       {_category_sales_subquery("o.order_year = m.order_year AND o.month_no <= m.month_no")} AS ytd_sales
FROM months m"""

ORDER_TOTALS = f"""{WITH_LINES}
SELECT order_id, min(order_date) AS order_date, count(*) AS line_count,
       count(DISTINCT product_id) AS products, sum(quantity)::BIGINT AS total_quantity,
       {SALES}, {PROFIT}
FROM lines GROUP BY order_id"""

QUANTITY_WEIGHTED_SALES = f"""{WITH_LINES}
SELECT category, order_year, {SALES}, {PROFIT}, sum(quantity)::BIGINT AS total_quantity,
       sum(sale_price::DECIMAL(38,2) * abs(quantity::BIGINT))::DECIMAL(38,2) AS weighted_sales,
       sum(profit::DECIMAL(38,2) * abs(quantity::BIGINT))::DECIMAL(38,2) AS weighted_profit
FROM lines GROUP BY ALL"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH items AS (
    SELECT DISTINCT order_id, product_id FROM order_lines
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders,
           count(DISTINCT order_id) OVER () AS all_orders
    FROM items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b,
       orders_both / orders_a AS confidence_a_to_b, orders_both / orders_b AS confidence_b_to_a,
       orders_both::DOUBLE * a.all_orders / (orders_a::DOUBLE * orders_b) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b, a.all_orders
HAVING orders_both >= 5 AND orders_both * 10000 >= a.all_orders"""
