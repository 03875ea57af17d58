"""DuckDB SQL for the output of the batch jobs."""

from orderlens.queries import dashboard_sql, reports_sql
from orderlens.queries.inputs_sql import (
    CLEAN_COLUMNS,
    CORRECTED_LINES,
    STORED_COLUMNS,
    LATEST_CHANGES,
    WITH_CHECKED_EXTRACT,
    total,
    build_lines_cte,
)
from orderlens.queries.reports_sql import PROFIT, SALES


def _control_totals(label_column: str, queries: dict[str, tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label_column}, count(*) AS row_count, "
        f"{total(amount_column)} AS control_total FROM ({sql})"
        for name, (sql, amount_column) in queries.items()
    )


ETL_LOAD_QUARANTINE = f"""{WITH_CHECKED_EXTRACT}
SELECT row_id, {STORED_COLUMNS} FROM checked WHERE is_valid"""

ETL_LOAD_DATABASE = (
    f"{WITH_CHECKED_EXTRACT} SELECT {STORED_COLUMNS} FROM checked WHERE is_valid"
)

_IN_PERIOD = (
    "coalesce(order_date BETWEEN DATE '2023-10-15' AND DATE '2023-12-31', false)"
)

ETL_RELOAD_PERIOD = f"""
({build_lines_cte()} SELECT {CLEAN_COLUMNS} FROM lines WHERE NOT {_IN_PERIOD})
UNION ALL
({WITH_CHECKED_EXTRACT} SELECT {CLEAN_COLUMNS} FROM checked WHERE is_valid AND {_IN_PERIOD})"""

ANALYSIS_REPORT_RUN = _control_totals(
    "report",
    {
        "top_products": (reports_sql.TOP_PRODUCTS, "total_sales"),
        "top_products_per_region": (reports_sql.TOP_PRODUCTS_PER_REGION, "total_sales"),
        "monthly_sales_by_year": (reports_sql.MONTHLY_SALES_BY_YEAR, "sales_2023"),
        "best_month_per_category": (reports_sql.BEST_MONTH_PER_CATEGORY, "sales"),
        "subcategory_growth": (reports_sql.SUBCATEGORY_GROWTH, "sales_2023"),
        "profit_margin": (reports_sql.PROFIT_MARGIN, "total_sales"),
        "discount_band_profit": (reports_sql.DISCOUNT_BAND_PROFIT, "total_profit"),
        "top_states": (reports_sql.TOP_STATES, "total_sales"),
        "segment_ship_mode": (reports_sql.SEGMENT_SHIP_MODE, "total_sales"),
    },
)

DASHBOARD_REFRESH = _control_totals(
    "dataset",
    {
        "kpi_cards_sliced": (dashboard_sql.KPI_CARDS_SLICED, "total_sales"),
        "monthly_trend_sliced": (dashboard_sql.MONTHLY_TREND_SLICED, "total_sales"),
        "sales_by_category_sliced": (
            dashboard_sql.SALES_BY_CATEGORY_SLICED,
            "total_sales",
        ),
        "sales_by_state_sliced": (dashboard_sql.SALES_BY_STATE_SLICED, "total_sales"),
        "sales_by_segment_sliced": (
            dashboard_sql.SALES_BY_SEGMENT_SLICED,
            "total_sales",
        ),
        "sales_by_region_sliced": (dashboard_sql.SALES_BY_REGION_SLICED, "total_sales"),
        "top_products_ties": (dashboard_sql.TOP_PRODUCTS_TIES, "total_sales"),
        "top_products_per_region_ties": (
            dashboard_sql.TOP_PRODUCTS_PER_REGION_TIES,
            "sales",
        ),
        "best_month_per_category_ties": (
            dashboard_sql.BEST_MONTH_PER_CATEGORY_TIES,
            "month_sales",
        ),
        "subcategory_growth_nulls": (
            dashboard_sql.SUBCATEGORY_GROWTH_NULLS,
            "sales_2023",
        ),
        "profit_by_subcategory": (dashboard_sql.PROFIT_BY_SUBCATEGORY, "total_profit"),
        "month_year_matrix": (dashboard_sql.MONTH_YEAR_MATRIX, "sales_2023"),
        "ship_mode_performance": (dashboard_sql.SHIP_MODE_PERFORMANCE, "total_sales"),
        "discount_profit_points": (dashboard_sql.DISCOUNT_PROFIT_POINTS, "profit"),
        "segment_ship_mode_matrix": (dashboard_sql.SEGMENT_SHIP_MODE_MATRIX, "ground"),
    },
)

MERGE_ORDER_CHANGES = (
    f"{build_lines_cte(CORRECTED_LINES)} SELECT {CLEAN_COLUMNS} FROM lines"
)

REFRESH_MONTHLY_SUMMARY = f"""{build_lines_cte(CORRECTED_LINES)},
touched AS (
    SELECT order_date FROM order_lines SEMI JOIN {LATEST_CHANGES} USING (order_id, product_id)
    UNION SELECT order_date FROM {LATEST_CHANGES} WHERE change_kind IS DISTINCT FROM 'delete'
)
SELECT *, coalesce(order_year_month, '')
          IN (SELECT coalesce(strftime(order_date, '%Y-%m'), '') FROM touched) AS refreshed
FROM (SELECT order_year_month, region, category, count(*) AS line_count, {SALES}, {PROFIT}
      FROM lines GROUP BY ALL)"""
