"""Dashboard measures, aggregated at a configurable grain."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year
from pyspark.sql.types import DecimalType

from orderlens.functions.dates import REPORT_YEARS, ComparisonYears, sales_column
from orderlens.functions.measures import all_measures, contributions, margin_ratio
from orderlens.operators.order_counts import subtotals_with_orders, totals_with_orders
from orderlens.operators.slicers import SLICER_KEYS
from orderlens.schema import AMOUNT


def compute_measures(
    lines: DataFrame,
    by: Sequence[str] = (),
    years: ComparisonYears = REPORT_YEARS,
    money: DecimalType = AMOUNT,
) -> DataFrame:
    """Compute the nine measures grouped by ``by``, or as a single row if ``by`` is empty.

    ``by`` may include ``order_year``. The year-over-year measures ignore that key: they are
    computed across all years for the remaining keys and repeated on each year's row.
    """
    totals = totals_with_orders(_with_year(lines), by, contributions(years))
    if "order_year" in by:
        all_years_window = Window.partitionBy(
            *(key for key in by if key != "order_year")
        )
        totals = totals.withColumns(
            {
                name: F.sum(name).over(all_years_window)
                for name in map(sales_column, years)
            }
        )
    return totals.select(*by, *all_measures(years, money))


def slicer_cube(lines: DataFrame) -> DataFrame:
    """Precompute the KPIs for every combination of the three slicers, each one value or "all".

    A dashboard can then serve any such selection with a lookup. Distinct orders are counted per
    grouping set because they are not additive: an order spanning two categories counts only once
    in their total.
    """
    key_counts = range(len(SLICER_KEYS), -1, -1)
    grouping_sets = [
        keys
        for key_count in key_counts
        for keys in combinations(SLICER_KEYS, key_count)
    ]
    amounts = {
        "total_sales": col("sale_price"),
        "total_profit": col("profit"),
        "total_quantity": col("quantity"),
    }
    return subtotals_with_orders(_with_year(lines), grouping_sets, amounts).select(
        col("all_order_year").alias("all_years"),
        col("all_region").alias("all_regions"),
        col("all_category").alias("all_categories"),
        *SLICER_KEYS,
        col("total_sales").cast(AMOUNT),
        col("total_profit").cast(AMOUNT),
        "total_quantity",
        "total_orders",
        margin_ratio(),
    )


def _with_year(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order_year", year("order_date"))
