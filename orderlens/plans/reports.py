"""The nine business reports over the clean order table.

All reports follow the same rules. Sales and profit are per unit and ignore quantity. Duplicate rows
are counted, keys are matched exactly and null is a valid grouping key. A top-n result has at most n
rows, with ties broken by ascending key. A year in which a group has no sales is reported as zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, raise_error, when

from orderlens.functions import dates
from orderlens.functions.dates import REPORT_YEARS, ComparisonYears, sales_column
from orderlens.functions.money import (
    discount_band_label,
    margin_percent,
    rounded_quotient,
    total,
    total_profit,
    total_sales,
)
from orderlens.operators.order_counts import totals_with_orders
from orderlens.operators.ranking import desc_with_tiebreak, top_n, top_n_per_group
from orderlens.schema import AMOUNT


def top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by sales, in descending order."""
    return top_n(
        lines.groupBy("product_id").agg(total_sales()), "total_sales", n, ["product_id"]
    )


def top_products_per_region(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by sales per region, with row number ``rn``."""
    totals = lines.groupBy("region", "product_id").agg(total_sales())
    ranked = top_n_per_group(totals, ["region"], "total_sales", n, ["product_id"])
    return ranked.orderBy("region", "rn")


def monthly_sales_by_year(
    lines: DataFrame, years: ComparisonYears = REPORT_YEARS
) -> DataFrame:
    """Return sales per calendar month, with one column for each of the two comparison years.

    Months that occur only in other years, and lines with a null date, still produce a row of zeros.
    """
    return (
        lines.groupBy(dates.order_month())
        .agg(*_yearly_sales(years))
        .orderBy("order_month")
    )


def best_month_per_category(lines: DataFrame) -> DataFrame:
    """Return each category's highest-sales month (earliest if tied)."""
    monthly_sales = lines.groupBy("category", dates.month_start()).agg(
        total("sale_price").alias("sales")
    )
    best_months = top_n_per_group(
        monthly_sales, ["category"], "sales", 1, ["month_start"]
    )
    return best_months.select(
        "category", dates.order_year_month("month_start"), "sales"
    )


def subcategory_growth(
    lines: DataFrame, years: ComparisonYears = REPORT_YEARS
) -> DataFrame:
    """Return each sub-category's sales growth between the comparison years, highest first."""
    growth = col(sales_column(years.compare)) - col(sales_column(years.base))
    return (
        lines.groupBy("sub_category")
        .agg(*_yearly_sales(years))
        .withColumn("sales_growth", growth.cast(AMOUNT))
        .orderBy(*desc_with_tiebreak("sales_growth", ["sub_category"]))
    )


def profit_margin(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return sales, profit and percent margin per category and sub-category, highest margin first.

    A group with zero total sales gets a null margin, or raises an error if ``strict`` is set.
    """
    margin = margin_percent()
    if strict:
        zero_sales_error = raise_error(
            "A sub-category's sales add up to zero, so it has no margin."
        )
        margin = when(col("total_sales") == 0, zero_sales_error).otherwise(margin)
    return (
        lines.groupBy("category", "sub_category")
        .agg(total_sales(), total_profit())
        .withColumn("profit_margin_pct", margin)
        .orderBy(*desc_with_tiebreak("profit_margin_pct", ["category", "sub_category"]))
    )


def discount_band_profit(lines: DataFrame, summed: bool = False) -> DataFrame:
    """Return the line count, average profit and total profit per discount band.

    Lines with a null profit are counted but excluded from the average. Set ``summed`` for
    pre-aggregated input, where each row represents ``line_count`` lines, of which ``profit_count``
    have a non-null profit.
    """
    line_count = F.sum("line_count") if summed else count("*")
    profit_count = F.sum("profit_count") if summed else count("profit")
    return (
        lines.groupBy(discount_band_label())
        .agg(
            line_count.alias("order_lines"),
            rounded_quotient(total("profit"), profit_count).alias("avg_profit"),
            total_profit(),
        )
        .orderBy("discount_band")
    )


def top_states(lines: DataFrame, n: int = 10, state: str = "state") -> DataFrame:
    """Return the top ``n`` states by sales, with their profit and order count."""
    amounts = {"total_sales": col("sale_price"), "total_profit": col("profit")}
    totals = totals_with_orders(lines, [state], amounts).select(
        state, *(col(name).cast(AMOUNT) for name in amounts), "orders"
    )
    return top_n(totals, "total_sales", n, [state])


def segment_ship_mode(lines: DataFrame) -> DataFrame:
    """Return sales and profit per segment and ship mode, highest sales first within a segment."""
    return (
        lines.groupBy("segment", "ship_mode")
        .agg(total_sales(), total_profit())
        .orderBy("segment", *desc_with_tiebreak("total_sales", ["ship_mode"]))
    )


def _yearly_sales(years: ComparisonYears) -> list[Column]:
    def sale_or_zero(year: int) -> Column:
        return when(F.year("order_date") == year, col("sale_price")).otherwise(0)

    return [total(sale_or_zero(year)).alias(sales_column(year)) for year in years]
