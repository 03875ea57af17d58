"""Queries for the dashboard's product and operations pages.

Several mirror a report but follow the dashboard's own rules: top-n results include ties, and a
year with no sales is null instead of zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from orderlens.functions import dates
from orderlens.functions.dates import REPORT_YEARS, ComparisonYears, sales_column
from orderlens.functions.measures import sale_in_year, sales_growth
from orderlens.functions.money import total, total_profit, total_sales
from orderlens.operators.matrix import crosstab, with_margins
from orderlens.operators.ranking import desc_with_tiebreak, top_n_with_ties
from orderlens.schema import AMOUNT

# Default pivot values for the two matrices.
SHIP_MODES = ("Ground", "Express", "Overnight", "Pickup")
MATRIX_YEARS = (2021, 2022, 2023, 2024)


def top_products_ties(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products with ties, excluding null sales as the bar chart does."""
    totals = (
        lines.groupBy("product_id")
        .agg(total_sales())
        .filter(col("total_sales").isNotNull())
    )
    ranked = top_n_with_ties(totals, col("total_sales"), n)
    return ranked.drop("rn").orderBy(*desc_with_tiebreak("total_sales", ["product_id"]))


def top_products_per_region_ties(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return each region's products of rank ``n`` or better. Ties share a rank and leave a gap."""
    totals = lines.groupBy("region", "product_id").agg(
        total("sale_price").alias("sales")
    )
    return top_n_with_ties(totals, _blank_as_zero("sales"), n, ["region"])


def best_month_per_category_ties(lines: DataFrame) -> DataFrame:
    """Return the month with the highest sales in each category, including ties."""
    monthly_sales = lines.groupBy("category", dates.month_start()).agg(
        total("sale_price").alias("month_sales")
    )
    return top_n_with_ties(
        monthly_sales, _blank_as_zero("month_sales"), 1, ["category"]
    ).select(
        "category",
        dates.order_year("month_start"),
        dates.month_name("month_start"),
        "month_sales",
        "rn",
    )


def subcategory_growth_nulls(
    lines: DataFrame, years: ComparisonYears = REPORT_YEARS
) -> DataFrame:
    """Return sub-category growth between ``years``, highest first. A year with no sales is null."""
    return (
        lines.groupBy("sub_category")
        .agg(*(total(sale_in_year(year)).alias(sales_column(year)) for year in years))
        .withColumn("growth", sales_growth(years).cast(AMOUNT))
        .orderBy(*desc_with_tiebreak("growth", ["sub_category"]))
    )


def profit_by_subcategory(lines: DataFrame) -> DataFrame:
    """Return total profit per sub-category, regardless of category."""
    return lines.groupBy("sub_category").agg(total_profit())


def month_year_matrix(
    lines: DataFrame, years: Sequence[int] = MATRIX_YEARS
) -> DataFrame:
    """Pivot sales with months as rows, January first, and ``years`` as columns."""
    keys = ["order_month", "month_name"]
    monthly_sales = (
        lines.groupBy(dates.month_start())
        .agg(total_sales())
        .select("*", dates.order_month("month_start"), dates.month_name("month_start"))
    )
    pivot_columns = {sales_column(year): year for year in years}
    matrix = crosstab(
        monthly_sales,
        keys,
        F.year("month_start"),
        pivot_columns,
        "sales_other",
        "total_sales",
    )
    return matrix.orderBy("order_month")


def ship_mode_performance(lines: DataFrame) -> DataFrame:
    """Return sales and profit per ship mode, with null as its own group."""
    return lines.groupBy("ship_mode").agg(total_sales(), total_profit())


def discount_profit_points(lines: DataFrame) -> DataFrame:
    """Return each category's distinct (discount, profit) scatter points with their line counts."""
    points = lines.groupBy("category", "discount", "profit").agg(
        count("*").alias("order_lines")
    )
    return points.withColumns(
        {name: col(name).cast(AMOUNT) for name in ("discount", "profit")}
    )


def discount_profit_by_category(lines: DataFrame) -> DataFrame:
    """Return one scatter point per category, at its total discount and profit."""
    return lines.groupBy("category").agg(
        total("discount").alias("discount"),
        total("profit").alias("profit"),
        count("*").alias("order_lines"),
    )


def segment_ship_mode_matrix(
    lines: DataFrame, modes: Sequence[str] = SHIP_MODES
) -> DataFrame:
    """Pivot sales with segments as rows and ``modes`` as columns, then other and null modes."""
    mode_columns = {mode.lower().replace(" ", "_"): mode for mode in modes}
    if len(mode_columns) < len(set(modes)) or "no_mode" in mode_columns:
        raise ValueError(
            f"These ship modes do not give distinct column names: {list(modes)}"
        )
    pivot_columns = {**mode_columns, "no_mode": None}
    matrix = crosstab(
        lines, ["segment"], col("ship_mode"), pivot_columns, "other_mode", "sale_price"
    )
    return matrix.select(
        "segment", *(f"`{name}`" for name in mode_columns), "other_mode", "no_mode"
    )


def matrix_totals(lines: DataFrame) -> DataFrame:
    """Return the segment by ship mode matrix in long format, with row, column and grand totals."""
    cells = lines.groupBy("segment", "ship_mode").agg(total_sales())
    return with_margins(cells, "segment", "ship_mode", "total_sales")


def _blank_as_zero(amount_column: str) -> Column:
    """Coalesce null to zero for ranking. The dashboard ranks a blank as zero but shows it blank."""
    return coalesce(col(amount_column), lit(0))
