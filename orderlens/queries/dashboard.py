"""Queries for the dashboard's measures and visuals."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import dashboard, measures, overview
from orderlens.queries.inputs import read_clean_order_lines, read_saved_selections


def measures_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine measures over the whole table."""
    return measures.compute_measures(read_clean_order_lines(spark, data_dir))


def measures_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine measures per region."""
    return measures.compute_measures(
        read_clean_order_lines(spark, data_dir), by=["region"]
    )


def measures_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine measures per category and year; year-over-year ones ignore the year key."""
    return measures.compute_measures(
        read_clean_order_lines(spark, data_dir), by=["category", "order_year"]
    )


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the KPIs for every combination of the slicers, each one value or "all"."""
    return measures.slicer_cube(read_clean_order_lines(spark, data_dir))


def kpi_cards_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five KPI card values for each saved selection."""
    lines = read_clean_order_lines(spark, data_dir)
    return overview.kpi_cards(lines, read_saved_selections(spark, data_dir))


def monthly_trend_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales for each saved selection."""
    lines = read_clean_order_lines(spark, data_dir)
    return overview.monthly_trend(lines, read_saved_selections(spark, data_dir))


def sales_by_category_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by category for each saved selection."""
    lines = read_clean_order_lines(spark, data_dir)
    return overview.sales_by(lines, read_saved_selections(spark, data_dir), "category")


def sales_by_state_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by state for each saved selection."""
    lines = read_clean_order_lines(spark, data_dir)
    return overview.sales_by(lines, read_saved_selections(spark, data_dir), "state")


def sales_by_segment_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and share of sales by customer segment for each saved selection."""
    lines = read_clean_order_lines(spark, data_dir)
    return overview.sales_share_by(
        lines, read_saved_selections(spark, data_dir), "segment"
    )


def sales_by_region_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by region for each saved selection."""
    lines = read_clean_order_lines(spark, data_dir)
    return overview.sales_by(lines, read_saved_selections(spark, data_dir), "region")


def top_products_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales, including ties."""
    return dashboard.top_products_ties(read_clean_order_lines(spark, data_dir))


def top_products_per_region_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by sales per region, including ties."""
    return dashboard.top_products_per_region_ties(
        read_clean_order_lines(spark, data_dir)
    )


def best_month_per_category_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's highest-sales month, including ties."""
    return dashboard.best_month_per_category_ties(
        read_clean_order_lines(spark, data_dir)
    )


def subcategory_growth_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-category's sales growth, reporting a year without sales as null."""
    return dashboard.subcategory_growth_nulls(read_clean_order_lines(spark, data_dir))


def profit_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per sub-category."""
    return dashboard.profit_by_subcategory(read_clean_order_lines(spark, data_dir))


def month_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sales with months as rows and years as columns."""
    return dashboard.month_year_matrix(read_clean_order_lines(spark, data_dir))


def ship_mode_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per ship mode."""
    return dashboard.ship_mode_performance(read_clean_order_lines(spark, data_dir))


def discount_profit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (discount, profit) scatter plot points per category."""
    return dashboard.discount_profit_points(read_clean_order_lines(spark, data_dir))


def discount_profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total discount and total profit as one scatter plot point per category."""
    return dashboard.discount_profit_by_category(
        read_clean_order_lines(spark, data_dir)
    )


def segment_ship_mode_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sales with segments as rows and ship modes as columns."""
    return dashboard.segment_ship_mode_matrix(read_clean_order_lines(spark, data_dir))


def matrix_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by segment and ship mode in long format, with subtotals and a grand total."""
    return dashboard.matrix_totals(read_clean_order_lines(spark, data_dir))
