"""The nine business reports over the order history."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import reports
from orderlens.queries.inputs import read_clean_order_lines


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales."""
    return reports.top_products(read_clean_order_lines(spark, data_dir))


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by sales in each region, with their rank."""
    return reports.top_products_per_region(read_clean_order_lines(spark, data_dir))


def monthly_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per calendar month, with one column each for 2022 and 2023."""
    return reports.monthly_sales_by_year(read_clean_order_lines(spark, data_dir))


def best_month_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the highest sales for each category."""
    return reports.best_month_per_category(read_clean_order_lines(spark, data_dir))


def subcategory_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in sales from 2022 to 2023 for each sub-category."""
    return reports.subcategory_growth(read_clean_order_lines(spark, data_dir))


def profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit margin percentage per category and sub-category."""
    return reports.profit_margin(read_clean_order_lines(spark, data_dir))


def discount_band_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, average profit and total profit per discount band."""
    return reports.discount_band_profit(read_clean_order_lines(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by sales, with their profit and order count."""
    return reports.top_states(read_clean_order_lines(spark, data_dir))


def segment_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per customer segment and ship mode."""
    return reports.segment_ship_mode(read_clean_order_lines(spark, data_dir))
