"""Detailed analyses by product, geography, month and discount."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import baskets, breakdowns, products
from orderlens.queries.inputs import read_clean_order_lines


def top_products_per_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by sales per state and month."""
    return products.top_products_per_state_month(
        read_clean_order_lines(spark, data_dir)
    )


def product_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's year-over-year growth and highest-sales month."""
    return products.product_growth(read_clean_order_lines(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by sales and compute their cumulative share of revenue."""
    return products.product_revenue_pareto(read_clean_order_lines(spark, data_dir))


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with negative total profit, flagging losses caused by discounts."""
    return products.loss_making_products(read_clean_order_lines(spark, data_dir))


def geography_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by region, state and city, with each row's share of its parent level."""
    return breakdowns.geography_drilldown(read_clean_order_lines(spark, data_dir))


def top_states_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by sales, ignoring case and trailing spaces in state names."""
    return breakdowns.top_states_collated(read_clean_order_lines(spark, data_dir))


def discount_band_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, loss-making line count and margin per sub-category and discount band."""
    return breakdowns.discount_band_by_subcategory(
        read_clean_order_lines(spark, data_dir)
    )


def monthly_change_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly sales month over month and year over year."""
    return breakdowns.monthly_change_by_category(
        read_clean_order_lines(spark, data_dir)
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines to one row per order."""
    return breakdowns.order_totals(read_clean_order_lines(spark, data_dir))


def quantity_weighted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-unit and quantity-weighted sales and profit."""
    return breakdowns.quantity_weighted_sales(read_clean_order_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders and at least 0.01% of orders."""
    return baskets.find_frequent_pairs(read_clean_order_lines(spark, data_dir))
