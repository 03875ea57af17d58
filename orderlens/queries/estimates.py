"""Approximate aggregations, samples and ML models over the order history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlens.models import discounts, forecast, segments, ship_modes
from orderlens.operators.cleaning import with_pricing
from orderlens.plans import estimates
from orderlens.queries.inputs import read_clean_order_lines
from orderlens.sources import tables
from orderlens.sources.datasets import dataset_path, read_dataset
from orderlens.sources.folders import file_based_row_id


def approx_orders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an order sketch per region and month, then roll the sketches up into estimated totals."""
    table = f"{tables.create_temp_database(spark)}.order_sketches"
    tables.replace_table(
        estimates.build_order_sketches(read_clean_order_lines(spark, data_dir)), table
    )
    return estimates.roll_up_order_sketches(tables.read_table(spark, table))


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of profit per category and discount band."""
    return estimates.estimate_profit_quantiles(read_clean_order_lines(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that account for at least 0.2 percent of gross sales."""
    return estimates.find_heavy_hitter_products(read_clean_order_lines(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of 1,000 order lines per category."""
    lines_df = read_dataset(spark, data_dir, "order_lines")
    lines_df = lines_df.withColumn(
        "line_id", file_based_row_id(spark, dataset_path(data_dir, "order_lines"))
    )
    return estimates.scatter_sample(with_pricing(lines_df), col("line_id"))


def discount_profit_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of line profit on discount percent for each sub-category."""
    return discounts.fit_profit_regression(read_clean_order_lines(spark, data_dir))


def loss_risk_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the probability of a loss as a function of the discount for each sub-category."""
    return discounts.fit_loss_risk_model(read_clean_order_lines(spark, data_dir))


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four segments by sales and margin."""
    return segments.cluster_products(read_clean_order_lines(spark, data_dir))


def ship_mode_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ship mode for lines where it is missing and for lines in the holdout months."""
    return ship_modes.impute_ship_modes(read_clean_order_lines(spark, data_dir))


def ship_mode_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy of ship mode predictions on the holdout set, per segment."""
    return ship_modes.compute_holdout_accuracy(ship_mode_imputation(spark, data_dir))


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual sales per category for Q4 2023."""
    return forecast.forecast_sales(read_clean_order_lines(spark, data_dir))
