"""Input readers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.cleaning import clean_lines
from orderlens.sources.datasets import read_dataset


def read_clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order history with the clean table's columns. Spark prunes any that are unused."""
    return clean_lines(read_dataset(spark, data_dir, "order_lines"))


def read_raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported rows as unparsed strings, keyed by ``row_id``."""
    return read_dataset(spark, data_dir, "order_extract").drop("batch_id")


def read_saved_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "slicer_sets")
