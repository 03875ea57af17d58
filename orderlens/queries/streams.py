"""Queries that run a streaming job in a temporary database until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlens.jobs.load import write_order_lines
from orderlens.operators.cleaning import cast_derived_amounts
from orderlens.schema import AMOUNT
from orderlens.scratch import Scratch
from orderlens.sources import tables
from orderlens.sources.datasets import SCHEMAS, dataset_path, read_dataset
from orderlens.streaming import corrections, feed
from orderlens.streaming.common import await_all, read_parquet_stream


def stream_load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order feed into a clean table and return it, with one row per message."""
    return cast_derived_amounts(
        _run_stream_job(spark, data_dir, feed.load_feed), AMOUNT
    )


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and sales per order month, updated incrementally from the feed."""
    return _run_stream_job(spark, data_dir, feed.monthly_trend)


def stream_measures_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine measures per region, updated incrementally from the feed."""
    return _run_stream_job(spark, data_dir, feed.measures_by_region)


def stream_top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by sales per region, updated incrementally from the feed."""
    return _run_stream_job(spark, data_dir, feed.top_products_per_region)


def stream_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed metrics aggregated by the day each message was sent."""
    return _run_stream_job(spark, data_dir, feed.daily_arrivals)


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CDC stream into the raw order history and return the resulting table."""
    temp_database = tables.create_temp_database(spark)
    table = f"{temp_database}.order_lines"
    write_order_lines(read_dataset(spark, data_dir, "order_lines"), table)
    changes_df = _read_dataset_stream(spark, data_dir, "order_changes")
    checkpoint = Scratch(spark).new_path("checkpoint")
    await_all(
        corrections.start_cdc_merge(
            changes_df, table, f"{temp_database}.rejected_changes", checkpoint
        )
    )
    return tables.read_table(spark, table)


def _read_dataset_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, dataset_path(data_dir, name), SCHEMAS[name])


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, str, str], StreamingQuery],
) -> DataFrame:
    table = f"{tables.create_temp_database(spark)}.{job.__name__}"
    checkpoint = Scratch(spark).new_path("checkpoint")
    job(
        _read_dataset_stream(spark, data_dir, "order_feed"), table, checkpoint
    ).awaitTermination()
    return tables.read_table(spark, table)
