"""Individual cleaning steps and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.dates import order_year_month
from orderlens.functions.money import discount_band_label
from orderlens.operators import cleaning, validation
from orderlens.plans import quality
from orderlens.queries.inputs import read_raw_extract
from orderlens.schema import AMOUNT, COLUMN_NAMES, DERIVED_COLUMN_NAMES, NULL_VALUES
from orderlens.sources.datasets import read_dataset


def null_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all missing-value placeholders with null in every column of the raw extract."""
    return cleaning.placeholders_to_null(
        read_raw_extract(spark, data_dir), COLUMN_NAMES, NULL_VALUES
    )


def null_placeholders_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the order system's two placeholders with null in the raw ``ship_mode`` only."""
    return cleaning.placeholders_to_null(
        read_raw_extract(spark, data_dir), ["ship_mode"]
    )


def cast_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw rows to the target schema, nulling invalid values and counting them per row."""
    return validation.cast_cells(read_raw_extract(spark, data_dir))


def validate_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw value that would fail a load, with the failure reason."""
    return validation.list_validation_errors(read_raw_extract(spark, data_dir))


def placeholder_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each missing-value placeholder per column."""
    return quality.count_placeholders(read_raw_extract(spark, data_dir))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, missing and distinct counts and the maximum length per batch and column."""
    return quality.profile_deliveries(read_dataset(spark, data_dir, "order_extract"))


def derive_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's discount, sale price, profit and discount band, with the input columns."""
    priced_lines = cleaning.with_pricing(read_dataset(spark, data_dir, "order_lines"))
    priced_lines = cleaning.cast_derived_amounts(priced_lines, AMOUNT)
    input_columns = ["cost_price", "list_price", "discount_percent"]
    return priced_lines.select(
        "order_id",
        "product_id",
        *input_columns,
        *DERIVED_COLUMN_NAMES,
        discount_band_label()
    )


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's year, month number, month name and year-month label."""
    lines = read_dataset(spark, data_dir, "order_lines")
    lines = lines.select("order_id", "product_id", "order_date")
    return cleaning.with_calendar(lines).select("*", order_year_month())


def repeated_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order lines with their occurrence counts."""
    return quality.find_duplicate_lines(read_dataset(spark, data_dir, "order_lines"))
