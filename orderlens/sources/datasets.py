"""Load datasets with explicit schemas from ``<data_dir>/<name>.parquet`` or from Python rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens import schema
from orderlens.operators.slicers import Selection

SCHEMAS = {
    "order_lines": schema.LINE_SCHEMA,
    "order_extract": schema.EXTRACT_SCHEMA,
    "order_feed": schema.MESSAGE_SCHEMA,
    "order_changes": schema.CHANGE_SCHEMA,
    "slicer_sets": schema.SELECTION_SCHEMA,
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], row_schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow so that the planner knows its size."""
    struct_type = (
        StructType.fromDDL(row_schema) if isinstance(row_schema, str) else row_schema
    )
    column_values = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(column_values), struct_type)


def create_selections_df(spark: SparkSession, *selections: Selection) -> DataFrame:
    """Create a DataFrame of saved selections, with ``selection_id`` starting at 1."""
    rows = [
        (
            selection_id,
            list(selection.order_years),
            list(selection.regions),
            list(selection.categories),
        )
        for selection_id, selection in enumerate(selections, start=1)
    ]
    return create_small_df(spark, rows, schema.SELECTION_SCHEMA)
