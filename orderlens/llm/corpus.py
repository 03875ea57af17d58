"""DataFrame helpers shared by the corpus operators."""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from orderlens.scratch import Scratch

# Broadcast threshold in rows times columns: about 20 MB as a hash table of numbers or short strings.
BROADCAST_VALUES = 400_000

# Applied while materializing: delete shuffle files after the write, and cap Arrow batches sent to
# Python at 6 MB. Spark's default of 10,000 rows would be held several times in both the JVM and Python.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "6000000",
}

# Maps each live DataFrame returned by ``documents`` to its unique key column.
_unique_keys: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def documents(df: DataFrame, *columns: str, key: str = "doc_id") -> DataFrame:
    """Select ``key`` and ``columns``, deduplicated by key.

    Rows with a null key are dropped. Among duplicates, the greatest row ordered by ``columns`` is
    kept. The duplicate check shuffles only the keys, and is skipped if ``df`` was itself returned
    by this function: pass that result to several operators to check only once.
    """
    docs_df = df.select(col(key).cast("long"), *columns).filter(col(key).isNotNull())
    if (
        _unique_keys.get(df) != key
        and docs_df.groupBy(key).count().filter("count > 1").count()
    ):
        deduplicated_df = docs_df.groupBy(key).agg(F.max(struct(*columns)).alias("row"))
        docs_df = deduplicated_df.select(key, "row.*")
    _unique_keys[docs_df] = key
    return docs_df


def text_as_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name and treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias(column)


def select_document_bytes(df: DataFrame) -> DataFrame:
    return documents(df, "text").select("doc_id", text_as_bytes())


def get_row_positions(df: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the zero-based ``position`` of its first row in input order.

    Input order is by file name, or by partition if there are no files. Rows are numbered locally
    within each input split, and only the split sizes are summed in a single partition.
    """
    split_columns = {
        "file": input_file_name(),
        "start": input_file_block_start(),
        "task": spark_partition_id(),
    }
    ids_df = df.select(
        col("doc_id").cast("long"), monotonically_increasing_id().alias("row")
    )
    ids_df = materialize(ids_df.withColumns(split_columns))
    sizes_df = ids_df.groupBy(*split_columns).agg(
        count("*").alias("size"), F.max("row").alias("last")
    )
    cumulative_size = F.sum("size").over(Window.orderBy(length("file"), *split_columns))
    offsets_df = materialize(
        sizes_df.select(
            *split_columns, (cumulative_size - 1 - col("last")).alias("shift")
        )
    )
    position = F.min(col("row") + col("shift")).alias("position")
    return materialize(
        ids_df.join(offsets_df, list(split_columns)).groupBy("doc_id").agg(position)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. Expects a materialized table without document text."""
    is_small = df.count() * len(df.columns) <= BROADCAST_VALUES
    return broadcast(df) if is_small else df


def materialize(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Write ``df`` to the shared scratch directory, limiting disk and memory use, and read it back."""
    conf = df.sparkSession.conf
    previous_settings = {name: conf.get(name, None) for name in WRITE_SETTINGS}
    for name, value in WRITE_SETTINGS.items():
        conf.set(name, value)
    try:
        return (scratch or Scratch(df.sparkSession)).keep(df)
    finally:
        for name, value in previous_settings.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
