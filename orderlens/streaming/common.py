"""Shared streaming helpers: the file source, exact deduplication and query startup."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from orderlens.scratch import is_local_mode

# By default Spark skips files over a week older than the newest it has seen. Accept any age.
UNLIMITED_FILE_AGE = "36500d"

# State holds one key per message or line, so store it on disk and use changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving under ``path`` as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    No watermark is used, since it would drop late rows or let late duplicates through. Streaming
    deduplication has no partial aggregation step, so rows are first deduplicated within each Arrow
    batch; otherwise all duplicates of a hot key would be shuffled to one task. Only the key columns
    are sent to Python.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(key: pa.Array) -> pa.Array:
        indexed_keys = pa.Table.from_struct_array(key).append_column(
            "row", [np.arange(len(key))]
        )
        first_rows = indexed_keys.group_by(
            indexed_keys.column_names[:-1], use_threads=False
        ).aggregate([("row", "min")])
        is_first = np.zeros(len(key), bool)
        is_first[first_rows["row_min"].to_numpy()] = True
        return pa.array(is_first)

    prefiltered_df = stream_df.filter(
        is_first_in_batch.asNondeterministic()(struct(*keys))
    )
    return prefiltered_df.dropDuplicates(list(keys))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None,
    table: str | None = None,
) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint``, appending to ``table`` if one is given.

    ``trigger_interval`` is a processing-time interval such as ``"1 minute"``. With ``None``, the
    query processes all available data and stops. Configs already set on the session take precedence.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    default_conf = dict(_STATE_STORE_CONFIG)
    if is_local_mode(spark):
        # A stream has one state store per shuffle partition and cannot coalesce the default 200.
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in default_conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, default_conf[key])
    try:
        return writer.toTable(table, format="parquet") if table else writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
