"""Ingest CSV exports as they arrive in a folder, loading each file atomically and exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.functions.money import total_profit, total_sales
from orderlens.jobs.compaction import TARGET_FILE_BYTES, compact_orders
from orderlens.jobs.load import validate_exports, file_status_table_name
from orderlens.plans.export_checks import STATUS_SCHEMA
from orderlens.schema import CLEAN_SCHEMA
from orderlens.scratch import OwnedDirRegistry, Scratch
from orderlens.sources import loaded_parts, tables
from orderlens.sources.catalog import TableClaim
from orderlens.sources.folders import SourceFolder, file_name
from orderlens.streaming.common import UNLIMITED_FILE_AGE, start

COMPACT_EVERY = 100

_STORED_SCHEMA = StructType([StructField("file_name", StringType()), *CLEAN_SCHEMA])


def ingest_exports(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    trigger_interval: str | None = None,
    files_per_batch: int = 1000,
    compact_every: int = COMPACT_EVERY,
    target_file_bytes: int = TARGET_FILE_BYTES,
    own: OwnedDirRegistry | None = None,
    take_over: bool = False,
) -> StreamingQuery:
    """Watch ``folder`` and append each new file's cleaned lines and file name to ``table``.

    Files must be complete when they appear. Each is recorded in ``<table>_files``, with a reason if
    rejected. Spark's file source does not report hidden or zero-byte files, so these are picked up
    from a directory listing in the next micro-batch. The stream carries only file names and the
    batch loader reads the contents, so a large file is still split across the cluster. Appends are
    keyed by batch ID, which ties both tables to this ``checkpoint``.

    Both tables are compacted every ``compact_every`` batches; pass 0 to leave that to another job.
    Directories written by the stream are registered in ``own`` so that a compaction in the same run
    can delete them, by default once they have been unused for an hour.
    """
    source_folder = SourceFolder(spark, folder)
    status_table = file_status_table_name(table)
    own = own or OwnedDirRegistry(spark, grace_seconds=3600)
    TableClaim(
        spark,
        loaded_parts.get_required_roles(table)
        | loaded_parts.get_required_roles(status_table),
        take_over,
    ).make_room()
    loaded_parts.create_compacted_table(spark, table, _STORED_SCHEMA)
    loaded_parts.create_compacted_table(
        spark, status_table, StructType.fromDDL(STATUS_SCHEMA)
    )

    def append_batch(
        df: DataFrame, target_table: str, batch_id: int, expected_rows: int
    ) -> None:
        own.add(
            tables.append_once(
                df,
                loaded_parts.get_backing_table(target_table),
                batch_id,
                expected_rows,
            ).folder
        )

    def load_batch(new_files_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            recorded_df = tables.read_table(spark, status_table).filter(
                "data_records = 0"
            )
            recorded_df = recorded_df.select(col("file_name").alias("known"))
            unreported_df = source_folder.listing(scratch).filter(
                "is_hidden OR size = 0"
            )
            unreported_df = unreported_df.join(
                recorded_df, file_name() == recorded_df.known, "left_anti"
            )
            # Spark lists a batch's files twice if any file name contains a glob character.
            files_df = scratch.keep(
                scratch.keep(new_files_df).union(unreported_df).distinct()
            )
            if file_count := files_df.count():
                validated = validate_exports(spark, folder, scratch, only=files_df)
                append_batch(
                    validated.lines, table, batch_id, validated.summary.rows_loaded
                )
                append_batch(validated.statuses, status_table, batch_id, file_count)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_orders(spark, table, target_file_bytes, own)

    new_files_df = source_folder.arrivals(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return start(
        spark,
        new_files_df.writeStream.foreachBatch(load_batch),
        checkpoint,
        trigger_interval,
    )


def totals_by_file(lines_df: DataFrame) -> DataFrame:
    """Return the loaded row count, total sales and total profit for each source file."""
    rows_loaded = count("*").alias("rows_loaded")
    return lines_df.groupBy("file_name").agg(rows_loaded, total_sales(), total_profit())
