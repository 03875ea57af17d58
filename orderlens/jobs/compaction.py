"""Compact a continuously loaded order table to limit the buildup of small files and partitions.

Compaction is size-tiered. Each run merges the batches written since the previous run, and includes
an older compacted part only if it is below the target file size or less than twice the size of the
data being merged. Part sizes therefore at least double with age, so the part count and write
amplification grow logarithmically with table size rather than with the number of batches.

The stream can keep running during compaction. If two compactions overlap, the later one discards
its staged files and retries against the other's result.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, element_at, spark_partition_id, split, xxhash64

from orderlens.jobs.load import file_status_table_name
from orderlens.scratch import OwnedDirRegistry
from orderlens.sources import loaded_parts, tables
from orderlens.sources.locks import ConcurrentWriteError, retry_on_conflict

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 << 20

# Rows take about 20x their on-disk size while being sorted, so this is roughly 100 MB per task.
ROWS_PER_SORT = 250_000


@dataclass(frozen=True)
class Layout:
    """Storage statistics: catalog partition count, data file count and size in bytes."""

    partitions: int = 0
    files: int = 0
    size: int = 0

    def __add__(self, other: "Layout") -> "Layout":
        partitions = self.partitions + other.partitions
        return Layout(partitions, self.files + other.files, self.size + other.size)


@dataclass(frozen=True)
class CompactionResult:
    """Compaction metrics for the order table. Folder counts also cover its file status table.

    ``folders_left`` counts unreferenced folders that were not deleted because another run wrote them.
    """

    before: Layout
    after: Layout
    rows_rewritten: int
    folders_freed: int
    folders_left: int


def compact_orders(
    spark: SparkSession,
    table: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    own: OwnedDirRegistry | None = None,
) -> CompactionResult:
    """Compact the order ``table`` and its file status table.

    Source exports are not re-read. Each output file holds a date range in sorted runs, so Parquet
    can skip files and pages by date. New files become visible only after their row count matches
    the old files, and a compaction interrupted before then changes nothing. Replaced folders written
    by this run are released to ``own``, which deletes them; ``tables.list_unreferenced_folders``
    lists the rest for a retention job.
    """
    own = own or OwnedDirRegistry(spark)
    status_result, orders_result = [
        retry_on_conflict(
            partial(_compact_table, spark, name, order, target_file_bytes, own)
        )
        for name, order in [
            (file_status_table_name(table), "file_name"),
            (table, "order_date"),
        ]
    ]
    result = replace(
        orders_result,
        folders_freed=orders_result.folders_freed + status_result.folders_freed,
        folders_left=orders_result.folders_left + status_result.folders_left,
    )
    log.info("Compacted %s: %s", table, result)
    return result


def _compact_table(
    spark: SparkSession, table: str, order: str, target: int, own: OwnedDirRegistry
) -> CompactionResult:
    parts = loaded_parts.get_current_parts(spark, table)
    layouts = _get_file_layouts(spark, parts.folders(parts.writes))

    def sum_layouts(write_ids: Sequence[str]) -> Layout:
        return sum((layouts[write_id] for write_id in write_ids), Layout())

    retained = [*parts.compacted]
    to_merge = [*parts.batches]
    rows_rewritten = 0
    new_layout = Layout()
    if to_merge:
        while retained and layouts[retained[-1]].size < max(
            target, 2 * sum_layouts(to_merge).size
        ):
            to_merge.append(retained.pop())
        source_df = parts.read(to_merge)
        backing_table = loaded_parts.get_backing_table(table)
        staged, new_layout = _stage_compacted_files(
            source_df, backing_table, order, sum_layouts(to_merge).size, target, own
        )
        try:
            loaded_parts.replace(parts, retained, staged.folder)
        except ConcurrentWriteError:
            own.release([staged.folder])
            raise
        rows_rewritten = staged.row_count
    unreferenced_folders = parts.folders(loaded_parts.forget_hidden(spark, table))
    unowned_count = sum(folder not in own for folder in unreferenced_folders)
    before = sum_layouts(parts.writes)
    after = sum_layouts(retained) + new_layout
    return CompactionResult(
        before, after, rows_rewritten, own.release(unreferenced_folders), unowned_count
    )


def _stage_compacted_files(
    df: DataFrame, table: str, order: str, size: int, target: int, own: OwnedDirRegistry
) -> tuple[tables.StagedWrite, Layout]:
    """Stage ``df``, currently ``size`` bytes on disk, as files of about ``target`` bytes each.

    Tiny Parquet files are mostly footer, so ``size`` can greatly overestimate the data volume. If
    the write produces at least twice as many files as needed, it is redone with the measured size.
    """
    row_count = df.count()
    partitioned_df = _in_files(df, order, max(math.ceil(size / target), 1), row_count)
    staged = tables.stage(partitioned_df, table, expected_rows=row_count)
    own.add(staged.folder)
    (staged_layout,) = _get_file_layouts(df.sparkSession, [staged.folder]).values()
    if staged_layout.files < 2 * math.ceil(staged_layout.size / target):
        return staged, staged_layout
    own.release([staged.folder])
    return _stage_compacted_files(df, table, order, staged_layout.size, target, own)


def _in_files(df: DataFrame, order: str, num_files: int, row_count: int) -> DataFrame:
    """Range-partition ``df`` by ``order`` into ``num_files`` evenly sized partitions.

    Rows are salted with a hash of their storage location, so skewed values are split too.

    A large file has too many rows for one task to sort. Its range is split into runs that are
    sorted in parallel, and the write task only streams them through in arrival order.
    """
    runs_per_file = max(math.ceil(row_count / num_files / ROWS_PER_SORT), 1)
    salt = xxhash64("_metadata.file_path", "_metadata.row_index")
    partitioned_df = df.withColumn("place", salt).repartitionByRange(
        num_files * runs_per_file, order, "place"
    )
    sorted_df = partitioned_df.drop("place").sortWithinPartitions(order)
    if runs_per_file == 1:
        return sorted_df
    file_index = (spark_partition_id() / runs_per_file).cast("int")
    return (
        sorted_df.withColumn("file_no", file_index)
        .repartitionById(num_files, "file_no")
        .drop("file_no")
    )


def _get_file_layouts(spark: SparkSession, folders: Sequence[str]) -> dict[str, Layout]:
    """Return the layout for each write ID, using only the file listing."""
    if not folders:
        return {}
    write_id_col = element_at(split("path", "/"), -2)
    files_by_write = (
        spark.read.format("binaryFile").load(list(folders)).groupBy(write_id_col)
    )
    file_stats = files_by_write.agg(count("*"), F.sum("length")).collect()
    return {
        write_id: Layout(1, file_count, size)
        for write_id, file_count, size in file_stats
    }
