"""Read the header of each CSV export without scanning the whole file."""

import codecs
from collections.abc import Iterator
from functools import reduce
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from orderlens.scratch import Scratch
from orderlens.sources.exports import first_records, header_cells, is_unsplittable
from orderlens.sources.folders import SourceFolder, file_name
from orderlens.sources.walking import is_readable_by_executors

HEAD_BYTES = 1 << 12

_BYTES_PER_LINE = 512
_SCANS_PER_JOB = 100


def read_headers(spark: SparkSession, location: str) -> DataFrame:
    """Return each file's ``file_name`` and ``header`` cells. Hidden files have no header cells.

    Tasks read only the first lines of each file, so on any storage system the cost scales with the
    number of files rather than their size. In the rare case that the first record does not end
    within a few kilobytes, the file is read again with a byte limit 32 times larger on each retry.
    """
    folder = SourceFolder(spark, location)
    scratch = Scratch(spark)
    header_dfs = []
    pending_df = folder.listing(scratch)
    byte_limit = HEAD_BYTES
    while True:
        lines_df = _read_first_lines(
            folder, pending_df.filter("size > 0 AND NOT is_hidden"), byte_limit, scratch
        )
        first_records_df = first_records(lines_df.filter("text IS NOT NULL"), scratch)
        truncated_df = lines_df.filter("text IS NULL").select(
            "file_key", lit(True).alias("goes_on")
        )
        files_df = scratch.keep(
            pending_df.join(first_records_df, "file_key", "left").join(
                truncated_df, "file_key", "left"
            )
        )
        is_resolved = expr("unclosed <=> false OR goes_on IS NULL")
        header_dfs.append(
            files_df.filter(is_resolved).select(file_name(), header_cells())
        )
        pending_df = files_df.filter(~is_resolved).select(pending_df.columns)
        byte_limit = 32 * byte_limit
        if pending_df.isEmpty():
            return reduce(DataFrame.union, header_dfs)


def _read_first_lines(
    folder: SourceFolder, files_df: DataFrame, byte_limit: int, scratch: Scratch
) -> DataFrame:
    """Read about ``byte_limit`` bytes of complete lines per file. A null line marks possible truncation."""
    is_readable_gzip = col("file_key").endswith(".gz") & lit(
        is_readable_by_executors(folder.uri)
    )
    head_dfs = [
        _read_uncompressed_heads(
            folder, files_df.filter(~is_unsplittable()), byte_limit, scratch
        ),
        _read_gzip_heads(folder, files_df.filter(is_readable_gzip), byte_limit),
        *_read_compressed_heads(
            folder,
            files_df.filter(is_unsplittable() & ~is_readable_gzip),
            byte_limit,
            scratch,
        ),
    ]
    return scratch.keep(reduce(DataFrame.union, head_dfs))


def _read_uncompressed_heads(
    folder: SourceFolder, files_df: DataFrame, byte_limit: int, scratch: Scratch
) -> DataFrame:
    """Read with Spark's built-in reader, capping each file's reported size at ``byte_limit``."""
    lines_df = folder.lines(
        files_df.withColumn("size", least("size", lit(byte_limit))), scratch
    )
    lines_df = lines_df.select(folder.key(), "_metadata.file_block_start", "value")
    truncated_df = files_df.filter(col("size") > byte_limit).selectExpr(
        "file_key", "0L", "NULL"
    )
    return _with_line_position(lines_df.union(truncated_df))


def _read_gzip_heads(
    folder: SourceFolder, files_df: DataFrame, byte_limit: int
) -> DataFrame:
    """Open gzip files with PyArrow on the executors, since Spark would decompress them in full."""
    uri = folder.uri

    def decompress_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
        for key in (key for batch in batches for key in batch["file_key"].to_pylist()):
            with file_system.open_input_stream(f"{root}/{unquote(key)}") as file:
                head = file.read(byte_limit)
            *complete_lines, last_line = head.removeprefix(codecs.BOM_UTF8).split(b"\n")
            lines = pa.array(
                [*complete_lines, last_line if len(head) < byte_limit else None],
                pa.binary(),
            )
            yield pa.record_batch({"file_key": [key] * len(lines), "text": lines})

    repartitioned_df = files_df.repartition(
        folder.spark.sparkContext.defaultParallelism
    )
    lines_df = repartitioned_df.mapInArrow(
        decompress_heads, "file_key STRING, text BINARY"
    )
    return _with_line_position(
        lines_df.selectExpr("file_key", "0L", "CAST(text AS STRING)")
    )


def _read_compressed_heads(
    folder: SourceFolder, files_df: DataFrame, byte_limit: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Scan each remaining compressed file separately so that a limit can stop the read early."""
    max_lines = byte_limit // _BYTES_PER_LINE

    def scan_file(key: str) -> DataFrame:
        lines_df = folder.spark.read.text(folder.path_of(key), lineSep="\n").limit(
            max_lines + 1
        )
        numbered_df = _with_line_position(
            lines_df.select(lit(key), expr("0L"), "value")
        )
        return numbered_df.withColumn(
            "text", when(col("position") < max_lines, col("text"))
        )

    for keys in batched(
        (file.file_key for file in files_df.toLocalIterator()), _SCANS_PER_JOB
    ):
        yield scratch.keep(reduce(DataFrame.union, map(scan_file, keys)))


def _with_line_position(lines_df: DataFrame) -> DataFrame:
    position = monotonically_increasing_id() % (1 << 33)
    return lines_df.toDF("file_key", "split", "text").withColumn("position", position)
