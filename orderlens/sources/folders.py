"""List and read export directories. Listings include the files that Spark's readers skip."""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    replace,
    struct,
    substr,
    to_json,
    url_decode,
    xxhash64,
)

from orderlens.scratch import Scratch, resolve_hadoop_path
from orderlens.sources import walking
from orderlens.sources.datasets import create_small_df

LISTING_SCHEMA = "file_key STRING, size LONG, is_hidden BOOLEAN"

_BINARY_SCHEMA = "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
_IGNORE_MANIFESTS_CONFIG_KEY = "spark.sql.streaming.fileStreamSink.ignoreMetadata"

# Fields of a file sink manifest entry other than its path and size.
_MANIFEST_FIELDS = {
    "isDir": False,
    "modificationTime": 0,
    "blockReplication": 1,
    "blockSize": 0,
    "action": "add",
}


class SourceFolder:
    """An input location: either a directory, read recursively, or a single file.

    Each file is identified by its ``file_key``, the URL-encoded path relative to the directory. A
    *listing* is a DataFrame of ``file_key``, ``size`` and ``is_hidden``. As in Spark, files whose
    names start with ``_`` or ``.`` are hidden and never loaded.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._location = _escape_glob(location)
        file_system, path = resolve_hadoop_path(spark, location)
        if not file_system.exists(path):
            raise FileNotFoundError(location)
        self._status = file_system.getFileStatus(path)
        root = file_system.makeQualified(
            path if self._status.isDirectory() else path.getParent()
        )
        uri = resolve_hadoop_path(spark, root.toString())[1].toUri()
        self._prefix = uri.toString().rstrip("/") + "/"
        self.uri = uri.toASCIIString()

    def listing(self, scratch: Scratch, hiding: bool = True) -> DataFrame:
        """Return a snapshot listing of all files. If ``hiding`` is false, none is marked hidden."""
        if self._status.isDirectory():
            return walking.list_files_recursive(self.spark, self.uri, scratch, hiding)
        name = self._status.getPath().getName()
        row = (
            walking.encode_file_key(name),
            self._status.getLen(),
            hiding and walking.is_hidden(name),
        )
        return create_small_df(self.spark, [row], LISTING_SCHEMA)

    def lines(self, listing_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Read the text lines that start within the first ``size`` bytes of each listed file."""
        reader = self.spark.read.schema("value STRING")
        return reader.text(
            self._manifest(listing_df, scratch), lineSep="\n", recursiveFileLookup=True
        )

    def contents(self, listing_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Read each listed file as a single row using the ``binaryFile`` source."""
        reader = self.spark.read.format("binaryFile").schema(_BINARY_SCHEMA)
        return reader.load(
            self._manifest(listing_df, scratch), recursiveFileLookup=True
        )

    def _manifest(self, listing_df: DataFrame, scratch: Scratch) -> str:
        """Write a manifest of the listed non-hidden, non-empty files and return the path to read.

        Given a directory, Spark would list it again on the driver, and given file paths it would
        look up each one. A manifest in the streaming file sink format avoids both, since Spark does
        not verify its entries. It also pins the set of files across scans, even if new ones arrive.
        """
        if self.spark.conf.get(_IGNORE_MANIFESTS_CONFIG_KEY).lower() == "true":
            raise RuntimeError(
                f"Exports cannot be read while {_IGNORE_MANIFESTS_CONFIG_KEY} is set."
            )
        path = concat(lit(self._prefix), "file_key").alias("path")
        constant_fields = (
            lit(value).alias(name) for name, value in _MANIFEST_FIELDS.items()
        )
        entry_json = to_json(struct(path, "size", *constant_fields))
        entries_df = listing_df.filter("size > 0 AND NOT is_hidden").select(
            entry_json.alias("line")
        )
        # The version header must be the first line; it sorts before the JSON entries.
        manifest_df = entries_df.union(self.spark.sql("SELECT 'v1'")).coalesce(1)
        manifest_dir = scratch.new_path("manifest")
        writer = manifest_df.sortWithinPartitions("line").write.option(
            "maxRecordsPerFile", 0
        )
        writer.text(f"{manifest_dir}/_spark_metadata", compression="none")
        file_system, metadata_dir = resolve_hadoop_path(
            self.spark, f"{manifest_dir}/_spark_metadata"
        )
        (part_file,) = (
            status.getPath()
            for status in file_system.listStatus(metadata_dir)
            if _is_part_file(status)
        )
        if not file_system.rename(part_file, metadata_dir.suffix("/0")):
            raise OSError(f"The manifest in {manifest_dir} cannot be renamed.")
        return manifest_dir

    def arrivals(self, **options: object) -> DataFrame:
        """Return a streaming listing with one row per non-hidden, non-empty file."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_SCHEMA)
        files_df = reader.load(self._location, recursiveFileLookup=True, **options)
        return files_df.select(
            self.key(), files_df.length.alias("size"), lit(False).alias("is_hidden")
        )

    def path_of(self, file_key: str) -> str:
        """Return the file's decoded, glob-escaped path, as Spark's readers expect it."""
        return _escape_glob(unquote(self._prefix + file_key))

    def key(self) -> Column:
        """Return a column with the ``file_key`` of each row's source file.

        The path is sliced as binary, since a string slice would recount its characters on every row.
        """
        path = col("_metadata.file_path").cast("binary")
        start = len(self._prefix.encode()) + 1
        return substr(path, lit(start)).cast("string").alias("file_key")


def file_based_row_id(spark: SparkSession, location: str) -> Column:
    """Return a row ID for a Parquet table, hashed from the relative file path and the row index.

    The file name alone is not unique, because Spark reuses names across partition directories.
    """
    return xxhash64(SourceFolder(spark, location).key(), "_metadata.row_index")


def file_name() -> Column:
    """URL-decode ``file_key``, preserving plus signs that ``url_decode`` would turn into spaces."""
    return url_decode(replace("file_key", lit("+"), lit("%2B"))).alias("file_name")


def _is_part_file(status) -> bool:
    return status.getPath().getName().startswith("part-")


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
