"""Materialize intermediate results on shared storage so that they survive executor loss."""

import math
import tempfile
import time
import uuid
from collections.abc import Iterable
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_NO_STATISTICS_OPTIONS = {
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}


def make_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='orderlens-')}"


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using the session's config."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


class Scratch:
    """A unique scratch directory under the shared directory.

    When used as a context manager, it deletes the directory on exit. Otherwise the directory is
    left in place, because the DataFrames returned by ``keep`` read from it on every action.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = f"{get_shared_dir(spark)}/{make_unique_name('orderlens')}"

    def new_path(self, prefix: str) -> str:
        return f"{self._folder}/{make_unique_name(prefix)}"

    def keep(
        self,
        df: DataFrame,
        max_records_per_file: int | None = None,
        statistics: bool = True,
    ) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back.

        This truncates the lineage and gives the planner the actual data size, so a later join
        broadcasts the result if it is under the session's broadcast threshold and shuffles if not.
        Disable Parquet ``statistics`` for a faster write when no filter would use them to skip data.
        """
        path, writer = self.new_path("rows"), df.write
        if not statistics:
            writer = writer.options(**_NO_STATISTICS_OPTIONS)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)


class OwnedDirRegistry:
    """Track the directories that this run created outside a ``Scratch`` and may delete.

    An unused directory is retained for ``grace_seconds`` so that in-flight reads can finish.
    """

    def __init__(self, spark: SparkSession, grace_seconds: float = 0) -> None:
        self._spark = spark
        self._grace_seconds = grace_seconds
        self._due: dict[str, float] = {}

    def __contains__(self, folder: str) -> bool:
        return folder in self._due

    def add(self, folder: str) -> None:
        self._due[folder] = math.inf

    def release(self, unused_dirs: Iterable[str]) -> int:
        """Schedule owned ``unused_dirs`` for deletion, then delete and count expired directories."""
        now = time.monotonic()
        self._due |= dict.fromkeys(
            self._due.keys() & unused_dirs, now + self._grace_seconds
        )
        expired_dirs = [
            folder
            for folder, expires_at in list(self._due.items())
            if expires_at <= now
        ]
        for folder in expired_dirs:
            file_system, path = resolve_hadoop_path(self._spark, folder)
            file_system.delete(path, True)
            del self._due[folder]
        return len(expired_dirs)
