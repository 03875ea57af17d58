"""Distributed recursive file listing that includes hidden and empty files.

Spark's built-in listing silently skips hidden names, and a driver-side traversal makes one call
per directory. Here the driver lists only a small, fixed number of directories, too few to justify
a job. The rest are distributed across the cluster, where each task traverses a bounded number and
returns the unvisited ones for the next job.

Local and HDFS paths are traversed with Arrow. Any other store gets a single recursive listing
request through Hadoop and its credentials, which a flat object store serves as paginated results.
"""

import re
import sys
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.pandas.types import from_arrow_schema

from orderlens.scratch import Scratch, resolve_hadoop_path
from orderlens.sources.datasets import create_small_df

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDERS_ON_DRIVER = 100
FOLDERS_PER_TASK = 1000

_WALKED_SCHEMES = ("file:", "hdfs:")

# A null size marks a directory that has not been traversed yet.
_ENTRY_SCHEMA = pa.schema(
    {"file_key": pa.string(), "size": pa.int64(), "is_hidden": pa.bool_()}
)

# ASCII characters that need no percent-encoding in a URI path.
_URL_SAFE_CHARS = r"A-Za-z0-9_\-!.~'()*,;:$&+=/@"


def list_files_recursive(
    spark: SparkSession, uri: str, scratch: Scratch, hiding: bool = True
) -> DataFrame:
    """Return ``file_key``, ``size`` and ``is_hidden`` for every file under ``uri``.

    A hidden directory is returned as a single entry of size 0. If ``hiding`` is false, no name is
    treated as hidden.
    """
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    if not is_readable_by_executors(uri):
        return create_small_df(spark, _list_on_driver(spark, uri, hiding), schema)
    driver_entries = _walk(
        uri, hiding, FOLDERS_ON_DRIVER, [pa.record_batch({"file_key": [""]})]
    )
    driver_entries = pa.Table.from_batches(driver_entries, _ENTRY_SCHEMA)
    listing_dfs = [spark.createDataFrame(driver_entries)]
    num_pending = driver_entries["size"].null_count
    walk_partition = partial(_walk, uri, hiding, FOLDERS_PER_TASK)
    is_dir = col("size").isNull()
    while num_pending:
        num_partitions = max(
            spark.sparkContext.defaultParallelism, num_pending // FOLDERS_PER_TASK
        )
        pending_df = (
            listing_dfs[-1].where(is_dir).repartition(num_partitions, "file_key")
        )
        observation = Observation()
        entries_df = pending_df.mapInArrow(walk_partition, schema)
        listing_dfs.append(
            scratch.keep(
                entries_df.observe(observation, count_if(is_dir).alias("left"))
            )
        )
        num_pending = observation.get["left"]
    return reduce(DataFrame.union, listing_dfs).where(~is_dir)


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names in ``folder`` that start with ``prefix``, or [] if it is missing."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    (paths,) = _fetch_file_properties(
        spark, file_system.listStatusIterator(path), "getPath"
    )
    names = (entry_path.rpartition("/")[2] for entry_path in paths)
    return sorted(name for name in names if name.startswith(prefix))


def encode_file_key(path: str) -> str:
    """URL-encode a path using Java's rules, to match Spark's ``_metadata.file_path``."""

    def encode_char(match: re.Match) -> str:
        is_safe = not match[0].isascii() and not re.match(
            "Z|Cc", unicodedata.category(match[0])
        )
        return match[0] if is_safe else quote(match[0])

    return re.sub(f"[^{_URL_SAFE_CHARS}]", encode_char, path)


def is_hidden(name: str) -> bool:
    """Check a name against Spark's hidden-file rule, which exempts partition directories."""
    return bool(re.fullmatch(r"\..*|_[^=]*|.*\._COPYING_", name, re.DOTALL))


def is_readable_by_executors(uri: str) -> bool:
    """Check whether ``uri`` can be listed with Arrow. HDFS requires Hadoop's native client."""
    try:
        return uri.startswith(_WALKED_SCHEMES) and bool(
            pyarrow.fs.FileSystem.from_uri(uri)
        )
    except OSError:
        return False


def _walk(
    uri: str, hiding: bool, max_subdirs: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the given directories and at most ``max_subdirs`` of their descendants."""
    file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
    pending_dirs = deque(
        unquote(key) for batch in batches for key in batch["file_key"].to_pylist()
    )

    def iter_entries() -> Iterator[tuple[str, int | None, bool]]:
        for _ in range(len(pending_dirs) + max_subdirs):
            if not pending_dirs:
                break
            folder = pending_dirs.popleft()
            for entry in file_system.get_file_info(
                pyarrow.fs.FileSelector(f"{root}/{folder}")
            ):
                name = entry.base_name
                is_dir = entry.type == pyarrow.fs.FileType.Directory
                hidden = hiding and is_hidden(name)
                # Hadoop writes a checksum file next to each file on the local file system.
                is_checksum = (
                    hidden and uri.startswith("file:") and name.endswith(".crc")
                )
                if is_dir and not hidden:
                    pending_dirs.append(f"{folder}{name}/")
                elif not is_checksum:
                    yield encode_file_key(folder + name), entry.size or 0, hidden
        yield from ((encode_file_key(folder), None, False) for folder in pending_dirs)

    for rows in batched(iter_entries(), 10_000):
        yield pa.record_batch(list(zip(*rows, strict=True)), _ENTRY_SCHEMA)


def _list_on_driver(
    spark: SparkSession, uri: str, hiding: bool
) -> list[tuple[str, int, bool]]:
    file_system, root = resolve_hadoop_path(spark, unquote(uri))
    paths, sizes = _fetch_file_properties(
        spark, file_system.listFiles(root, True), "getPath", "getLen"
    )
    prefix = root.toUri().getPath().rstrip("/") + "/"
    entries = set()
    for path, size in zip(paths, sizes, strict=True):
        # Strip the scheme and host, which a store may return in a different form than requested.
        parts = re.sub(r"\A[^:/]+:(//[^/]*)?", "", path).removeprefix(prefix).split("/")
        hidden_depths = [
            depth
            for depth, name in enumerate(parts, start=1)
            if hiding and is_hidden(name)
        ]
        key_parts = parts[: min(hidden_depths, default=None)]
        entries.add(
            (
                encode_file_key("/".join(key_parts)),
                int(size) if key_parts == parts else 0,
                bool(hidden_depths),
            )
        )
    return list(entries)


def _fetch_file_properties(
    spark: SparkSession, status_iterator, *getters: str
) -> Iterator[list[str]]:
    """Yield each getter's values for all listed files, fetched from the JVM as a single string."""
    java = spark._jvm.java
    hadoop_util = spark._jvm.org.apache.hadoop.util
    statuses = hadoop_util.functional.RemoteIterators.toList(status_iterator)
    for getter in getters:
        method = java.lang.Class.forName("org.apache.hadoop.fs.FileStatus").getMethod(
            getter, None
        )
        operator = java.lang.invoke.MethodHandleProxies.asInterfaceInstance(
            java.lang.Class.forName("java.util.function.UnaryOperator"),
            java.lang.invoke.MethodHandles.publicLookup().unreflect(method),
        )
        values = java.util.ArrayList(statuses)
        values.replaceAll(operator)
        joined_values = hadoop_util.StringUtils.join("\0", values)
        yield joined_values.split("\0") if joined_values else []
