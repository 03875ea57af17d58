"""Replace catalog tables atomically, so readers never see a partial write.

Spark's built-in overwrite truncates a table before writing, so a job that fails midway loses the
data. Here rows are *staged* in a new folder, verified by row count, and then *published* with a
single catalog statement that points the table at them. Files are never modified or deleted;
``list_unreferenced_folders`` lists cleanup candidates for a retention job. Jobs that replace the
same table hold a lock while publishing.
"""

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, count_if, lit
from pyspark.sql.types import StructType

from orderlens.functions.dates import order_year_month
from orderlens.functions.sql_text import quoted_name, string_literal
from orderlens.scratch import Scratch, make_unique_name
from orderlens.sources import catalog, generations, loaded_parts
from orderlens.sources.catalog import WRITE_ID_COLUMN, PartitionSpec, TableRole
from orderlens.sources.loaded_parts import BATCH_COLUMN
from orderlens.sources.locks import Lock
from orderlens.sources.walking import list_names

PARTITION = "partition_key"
UNDATED_PARTITION = "undated"
_BACKING_SUFFIXES = ("__blue", "__green")


class RowCountMismatchError(RuntimeError):
    """The stored row count differs from the expected count."""


@dataclass(frozen=True)
class StagedWrite:
    """Rows that have been written and counted but are not yet visible to readers of ``table``.

    For data partitioned by month, ``month_of`` is the date column the months are derived from.
    """

    spark: SparkSession
    table: str
    schema: StructType
    folder: str
    row_count: int
    partitions: tuple[str, ...]
    month_of: str | None = None

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder).drop(PARTITION)


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a partitioned table, mapping each partition key to its write ID."""

    spark: SparkSession
    table: str
    schema: StructType
    writes: Mapping[str, str]

    def read(self) -> DataFrame:
        """Read this snapshot regardless of later commits, including ``partition_key`` for pruning."""
        specs = [
            {PARTITION: key, WRITE_ID_COLUMN: write_id}
            for key, write_id in self.writes.items()
        ]
        reader = self.spark.read.schema(
            StructType([*self.schema]).add(PARTITION, "string")
        )
        root = catalog.get_table_root(self.spark, self.table)
        reader = reader.options(basePath=root, ignoreInvalidPartitionPaths=True)
        return reader.parquet(*_get_partition_folders(self.spark, self.table, specs))


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist."""
    location_clause = f" LOCATION {string_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {catalog.quote_identifier(database)}{location_clause}"
    )


def create_temp_database(spark: SparkSession) -> str:
    """Create an empty database in the shared scratch folder and return its name."""
    database = make_unique_name("trial")
    create_database(spark, database, Scratch(spark).new_path("database"))
    return database


def create_empty_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create an empty table for ``publish`` to populate, if it does not exist."""
    catalog.create_table(spark, table, TableRole.WHOLE, schema)


def create_sink_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create a table for Spark's built-in stream writer to append to, if it does not exist."""
    folder = f"{catalog.get_table_root(spark, table)}/stream"
    catalog.create_table(spark, table, TableRole.SINK, schema, folder=folder)


def get_partitioned_roles(table: str) -> dict[str, TableRole]:
    """Return the tables and roles a job must claim to call ``publish_partitions``."""
    return {table: TableRole.PARTITIONED} | {
        table + suffix: TableRole.BACKING for suffix in _BACKING_SUFFIXES
    }


def read_table(
    spark: SparkSession,
    table: str,
    partition_filter: Callable[[str], bool] = lambda key: True,
) -> DataFrame:
    """Read the latest snapshot published by any session, unaffected by later commits.

    Backing tables are reused, so a table that has one is read directly from its current folders.
    For a partitioned table, only partitions whose key passes ``partition_filter`` are read.
    """
    match catalog.get_table_role(spark, table):
        case TableRole.PARTITIONED:
            specs = _get_active_partitions(spark, table)
            folders = _get_partition_folders(
                spark,
                table,
                [spec for spec in specs if partition_filter(spec[PARTITION])],
            )
            return spark.read.schema(spark.table(table).schema).parquet(*folders)
        case TableRole.RESULT:
            database, _, name = table.rpartition(".")
            database = database or spark.catalog.currentDatabase()
            return generations.get_current_generation(spark, database).read(name)
        case TableRole.COMPACTED:
            parts = loaded_parts.get_current_parts(spark, table)
            return parts.read(parts.writes)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def stage(
    df: DataFrame,
    table: str,
    partition_by: Column | None = None,
    expected_rows: int | None = None,
    read_back: bool = True,
) -> StagedWrite:
    """Write ``df`` to a new folder for ``table`` and verify the row count by reading it back.

    ``partition_by`` must produce short, low-cardinality values, such as months. The rebalance hint
    splits large partitions across tasks and coalesces small ones, so files are evenly sized.
    If ``read_back`` is false, the caller must pass the result to ``verify_row_counts``.
    """
    spark, schema = df.sparkSession, df.schema
    folder = f"{catalog.get_table_root(spark, table)}/{make_unique_name('write')}"
    observation = Observation()
    row_count = count("*").alias("rows")
    if partition_by is None:
        df.observe(observation, row_count).write.parquet(folder)
    else:
        df = df.withColumn(PARTITION, partition_by).hint("rebalance", PARTITION)
        df = df.observe(
            observation, row_count, collect_set(PARTITION).alias("partitions")
        )
        df.write.partitionBy(PARTITION).parquet(folder)

    partitions = tuple(observation.get.get("partitions", ()))
    staged = StagedWrite(
        spark, table, schema, folder, observation.get["rows"], partitions
    )
    if read_back:
        require_count(
            f"rows read back for {table}", staged.read().count(), staged.row_count
        )
    if expected_rows is not None:
        require_count(f"rows written for {table}", staged.row_count, expected_rows)
    return staged


def verify_row_counts(spark: SparkSession, writes: Collection[StagedWrite]) -> None:
    """Verify the row counts of several small writes in a single scan that reads no data columns."""
    if not writes:
        return
    stored_df = spark.read.schema(StructType()).parquet(
        *(staged.folder for staged in writes)
    )
    file_path = col("_metadata.file_path")
    count_exprs = (
        count_if(file_path.contains(catalog.parse_write_id(staged.folder)))
        for staged in writes
    )
    for staged, actual in zip(writes, stored_df.agg(*count_exprs).first(), strict=True):
        require_count(f"rows read back for {staged.table}", actual, staged.row_count)


def month_partition(year_month: Column | None = None) -> Column:
    """Return the monthly partition key for order tables, so corrections rewrite only affected months."""
    return coalesce(
        order_year_month() if year_month is None else year_month, lit(UNDATED_PARTITION)
    )


def stage_by_month(
    df: DataFrame,
    table: str,
    expected_rows: int | None = None,
    date_column: str = "order_date",
) -> StagedWrite:
    """Stage ``df`` partitioned by the month of ``date_column``, so filters on it prune partitions."""
    staged = stage(
        df, table, month_partition(order_year_month(date_column)), expected_rows
    )
    return replace(staged, month_of=date_column)


def require_count(description: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise RowCountMismatchError(
            f"Expected {expected} {description}, found {actual}."
        )


def publish(staged: StagedWrite) -> None:
    """Replace a table's contents with an unpartitioned staged write, creating the table if needed.

    This is atomic unless the schema has changed, in which case the table is dropped and recreated
    and briefly does not exist.
    """
    spark, table = staged.spark, staged.table
    with Lock(spark, table):
        if catalog.exists_with_role(spark, table, TableRole.WHOLE):
            spark.catalog.refreshTable(table)
            if spark.table(table).schema.simpleString() == staged.schema.simpleString():
                quoted_table = catalog.quote_identifier(table)
                location = string_literal(staged.folder)
                spark.sql(f"ALTER TABLE {quoted_table} SET LOCATION {location}")
                return
            catalog.drop_table(spark, table, TableRole.WHOLE)
        catalog.create_table(
            spark, table, TableRole.WHOLE, staged.schema, folder=staged.folder
        )


def replace_table(df: DataFrame, table: str, take_over: bool = False) -> int:
    """Stage and publish ``df`` as ``table`` and return the row count."""
    claim = catalog.TableClaim(df.sparkSession, {table: TableRole.WHOLE}, take_over)
    staged = stage(df, table)
    claim.make_room()
    publish(staged)
    return staged.row_count


def publish_partitions(
    staged: StagedWrite, replacing: Collection[str] | None = None
) -> None:
    """Publish a partitioned staged write, overwriting the partitions in ``replacing`` (default: all).

    The catalog can only relocate one partition at a time, so this uses a blue-green swap. The table
    is a view over one of two backing tables: the standby one is rebuilt with the retained and new
    partitions, and the view is then switched to it.
    """
    spark = staged.spark
    table = staged.table
    write_id = catalog.parse_write_id(staged.folder)
    partitions: list[PartitionSpec] = [
        {PARTITION: key, WRITE_ID_COLUMN: write_id} for key in staged.partitions
    ]
    if replacing is not None and not set(staged.partitions) <= set(replacing):
        raise ValueError(
            f"Rows staged for {table} lie outside the partitions they replace."
        )
    with Lock(spark, table) as lock:
        is_new = replacing is None and not catalog.exists_with_role(
            spark, table, TableRole.PARTITIONED
        )
        active_table = None if is_new else _get_active_backing_table(spark, table)
        if replacing is not None:
            existing_specs = catalog.partitions(spark, active_table)
            partitions += [
                spec for spec in existing_specs if spec[PARTITION] not in replacing
            ]

        standby_table = next(
            table + suffix
            for suffix in _BACKING_SUFFIXES
            if table + suffix != active_table
        )
        catalog.drop_table(spark, standby_table, TableRole.BACKING)
        catalog.create_table(
            spark,
            standby_table,
            TableRole.BACKING,
            staged.schema,
            [PARTITION, WRITE_ID_COLUMN],
        )
        catalog.add_partitions(
            spark, standby_table, _get_partition_folders(spark, table, partitions)
        )
        query = _build_view_query(
            staged, standby_table, {spec[PARTITION] for spec in partitions}
        )
        lock.confirm()
        catalog.create_or_alter_view(spark, table, TableRole.PARTITIONED, query)


def get_table_version(
    spark: SparkSession, table: str, partition_keys: Collection[str] | None = None
) -> TableVersion:
    """Return the current version of a ``publish_partitions`` table, optionally limited to ``partition_keys``.

    Intended for writers: it acquires the table lock, so it waits for any commit in progress.
    """
    with Lock(spark, table):
        specs = catalog.partitions(spark, _get_active_backing_table(spark, table))
        schema = spark.table(table).schema
    selected_specs = (
        spec
        for spec in specs
        if partition_keys is None or spec[PARTITION] in partition_keys
    )
    return TableVersion(
        spark,
        table,
        schema,
        {spec[PARTITION]: spec[WRITE_ID_COLUMN] for spec in selected_specs},
    )


def append_once(
    df: DataFrame, table: str, batch_id: int, expected_rows: int | None = None
) -> StagedWrite:
    """Idempotently append a micro-batch as one partition, so a replay does not add it twice.

    The rows are written even on replay, since a stateful stream needs every batch to be computed.
    """
    spark = df.sparkSession
    batch_spec = {BATCH_COLUMN: str(batch_id)}
    catalog.create_table(
        spark, table, TableRole.BATCHES, df.schema, [BATCH_COLUMN, WRITE_ID_COLUMN]
    )
    staged = stage(df, table, expected_rows=expected_rows)
    if not catalog.partitions(spark, table, having=batch_spec):
        _add_batch(staged, batch_id)
    return staged


def compact_batches(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace all batches of ``table`` up to and including ``batch_id`` with ``df``, under that ID.

    After a failure the old batches may remain visible alongside the new one, so this suits tables
    where the latest batch for each key takes precedence.
    """
    spark = df.sparkSession
    superseded_specs = [
        spec
        for spec in catalog.partitions(spark, table)
        if int(spec[BATCH_COLUMN]) <= batch_id
    ]
    _add_batch(stage(df, table), batch_id)
    catalog.drop_partitions(spark, table, superseded_specs)


def list_unreferenced_folders(spark: SparkSession, table: str) -> list[str]:
    """List folders the table does not reference, from superseded, failed or in-progress writes.

    For a write that is still partly referenced, only its replaced partition folders are listed.
    """
    is_compacted = catalog.get_table_role(spark, table) == TableRole.COMPACTED
    root = catalog.get_table_root(
        spark, loaded_parts.get_backing_table(table) if is_compacted else table
    )
    files = read_table(spark, table).inputFiles()
    referenced = {
        file[file.rfind("/write_") + 1 :].rpartition("/")[0] for file in files
    }
    unreferenced = []
    for write_id in list_names(spark, root, "write_"):
        partition_folders = [
            f"{write_id}/{name}"
            for name in list_names(spark, f"{root}/{write_id}", PARTITION)
        ]
        is_referenced = not referenced.isdisjoint([write_id, *partition_folders])
        unreferenced += (
            [folder for folder in partition_folders if folder not in referenced]
            if is_referenced
            else [write_id]
        )
    return [f"{root}/{folder}" for folder in unreferenced]


def _build_view_query(
    staged: StagedWrite, backing_table: str, partition_keys: set[str]
) -> str:
    """Build a query that selects all rows of a backing table, without its partition columns.

    Spark cannot infer a month partition filter from a date predicate, so the view of a table
    partitioned by month semi-joins it to a calendar of its months. The join drops no rows, but date
    predicates propagate to the calendar, and dynamic partition pruning then scans only the matching
    months. The calendar is broadcast and has at most 31 rows per partition. The last union branch
    covers DataFrames that are still in use when their backing table is rebuilt with other months.
    """
    source = catalog.quote_identifier(backing_table)
    columns = list(map(quoted_name, staged.schema.names))
    months = ", ".join(
        f"({string_literal(key)})"
        for key in sorted(partition_keys - {UNDATED_PARTITION})
    )
    if not (staged.month_of and months):
        return f"SELECT {', '.join(columns)} FROM {source}"
    date_column = quoted_name(staged.month_of)
    first_day = "CAST(month || '-01' AS DATE)"
    undated_columns = (
        f"CAST(NULL AS DATE) AS {date_column}" if column == date_column else column
        for column in columns
    )
    return f"""
        SELECT /*+ BROADCAST(calendar) */ {", ".join(columns)} FROM {source} stored
        LEFT SEMI JOIN (
            SELECT month, date_add({first_day}, day_no - 1) AS day
            FROM VALUES {months} AS months(month)
            LATERAL VIEW explode(sequence(1, day(last_day({first_day})))) AS day_no
        ) calendar ON stored.{PARTITION} = calendar.month AND stored.{date_column} = calendar.day
        UNION ALL
        SELECT {", ".join(undated_columns)} FROM {source} WHERE {PARTITION} = '{UNDATED_PARTITION}'
        UNION ALL
        SELECT {", ".join(columns)} FROM {source}
        WHERE {PARTITION} NOT IN ({months}, '{UNDATED_PARTITION}')"""


def _add_batch(staged: StagedWrite, batch_id: int) -> None:
    spec = {
        BATCH_COLUMN: str(batch_id),
        WRITE_ID_COLUMN: catalog.parse_write_id(staged.folder),
    }
    catalog.add_partitions(staged.spark, staged.table, {staged.folder: spec})


def _get_active_backing_table(spark: SparkSession, table: str) -> str:
    if not catalog.exists_with_role(spark, table, TableRole.PARTITIONED):
        raise ValueError(f"{table} does not exist.")
    return (
        table
        + re.findall(
            f"({'|'.join(_BACKING_SUFFIXES)})`", catalog.get_view_text(spark, table)
        )[-1]
    )


def _get_active_partitions(spark: SparkSession, table: str) -> list[PartitionSpec]:
    """List the active backing table's partitions, retrying until two consecutive listings match.

    Readers hold no lock, and the commit after next rebuilds the backing table they are listing.
    """
    snapshot = None
    while True:
        active_table = _get_active_backing_table(spark, table)
        if snapshot == (
            snapshot := (active_table, catalog.partitions(spark, active_table))
        ):
            return snapshot[1]


def _get_partition_folders(
    spark: SparkSession, table: str, partitions: list[PartitionSpec]
) -> dict[str, PartitionSpec]:
    root = catalog.get_table_root(spark, table)
    return {
        f"{root}/{spec[WRITE_ID_COLUMN]}/{PARTITION}={spec[PARTITION]}": spec
        for spec in partitions
    }
