"""Manage the parts of a continuously loaded table: recent batches and compacted older ones.

The table is a view over ``<table>__parts``, which has one partition per part. The latest row of the
compaction log, ``<table>__compactions``, determines which parts are visible: all batches after a
given batch ID, plus a list of compacted parts. A stream only appends partitions with higher batch
IDs, and a compaction commits by appending one log row, so the two can run concurrently. The view
ignores a batch that is replayed after being compacted. Compactions hold a lock while they update
the catalog.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.functions.sql_text import quoted_name
from orderlens.sources import catalog
from orderlens.sources.catalog import WRITE_ID_COLUMN, TableRole
from orderlens.sources.datasets import create_small_df
from orderlens.sources.locks import Lock, ConcurrentWriteError

BATCH_COLUMN = "stream_batch"

# Sentinel batch ID for compacted parts, lower than any real batch ID.
_NO_BATCH = -1

_COMPACTION_SCHEMA = "last_batch LONG, compacted ARRAY<STRING>"


@dataclass(frozen=True)
class PartsSnapshot:
    """A snapshot of a table's visible writes. ``compacted`` is ordered oldest first."""

    spark: SparkSession
    table: str
    schema: StructType
    compacted: Sequence[str]
    batches: Sequence[str]
    last_batch: int

    @property
    def writes(self) -> list[str]:
        return [*self.compacted, *self.batches]

    def folders(self, writes: Sequence[str]) -> list[str]:
        root = catalog.get_table_root(self.spark, get_backing_table(self.table))
        return [f"{root}/{write_id}" for write_id in writes]

    def read(self, writes: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*self.folders(writes))


def get_backing_table(table: str) -> str:
    """Return the name of the table that a stream appends its batches to."""
    return f"{table}__parts"


def get_required_roles(table: str) -> dict[str, TableRole]:
    return {
        table: TableRole.COMPACTED,
        get_backing_table(table): TableRole.BATCHES,
        _get_compaction_log_table(table): TableRole.BACKING,
    }


def create_compacted_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create an empty table if it does not exist, unregistering any parts left by a dropped one."""
    if catalog.exists_with_role(spark, table, TableRole.COMPACTED):
        return
    backing_table = get_backing_table(table)
    log_table = _get_compaction_log_table(table)
    for name in (backing_table, log_table):
        catalog.drop_table(spark, name, get_required_roles(table)[name])
    catalog.create_table(
        spark, backing_table, TableRole.BATCHES, schema, [BATCH_COLUMN, WRITE_ID_COLUMN]
    )
    catalog.create_table(
        spark,
        log_table,
        TableRole.BACKING,
        StructType.fromDDL(_COMPACTION_SCHEMA),
        [WRITE_ID_COLUMN],
    )
    latest_compaction = f"(SELECT max(struct(last_batch, compacted)) FROM {catalog.quote_identifier(log_table)})"
    query = f"""
        SELECT {", ".join(map(quoted_name, schema.names))} FROM {catalog.quote_identifier(backing_table)}
        WHERE CAST({BATCH_COLUMN} AS BIGINT) > coalesce({latest_compaction}.last_batch, {_NO_BATCH})
           OR array_contains({latest_compaction}.compacted, {WRITE_ID_COLUMN})"""
    catalog.create_or_alter_view(spark, table, TableRole.COMPACTED, query)


def get_current_parts(spark: SparkSession, table: str) -> PartsSnapshot:
    if not catalog.exists_with_role(spark, table, TableRole.COMPACTED):
        raise ValueError(f"{table} does not exist.")
    # A compaction drops partitions after it commits, so check the log before and after listing them.
    latest_compaction = None
    while latest_compaction != (
        latest_compaction := _get_latest_compaction(spark, table)
    ):
        specs = catalog.partitions(spark, get_backing_table(table))
    last_compacted_batch, compacted_ids = latest_compaction
    batches = {
        int(spec[BATCH_COLUMN]): spec[WRITE_ID_COLUMN]
        for spec in specs
        if int(spec[BATCH_COLUMN]) > last_compacted_batch
    }
    schema = spark.table(table).schema
    last_batch = max(batches, default=last_compacted_batch)
    return PartsSnapshot(
        spark, table, schema, compacted_ids, list(batches.values()), last_batch
    )


def replace(parts: PartsSnapshot, kept: Sequence[str], folder: str) -> None:
    """Atomically replace all ``parts`` with ``folder``, except the compacted parts in ``kept``.

    The compaction log row is stored inside ``folder``, under a name that its readers ignore.
    Raises ``ConcurrentWriteError`` if another compaction committed first, since it may have merged
    one of the ``kept`` parts.
    """
    spark = parts.spark
    table = parts.table
    write_spec = {WRITE_ID_COLUMN: catalog.parse_write_id(folder)}
    log_row = (parts.last_batch, [*kept, write_spec[WRITE_ID_COLUMN]])
    log_folder = f"{folder}/_compaction"
    create_small_df(spark, [log_row], _COMPACTION_SCHEMA).write.parquet(log_folder)
    with Lock(spark, table) as lock:
        if _get_latest_compaction(spark, table)[1] != parts.compacted:
            raise ConcurrentWriteError(
                f"Another job compacted {table} while this one did."
            )
        catalog.add_partitions(
            spark,
            get_backing_table(table),
            {folder: {BATCH_COLUMN: str(_NO_BATCH)} | write_spec},
        )
        lock.confirm()
        catalog.add_partitions(
            spark, _get_compaction_log_table(table), {log_folder: write_spec}
        )


def forget_hidden(spark: SparkSession, table: str) -> list[str]:
    """Drop the partitions that are not visible through the view and return their write IDs."""
    with Lock(spark, table) as lock:
        last_compacted_batch, compacted_ids = _get_latest_compaction(spark, table)
        log_specs = catalog.partitions(spark, _get_compaction_log_table(table))
        stale_log_specs = [
            spec for spec in log_specs if spec[WRITE_ID_COLUMN] != compacted_ids[-1]
        ]
        specs = catalog.partitions(spark, get_backing_table(table))
        hidden_specs = [
            spec
            for spec in specs
            if int(spec[BATCH_COLUMN]) <= last_compacted_batch
            and spec[WRITE_ID_COLUMN] not in compacted_ids
        ]
        lock.confirm()
        catalog.drop_partitions(
            spark, _get_compaction_log_table(table), stale_log_specs
        )
        catalog.drop_partitions(spark, get_backing_table(table), hidden_specs)
    return [spec[WRITE_ID_COLUMN] for spec in hidden_specs]


def _get_compaction_log_table(table: str) -> str:
    return f"{table}__compactions"


def _get_latest_compaction(spark: SparkSession, table: str) -> tuple[int, list[str]]:
    rows = spark.table(_get_compaction_log_table(table)).drop(WRITE_ID_COLUMN).collect()
    return max(map(tuple, rows), default=(_NO_BATCH, []))
