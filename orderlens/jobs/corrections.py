"""Apply corrections and backfills to an order table and its monthly summary, by month partition.

Finding the affected months reads only the table's two key columns. Only those partitions are
rewritten, and they are published together.

Jobs use optimistic concurrency control. Each reads one version of the table and retries against the
new version if another job has since replaced a month that it read, which prevents lost updates.
"""

import datetime
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, last_day, lit

from orderlens.functions.sql_text import is_one_of
from orderlens.operators.changes import (
    get_upserted_lines,
    apply_changes,
    get_null_key_changes,
    get_removed_lines,
    get_latest_changes,
)
from orderlens.operators.cleaning import clean_lines
from orderlens.operators.validation import validate_rows
from orderlens.plans.breakdowns import monthly_summary
from orderlens.schema import CLEAN_COLUMN_NAMES
from orderlens.scratch import Scratch
from orderlens.sources import catalog, lineage, tables
from orderlens.sources.catalog import TableClaim, TableRole
from orderlens.sources.locks import Lock, ConcurrentWriteError, retry_on_conflict
from orderlens.sources.tables import UNDATED_PARTITION, month_partition

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PeriodReloadResult:
    """Row counts for a period reload. ``rows_not_loaded`` counts invalid and out-of-period rows."""

    lines_removed: int
    lines_added: int
    rows_not_loaded: int


def reload_period(
    raw_df: DataFrame,
    table: str,
    start_date: datetime.date,
    end_date: datetime.date,
    summary: str | None = None,
) -> PeriodReloadResult:
    """Overwrite the order lines in an inclusive date range with the valid raw rows in that range.

    Only the months in the range are read and rewritten. They are published atomically, so an
    interrupted reload changes nothing and reruns are idempotent. If ``summary`` names a table
    created by ``build_summary``, the same months are refreshed there too.
    """
    if start_date > end_date:
        raise ValueError("The period ends before it begins.")
    spark = raw_df.sparkSession
    in_period = col("order_date").between(start_date, end_date)
    TableClaim(spark, _roles(table, summary))
    month_indexes = range(
        *(12 * day.year + day.month - 1 for day in (start_date, end_date))
    )
    months = [
        f"{i // 12:04d}-{i % 12 + 1:02d}" for i in [*month_indexes, month_indexes.stop]
    ]

    def replace_period(new_df: DataFrame, added_count: int) -> int:
        version = tables.get_table_version(spark, table, months)
        existing_df = version.read().drop(tables.PARTITION)
        existing_count, removed_count = existing_df.agg(
            count("*"), count_if(in_period)
        ).first()
        cast_cols = (
            col(name).cast(existing_df.schema[name].dataType)
            for name in CLEAN_COLUMN_NAMES
        )
        merged_df = existing_df.filter(~in_period).unionByName(
            new_df.select(*cast_cols), allowMissingColumns=True
        )
        staged = tables.stage_by_month(
            merged_df, table, existing_count - removed_count + added_count
        )
        _publish_months(staged, months, summary, version, months_read=months)
        return removed_count

    input_metrics = Observation()
    should_load = col("is_valid") & in_period
    validated_df = validate_rows(raw_df).observe(
        input_metrics, count("*").alias("rows")
    )
    with Scratch(spark) as scratch:
        new_df = scratch.keep(
            validated_df.filter(should_load).select(*CLEAN_COLUMN_NAMES)
        )
        added_count = new_df.count()
        removed_count = retry_on_conflict(partial(replace_period, new_df, added_count))
    result = PeriodReloadResult(
        removed_count, added_count, input_metrics.get["rows"] - added_count
    )
    log.info("Reloaded %s to %s of %s: %s", start_date, end_date, table, result)
    return result


def merge_changes(
    changes_df: DataFrame, table: str, rejects_table: str, summary: str | None = None
) -> list[str]:
    """Merge a batch of CDC records into the clean ``table`` and return the rewritten months.

    ``rejects_table`` is overwritten with the batch's null-key changes. If ``summary`` names a table
    created by ``build_summary``, its affected months are refreshed too. Changes are deduplicated
    only within the batch; if they can arrive out of order across batches, use the streaming merge.
    """
    TableClaim(
        changes_df.sparkSession,
        _roles(table, summary) | {rejects_table: TableRole.WHOLE},
    )
    tables.replace_table(get_null_key_changes(changes_df), rejects_table)
    with Scratch(changes_df.sparkSession) as scratch:
        latest_changes_df = clean_lines(scratch.keep(get_latest_changes(changes_df)))
        return merge_latest_changes(latest_changes_df, table, summary)


def merge_latest_changes(
    latest_changes_df: DataFrame, table: str, summary: str | None = None
) -> list[str]:
    """Merge deduplicated changes (at most one per key, in the table's schema) into ``table``.

    A key can be in any month, so any concurrent write to the table triggers a retry.
    """

    def merge() -> list[str]:
        version = tables.get_table_version(latest_changes_df.sparkSession, table)
        months, corrected_df = apply_changes_to_months(
            version.read(), latest_changes_df
        )
        if months:
            _publish_months(
                tables.stage_by_month(corrected_df, table), months, summary, version
            )
        return months

    months = retry_on_conflict(merge)
    log.info("Merged changes into %d month(s) of %s.", len(months), table)
    return months


def _publish_months(
    staged: tables.StagedWrite,
    months: list[str],
    summary: str | None,
    version: tables.TableVersion,
    months_read: list[str] | None = None,
) -> None:
    """Publish ``months`` if ``months_read`` (default: all) are unchanged since ``version``.

    The summary is published first, so a rerun after a failure between the two steps finds the same
    affected months. In the reverse order, the deleted lines that identify them would already be gone.
    """
    staged_summary = (
        _stage_summary(staged.read(), summary, refreshed=True) if summary else None
    )
    with _lock_if_unchanged(version, months_read):
        if staged_summary:
            tables.publish_partitions(staged_summary, replacing=months)
            lineage.note(
                staged_summary,
                dict.fromkeys(months, catalog.parse_write_id(staged.folder)),
            )
        tables.publish_partitions(staged, replacing=months)


@contextmanager
def _lock_if_unchanged(
    version: tables.TableVersion, months_read: list[str] | None
) -> Iterator[None]:
    """Hold the table lock, raising if ``months_read`` (all if None) changed since ``version``."""
    with Lock(version.spark, version.table):
        if (
            tables.get_table_version(version.spark, version.table, months_read).writes
            != version.writes
        ):
            raise ConcurrentWriteError(
                f"Another job changed {version.table} while this one worked on it."
            )
        yield


def apply_changes_to_months(
    lines_df: DataFrame, latest_changes_df: DataFrame
) -> tuple[list[str], DataFrame]:
    """Return the months in which the changes remove or add a line, and all their updated contents.

    ``lines_df`` must hold the month in ``partition_key``. The collected list is small: at most one
    entry per month. Corrections mostly target recent orders, so filtering on their ID range lets
    Parquet skip old months.
    """
    min_id, max_id = latest_changes_df.agg(F.min("order_id"), F.max("order_id")).first()
    candidates_df = lines_df.filter(col("order_id").between(min_id, max_id))
    removed_months_df = get_removed_lines(candidates_df, latest_changes_df).select(
        tables.PARTITION
    )
    upserted_months_df = get_upserted_lines(latest_changes_df).select(month_partition())
    months = sorted(
        row[0]
        for row in removed_months_df.union(upserted_months_df).distinct().collect()
    )
    affected_df = lines_df.filter(
        is_one_of(tables.PARTITION, months) & _month_range_filter(months)
    )
    return months, apply_changes(affected_df.drop(tables.PARTITION), latest_changes_df)


def _month_range_filter(months: list[str]) -> Column:
    """Express ``months`` as date ranges, so Parquet can skip row groups in unpartitioned data."""

    def month_predicate(month: str) -> Column:
        if month == UNDATED_PARTITION:
            return col("order_date").isNull()
        first_day = lit(f"{month}-01").cast("date")
        return col("order_date").between(first_day, last_day(first_day))

    predicates = list(map(month_predicate, months)) or [lit(False)]
    # Combine pairwise to keep the expression tree shallow for any number of months.
    while len(predicates) > 1:
        predicates = [
            reduce(or_, predicates[i : i + 2]) for i in range(0, len(predicates), 2)
        ]
    return predicates[0]


def build_summary(lines_df: DataFrame, summary: str, take_over: bool = False) -> None:
    """Write line count, sales and profit per month, region and category, partitioned by month."""
    claim = TableClaim(
        lines_df.sparkSession, tables.get_partitioned_roles(summary), take_over
    )
    staged = _stage_summary(lines_df, summary, refreshed=False)
    claim.make_room()
    tables.publish_partitions(staged)


def sync_summary(
    spark: SparkSession, table: str, summary: str, take_over: bool = False
) -> list[str]:
    """Sync ``summary`` with ``table``, regardless of what changed it; return the recomputed months.

    The catalog records which months were written since they were last aggregated, and only those
    are read. If every month is stale or the summary does not exist, it is fully rebuilt. Concurrent
    loads and merges are safe: totals are never published for a month replaced since it was read.
    """
    if catalog.get_table_root(spark, summary) == catalog.get_table_root(spark, table):
        raise ValueError(f"{table} cannot be its own summary.")
    claim = TableClaim(spark, tables.get_partitioned_roles(summary), take_over)

    def sync() -> list[str]:
        with Lock(spark, table):
            version = tables.get_table_version(spark, table)
            is_fresh = lineage.check_freshness(summary, version)
        months = [month for month in is_fresh if not is_fresh[month]]
        is_full_rebuild = not any(is_fresh.values())
        if months or is_full_rebuild:
            stale_writes = {
                month: write_id
                for month, write_id in version.writes.items()
                if month in months
            }
            version, months_to_replace = replace(version, writes=stale_writes), (
                None if is_full_rebuild else months
            )
            staged = _stage_summary(
                version.read(), summary, refreshed=not is_full_rebuild
            )
            with _lock_if_unchanged(version, months_to_replace):
                claim.make_room()
                tables.publish_partitions(staged, months_to_replace)
                lineage.note(staged, stale_writes)
        return months

    months = retry_on_conflict(sync)
    log.info("Summed %d month(s) of %s into %s.", len(months), table, summary)
    return months


def refresh_summary(
    lines_df: DataFrame, changes_df: DataFrame, summary: str
) -> list[str]:
    """Update the ``summary`` of the clean ``lines_df`` for ``changes_df``, without modifying the lines.

    Returns the rewritten months. Their rows are flagged as ``refreshed`` until the next full build.
    """
    with Scratch(lines_df.sparkSession) as scratch:
        latest_changes_df = clean_lines(scratch.keep(get_latest_changes(changes_df)))
        with_month_df = lines_df.withColumn(tables.PARTITION, month_partition())
        months, corrected_df = apply_changes_to_months(with_month_df, latest_changes_df)
        staged = _stage_summary(corrected_df, summary, refreshed=True)
    tables.publish_partitions(staged, replacing=months)
    return months


def _roles(table: str, summary: str | None) -> dict[str, TableRole]:
    return tables.get_partitioned_roles(table) | tables.get_partitioned_roles(
        summary or table
    )


def _stage_summary(
    lines_df: DataFrame, summary: str, refreshed: bool
) -> tables.StagedWrite:
    summary_df = monthly_summary(lines_df).withColumn("refreshed", lit(refreshed))
    return tables.stage(summary_df, summary, month_partition(col("order_year_month")))
