"""Full loads of the clean order table. Each overwrites the table, so reruns are idempotent.

They differ in how an invalid row is handled: reject its file (``load_exports``), quarantine the row
(``load_with_quarantine``, ``load_typed``) or reject the whole load (``load_all_or_nothing``). If
any target table was created by another tool, the load fails before reading any data, unless
``take_over`` is set.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if

from orderlens.concurrency import side_by_side
from orderlens.functions.money import total_profit, total_sales
from orderlens.operators.cleaning import cast_derived_amounts
from orderlens.operators.slicers import Selection, slice_lines
from orderlens.operators.validation import (
    get_accepted_rows,
    validate_rows,
    classify_text_rows,
    classify_typed_rows,
    rejected,
    get_valid_rows,
)
from orderlens.plans.export_checks import check_records, file_statuses
from orderlens.schema import PRICE
from orderlens.scratch import Scratch
from orderlens.sources import tables
from orderlens.sources.catalog import TableClaim, TableRole
from orderlens.sources.datasets import create_small_df
from orderlens.sources.exports import read_exports
from orderlens.sources.tables import UNDATED_PARTITION

log = logging.getLogger(__name__)

# Broadcasting this many file names takes at most a few tens of megabytes.
_MAX_BROADCAST_FILES = 100_000

_RUN_LOG_SCHEMA = (
    "run_no INT, status STRING, rows_offered LONG, rows_in_table LONG, "
    "total_sales DECIMAL(20,2), total_profit DECIMAL(20,2)"
)


@dataclass(frozen=True)
class ExportLoadResult:
    """File and row counts for a load of CSV exports."""

    files_loaded: int
    files_refused: int
    rows_read: int
    rows_loaded: int
    missing_ship_modes: int


@dataclass(frozen=True)
class ValidatedExports:
    """Per-file statuses, plus the clean lines (with ``file_name``) from the accepted files."""

    statuses: DataFrame
    lines: DataFrame
    summary: ExportLoadResult


@dataclass(frozen=True)
class RowLoadResult:
    """Row counts and outcome for a load of landed rows."""

    rows_read: int
    invalid_rows: int
    rows_loaded: int
    replaced: bool


def write_order_lines(
    lines_df: DataFrame,
    table: str,
    expected_rows: int | None = None,
    take_over: bool = False,
) -> int:
    """Overwrite ``table`` with ``lines_df`` as is and return the number of rows written."""
    claim = TableClaim(
        lines_df.sparkSession, tables.get_partitioned_roles(table), take_over
    )
    staged = tables.stage_by_month(lines_df, table, expected_rows)
    claim.make_room()
    tables.publish_partitions(staged)
    return staged.row_count


def read_order_lines(
    spark: SparkSession, table: str, selection: Selection = Selection()
) -> DataFrame:
    """Read an order table filtered by ``selection``, pruning partitions to the selected years."""
    year_prefixes = tuple(
        UNDATED_PARTITION if year is None else f"{year:04d}-"
        for year in selection.order_years
    )
    pruned_df = tables.read_table(
        spark, table, lambda key: key.lstrip("+").startswith(year_prefixes or "")
    )
    return slice_lines(pruned_df, selection)


def file_status_table_name(table: str) -> str:
    """Return the name of the table that records each input file's status and rejection reason."""
    return f"{table}_files"


def export_load_roles(table: str) -> dict[str, TableRole]:
    """Return the role of every table that ``load_exports`` writes."""
    return tables.get_partitioned_roles(table) | {
        file_status_table_name(table): TableRole.WHOLE
    }


def load_exports(
    spark: SparkSession,
    folder: str,
    database: str,
    table: str,
    keep_file_name: bool = False,
    take_over: bool = False,
) -> ExportLoadResult:
    """Load a folder of CSV exports into ``database.table``, creating the database if needed.

    Every file is validated before the table is modified. A file that is malformed or contains an
    invalid row is rejected entirely. The table is overwritten only if the staged row count matches
    the number of accepted rows.
    """
    table = f"{database}.{table}"
    claim = TableClaim(spark, export_load_roles(table), take_over)
    tables.create_database(spark, database)
    with Scratch(spark) as scratch:
        validated = validate_exports(spark, folder, scratch)
        lines_df = (
            validated.lines if keep_file_name else validated.lines.drop("file_name")
        )
        write_tasks = [
            lambda: tables.stage_by_month(
                lines_df, table, validated.summary.rows_loaded
            ),
            lambda: tables.stage(validated.statuses, file_status_table_name(table)),
        ]
        staged_lines, staged_statuses = side_by_side(spark, write_tasks, at_once=2)
    claim.make_room()
    tables.publish_partitions(staged_lines)
    tables.publish(staged_statuses)
    log.info("Loaded %s: %s", table, validated.summary)
    if rejected_count := validated.summary.files_refused:
        log.warning(
            "Refused %d file(s); the reasons are in %s.",
            rejected_count,
            file_status_table_name(table),
        )
    if not validated.summary.rows_loaded:
        log.warning("No row was loaded from %s, so %s is now empty.", folder, table)
    return validated.summary


def validate_exports(
    spark: SparkSession, folder: str, scratch: Scratch, only: DataFrame | None = None
) -> ValidatedExports:
    """Parse and validate CSV exports once, so the rows written are exactly the rows validated."""
    exports = read_exports(spark, folder, scratch=scratch, only=only)
    records_df = scratch.keep(check_records(exports), statistics=False)
    is_loaded = col("status") == "loaded"
    metrics = Observation()
    statuses_df = scratch.keep(
        file_statuses(exports.files, records_df).observe(
            metrics,
            count_if(is_loaded).alias("files_loaded"),
            count_if(~is_loaded).alias("files_refused"),
            F.sum("data_records").alias("rows_read"),
            F.sum("accepted_rows").alias("rows_loaded"),
            F.sum("missing_ship_modes").alias("missing_ship_modes"),
        )
    )
    summary = ExportLoadResult(
        **{name: value or 0 for name, value in metrics.get.items()}
    )
    if summary.files_refused:
        invalid_files_df = statuses_df.filter("status = 'invalid'").select("file_name")
        can_broadcast = summary.files_refused <= _MAX_BROADCAST_FILES
        records_df = records_df.join(
            broadcast(invalid_files_df) if can_broadcast else invalid_files_df,
            "file_name",
            "left_anti",
        )
    return ValidatedExports(
        statuses_df, cast_derived_amounts(records_df.drop("is_valid"), PRICE), summary
    )


def audit_files(spark: SparkSession, table: str) -> DataFrame:
    """Reconcile each file's status with its rows in a table loaded with ``keep_file_name``."""
    lines_df = tables.read_table(spark, table)
    file_counts_df = lines_df.groupBy("file_name").agg(
        count("*").alias("rows_in_table"),
        count_if(col("ship_mode").isNull()).alias("missing_ship_modes"),
    )
    statuses_df = tables.read_table(spark, file_status_table_name(table))
    return (
        statuses_df.select("file_name", "status", "data_records", "invalid_rows")
        .join(file_counts_df, "file_name", "left")
        .fillna(0, ["rows_in_table", "missing_ship_modes"])
    )


def load_with_quarantine(
    raw_df: DataFrame, table: str, quarantine_table: str, take_over: bool = False
) -> RowLoadResult:
    """Overwrite ``table`` with the valid raw rows and ``quarantine_table`` with the rest, unmodified.

    Neither table is overwritten unless their combined row count equals the number of rows read.
    """
    return _load_validated_rows(
        classify_text_rows(raw_df), table, quarantine_table, take_over
    )


def load_typed(
    typed_df: DataFrame, table: str, quarantine_table: str, take_over: bool = False
) -> RowLoadResult:
    """Like ``load_with_quarantine``, but for typed input with floats and NaN for missing values."""
    return _load_validated_rows(
        classify_typed_rows(typed_df), table, quarantine_table, take_over
    )


def _load_validated_rows(
    classified_df: DataFrame, table: str, quarantine_table: str, take_over: bool
) -> RowLoadResult:
    spark = classified_df.sparkSession
    input_metrics = Observation()
    claim = TableClaim(
        spark,
        tables.get_partitioned_roles(table) | {quarantine_table: TableRole.WHOLE},
        take_over,
    )
    with Scratch(spark) as scratch:
        classified_df = scratch.keep(
            classified_df.observe(input_metrics, count("*").alias("rows"))
        )
        staged_valid = tables.stage_by_month(get_accepted_rows(classified_df), table)
        staged_invalid = tables.stage(rejected(classified_df), quarantine_table)
    rows_read = input_metrics.get["rows"]
    rows_staged = staged_valid.row_count + staged_invalid.row_count
    tables.require_count("stored or quarantined rows", rows_staged, rows_read)
    claim.make_room()
    tables.publish(staged_invalid)
    tables.publish_partitions(staged_valid)
    result = RowLoadResult(
        rows_read, staged_invalid.row_count, staged_valid.row_count, replaced=True
    )
    log.info("Loaded %s: %s", table, result)
    return result


def load_all_or_nothing(
    raw_df: DataFrame, table: str, take_over: bool = False
) -> RowLoadResult:
    """Overwrite ``table`` with the raw rows if all are valid; otherwise leave it unchanged."""
    TableClaim(raw_df.sparkSession, tables.get_partitioned_roles(table), take_over)
    rows_read, invalid_count = (
        validate_rows(raw_df).agg(count("*"), count_if(~col("is_valid"))).first()
    )
    if invalid_count:
        log.warning(
            "Refused the load of %s: %d of %d rows are invalid.",
            table,
            invalid_count,
            rows_read,
        )
        return RowLoadResult(rows_read, invalid_count, rows_loaded=0, replaced=False)
    rows_loaded = write_order_lines(get_valid_rows(raw_df), table, rows_read, take_over)
    return RowLoadResult(rows_read, 0, rows_loaded, replaced=True)


def run_sequential_loads(
    spark: SparkSession, batches: Iterable[DataFrame], table: str
) -> DataFrame:
    """Run an all-or-nothing load per batch and return a log of the table's totals after each run."""
    run_log = []
    for run_no, batch_df in enumerate(batches, start=1):
        result = load_all_or_nothing(batch_df, table)
        table_totals = (0, None, None)
        if spark.catalog.tableExists(table):
            table_df = tables.read_table(spark, table)
            table_totals = table_df.agg(
                count("*"), total_sales(), total_profit()
            ).first()
        run_log.append(
            (
                run_no,
                "loaded" if result.replaced else "refused",
                result.rows_read,
                *table_totals,
            )
        )
    return create_small_df(spark, run_log, _RUN_LOG_SCHEMA)
