"""Report the rows that a reload added, removed or changed, which row counts alone cannot show."""

import logging
from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.differences import diff_lines
from orderlens.scratch import Scratch
from orderlens.sources import tables
from orderlens.sources.catalog import TableClaim, TableRole

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReconciliationResult:
    """Row counts of two table versions, and the number of keys and lines that differ."""

    old_rows: int
    new_rows: int
    differing_keys: int
    lines_removed: int
    lines_added: int


def reconcile_tables(
    spark: SparkSession,
    old_table: str,
    new_table: str,
    output: str,
    take_over: bool = False,
) -> ReconciliationResult:
    """Compare two stored order tables with ``diff_lines`` and overwrite ``output`` with the diff.

    Either input may be owned by another tool. Nothing is published unless the old row count, minus
    removed lines and plus added lines, equals the new row count.
    """
    claim = TableClaim(spark, {output: TableRole.WHOLE}, take_over)
    old_df = tables.read_table(spark, old_table)
    new_df = tables.read_table(spark, new_table)
    row_counts = Observation()
    with Scratch(spark) as scratch:
        staged = tables.stage(diff_lines(old_df, new_df, scratch, row_counts), output)
    diff_totals = (
        staged.read().agg(F.sum("lines_removed"), F.sum("lines_added")).first()
    )
    removed, added = (count or 0 for count in diff_totals)
    old_rows = row_counts.get["old_rows"]
    new_rows = row_counts.get["new_rows"]
    result = ReconciliationResult(old_rows, new_rows, staged.row_count, removed, added)
    tables.require_count(
        f"rows in {new_table}", result.new_rows, result.old_rows - removed + added
    )
    claim.make_room()
    tables.publish(staged)
    log.info("Compared %s with %s: %s", old_table, new_table, result)
    return result
