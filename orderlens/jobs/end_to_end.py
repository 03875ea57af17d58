"""End-to-end pipeline from raw CSV exports to the order table, reports and dashboard tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlens.functions.dates import REPORT_YEARS, ComparisonYears
from orderlens.jobs import publish
from orderlens.jobs.load import export_load_roles, load_exports
from orderlens.plans import measures
from orderlens.scratch import Scratch
from orderlens.sources import generations, tables
from orderlens.sources.catalog import TableClaim

RESULT_TABLES = (*publish.REPORTS, *publish.CALCULATED_TABLES, "summary")


@dataclass(frozen=True)
class PipelineConfig:
    """The input path of the exports, the target order table and the output database for results.

    ``take_over`` allows the run to replace same-named tables created by another tool.
    """

    exports: str
    database: str
    output: str
    table: str = "order_lines"
    years: ComparisonYears = REPORT_YEARS
    take_over: bool = False


def run(spark: SparkSession, config: PipelineConfig) -> DataFrame:
    """Load and verify the order table, then build and publish the results from that table alone.

    Every step overwrites its output, so a failed run is recovered by rerunning it. If any target
    table belongs to another tool, ``TableOwnershipError`` is raised before the first step.
    Returns the ``summary`` table: one row with the load counts and the nine measures.
    """
    table = f"{config.database}.{config.table}"
    take_over = config.take_over
    TableClaim(
        spark,
        export_load_roles(table)
        | generations.get_required_roles(config.output, RESULT_TABLES),
        take_over,
    )
    load_result = load_exports(
        spark, config.exports, config.database, config.table, take_over=take_over
    )
    lines_df = tables.read_table(spark, table)
    count_cols = [
        lit(getattr(load_result, name)).cast("bigint").alias(name)
        for name in ("files_loaded", "files_refused", "rows_loaded")
    ]
    with Scratch(spark) as scratch:
        aggregates = publish.SharedTotals(lines_df, scratch)
        results = {
            **publish.build_report_tables(lines_df, aggregates, config.years),
            **publish.build_calculated_tables(aggregates, config.years),
            "summary": measures.compute_measures(lines_df, years=config.years).select(
                *count_cols, "*"
            ),
        }
        return publish.publish_results(spark, results, config.output, take_over).read(
            "summary"
        )
