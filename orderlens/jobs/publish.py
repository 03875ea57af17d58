"""Publish the reports and dashboard datasets, each under its own name in an output database.

All results of a job are published atomically (see ``sources.generations``), so readers never see a
mix of old and new data, and a failed job leaves the previous results in place. If a result name
conflicts with another tool's table, the job fails before reading any data unless ``take_over`` is set.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from orderlens.concurrency import side_by_side
from orderlens.functions import dates
from orderlens.functions.dates import REPORT_YEARS, ComparisonYears, sales_column
from orderlens.functions.money import discount_band_lower_bound, total
from orderlens.operators.cleaning import clean_with_dashboard_rules, with_calendar
from orderlens.operators.ranking import filter_top_n_candidates
from orderlens.plans import dashboard, measures, overview, reports
from orderlens.schema import WIDE_AMOUNT
from orderlens.scratch import Scratch
from orderlens.sources import generations, tables
from orderlens.sources.binding import bind_by_map, skipped_files
from orderlens.sources.catalog import TableClaim
from orderlens.sources.exports import read_exports

log = logging.getLogger(__name__)

REPORTS = (
    "top_products",
    "top_products_per_region",
    "monthly_sales_by_year",
    "best_month_per_category",
    "subcategory_growth",
    "profit_margin",
    "discount_band_profit",
    "top_states",
    "segment_ship_mode",
)
CALCULATED_TABLES = (
    "top_products_per_region_ties",
    "best_month_per_category_ties",
    "subcategory_growth_nulls",
)
DASHBOARD_DATASETS = (
    "kpi_cards_sliced",
    "monthly_trend_sliced",
    "sales_by_category_sliced",
    "sales_by_state_sliced",
    "sales_by_segment_sliced",
    "sales_by_region_sliced",
    "top_products_ties",
    *CALCULATED_TABLES,
    "profit_by_subcategory",
    "month_year_matrix",
    "ship_mode_performance",
    "discount_profit_points",
    "segment_ship_mode_matrix",
)
MODEL_TABLE = "model"

# Called after each result is staged and before any is published. Raising an exception aborts the job.
ProgressCallback = Callable[[tables.StagedWrite], None]

_MAX_CONCURRENT_WRITES = 8
_PRODUCTS_PER_REGION = 5


def log_progress(staged: tables.StagedWrite) -> None:
    log.info("Wrote %d row(s) for %s.", staged.row_count, staged.table)


class Publication:
    """Claims, stages and atomically publishes one job's results in the ``output`` database."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        names: Iterable[str],
        take_over: bool = False,
        progress: ProgressCallback = log_progress,
    ) -> None:
        self._claim = TableClaim(
            spark, generations.get_required_roles(output, names), take_over
        )
        self._spark = spark
        self._output = output
        self._progress = progress
        self._written: dict[str, tables.StagedWrite] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Stage a result without publishing it and return a DataFrame over the staged data."""
        tables.create_database(self._spark, self._output)
        self._stage(name, df, read_back=True)
        return self._written[name].read()

    def publish(self, results: Mapping[str, DataFrame]) -> generations.Generation:
        """Stage the remaining ``results``, then publish everything staged if all writes succeed.

        The results are written concurrently and verified together, since most are too small to
        saturate a cluster on their own.
        """
        tables.create_database(self._spark, self._output)
        writes = (
            partial(self._stage, *result, read_back=False) for result in results.items()
        )
        side_by_side(self._spark, writes, _MAX_CONCURRENT_WRITES)
        tables.verify_row_counts(self._spark, [self._written[name] for name in results])
        self._claim.make_room()
        staged_tables = {
            name: (staged.schema, staged.folder)
            for name, staged in self._written.items()
        }
        return generations.publish(self._spark, self._output, staged_tables)

    def _stage(self, name: str, df: DataFrame, read_back: bool) -> None:
        self._written[name] = tables.stage(
            df, f"{self._output}.{name}", read_back=read_back
        )
        self._progress(self._written[name])


def run_reports(
    spark: SparkSession,
    table: str,
    output: str,
    years: ComparisonYears = REPORT_YEARS,
    take_over: bool = False,
) -> DataFrame:
    """Build the nine reports from the cleaned ``table`` and publish them to the ``output`` database.

    Returns each ``report`` with its ``row_count`` and ``control_total``, read from the published data.
    """
    publication = Publication(spark, output, REPORTS, take_over)
    lines_df = tables.read_table(spark, table)
    with Scratch(spark) as scratch:
        publication.publish(
            build_report_tables(lines_df, SharedTotals(lines_df, scratch), years)
        )
    return compute_control_totals(spark, output, REPORTS, years).withColumnRenamed(
        "name", "report"
    )


def refresh_dashboard(
    source_df: DataFrame,
    selections_df: DataFrame,
    output: str,
    years: ComparisonYears = REPORT_YEARS,
    take_over: bool = False,
    progress: ProgressCallback = log_progress,
) -> DataFrame:
    """Snapshot the cleaned ``source_df`` as ``output.model`` and publish the datasets built from it.

    The saved slicer selections in ``selections_df`` filter the overview page only. Returns the
    updated control totals from ``get_dashboard_totals``.
    """
    spark = source_df.sparkSession
    publication = Publication(
        spark, output, [MODEL_TABLE, *DASHBOARD_DATASETS], take_over, progress
    )
    model_df = publication.write(MODEL_TABLE, with_calendar(source_df))
    with Scratch(spark) as scratch:
        aggregates = SharedTotals(model_df, scratch, by_place=True)
        publication.publish(
            build_dashboard_tables(model_df, aggregates, selections_df, years)
        )
    return get_dashboard_totals(spark, output, years)


def get_dashboard_totals(
    spark: SparkSession, output: str, years: ComparisonYears = REPORT_YEARS
) -> DataFrame:
    """Return each currently published ``dataset`` with its ``row_count`` and ``control_total``."""
    return compute_control_totals(
        spark, output, DASHBOARD_DATASETS, years
    ).withColumnRenamed("name", "dataset")


def build_dashboard_from_exports(
    spark: SparkSession,
    folder: str,
    output: str,
    years: ComparisonYears = REPORT_YEARS,
    take_over: bool = False,
) -> DataFrame:
    """Build ``output.model`` directly from CSV exports, using the dashboard's cleaning rules.

    Files with mismatched headers are listed in ``output.skipped_files``. Returns the nine measures,
    using wide types because prices and quantities in this model are not range-checked.
    """
    publication = Publication(spark, output, [MODEL_TABLE, "skipped_files"], take_over)
    with Scratch(spark) as scratch:
        exports = read_exports(spark, folder, multiline=False, scratch=scratch)
        lines_df = clean_with_dashboard_rules(bind_by_map(exports)).drop("file_name")
        publication.write(MODEL_TABLE, with_calendar(lines_df))
        model_df = publication.publish({"skipped_files": skipped_files(exports)}).read(
            MODEL_TABLE
        )
    model_df = model_df.withColumn("quantity", col("quantity").cast("decimal(38,0)"))
    return measures.compute_measures(model_df, years=years, money=WIDE_AMOUNT)


class SharedTotals:
    """Two pre-aggregations of the order lines that let most results avoid another scan.

    Both keep the source column names, with ``order_date`` truncated to the month, so they can replace
    the order lines in any analysis that only sums sales and profit by these keys. ``regional_leaders``
    holds the per-region top-N candidates from ``by_product``, so no ranking has to sort all products.

    Many results read ``by_month``, so its grain is as coarse as they allow. For the reports it is also
    grouped by discount band and includes line counts; ``by_place`` groups it by region and state
    instead, for the dashboard's slicers and map.
    """

    def __init__(
        self, lines_df: DataFrame, scratch: Scratch, by_place: bool = False
    ) -> None:
        sales, profit = (total(name).alias(name) for name in ("sale_price", "profit"))
        counts = count("*").alias("line_count"), count("profit").alias("profit_count")
        month = dates.month_start().alias("order_date")
        group_keys = [month, "category", "sub_category", "segment", "ship_mode"]

        def aggregate_by_month() -> DataFrame:
            if by_place:
                return scratch.keep(
                    lines_df.groupBy(*group_keys, "region", "state").agg(sales, profit)
                )
            return scratch.keep(
                lines_df.groupBy(*group_keys, discount_band_lower_bound()).agg(
                    sales, profit, *counts
                )
            )

        def aggregate_by_product() -> tuple[DataFrame, DataFrame]:
            sales_df = scratch.keep(lines_df.groupBy("region", "product_id").agg(sales))
            return sales_df, filter_top_n_candidates(
                sales_df, ["region"], "sale_price", _PRODUCTS_PER_REGION, scratch
            )

        product_dfs, self.by_month = side_by_side(
            lines_df.sparkSession, [aggregate_by_product, aggregate_by_month], 2
        )
        self.by_product, self.regional_leaders = product_dfs


def build_report_tables(
    lines_df: DataFrame, aggregates: SharedTotals, years: ComparisonYears
) -> dict[str, DataFrame]:
    """Build the nine reports. Only ``top_states`` needs detail that the shared aggregates lack."""
    return {
        "top_products": reports.top_products(aggregates.by_product),
        "top_products_per_region": reports.top_products_per_region(
            aggregates.regional_leaders, _PRODUCTS_PER_REGION
        ),
        "monthly_sales_by_year": reports.monthly_sales_by_year(
            aggregates.by_month, years
        ),
        "best_month_per_category": reports.best_month_per_category(aggregates.by_month),
        "subcategory_growth": reports.subcategory_growth(aggregates.by_month, years),
        "profit_margin": reports.profit_margin(aggregates.by_month),
        "discount_band_profit": reports.discount_band_profit(
            aggregates.by_month, summed=True
        ),
        "top_states": reports.top_states(lines_df),
        "segment_ship_mode": reports.segment_ship_mode(aggregates.by_month),
    }


def build_calculated_tables(
    aggregates: SharedTotals, years: ComparisonYears
) -> dict[str, DataFrame]:
    """Build the three calculated tables that the dashboard materializes on each refresh."""
    return {
        "top_products_per_region_ties": dashboard.top_products_per_region_ties(
            aggregates.regional_leaders, _PRODUCTS_PER_REGION
        ),
        "best_month_per_category_ties": dashboard.best_month_per_category_ties(
            aggregates.by_month
        ),
        "subcategory_growth_nulls": dashboard.subcategory_growth_nulls(
            aggregates.by_month, years
        ),
    }


def build_dashboard_tables(
    lines_df: DataFrame,
    aggregates: SharedTotals,
    selections_df: DataFrame,
    years: ComparisonYears,
) -> dict[str, DataFrame]:
    """Build the datasets for the overview, product and operations pages, in that order."""
    monthly_df = aggregates.by_month
    year_range = range(min(years) - 1, max(years) + 2)
    return {
        "kpi_cards_sliced": overview.kpi_cards(lines_df, selections_df, years),
        "monthly_trend_sliced": overview.monthly_trend(monthly_df, selections_df),
        "sales_by_category_sliced": overview.sales_by(
            monthly_df, selections_df, "category"
        ),
        "sales_by_state_sliced": overview.sales_by(monthly_df, selections_df, "state"),
        "sales_by_segment_sliced": overview.sales_share_by(
            monthly_df, selections_df, "segment"
        ),
        "sales_by_region_sliced": overview.sales_by(
            monthly_df, selections_df, "region"
        ),
        "top_products_ties": dashboard.top_products_ties(aggregates.by_product),
        **build_calculated_tables(aggregates, years),
        "profit_by_subcategory": dashboard.profit_by_subcategory(monthly_df),
        "month_year_matrix": dashboard.month_year_matrix(monthly_df, year_range),
        "ship_mode_performance": dashboard.ship_mode_performance(monthly_df),
        "discount_profit_points": dashboard.discount_profit_points(lines_df),
        "segment_ship_mode_matrix": dashboard.segment_ship_mode_matrix(monthly_df),
    }


def publish_results(
    spark: SparkSession,
    results: Mapping[str, DataFrame],
    output: str,
    take_over: bool = False,
) -> generations.Generation:
    """Atomically publish arbitrary ``results`` to the ``output`` database."""
    return Publication(spark, output, results, take_over).publish(results)


def compute_control_totals(
    spark: SparkSession, output: str, names: Iterable[str], years: ComparisonYears
) -> DataFrame:
    """Return each result's ``name``, ``row_count`` and ``control_total`` (its main amount column's sum)."""
    generation = generations.get_current_generation(spark, output)
    preferred_columns = [
        "total_sales",
        "sales",
        "month_sales",
        sales_column(years.compare),
        "total_profit",
        "profit",
        dashboard.SHIP_MODES[0].lower(),
    ]

    def summarize_table(name: str) -> DataFrame:
        published_df = generation.read(name)
        amount_column = next(
            column for column in preferred_columns if column in published_df.columns
        )
        return published_df.agg(
            lit(name).alias("name"),
            count("*").alias("row_count"),
            total(amount_column).alias("control_total"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, names))
