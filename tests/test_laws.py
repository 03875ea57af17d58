"""Test invariants that must hold across results for any input data."""

import pytest

from orderlens.plans import breakdowns, dashboard, measures, products, reports
from orderlens.queries.inputs import read_clean_order_lines
from tests.support import assert_rows, collect_tuples


@pytest.fixture(scope="module")
def lines(spark, awkward_dir):
    return read_clean_order_lines(spark, awkward_dir)


@pytest.fixture(scope="module")
def overall(lines):
    return measures.compute_measures(lines).first()


def sum_columns(df, *columns):
    return sum(
        value
        for row in collect_tuples(df.select(*columns))
        for value in row
        if value is not None
    )


@pytest.mark.parametrize(
    "breakdown",
    [
        reports.profit_margin,
        reports.segment_ship_mode,
        dashboard.ship_mode_performance,
        breakdowns.discount_band_by_subcategory,
        breakdowns.order_totals,
        breakdowns.monthly_summary,
    ],
)
def test_group_totals_sum_to_grand_total(lines, overall, breakdown):
    assert sum_columns(breakdown(lines), "total_sales") == overall.total_sales
    assert sum_columns(breakdown(lines), "total_profit") == overall.total_profit


def test_matrices_and_pareto_curve_reconcile_with_total_sales(lines, overall):
    month_df = dashboard.month_year_matrix(lines)
    ship_mode_df = dashboard.segment_ship_mode_matrix(lines)
    assert sum_columns(month_df, *month_df.columns[2:]) == overall.total_sales
    assert sum_columns(ship_mode_df, *ship_mode_df.columns[1:]) == overall.total_sales
    last_row = products.product_revenue_pareto(lines).orderBy("rn").tail(1)[0]
    assert (last_row.running_sales, last_row.running_share) == (
        overall.total_sales,
        1.0,
    )


def test_every_line_and_order_is_counted_once(lines, overall):
    for result_df in (
        reports.discount_band_profit(lines),
        dashboard.discount_profit_points(lines),
    ):
        assert sum_columns(result_df, "order_lines") == lines.count()
    assert breakdowns.order_totals(lines).count() == overall.total_orders


@pytest.mark.parametrize(
    "analysis",
    [
        reports.top_products_per_region,
        reports.best_month_per_category,
        measures.slicer_cube,
        products.product_growth,
        products.product_revenue_pareto,
    ],
)
def test_results_are_independent_of_row_order_and_partitioning(lines, analysis):
    shuffled_df = lines.repartition(7, "city").sortWithinPartitions("quantity")
    assert_rows(analysis(shuffled_df), analysis(lines))
