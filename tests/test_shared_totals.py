"""Tests that reports built from shared aggregates match those computed directly from order lines."""

import random

import pytest

from orderlens.functions.dates import REPORT_YEARS
from orderlens.jobs import publish
from orderlens.plans import dashboard, reports
from orderlens.scratch import Scratch
from tests.support import assert_rows, make_clean_df, make_line

MONTHLY_TOTALS_QUERIES = [
    reports.monthly_sales_by_year,
    reports.best_month_per_category,
    reports.subcategory_growth,
    reports.profit_margin,
    reports.discount_band_profit,
    reports.segment_ship_mode,
    dashboard.best_month_per_category_ties,
    dashboard.subcategory_growth_nulls,
]
VALUES_BY_COLUMN = {
    "order_date": [None, "2022-03-01", "2023-03-31"],
    "state": [None, "North", "South"],
    "category": [None, "", "Garden"],
    "ship_mode": [None, "Ground"],
    "cost_price": [None, "6.01"],
    "list_price": [None, "-3.33", "10.05"],
    "discount_percent": [None, -1, *range(7), 200],
}
_RNG = random.Random(4)
_RANDOM_LINES = [
    make_line(
        **{name: _RNG.choice(values) for name, values in VALUES_BY_COLUMN.items()}
    )
    for _ in range(500)
]
LINES_BY_SCENARIO = {
    "none": [],
    "odd and repeated": [*_RANDOM_LINES, *_RANDOM_LINES[:100]],
    "a band without any profit": [
        make_line(),
        make_line(discount_percent=2, cost_price=None),
    ],
}


def build_result_tables(lines):
    aggregates = publish.SharedTotals(lines, Scratch(lines.sparkSession))
    return {
        **publish.build_report_tables(lines, aggregates, REPORT_YEARS),
        **publish.build_calculated_tables(aggregates, REPORT_YEARS),
    }


@pytest.mark.parametrize("rows", LINES_BY_SCENARIO.values(), ids=LINES_BY_SCENARIO)
def test_results_from_shared_aggregates_match_direct_queries(spark, rows):
    lines = make_clean_df(spark, rows)
    results = build_result_tables(lines)
    for query in MONTHLY_TOTALS_QUERIES:
        assert results[query.__name__].dtypes == query(lines).dtypes
        assert_rows(results[query.__name__], query(lines))


def test_results_read_one_row_per_discount_band_regardless_of_cardinality(spark):
    rows = [
        make_line(state=f"S{i}", region=f"R{i % 5}", discount_percent=i)
        for i in range(50)
    ]
    results = build_result_tables(Scratch(spark).keep(make_clean_df(spark, rows)))
    for query in MONTHLY_TOTALS_QUERIES:
        assert spark.read.parquet(*results[query.__name__].inputFiles()).count() == 4
