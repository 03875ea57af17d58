"""Tests that regional top-N results from a pruned candidate set match a full ranking."""

import random

import pytest

from orderlens.functions.dates import REPORT_YEARS
from orderlens.jobs import publish
from orderlens.plans import dashboard, reports
from orderlens.scratch import Scratch
from tests.support import assert_rows, make_clean_df, make_line

_RNG = random.Random(8)
PRICES = {
    "distinct": _RNG.sample(range(1, 10_000), 2000),
    None: [_RNG.randint(-500, 500) for _ in range(1000)],
    "tied": [9, 8, 8, *[7] * 6, *[1] * 100],
    "losses and blanks": [None, None, *range(-100, 0)],
    "mostly blanks": [3, -2, *[None] * 6],
    "few": [2, 1],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        make_line(region=region, product_id=f"P{index}", list_price=price)
        for region, prices in PRICES.items()
        for index, price in enumerate(prices)
    ]
    return make_clean_df(spark, rows)


@pytest.fixture(scope="module")
def results(spark, lines):
    aggregates = publish.SharedTotals(lines, Scratch(spark))
    return {
        **publish.build_report_tables(lines, aggregates, REPORT_YEARS),
        **publish.build_calculated_tables(aggregates, REPORT_YEARS),
    }


@pytest.mark.parametrize(
    "top_list",
    [reports.top_products_per_region, dashboard.top_products_per_region_ties],
    ids=lambda top_list: top_list.__name__,
)
def test_regional_top_n_prunes_candidates_and_matches_full_ranking(
    spark, lines, results, top_list
):
    actual_df = results[top_list.__name__]
    assert_rows(actual_df, top_list(lines))
    assert spark.read.parquet(*actual_df.inputFiles()).count() < 100
