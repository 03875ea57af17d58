"""Tests for the physical plan properties the analyses need to scale to large tables."""

import re
from inspect import getmembers, isfunction
from pathlib import Path

import pytest

from orderlens.jobs import corrections, load
from orderlens.operators.changes import get_latest_changes
from orderlens.operators.cleaning import clean_with_dashboard_rules, clean_lines
from orderlens.operators.validation import get_valid_rows
from orderlens.queries import analyses, cleaning, dashboard, inputs, reports
from orderlens.scratch import Scratch
from orderlens.sources import tables
from orderlens.sources.datasets import read_dataset
from tests.support import (
    assert_rows,
    make_clean_df,
    make_landed_df,
    make_line,
    settings,
    make_text_row,
)

# HotSpot does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_BYTECODE_LIMIT = 8000

EXACT_QUERIES = [
    query
    for module in (reports, dashboard, analyses, cleaning)
    for _, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__
]


@pytest.fixture
def plan(capsys, spark):
    def explain(df, mode="simple"):
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", EXACT_QUERIES, ids=lambda query: query.__name__)
def test_no_cartesian_join_nested_loop_join_or_python_udf(
    spark, sample_dir, plan, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|Pandas", plan(query(spark, sample_dir))
    )


def test_top_products_prunes_columns_and_avoids_global_sort(spark, sample_dir, plan):
    plan_text = plan(reports.top_products(spark, sample_dir))
    assert (
        "struct<product_id:string,list_price:decimal(10,2),discount_percent:int>"
        in plan_text
    )
    assert "TakeOrderedAndProject" in plan_text and plan_text.count("Exchange") == 1


def test_top_n_per_group_applies_limit_before_shuffle(spark, sample_dir, plan):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan(reports.top_products_per_region(spark, sample_dir)),
    )


def test_cleaning_parses_each_value_once_and_does_not_shuffle(spark, sample_dir, plan):
    with settings(spark, {"spark.sql.debug.maxToStringFields": 100}):
        plan_text = plan(get_valid_rows(inputs.read_raw_extract(spark, sample_dir)))
    assert "Exchange" not in plan_text and plan_text.count("regexp_extract(") == 5


def test_dashboard_sale_price_reads_only_its_two_input_columns(spark, plan):
    # Synthetic cases: (list_price, discount_percent, expected sale_price).
    cases = [
        ("10", "10", 9),
        ("10", "10", 9),
        (" +2.5 ", "0.5", 2),
        ("2.5000001", "-100", 6),
        (None, "1", None),
        ("10", None, None),
        ("", "1", None),
        ("ten", "1", None),
        ("9" * 19, "0", None),
    ]
    rows = [
        make_text_row(list_price=price, discount_percent=percent)
        for price, percent, _ in cases
    ]
    sales_df = clean_with_dashboard_rules(
        Scratch(spark).keep(make_landed_df(spark, rows))
    ).select("sale_price")
    assert "ReadSchema: struct<list_price:string,discount_percent:string>" in plan(
        sales_df
    )
    assert_rows(sales_df, [case[2:] for case in cases])


def test_summary_refresh_pushes_down_month_filter(spark, sample_dir, plan):
    lines = inputs.read_clean_order_lines(spark, sample_dir)
    latest_changes = clean_lines(
        get_latest_changes(read_dataset(spark, sample_dir, "order_changes"))
    )
    lines_with_month = lines.withColumn(tables.PARTITION, tables.month_partition())
    months, corrected_df = corrections.apply_changes_to_months(
        lines_with_month, latest_changes
    )
    assert f"GreaterThanOrEqual(order_date,{months[0]}-01)" in plan(corrected_df)


@pytest.fixture(scope="module")
def stored_by_month(spark):
    order_dates = [
        "0001-01-31",
        "1582-10-10",
        "2022-03-01",
        "2023-02-28",
        "2023-03-31",
        "2024-02-29",
    ]
    rows = [
        make_line(order_date=order_date)
        for order_date in [*order_dates, "9999-12-31", None, None]
    ]
    lines = make_clean_df(spark, rows)
    table = f"{tables.create_temp_database(spark)}.lines"
    load.write_order_lines(lines, table)
    return lines, table


@pytest.mark.parametrize(
    ("condition", "months"),
    [
        ("order_date = '2024-02-29'", {"2024-02"}),
        ("order_date BETWEEN '2023-02-28' AND '2023-03-01'", {"2023-02", "2023-03"}),
        ("order_date < '2000-01-01'", {"0001-01", "1582-10"}),
        ("year(order_date) = 2023", {"2023-02", "2023-03"}),
        ("month(order_date) = 3 AND region = 'East'", {"2022-03", "2023-03"}),
    ],
)
def test_date_filter_on_table_prunes_month_partitions(
    spark, database, stored_by_month, plan, condition, months
):
    lines = stored_by_month[0]
    table = f"{database}.lines"
    load.write_order_lines(lines, table)
    # Corrupt the other months' files so that the query fails if it reads any of them.
    for file in tables.read_table(
        spark, table, lambda key: key not in months
    ).inputFiles():
        Path(file.removeprefix("file:")).write_text("not Parquet")
    filtered_df = spark.table(table).where(condition)
    assert re.search(
        r"PartitionFilters: \[[^]]*dynamicpruningexpression\(partition",
        plan(filtered_df),
    )
    assert_rows(filtered_df, lines.where(condition))


@pytest.mark.parametrize(
    "condition", ["true", "order_date IS NULL", "order_date <> '2022-3-1'"]
)
def test_calendar_join_drops_no_rows(spark, stored_by_month, condition):
    lines, table = stored_by_month
    assert_rows(spark.table(table).where(condition), lines.where(condition))


def test_stale_dataframe_reads_one_complete_load_after_two_reloads(spark, database):
    table, dfs = f"{database}.lines", []
    for month_count in (1, 2, 3):
        rows = [
            make_line(order_date=f"2023-0{month + 1}-01")
            for month in range(month_count)
        ]
        load.write_order_lines(make_clean_df(spark, rows), table)
        dfs.append(spark.table(table))
    assert [df.count() for df in dfs] == [3, 2, 3]
