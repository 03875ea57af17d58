"""Tests for full loads from CSV exports and landed rows."""

import datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from orderlens.jobs import corrections, load, publish
from orderlens.plans.breakdowns import monthly_summary
from orderlens.schema import CLEAN_SCHEMA, HEADER_MAP
from orderlens.sources import tables
from tests import awkward_files, by_hand
from tests.support import (
    HEADER,
    assert_rows,
    make_clean_df,
    make_csv_line,
    make_landed_df,
    make_line,
    make_text_row,
    collect_tuples,
    write_files,
)

FILES = awkward_files.generate_order_exports()


def stop(*args, **kwargs):
    raise InterruptedError


def read_order_ids(spark, table):
    return sorted(row.order_id for row in tables.read_table(spark, table).collect())


def test_each_file_loads_atomically(spark, database, tmp_path):
    folder = write_files(tmp_path, FILES)
    table = f"{database}.lines"
    result = load.load_exports(spark, folder, database, "lines", keep_file_name=True)

    rows_by_file = {
        name: by_hand.expected_loaded_rows(content) for name, content in FILES.items()
    }
    expected_rows = [
        (name, *row.values())
        for name, loaded in rows_by_file.items()
        for row in loaded or []
    ]
    expected_audit = [
        (name, *by_hand.expected_file_audit(content)) for name, content in FILES.items()
    ]
    assert {row[1] for row in expected_audit} == {"loaded", "invalid", "broken"}
    assert_rows(spark.table(table), expected_rows)
    assert_rows(load.audit_files(spark, table), expected_audit)

    rejected_files = {name for name, loaded in rows_by_file.items() if loaded is None}
    rejected_df = spark.table(load.file_status_table_name(table)).filter(
        "reason IS NOT NULL"
    )
    assert {row.file_name for row in rejected_df.collect()} == rejected_files
    record_count, null_mode_count = (
        sum(row[index] for row in expected_audit) for index in (2, 5)
    )
    assert result == load.ExportLoadResult(
        len(FILES) - len(rejected_files),
        len(rejected_files),
        record_count,
        len(expected_rows),
        null_mode_count,
    )


def test_interrupted_load_preserves_table_and_rerun_adds_no_duplicates(
    spark, tmp_path, monkeypatch
):
    first_dir = write_files(
        tmp_path / "first", {"a.csv": f"{HEADER}\n{make_csv_line(order_id='1')}"}
    )
    second_dir = write_files(
        tmp_path / "second", {"b.csv": f"{HEADER}\n{make_csv_line(order_id='2')}"}
    )
    assert not spark.catalog.databaseExists("new_shop")
    load.load_exports(spark, first_dir, "new_shop", "lines")
    assert spark.table("new_shop.lines").schema == CLEAN_SCHEMA

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "publish_partitions", stop)
        load.load_exports(spark, second_dir, "new_shop", "lines")
    assert read_order_ids(spark, "new_shop.lines") == [1]
    assert spark.table("new_shop.lines_files").first().file_name == "a.csv"

    load.load_exports(spark, second_dir, "new_shop", "lines")
    assert read_order_ids(spark, "new_shop.lines") == [2]


def test_invalid_rows_are_written_only_to_quarantine(spark, database):
    raw_df = make_landed_df(
        spark,
        [make_text_row(), make_text_row(quantity="2.5", city="N/A"), make_text_row()],
    )
    table = f"{database}.lines"
    quarantine = f"{database}.quarantine"
    for _ in range(2):
        assert load.load_with_quarantine(
            raw_df, table, quarantine
        ) == load.RowLoadResult(3, 1, 2, True)
        assert_rows(spark.table(table).select("row_id"), [(0,), (2,)])
        quarantined_df = spark.table(quarantine).select(
            "row_id", "city", "quantity", "reason"
        )
        assert collect_tuples(quarantined_df) == [
            (1, "N/A", "2.5", "quantity: does_not_fit")
        ]


def test_valid_batch_clears_quarantine(spark, database):
    table = f"{database}.lines"
    quarantine = f"{database}.quarantine"
    load.load_with_quarantine(
        make_landed_df(spark, [make_text_row(quantity="x")]), table, quarantine
    )
    valid_df = make_landed_df(spark, [make_text_row()] * 3)
    assert load.load_with_quarantine(valid_df, table, quarantine) == load.RowLoadResult(
        3, 0, 3, True
    )
    assert tables.read_table(spark, quarantine).isEmpty()


def test_row_count_mismatch_aborts_load_before_publishing(spark, database, monkeypatch):
    monkeypatch.setattr(load, "rejected", lambda validated_df: validated_df.limit(0))
    with pytest.raises(tables.RowCountMismatchError):
        raw_df = make_landed_df(spark, [make_text_row(quantity="x")])
        load.load_with_quarantine(raw_df, f"{database}.lines", f"{database}.quarantine")
    assert spark.catalog.listTables(database) == []


def test_rejected_load_leaves_table_unchanged(spark, database):
    invalid_df, one_row_df, two_row_df, empty_df = (
        make_landed_df(spark, rows)
        for rows in (
            [make_text_row(), make_text_row(list_price="1e3")],
            [make_text_row()],
            [make_text_row()] * 2,
            [],
        )
    )
    line_sales, line_profit = Decimal(10), Decimal(4)
    assert collect_tuples(
        load.run_sequential_loads(
            spark,
            [invalid_df, one_row_df, invalid_df, two_row_df, empty_df],
            f"{database}.lines",
        )
    ) == [
        (1, "refused", 2, 0, None, None),
        (2, "loaded", 1, 1, line_sales, line_profit),
        (3, "refused", 2, 1, line_sales, line_profit),
        (4, "loaded", 2, 2, 2 * line_sales, 2 * line_profit),
        (5, "loaded", 0, 0, None, None),
    ]


def test_dashboard_builds_directly_from_exports(spark, database, tmp_path):
    measures = publish.build_dashboard_from_exports(
        spark, write_files(tmp_path, FILES), database
    )
    rows = [
        row
        for content in FILES.values()
        for row in by_hand.expected_dashboard_rows(content)
    ]
    assert_rows(measures, [by_hand.compute_dashboard_measures(rows)])
    assert {"order_year", "order_month", "month_name"} < set(
        spark.table(f"{database}.model").columns
    )
    skipped_count = sum(
        by_hand.parse_by_header_map(content) is None for content in FILES.values()
    )
    assert spark.table(f"{database}.skipped_files").count() == skipped_count


def test_nothing_is_published_if_any_write_fails(spark, database):
    publish.publish_results(spark, {"a": spark.range(1), "b": spark.range(1)}, database)
    failing_df = spark.range(2).filter("assert_true(id < 1) IS NULL")
    with pytest.raises(Exception, match="is not true"):
        publish.publish_results(spark, {"a": spark.range(5), "b": failing_df}, database)
    assert tables.read_table(spark, f"{database}.a").count() == 1


def test_every_file_in_the_folder_gets_a_status(spark, database, tmp_path):
    valid_csv = f"{HEADER}\n{make_csv_line()}"
    files = {
        "a.csv": valid_csv,
        "_b.csv": valid_csv,
        "2023/c.csv": valid_csv,
        "2023/.d/e.csv": valid_csv,
        "f.csv": "",
    }
    result = load.load_exports(spark, write_files(tmp_path, files), database, "lines")
    assert (result.files_loaded, result.files_refused, result.rows_loaded) == (2, 3, 2)
    assert dict(
        collect_tuples(
            spark.table(f"{database}.lines_files").select("file_name", "status")
        )
    ) == {
        "a.csv": "loaded",
        "_b.csv": "hidden",
        "2023/c.csv": "loaded",
        "2023/.d": "hidden",
        "f.csv": "broken",
    }


def test_typed_load_replaces_unowned_table_only_with_take_over(spark, database):
    late_timestamp = datetime.datetime(2023, 1, 15, 23, 30)
    nan = float("nan")
    base_row = make_line(order_date=late_timestamp) | {
        "cost_price": 6.0,
        "list_price": 10.0,
        "quantity": 1.0,
    }
    overrides = [
        {
            "list_price": 0.1 + 0.2,
            "cost_price": nan,
            "quantity": nan,
            "city": "N/A",
            "state": " x",
        },
        {"city": "x" * 101},
        {"quantity": 2.5, "cost_price": float("inf")},
        {"list_price": 99_999_999.0, "discount_percent": -100},
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist([base_row | override for override in overrides])
    )
    df = df.toDF(*HEADER_MAP)
    table = f"{database}.lines"
    quarantine = f"{database}.quarantine"
    spark.range(2).write.saveAsTable(table)
    with pytest.raises(ValueError, match="not stored in partitions"):
        load.load_typed(df.filter("raise_error('read') IS NULL"), table, quarantine)
    assert_rows(spark.table(table), [(0,), (1,)])

    assert load.load_typed(df, table, quarantine, take_over=True) == load.RowLoadResult(
        4, 3, 1, True
    )
    expected_row = make_line(
        list_price="0.30", cost_price=None, quantity=None, city=None, state=" x"
    )
    assert_rows(tables.read_table(spark, table), make_clean_df(spark, [expected_row]))
    assert sorted(row.reason for row in spark.table(quarantine).collect()) == [
        "city: does_not_fit",
        "cost_price: does_not_fit; quantity: does_not_fit",
        "sale_price: does_not_fit; profit: does_not_fit",
    ]
    (backup_table,) = [
        t.name for t in spark.catalog.listTables(database) if "__replaced" in t.name
    ]
    assert_rows(spark.table(f"{database}.{backup_table}"), [(0,), (1,)])


def test_period_reload_does_not_rewrite_other_months(spark, database, monkeypatch):
    table = f"{database}.lines"
    order_dates = ["2023-01-09", "2023-01-10", "2023-02-28", "2023-03-01", None]
    existing_rows = [
        make_line(order_id=order_id, order_date=order_date)
        for order_id, order_date in enumerate(order_dates)
    ]
    load.write_order_lines(make_clean_df(spark, existing_rows), table)
    corrections.build_summary(tables.read_table(spark, table), f"{table}_monthly")
    march_files = {
        path for path in tables.read_table(spark, table).inputFiles() if "3-03/" in path
    }
    new_rows = [
        ("7", "2023-01-20", "1"),
        ("8", "2023-01-09", "1"),
        ("9", "2023-01-20", "x"),
    ]
    raw_df = make_landed_df(
        spark,
        [make_text_row(order_id=k, order_date=d, quantity=q) for k, d, q in new_rows],
    )
    period = datetime.date(2023, 1, 10), datetime.date(2023, 2, 28)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "publish_partitions", stop)
        corrections.reload_period(raw_df, table, *period)
    assert read_order_ids(spark, table) == [0, 1, 2, 3, 4]
    for removed_count in (2, 1):
        result = corrections.reload_period(
            raw_df, table, *period, summary=f"{table}_monthly"
        )
        assert result == corrections.PeriodReloadResult(
            removed_count, lines_added=1, rows_not_loaded=2
        )
        assert read_order_ids(spark, table) == [0, 3, 4, 7]
        expected_summary = monthly_summary(spark.table(table))
        assert_rows(spark.table(f"{table}_monthly").drop("refreshed"), expected_summary)
    assert march_files and march_files < set(
        tables.read_table(spark, table).inputFiles()
    )
