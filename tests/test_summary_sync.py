"""Tests for incrementally syncing the monthly summary after any change to its source table."""

import datetime

import pytest

from orderlens.jobs import corrections
from orderlens.jobs.load import write_order_lines
from orderlens.plans.breakdowns import monthly_summary
from orderlens.schema import CHANGE_SCHEMA
from orderlens.sources import lineage, tables
from orderlens.sources.catalog import TableOwnershipError
from tests.support import assert_rows, make_clean_df, make_df, make_line

NOON = datetime.datetime(2024, 1, 1, 12, tzinfo=datetime.UTC)


class OrdersFixture:
    """Order lines table with order 1 in January, order 2 in February and order 3 undated."""

    def __init__(self, spark, database):
        self.spark = spark
        self.table = f"{database}.lines"
        self.summary = f"{database}.summary"
        self.load("2023-01-20", "2023-02-20", None)

    def load(self, *order_dates):
        rows = [
            make_line(order_id=i, order_date=date)
            for i, date in enumerate(order_dates, start=1)
        ]
        write_order_lines(make_clean_df(self.spark, rows), self.table)

    def change(self, change_kind, summary_table=None, **overrides):
        row = {
            "change_id": 1,
            "changed_at": NOON,
            "change_kind": change_kind,
        } | make_line(**overrides)
        changes_df = make_df(self.spark, [row], CHANGE_SCHEMA)
        corrections.merge_changes(
            changes_df, self.table, f"{self.table}_rejects", summary_table
        )

    def sync(self, take_over=False):
        """Sync the summary, assert it matches a full recompute and return the refreshed months."""
        months = corrections.sync_summary(
            self.spark, self.table, self.summary, take_over
        )
        lines_df, summary_df = (
            tables.read_table(self.spark, name) for name in (self.table, self.summary)
        )
        assert_rows(summary_df.drop("refreshed"), monthly_summary(lines_df))
        return months


@pytest.fixture
def shop(spark, database):
    return OrdersFixture(spark, database)


def test_sync_reads_only_stale_partitions(shop, monkeypatch):
    assert shop.sync() == ["2023-01", "2023-02", "undated"]
    shop.change("delete", order_id=1)
    shop.change("upsert", order_id=2, order_date="2023-02-21", list_price=30)
    shop.change("upsert", shop.summary, order_id=4, order_date="2023-04-01")
    scanned_partitions = []

    def monthly_summary_spy(lines_df):
        scanned_partitions.extend(file.split("/")[-2] for file in lines_df.inputFiles())
        return monthly_summary(lines_df)

    monkeypatch.setattr(corrections, "monthly_summary", monthly_summary_spy)
    assert shop.sync() == ["2023-01", "2023-02"]
    assert shop.sync() == [] and scanned_partitions == ["partition_key=2023-02"]


def test_full_load_triggers_rebuild_even_when_empty(spark, shop):
    shop.sync()
    shop.load("2023-05-01")
    assert shop.sync() == ["2023-01", "2023-02", "2023-05", "undated"]
    assert_rows(tables.read_table(spark, shop.summary).select("refreshed"), [(False,)])
    shop.load()
    assert shop.sync() == ["2023-05"]


def test_build_includes_concurrently_merged_month(shop, monkeypatch):
    def summarize_with_concurrent_merge(lines_df):
        monkeypatch.undo()
        shop.change("upsert", order_id=4, order_date="2023-04-01")
        return monthly_summary(lines_df)

    monkeypatch.setattr(corrections, "monthly_summary", summarize_with_concurrent_merge)
    assert shop.sync() == ["2023-01", "2023-02", "2023-04", "undated"]


def test_recomputes_months_published_without_lineage(spark, shop, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(lineage, "note", lambda *args: None)
        shop.sync()
    assert len(shop.sync()) == 3
    corrections.build_summary(
        make_clean_df(spark, [make_line(list_price=99)]), shop.summary
    )
    assert len(shop.sync()) == 3


def test_replacing_unowned_table_requires_take_over(spark, shop):
    spark.range(1).write.saveAsTable(shop.summary)
    with pytest.raises(TableOwnershipError):
        shop.sync()
    assert (
        spark.table(shop.summary).count() == 1 and len(shop.sync(take_over=True)) == 3
    )


def test_rejects_source_table_as_summary_target(spark, shop):
    with pytest.raises(ValueError, match="its own summary"):
        corrections.sync_summary(spark, shop.table, shop.table.upper())
