"""Test that compacting a continuously loaded table changes only its physical layout."""

import time
from concurrent.futures import ThreadPoolExecutor, wait
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, isnull, spark_partition_id

from orderlens import scratch
from orderlens.jobs import compaction
from orderlens.jobs.compaction import compact_orders
from orderlens.jobs.load import file_status_table_name
from orderlens.schema import CLEAN_COLUMN_NAMES
from orderlens.scratch import OwnedDirRegistry
from orderlens.sources import catalog, loaded_parts, tables
from orderlens.streaming.exports import ingest_exports
from tests import by_hand
from tests.support import (
    HEADER,
    assert_rows,
    make_csv_line,
    collect_tuples,
    watching_statements,
    write_files,
)


class MicroBatchWriter:
    """Simulate a stream by appending micro-batches with sequential IDs and a single order date."""

    def __init__(self, spark, table):
        self.spark = spark
        self.table = table
        self.own = OwnedDirRegistry(spark)
        self.batches = self.rows = 0
        loaded_parts.create_compacted_table(spark, table, self.lines(0).schema)
        self.held = spark.table(table)
        loaded_parts.create_compacted_table(
            spark,
            file_status_table_name(table),
            spark.sql("SELECT '' AS file_name").schema,
        )

    def lines(self, num_rows):
        columns = (
            "id",
            "DATE '2023-01-01' AS order_date",
            "sha2(string(id), 256) AS filler",
        )
        return self.spark.range(self.rows, self.rows + num_rows, 1, 2).selectExpr(
            *columns
        )

    def append(self, *batch_sizes):
        for batch_size in batch_sizes:
            backing_table = loaded_parts.get_backing_table(self.table)
            self.own.add(
                tables.append_once(
                    self.lines(batch_size), backing_table, self.batches
                ).folder
            )
            self.batches, self.rows = self.batches + 1, self.rows + batch_size

    def assert_whole(self):
        for df in (self.held, tables.read_table(self.spark, self.table)):
            assert sorted(collect_tuples(df.select("id"))) == [
                (row_id,) for row_id in range(self.rows)
            ]

    def partitions(self):
        return len(
            catalog.partitions(self.spark, loaded_parts.get_backing_table(self.table))
        )


@pytest.fixture
def loader(spark, database):
    return MicroBatchWriter(spark, f"{database}.lines")


def test_compacted_layout_is_independent_of_batch_sizes(spark, database):
    layouts = []
    for name, batch_sizes in {
        "few": [2000, 1000],
        "many": [500, 0, *[500] * 5],
    }.items():
        loader = MicroBatchWriter(spark, f"{database}.{name}")
        loader.append(*batch_sizes)
        result = compact_orders(spark, loader.table, 65_000, loader.own)
        loader.assert_whole()
        assert result.before.partitions == result.folders_freed == len(batch_sizes)
        uris = tables.read_table(spark, loader.table).inputFiles()
        files = [Path(uri.removeprefix("file:")) for uri in uris]
        assert all(30_000 < file.stat().st_size < 80_000 for file in files)
        assert (result.after.files, result.after.partitions) == (
            len(files),
            loader.partitions(),
        )
        assert tables.list_unreferenced_folders(spark, loader.table) == []
        layouts.append(
            (result.after.partitions, result.after.files, result.rows_rewritten)
        )
    assert layouts == [(1, 4, 3000)] * 2


@pytest.mark.parametrize(
    ("target", "files", "days"), [(1 << 20, 1, 700), (150_000, 2, 700), (1 << 20, 1, 1)]
)
def test_large_file_is_sorted_in_bounded_partitions(
    spark, loader, monkeypatch, target, files, days
):
    order_date = expr(f"date_add(order_date, int(id * 37 % {days}))")
    lines_df, loader.rows = (
        loader.lines(3000).withColumn("order_date", order_date),
        3000,
    )
    tables.append_once(
        lines_df, loaded_parts.get_backing_table(loader.table), batch_id=0
    )
    original_sort = type(lines_df).sortWithinPartitions
    partition_sizes = []

    def counting_sort(df, *sort_cols):
        partition_sizes.extend(
            n for _, n in collect_tuples(df.groupBy(spark_partition_id()).count())
        )
        return original_sort(df, *sort_cols)

    monkeypatch.setattr(type(lines_df), "sortWithinPartitions", counting_sort)
    monkeypatch.setattr(compaction, "ROWS_PER_SORT", 500, raising=False)
    assert compact_orders(spark, loader.table, target).after.files == files
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 750
    assert_rows(tables.read_table(spark, loader.table), lines_df)
    uris = sorted(tables.read_table(spark, loader.table).inputFiles())
    dates_per_file = [
        pq.read_table(uri.removeprefix("file:"))["order_date"].to_pylist()
        for uri in uris
    ]
    assert all(
        max(earlier) <= min(later) for earlier, later in pairwise(dates_per_file)
    )
    for dates in dates_per_file:
        assert (
            sum(prev > curr for prev, curr in pairwise(dates))
            < len(partition_sizes) / files
        )


def test_large_compacted_partitions_are_not_rewritten(spark, loader):
    rows_rewritten = []
    for batch_size in (2000, 200, 200, 0, 700):
        loader.append(batch_size)
        rows_rewritten.append(
            compact_orders(spark, loader.table, 10_000).rows_rewritten
        )
    assert rows_rewritten == [2000, 200, 400, 0, 3100] and loader.partitions() == 1
    noop_result = compact_orders(spark, loader.table, 10_000)
    assert noop_result.before == noop_result.after and noop_result.rows_rewritten == 0
    loader.assert_whole()


def test_folders_from_other_runs_are_reported_but_not_deleted(spark, loader):
    loader.append(3, 3)
    snapshot_df = tables.read_table(spark, loader.table)
    result = compact_orders(spark, loader.table)
    assert (result.folders_freed, result.folders_left) == (0, 2)
    assert (
        len(tables.list_unreferenced_folders(spark, loader.table)) == 2
        and snapshot_df.count() == 6
    )


def test_owned_folders_are_deleted_only_after_grace_period(spark, loader, monkeypatch):
    loader.own, future_time = (
        OwnedDirRegistry(spark, grace_seconds=3600),
        time.monotonic() + 7200,
    )
    loader.append(3, 3)
    snapshot_df = tables.read_table(spark, loader.table)
    assert compact_orders(spark, loader.table, own=loader.own).folders_freed == 0
    assert snapshot_df.count() == 6
    monkeypatch.setattr(scratch, "time", SimpleNamespace(monotonic=lambda: future_time))
    assert compact_orders(spark, loader.table, own=loader.own).folders_freed == 2


@pytest.mark.parametrize("statements", range(1, 10))
def test_failure_after_any_statement_keeps_rows_exactly_once(spark, loader, statements):
    loader.append(3, 4)
    allowed_statements = iter(range(statements - 1))
    with pytest.raises(StopIteration), watching_statements(
        spark, lambda: next(allowed_statements)
    ):
        compact_orders(spark, loader.table, own=loader.own)
    loader.assert_whole()
    compact_orders(spark, loader.table, own=loader.own)
    loader.assert_whole()
    assert loader.partitions() == 1


def test_rewrite_with_missing_rows_is_not_committed(spark, loader, monkeypatch):
    loader.append(3, 4)
    monkeypatch.setattr(compaction, "_in_files", lambda df, *args: df.filter("id > 0"))
    with pytest.raises(tables.RowCountMismatchError):
        compact_orders(spark, loader.table, own=loader.own)
    loader.assert_whole()


def test_concurrent_and_replayed_batches_are_loaded_exactly_once(
    spark, loader, monkeypatch
):
    loader.append(3, 4)
    original_replace = loaded_parts.replace
    monkeypatch.setattr(
        loaded_parts,
        "replace",
        lambda *args: loader.append(5) or original_replace(*args),
    )
    assert compact_orders(spark, loader.table, own=loader.own).rows_rewritten == 7
    tables.append_once(
        loader.lines(4), loaded_parts.get_backing_table(loader.table), batch_id=1
    )
    loader.assert_whole()


def test_compaction_superseded_by_concurrent_run_is_discarded(
    spark, loader, monkeypatch
):
    loader.append(2000)
    compact_orders(spark, loader.table, 10_000, loader.own)
    loader.append(5)

    def replace_after_concurrent_compaction(*args):
        monkeypatch.undo()
        assert (
            compact_orders(spark, loader.table, own=loader.own).rows_rewritten == 2005
        )
        loaded_parts.replace(*args)

    monkeypatch.setattr(loaded_parts, "replace", replace_after_concurrent_compaction)
    superseded_result = compact_orders(spark, loader.table, 10_000, loader.own)
    loader.assert_whole()
    assert superseded_result.rows_rewritten == 0 and loader.partitions() == 1
    assert tables.list_unreferenced_folders(spark, loader.table) == []


def test_concurrent_cleanup_does_not_drop_partition_pending_commit(spark, loader):
    loader.append(3, 4)
    cleanup_futures = []

    def start_concurrent_cleanup():
        if loader.partitions() == 3 and not cleanup_futures:
            cleanup_futures.append(
                pool.submit(loaded_parts.forget_hidden, other_session, loader.table)
            )
            wait(cleanup_futures, timeout=2)

    other_session = spark.newSession()
    with ThreadPoolExecutor(1) as pool, watching_statements(
        spark, start_concurrent_cleanup
    ):
        compact_orders(spark, loader.table)
    assert cleanup_futures[0].exception() is None and loader.partitions() == 1
    loader.assert_whole()


def test_stream_with_auto_compaction_does_not_reload_files(spark, database, tmp_path):
    table = f"{database}.lines"
    folder = tmp_path / "exports"
    owned_dirs = OwnedDirRegistry(spark)
    files = {
        f"{n}.csv": f"{HEADER}\n" + f"{make_csv_line(order_id=str(n))}\n" * 2
        for n in range(4)
    }
    files |= {"broken.csv": "x", "empty.csv": ""}

    def write_and_ingest(*names):
        write_files(folder, {name: files[name] for name in names})
        options = {"files_per_batch": 2, "compact_every": 2, "own": owned_dirs}
        query = ingest_exports(
            spark, str(folder), table, str(tmp_path / "checkpoint"), **options
        )
        query.awaitTermination()

    write_and_ingest("0.csv", "broken.csv", "empty.csv")
    write_and_ingest("1.csv", "2.csv", "3.csv")
    rows_by_file = {
        name: by_hand.expected_loaded_rows(content) or []
        for name, content in files.items()
    }
    expected = [(name, *row.values()) for name in files for row in rows_by_file[name]]
    assert_rows(spark.table(table).select("file_name", *CLEAN_COLUMN_NAMES), expected)
    status_df = spark.table(file_status_table_name(table)).select(
        "file_name", isnull("reason")
    )
    assert_rows(status_df, [(name, name[0].isdigit()) for name in files])
    for name in (table, file_status_table_name(table)):
        assert len(
            spark.table(name).inputFiles()
        ) == 1 and not tables.list_unreferenced_folders(spark, name)


def test_reads_are_consistent_during_concurrent_load_and_compaction(spark, loader):
    def compact_until_load_finishes():
        while not load_future.done():
            compact_orders(spark, loader.table)

    with ThreadPoolExecutor(2) as pool:
        load_future = pool.submit(loader.append, *[5] * 25)
        compaction_future = pool.submit(compact_until_load_finishes)
        while not compaction_future.done():
            min_rows = loader.rows
            ids = sorted(
                row.id for row in tables.read_table(spark, loader.table).collect()
            )
            assert ids == list(range(len(ids))) and len(ids) >= min_rows
    assert load_future.exception() is compaction_future.exception() is None
    loader.assert_whole()
