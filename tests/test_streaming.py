"""Tests that streaming jobs match their reference SQL across micro-batches, failures and replays."""

import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderlens.jobs.corrections import build_summary
from orderlens.jobs.load import file_status_table_name, write_order_lines
from orderlens.operators.cleaning import clean_lines
from orderlens.queries import jobs_sql, streams_sql
from orderlens.schema import CHANGE_SCHEMA, CLEAN_COLUMN_NAMES, MESSAGE_SCHEMA
from orderlens.sources import tables
from orderlens.sources.datasets import read_dataset, create_small_df
from orderlens.streaming import corrections, feed
from orderlens.streaming.common import await_all, read_parquet_stream
from orderlens.streaming.exports import ingest_exports
from orderlens.streaming.leaders import Leaderboard
from tests import awkward, awkward_files, by_hand
from tests.support import (
    make_arrow_table,
    assert_rows,
    make_line,
    run_sql,
    collect_tuples,
    write_files,
)

TABLES = awkward.tables()


def write_input_batch(folder, batch_id, rows, schema):
    folder.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), folder / f"{batch_id}.parquet")


def fail_once_after(monkeypatch, operation_name):
    """Patch a table operation to raise once after taking effect, forcing a batch replay."""
    operation = getattr(tables, operation_name)

    def run_then_fail(*args, **kwargs):
        operation(*args, **kwargs)
        monkeypatch.setattr(tables, operation_name, operation)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(tables, operation_name, run_then_fail)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (feed.load_feed, streams_sql.STREAM_LOAD_FEED),
        (feed.monthly_trend, streams_sql.STREAM_MONTHLY_TREND),
        (feed.daily_arrivals, streams_sql.STREAM_DAILY_ARRIVALS),
        (feed.measures_by_region, streams_sql.STREAM_MEASURES_BY_REGION),
        (feed.top_products_per_region, streams_sql.STREAM_TOP_PRODUCTS_PER_REGION),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_are_independent_of_batching_and_restarts(
    spark, database, tmp_path, awkward_dir, monkeypatch, job, sql
):
    folder = tmp_path / "feed"
    table = f"{database}.result"

    def run_stream(fail_condition="false"):
        messages = read_parquet_stream(
            spark, str(folder), MESSAGE_SCHEMA, files_per_batch=1
        )
        messages = messages.filter(
            f"assert_true(NOT ({fail_condition}), 'stopped by the test') IS NULL"
        )
        job(messages, table, str(tmp_path / "checkpoint")).awaitTermination()

    write_input_batch(folder, 0, TABLES["order_feed"][0::3], MESSAGE_SCHEMA)
    if job is not feed.load_feed:
        fail_once_after(monkeypatch, "publish")
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_stream()
    else:
        last_message_id = TABLES["order_feed"][0::3][-1]["message_id"]
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_stream(fail_condition=f"message_id = {last_message_id}")
    for batch_id in (1, 2):
        write_input_batch(
            folder, batch_id, TABLES["order_feed"][batch_id::3], MESSAGE_SCHEMA
        )
    run_stream()
    assert_rows(tables.read_table(spark, table), run_sql(awkward_dir, sql))


def test_refund_removes_product_from_top_n(spark, database, tmp_path):
    folder = tmp_path / "feed"
    table = f"{database}.leaders"
    sent_at = TABLES["order_feed"][0]["sent_at"]
    for batch_id, (sales, expected_top_product) in enumerate(
        [({"A": 9, "B": 5}, "A"), ({"A": -9}, "B")]
    ):
        rows = [
            make_line(
                message_id=10 * batch_id + n,
                sent_at=sent_at,
                product_id=product,
                list_price=price,
            )
            for n, (product, price) in enumerate(sales.items())
        ]
        write_input_batch(folder, batch_id, rows, MESSAGE_SCHEMA)
        messages = read_parquet_stream(spark, str(folder), MESSAGE_SCHEMA)
        query = feed.top_products_per_region(
            messages, table, str(tmp_path / "checkpoint"), n=1
        )
        query.awaitTermination()
        assert collect_tuples(spark.table(table).select("product_id")) == [
            (expected_top_product,)
        ]


def test_leaderboard_stays_exact_when_refunds_exhaust_the_reserve(
    spark, database, monkeypatch
):
    rng, totals, rebuilds = random.Random(2), {}, []
    leaderboard = Leaderboard(
        spark, f"{database}.leaders", n=2, reserve=2, fold_every=4
    )
    original_all_totals = leaderboard._all_totals
    monkeypatch.setattr(
        leaderboard, "_all_totals", lambda: rebuilds.append(1) or original_all_totals()
    )

    def expected_top_products(region):
        region_totals = [
            (product, total)
            for (row_region, product), total in totals.items()
            if row_region == region
        ]
        region_totals.sort(
            key=lambda row: (row[1] is None, -(row[1] or 0), row[0] is not None, row[0])
        )
        return [(region, *row, rn) for rn, row in enumerate(region_totals[:2], start=1)]

    for batch_id in range(12):
        keys = [
            (region, rng.choice([None, *"ABCDEFGH"])) for region in ["East", None] * 4
        ]
        updated_totals = {
            key: rng.choice([None, *map(Decimal, range(-1, 5))]) for key in keys
        }
        totals |= updated_totals
        rows = [(*key, total) for key, total in updated_totals.items()]
        batch_df = create_small_df(
            spark, rows, "region STRING, product_id STRING, total_sales DECIMAL(20,2)"
        )
        for _ in range(2 if batch_id % 4 == 3 else 1):
            leaderboard.update(batch_df, batch_id)
        assert_rows(
            spark.table(f"{database}.leaders"),
            expected_top_products("East") + expected_top_products(None),
        )
        assert spark.sql(f"SHOW PARTITIONS {database}.leaders_history").count() <= 4
    assert 0 < len(rebuilds) < 8


def test_uses_rocksdb_state_store_and_preserves_session_config(
    spark, database, tmp_path, awkward_dir
):
    conf_before = spark.conf.getAll
    messages = read_parquet_stream(
        spark, f"{awkward_dir}/order_feed.parquet", MESSAGE_SCHEMA
    )
    query = feed.load_feed(messages, f"{database}.lines", str(tmp_path))
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == conf_before


def test_out_of_order_change_does_not_overwrite_newer_change(
    spark, database, tmp_path, awkward_dir, monkeypatch
):
    table, rejects, summary = (
        f"{database}.{name}" for name in ("lines", "rejects", "summary")
    )
    lines = clean_lines(read_dataset(spark, awkward_dir, "order_lines"))
    write_order_lines(lines, table)
    build_summary(lines, summary)
    changes_newest_first = sorted(
        TABLES["order_changes"], key=lambda row: row["changed_at"], reverse=True
    )

    def run_stream():
        changes = read_parquet_stream(
            spark, str(tmp_path / "changes"), CHANGE_SCHEMA, files_per_batch=1
        )
        checkpoint = str(tmp_path / "checkpoint")
        await_all(
            corrections.start_cdc_merge(
                changes, table, rejects, checkpoint, summary=summary
            )
        )

    write_input_batch(tmp_path / "changes", 0, changes_newest_first[:60], CHANGE_SCHEMA)
    fail_once_after(monkeypatch, "publish_partitions")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream()
    write_input_batch(tmp_path / "changes", 1, changes_newest_first[60:], CHANGE_SCHEMA)
    run_stream()

    assert_rows(
        tables.read_table(spark, table),
        run_sql(awkward_dir, jobs_sql.MERGE_ORDER_CHANGES),
    )
    assert_rows(
        tables.read_table(spark, summary),
        run_sql(awkward_dir, jobs_sql.REFRESH_MONTHLY_SUMMARY),
    )
    null_key_change_ids = [
        (row["change_id"],)
        for row in changes_newest_first
        if None in (row["order_id"], row["product_id"])
    ]
    assert null_key_change_ids
    assert_rows(
        tables.read_table(spark, rejects).select("change_id"), null_key_change_ids
    )


def test_each_file_is_ingested_atomically_and_exactly_once(
    spark, database, tmp_path, monkeypatch
):
    files = awkward_files.generate_order_exports()
    files |= {
        "2023/late.csv": files["resent.csv"],
        "2023/_hidden.csv": files["resent.csv"],
    }
    shuffled_names = random.Random(1).sample(sorted(files), len(files))
    folder = tmp_path / "exports"
    table = f"{database}.lines"

    def run_stream():
        ingest_exports(
            spark, str(folder), table, str(tmp_path / "checkpoint")
        ).awaitTermination()

    write_files(folder, {name: files[name] for name in shuffled_names[:10]})
    fail_once_after(monkeypatch, "append_once")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream()
    write_files(folder, {name: files[name] for name in shuffled_names[10:]})
    run_stream()

    files["also empty.csv"] = ""
    write_files(folder, {"also empty.csv": ""})
    run_stream()

    rows_by_file = {
        name: by_hand.expected_loaded_rows(content) for name, content in files.items()
    }
    rows_by_file["2023/_hidden.csv"] = None
    assert_rows(
        tables.read_table(spark, table).select("file_name", *CLEAN_COLUMN_NAMES),
        [
            (name, *row.values())
            for name, rows in rows_by_file.items()
            for row in rows or []
        ],
    )
    assert_rows(
        tables.read_table(spark, file_status_table_name(table)).selectExpr(
            "file_name", "reason IS NOT NULL"
        ),
        [(name, rows is None) for name, rows in rows_by_file.items()],
    )
