"""Tests for safe table replacement and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from orderlens.scratch import Scratch, get_shared_dir
from orderlens.sources import tables
from tests.support import assert_rows, fail_first_task_attempt


def ids(spark, table):
    return sorted(row.id for row in tables.read_table(spark, table).collect())


def stage_by_parity(df, table):
    return tables.stage(df, table, (col("id") % 2).cast("string"))


def test_replace_table_allows_schema_change(spark, database):
    table = f"{database}.numbers"
    tables.replace_table(spark.range(3), table)
    snapshot_df = spark.table(table)
    assert tables.replace_table(spark.range(5, 7), table) == 2
    assert ids(spark, table) == [5, 6]
    assert snapshot_df.count() == 3

    tables.replace_table(spark.range(1).withColumn("an `odd` name", lit("x")), table)
    assert spark.table(table).columns == ["id", "an `odd` name"]
    assert len(tables.list_unreferenced_folders(spark, table)) == 2


def test_failed_write_or_row_count_mismatch_leaves_table_unchanged(spark, database):
    table = f"{database}.numbers"
    tables.replace_table(spark.range(3), table)
    failing_df = spark.range(10).filter(assert_true(col("id") < 9).isNull())
    with pytest.raises(PySparkException):
        tables.replace_table(failing_df, table)
    with pytest.raises(tables.RowCountMismatchError):
        tables.stage(spark.range(10), table, expected_rows=11)
    assert ids(spark, table) == [0, 1, 2]


@pytest.mark.parametrize("partitioned", [False, True])
def test_task_retry_does_not_double_count_rows(spark, database, partitioned):
    df = fail_first_task_attempt(spark.range(0, 40, numPartitions=4))
    table = f"{database}.numbers"
    staged = stage_by_parity(df, table) if partitioned else tables.stage(df, table)
    assert staged.row_count == 40
    assert_rows(staged.read(), spark.range(40))


@pytest.mark.parametrize("is_external", [False, True])
def test_unowned_table_is_never_dropped(spark, database, tmp_path, is_external):
    table = f"{database}.theirs"
    spark.range(2).write.saveAsTable(
        table, **({"path": f"{tmp_path}/t"} if is_external else {})
    )
    for df in (spark.range(5), spark.range(5).withColumn("more", lit(1))):
        with pytest.raises(ValueError, match="not made by this library"):
            tables.replace_table(df, table)
        with pytest.raises(ValueError, match="not made by this library"):
            tables.publish(tables.stage(df, table))
    assert ids(spark, table) == [0, 1]


def test_replaces_only_specified_partitions(spark, database):
    table = f"{database}.numbers"
    tables.publish_partitions(stage_by_parity(spark.range(4), table))
    odd_partition_files = {
        file for file in spark.table(table).inputFiles() if "=1/" in file
    }

    tables.publish_partitions(
        stage_by_parity(spark.range(10, 14, 2), table), replacing=["0"]
    )
    assert ids(spark, table) == [1, 3, 10, 12]
    assert odd_partition_files < set(spark.table(table).inputFiles())
    (unreferenced_dir,) = tables.list_unreferenced_folders(spark, table)
    assert unreferenced_dir.endswith("/partition_key=0")
    assert sorted(row.id for row in spark.read.parquet(unreferenced_dir).collect()) == [
        0,
        2,
    ]

    tables.publish_partitions(stage_by_parity(spark.range(0), table), replacing=["1"])
    assert ids(spark, table) == [10, 12]
    with pytest.raises(ValueError, match="outside"):
        tables.publish_partitions(
            stage_by_parity(spark.range(2), table), replacing=["0"]
        )


def test_publish_partitions_allows_schema_change_but_rejects_unowned_view(
    spark, database
):
    table = f"{database}.numbers"
    unowned_view = f"{database}.theirs"
    for df in (spark.range(2), spark.range(3).withColumn("more", lit("x"))):
        tables.publish_partitions(stage_by_parity(df, table))
        assert_rows(tables.read_table(spark, table), df)

    spark.sql(f"CREATE VIEW {unowned_view} AS SELECT 7L AS id")
    with pytest.raises(ValueError, match="not stored in partitions"):
        tables.publish_partitions(stage_by_parity(spark.range(2), unowned_view))
    assert ids(spark, unowned_view) == [7]


def test_read_snapshot_is_isolated_from_later_publishes(spark, database):
    table, snapshots = f"{database}.numbers", []
    for row_count in range(4):
        tables.publish_partitions(stage_by_parity(spark.range(row_count), table))
        snapshots.append(tables.read_table(spark, table))
    assert [snapshot_df.count() for snapshot_df in snapshots] == [0, 1, 2, 3]


def test_interruption_before_view_swap_leaves_table_unchanged(
    spark, database, monkeypatch
):
    table = f"{database}.numbers"
    tables.publish_partitions(stage_by_parity(spark.range(4), table))
    staged = stage_by_parity(spark.range(10, 14), table)
    original_sql = spark.sql

    def fail_on_alter_view(statement):
        if statement.startswith("ALTER VIEW"):
            raise InterruptedError
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark, "sql", fail_on_alter_view)
        tables.publish_partitions(staged, replacing=["0", "1"])
    assert ids(spark, table) == [0, 1, 2, 3]
    tables.publish_partitions(staged, replacing=["0", "1"])
    assert ids(spark, table) == [10, 11, 12, 13]


def test_append_once_is_idempotent_on_batch_replay(spark, database):
    table = f"{database}.numbers"
    for batch_id in (0, 1, 1):
        tables.append_once(spark.range(batch_id, batch_id + 2), table, batch_id)
    assert ids(spark, table) == [0, 1, 1, 2]


def test_database_location_supports_special_characters(spark, tmp_path):
    tables.create_database(spark, "odd_place", str(tmp_path / "it's 100% here"))
    tables.replace_table(spark.range(2), "odd_place.whole")
    tables.publish_partitions(stage_by_parity(spark.range(2), "odd_place.parted"))
    assert ids(spark, "odd_place.whole") == ids(spark, "odd_place.parted") == [0, 1]
    assert tables.get_table_version(
        spark, "odd_place.parted", ["1"]
    ).read().collect() == [(1, "1")]


def test_rejects_sql_injection_in_identifiers(spark):
    with pytest.raises(ValueError, match="not a database or table name"):
        tables.create_database(spark, "x; DROP DATABASE y")


def test_scratch_cleanup_removes_only_its_own_directory(spark):
    retained_df = Scratch(spark).keep(spark.range(3))
    with Scratch(spark) as scratch:
        file = Path(
            scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.parent.parent.exists()
    assert retained_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
