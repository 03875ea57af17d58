"""Tests that table locks allow one publisher at a time, including after a failed or killed job."""

import time

import pytest
from orderlens.jobs import publish
from orderlens.jobs.load import write_order_lines
from orderlens.sources import generations
from orderlens.sources.catalog import TableOwnershipError
from orderlens.sources.locks import LeaseExpiredError, Lock
from tests.support import assert_rows, make_clean_df, make_line


def create_orphaned_lock(spark, table, lease_seconds):
    """Acquire the lock without releasing it, simulating a killed job."""
    with pytest.MonkeyPatch.context() as patch, Lock(spark, table, lease_seconds):
        patch.setattr(Lock, "_drop", lambda lock, holder: None)


def list_locks(spark, database):
    return spark.sql(f"SHOW TABLES IN {database} LIKE '*__lock'").collect()


def test_lock_is_reentrant_and_released_on_error(spark, database):
    with pytest.raises(InterruptedError), Lock(spark, f"{database}.lines") as outer:
        with Lock(spark, f"{database}.Lines") as inner:
            assert inner is outer
        assert list_locks(spark, database)
        raise InterruptedError
    assert not list_locks(spark, database)


def test_expired_lease_prevents_publishing(spark, database):
    table = f"{database}.lines"
    write_order_lines(make_clean_df(spark, [make_line()]), table)
    with Lock(spark, table, seconds=0), pytest.raises(LeaseExpiredError):
        write_order_lines(make_clean_df(spark, []), table)
    assert spark.table(table).count() == 1

    publish.publish_results(spark, {"a": spark.range(1)}, database)
    with Lock(
        spark, f"{database}.{generations.POINTER_VIEW}", seconds=0
    ), pytest.raises(LeaseExpiredError):
        publish.publish_results(spark, {"a": spark.range(5)}, database)
    assert_rows(spark.table(f"{database}.a"), [(0,)])


def test_unowned_view_is_not_treated_as_a_lock(spark, database):
    spark.sql(f"CREATE VIEW {database}.lines__lock AS SELECT 7")
    with pytest.raises(TableOwnershipError), Lock(spark, f"{database}.lines"):
        pass
    assert_rows(spark.table(f"{database}.lines__lock"), [(7,)])
