"""Tests that jobs do not overwrite tables created by other tools unless explicitly allowed."""

import pytest

from orderlens.jobs import end_to_end, load, publish
from orderlens.schema import CHANGE_SCHEMA, MESSAGE_SCHEMA
from orderlens.sources import catalog, tables
from orderlens.sources.catalog import TableClaim, TableOwnershipError, TableRole
from tests.support import (
    HEADER,
    assert_rows,
    make_csv_line,
    make_df,
    write_files,
)

EXTERNAL_ROWS = [(0,), (1,)]


def create_external_table(spark, table, folder):
    spark.range(2).write.saveAsTable(table, path=str(folder / table))


def list_table_names(spark, database):
    return {row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()}


def fail_on_read(df):
    return df.filter("raise_error('read before the claim') IS NULL")


def test_pipeline_reports_all_conflicting_tables_or_takes_them_over(
    spark, database, tmp_path
):
    exports_dir = write_files(
        tmp_path / "exports", {"a.csv": f"{HEADER}\n{make_csv_line()}"}
    )
    conflicting_tables = [
        f"{database}.{name}" for name in ("orders", "summary", "top_products")
    ]
    for table in [*conflicting_tables, f"{database}.selections"]:
        create_external_table(spark, table, tmp_path)
    tables_before = list_table_names(spark, database)

    def run_pipeline(**overrides):
        config = end_to_end.PipelineConfig(
            exports_dir, database, database, "orders", **overrides
        )
        return end_to_end.run(spark, config).first().rows_loaded

    with pytest.raises(TableOwnershipError) as exc_info:
        run_pipeline()
    assert (
        exc_info.value.tables == conflicting_tables
        and list_table_names(spark, database) == tables_before
    )

    assert run_pipeline(take_over=True) == run_pipeline() == 1
    assert_rows(spark.table(f"{database}.top_products"), [("P1", 10)])
    backup_tables = [
        name for name in list_table_names(spark, database) if "__replaced_" in name
    ]
    assert len(backup_tables) == len(conflicting_tables)
    for name in [*backup_tables, "selections"]:
        assert_rows(spark.table(f"{database}.{name}"), EXTERNAL_ROWS)


def test_ownership_conflict_creates_no_database(spark, database, tmp_path):
    create_external_table(spark, f"{database}.profit_margin", tmp_path)
    with pytest.raises(TableOwnershipError):
        end_to_end.run(
            spark, end_to_end.PipelineConfig(str(tmp_path), "never_made", database)
        )
    assert not spark.catalog.databaseExists("never_made")


def test_table_created_after_claim_is_not_replaced(spark, database, tmp_path):
    claim = TableClaim(spark, {f"{database}.late": TableRole.WHOLE})
    create_external_table(spark, f"{database}.late", tmp_path)
    with pytest.raises(TableOwnershipError):
        claim.make_room()


def test_ownership_is_lost_when_another_tool_replaces_the_table(
    spark, database, tmp_path
):
    table = f"{database}.numbers"
    tables.replace_table(spark.range(5), table)
    spark.sql(f"CREATE TABLE {table}_copy LIKE {table}")
    assert catalog.get_table_role(spark, table) == TableRole.WHOLE
    spark.range(2).write.saveAsTable(
        table, mode="overwrite", path=str(tmp_path / "theirs")
    )
    assert (
        catalog.get_table_role(spark, table)
        is catalog.get_table_role(spark, f"{table}_copy")
        is None
    )
