"""Test atomic multi-table publishing: readers see either all old or all new results."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from orderlens.jobs import publish
from orderlens.sources import generations, tables
from tests.support import assert_rows, watching_statements


def make_results(spark, value, names="ab"):
    return {name: spark.range(value, value + 1) for name in names}


def read_published_tables(spark, database, names="ab"):
    """Return the IDs in each table, read directly through the catalog."""
    return [
        [row.id for row in spark.table(f"{database}.{name}").collect()]
        for name in names
    ]


def test_readers_see_consistent_generation_after_every_ddl_statement(spark, database):
    publish.publish_results(spark, make_results(spark, 1), database)
    reader_session, states = spark.newSession(), []
    new_results = make_results(spark, 2) | {
        "b": spark.range(2, 3).withColumn("more", lit("x"))
    }
    with watching_statements(
        spark, lambda: states.append(read_published_tables(reader_session, database))
    ):
        publish.publish_results(spark, new_results, database)
    commit_index = states.index([[2], [2]])
    assert (
        states
        == [[[1], [1]]] * commit_index + [[[2], [2]]] * (len(states) - commit_index)
        and commit_index > 3
    )
    assert_rows(reader_session.table(f"{database}.b"), [(2, "x")])


@pytest.mark.parametrize("statements", [1, 2, 3, 4, 5])
def test_interrupted_publish_keeps_old_results_and_can_be_retried(
    spark, database, statements
):
    publish.publish_results(spark, make_results(spark, 1), database)
    allowed_statements = iter(range(statements - 1))
    with pytest.raises(StopIteration), watching_statements(
        spark, lambda: next(allowed_statements)
    ):
        publish.publish_results(spark, make_results(spark, 2), database)
    assert read_published_tables(spark, database) == [[1], [1]]
    assert publish.publish_results(spark, make_results(spark, 3), database).number == 2
    assert read_published_tables(spark, database) == [[3], [3]]


def test_interrupted_first_publish_exposes_no_rows(spark, database):
    def fail_after_first_view():
        if spark.catalog.tableExists(f"{database}.a"):
            raise InterruptedError

    with pytest.raises(InterruptedError), watching_statements(
        spark, fail_after_first_view
    ):
        publish.publish_results(spark, make_results(spark, 1), database)
    assert read_published_tables(spark, database, "a") == [[]]
    with pytest.raises(ValueError, match="not been published"):
        tables.read_table(spark, f"{database}.a")


def test_jobs_share_database_and_old_generation_stays_readable(spark, database):
    first_generation = publish.publish_results(
        spark, make_results(spark, 0, "ab"), database
    )
    snapshot_df = spark.table(f"{database}.b")
    for value in (1, 2, 3):
        publish.publish_results(spark, make_results(spark, value, "bc"), database)
    assert read_published_tables(spark, database, "abc") == [[0], [3], [3]]
    assert_rows(snapshot_df.union(first_generation.read("b")), [(0,), (0,)])


def test_partitions_are_dropped_after_retention_job_deletes_their_folders(
    spark, database
):
    for value in range(3):
        publish.publish_results(spark, make_results(spark, value, "a"), database)
        for folder in tables.list_unreferenced_folders(spark, f"{database}.a"):
            shutil.rmtree(folder.removeprefix("file:"))
        assert read_published_tables(spark, database, "a") == [[value]]
    backing_table = generations.get_current_generation(spark, database).backings["a"]
    assert spark.sql(f"SHOW PARTITIONS {database}.{backing_table}").count() == 2


def test_column_type_can_change_between_generations(spark, database):
    for df in (
        spark.range(1),
        spark.sql("SELECT DATE '2023-01-02' AS id"),
        spark.range(2),
    ):
        publish.publish_results(spark, {"a": df}, database)
        assert spark.table(f"{database}.a").dtypes == df.dtypes
        assert_rows(spark.table(f"{database}.a"), df)


def test_reading_result_is_plain_scan_of_latest_write(spark, database, capsys):
    for value in (1, 2):
        write_id = publish.publish_results(
            spark, make_results(spark, value), database
        ).writes["a"]
    spark.table(f"{database}.a").explain()
    assert not re.search("Subquery|Join|Exchange", capsys.readouterr().out)
    assert all(write_id in file for file in spark.table(f"{database}.a").inputFiles())


def test_results_are_read_back_in_one_scan(spark, database, monkeypatch):
    edge_cases = {
        "repeats": spark.sql("SELECT explode(array(1, 1, NULL)) AS id"),
        "blank": spark.sql("SELECT CAST(NULL AS STRING) AS id"),
        "empty": spark.sql("SELECT DATE '2023-01-02' AS day").limit(0),
    }
    reader_cls, scans = type(spark.read), []
    original_parquet = reader_cls.parquet
    monkeypatch.setattr(
        reader_cls,
        "parquet",
        lambda self, *paths: scans.append(paths) or original_parquet(self, *paths),
    )
    published = publish.publish_results(spark, edge_cases, database)
    assert list(map(len, scans)) == [3]
    for name, df in edge_cases.items():
        assert_rows(published.read(name), df)
    assert publish.publish_results(spark, {}, database).writes == published.writes


def test_row_count_mismatch_blocks_publish_even_if_total_matches(spark, database):
    publish.publish_results(spark, make_results(spark, 1), database)

    # Intentionally corrupt the output after the write: delete a's files and duplicate b's.
    def corrupt_output(write_result):
        for file in list(
            Path(write_result.folder.removeprefix("file:")).glob("part-*")
        ):
            if write_result.table.endswith(".a"):
                file.unlink()
            else:
                shutil.copy(file, file.with_name(f"copy-{file.name}"))

    with pytest.raises(tables.RowCountMismatchError, match=rf"{database}\.a, found 0"):
        publish.Publication(spark, database, "ab", progress=corrupt_output).publish(
            make_results(spark, 2)
        )
    assert read_published_tables(spark, database) == [[1], [1]]
