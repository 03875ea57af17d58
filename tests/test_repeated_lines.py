"""Tests that duplicate detection is exact and avoids grouping unique lines by all columns."""

import pytest
from pyspark.sql.functions import (
    broadcast,
    count,
    count_distinct,
    spark_partition_id,
    xxhash64,
)

from orderlens.plans import quality
from orderlens.schema import COLUMN_NAMES
from tests.support import assert_rows, make_df, make_line, settings, collect_tuples

DUPLICATED_LINES = [
    (make_line(), 3),
    (make_line(city=None), 2),
    (make_line(**dict.fromkeys(COLUMN_NAMES)), 2),
]
UNIQUE_LINES = [
    make_line(city="alder"),
    make_line(city="Alder "),
    make_line(city="", state=None),
    make_line(quantity=2),
]
EXPECTED = [(*row.values(), copies) for row, copies in DUPLICATED_LINES]


@pytest.fixture
def lines(spark):
    return make_df(
        spark,
        [
            *UNIQUE_LINES,
            *(row for row, copies in DUPLICATED_LINES for _ in range(copies)),
        ],
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_only_duplicate_lines_are_grouped_by_all_columns(
    spark, lines, monkeypatch, threshold
):
    original_group_by = type(lines).groupBy
    grouped_rows = []

    def spy_group_by(df, *keys):
        if "city" in df.columns:
            grouped_rows.extend(collect_tuples(df))
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(lines), "groupBy", spy_group_by)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_rows(quality.find_duplicate_lines(lines), EXPECTED)
    assert len(grouped_rows) == sum(copies for _, copies in DUPLICATED_LINES)


def test_rows_and_groups_per_task_stay_bounded_under_skew(spark, monkeypatch):
    skewed_ids = spark.range(0, 4000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS order_id"
    )
    lines = skewed_ids.crossJoin(
        broadcast(make_df(spark, [make_line()]).drop("order_id"))
    )
    original_group_by = type(lines).groupBy
    partition_stats = []

    def spy_group_by(df, *keys):
        by_partition = original_group_by(df, spark_partition_id())
        partition_stats.extend(
            collect_tuples(
                by_partition.agg(count("*"), count_distinct(xxhash64(*keys)))
            )
        )
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(lines), "groupBy", spy_group_by)
    monkeypatch.setattr(quality, "DIGESTS_PER_TASK", 100, raising=False)
    assert_rows(
        quality.find_duplicate_lines(lines), [(*make_line(order_id=0).values(), 2000)]
    )
    assert all(
        row_count < 1000 and group_count < 100
        for _, row_count, group_count in partition_stats
    )


def test_hash_collisions_are_not_reported_as_duplicates(lines, monkeypatch):
    monkeypatch.setattr(quality, "row_digest", lambda columns: xxhash64("order_id"))
    assert_rows(quality.find_duplicate_lines(lines), EXPECTED)
