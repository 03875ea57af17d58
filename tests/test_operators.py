"""Tests that compare the generic operators with plain Python on synthetic rows."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col
from orderlens.operators.ranking import (
    top_n_per_group,
    top_n_with_ties,
    with_running_total,
)
from orderlens.plans.dashboard import segment_ship_mode_matrix
from tests.support import assert_rows, make_df, settings

_RNG = random.Random(5)
SCORES = [
    (_RNG.choice(["a", "b", None]), f"{n:03}", _RNG.randint(-3, 12)) for n in range(300)
]


@pytest.fixture
def scores(spark):
    return spark.createDataFrame(SCORES, "team STRING, name STRING, points INT")


@pytest.mark.parametrize("n", [1, 9, 500])
def test_top_n_with_and_without_ties(scores, n):
    def rank(row, outranks):
        return 1 + sum(other[0] == row[0] and outranks(other, row) for other in SCORES)

    ranked_without_ties = [
        (*row, rank(row, lambda a, b: (-a[2], a[1]) < (-b[2], b[1]))) for row in SCORES
    ]
    ranked_with_ties = [(*row, rank(row, lambda a, b: a[2] > b[2])) for row in SCORES]
    assert_rows(
        top_n_per_group(scores, ["team"], "points", n, ["name"]),
        [r for r in ranked_without_ties if r[3] <= n],
    )
    assert_rows(
        top_n_with_ties(scores, col("points"), n, ["team"]),
        [r for r in ranked_with_ties if r[3] <= n],
    )


def test_running_totals_accumulate_across_range_partitions(spark, scores):
    ranked = sorted(SCORES, key=lambda row: (-row[2], row[1]))
    running_totals = list(accumulate(row[2] for row in ranked))
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": 13,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, multi_partition_conf):
        assert_rows(
            with_running_total(scores, "points", ["name"]),
            [
                (*row, rn, total, running_totals[-1])
                for rn, (row, total) in enumerate(zip(ranked, running_totals), 1)
            ],
        )
