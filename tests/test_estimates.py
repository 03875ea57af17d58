"""Test sketches and samples against exact results, within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlens.plans import estimates
from orderlens.queries import estimates as queries
from orderlens.sources.folders import file_based_row_id
from tests.support import (
    assert_rows,
    parametrize_data_dirs,
    select_from_lines,
    settings,
    collect_tuples,
)


@parametrize_data_dirs
def test_approx_orders_rollup_is_within_error_bound(spark, data_dir):
    expected = select_from_lines(
        data_dir,
        """SELECT ['cell', 'region', 'month', 'all'][grouping(region, order_year_month) + 1],
                  region, order_year_month, count(*), count(DISTINCT order_id)
           FROM lines GROUP BY CUBE (region, order_year_month) HAVING count(*) > 0""",
    )
    actual = {
        row[:4]: row[4]
        for row in collect_tuples(queries.approx_orders_rollup(spark, data_dir))
    }
    assert actual.keys() == {row[:4] for row in expected}
    for *key, order_count in expected:
        assert abs(actual[tuple(key)] - order_count) <= 0.05 * order_count


def test_high_cardinality_order_estimates_are_accurate_and_ignore_duplicates(spark):
    lines_df = spark.range(200_000).selectExpr(
        "id AS order_id", "string(id % 2) AS region", "date'2023-01-01' AS order_date"
    )

    def estimate_orders(df):
        return estimates.roll_up_order_sketches(
            estimates.build_order_sketches(df)
        ).drop("line_count")

    baseline_df = estimate_orders(lines_df)
    assert baseline_df.filter("grain = 'all'").first().est_orders == pytest.approx(
        200_000, rel=0.03
    )
    assert_rows(
        estimate_orders(
            lines_df.union(lines_df.filter("order_id % 3 = 0")).repartition(7)
        ),
        baseline_df,
    )


@parametrize_data_dirs
def test_profit_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    profits_sql = """SELECT category, discount_band, list(profit ORDER BY profit)
                FROM lines WHERE profit NOTNULL GROUP BY ALL"""
    profits = {row[:2]: row[2] for row in select_from_lines(data_dir, profits_sql)}
    actual = collect_tuples(queries.approx_profit_quantiles(spark, data_dir))
    assert sorted(map(str, profits)) == sorted(str(row[:2]) for row in actual)
    for category, band, count, *quantiles in actual:
        values = profits[category, band]
        assert count == len(values)
        for fraction, value in zip((0.05, 0.5, 0.95), quantiles):
            assert value in values
            assert bisect_left(values, value) <= (fraction + 0.002) * count + 1
            assert bisect_right(values, value) >= (fraction - 0.002) * count - 1


def assert_heavy_hitters(actual, gross_sales, share):
    total_sales = sum(gross_sales.values())
    assert {
        product
        for product, sales in gross_sales.items()
        if sales >= share * total_sales
    } <= actual.keys()
    for product, estimate in actual.items():
        assert gross_sales[product] >= share / 2 * total_sales
        assert (
            abs(float(estimate) - gross_sales[product])
            <= share / 4 * total_sales + 0.01
        )


@parametrize_data_dirs
def test_approx_top_products_finds_heavy_hitters(spark, data_dir):
    from_clause = "FROM lines WHERE sale_price > 0 AND product_id NOTNULL GROUP BY ALL"
    gross_sales = dict(
        select_from_lines(
            data_dir, f"SELECT product_id, sum(sale_price)::DOUBLE {from_clause}"
        )
    )
    assert_heavy_hitters(
        dict(collect_tuples(queries.approx_top_products(spark, data_dir))),
        gross_sales,
        0.002,
    )


def test_heavy_hitters_with_far_more_products_than_counters(spark):
    """The ``slow`` products are heavy hitters overall, but never within a single batch."""
    lines_df = spark.range(60_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 'hot', if(id % 20 < 4, 'slow' || id % 20, string(id))) AS product_id",
        "CAST(1 + id % 7 + if(id % 5000 = 1, 2000, 0) AS DECIMAL(10,2)) AS sale_price",
    )
    gross_sales = dict(
        collect_tuples(
            lines_df.groupBy("product_id").agg(F.sum("sale_price").cast("double"))
        )
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        actual = dict(
            collect_tuples(estimates.find_heavy_hitter_products(lines_df, share=0.03))
        )
    assert len(actual) == 5
    assert_heavy_hitters(actual, gross_sales, 0.03)


@parametrize_data_dirs
def test_scatter_sample_is_representative_and_deterministic(spark, data_dir):
    eligible = select_from_lines(
        data_dir,
        "SELECT category, order_id, product_id, discount, profit FROM lines WHERE profit NOTNULL",
    )
    sample = collect_tuples(queries.scatter_sample(spark, data_dir))
    assert not Counter(row[:5] for row in sample) - Counter(eligible)

    populations = defaultdict(list)
    samples = defaultdict(list)
    for groups, rows in ((populations, eligible), (samples, sample)):
        for row in rows:
            groups[row[0]].append(row)
    for category, population in populations.items():
        assert len(samples[category]) == min(1000, len(population))
        assert {row[5] for row in samples[category]} == {len(population)}
        for column in (3, 4):
            all_values, sample_values = (
                sorted(row[column] for row in rows)
                for rows in (population, samples[category])
            )
            cdf_diffs = (
                bisect_right(all_values, v) / len(all_values)
                - bisect_right(sample_values, v) / len(sample_values)
                for v in all_values
            )
            assert max(map(abs, cdf_diffs)) < 0.07

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        assert_rows(queries.scatter_sample(spark, data_dir), sample)


def test_duplicate_lines_are_sampled_independently(spark):
    lines_df = spark.range(9000).selectExpr(
        "id",
        "'c' AS category",
        "1L AS order_id",
        "'p' AS product_id",
        "0 AS discount",
        "int(id < 3000) AS profit",
    )
    samples = [
        estimates.scatter_sample(lines_df, col("id"), seed=seed) for seed in (1, 2)
    ]
    duplicate_counts = [sample_df.filter("profit = 1").count() for sample_df in samples]
    assert (
        all(280 < count < 390 for count in duplicate_counts)
        and duplicate_counts[0] != duplicate_counts[1]
    )


def test_row_ids_are_unique_across_table_partitions(spark, tmp_path):
    table_path = str(tmp_path / "lines")
    df = spark.range(0, 600, numPartitions=2).withColumn("month", col("id") % 12)
    df.write.partitionBy("month").parquet(table_path)
    assert (
        spark.read.parquet(table_path)
        .select(file_based_row_id(spark, table_path))
        .distinct()
        .count()
        == 600
    )
