"""Approximate aggregations using bounded-size summaries, for when exact ones are too expensive."""

import math
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from orderlens.functions import dates
from orderlens.functions.money import discount_band_label
from orderlens.operators.joins import join_null_safe
from orderlens.operators.ranking import top_n_per_group
from orderlens.schema import AMOUNT
from orderlens.scratch import Scratch

# A theta sketch retains the 2^14 smallest order id hashes (at most 128 KB). It is exact up to that
# many orders and has a standard error of 0.8 percent above that.
_SKETCH_BITS = 14

# A KLL sketch of this size uses about 100 KB and has a rank error below 0.1 percent.
_KLL_SKETCH_K = 4096
_MERGE_TASKS = 64

_Batches = Iterator[pa.RecordBatch]


def build_order_sketches(lines: DataFrame) -> DataFrame:
    """Return the exact ``line_count`` and a mergeable order id ``sketch`` per region and month.

    A theta sketch depends only on the set of ids, not on ordering, duplicates or partitioning.
    """
    return (
        lines.groupBy("region", dates.month_start())
        .agg(
            count("*").alias("line_count"),
            theta_sketch_agg("order_id", _SKETCH_BITS).alias("sketch"),
        )
        .select("region", dates.order_year_month("month_start"), "line_count", "sketch")
    )


def roll_up_order_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders at the ``cell``, ``region``, ``month`` and ``all`` grains."""
    grain = lit(["cell", "region", "month", "all"])[grouping_id().cast("int")]
    merged_sketch = theta_union_agg("sketch", _SKETCH_BITS)
    return (
        sketches.cube("region", "order_year_month")
        .agg(
            grain.alias("grain"),
            F.sum("line_count").alias("line_count"),
            theta_sketch_estimate(merged_sketch).alias("est_orders"),
        )
        .select("grain", "region", "order_year_month", "line_count", "est_orders")
    )


def estimate_profit_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate profit percentiles per category and discount band, without interpolation.

    A KLL sketch over integer cents preserves exact values, whereas ``percentile_approx`` would
    convert them to floating point. The sketch is randomised, so results vary between runs within
    its error bound. Aggregation is salted and runs in two stages, so no single task has to merge a
    sketch from every scan task.
    """
    group_keys = ["category", "discount_band"]
    profit_cents = (col("profit") * 100).cast("bigint")
    merged_sketch = kll_merge_agg_bigint("sketch", _KLL_SKETCH_K)

    def quantile_column(percentile: int) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        return (
            (quantile_cents * lit(Decimal("0.01")))
            .cast(AMOUNT)
            .alias(f"p{percentile:02d}")
        )

    line_count = kll_sketch_get_n_bigint("sketch").alias("line_count")
    return (
        lines.filter(col("profit").isNotNull())
        .select(
            "*",
            discount_band_label(),
            (spark_partition_id() % _MERGE_TASKS).alias("salt"),
        )
        .groupBy(*group_keys, "salt")
        .agg(kll_sketch_agg_bigint(profit_cents, _KLL_SKETCH_K).alias("sketch"))
        .groupBy(*group_keys)
        .agg(merged_sketch.alias("sketch"))
        .select(*group_keys, line_count, *map(quantile_column, percentiles))
    )


def find_heavy_hitter_products(lines: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every product with at least ``share`` of gross sales, and none below ``share / 2``.

    Refunds are excluded. Each task builds a weighted Misra-Gries summary with ``4 / share``
    counters, and the summaries are merged by summing (Agarwal et al., "Mergeable Summaries", 2012).
    ``est_sales`` never overestimates, and underestimates by less than ``share / 4`` of gross sales.
    """
    product_id = col("product_id")
    sales = col("sales")
    sale_lines = lines.filter((col("sale_price") > 0) & product_id.isNotNull())
    summaries = sale_lines.select(
        product_id, col("sale_price").cast("double").alias("sales")
    ).mapInArrow(
        _make_misra_gries_summariser(counters=math.ceil(4 / share)),
        "product_id STRING, sales DOUBLE",
    )
    totals = summaries.groupBy(product_id).agg(F.sum(sales).alias("sales"))
    totals = Scratch(lines.sparkSession).keep(totals)
    gross_sales = totals.filter(product_id.isNull()).select(sales).scalar()
    # Use the midpoint between a heavy hitter's minimum estimate (0.75 * share) and the upper bound
    # for products that must be excluded (0.5 * share).
    is_heavy_hitter = product_id.isNotNull() & (
        sales >= gross_sales * share * (0.75 + 0.5) / 2
    )
    return totals.filter(is_heavy_hitter).select(
        product_id, sales.cast(AMOUNT).alias("est_sales")
    )


def _make_misra_gries_summariser(counters: int) -> Callable[[_Batches], _Batches]:
    """Return a ``mapInArrow`` function that builds a Misra-Gries summary of one partition.

    It yields the counters, then the partition's exact gross sales with a null ``product_id``.
    """
    schema = pa.schema({"product_id": pa.string(), "sales": pa.float64()})

    def summarise_partition(batches: _Batches) -> _Batches:
        summary, gross_sales = schema.empty_table(), 0.0
        for batch in batches:
            gross_sales += batch["sales"].to_numpy().sum()
            combined = pa.concat_tables([summary, pa.table(batch).cast(schema)])
            totals = combined.group_by("product_id", use_threads=False).aggregate(
                [("sales", "sum")]
            )
            sales = totals["sales_sum"].to_numpy()
            if len(sales) > counters:
                sales = sales - np.partition(sales, -counters - 1)[-counters - 1]
            summary = pa.table([totals["product_id"], sales], schema=schema).filter(
                sales > 0
            )
        yield from summary.to_batches()
        yield pa.record_batch([[None], [gross_sales]], schema)

    return summarise_partition


def scatter_sample(
    lines: DataFrame, line_id: Column, sample_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` lines with a non-null profit from each category.

    ``line_id`` must be unique, even across duplicate lines. The lines with the highest id hashes
    are selected, so the sample is deterministic under task retries and repartitioning. A prefilter
    keeps about ``2 * sample_size + 400`` candidates per category, regardless of its size; the
    probability that it leaves fewer than ``sample_size`` is below e^-100.
    """
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), line_id), 11) / 2.0**53
    eligible_lines = lines.withColumn("draw", uniform_hash).filter(
        col("profit").isNotNull()
    )
    category_counts = eligible_lines.groupBy("category").agg(
        count("*").alias("category_lines")
    )
    category_counts = Scratch(lines.sparkSession).keep(category_counts)
    is_candidate = (1 - col("draw")) * col("category_lines") <= 2 * sample_size + 400
    candidates = join_null_safe(eligible_lines, category_counts, ["category"]).filter(
        is_candidate
    )
    return top_n_per_group(candidates, ["category"], "draw", sample_size).select(
        "category",
        "order_id",
        "product_id",
        *(col(name).cast(AMOUNT) for name in ("discount", "profit")),
        "category_lines",
    )
