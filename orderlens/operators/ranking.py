"""Top-n selection with or without ties, and running totals over a global ordering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from orderlens.operators.joins import join_null_safe
from orderlens.scratch import Scratch

# Enough hash buckets per rank that the top rows rarely collide.
_BUCKETS_PER_RANK = 16


def desc_with_tiebreak(value: str, tiebreak: Sequence[str] = ()) -> list[Column]:
    """Order by ``value`` descending (nulls last), then ``tiebreak`` ascending (nulls first)."""
    return [desc_nulls_last(value), *(asc_nulls_first(name) for name in tiebreak)]


def top_n(df: DataFrame, value: str, n: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Return the ``n`` rows with the highest ``value``, in descending order."""
    return df.orderBy(*desc_with_tiebreak(value, tiebreak)).limit(n)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    n: int,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Return the ``n`` rows of each group with the highest ``value``, numbered from 1 in ``rn``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per
    group, regardless of group size.
    """
    window = Window.partitionBy(*group_by).orderBy(*desc_with_tiebreak(value, tiebreak))
    return df.withColumn("rn", row_number().over(window)).filter(col("rn") <= n)


def top_n_with_ties(
    df: DataFrame, score: Column, n: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows ranked ``n`` or better in their group, including ties. ``rn`` is the rank.

    Only the top ``n`` scores of each group are ranked and then joined back to the rows, so a large
    number of tied rows never has to be processed in a single task.
    """
    scored = df.withColumn("score", score)
    scores = scored.select(*group_by, "score")
    top_scores = (
        top_n_per_group(scores, group_by, "score", n)
        if group_by
        else top_n(scores, "score", n)
    )
    window = Window.partitionBy(*group_by).orderBy(*desc_with_tiebreak("score"))
    ranks = top_scores.withColumn("rn", rank().over(window)).distinct()
    return join_null_safe(scored, ranks, [*group_by, "score"]).drop("score")


def filter_top_n_candidates(
    df: DataFrame, group_by: Sequence[str], value: str, n: int, scratch: Scratch
) -> DataFrame:
    """Filter to the rows that could be in their group's top ``n``, without sorting them.

    Each group is hashed into buckets. The ``n`` highest bucket maxima come from ``n`` different
    rows, so the smallest of them is a lower bound for the top ``n``. Ties and null values are
    kept, so the result is valid however they are ranked later.
    """
    bucket = pmod(F.hash(*df.columns), lit(n * _BUCKETS_PER_RANK))
    bucket_maxima = df.groupBy(*group_by, bucket).agg(F.max(value).alias("bar"))
    nth_max = when(col("rn") == n, col("bar"))
    thresholds = (
        top_n_per_group(bucket_maxima, group_by, "bar", n)
        .groupBy(*group_by)
        .agg(F.max(nth_max).alias("bar"))
    )
    is_candidate = coalesce(col(value) >= col("bar"), lit(True))
    with_thresholds = join_null_safe(df, scratch.keep(thresholds), group_by)
    return scratch.keep(with_thresholds.filter(is_candidate).select(*df.columns))


def with_running_total(df: DataFrame, value: str, tiebreak: Sequence[str]) -> DataFrame:
    """Add ``rn``, ``running_total`` and ``grand_total``, ordered by ``value`` descending.

    The rows are range-partitioned in that order and each partition is summed independently. Only
    one subtotal per partition goes through a single task, to compute the offsets of later
    partitions. The partitioned rows are materialised because the range bounds come from a sample
    and must be the same for both the offsets and the final join.
    """
    sort_order = desc_with_tiebreak(value, tiebreak)
    partitioned = df.repartitionByRange(*sort_order).withColumn(
        "range_no", spark_partition_id()
    )
    partitioned = Scratch(df.sparkSession).keep(partitioned)

    by_range = Window.orderBy("range_no")
    preceding_ranges = by_range.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = by_range.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("range_no")
        .agg(count("*").alias("size"), F.sum(value).alias("subtotal"))
        .select(
            "range_no",
            coalesce(F.sum("size").over(preceding_ranges), lit(0)).alias("rows_before"),
            coalesce(F.sum("subtotal").over(preceding_ranges), lit(0)).alias(
                "total_before"
            ),
            F.sum("subtotal").over(all_ranges).alias("grand_total"),
        )
    )

    partition_window = Window.partitionBy("range_no").orderBy(*sort_order)
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Safe to broadcast: there is one offset row per shuffle partition, regardless of data size.
    return partitioned.join(broadcast(offsets), "range_no").select(
        *df.columns,
        (col("rows_before") + row_number().over(partition_window)).alias("rn"),
        (col("total_before") + F.sum(value).over(cumulative_window)).alias(
            "running_total"
        ),
        "grand_total",
    )
