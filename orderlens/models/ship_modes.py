"""Predict the ship mode of an order line from its customer segment and state."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from orderlens.operators.joins import join_null_safe
from orderlens.operators.ranking import top_n, top_n_per_group
from orderlens.scratch import Scratch

HOLDOUT_START = datetime.date(2023, 10, 1)

# Z-score that a state's most frequent mode must exceed to override the segment's mode.
_SIGN_TEST_THRESHOLD = 2.0


def impute_ship_modes(
    lines: DataFrame, holdout_start: datetime.date = HOLDOUT_START
) -> DataFrame:
    """Return a ``predicted_mode`` for every line outside the training set.

    The training set is the lines with a non-null mode dated before ``holdout_start``. The
    prediction is the segment's most frequent mode, unless another is significantly more frequent
    for the line's state within that segment. Unseen segments fall back to the most frequent mode
    overall. Ties are broken by mode name, ascending.
    """
    scratch = Scratch(lines.sparkSession)
    training_filter = col("ship_mode").isNotNull() & (col("order_date") < holdout_start)
    is_training = coalesce(training_filter, lit(False))
    counts = scratch.keep(
        lines.filter(is_training).groupBy("segment", "state", "ship_mode").count()
    )

    default_mode = (
        top_n(_count_ship_modes(counts), "count", 1, ["ship_mode"])
        .select("ship_mode")
        .scalar()
    )
    top_modes = top_n_per_group(
        _count_ship_modes(counts, "segment"), ["segment"], "count", 1, ["ship_mode"]
    )
    segment_modes = top_modes.select("segment", col("ship_mode").alias("segment_mode"))
    state_overrides = scratch.keep(_find_state_overrides(counts, segment_modes))

    lines_to_predict = lines.filter(~is_training)
    joined = join_null_safe(lines_to_predict, segment_modes, ["segment"], "left")
    joined = join_null_safe(joined, state_overrides, ["segment", "state"], "left")
    return joined.select(
        "order_id",
        "order_date",
        "segment",
        "product_id",
        "ship_mode",
        coalesce("state_mode", "segment_mode", default_mode).alias("predicted_mode"),
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return each segment's imputed line count and its accuracy on lines with a known mode."""
    labelled_count = count("ship_mode")
    correct_count = count_if(col("ship_mode") == col("predicted_mode"))
    return predictions.groupBy("segment").agg(
        (count("*") - labelled_count).alias("imputed_lines"),
        labelled_count.alias("checked_lines"),
        correct_count.alias("correct_lines"),
        try_divide(correct_count, labelled_count).alias("accuracy"),
    )


def _count_ship_modes(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys, "ship_mode").agg(F.sum("count").alias("count"))


def _find_state_overrides(counts: DataFrame, segment_modes: DataFrame) -> DataFrame:
    """Return the states whose most frequent mode beats the segment's mode in a sign test."""
    line_count = col("count")
    mode = col("ship_mode")
    candidates = (
        join_null_safe(counts, segment_modes, ["segment"])
        .groupBy("segment", "state")
        .agg(
            min_by(mode, struct(-line_count, mode)).alias("state_mode"),
            F.max(line_count).alias("ayes"),
            F.sum(when(mode == col("segment_mode"), line_count).otherwise(0)).alias(
                "noes"
            ),
        )
    )
    n_state_mode = col("ayes")
    n_segment_mode = col("noes")
    is_significant = n_state_mode - n_segment_mode > _SIGN_TEST_THRESHOLD * sqrt(
        n_state_mode + n_segment_mode
    )
    return candidates.filter(is_significant).select("segment", "state", "state_mode")
