"""Line-level diff between two versions of the order table.

Lines have no primary key, so the versions are compared as multisets: equal lines are matched one
to one, using null-safe equality and exact string comparison. Unmatched lines are reported by order
and product.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    date_from_unix_date,
    getbit,
    greatest,
    last_day,
    least,
    lit,
    posexplode,
    trunc,
    unix_date,
    when,
)

from orderlens.functions.digests import digest_total, row_digest
from orderlens.operators.changes import CHANGE_KEY
from orderlens.operators.joins import join_null_safe
from orderlens.schema import AMOUNT, CLEAN_COLUMN_NAMES
from orderlens.scratch import Scratch

_COMPARED_COLUMNS = [name for name in CLEAN_COLUMN_NAMES if name not in CHANGE_KEY]


def diff_lines(
    old: DataFrame,
    new: DataFrame,
    scratch: Scratch,
    count_observation: Observation | None = None,
) -> DataFrame:
    """Return one row per ``order_id`` and ``product_id`` whose lines differ, including null keys.

    ``difference`` is ``added``, ``removed`` or ``changed``. ``old_lines`` and ``new_lines`` count
    all the key's lines, and ``lines_removed`` and ``lines_added`` count the unmatched ones. For a
    changed key, ``changed_columns`` lists the columns whose sets of values differ; it is empty if
    lines were only duplicated or their values recombined. ``sales_change`` and ``profit_change``
    are new minus old.

    Keys are compared by a 64-bit digest of their lines, and only the range of months and order ids
    that contains differences is rescanned. Every step pre-aggregates before it shuffles, so a
    skewed key's lines are never all sent to one task. ``count_observation`` records the input row
    counts as ``old_rows`` and ``new_rows``.
    """
    combined = old.select(*CLEAN_COLUMN_NAMES, lit(False).alias("is_new"))
    combined = combined.union(new.select(*CLEAN_COLUMN_NAMES, lit(True)))
    is_new = col("is_new")
    changed_keys, range_filter = _find_changed_keys(
        combined, scratch, count_observation or Observation()
    )
    line_counts = scratch.keep(
        join_null_safe(
            combined.filter(range_filter), changed_keys, CHANGE_KEY, "left_semi"
        )
        .groupBy(*CLEAN_COLUMN_NAMES)
        .agg(count_if(~is_new).alias("old"), count_if(is_new).alias("new"))
    )

    count_delta = col("new") - col("old")

    def sum_delta(amount_column: str) -> Column:
        return coalesce(F.sum(count_delta * col(amount_column)), lit(0)).cast(AMOUNT)

    count_aggs = {
        "old_lines": F.sum("old"),
        "new_lines": F.sum("new"),
        "lines_removed": F.sum(greatest(-count_delta, lit(0))),
        "lines_added": F.sum(greatest(count_delta, lit(0))),
    }
    amount_aggs = {
        "sales_change": sum_delta("sale_price"),
        "profit_change": sum_delta("profit"),
    }
    agg_exprs = (expr.alias(name) for name, expr in (count_aggs | amount_aggs).items())
    totals = line_counts.groupBy(*CHANGE_KEY).agg(*agg_exprs)
    diff_type = (
        when(col("old_lines") == 0, "added")
        .when(col("new_lines") == 0, "removed")
        .otherwise("changed")
    )
    changed_columns = (
        when(getbit("bits", lit(i)) == 1, name)
        for i, name in enumerate(_COMPARED_COLUMNS)
    )
    return join_null_safe(
        totals, _compute_change_bitmask(line_counts), CHANGE_KEY, "left"
    ).select(
        *CHANGE_KEY,
        diff_type.alias("difference"),
        *count_aggs,
        when(diff_type == "changed", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        *amount_aggs,
    )


def _find_changed_keys(
    combined: DataFrame, scratch: Scratch, count_observation: Observation
) -> tuple[DataFrame, Column]:
    """Return the keys whose lines differ, and a Parquet pushdown filter covering all their lines.

    Metrics are observed after the shuffle, where a retried task is counted only once.
    """
    is_new = col("is_new")
    digest = row_digest(CLEAN_COLUMN_NAMES).cast("decimal(19)")
    order_date = col("order_date").try_cast("date")
    order_id = col("order_id").try_cast("bigint")
    key_stats = combined.groupBy(*CHANGE_KEY).agg(
        digest_total(when(is_new, digest).otherwise(-digest)).alias("balance"),
        count_if(~is_new).alias("old_rows"),
        count_if(is_new).alias("new_rows"),
        F.min(unix_date(order_date)).alias("first_day"),
        F.max(unix_date(order_date)).alias("last_day"),
    )
    row_counts = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("old_rows", "new_rows")
    )
    bounds_observation = Observation()
    changed_keys = scratch.keep(
        key_stats.observe(count_observation, *row_counts)
        .filter("balance <> 0 OR old_rows <> new_rows")
        .observe(
            bounds_observation,
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.min(order_id).alias("lowest_id"),
            F.max(order_id).alias("highest_id"),
        )
        .select(*CHANGE_KEY)
    )
    bounds = {name: lit(value) for name, value in bounds_observation.get.items()}
    min_date, max_date = (
        date_from_unix_date(bounds[name]) for name in ("first_day", "last_day")
    )
    # Widen to whole months: Parquet pushdown shifts dates in the October 1582 calendar gap.
    in_date_range = order_date.between(trunc(min_date, "month"), last_day(max_date))
    in_id_range = order_id.between(bounds["lowest_id"], bounds["highest_id"])
    return changed_keys, (order_date.isNull() | in_date_range) & (
        order_id.isNull() | in_id_range
    )


def _compute_change_bitmask(line_counts: DataFrame) -> DataFrame:
    """Return a ``bits`` mask per key, flagging each column with a value in only one version."""
    exploded_values = posexplode(
        array(*(col(name).cast("string") for name in _COMPARED_COLUMNS))
    )
    return (
        line_counts.select(
            *CHANGE_KEY, "old", "new", exploded_values.alias("column_no", "cell")
        )
        .groupBy(*CHANGE_KEY, "column_no", "cell")
        .agg(least(F.max("old"), F.max("new")).alias("in_both"))
        .filter("in_both = 0")
        .groupBy(*CHANGE_KEY)
        .agg(bit_or(F.expr("shiftleft(1, column_no)")).alias("bits"))
    )
