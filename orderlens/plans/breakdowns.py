"""Sales and profit breakdowns by geography, month, discount band, order and quantity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lower,
    rtrim,
    when,
)

from orderlens.functions import dates
from orderlens.functions.money import (
    discount_band_label,
    margin_percent,
    ratio,
    total,
    total_profit,
    total_sales,
)
from orderlens.operators.joins import join_null_safe
from orderlens.operators.order_counts import subtotals_with_orders
from orderlens.operators.ranking import desc_with_tiebreak
from orderlens.plans.reports import top_states
from orderlens.schema import AMOUNT, WIDE_AMOUNT


def geography_drilldown(lines: DataFrame) -> DataFrame:
    """Return sales, profit and order counts per region (depth 1), state (2) and city (3).

    ``parent_share`` is a row's share of its parent's sales. The parent total is a window sum over
    sibling rows, which avoids a self-join.
    """
    geo_columns = ["region", "state", "city"]
    grouping_sets = [geo_columns[:depth] for depth in range(1, len(geo_columns) + 1)]
    amounts = {"total_sales": col("sale_price"), "total_profit": col("profit")}
    depth = sum((~col(f"all_{name}")).cast("int") for name in geo_columns)
    parent_window = Window.partitionBy(
        "depth",
        when(col("depth") > 1, col("region")),
        when(col("depth") > 2, col("state")),
    )
    return (
        subtotals_with_orders(lines, grouping_sets, amounts)
        .withColumn("depth", depth)
        .select(
            "depth",
            *geo_columns,
            *(col(name).cast(AMOUNT) for name in amounts),
            "orders",
            ratio(col("total_sales"), F.sum("total_sales").over(parent_window)).alias(
                "parent_share"
            ),
        )
    )


def top_states_collated(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top states as a database with a case-insensitive collation would report them.

    Names that differ only in case or trailing spaces are grouped as one state; ``spellings``
    counts the variants.
    """
    state_key = lower(rtrim("state"))
    top_totals = top_states(
        lines.withColumn("state_key", state_key), n, state="state_key"
    )
    spelling_counts = (
        lines.select("state")
        .distinct()
        .groupBy(state_key.alias("state_key"))
        .agg(count("state").alias("spellings"))
    )
    joined = join_null_safe(top_totals, spelling_counts, ["state_key"])
    return joined.orderBy(*desc_with_tiebreak("total_sales", ["state_key"]))


def discount_band_by_subcategory(lines: DataFrame) -> DataFrame:
    """Return line counts, loss counts and margin per discount band within each sub-category."""
    return (
        lines.groupBy("category", "sub_category", discount_band_label())
        .agg(
            count("*").alias("line_count"),
            count_if(col("profit") < 0).alias("loss_lines"),
            total_sales(),
            total_profit(),
        )
        .select("*", margin_percent())
    )


def monthly_change_by_category(lines: DataFrame) -> DataFrame:
    """Return monthly sales per category with prior-month, prior-year and year-to-date sales.

    The windows use range frames rather than row offsets, so a month with no lines still counts
    towards the lag. Lines with a null date are excluded.
    """
    month_index = col("order_year") * 12 + col("order_month")
    month_window = Window.partitionBy("category").orderBy(month_index)
    ytd_window = Window.partitionBy("category", "order_year").orderBy("order_month")

    def lag_sales(months: int) -> Column:
        return F.max("total_sales").over(month_window.rangeBetween(-months, -months))

    return (
        lines.filter(col("order_date").isNotNull())
        .groupBy("category", dates.order_year(), dates.order_month())
        .agg(total_sales())
        .withColumns(
            {
                "prior_month_sales": lag_sales(1),
                "prior_year_sales": lag_sales(12),
                "ytd_sales": F.sum("total_sales").over(ytd_window).cast(AMOUNT),
            }
        )
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Return totals per order. Lines with a null id count as one order, matching the dashboard."""
    return lines.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        count("*").alias("line_count"),
        count_distinct("product_id").alias("products"),
        F.sum("quantity").alias("total_quantity"),
        total_sales(),
        total_profit(),
    )


def quantity_weighted_sales(lines: DataFrame) -> DataFrame:
    """Return the reported per-unit sales and profit alongside their quantity-weighted totals.

    The weight is the absolute quantity, because a refund's prices already carry its sign.
    """
    units = F.abs(col("quantity").cast("bigint")).cast("decimal(10,0)")
    return lines.groupBy("category", dates.order_year()).agg(
        total_sales(),
        total_profit(),
        F.sum("quantity").alias("total_quantity"),
        total(col("sale_price") * units, WIDE_AMOUNT).alias("weighted_sales"),
        total(col("profit") * units, WIDE_AMOUNT).alias("weighted_profit"),
    )


def monthly_summary(lines: DataFrame) -> DataFrame:
    """Return line count, sales and profit per month, region and category."""
    return (
        lines.groupBy(dates.month_start(), "region", "category")
        .agg(count("*").alias("line_count"), total_sales(), total_profit())
        .select(dates.order_year_month("month_start"), "*")
        .drop("month_start")
    )
