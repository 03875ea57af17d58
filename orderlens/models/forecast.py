"""Seasonal forecast of monthly sales per category."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    months_between,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from orderlens.functions import dates
from orderlens.functions.money import ratio, total
from orderlens.schema import AMOUNT

HISTORY_START = datetime.date(2022, 1, 1)
FORECAST_START = datetime.date(2023, 10, 1)


def forecast_sales(
    lines: DataFrame,
    history_start: datetime.date = HISTORY_START,
    forecast_start: datetime.date = FORECAST_START,
    months: int = 3,
    least_months: int = 4,
    growth_range: tuple[float, float] = (0.5, 2.0),
) -> DataFrame:
    """Forecast ``months`` months of sales for each category with history, alongside the actuals.

    Each forecast is the same month's prior-year sales times the category's growth factor. The
    factor is the most conservative one supported by most of the last twelve year-over-year ratios,
    which makes it robust to noise and outlier months. Data from ``forecast_start`` onward is never
    used to forecast. The factor is clamped to ``growth_range`` and defaults to 1 with fewer than
    ``least_months`` comparable months.
    """
    history_months = _month_index(forecast_start) - _month_index(history_start)
    is_month_aligned = history_start.day == forecast_start.day == 1
    if not (is_month_aligned and history_months >= 12 and 1 <= months <= 12):
        raise ValueError(
            "A forecast needs a year of whole months and reaches a year at most."
        )

    start = lit(forecast_start)
    offset = months_between("month_start", start).cast("int")
    end = add_months(start, months)
    series_df = (
        lines.filter((col("order_date") >= history_start) & (col("order_date") < end))
        .groupBy("category", dates.month_start())
        .agg(total("sale_price").alias("sales"))
        .groupBy("category")
        .agg(
            F.min(offset).alias("first_offset"),
            map_from_entries(collect_list(struct(offset, "sales"))).alias("sales"),
        )
        .filter(col("first_offset") < 0)
    )
    return (
        series_df.withColumn("ratios", _year_over_year_ratios())
        .withColumn(
            "growth", _growth_factor(col("ratios"), least_months, *growth_range)
        )
        .withColumn("step", explode(sequence(lit(0), lit(months - 1))))
        .withColumn("month_start", add_months(start, col("step")))
        .select(
            "category",
            dates.order_year_month("month_start"),
            _sales_at_offset(col("step")).alias("actual_sales"),
            _sales_at_offset(col("step") - 12).alias("prior_year_sales"),
            (_sales_at_offset(col("step") - 12) * col("growth")).alias(
                "forecast_sales"
            ),
        )
    )


def _sales_at_offset(offset: Column) -> Column:
    """Return a category's sales ``offset`` months after the forecast start, or 0 if missing."""
    return coalesce(try_element_at("sales", offset), lit(0)).cast(AMOUNT)


def _year_over_year_ratios() -> Column:
    """Return the last twelve months' year-over-year sales ratios in ascending order.

    Months without positive prior-year sales are skipped.
    """

    def compute_yoy_ratio(offset: Column) -> Column:
        return when(
            _sales_at_offset(offset - 12) > 0,
            ratio(_sales_at_offset(offset), _sales_at_offset(offset - 12)),
        )

    trailing_offsets = sequence(lit(-12), lit(-1))
    return sort_array(array_compact(transform(trailing_offsets, compute_yoy_ratio)))


def _growth_factor(
    ratios: Column, least_months: int, min_growth: float, max_growth: float
) -> Column:
    """Return the factor closest to 1 within a standard error of the median ratio.

    The factor is clamped between ``min_growth`` and ``max_growth``.
    """
    count = array_size(ratios)
    rank = floor((count - sqrt(count)) / 2).cast("int")
    lower_bound = least(get(ratios, rank), lit(max_growth))
    upper_bound = greatest(get(ratios, count - 1 - rank), lit(min_growth))
    growth = greatest(lower_bound, least(upper_bound, lit(1.0)))
    return when(count >= max(least_months, 1), growth).otherwise(1.0)


def _month_index(day: datetime.date) -> int:
    return day.year * 12 + day.month
