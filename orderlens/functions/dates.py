"""Date column expressions, all independent of the session's locale and time zone."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    left,
    length,
    month,
    monthname,
    trunc,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


class ComparisonYears(NamedTuple):
    """The two years compared by a year-over-year metric."""

    base: int
    compare: int


REPORT_YEARS = ComparisonYears(base=2022, compare=2023)


def sales_column(year: int) -> str:
    """Return the name of the output column that holds the sales for ``year``."""
    return f"sales_{year}"


def order_year(date_col: str = "order_date") -> Column:
    return F.year(date_col).alias("order_year")


def order_month(date_col: str = "order_date") -> Column:
    return month(date_col).alias("order_month")


def month_name(date_col: str = "order_date") -> Column:
    """Return the three-letter English month abbreviation."""
    return monthname(date_col).alias("month_name")


def order_year_month(date_col: str = "order_date") -> Column:
    """Format the date as ``yyyy-MM``."""
    date_str = col(date_col).cast("string")
    return left(date_str, length(date_str) - len("-dd")).alias("order_year_month")


def month_start(date_col: str = "order_date") -> Column:
    """Truncate to the month: a cheaper grouping key than a string label, with the same sort order."""
    return trunc(date_col, "month").alias("month_start")


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )
