"""Exact money arithmetic. Amounts stay decimal; only ratios use floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, try_divide, try_mod, when
from pyspark.sql.types import DecimalType

from orderlens.schema import AMOUNT, LINE_AMOUNT

# (label, min percent, max percent). Any other value, including null, falls in the top band.
DISCOUNT_BANDS = (("0%", 0, 0), ("1-2%", 1, 2), ("3-4%", 3, 4))
TOP_DISCOUNT_BAND = "5%+"


def exact_amounts() -> dict[str, Column]:
    """Return the unrounded per-unit discount, sale price and profit. Null inputs propagate."""
    discount = col("list_price") * (col("discount_percent") * lit(Decimal("0.01")))
    sale_price = col("list_price") - discount
    return {
        "discount": discount,
        "sale_price": sale_price,
        "profit": sale_price - col("cost_price"),
    }


def rounded_amounts() -> dict[str, Column]:
    """Return the exact amounts, each independently rounded half-even to cents.

    Discount plus sale price can therefore differ from the list price by a cent.
    """
    return {
        name: bround(amount, 2).cast(LINE_AMOUNT)
        for name, amount in exact_amounts().items()
    }


def fits_decimal_type(amount: Column, data_type: DecimalType) -> Column:
    """Check that an amount is null or within the range of ``data_type``. Assumes the same scale."""
    return amount.isNull() | (
        F.abs(amount) < 10 ** (data_type.precision - data_type.scale)
    )


def total(amount: Column | str, data_type: DecimalType = AMOUNT) -> Column:
    """Sum an amount, ignoring nulls. Returns null if there are no non-null values."""
    return F.sum(amount).cast(data_type)


def total_sales() -> Column:
    """Sum the per-unit sale prices, without weighting by quantity."""
    return total("sale_price").alias("total_sales")


def total_profit() -> Column:
    """Sum the per-unit profits, without weighting by quantity."""
    return total("profit").alias("total_profit")


def difference(later: Column, earlier: Column) -> Column:
    """Return ``later - earlier``, treating a single null operand as zero; null if both are null."""
    return coalesce(later - earlier, later, -earlier)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or null for a null operand or a zero denominator."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide and round half away from zero to two decimal places; null on a zero denominator.

    Decimal division rounds its own result, which can push a quotient just below the midpoint onto
    it. Truncating to thousandths first, by subtracting the remainder, avoids this double rounding.
    """
    scaled = numerator * 1000
    thousandths = try_divide(scaled - try_mod(scaled, denominator), denominator)
    return F.round(thousandths / 1000, 2).cast(AMOUNT)


def margin_percent() -> Column:
    """Return ``total_profit`` as a percentage of ``total_sales`` (a ratio of sums), to two decimals."""
    percent = rounded_quotient(col("total_profit") * 100, col("total_sales"))
    return percent.alias("profit_margin_pct")


def discount_band_label() -> Column:
    """Map ``discount_percent`` to the label of its discount band."""
    percent = col("discount_percent")
    labels = [
        when(percent.between(low, high), label) for label, low, high in DISCOUNT_BANDS
    ]
    return coalesce(*labels, lit(TOP_DISCOUNT_BAND)).alias("discount_band")


def discount_band_lower_bound() -> Column:
    """Map ``discount_percent`` to the lower bound of its band, or to null for the top band."""
    percent = col("discount_percent")
    lower_bounds = [
        when(percent.between(low, high), low) for _, low, high in DISCOUNT_BANDS
    ]
    return coalesce(*lower_bounds).alias("discount_percent")
