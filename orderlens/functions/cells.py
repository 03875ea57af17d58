"""Strict parsing of raw string cells into typed values.

Spark's casts are too lenient for ingestion: they round ``12.345`` to a price and accept a
timestamp as a date. Strings must therefore match a regex before being cast. Malformed or
out-of-range values become null, whether or not the session is in ANSI mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    char_length,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, StringType

from orderlens.functions.sql_text import is_one_of, quoted_name
from orderlens.schema import NULL_VALUES, OrderColumn

_NUMBER_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_WHOLE_NUMBER_PATTERN = r"\A *+([+-]?[0-9]++)(?:\.0++)? *+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def null_if_any(column: str, null_values: Sequence[str] = NULL_VALUES) -> Column:
    """Replace exact matches of ``null_values`` with null (case- and whitespace-sensitive)."""
    return when(~is_one_of(column, null_values), expr(quoted_name(column)))


def is_missing(column: str) -> Column:
    return null_if_any(column).isNull()


def is_number_text(text: Column) -> Column:
    """Match an optional sign, ASCII digits and an optional fraction, allowing surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def is_integer_text(text: Column) -> Column:
    """Check for a numeric string that has no decimal point and fits in a 64-bit integer."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date. Zero-padding of the month and day is optional."""
    return when(text.rlike(_DATE_PATTERN), text).try_cast("date")


def parse_exact_number(text: Column, data_type: DataType) -> Column:
    """Parse a numeric string losslessly as ``data_type``: ``2.0`` is a valid int, ``2.5`` is not."""
    if isinstance(data_type, DecimalType):
        pattern = rf"\A *+([+-]?[0-9]++(?:\.[0-9]{{1,{data_type.scale}}}+)?)0*+ *+\z"
    else:
        pattern = _WHOLE_NUMBER_PATTERN
    return regexp_extract(text, pattern, 1).try_cast(data_type)


def parse_rounded_integer(text: Column) -> Column:
    """Parse a numeric string of any scale and round it half-even to a 64-bit integer.

    Digits after the first decimal place only affect rounding by being zero or non-zero, so they
    are collapsed into one sticky digit. This prevents double rounding in the decimal cast.
    """
    collapsed_text = regexp_replace(text, r"(?<=\.[0-9])0*+[1-9][0-9]*+", "1")
    value = when(is_number_text(text), collapsed_text).try_cast(DecimalType(22, 2))
    return bround(value, 0).try_cast("bigint")


def parse_cell(text: Column, column_spec: OrderColumn) -> Column:
    """Parse a cell as the column's type, returning null if that would alter or truncate it."""
    if isinstance(column_spec.data_type, StringType):
        return when(char_length(text) <= column_spec.max_length, text)
    if isinstance(column_spec.data_type, DateType):
        return parse_date(text)
    return parse_exact_number(text, column_spec.data_type)


def parse_error_reason(text: Column, column_spec: OrderColumn) -> Column:
    """Return the error code for a non-missing cell that ``parse_cell`` rejected."""
    if isinstance(column_spec.data_type, StringType):
        return lit("too_long")
    if isinstance(column_spec.data_type, DateType):
        return lit("bad_date")
    return when(is_number_text(text), "does_not_fit").otherwise("not_a_number")
