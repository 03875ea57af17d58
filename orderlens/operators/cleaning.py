"""Row-level cleaning of headers, placeholders, types, money and calendar columns. No shuffles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, isnan, transform, when
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from orderlens.functions import dates
from orderlens.functions.cells import null_if_any, parse_date, parse_rounded_integer
from orderlens.functions.money import exact_amounts, rounded_amounts
from orderlens.schema import (
    CLEAN_COLUMN_NAMES,
    COLUMN_NAMES,
    DERIVED_COLUMN_NAMES,
    HEADER_MAP,
    LINE_SCHEMA,
    PLACEHOLDERS,
    WIDE_AMOUNT,
)

# Columns that the dashboard's own CSV cleaning parses as integers.
INTEGER_COLUMNS = (
    "order_id",
    "postal_code",
    "cost_price",
    "list_price",
    "quantity",
    "discount_percent",
)
_SALE_PRICE_INPUTS = ("list_price", "discount_percent")


def normalise_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case every column name and replace its spaces with underscores."""
    names = ["_".join(header.strip().lower().split(" ")) for header in df.columns]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"Several headers have the same normalised name: {duplicates}")
    return df.toDF(*names)


def rename_headers(
    df: DataFrame, header_map: Mapping[str, str] = HEADER_MAP
) -> DataFrame:
    """Rename columns using ``header_map``. Every key must match a column name exactly."""
    missing = [header for header in header_map if header not in df.columns]
    if missing:
        raise ValueError(f"Headers not found: {missing}")
    return df.toDF(*(header_map.get(header, header) for header in df.columns))


def placeholders_to_null(
    df: DataFrame, columns: Sequence[str], placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Replace values in ``columns`` that equal one of ``placeholders`` with null."""
    return df.withColumns({name: null_if_any(name, placeholders) for name in columns})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, as needed for data from pandas."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, FloatType | DoubleType)
    ]
    return df.withColumns(
        {name: when(~isnan(name), col(name)) for name in float_columns}
    )


def conform_to_line_schema(
    df: DataFrame, exact_headers: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the sixteen schema columns from a DataFrame already typed by another tool.

    Columns are matched by normalised name, or by exact header if ``exact_headers`` is set. Other
    columns are dropped unless listed in ``carry``. Values are converted with plain Spark casts;
    see ``validation`` for checks.
    """
    renamed = rename_headers(df) if exact_headers else normalise_headers(df)
    selected = nan_to_null(renamed.select(*carry, *COLUMN_NAMES))
    return selected.select(*carry, *(col(f.name).cast(f.dataType) for f in LINE_SCHEMA))


def with_pricing(lines: DataFrame) -> DataFrame:
    """Add ``discount``, ``sale_price`` and ``profit`` per unit, exact to the cent."""
    return lines.withColumns(rounded_amounts())


def with_calendar(lines: DataFrame) -> DataFrame:
    """Add ``order_year``, ``order_month`` and ``month_name``."""
    return lines.select(
        "*", dates.order_year(), dates.order_month(), dates.month_name()
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Transform typed order lines to the clean table's schema, with passthrough columns first."""
    cleaned = with_pricing(placeholders_to_null(lines, ["ship_mode"]))
    return cleaned.select(*get_passthrough_columns(lines), *CLEAN_COLUMN_NAMES)


def cast_derived_amounts(lines: DataFrame, data_type: DecimalType) -> DataFrame:
    """Cast the three derived amount columns to ``data_type``."""
    return lines.withColumns(
        {name: col(name).cast(data_type) for name in DERIVED_COLUMN_NAMES}
    )


def clean_with_dashboard_rules(raw: DataFrame) -> DataFrame:
    """Clean raw string rows the way the dashboard does when it reads exports without a database.

    Placeholders are replaced only in ``ship_mode``, every number is rounded to an integer,
    unparseable values become null, and the derived amounts are neither rounded nor range-checked.

    The sale price's inputs are parsed separately, so that summing sales parses no other numeric
    column. The rest are parsed in one array, or the generated method would be too large for the
    JVM to compile.
    """
    price_inputs = {
        name: parse_rounded_integer(col(name)) for name in _SALE_PRICE_INPUTS
    }
    batched_columns = [name for name in INTEGER_COLUMNS if name not in price_inputs]
    numbers = transform(array(*batched_columns), parse_rounded_integer)
    typed = (
        placeholders_to_null(raw, ["ship_mode"])
        .withColumns(
            {
                "order_date": parse_date(col("order_date")),
                "numbers": numbers,
                **price_inputs,
            }
        )
        .withColumns(
            {name: get("numbers", i) for i, name in enumerate(batched_columns)}
        )
    )
    amounts = [
        amount.cast(WIDE_AMOUNT).alias(name) for name, amount in exact_amounts().items()
    ]
    return typed.select(*get_passthrough_columns(raw), *COLUMN_NAMES, *amounts)


def get_passthrough_columns(df: DataFrame) -> list[str]:
    """Return the columns outside the clean table's schema, such as the row id or source file."""
    return [name for name in df.columns if name not in CLEAN_COLUMN_NAMES]
