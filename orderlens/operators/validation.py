"""Cast and validate rows whose sixteen columns are raw strings or already typed by another tool.

A *bad cell* is a non-missing value that its column's type cannot represent exactly. A row is
*invalid* if it has a bad cell, or if a derived amount overflows its type in the clean table.
Malformed values never raise an error, and none of these operations shuffle.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    char_length,
    col,
    concat_ws,
    expr,
    inline_outer,
    isnull,
    lit,
    nullif,
    struct,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from orderlens.functions.cells import parse_error_reason, parse_cell
from orderlens.functions.money import fits_decimal_type
from orderlens.functions.planning import with_pushdown_barrier
from orderlens.operators.cleaning import (
    conform_to_line_schema,
    nan_to_null,
    normalise_headers,
    placeholders_to_null,
    get_passthrough_columns,
    cast_derived_amounts,
    with_pricing,
)
from orderlens.schema import (
    CLEAN_COLUMN_NAMES,
    COLUMN_NAMES,
    DERIVED_COLUMN_NAMES,
    NULL_VALUES,
    ORDER_COLUMNS,
    PRICE,
    MAX_TEXT_LENGTHS,
)


def cast_cells(raw: DataFrame) -> DataFrame:
    """Cast every row. Missing and bad cells become null, and ``bad_cells`` counts the bad ones."""
    return _parse_cells(raw).select(
        *get_passthrough_columns(raw), *COLUMN_NAMES, "bad_cells"
    )


def validate_rows(raw: DataFrame) -> DataFrame:
    """Cast every row and add pricing, ``is_valid`` and a ``raw`` struct of the original values."""
    amounts_fit = reduce(
        and_, [fits_decimal_type(col(name), PRICE) for name in DERIVED_COLUMN_NAMES]
    )
    is_valid = (col("bad_cells") == 0) & amounts_fit
    return with_pricing(_parse_cells(raw)).withColumn(
        "is_valid", with_pushdown_barrier(is_valid)
    )


def get_valid_rows(raw: DataFrame) -> DataFrame:
    """Return valid rows with any passthrough columns, then the clean table's nineteen columns."""
    valid = (
        validate_rows(raw)
        .filter("is_valid")
        .select(*get_passthrough_columns(raw), *CLEAN_COLUMN_NAMES)
    )
    return cast_derived_amounts(valid, PRICE)


def get_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with a ``reason`` that lists each failing column."""
    return rejected(classify_text_rows(raw))


def classify_text_rows(raw: DataFrame) -> DataFrame:
    """Validate string rows in one parse, for ``get_accepted_rows`` and ``rejected`` to split."""
    reasons = transform(
        _build_errors_column(),
        lambda e: concat_ws(": ", e["column_name"], e["problem"]),
    )
    reason = when(~col("is_valid"), array_join(reasons, "; "))
    return _build_validation_result(
        validate_rows(raw), get_passthrough_columns(raw), reason
    )


def classify_typed_rows(df: DataFrame) -> DataFrame:
    """Validate rows already typed by another tool, like ``classify_text_rows`` does for strings.

    Columns are matched by normalised name. NaN and null placeholders in string columns become
    null, timestamps are truncated to dates and prices are rounded to the nearest cent. A row is
    invalid if a string is too long, an integer column holds a fraction, or a value or derived
    amount overflows its type.
    """
    renamed = normalise_headers(df).select(*COLUMN_NAMES)
    with_strings = renamed.withColumns(
        {name: col(name).cast("string") for name in MAX_TEXT_LENGTHS}
    )
    with_nulls = nan_to_null(
        placeholders_to_null(with_strings, list(MAX_TEXT_LENGTHS), NULL_VALUES)
    )
    error_conditions = {}
    for name, _, data_type, max_length in ORDER_COLUMNS:
        value = col(name)
        cast_value = col(name).try_cast(data_type)
        if isinstance(data_type, StringType):
            error_conditions[name] = char_length(value) > max_length
        else:
            is_truncated = (
                cast_value != value
                if isinstance(data_type, IntegralType)
                else lit(False)
            )
            error_conditions[name] = value.isNotNull() & (
                cast_value.isNull() | is_truncated
            )
    errors = [
        when(is_bad, f"{name}: does_not_fit")
        for name, is_bad in error_conditions.items()
    ]
    sanitised = with_nulls.select(
        struct(*COLUMN_NAMES).alias("raw"),
        array_compact(array(*errors)).alias("faults"),
        *(
            when(~is_bad, col(name)).alias(name)
            for name, is_bad in error_conditions.items()
        ),
    )
    overflows = [
        when(~fits_decimal_type(col(n), PRICE), f"{n}: does_not_fit")
        for n in DERIVED_COLUMN_NAMES
    ]
    reason = nullif(concat_ws("; ", "faults", *overflows), lit(""))
    return _build_validation_result(
        with_pricing(conform_to_line_schema(sanitised, carry=["raw", "faults"])),
        [],
        reason,
    )


def get_accepted_rows(classified: DataFrame) -> DataFrame:
    return cast_derived_amounts(
        classified.filter("reason IS NULL").drop("raw", "reason"), PRICE
    )


def rejected(classified: DataFrame) -> DataFrame:
    passthrough_columns = get_passthrough_columns(classified.drop("raw", "reason"))
    return classified.filter("reason IS NOT NULL").select(
        *passthrough_columns, "raw.*", "reason"
    )


def _build_validation_result(
    validated: DataFrame, passthrough_columns: list[str], reason: Column
) -> DataFrame:
    """Select the clean columns and ``reason``, populating ``raw`` only for invalid rows."""
    raw = when(col("reason").isNotNull(), col("raw")).alias("raw")
    with_reason = validated.withColumn("reason", with_pushdown_barrier(reason))
    return with_reason.select(*passthrough_columns, *CLEAN_COLUMN_NAMES, raw, "reason")


def list_validation_errors(raw: DataFrame) -> DataFrame:
    """Return one row per validation error, with ``column_name``, ``cell`` and ``problem``."""
    return _get_rows_with_errors(raw).select(
        *get_passthrough_columns(raw), inline_outer("problems")
    )


def _parse_cells(raw: DataFrame) -> DataFrame:
    """Parse every cell, counting non-null values that parse to null as bad cells.

    ``array_compact`` also keeps the parsing out of whole-stage code generation. That would put
    all sixteen columns into one method, too large for the JVM to compile and three times slower.
    """
    cells = struct(*COLUMN_NAMES)
    non_null_count = array_size(array_compact(array(*COLUMN_NAMES)))
    parsed_columns = {
        column.name: parse_cell(col(column.name), column) for column in ORDER_COLUMNS
    }
    parsed_count = expr(" + ".join(f"int({name} IS NOT NULL)" for name in COLUMN_NAMES))
    return (
        placeholders_to_null(raw.withColumn("raw", cells), COLUMN_NAMES, NULL_VALUES)
        .withColumns({**parsed_columns, "present": cells, "filled": non_null_count})
        .withColumn("bad_cells", col("filled") - parsed_count)
    )


def _get_rows_with_errors(raw: DataFrame) -> DataFrame:
    return (
        validate_rows(raw)
        .filter("NOT is_valid")
        .withColumn("problems", _build_errors_column())
    )


def _build_errors_column() -> Column:
    """Build an array of a row's errors. Derived amounts are checked only if no cell is bad."""

    def build_error(
        name: str, has_error: Column, cell: Column, problem: Column
    ) -> Column:
        fields = [
            lit(name).alias("column_name"),
            cell.alias("cell"),
            problem.alias("problem"),
        ]
        return when(has_error, struct(*fields))

    errors = []
    for column in ORDER_COLUMNS:
        cell = col(f"present.{column.name}")
        is_bad = cell.isNotNull() & isnull(column.name)
        errors.append(
            build_error(column.name, is_bad, cell, parse_error_reason(cell, column))
        )
    for name in DERIVED_COLUMN_NAMES:
        overflows = (col("bad_cells") == 0) & ~fits_decimal_type(col(name), PRICE)
        errors.append(
            build_error(name, overflows, lit(None).cast("string"), lit("does_not_fit"))
        )
    return array_compact(array(*errors))
