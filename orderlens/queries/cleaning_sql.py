"""DuckDB reference SQL for the cleaning steps and data quality checks."""

from orderlens.queries.inputs_sql import (
    LINE_COLUMNS,
    NULL_VALUES_SQL,
    WITH_CHECKED_EXTRACT,
    WITH_LINES,
    is_number,
)
from orderlens.schema import COLUMN_NAMES, DERIVED_COLUMN_NAMES, MAX_TEXT_LENGTHS

_IS_MISSING_SQL = f"(cell IS NULL OR cell IN ({NULL_VALUES_SQL}))"
_UNPIVOTED_CELLS = " UNION ALL ".join(
    f"SELECT batch_id, '{name}' AS column_name, {name} AS cell FROM order_extract"
    for name in COLUMN_NAMES
)


def _select_invalid_cells(name: str) -> str:
    if name in MAX_TEXT_LENGTHS:
        error_code_sql = "'too_long'"
    elif name == "order_date":
        error_code_sql = "'bad_date'"
    else:
        error_code_sql = (
            f"if({is_number(f'raw_{name}')}, 'does_not_fit', 'not_a_number')"
        )
    return f"""SELECT row_id, '{name}' AS column_name, raw_{name} AS cell, {error_code_sql} AS problem
    FROM checked WHERE raw_{name} IS NOT NULL AND {name} IS NULL"""


def _select_overflows(name: str) -> str:
    return f"""SELECT row_id, '{name}', NULL, 'does_not_fit'
    FROM checked WHERE bad_cells = 0 AND abs({name}) > 99999999.99"""


NULL_PLACEHOLDERS = f"""{WITH_CHECKED_EXTRACT}
SELECT row_id, {", ".join(f"raw_{name} AS {name}" for name in COLUMN_NAMES)} FROM present"""

NULL_PLACEHOLDERS_SCOPED = """
SELECT * EXCLUDE (batch_id)
         REPLACE (nullif(nullif(ship_mode, 'Not Available'), 'unknown') AS ship_mode)
FROM order_extract"""

CAST_SCHEMA = (
    f"{WITH_CHECKED_EXTRACT} SELECT row_id, {LINE_COLUMNS}, bad_cells FROM typed"
)

VALIDATE_EXTRACT = f"""{WITH_CHECKED_EXTRACT}
{" UNION ALL ".join([*map(_select_invalid_cells, COLUMN_NAMES), *map(_select_overflows, DERIVED_COLUMN_NAMES)])}"""

PLACEHOLDER_CENSUS = f"""
SELECT column_name, cell AS placeholder, count(*) AS cells,
       coalesce(cell, '') = ''
       OR (column_name = 'ship_mode' AND cell IN ('Not Available', 'unknown')) AS nulled_when_scoped
FROM ({_UNPIVOTED_CELLS}) WHERE {_IS_MISSING_SQL} GROUP BY column_name, cell"""

LOAD_PROFILE = f"""
SELECT batch_id, column_name, count(*) AS row_count,
       count(*) FILTER ({_IS_MISSING_SQL}) AS missing_cells,
       count(DISTINCT cell) FILTER (NOT {_IS_MISSING_SQL}) AS distinct_values,
       (max(length(cell)) FILTER (NOT {_IS_MISSING_SQL}))::INT AS max_length
FROM ({_UNPIVOTED_CELLS}) GROUP BY ALL"""

DERIVE_PRICING = f"""{WITH_LINES}
SELECT order_id, product_id, cost_price, list_price, discount_percent, discount, sale_price, profit,
       discount_band
FROM lines"""

CALENDAR_COLUMNS = f"""{WITH_LINES}
SELECT order_id, product_id, order_date, order_year, order_month, month_name, order_year_month
FROM lines"""

REPEATED_LINES_AUDIT = f"""
SELECT {LINE_COLUMNS}, count(*) AS copies FROM order_lines GROUP BY ALL HAVING count(*) > 1"""
