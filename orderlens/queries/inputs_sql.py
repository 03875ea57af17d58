"""DuckDB SQL for the shared query inputs. Monetary amounts are rounded with integer arithmetic."""

from orderlens.schema import COLUMN_NAMES, NULL_VALUES, ORDER_COLUMNS, MAX_TEXT_LENGTHS

LINE_COLUMNS = ", ".join(COLUMN_NAMES)
NULL_VALUES_SQL = ", ".join(f"'{value}'" for value in NULL_VALUES)


def round_half_even(cent_hundredths: str) -> str:
    """Return SQL that rounds integer hundredths of a cent to a two-decimal amount, half to even."""
    abs_value = f"abs({cent_hundredths})"
    cents = (
        f"{abs_value} // 100 + ({abs_value} % 100 > 50 OR {abs_value} % 200 = 150)::INT"
    )
    return (
        f"((sign({cent_hundredths}) * ({cents}))::DECIMAL(30,0) * 0.01)::DECIMAL(20,2)"
    )


def divide_half_up(numerator: str, denominator: str) -> str:
    """Return SQL that divides two amounts to two decimal places, rounding half away from zero."""
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    abs_quotient = f"(200 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return f"((sign({dividend}) * sign({divisor}) * ({abs_quotient}))::DECIMAL(30,0) * 0.01)::DECIMAL(20,2)"


def total(amount: str) -> str:
    return f"sum({amount})::DECIMAL(20,2)"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"


def select_with_pricing(source: str) -> str:
    """Return a SELECT that adds ``discount``, ``sale_price`` and ``profit`` to ``source``."""
    sale_price_expr = "list_cents * (100 - discount_percent::HUGEINT)"
    return f"""
    SELECT * EXCLUDE (list_cents, cost_cents),
           {round_half_even("list_cents * discount_percent")} AS discount,
           {round_half_even(sale_price_expr)} AS sale_price,
           {round_half_even(f"{sale_price_expr} - cost_cents * 100")} AS profit
    FROM (SELECT *, (list_price::DECIMAL(20,2) * 100)::HUGEINT AS list_cents,
                 (cost_price::DECIMAL(20,2) * 100)::HUGEINT AS cost_cents
          FROM {source})"""


def build_lines_cte(source: str = "order_lines") -> str:
    """Build the ``lines`` CTE: cleaned rows with pricing, discount band and calendar columns."""
    return f"""
WITH lines AS (
    SELECT * REPLACE (nullif(nullif(ship_mode, 'Not Available'), 'unknown') AS ship_mode),
           year(order_date)::INT AS order_year,
           month(order_date)::INT AS order_month,
           strftime(order_date, '%b') AS month_name,
           strftime(order_date, '%Y-%m') AS order_year_month,
           CASE WHEN discount_percent = 0 THEN '0%' WHEN discount_percent IN (1, 2) THEN '1-2%'
                WHEN discount_percent IN (3, 4) THEN '3-4%' ELSE '5%+' END AS discount_band
    FROM ({select_with_pricing(source)})
)"""


def _cast_cell(name: str, type_name: str) -> str:
    raw_column = f"raw_{name}"
    if name in MAX_TEXT_LENGTHS:
        return f"CASE WHEN length({raw_column}) <= {MAX_TEXT_LENGTHS[name]} THEN {raw_column} END"
    if type_name == "date":
        is_date = f"regexp_full_match({raw_column}, '[0-9]{{4}}(-[0-9][0-9]?){{2}}') AND {raw_column} >= '0001'"
        return (
            f"CASE WHEN {is_date} THEN try_strptime({raw_column}, '%Y-%m-%d')::DATE END"
        )
    trimmed = f"trim({raw_column}, ' ')"
    scale = 2 if type_name.startswith("decimal") else 0
    fits_scale = f"length(rtrim(split_part({trimmed}, '.', 2), '0')) <= {scale}"
    return f"CASE WHEN {is_number(raw_column)} AND {fits_scale} THEN try_cast({trimmed} AS {type_name}) END"


def is_number(column: str) -> str:
    return rf"regexp_full_match({column}, ' *[+-]?[0-9]+(\.[0-9]+)? *')"


_RAW_COLUMNS = ", ".join(
    f"CASE WHEN {n} NOT IN ({NULL_VALUES_SQL}) THEN {n} END AS raw_{n}"
    for n in COLUMN_NAMES
)
_TYPED_COLUMNS = ", ".join(
    f"{_cast_cell(c.name, c.data_type.simpleString())} AS {c.name}"
    for c in ORDER_COLUMNS
)
_BAD_CELL_COUNT = " + ".join(
    f"(raw_{n} IS NOT NULL AND {n} IS NULL)::INT" for n in COLUMN_NAMES
)

WITH_LINES = build_lines_cte()

WITH_CHECKED_EXTRACT = f"""
WITH present AS (SELECT row_id, {_RAW_COLUMNS} FROM order_extract),
typed AS (SELECT *, {_BAD_CELL_COUNT} AS bad_cells FROM (SELECT *, {_TYPED_COLUMNS} FROM present)),
checked AS (
    SELECT *, bad_cells = 0 AND coalesce(largest, 0) < 100000000 AS is_valid
    FROM (SELECT *, greatest(abs(discount), abs(sale_price), abs(profit)) AS largest
          FROM ({select_with_pricing("typed")}))
)"""

_INPUT_COLUMNS = """order_id, order_date, ship_mode, segment, country, city, state, postal_code,
    region, category, sub_category, product_id,
    quantity, cost_price, list_price, discount_percent"""
CLEAN_COLUMNS = f"{_INPUT_COLUMNS}, discount, sale_price, profit"
STORED_COLUMNS = f"""{_INPUT_COLUMNS}, discount::DECIMAL(10,2) AS discount,
    sale_price::DECIMAL(10,2) AS sale_price, profit::DECIMAL(10,2) AS profit"""

LATEST_CHANGES = """(
    SELECT * FROM order_changes WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id
                               ORDER BY changed_at DESC, change_id DESC) = 1)"""

CORRECTED_LINES = f"""(
    SELECT {LINE_COLUMNS} FROM order_lines ANTI JOIN {LATEST_CHANGES} USING (order_id, product_id)
    UNION ALL
    SELECT {LINE_COLUMNS} FROM {LATEST_CHANGES} WHERE change_kind IS DISTINCT FROM 'delete')"""
