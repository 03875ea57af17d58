"""Pure-Python reference implementation of the CSV parser and the cleaning rules.

It shares no logic with the library, so tests use it as an independent source of expected results.
"""

import datetime
import re
from decimal import Decimal
from fractions import Fraction

from orderlens.schema import (
    CLEAN_COLUMN_NAMES,
    COLUMN_NAMES,
    DERIVED_COLUMN_NAMES,
    HEADER_MAP,
    NULL_VALUES,
    MAX_TEXT_LENGTHS,
)

_INTEGER_BIT_WIDTHS = {"order_id": 64, "quantity": 32, "discount_percent": 32}


def records(content, multiline=True):
    """Parse CSV content into records, each a list of cells, starting with the header."""
    parsed_records = []
    cells = []
    cell = ""
    in_quotes = False
    for raw_line in content.removeprefix("\ufeff").split("\n"):
        if not in_quotes and raw_line in ("", "\r"):
            continue
        line = raw_line.removesuffix("\r")
        pos = 0
        at_cell_start = not in_quotes
        while pos < len(line):
            char = line[pos]
            if in_quotes and line[pos : pos + 2] == '""':
                cell, pos = cell + '"', pos + 1
            elif char == '"' and (in_quotes or at_cell_start):
                in_quotes = not in_quotes
            elif char == "," and not in_quotes:
                cells, cell = [*cells, cell], ""
            else:
                cell += char
            at_cell_start = char == "," and not in_quotes
            pos = pos + 1
        if in_quotes and multiline:
            cell += raw_line[len(line) :] + "\n"
        else:
            parsed_records.append([*cells, cell])
            cells, cell, in_quotes = [], "", False
    assert not in_quotes
    return parsed_records


def split_header_and_data(content, multiline=True):
    header, *data = records(content, multiline) or [[]]
    return header, data


def normalise_header(header):
    return [cell.strip().lower().replace(" ", "_") for cell in header]


def parse_by_column_name(content):
    """Return a file's records as dicts of raw strings, or None if the file is malformed."""
    header, data = split_header_and_data(content)
    names = normalise_header(header)
    is_header_valid = all(names.count(name) == 1 for name in COLUMN_NAMES)
    if not is_header_valid or any(len(cells) > len(names) for cells in data):
        return None
    return [_select_columns(dict(zip(names, cells))) for cells in data]


def parse_by_header_map(content):
    header, data = split_header_and_data(content, multiline=False)
    if sorted(header[:16]) != sorted(HEADER_MAP):
        return None
    return [
        _select_columns({HEADER_MAP[h]: cell for h, cell in zip(header[:16], cells)})
        for cells in data
    ]


def is_missing(cell):
    return cell is None or cell in NULL_VALUES


def number(cell):
    is_number = cell is not None and re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", cell)
    return Fraction(cell.strip()) if is_number else None


def day(cell):
    match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", cell or "")
    try:
        return datetime.date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def cast_cell(name, cell):
    """Cast a cell to its column's type, returning None if it is missing or invalid."""
    if is_missing(cell):
        return None
    if name in MAX_TEXT_LENGTHS:
        return cell if len(cell) <= MAX_TEXT_LENGTHS[name] else None
    if name == "order_date":
        return day(cell)
    value = number(cell)
    if value is None:
        return None
    if name in _INTEGER_BIT_WIDTHS:
        return (
            _null_on_overflow(int(value), _INTEGER_BIT_WIDTHS[name])
            if value.denominator == 1
            else None
        )
    return (
        round_to_cents(value)
        if (value * 100).denominator == 1 and abs(value) < 10**8
        else None
    )


def round_to_cents(amount):
    """Round to two decimal places, half to even, as Python does for a Fraction."""
    return Decimal(f"{round(amount * 100)}e-2")


def compute_amounts(row):
    price, cost, percent = (
        row[name] for name in ("list_price", "cost_price", "discount_percent")
    )
    if price is None or percent is None:
        return dict.fromkeys(DERIVED_COLUMN_NAMES)
    discount = Fraction(price) * percent / 100
    sale_price = Fraction(price) - discount
    profit = None if cost is None else round_to_cents(sale_price - Fraction(cost))
    return {
        "discount": round_to_cents(discount),
        "sale_price": round_to_cents(sale_price),
        "profit": profit,
    }


def clean_row(text_row):
    """Convert a row of raw strings to a clean table row, or return None if it is invalid."""
    row = {name: cast_cell(name, text_row[name]) for name in COLUMN_NAMES}
    if any(
        row[name] is None and not is_missing(text_row[name]) for name in COLUMN_NAMES
    ):
        return None
    row |= compute_amounts(row)
    in_range = all(
        row[name] is None or abs(row[name]) < 10**8 for name in DERIVED_COLUMN_NAMES
    )
    return {name: row[name] for name in CLEAN_COLUMN_NAMES} if in_range else None


def expected_loaded_rows(content):
    """Return the rows the main load should store for a file, or None if it rejects the file."""
    text_rows = parse_by_column_name(content)
    rows = (
        [None] if text_rows is None else [clean_row(text_row) for text_row in text_rows]
    )
    return None if None in rows else rows


def build_dashboard_row(text_row):
    row = dict(text_row, order_date=day(text_row["order_date"]))
    if row["ship_mode"] in ("Not Available", "unknown"):
        row["ship_mode"] = None
    for name in (*_INTEGER_BIT_WIDTHS, "postal_code", "cost_price", "list_price"):
        value = number(text_row[name])
        row[name] = None if value is None else _null_on_overflow(round(value), 64)
    return row | compute_amounts(row)


def expected_dashboard_rows(content):
    return [
        build_dashboard_row(text_row) for text_row in parse_by_header_map(content) or []
    ]


def total(rows, name):
    values = [Fraction(row[name]) for row in rows if row[name] is not None]
    return round_to_cents(sum(values)) if values else None


def compute_dashboard_measures(rows):
    def safe_divide(numerator, denominator):
        return (
            None
            if numerator is None or not denominator
            else float(Fraction(numerator) / Fraction(denominator))
        )

    def sum_sales_for_year(year):
        year_rows = [
            row for row in rows if row["order_date"] and row["order_date"].year == year
        ]
        return total(year_rows, "sale_price")

    sales, profit, quantity = (
        total(rows, name) for name in ("sale_price", "profit", "quantity")
    )
    order_count = len({row["order_id"] for row in rows}) or None
    margin = safe_divide(profit, sales)
    avg_order_value = safe_divide(sales, order_count)
    base_sales = sum_sales_for_year(2022)
    comparison_sales = sum_sales_for_year(2023)
    growth = safe_divide(
        Fraction(comparison_sales or 0) - Fraction(base_sales or 0), base_sales
    )
    return (
        sales,
        profit,
        order_count,
        quantity,
        margin,
        avg_order_value,
        base_sales,
        comparison_sales,
        growth,
    )


def expected_header_check(content):
    header, _ = split_header_and_data(content)
    names = normalise_header(header)
    missing = sorted(set(COLUMN_NAMES) - set(names))
    duplicated = sorted(name for name in COLUMN_NAMES if names.count(name) > 1)
    extra = sorted(set(names) - set(COLUMN_NAMES))
    joined_names = (",".join(columns) for columns in (missing, duplicated, extra))
    return (
        len(header),
        *joined_names,
        not missing + duplicated,
        sorted(header[:16]) == sorted(HEADER_MAP),
    )


def infer_column_types(content):
    header, data = split_header_and_data(content)
    for index, (cell, name) in enumerate(zip(header, normalise_header(header))):
        non_null_values = [
            r[index] for r in data if index < len(r) and not is_missing(r[index])
        ]
        if not non_null_values:
            inferred_type = "empty"
        elif any(number(text) is None for text in non_null_values):
            inferred_type = "text"
        elif any(
            "." in text or _null_on_overflow(int(text), 64) is None
            for text in non_null_values
        ):
            inferred_type = "number"
        else:
            inferred_type = "integer"
        yield index + 1, cell, name, len(data) - len(non_null_values), inferred_type


def expected_file_audit(content):
    text_rows = parse_by_column_name(content)
    loaded_rows = expected_loaded_rows(content)
    status = (
        "broken"
        if text_rows is None
        else "invalid" if loaded_rows is None else "loaded"
    )
    invalid_count = (
        None
        if text_rows is None
        else sum(clean_row(text_row) is None for text_row in text_rows)
    )
    row_count, null_ship_modes, _ = _summarise_rows(loaded_rows or [])
    return (
        status,
        len(split_header_and_data(content)[1]),
        invalid_count,
        row_count,
        null_ship_modes,
    )


def compare_cleaning_methods(content):
    load_summary = _summarise_rows(expected_loaded_rows(content) or [])
    dashboard_summary = _summarise_rows(expected_dashboard_rows(content))
    return (
        *(metric for pair in zip(load_summary, dashboard_summary) for metric in pair),
        load_summary == dashboard_summary,
    )


def _summarise_rows(rows):
    return (
        len(rows),
        sum(row["ship_mode"] is None for row in rows),
        total(rows, "sale_price"),
    )


def _select_columns(cells):
    return {name: cells.get(name) or None for name in COLUMN_NAMES}


def _null_on_overflow(value, bits):
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None
