"""Synthetic CSV exports that cover valid format variations and deliberately malformed files."""

import random

from orderlens.schema import COLUMN_NAMES, HEADER_MAP
from tests.awkward import random_text_row
from tests.support import HEADER, make_csv_line

_CSV_FRAGMENTS = '"|""|,|\n|\r\n|\n\n|\n"|",|\\| |a|é|\r|\0|\u2028'.split("|")


def random_cell_text(rng):
    return "".join(rng.choices(_CSV_FRAGMENTS, k=rng.randint(0, 6)))


def encode(rng, cells, quote_probability):
    """Encode one CSV record. A quote inside an unquoted cell is literal, so it needs no quoting."""

    def encode_cell(cell):
        needs_quotes = (
            cell.startswith('"') or cell.endswith("\r") or "," in cell or "\n" in cell
        )
        force_quotes = rng.random() < quote_probability or (cells == [""])
        return (
            '"' + cell.replace('"', '""') + '"'
            if needs_quotes or force_quotes
            else cell
        )

    return ",".join(encode_cell(cell) for cell in cells)


def random_csv(rng, header, rows):
    line_ending = rng.choice(["\n", "\r\n"])
    quote_probability = rng.choice([0, 0.3, 1])
    content = rng.choice(["", "\ufeff", "\ufeff" + line_ending, line_ending * 2])
    for cells in [header, *rows]:
        content += encode(rng, cells, quote_probability) + line_ending * rng.choice(
            [1, 1, 1, 2]
        )
    return content if rng.random() < 0.5 else content.removesuffix("\n")


def generate_order_export(rng, corruption_rate, multiline, exact_header):
    header = rng.sample(list(HEADER_MAP), len(HEADER_MAP))
    column_names = [HEADER_MAP[cell] for cell in header]
    if not exact_header:
        header = [
            rng.choice([cell.upper(), f" {cell}\t", HEADER_MAP[cell]])
            for cell in header
        ]
    if rng.random() < 0.4:
        header, column_names = [*header, "Delivery Note"], [*column_names, "note"]

    def make_record():
        text_row = random_text_row(rng, corruption_rate) | {
            "note": random_cell_text(rng) if multiline else "n, m"
        }
        if multiline and rng.random() < 0.5:
            text_row["city"] = random_cell_text(rng)
        cells = [text_row[name] or "" for name in column_names]
        return cells[: rng.randint(1, len(cells))] if rng.random() < 0.1 else cells

    return random_csv(rng, header, [make_record() for _ in range(rng.randint(3, 12))])


def generate_order_exports(seed=11):
    rng, huge_number = random.Random(seed), "9" * 18
    files = {
        f"random_{index}.csv": generate_order_export(
            rng, 0.05 * (index % 3 == 0), index % 2, index % 5
        )
        for index in range(15)
    }
    return files | {
        "resent.csv": files["random_1.csv"],
        "empty.csv": "",
        "blank lines.csv": "\n\r\n\n",
        "header+only%20[1]#é?.csv": HEADER,
        "header twice.csv": f"{HEADER}\n{make_csv_line()}\n{HEADER}\n",
        "one cell too many.csv": f"{HEADER}\n{make_csv_line()}\n{make_csv_line()},\n",
        "spaces.csv": f"{HEADER}\n  \n{make_csv_line()}\n",
        "lacks a column.csv": ",".join(COLUMN_NAMES[1:]) + "\n1,2\n",
        "repeats a column.csv": f"{HEADER},REGION ,,x,X\n{make_csv_line()}\n",
        "wrapped header.csv": f'"A\nB",{HEADER}\nnote,{make_csv_line(list_price="10.25")}\n',
        "absurd.csv": f"{HEADER}\n{make_csv_line(list_price=huge_number, discount_percent=f'-{huge_number}')}\n",
    }
