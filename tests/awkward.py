"""Synthetic tables with frequent edge cases: nulls, ties, duplicates and extreme values."""

import datetime
import random

import pyarrow.parquet as pq

from orderlens.schema import COLUMN_NAMES, NULL_VALUES, MAX_TEXT_LENGTHS
from orderlens.sources.datasets import SCHEMAS
from tests.support import make_arrow_table, make_line, make_text_row

_SAMPLE_DATES = [
    f"{year}-{month_day}"
    for year in (2022, 2023)
    for month_day in ("01-01", "02-28", "09-30", "12-31")
]
_VALUES_BY_COLUMN = {
    "order_id": [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        63,
        64,
        2**63 - 1,
        *range(4_000_000_000, 4_000_000_090),
    ],
    "order_date": [
        *_SAMPLE_DATES,
        *_SAMPLE_DATES,
        "2021-12-31",
        "2023-10-01",
        "2024-01-01",
        "1999-07-04",
        "0001-01-01",
    ],
    "ship_mode": [
        "Ground",
        "Express",
        "Pickup",
        "ground",
        "Unknown",
        "unknown",
        "Not Available",
        "",
    ],
    "segment": ["Trade", "trade", "Household"],
    "city": ["Alder", "Café", "Cafe\u0301", 'The "Port", Upper'],
    "state": ["North", "NORTH ", " north", "Øst", "øst  ", *"ABCDEFGHIJ"],
    "region": ["East", "east", "West", ""],
    "category": ["Garden", "Kitchen", "Garden "],
    "sub_category": ["Hoses", "Jars", "Pans", "Rakes"],
    "product_id": [
        "",
        "p1",
        "\uff21",
        "\U0001f600",
        *(f"P{number}" for number in range(40)),
    ],
    "cost_price": ["0", "6", "8", "10.01", "-6"],
    "list_price": ["0", "10", "10", "10", "10.25", "0.50", "-10", "-10.25"],
    "quantity": [-2, 0, 1, 3, 2**31 - 1, -(2**31)],
    "discount_percent": [0, 0, 0, 0, 1, 2, 3, 4, 5, 50, 100, 101, -5],
}

# Synthetic cell values that are deliberately malformed or on a boundary.
NUMBER_STRINGS = [
    *"0|-0|+3| 5 |2.0|2.5|3.5|-2.5|18.500|12.345|007".split("|"),
    "0" * 50 + "1",
    "2." + "0" * 60,
    "2.5" + "0" * 60 + "1",
    "2.4" + "9" * 60,
    "9" * 60,
    *"99999999.99|100000000|-99999999.99|2147483647|2147483648|-2147483648".split("|"),
    *map(str, [2**63 - 1, 2**63, -(2**63), f"{2**63 - 1}.4", f"{2**63 - 1}.5"]),
    *"5.|.5|1e3|1,299|5%|$4|inf|two|\uff13|\t5|5\n|- 5| |0x10".split("|"),
]
DATE_STRINGS = [
    *"2023-3-1|2024-02-29|2023-02-29|0001-1-1|0000-01-01|9999-12-31|1582-10-04".split(
        "|"
    ),
    *"23-1-5|2023-13-01|2023-00-10|2023-01-001|2023-01|2023|14/03/2022".split("|"),
    *" 2023-01-05|2023-01-05 |2023-01-05\n|2023-01-05T00:00|+2023-01-05|12023-01-05".split(
        "|"
    ),
]


def random_line(rng):
    values = {name: rng.choice(choices) for name, choices in _VALUES_BY_COLUMN.items()}
    return make_line(
        **values | {name: None for name in COLUMN_NAMES if rng.random() < 0.08}
    )


def random_text_row(rng, corruption_rate=0.06):
    def make_edge_case_cell(name):
        if rng.random() < 0.4:
            return rng.choice([None, *NULL_VALUES])
        if name in MAX_TEXT_LENGTHS:
            max_length = MAX_TEXT_LENGTHS[name]
            return rng.choice(
                [
                    "\U0001f600" * max_length,
                    "x" * (max_length + 1),
                    "x" * max_length + " ",
                    " unknown",
                    "NONE",
                ]
            )
        return rng.choice(DATE_STRINGS if name == "order_date" else NUMBER_STRINGS)

    base_row = {
        name: None if value is None else str(value)
        for name, value in random_line(rng).items()
    }
    return base_row | {
        name: make_edge_case_cell(name)
        for name in COLUMN_NAMES
        if rng.random() < corruption_rate
    }


def tables(seed=7):
    rng = random.Random(seed)
    lines = [random_line(rng) for _ in range(500)]
    lines += rng.choices(lines, k=40) + _edge_case_lines()
    text_rows = [random_text_row(rng) for _ in range(1500)] + [
        dict.fromkeys(COLUMN_NAMES)
    ]
    text_rows.append(
        make_text_row(
            list_price="99999999.99", cost_price="-1", discount_percent="-200"
        )
    )
    return {
        "order_lines": lines,
        "order_extract": [
            {"row_id": n, "batch_id": n % 7} | row for n, row in enumerate(text_rows)
        ],
        "order_feed": messages(rng, 300),
        "order_changes": random_changes(rng, lines, 200),
        "slicer_sets": [_random_selection(rng, index) for index in range(70)],
    }


def messages(rng, count):
    sent = [
        {"message_id": n, "sent_at": _random_timestamp(rng)} | random_line(rng)
        for n in range(count)
    ]
    delivered = sent + rng.choices(sent, k=count // 4) + sent[:1] * (count // 2)
    rng.shuffle(delivered)
    return delivered


def random_changes(rng, lines, count):
    """Generate several changes per line, often with tied timestamps and mostly in a few months."""
    targets = [
        row
        for row in lines
        if row["order_date"] is None or row["order_date"].year == 2023
    ]
    targets = rng.sample(targets, 30) + [random_line(rng) for _ in range(10)]

    def make_change(change_id):
        target = rng.choice(targets)
        return random_line(rng) | {
            "change_id": change_id,
            "changed_at": _random_timestamp(rng),
            "change_kind": rng.choice(
                ["upsert", "upsert", "delete", "delete", "DELETE", None]
            ),
            "order_id": target["order_id"],
            "product_id": target["product_id"],
            "order_date": rng.choice([target["order_date"], datetime.date(2024, 3, 1)]),
        }

    return [make_change(change_id) for change_id in rng.sample(range(count), count)]


def write_tables(output_dir, rows_by_table):
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(rows_by_table.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=200)
    return str(output_dir)


def _edge_case_lines():
    """Return lines whose groups sum to zero or null, tie for first, or hold the maximum amounts."""
    tied_values = {"region": "Tied", "category": "Tied", "list_price": "5000"}
    return [
        make_line(
            category="Zero",
            sub_category="Zero",
            region="Zero",
            product_id="zero",
            list_price="7",
        ),
        make_line(
            category="Zero",
            sub_category="Zero",
            region="Zero",
            product_id="zero",
            list_price="-7",
        ),
        make_line(
            category="Zero",
            order_date="2022-05-05",
            region="Zero",
            product_id="void",
            list_price=None,
        ),
        make_line(
            category="Void",
            sub_category="Void",
            region="Void",
            state="Void",
            list_price=None,
        ),
        *(
            make_line(product_id=f"T{n}", order_date=f"2022-{n:02}-09", **tied_values)
            for n in range(1, 13)
        ),
        make_line(
            sub_category="Huge",
            category="Huge",
            list_price="99999999.99",
            discount_percent=-(2**31),
        ),
    ]


def _random_timestamp(rng):
    base_date = rng.choice(
        [datetime.datetime(1969, 12, 31), datetime.datetime(2023, 9, 30)]
    )
    offset = datetime.timedelta(
        hours=rng.choice([0, 12, 24, 48]), microseconds=rng.choice([0, -1])
    )
    return (base_date + offset).replace(tzinfo=datetime.UTC)


def _random_selection(rng, index):
    def sample_filter_values(values):
        return rng.choice([None, [], rng.choices([None, *values], k=rng.randint(1, 4))])

    return {
        "selection_id": index - 3,
        "order_years": sample_filter_values([2021, 2022, 2023, 1850]),
        "regions": sample_filter_values([*_VALUES_BY_COLUMN["region"], "Nowhere"]),
        "categories": sample_filter_values(_VALUES_BY_COLUMN["category"]),
    }
