"""Test reading CSV exports against a character-by-character reference parser."""

import gzip
import logging
import random

import pytest
from orderlens.sources import order_exports
from orderlens.sources.headers import read_headers
from tests import awkward_files, by_hand
from tests.support import (
    HEADER,
    assert_rows,
    make_csv_line,
    settings,
    collect_tuples,
    write_files,
)

FILES = awkward_files.generate_order_exports()


def override_split_size(spark, split_bytes):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 0,
        },
    )


def expected_rows_per_file(parse_rows):
    return [
        (name, *row) for name, content in FILES.items() for row in parse_rows(content)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("exports"), FILES)


def random_csv_files(seed, num_files, num_records):
    rng = random.Random(seed)

    def random_cells():
        return [awkward_files.random_cell_text(rng) for _ in range(rng.randint(1, 4))]

    return {
        f"{i}.csv": awkward_files.random_csv(
            rng, random_cells(), [random_cells() for _ in range(num_records)]
        )
        for i in range(num_files)
    }


# Synthetic test files, some intentionally malformed.
MALFORMED_FILES = {
    "empty.csv": "",
    "_hidden.csv": "Order Id\n1\n",
    "no header.csv": '1,\n1,\n"2\n3"\n',
    "header twice.csv": "Order Id\n1\nOrder Id\n",
    "unclosed.csv": 'Order Id\n"1\n2\n2\n',
    "latin.csv": "Order Id\né\n".encode("latin-1"),
    "wrapped.csv.gz": gzip.compress(b'Order Id\n"1\n2"\n'),
    "no header.csv.gz": gzip.compress(b"1\n1\n,\n"),
}


def test_dashboard_cleaning_logs_skipped_files(spark, folder, caplog):
    with caplog.at_level(logging.WARNING):
        lines_df = order_exports.read_with_dashboard_rules(spark, folder)
    expected = [
        tuple(row.values())
        for content in FILES.values()
        for row in by_hand.expected_dashboard_rows(content)
    ]
    assert_rows(lines_df, expected)
    skipped = {
        name
        for name, content in FILES.items()
        if by_hand.parse_by_header_map(content) is None
    }
    assert {record.args[0] for record in caplog.records} == skipped


def test_skips_malformed_files_and_reads_compressed_files(spark, tmp_path, caplog):
    valid_csv = f"{HEADER}\n{make_csv_line()}\n"
    files = {
        "good.csv.gz": gzip.compress(valid_csv.encode()),
        "latin.csv": f"{HEADER}\n{make_csv_line(city='Café')}\n".encode("latin-1"),
        "unclosed.csv": valid_csv + '2,"never closed\n' + f"{make_csv_line()}\n" * 20,
    }
    with override_split_size(spark, 300), caplog.at_level(logging.WARNING):
        rows = collect_tuples(
            order_exports.scan_by_name(spark, write_files(tmp_path, files))
        )
    assert [row[0] for row in rows] == ["good.csv.gz"]
    assert caplog.messages == [
        "File latin.csv is broken: the text is not UTF-8.",
        "File unclosed.csv is broken: a quote is never closed.",
    ]


def test_read_headers_reads_only_start_of_file(spark, tmp_path):
    # The file is intentionally truncated, so reading it to the end would fail.
    body = random.Random(0).randbytes(4_000_000).hex()
    truncated_gzip = gzip.compress(f'"A\nB",c\n{body}'.encode(), 1)[:-1000]
    folder = write_files(tmp_path, {"long.csv.gz": truncated_gzip})
    assert collect_tuples(read_headers(spark, folder)) == [
        ("long.csv.gz", ["A\nB", "c"])
    ]
