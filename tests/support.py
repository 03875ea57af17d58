"""Shared test data builders and assertion helpers. All rows are synthetic."""

import datetime
import io
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema

from orderlens.operators.cleaning import clean_lines
from orderlens.queries.inputs_sql import WITH_LINES
from orderlens.schema import COLUMN_NAMES, EXTRACT_SCHEMA, HEADER_MAP, LINE_SCHEMA
from orderlens.scratch import Scratch

HEADER = ",".join(HEADER_MAP)

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir", "empty_dir"], indirect=True
)

_DEFAULT_LINE = {
    "order_id": 1,
    "order_date": "2023-01-15",
    "ship_mode": "Ground",
    "segment": "Trade",
    "country": "Nowhere",
    "city": "Alder",
    "state": "North",
    "postal_code": "00123",
    "region": "East",
    "category": "Garden",
    "sub_category": "Hoses",
    "product_id": "P1",
    "cost_price": "6",
    "list_price": "10",
    "quantity": 1,
    "discount_percent": 0,
}


def make_line(**overrides):
    """Build a typed order line from defaults and overrides. Dates and prices may be strings."""
    values = _DEFAULT_LINE | overrides
    if isinstance(values["order_date"], str):
        values["order_date"] = datetime.date.fromisoformat(values["order_date"])
    for column in ("cost_price", "list_price"):
        values[column] = (
            None if values[column] is None else Decimal(str(values[column]))
        )
    return values


def make_text_row(**overrides):
    return {name: str(value) for name, value in _DEFAULT_LINE.items()} | overrides


def make_csv_line(**overrides):
    return ",".join(make_text_row(**overrides)[name] for name in COLUMN_NAMES)


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=LINE_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_clean_df(spark, rows):
    return clean_lines(make_df(spark, rows))


def make_landed_df(spark, rows):
    rows_with_ids = [{"row_id": row_id} | row for row_id, row in enumerate(rows)]
    return make_df(spark, rows_with_ids, EXTRACT_SCHEMA).drop("batch_id")


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def write_files(folder, files):
    Path(folder).mkdir(exist_ok=True)
    for name, content in files.items():
        (Path(folder) / name).parent.mkdir(parents=True, exist_ok=True)
        (Path(folder) / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def collect_tuples(table):
    """Collect a DataFrame or an Arrow table as a list of tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual, expected, ordered=False):
    """Assert that the rows match, including duplicates. Only floats are compared approximately."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_tuples(rows)
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def run_sql(data_dir, sql):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql).to_arrow_table()


def select_from_lines(data_dir, query):
    """Return the rows of a DuckDB query where ``lines`` is the cleaned, priced order history."""
    return collect_tuples(run_sql(data_dir, f"{WITH_LINES} {query}"))


@contextmanager
def settings(spark, overrides):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def watching_statements(spark, callback):
    """Call ``callback`` after each ALTER, CREATE or DROP statement, excluding database DDL."""
    original_sql = spark.sql

    def sql_with_callback(statement):
        result = original_sql(statement)
        if (
            statement.split()[0] in ("ALTER", "CREATE", "DROP")
            and "DATABASE" not in statement
        ):
            callback()
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spark, "sql", sql_with_callback)
        yield


@contextmanager
def kept_plans(spark):
    """Yield a list that captures the physical plan of each materialized intermediate result."""
    original_keep, plans = Scratch.keep, []

    def capture_plan(scratch, df, **options):
        full_metadata_conf = settings(
            spark, {"spark.sql.maxMetadataStringLength": 1000}
        )
        with full_metadata_conf, redirect_stdout(io.StringIO()) as output:
            df.explain()
        plans.append(output.getvalue())
        return original_keep(scratch, df, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Scratch, "keep", capture_plan)
        yield plans


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-7, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_key(row):
    return [(value is not None, value) for value in row]
