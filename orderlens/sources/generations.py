"""Atomic publishing of multiple result tables in an output database.

The catalog can only update one table at a time. Each result is therefore a view that selects one
write from a backing table, using the write ID in the database's *pointer*, the single-row view
``published__generation``. New writes stay invisible until a pointer update commits them all at
once. Spark folds the pointer into a partition filter, so reading a result costs no more than
reading a table.

Jobs that share an output database write concurrently and only lock to update the pointer.
"""

import zlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.functions.sql_text import quoted_name, string_literal
from orderlens.sources import catalog
from orderlens.sources.catalog import WRITE_ID_COLUMN, TableRole
from orderlens.sources.locks import Lock
from orderlens.sources.walking import list_names

POINTER_VIEW = "published__generation"


@dataclass(frozen=True)
class Generation:
    """A snapshot of the pointer view: the write ID and backing table of each result."""

    spark: SparkSession
    database: str
    number: int
    writes: Mapping[str, str]
    backings: Mapping[str, str]

    def read(self, name: str) -> DataFrame:
        """Read a result as of this generation, regardless of later commits."""
        if name.lower() not in self.writes:
            raise ValueError(f"{self.database}.{name} has not been published yet.")
        root = catalog.get_table_root(self.spark, f"{self.database}.{name}")
        reader = self.spark.read.schema(self.schema(name))
        return reader.parquet(f"{root}/{self.writes[name.lower()]}")

    def schema(self, name: str) -> StructType:
        return (
            self.spark.table(f"{self.database}.{self.backings[name.lower()]}")
            .drop(WRITE_ID_COLUMN)
            .schema
        )


def get_required_roles(database: str, names: Iterable[str]) -> dict[str, TableRole]:
    """Return the tables and roles a job must claim to publish these results."""
    result_roles = {f"{database}.{name}": TableRole.RESULT for name in names}
    return result_roles | {f"{database}.{POINTER_VIEW}": TableRole.BACKING}


def get_current_generation(spark: SparkSession, database: str) -> Generation:
    """Return the current generation, whose results are mutually consistent whenever they are read."""
    if not catalog.exists_with_role(
        spark, f"{database}.{POINTER_VIEW}", TableRole.BACKING
    ):
        return Generation(spark, database, 0, {}, {})
    return Generation(
        spark, database, *spark.table(f"{database}.{POINTER_VIEW}").first()
    )


def publish(
    spark: SparkSession,
    database: str,
    staged_results: Mapping[str, tuple[StructType, str]],
) -> Generation:
    """Atomically publish ``staged_results``, a mapping of result name to (schema, folder).

    Other results are unchanged. A new result is empty until the commit. A result whose schema
    changes briefly exposes both the old and new columns around the commit. Earlier writes stay
    registered for existing DataFrames until a retention job has deleted their folders.
    """
    with Lock(spark, f"{database}.{POINTER_VIEW}") as lock:
        return _commit_generation(
            get_current_generation(spark, database), staged_results, lock
        )


def _commit_generation(
    previous: Generation,
    staged_results: Mapping[str, tuple[StructType, str]],
    lock: Lock,
) -> Generation:
    spark = previous.spark
    database = previous.database
    if not previous.number:
        _update_pointer(previous)
    write_ids = {}
    backing_tables = {}
    backing_schemas = {}
    for name, (schema, folder) in staged_results.items():
        name = name.lower()
        write_ids[name] = catalog.parse_write_id(folder)
        backing_tables[name] = (
            f"{name}__{zlib.crc32(schema.simpleString().encode()):08x}"
        )
        backing_table = f"{database}.{backing_tables[name]}"
        catalog.create_table(
            spark, backing_table, TableRole.BACKING, schema, [WRITE_ID_COLUMN]
        )
        stored_ids = set(list_names(spark, folder.rpartition("/")[0], "write_"))
        stale_specs = [
            spec
            for spec in catalog.partitions(spark, backing_table)
            if spec[WRITE_ID_COLUMN] not in stored_ids
        ]
        catalog.drop_partitions(spark, backing_table, stale_specs)
        catalog.add_partitions(
            spark, backing_table, {folder: {WRITE_ID_COLUMN: write_ids[name]}}
        )
        backing_schemas[name] = {backing_tables[name]: schema}
        previous_backing = previous.backings.get(name, backing_tables[name])
        if previous_backing != backing_tables[name] and catalog.exists(
            spark, f"{database}.{previous_backing}"
        ):
            backing_schemas[name][previous_backing] = previous.schema(name)
        _set_result_view(spark, database, name, backing_schemas[name])

    generation = Generation(
        spark,
        database,
        previous.number + 1,
        previous.writes | write_ids,
        previous.backings | backing_tables,
    )
    lock.confirm()
    _update_pointer(generation)
    for name, backing_table in backing_tables.items():
        if len(backing_schemas[name]) > 1:
            _set_result_view(
                spark,
                database,
                name,
                {backing_table: backing_schemas[name][backing_table]},
            )
    return generation


def _update_pointer(generation: Generation) -> None:
    def to_map_literal(mapping: Mapping[str, str]) -> str:
        entries = ", ".join(map(string_literal, chain.from_iterable(mapping.items())))
        return f"CAST(map({entries}) AS MAP<STRING, STRING>)"

    query = (
        f"SELECT {generation.number} AS generation, {to_map_literal(generation.writes)} AS writes, "
        f"{to_map_literal(generation.backings)} AS backings"
    )
    catalog.create_or_alter_view(
        generation.spark,
        f"{generation.database}.{POINTER_VIEW}",
        TableRole.BACKING,
        query,
    )


def _set_result_view(
    spark: SparkSession,
    database: str,
    name: str,
    backing_schemas: Mapping[str, StructType],
) -> None:
    """Define a result's view over its backing tables, casting columns with conflicting types to string."""
    column_types: dict[str, str] = {}
    for field in chain.from_iterable(backing_schemas.values()):
        field_type = field.dataType.simpleString()
        column_types[field.name] = (
            field_type
            if column_types.get(field.name, field_type) == field_type
            else "string"
        )

    def build_cast_expr(column: str, schema: StructType) -> str:
        quoted = quoted_name(column)
        return f"CAST({quoted if column in schema.names else 'NULL'} AS {column_types[column]}) {quoted}"

    pointer = catalog.quote_identifier(f"{database}.{POINTER_VIEW}")
    selects = [
        f"SELECT {', '.join(build_cast_expr(column, schema) for column in column_types)} "
        f"FROM {catalog.quote_identifier(f'{database}.{backing_table}')} "
        f"WHERE {WRITE_ID_COLUMN} = (SELECT writes[{string_literal(name)}] FROM {pointer})"
        for backing_table, schema in backing_schemas.items()
    ]
    catalog.create_or_alter_view(
        spark, f"{database}.{name}", TableRole.RESULT, " UNION ALL ".join(selects)
    )
