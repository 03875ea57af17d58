"""Catalog DDL helpers and table ownership checks.

Every table and view created here records its role in the ``orderlens.role`` table property. A table
that lacks this property, or has a different role, is never written to or dropped. A job validates
all its target table names with a ``TableClaim`` before doing any work.
"""

import logging
import re
from collections.abc import Collection, Mapping
from enum import Enum

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from orderlens.functions.sql_text import quoted_name, string_literal
from orderlens.scratch import resolve_hadoop_path, make_unique_name

log = logging.getLogger(__name__)

ROLE_PROPERTY = "orderlens.role"

# Partition column that identifies the output directory of a write.
WRITE_ID_COLUMN = "write_id"

PartitionSpec = Mapping[str, str]


class TableRole(Enum):
    """How this library uses a table. The values are phrases used in error messages."""

    WHOLE = "made"
    PARTITIONED = "stored in partitions"
    RESULT = "published as a result"
    BATCHES = "filled in batches"
    COMPACTED = "set up for continuous loading"
    SINK = "set up as a stream's sink"
    BACKING = "set up behind another table"
    LOCK = "set up as a lock"


class TableOwnershipError(ValueError):
    """Raised when a job's target ``tables`` already exist and belong to another tool or job."""

    def __init__(self, roles: Mapping[str, TableRole]) -> None:
        self.tables = sorted(roles)
        messages = (
            f"{table} exists and was not {roles[table].value}" for table in self.tables
        )
        super().__init__(
            " ".join(f"{message} by this library." for message in messages)
        )


class TableClaim:
    """The target tables of a job, each with its expected role.

    Fails fast with a ``TableOwnershipError`` listing all name conflicts, unless ``take_over`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        roles: Mapping[str, TableRole],
        take_over: bool = False,
    ) -> None:
        self._spark = spark
        self._roles = roles
        self._take_over = take_over
        self._in_the_way()

    def make_room(self) -> None:
        """Recheck for name conflicts and, with ``take_over``, rename the conflicting tables.

        Call this between writing and publishing, since a table may have been created in the
        meantime. Conflicting tables are renamed to ``<table>__replaced_<id>``, so no data is lost.
        """
        for table in self._in_the_way():
            object_type = (
                "VIEW"
                if self._spark.catalog.getTable(table).tableType == "VIEW"
                else "TABLE"
            )
            new_name = make_unique_name(f"{table}__replaced")
            self._spark.sql(
                f"ALTER {object_type} {quote_identifier(table)} RENAME TO {quote_identifier(new_name)}"
            )
            log.warning("Took over the name %s; its table is now %s.", table, new_name)

    def _in_the_way(self) -> Collection[str]:
        conflicts = {
            table: role
            for table, role in self._roles.items()
            if exists(self._spark, table) and get_table_role(self._spark, table) != role
        }
        if conflicts and not self._take_over:
            raise TableOwnershipError(conflicts)
        return conflicts


def exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(quote_identifier(table))


def get_table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {quote_identifier(table)}").collect())


def get_table_role(spark: SparkSession, table: str) -> TableRole | None:
    """Return the role of an existing table, or ``None`` if another tool created it."""
    return TableRole.__members__.get(
        get_table_properties(spark, table).get(ROLE_PROPERTY)
    )


def exists_with_role(spark: SparkSession, table: str, role: TableRole) -> bool:
    """Return whether the table exists, raising ``TableOwnershipError`` if its role does not match."""
    if not exists(spark, table):
        return False
    if get_table_role(spark, table) != role:
        raise TableOwnershipError({table: role})
    return True


def get_table_root(spark: SparkSession, table: str) -> str:
    """Return the root directory for a table's writes.

    It is under the database location but separate from any managed table's directory.
    """
    database, _, name = _validate_name(table).rpartition(".")
    location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{location}/{name.lower()}.versions"


def create_table(
    spark: SparkSession,
    table: str,
    role: TableRole,
    schema: StructType,
    partition_columns: Collection[str] = (),
    folder: str | None = None,
) -> None:
    """Create an external table if it does not exist, adding ``partition_columns`` as strings.

    Without a ``folder``, the table location is a directory that stays empty, so Spark never lists
    the directories of other writes.
    """
    if exists_with_role(spark, table, role):
        return
    if folder is None:
        file_system, empty_dir = resolve_hadoop_path(
            spark, f"{get_table_root(spark, table)}/empty"
        )
        file_system.mkdirs(empty_dir)
        folder = empty_dir.toString()
    column_defs = [
        f"{quoted_name(field.name)} {field.dataType.simpleString()}" for field in schema
    ]
    partition_ddl = ", ".join(f"{name} STRING" for name in partition_columns)
    spark.sql(
        f"CREATE TABLE {quote_identifier(table)} ({', '.join(column_defs)}) USING parquet {_role_property_clause(role)} "
        f"{f'PARTITIONED BY ({partition_ddl})' if partition_ddl else ''} LOCATION {string_literal(folder)}"
    )


def drop_table(spark: SparkSession, table: str, role: TableRole) -> None:
    """Drop a table owned by this library, if it exists. It is external, so no files are deleted."""
    if exists_with_role(spark, table, role):
        spark.sql(f"DROP TABLE {quote_identifier(table)}")


def create_or_alter_view(
    spark: SparkSession, view: str, role: TableRole, query: str
) -> None:
    """Create or alter a view atomically. CREATE OR REPLACE would briefly drop it."""
    if exists_with_role(spark, view, role):
        spark.sql(f"ALTER VIEW {quote_identifier(view)} AS {query}")
    else:
        spark.sql(
            f"CREATE VIEW {quote_identifier(view)} {_role_property_clause(role)} AS {query}"
        )


def set_view_properties(
    spark: SparkSession, view: str, properties: Mapping[str, str]
) -> None:
    assignments = (
        f"{string_literal(name)} = {string_literal(value)}"
        for name, value in properties.items()
    )
    if properties:
        spark.sql(
            f"ALTER VIEW {quote_identifier(view)} SET TBLPROPERTIES ({', '.join(assignments)})"
        )


def get_view_text(spark: SparkSession, view: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_identifier(view)}").collect()
    return [row.data_type for row in rows if row.col_name == "View Text"][-1]


def partitions(
    spark: SparkSession, table: str, having: PartitionSpec | None = None
) -> list[PartitionSpec]:
    """List the table's partition specs, optionally filtered by the partial spec ``having``."""
    rows = spark.sql(
        f"SHOW PARTITIONS {quote_identifier(table)} {_partition_clause(having or {})}"
    ).collect()
    return [dict(part.split("=") for part in row.partition.split("/")) for row in rows]


def add_partitions(
    spark: SparkSession, table: str, specs_by_path: Mapping[str, PartitionSpec]
) -> None:
    clauses = [
        f"{_partition_clause(spec)} LOCATION {string_literal(path)}"
        for path, spec in specs_by_path.items()
    ]
    if clauses:
        spark.sql(f"ALTER TABLE {quote_identifier(table)} ADD {' '.join(clauses)}")


def drop_partitions(
    spark: SparkSession, table: str, labels: Collection[PartitionSpec]
) -> None:
    """Drop partitions from the catalog. The table is external, so no files are deleted."""
    if labels:
        spark.sql(
            f"ALTER TABLE {quote_identifier(table)} DROP {', '.join(map(_partition_clause, labels))}"
        )


def parse_write_id(folder: str) -> str:
    return folder.rpartition("/")[2]


def quote_identifier(name: str) -> str:
    return ".".join(map(quoted_name, _validate_name(name).split(".")))


def _role_property_clause(role: TableRole) -> str:
    return f"TBLPROPERTIES ('{ROLE_PROPERTY}' = '{role.name}')"


def _partition_clause(labels: PartitionSpec) -> str:
    if not all(re.fullmatch(r"[\w+-]+", value, re.ASCII) for value in labels.values()):
        raise ValueError(f"These labels cannot name a folder: {labels}")
    spec_sql = ", ".join(f"{column} = '{value}'" for column, value in labels.items())
    return f"PARTITION ({spec_sql})" if spec_sql else ""


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
        raise ValueError(f"{name!r} is not a database or table name.")
    return name
