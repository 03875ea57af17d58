"""Helpers that render identifiers, strings and string lists as Spark SQL.

``isin`` and ``lit`` make several Py4J calls per value; a list rendered as SQL needs only one.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def quoted_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_one_of(column: str, values: Iterable[str]) -> Column:
    in_list = ", ".join(map(string_literal, values))
    return expr(f"{quoted_name(column)} IN ({in_list})") if in_list else lit(False)


def string_array_literal(values: Iterable[str]) -> Column:
    return expr(f"array({', '.join(map(string_literal, values))})")
