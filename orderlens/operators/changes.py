"""Apply change records (upserts and deletes) to order lines, keyed by order and product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from orderlens.schema import COLUMN_NAMES

CHANGE_KEY = ["order_id", "product_id"]


def has_key() -> Column:
    return col("order_id").isNotNull() & col("product_id").isNotNull()


def get_null_key_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that cannot be applied because a key column is null."""
    return changes.filter(~has_key())


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per key by ``changed_at``, breaking ties by highest ``change_id``.

    Using an aggregation allows partial aggregation before the shuffle, even for hot keys. On a
    stream, it keeps each key's latest change in state, including deletes.
    """
    payload_columns = [
        "change_kind",
        *(name for name in COLUMN_NAMES if name not in CHANGE_KEY),
    ]
    latest_change = max_by(struct(*payload_columns), struct("changed_at", "change_id"))
    return (
        changes.filter(has_key())
        .groupBy(*CHANGE_KEY)
        .agg(latest_change.alias("winner"))
        .select(*CHANGE_KEY, "winner.*")
    )


def get_upserted_lines(latest_changes: DataFrame) -> DataFrame:
    """Return the lines to upsert. Any kind other than exactly ``delete`` holds a full new line."""
    return latest_changes.filter(~col("change_kind").eqNullSafe("delete")).drop(
        "change_kind"
    )


def get_removed_lines(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    return lines.join(latest_changes, CHANGE_KEY, "left_semi")


def apply_changes(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Delete all lines with a changed key, then insert the upserted lines. This is idempotent.

    Lineage columns, such as the row id or source file, are null in the inserted lines.
    """
    unchanged = lines.join(latest_changes, CHANGE_KEY, "left_anti").select(
        lines.columns
    )
    shared_fields = [
        field for field in lines.schema if field.name in latest_changes.columns
    ]
    upserts = get_upserted_lines(latest_changes).select(
        *(col(f.name).cast(f.dataType) for f in shared_fields)
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)
