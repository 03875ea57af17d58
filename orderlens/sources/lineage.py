"""Partition-level lineage: the source write that each derived partition was computed from.

Lineage is stored in the derived table's properties, one per partition, so staleness can be checked
from the catalog alone. Each entry also includes the ID of the derived write it describes. A
partition published without lineage, or by a job that failed before recording it, is therefore
treated as stale.
"""

from collections.abc import Mapping

from orderlens.sources import catalog, tables
from orderlens.sources.catalog import TableRole

_LINEAGE_PROPERTY_PREFIX = "orderlens.computed."


def note(published: tables.StagedWrite, source_writes: Mapping[str, str]) -> None:
    """Record that each ``published`` partition derives from the source partition with the same key."""
    write_id = catalog.parse_write_id(published.folder)
    properties = {
        _LINEAGE_PROPERTY_PREFIX + key: _format_lineage(write_id, source_writes[key])
        for key in published.partitions
    }
    catalog.set_view_properties(published.spark, published.table, properties)


def check_freshness(derived_table: str, source: tables.TableVersion) -> dict[str, bool]:
    """Return whether ``derived_table`` is up to date for each partition key in either table."""
    spark, write_ids, properties = source.spark, {}, {}
    if (
        catalog.exists(spark, derived_table)
        and catalog.get_table_role(spark, derived_table) == TableRole.PARTITIONED
    ):
        write_ids, properties = tables.get_table_version(
            spark, derived_table
        ).writes, catalog.get_table_properties(spark, derived_table)
    return {
        key: properties.get(_LINEAGE_PROPERTY_PREFIX + key)
        == _format_lineage(write_ids.get(key), source.writes.get(key))
        for key in sorted({*write_ids, *source.writes})
    }


def _format_lineage(write_id: str | None, source_write_id: str | None) -> str:
    return f"{write_id} from {source_write_id}"
