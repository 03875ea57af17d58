"""Merge a CDC stream of corrections into an order table, handling out-of-order changes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlens.jobs.corrections import merge_latest_changes
from orderlens.operators.changes import get_null_key_changes, get_latest_changes
from orderlens.operators.cleaning import clean_lines
from orderlens.schema import DERIVED_COLUMN_NAMES
from orderlens.scratch import Scratch
from orderlens.sources import tables
from orderlens.streaming.common import start


def start_cdc_merge(
    changes_df: DataFrame,
    table: str,
    rejects_table: str,
    checkpoint: str,
    trigger_interval: str | None = None,
    summary: str | None = None,
) -> list[StreamingQuery]:
    """Start two queries: a merge into ``table`` and an append of null-key changes to ``rejects_table``.

    The state store holds the latest change per key, including deletes. Each micro-batch merges the
    latest known change for the keys it contains rather than its own rows, so a late older change
    has no effect and replays are idempotent. If the target is a clean table, new lines are cleaned
    and their derived amounts computed.
    """
    spark = changes_df.sparkSession
    is_clean_table = set(DERIVED_COLUMN_NAMES) <= set(
        tables.get_table_version(spark, table).schema.names
    )
    tables.create_sink_table(spark, rejects_table, changes_df.schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            latest_df = scratch.keep(batch_df)
            merge_latest_changes(
                clean_lines(latest_df) if is_clean_table else latest_df, table, summary
            )

    merge_writer = (
        get_latest_changes(changes_df)
        .writeStream.outputMode("update")
        .foreachBatch(merge_batch)
    )
    return [
        start(spark, merge_writer, f"{checkpoint}/merge", trigger_interval),
        start(
            spark,
            get_null_key_changes(changes_df).writeStream,
            f"{checkpoint}/rejects",
            trigger_interval,
            rejects_table,
        ),
    ]
