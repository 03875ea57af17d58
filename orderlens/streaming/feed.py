"""Streaming jobs that maintain tables from the order line feed, deduplicated by message ID.

``messages_df`` is any stream with the message schema. Each live table is overwritten from the
streaming state after every micro-batch, so replays are idempotent and a late line updates the month
or day it belongs to. See ``common.start`` for ``checkpoint`` and ``trigger_interval``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions import dates
from orderlens.functions.dates import REPORT_YEARS, ComparisonYears
from orderlens.functions.measures import all_measures, contributions
from orderlens.functions.money import total_sales
from orderlens.operators.cleaning import clean_lines
from orderlens.sources import tables
from orderlens.streaming.common import deduplicate_stream, start
from orderlens.streaming.leaders import Leaderboard


def load_feed(
    messages_df: DataFrame,
    table: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each message's cleaned line, with its derived amounts, to ``table`` exactly once."""
    lines_df = clean_lines(
        deduplicate_stream(messages_df.drop("sent_at"), ["message_id"])
    )
    tables.create_sink_table(messages_df.sparkSession, table, lines_df.schema)
    return start(
        messages_df.sparkSession,
        lines_df.writeStream,
        checkpoint,
        trigger_interval,
        table,
    )


def monthly_trend(
    messages_df: DataFrame,
    table: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the line count and total sales per order month."""
    monthly_df = (
        _deduplicate_lines(messages_df, "order_date", "sale_price")
        .groupBy(dates.month_start())
        .agg(count("*").alias("line_count"), total_sales())
        .select(
            dates.order_year("month_start"),
            dates.order_month("month_start"),
            dates.month_name("month_start"),
            "line_count",
            "total_sales",
        )
    )
    return _start_overwrite_query(monthly_df, table, checkpoint, trigger_interval)


def daily_arrivals(
    messages_df: DataFrame,
    table: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain line count, sales, missing ship modes and backdated lines per UTC send date."""
    daily_df = (
        _deduplicate_lines(
            messages_df, "sent_at", "order_date", "ship_mode", "sale_price"
        )
        .withColumn("sent_day", dates.utc_day("sent_at"))
        .groupBy("sent_day")
        .agg(
            count("*").alias("line_count"),
            total_sales(),
            count_if(col("ship_mode").isNull()).alias("missing_ship_modes"),
            count_if(col("order_date") < col("sent_day")).alias("backdated_lines"),
        )
    )
    return _start_overwrite_query(daily_df, table, checkpoint, trigger_interval)


def measures_by_region(
    messages_df: DataFrame,
    table: str,
    checkpoint: str,
    trigger_interval: str | None = None,
    years: ComparisonYears = REPORT_YEARS,
) -> StreamingQuery:
    """Maintain the nine dashboard measures per region.

    Streaming aggregations do not support exact distinct counts. Instead, the first line of an order
    in a region adds one to ``total_orders``, which keeps the work proportional to the batch size.
    """
    additive_cols = contributions(years)
    lines_df = _deduplicate_lines(
        messages_df, "region", "order_date", "quantity", "sale_price", "profit"
    )
    new_orders_df = deduplicate_stream(
        messages_df.select("region", "order_id"), ["region", "order_id"]
    )
    measures_df = (
        lines_df.withColumns(additive_cols)
        .unionByName(
            new_orders_df.withColumn("total_orders", lit(1)), allowMissingColumns=True
        )
        .groupBy("region")
        .agg(*(F.sum(name).alias(name) for name in [*additive_cols, "total_orders"]))
        .select("region", *all_measures(years))
    )
    return _start_overwrite_query(measures_df, table, checkpoint, trigger_interval)


def top_products_per_region(
    messages_df: DataFrame,
    table: str,
    checkpoint: str,
    trigger_interval: str | None = None,
    n: int = 5,
) -> StreamingQuery:
    """Maintain the top ``n`` products by sales in each region.

    Every product's total stays in the state store, because a refund can drop a product out of the
    top ``n``, but each micro-batch emits only the totals it changed.
    """
    spark = messages_df.sparkSession
    totals_df = (
        _deduplicate_lines(messages_df, "region", "product_id", "sale_price")
        .groupBy("region", "product_id")
        .agg(total_sales())
    )
    writer = totals_df.writeStream.outputMode("update")
    return start(
        spark,
        writer.foreachBatch(Leaderboard(spark, table, n).update),
        checkpoint,
        trigger_interval,
    )


def _deduplicate_lines(messages_df: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_stream(
        clean_lines(messages_df).select("message_id", *columns), ["message_id"]
    )


def _start_overwrite_query(
    totals_df: DataFrame, table: str, checkpoint: str, trigger_interval: str | None
) -> StreamingQuery:
    """Overwrite ``table`` with all of ``totals_df`` after each micro-batch. For small results only."""
    spark = totals_df.sparkSession
    tables.create_empty_table(spark, table, totals_df.schema)

    def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
        tables.replace_table(batch_df, table)
        # A micro-batch runs in its own session, so refresh the caller's to avoid stale reads.
        spark.catalog.refreshTable(table)

    writer = totals_df.writeStream.outputMode("complete").foreachBatch(overwrite_table)
    return start(spark, writer, checkpoint, trigger_interval)
