"""Data quality checks for the raw extract and the order table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, count, spark_partition_id, when

from orderlens.functions.cells import is_missing, null_if_any
from orderlens.functions.digests import row_digest
from orderlens.schema import COLUMN_NAMES, PLACEHOLDERS
from orderlens.scratch import Scratch

# Aggregating this many digests uses about 100 MB of memory.
DIGESTS_PER_TASK = 500_000


def count_placeholders(raw_df: DataFrame) -> DataFrame:
    """Count the occurrences of each missing-value placeholder per column.

    The main load converts all of them to null. ``nulled_when_scoped`` indicates whether the
    dashboard's narrower cleaning does too.
    """
    placeholder = col("placeholder")
    nulled_when_scoped = (
        placeholder.isNull()
        | (placeholder == "")
        | ((col("column_name") == "ship_mode") & placeholder.isin(*PLACEHOLDERS))
    )
    return (
        raw_df.unpivot([], list(COLUMN_NAMES), "column_name", "placeholder")
        .filter(is_missing("placeholder"))
        .groupBy("column_name", "placeholder")
        .agg(count("*").alias("cells"))
        .withColumn("nulled_when_scoped", nulled_when_scoped)
    )


def profile_deliveries(raw_df: DataFrame, batch_column: str = "batch_id") -> DataFrame:
    """Return row, missing and distinct counts and the maximum length per batch and column.

    Identical values are pre-aggregated before the shuffle, and each batch is partitioned by value,
    so neither a large batch nor a frequent value causes skew.
    """
    cleaned_value = null_if_any("cell")
    return (
        raw_df.unpivot([batch_column], list(COLUMN_NAMES), "column_name", "cell")
        .groupBy(batch_column, "column_name", "cell")
        .agg(count("*").alias("cells"))
        .groupBy(batch_column, "column_name")
        .agg(
            F.sum("cells").alias("row_count"),
            F.sum(when(cleaned_value.isNull(), col("cells")).otherwise(0)).alias(
                "missing_cells"
            ),
            count(cleaned_value).alias("distinct_values"),
            F.max(char_length(cleaned_value)).alias("max_length"),
        )
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return lines duplicated across all sixteen columns, with their count in ``copies``.

    Grouping by all columns directly would hold every line of a partition in memory, so an eager
    first pass counts row hashes instead. Only lines with a duplicate hash are then grouped by
    value, which rules out false positives from hash collisions. If there are too many duplicate
    hashes to broadcast, the join shuffles the lines across tasks before they are grouped.
    """
    hashed_lines = lines.select(*COLUMN_NAMES, row_digest(COLUMN_NAMES).alias("digest"))
    duplicate_hashes = Scratch(lines.sparkSession).keep(
        _find_duplicate_hashes(hashed_lines)
    )
    candidates = hashed_lines.join(duplicate_hashes, "digest", "left_semi")
    return (
        candidates.groupBy(*COLUMN_NAMES)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def _find_duplicate_hashes(hashed_lines: DataFrame) -> DataFrame:
    """Return each ``digest`` that occurs in more than one row.

    Digests are counted per input partition first, so a heavily duplicated line does not cause skew.
    """
    default_parallelism = hashed_lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(hashed_lines.count() / DIGESTS_PER_TASK), default_parallelism
    )
    return (
        hashed_lines.select("digest", spark_partition_id().alias("split"))
        .repartition(num_partitions, "digest", "split")
        .groupBy("digest", "split")
        .agg(count("*").alias("copies"))
        .repartition(num_partitions, "digest")
        .groupBy("digest")
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 1)
        .select("digest")
    )
