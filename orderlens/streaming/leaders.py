"""Incrementally maintain each region's top products from the totals changed by each micro-batch.

Re-ranking all products after every batch would get more expensive the longer a stream runs.
Instead, a short list of *candidates* (the contenders table) is carried between batches. Truncating
it leaves an *upper bound* row that no unlisted product can outrank. The top N is exact as long as
it contains no bound row. If refunds demote enough candidates that it does, the list is rebuilt from
the history of all totals, which is periodically compacted into one snapshot to keep rebuilds cheap.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from orderlens.operators.ranking import top_n_per_group
from orderlens.sources import tables

_KEY_COLUMNS = ["region", "product_id"]
_LEADERBOARD_SCHEMA = (
    "region STRING, product_id STRING, total_sales DECIMAL(20,2), rn INT"
)


class Leaderboard:
    """Maintains the top ``n`` in ``table``, backed by ``<table>_contenders`` and ``<table>_history``."""

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        n: int,
        reserve: int = 200,
        fold_every: int = 50,
    ) -> None:
        self._spark = spark
        self._n = n
        self._listed = n + reserve
        self._fold_every = fold_every
        self._table = table
        self._contenders = f"{table}_contenders"
        self._history = f"{table}_history"
        tables.create_empty_table(spark, table, StructType.fromDDL(_LEADERBOARD_SCHEMA))
        candidates_schema = StructType.fromDDL(
            f"{_LEADERBOARD_SCHEMA}, is_bound BOOLEAN"
        )
        tables.create_empty_table(spark, self._contenders, candidates_schema)

    def update(self, changed_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of updated product ``total_sales``. This is idempotent."""
        appended_batch = tables.append_once(changed_df, self._history, batch_id)
        changed_df = self._spark.read.schema(appended_batch.schema).parquet(
            appended_batch.folder
        )
        staged_candidates = self._stage(self._with_changes(changed_df))
        top_n_df = staged_candidates.read().filter(col("rn") <= self._n)
        if not top_n_df.filter("is_bound").isEmpty():
            staged_candidates = self._stage(self._all_totals())
            top_n_df = staged_candidates.read().filter(col("rn") <= self._n)
        tables.publish(staged_candidates)
        tables.replace_table(top_n_df.drop("is_bound"), self._table)
        if (batch_id + 1) % self._fold_every == 0:
            tables.compact_batches(self._latest_totals(), self._history, batch_id)

    def _with_changes(self, changed_df: DataFrame) -> DataFrame:
        """Upsert changed totals into the candidates. Bound rows stay, as they cover other products."""
        existing_df = tables.read_table(self._spark, self._contenders).drop("rn")
        updates_df = changed_df.withColumns(
            {"is_bound": lit(False), "is_new": lit(True)}
        )
        latest_total = max_by("total_sales", struct("is_new", "total_sales"))
        return (
            updates_df.unionByName(existing_df.withColumn("is_new", lit(False)))
            .groupBy(*_KEY_COLUMNS, "is_bound")
            .agg(latest_total.alias("total_sales"))
        )

    def _all_totals(self) -> DataFrame:
        return self._latest_totals().withColumn("is_bound", lit(False))

    def _latest_totals(self) -> DataFrame:
        latest_total = max_by("total_sales", col(tables.BATCH_COLUMN).cast("bigint"))
        grouped_history = tables.read_table(self._spark, self._history).groupBy(
            *_KEY_COLUMNS
        )
        return grouped_history.agg(latest_total.alias("total_sales"))

    def _stage(self, candidates_df: DataFrame) -> tables.StagedWrite:
        """Stage each region's top candidates, keeping the first row past the cutoff as a bound."""
        tiebreak_cols = ["product_id", "is_bound"]
        ranked_df = top_n_per_group(
            candidates_df, ["region"], "total_sales", self._listed + 1, tiebreak_cols
        )
        is_bound = (col("is_bound") | (col("rn") > self._listed)).alias("is_bound")
        return tables.stage(
            ranked_df.select(*_KEY_COLUMNS, "total_sales", "rn", is_bound),
            self._contenders,
        )
