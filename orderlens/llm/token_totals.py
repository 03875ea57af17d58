"""Token totals by source, language and tokenizer, maintained incrementally from signed deltas.

The totals are additive, so a change never requires rescanning the corpus: an insert adds a
document's count, a delete subtracts it, and an update does both. The cost of a batch depends on
its own size rather than that of the corpus.
"""

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from orderlens.llm.tokenizing import count_tokens
from orderlens.scratch import resolve_hadoop_path, make_unique_name
from orderlens.sources.datasets import create_small_df

GROUP_COLUMNS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)
COMMIT_NAME_PATTERN = re.compile(r"(\d+)-([\w.-]+)", re.ASCII)


def compute_token_counts(
    docs: DataFrame, vocabulary: str, tokenizer_name: str
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``n_tokens`` and the ``tokenizer`` version name."""
    counts = count_tokens(docs, vocabulary, carry=("source", "lang"))
    return counts.withColumn("tokenizer", lit(tokenizer_name))


def insert_deltas(counts: DataFrame) -> DataFrame:
    return _signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas. ``counts`` must match the values originally inserted."""
    return _signed_deltas(counts, -1)


def update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas for updated documents, whose count, source or language may have changed."""
    return delete_deltas(old_counts).unionByName(insert_deltas(new_counts))


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *(col(name).cast("string") for name in GROUP_COLUMNS),
        lit(sign).cast("long").alias("n_documents"),
        (sign * coalesce(col("n_tokens").cast("long"), lit(0))).alias("n_tokens"),
    )


class TokenTotalsStore:
    """Versioned token totals stored in ``folder``. Supports only one writer at a time.

    Each commit writes the new totals to a staging directory and renames it to
    ``<version>-<batch id>``. The rename atomically publishes the totals and records the batch, so
    an interrupted batch has no effect and retries are idempotent. Earlier snapshots are retained.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")

    def batches(self) -> list[str]:
        """Return the committed batch ids in commit order."""
        return [batch_id for _, batch_id in self._commits()]

    def read(self) -> DataFrame:
        """Return one row per non-empty group. A null source or language is a valid group key."""
        commits = self._commits()
        if not commits:
            return create_small_df(self._spark, [], TOTALS_SCHEMA)
        return self._spark.read.schema(TOTALS_SCHEMA).parquet(self._path(*commits[-1]))

    def commit(self, batch_id: str | int, *deltas: DataFrame) -> bool:
        """Apply signed ``deltas`` and return True, or return False if the batch is already applied.

        An empty batch is recorded without changing the totals. A batch that subtracts more than a
        group contains raises ``ValueError``.
        """
        batch_id, commits = str(batch_id), self._commits()
        if not COMMIT_NAME_PATTERN.fullmatch(f"0-{batch_id}"):
            raise ValueError("A batch id is made of letters, digits, '_', '.' and '-'.")
        if any(committed_id == batch_id for _, committed_id in commits):
            return False
        totals = (
            reduce(lambda acc, df: acc.unionByName(df), deltas, self.read())
            .groupBy(*GROUP_COLUMNS)
            .agg(
                F.sum("n_documents").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
            .filter("n_documents <> 0 OR n_tokens <> 0")
        )
        staging_dir = f"{self._folder}/{make_unique_name('staged')}"
        file_system, staging_path = resolve_hadoop_path(self._spark, staging_dir)
        try:
            totals.write.parquet(staging_dir)
            staged_totals = self._spark.read.schema(TOTALS_SCHEMA).parquet(staging_dir)
            if invalid_row := staged_totals.filter(
                "n_documents <= 0 OR n_tokens < 0"
            ).first():
                raise ValueError(
                    f"Batch {batch_id} removes what was never added: {invalid_row}"
                )
            _, target_path = resolve_hadoop_path(
                self._spark, self._path(len(commits), batch_id)
            )
            if self._commits() != commits or not file_system.rename(
                staging_path, target_path
            ):
                raise RuntimeError(
                    f"Another writer came between; send batch {batch_id} again."
                )
        finally:
            file_system.delete(staging_path, True)
        return True

    def _path(self, version: int, batch_id: str) -> str:
        return f"{self._folder}/{version:08d}-{batch_id}"

    def _commits(self) -> list[tuple[int, str]]:
        file_system, path = resolve_hadoop_path(self._spark, self._folder)
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        matches = (
            COMMIT_NAME_PATTERN.fullmatch(entry.getPath().getName())
            for entry in entries
        )
        return sorted((int(match[1]), match[2]) for match in matches if match)
