"""Five-stage pipeline that turns a table of documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet
tables, and consumes the previous stage's output. All but the last return the columns of
``documents``; extra columns are dropped. Rows with a null ``doc_id`` are filtered out, rows are
deduplicated by ``doc_id``, and an empty input yields an empty output at every stage. No stage
truncates text, regardless of length; packing splits long texts into as many chunks as needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from orderlens.llm import line_dedup, near_dedup, packing, queries
from orderlens.llm.corpus import (
    broadcast_if_small,
    documents,
    materialize,
    get_row_positions,
)
from orderlens.llm.tokenizing import read_vocabulary

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_documents(docs: DataFrame) -> DataFrame:
    return documents(docs, *COLUMNS[1:])


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return docs.join(
        broadcast_if_small(materialize(excluded_df.select("doc_id"))),
        "doc_id",
        "left_anti",
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are treated as non-toxic."""
    docs = _select_documents(docs)
    predictions_df = queries.classify_toxicity(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return _exclude_documents(docs, predictions_df.filter("predicted = 1"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents. Keeps every document; null text becomes empty."""
    deduped_df = line_dedup.drop_common_lines(
        docs, min_documents=10, carry=("lang", "source")
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are always kept."""
    docs = _select_documents(docs)
    return _exclude_documents(
        docs, near_dedup.cluster_near_duplicates(docs).filter("NOT kept")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources and sort by mix position. Null counts as its own source."""
    docs = _select_documents(docs)
    positions_df = materialize(
        queries.build_tempered_mix(docs).filter("in_mix").select("doc_id", "position")
    )
    return (
        docs.join(broadcast_if_small(positions_df), "doc_id")
        .orderBy("position")
        .select(*COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk with its token ``ids`` and position.

    Null and empty texts become a single end token. Sequences are numbered in the storage order of
    ``docs``, which is the mix order.
    """
    chunks_df = packing.tokenize_and_chunk(
        docs, read_vocabulary(queries.WORD_VOCABULARY_FILE)
    )
    return packing.pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")), order=get_row_positions(docs)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
