"""Corpus operators exposed as ``(spark, data_dir)`` queries over a directory of Parquet tables.

Where an operator returns text or token ids, the query returns their digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    posexplode,
    sha2,
    size,
)

from orderlens.llm import (
    bpe,
    fill_in_middle,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    piece_table,
    quality,
    suffix_dedup,
    toxicity,
    whitening,
)
from orderlens.llm.corpus import materialize
from orderlens.llm.tokenizing import read_vocabulary
from orderlens.sources.datasets import dataset_path

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def held_out() -> Column:
    """Return a predicate for the third of documents held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a toxicity model trained on the labels outside the holdout set."""
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels.filter(~held_out()))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "worst_word"
    )


def build_tempered_mix(docs: DataFrame) -> DataFrame:
    """Position documents in a mix that keeps small sources in full and downsamples large ones."""
    block_counts = mixing.compute_tempered_block_counts(docs)
    return mixing.mix_sources(
        docs, weights=block_counts, slots=sum(block_counts.values())
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats from removing 50-byte substrings seen in an earlier document."""
    deduped_df = suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_toxicity(docs, labels)


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats from dropping lines that appear in ten or more documents."""
    deduped_df = line_dedup.drop_common_lines(
        read_table(spark, data_dir, "documents"), min_documents=10
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_tempered_mix(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_dedup.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of every document chunk, packed into 2,048-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_chunk(docs, read_vocabulary(WORD_VOCABULARY_FILE))
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and filter result, with thresholds calibrated per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_cols = ("base_failed", "kept", "failed_rule", "stratum")
    return quality.evaluate_quality(docs, labels).select(
        "doc_id", *metric_cols, *result_cols
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid vector and top-32 component, with inputs quantized to 1/64 steps.

    ``deviation`` is null if it overflows 64 bits, which requires tens of millions of vectors.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    model = whitening.fit_whitening(
        vectors, 32, whitening.QuantizationGrid(scale=64, offset=1_000_000)
    )
    whitened_df = whitening.whiten(vectors, model)
    whitened_df = whitened_df.withColumn("deviation", col("deviation").try_cast("long"))
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.centre.n).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained).cast("array<double>")[col("pos")].alias("explained"),
        lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and digests of output and restored text."""
    config = fill_in_middle.FimConfig()
    examples = fill_in_middle.apply_fim(
        read_table(spark, data_dir, "documents"), config
    )
    output_hash = piece_table.sha256(col("pieces"), col("text"), config.buffer)
    restored_hash = piece_table.sha256(col("restored_pieces"), col("output"))
    digests = output_hash.alias("output_sha256"), restored_hash.alias("restored_sha256")
    split_cols = ("n", "form", "prefix_chars", "middle_chars")
    return materialize(
        fill_in_middle.invert_fim(examples, config).select(
            "doc_id", *split_cols, *digests
        )
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    vocabulary = read_vocabulary(BYTE_VOCABULARY_FILE)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return materialize(
        bpe.decode(encoded, vocabulary).select(
            "doc_id",
            size("ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
                "ids_sha256"
            ),
            sha2("text", 256).alias("decoded_sha256"),
        )
    )
