"""Pack documents into training sequences with the sum-of-squares bin packing heuristic.

Let N(g) be the number of open sequences with g tokens of free space. Each chunk is placed where it
minimizes the sum of N(g)^2. This keeps a wide range of gap sizes available, so later chunks can
find an exact fit. Chunks are processed longest first, ties go to the tightest fit, and a new
sequence is opened only when no open sequence has enough space.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from orderlens.llm import batches as arrays
from orderlens.llm.corpus import select_document_bytes, materialize
from orderlens.llm.tokenizing import CHUNK_BYTES, CachingEncoder


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of at most ``capacity``.

    Only documents longer than ``capacity`` are split, and only the last chunk can be shorter. Null
    or empty text yields one chunk containing ``end_id``. Returns ``doc_id``, ``piece`` (zero-based
    chunk index), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian
    uint32).
    """

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(vocabulary)
        for batch in arrays.iter_text_chunks(batches, CHUNK_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = arrays.expand_ranges(
                np.zeros_like(chunk_counts), chunk_counts
            )
            lengths = np.minimum(
                doc_lengths[row_indices] - chunk_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": lengths,
                    "ids": arrays.from_flat_bytes(
                        ids, 4 * arrays.lengths_to_offsets(lengths)
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_document_bytes(docs).mapInArrow(tokenize_batches, schema)


def pack(
    chunks: DataFrame,
    capacity: int = 2048,
    chunks_per_shard: int = 20_000,
    order: DataFrame | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``tokenize_and_chunk`` rows, keeping other columns.

    Chunks are hash-partitioned into shards of about ``chunks_per_shard``, and each shard is packed
    independently using only the lengths. Every shard sees the full length distribution, so sharding
    adds about one sequence in ten thousand. Ties in length are broken by ``doc_id`` and ``piece``,
    which makes the result deterministic. Chunks are deduplicated on the same two columns.

    ``order`` optionally maps every ``doc_id`` to a zero-based ``position``. Each shard is then a
    contiguous range of positions, and sequences are numbered by the position of their first chunk,
    so training in ``sequence_id`` order follows the requested order.
    """
    chunks_df = materialize(chunks.drop("sequence_id", "offset"))
    n_rows, n_distinct = chunks_df.agg(
        count("*"), count_distinct("doc_id", "piece")
    ).first()
    if n_distinct < n_rows:
        chunks_df = materialize(chunks_df.dropDuplicates(["doc_id", "piece"]))
    n_shards = max(1, math.ceil(n_distinct / chunks_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        tiebreakers = [(name, "ascending") for name in ("position", "doc_id", "piece")]
        shard = shard.sort_by([("length", "descending"), *tiebreakers])
        sequences, offsets = pack_sum_of_squares(shard["length"].to_pylist(), capacity)
        sort_idx = np.argsort(shard["position"].to_numpy()[offsets == 0], kind="stable")
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "piece": shard["piece"],
                "sequence_id": (shard["shard"].to_numpy() << 32)
                + np.argsort(sort_idx)[sequences],
                "offset": offsets,
            }
        )

    lengths_df = chunks_df.select("doc_id", "piece", "length")
    if order is None:
        shard_id = pmod(xxhash64("doc_id", "piece"), lit(n_shards))
        lengths_df = lengths_df.withColumn("position", lit(0))
    else:
        shard_id = expr(f"position div {max(1, math.ceil(order.count() / n_shards))}")
        lengths_df = lengths_df.join(order.select("doc_id", "position"), "doc_id")
    assignments_df = (
        lengths_df.withColumn("shard", shard_id)
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            pack_shard, "doc_id long, piece int, sequence_id long, offset long"
        )
    )
    return chunks_df.join(assignments_df, ["doc_id", "piece"])


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in input order and return the sequence index and offset of each."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"A piece must have 1 to {capacity} tokens.")
    infeasible_cost = 2 * len(lengths) + 8
    gap_counts = np.zeros(capacity + 1, np.int32)
    sequences_by_gap = defaultdict(list)
    sequences, offsets, n_sequences = [], [], 0
    for length in lengths:
        # Change in the sum of squares for each gap >= `length`; the last entry is a new sequence.
        before = gap_counts[length:]
        after = gap_counts[: capacity + 1 - length]
        cost_delta = np.where(before > 0, 2 * (after - before) + 2, infeasible_cost)
        cost_delta[-1] = infeasible_cost - 2
        cost_delta[0] -= 1
        gap = length + int(cost_delta.argmin())
        if gap == capacity:
            sequence = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence)
            gap_counts[gap - length] += 1
        sequences.append(sequence)
        offsets.append(capacity - gap)
    return np.array(sequences, np.int64), np.array(offsets, np.int64)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
