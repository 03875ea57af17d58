"""Cross-document line deduplication using a sharded minimal perfect hash index.

Lines are normalized by stripping ASCII whitespace and lowercasing A-Z. The 128-bit hash of the
normalized line selects a shard and a slot, which stores a 64-bit fingerprint and the document
frequency: about 12.4 bytes per line, regardless of its length. Lookups shuffle and join only line
hashes, never the lines themselves.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from orderlens.llm import batches as arrays
from orderlens.llm.corpus import (
    broadcast_if_small,
    documents,
    materialize,
    text_as_bytes,
)
from orderlens.llm.perfect_hash import CountTable
from orderlens.scratch import Scratch

RESULT_COLUMNS = ("text", "n_lines", "n_dropped")
PROBES_PER_TASK = 2_000_000


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    carry: Sequence[str] = (),
    keys_per_shard: int = 250_000,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Drop every line whose normalized form occurs in at least ``min_documents`` documents.

    A line is counted once per document, and blank lines are always kept. Null or empty text counts
    as one empty line, and a document whose lines are all dropped is kept with empty text. Returns
    ``doc_id``, the ``carry`` columns, the remaining ``text``, ``n_lines`` (before dropping) and
    ``n_dropped``; a ``carry`` column with one of these names is overwritten.

    The index is broadcast if its size is at most ``max_broadcast_bytes``. Otherwise it stays
    sharded and the documents' line hashes are shuffled to the matching shards.
    """
    carry_cols = [name for name in carry if name not in ("doc_id", *RESULT_COLUMNS)]
    texts = documents(docs, "text", *carry_cols).select(
        "doc_id", *carry_cols, text_as_bytes()
    )
    index = build_line_index(texts, min(min_documents, 2), keys_per_shard)
    shard_bytes = sum(length(name) for name in CountTable._fields)
    num_shards, index_bytes = index.agg(F.max("shards"), F.sum(shard_bytes)).first()
    schema = texts.drop("text").schema.add("text", "binary")
    schema = schema.add("n_lines", "long").add("n_dropped", "long")

    if (index_bytes or 0) <= max_broadcast_bytes:
        tables = {
            row.shard: _table(row) for row in index.toArrow().to_pandas().itertuples()
        }

        # Spark broadcasts the tables as part of this function's closure.
        def probe_and_drop(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in arrays.iter_text_chunks(batches, 4 << 20):
                lines = _split_lines(chunk)
                line_hashes = _hash_chunk_lines(chunk, lines)
                counts = _look_up(tables, num_shards or 1, line_hashes)
                common = line_hashes.filter(counts >= min_documents)
                drop_indices = [[] for _ in lines]
                for row, line_idx in zip(
                    common["row"].tolist(), common["line"].tolist(), strict=True
                ):
                    drop_indices[row].append(line_idx)
                yield _rebuild_texts(chunk, lines, drop_indices)

        result = texts.mapInArrow(probe_and_drop, schema)
    else:
        flagged_lines = _probe_shards(texts, index, num_shards, min_documents)
        result = texts.join(flagged_lines, "doc_id", "left").mapInArrow(
            _drop_flagged_lines, schema
        )
    return result.withColumn("text", col("text").cast("string"))


def build_line_index(
    texts: DataFrame, min_doc_freq: int, keys_per_shard: int
) -> DataFrame:
    """Materialize one ``CountTable`` per shard for lines in at least ``min_doc_freq`` documents.

    A line found in only one document needs no slot, because the fingerprint check rejects it on
    lookup. Counts are partially aggregated before the shuffle, so even a very frequent line
    produces only one row per task.
    """
    with Scratch(texts.sparkSession) as scratch:
        doc_freqs = (
            _build_line_hashes(texts)
            .where("is_first")
            .groupBy("key", "fingerprint")
            .count()
        )
        doc_freqs, is_indexed = (
            materialize(doc_freqs, scratch),
            col("count") >= min_doc_freq,
        )
        num_indexed, num_unindexed = doc_freqs.agg(
            count_if(is_indexed), count_if(~is_indexed)
        ).first()
        num_shards = max(1, math.ceil(num_indexed / keys_per_shard))

        def build_shard(entries: pa.Table) -> pa.Table:
            columns = [
                entries[name].to_numpy() for name in ("key", "fingerprint", "count")
            ]
            table = CountTable.build(*columns)
            estimated_probes = columns[2].sum() + num_unindexed // num_shards
            metadata = {
                "shard": entries["shard"][:1],
                "shards": [num_shards],
                "probes": [estimated_probes],
            }
            return pa.table(
                metadata | {k: [v.tobytes()] for k, v in table._asdict().items()}
            )

        table_fields = ", ".join(f"{name} binary" for name in CountTable._fields)
        schema = f"shard long, shards long, probes long, {table_fields}"
        sharded = doc_freqs.where(is_indexed).withColumn(
            "shard", pmod("key", lit(num_shards))
        )
        return materialize(sharded.groupBy("shard").applyInArrow(build_shard, schema))


def _probe_shards(
    texts: DataFrame, index: DataFrame, num_shards: int, min_documents: int
) -> DataFrame:
    """Return the indices of each document's common lines as ``_lines``.

    To mitigate skew, hot shards are replicated across tasks in proportion to their probe count.
    """
    num_replicas = ceil(col("probes") / PROBES_PER_TASK)
    probes = (
        _build_line_hashes(texts)
        .withColumn("shard", pmod("key", lit(num_shards)))
        .join(
            broadcast_if_small(index.select("shard", num_replicas.alias("copies"))),
            "shard",
        )
        .withColumn("copy", pmod(xxhash64("doc_id"), "copies"))
        .drop("copies", "is_first", "row")
    )
    replicas = index.select(
        "shard", *CountTable._fields, explode(sequence(lit(0), num_replicas - 1))
    )
    # Sort each table row (null doc_id) ahead of its probes so it is loaded before the lookups.
    merged = (
        probes.unionByName(
            replicas.withColumnRenamed("col", "copy"), allowMissingColumns=True
        )
        .repartition("shard", "copy")
        .sortWithinPartitions("shard", "copy", col("doc_id").isNotNull())
    )

    def probe_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {}
        for batch in batches:
            table_rows = (
                batch.filter(batch["doc_id"].is_null()).to_pandas().itertuples()
            )
            tables |= {row.shard: _table(row) for row in table_rows}
            probe_rows = batch.filter(batch["doc_id"].is_valid())
            common = probe_rows.filter(
                _look_up(tables, num_shards, probe_rows) >= min_documents
            )
            yield common.select(["doc_id", "line"])
            tables = {shard: tables[shard] for shard in batch["shard"][-1:].tolist()}

    common_lines = merged.mapInArrow(probe_partition, "doc_id long, line int")
    return common_lines.groupBy("doc_id").agg(collect_list("line").alias("_lines"))


def _table(row: tuple) -> CountTable:
    return CountTable.from_bytes(*(getattr(row, name) for name in CountTable._fields))


def _look_up(
    tables: dict[int, CountTable], num_shards: int, line_hashes: pa.RecordBatch
) -> np.ndarray:
    keys = line_hashes["key"].to_numpy()
    fingerprints = line_hashes["fingerprint"].to_numpy()
    counts = np.zeros(len(keys), np.int64)
    order = np.argsort(keys % num_shards)
    for run in arrays.iter_run_slices(keys[order] % num_shards):
        rows = order[run]
        if table := tables.get(keys[rows[0]] % num_shards):
            counts[rows] = table.look_up(keys[rows], fingerprints[rows])
    return counts


def _build_line_hashes(texts: DataFrame) -> DataFrame:
    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _hash_chunk_lines(chunk, _split_lines(chunk))
            for chunk in arrays.iter_text_chunks(batches)
        )

    schema = (
        "doc_id long, row int, line int, is_first boolean, key long, fingerprint long"
    )
    return texts.select("doc_id", "text").mapInArrow(hash_lines, schema)


def _split_lines(chunk: pa.RecordBatch) -> list[list[bytes]]:
    return [text.split(b"\n") for text in arrays.as_objects(chunk["text"])]


def _hash_chunk_lines(
    chunk: pa.RecordBatch, lines: list[list[bytes]]
) -> pa.RecordBatch:
    """Return one row per non-blank line; ``is_first`` marks its first occurrence in the document."""
    occurrences, digests = [], []
    for row, doc_lines in enumerate(lines):
        seen = set()
        for line_idx, line in enumerate(doc_lines):
            if normalized := line.strip().lower():
                digests.append(xxhash.xxh3_128_digest(normalized))
                occurrences.append((row, line_idx, digests[-1] not in seen))
                seen.add(digests[-1])
    rows, line_indices, is_first = np.array(occurrences, np.int32).reshape(-1, 3).T
    keys, fingerprints = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(rows),
            "row": rows,
            "line": line_indices,
            "is_first": is_first.astype(bool),
            "key": keys,
            "fingerprint": fingerprints,
        }
    )


def _drop_flagged_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_text_chunks(batches):
        last_col = chunk.num_columns - 1
        drop_indices = [indices or [] for indices in chunk.column(last_col).tolist()]
        yield _rebuild_texts(
            chunk.remove_column(last_col), _split_lines(chunk), drop_indices
        )


def _rebuild_texts(
    chunk: pa.RecordBatch, lines: list[list[bytes]], drop_indices: list[list[int]]
) -> pa.RecordBatch:
    texts = []
    for doc_lines, line_indices in zip(lines, drop_indices, strict=True):
        keep_mask = [True] * len(doc_lines)
        for line_idx in line_indices:
            keep_mask[line_idx] = False
        texts.append(b"\n".join(compress(doc_lines, keep_mask)))
    counts = [pa.array(map(len, lists), pa.int64()) for lists in (lines, drop_indices)]
    passthrough = chunk.drop_columns("text")
    columns = [*passthrough.columns, pa.array(texts, pa.binary()), *counts]
    return pa.record_batch(columns, [*passthrough.schema.names, *RESULT_COLUMNS])
