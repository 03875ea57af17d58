"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

Two suffixes with the same first ``min_bytes`` bytes start with the same window, so suffixes only
need to be sorted to that depth, most significant digit first. The groups still tied at that depth
are exactly the duplicate windows. Equality is never decided by a hash.

The leading digits, which form the shuffle key, come from a window's *anchor* (its minimizer): the
minimum hash of its 12-byte substrings. Equal windows have equal anchors, and about twenty adjacent
windows share one, so they are shuffled as a single *segment* of text instead of twenty overlapping
copies. The remaining digits are the windows' own bytes, which are sorted within a task.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from orderlens.llm import batches as arrays
from orderlens.llm.corpus import (
    select_document_bytes,
    materialize,
    get_shuffle_partitions,
)

ANCHOR_BYTES = 12
PIECE_BYTES = 1 << 18
BUFFER_BYTES = 16 << 20
SUFFIXES_PER_SORT = 1 << 15
MAX_HOT_ANCHORS = 1_000_000
BUCKETS_PER_TASK = 4

BLOCK_SCHEMA = "bucket long, is_found boolean, block binary"
SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, **tuning_options: int
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` window that also occurs in an earlier document.

    Earlier means a smaller ``doc_id``. Windows never cross document boundaries and are matched
    against the original input, so the first occurrence of a passage is kept, as is a passage
    repeated only within one document. Null text is treated as empty, and text shorter than a window
    is unchanged. Very long texts are processed in overlapping pieces with the same result.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges of UTF-8 bytes) and
    ``kept``, which is binary because a span may end inside a multi-byte character.
    """
    texts = select_document_bytes(docs)
    ranges = find_duplicate_ranges(texts, min_bytes, **tuning_options)
    ranges_by_doc = ranges.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("ranges")
    )
    return texts.join(ranges_by_doc, "doc_id", "left").mapInArrow(
        _remove_ranges,
        "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary",
    )


def find_duplicate_ranges(
    texts: DataFrame, min_bytes: int, bucket_bytes: int = 4 << 20, fan_out: int = 1024
) -> DataFrame:
    """Return possibly overlapping ``doc_id, start, end`` ranges that cover the duplicate windows.

    A task sorts the suffixes of about ``bucket_bytes`` of text at a time. Each shuffle splits a
    bucket at most ``fan_out`` ways, which keeps the shuffled blocks large enough to compress, so
    a larger corpus needs more passes: two from 4 GB, three from 4 TB. The number of tasks scales
    with the corpus, and buckets are assigned round-robin, so each task gets only a few.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    min_buckets = max(
        math.ceil(total_bytes / bucket_bytes), min(4 * num_partitions, fan_out)
    )
    num_passes = max(1, math.ceil(math.log(min_buckets, fan_out) - 1e-9))
    radix = math.ceil(min_buckets ** (1 / num_passes))
    num_tasks = max(num_partitions, math.ceil(min_buckets / BUCKETS_PER_TASK))
    to_segments = partial(
        _build_segments,
        width=min_bytes,
        heavy=_find_hot_anchors(texts, min_bytes, bucket_bytes),
    )

    def partition_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _partition_segments(
            map(to_segments, _split_into_pieces(batches, min_bytes)), radix
        )

    def split_buckets(
        num_buckets: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        duplicate_ranges = []
        segment_blocks = _deserialize_blocks(batches, duplicate_ranges)
        chunks = arrays.iter_text_chunks(
            (segments for _, segments in segment_blocks), PIECE_BYTES
        )
        for blocks in _partition_segments(map(to_segments, chunks), num_buckets):
            yield blocks
            while duplicate_ranges:
                yield _build_ranges_block(duplicate_ranges.pop(), num_buckets)
        yield from (
            _build_ranges_block(ranges, num_buckets) for ranges in duplicate_ranges
        )

    blocks = texts.mapInArrow(partition_texts, BLOCK_SCHEMA)
    for pass_index in range(1, num_passes):
        # Salting is safe because any subset of a coarse bucket can be split independently.
        salt = pmod(
            xxhash64("block"), lit(max(1, radix ** (num_passes - pass_index) // 16))
        )
        shuffled = blocks.repartition(num_tasks, "bucket", salt).sortWithinPartitions(
            "bucket"
        )
        blocks = shuffled.mapInArrow(
            partial(split_buckets, radix ** (pass_index + 1)), BLOCK_SCHEMA
        )
    partition_id = pmod("bucket", lit(num_tasks)).cast("int")
    shuffled = blocks.repartitionById(num_tasks, partition_id).sortWithinPartitions(
        "bucket"
    )
    sort_buckets = partial(_sort_buckets, width=min_bytes)
    return materialize(
        shuffled.mapInArrow(sort_buckets, "doc_id long, start long, end long")
    )


def _find_hot_anchors(texts: DataFrame, width: int, bucket_bytes: int) -> np.ndarray:
    """Estimate from a sample which anchors have enough distinct segments to overflow a bucket.

    Hot anchors only affect which bucket a window is sorted in, never the result.
    """
    fraction = min(1.0, 64 * width / bucket_bytes)

    def extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _split_into_pieces(batches, width):
            segments = _build_segments(pieces, width, np.empty(0, np.uint64))
            yield pa.record_batch(
                [segments["key"].view(pa.int64()), segments["text"]], ["k", "t"]
            )

    hot_anchors = (
        texts.sample(fraction, seed=0)
        .mapInArrow(extract_segments, "k long, t binary")
        .groupBy("k")
        .agg(count_distinct("t").alias("segments"))
        .filter(col("segments") >= max(2.0, fraction * bucket_bytes / width))
        .orderBy(desc("segments"), "k")
        .limit(MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["k"].to_numpy().view(np.uint64))


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield small ``doc_id, start, text`` batches that contain each full window exactly once."""
    for chunk in arrays.iter_text_chunks(batches, PIECE_BYTES):
        if len(chunk) > 1:
            yield chunk.append_column("start", pa.array(np.zeros(len(chunk), np.int64)))
            continue
        text = chunk["text"][0].as_py()
        for start in range(0, len(text), PIECE_BYTES):
            piece = text[start : start + PIECE_BYTES + width - 1]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text": [piece], "start": [start]}
            )


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as overlapping little-endian integers."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    packed_bytes = _uint64_windows(data) & np.uint64((1 << 8 * min(length, 8)) - 1)
    count = len(data) - length + 1
    hashes = np.zeros(count, np.uint64)
    for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
        hashes ^= (hashes >> np.uint64(29)) ^ packed_bytes[offset : offset + count]
        hashes *= arrays.GOLDEN_RATIO_64
    return hashes


def _build_segments(
    pieces: pa.RecordBatch, width: int, heavy: np.ndarray
) -> pa.RecordBatch:
    """Return one ``doc_id, start, key, text`` row for each run of windows with the same key.

    The key is the window's anchor. For the hot anchors in ``heavy`` it is a hash of the whole
    window instead, which spreads those windows across all buckets to avoid skew.
    """
    data, offsets = arrays.to_flat_bytes(pieces["text"])
    if len(data) < width:
        data = np.zeros(width, np.uint8)
    anchor_bytes = min(ANCHOR_BYTES, width)
    keys = _substring_hashes(data, anchor_bytes)
    covered_bytes = anchor_bytes
    while covered_bytes < width:
        step = min(covered_bytes - anchor_bytes + 1, width - covered_bytes)
        keys = np.minimum(keys[:-step], keys[step:])
        covered_bytes = covered_bytes + step
    if len(heavy):
        is_hot = heavy[np.searchsorted(heavy[:-1], keys)] == keys
        keys = np.where(is_hot, _substring_hashes(data, width), keys)

    starts = np.union1d(arrays.find_run_starts(keys), offsets[offsets < len(keys)])
    starts = starts[starts < offsets[-1]]
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(keys)) + width - 1, offsets[rows + 1])
    has_full_window = ends - starts >= width
    starts, rows, lengths = (
        starts[has_full_window],
        rows[has_full_window],
        (ends - starts)[has_full_window],
    )
    text = arrays.from_flat_bytes(
        data[arrays.expand_ranges(starts, lengths)], arrays.lengths_to_offsets(lengths)
    )
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(rows),
            "start": pieces["start"].to_numpy()[rows] + starts - offsets[rows],
            "key": keys[starts],
            "text": text,
        }
    )


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the indices of rows left to sort and the ranges of whole-segment duplicates."""
    doc_ids = segments["doc_id"].to_numpy()
    starts = segments["start"].to_numpy()
    text_codes = segments["text"].dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[text_codes]
    ends = starts + pc.binary_length(segments["text"]).to_numpy()
    return np.flatnonzero(~is_duplicate), _merge_ranges(
        doc_ids[is_duplicate], starts[is_duplicate], ends[is_duplicate]
    )


def _merge_ranges(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge consecutive input ranges that overlap or touch within the same document."""
    overlaps = (
        (doc_ids[1:] == doc_ids[:-1])
        & (starts[:-1] <= starts[1:])
        & (starts[1:] <= ends[:-1])
    )
    run_starts = np.flatnonzero(np.concatenate([[True], ~overlaps])[: len(doc_ids)])
    ends = np.maximum.reduceat(ends, run_starts)
    return pa.record_batch(
        {"doc_id": doc_ids[run_starts], "start": starts[run_starts], "end": ends}
    )


def _partition_segments(
    segment_batches: Iterable[pa.RecordBatch], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield compressed segment blocks by bucket, deduplicated map-side to shrink the shuffle."""
    for segments in _buffer_batches(segment_batches):
        rows, duplicate_ranges = _deduplicate_segments(segments)
        yield _build_ranges_block(duplicate_ranges, num_buckets)
        keys = arrays.mix64(segments["key"].to_numpy()[rows])
        bucket_ids = (keys % np.uint64(num_buckets)).astype(np.int64)
        order = np.argsort(bucket_ids, kind="stable")
        part_ids = pa.array((keys[order] >> np.uint64(56)).astype(np.uint8))
        sorted_segments = (
            segments.drop_columns("key")
            .take(rows[order])
            .append_column("part", part_ids)
        )
        bucket_ids = bucket_ids[order]
        blocks = [
            _serialize_batch(sorted_segments[run])
            for run in arrays.iter_run_slices(bucket_ids)
        ]
        yield _build_block_rows(
            bucket_ids[arrays.find_run_starts(bucket_ids)], False, blocks
        )


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _build_block_rows(
    bucket_ids: Iterable[int], is_found: bool, blocks: list[bytes]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": pa.array(bucket_ids, pa.int64()),
            "is_found": pa.array([is_found] * len(blocks), pa.bool_()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _build_ranges_block(ranges: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
    """Pack known duplicate ranges into a block. They need no sorting, so any bucket works."""
    blocks = [_serialize_batch(ranges)] if len(ranges) else []
    return _build_block_rows(
        [ranges["doc_id"][0].as_py() % num_buckets for _ in blocks], True, blocks
    )


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch], duplicate_ranges: list[pa.RecordBatch]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(bucket, segments)`` pairs and append range blocks to ``duplicate_ranges``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for bucket, is_found, block in zip(*batch.columns, strict=True):
            rows = pa.ipc.open_stream(
                block.as_buffer(), options=options
            ).read_next_batch()
            if is_found.as_py():
                duplicate_ranges.append(rows)
            else:
                yield bucket.as_py(), rows


def _sort_buckets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    duplicate_ranges = []
    for _, blocks in groupby(
        _deserialize_blocks(batches, duplicate_ranges), itemgetter(0)
    ):
        segments = pa.concat_batches([rows for _, rows in blocks])
        rows, segment_duplicates = _deduplicate_segments(segments)
        duplicate_ranges.append(segment_duplicates)
        part_ids = segments["part"].to_numpy()[rows]
        window_counts = pc.binary_length(segments["text"]).to_numpy()[rows] - width + 1
        rows = rows[np.argsort(part_ids, kind="stable")]
        part_offsets = arrays.lengths_to_offsets(np.bincount(part_ids))
        for part_slice in arrays.slice_by_size(
            np.bincount(part_ids, window_counts), SUFFIXES_PER_SORT
        ):
            if part_offsets[part_slice.stop] > part_offsets[part_slice.start]:
                chunk = segments.take(
                    rows[part_offsets[part_slice.start] : part_offsets[part_slice.stop]]
                )
                duplicate_ranges.append(_find_duplicate_windows(chunk, width))
        yield pa.concat_batches(duplicate_ranges)
        duplicate_ranges.clear()
    yield from duplicate_ranges


def _find_duplicate_windows(segments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the ranges of windows that also occur in an earlier document."""
    data, offsets = arrays.to_flat_bytes(segments["text"])
    suffixes = arrays.expand_ranges(offsets[:-1], np.diff(offsets) - width + 1)
    suffixes, group_ids = find_tied_suffixes(data, suffixes, width)
    rows = np.searchsorted(offsets, suffixes, "right") - 1
    doc_ids = segments["doc_id"].to_numpy()[rows]
    duplicates = np.flatnonzero(
        doc_ids
        > np.minimum.reduceat(doc_ids, arrays.find_run_starts(group_ids))[group_ids]
    )
    duplicates = duplicates[np.argsort(suffixes[duplicates])]
    starts = (segments["start"].to_numpy()[rows] + suffixes - offsets[rows])[duplicates]
    return _merge_ranges(doc_ids[duplicates], starts, starts + width)


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes with a non-unique ``depth``-byte prefix, and their group ids.

    Each pass refines the current groups by as many further bytes as fit into a 64-bit sort key
    alongside the group id and row index, then drops the suffixes in singleton groups.
    """
    packed_bytes = _uint64_windows(data)
    group_ids = np.zeros(len(suffixes), np.uint64)
    sorted_depth = 0
    while sorted_depth < depth and len(suffixes):
        row_bits = len(suffixes).bit_length()
        step = min(
            (64 - row_bits - int(group_ids[-1]).bit_length()) // 8, depth - sorted_depth
        )
        keys = packed_bytes[suffixes + sorted_depth].byteswap() >> np.uint64(
            64 - 8 * step
        )
        keys |= group_ids << np.uint64(8 * step)
        keys <<= np.uint64(row_bits)
        keys |= np.arange(len(keys), dtype=np.uint64)
        keys.sort()
        prefixes = keys >> np.uint64(row_bits)
        is_boundary = np.concatenate([[True], prefixes[1:] != prefixes[:-1], [True]])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        suffixes = suffixes[
            (keys[tied] & np.uint64((1 << row_bits) - 1)).view(np.int64)
        ]
        group_ids = np.cumsum(is_boundary[tied], dtype=np.uint64) - np.uint64(1)
        sorted_depth += step
    return suffixes, group_ids.view(np.int64)


def _remove_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_text_chunks(batches):
        data, offsets = arrays.to_flat_bytes(chunk["text"])
        rows = pc.list_parent_indices(chunk["ranges"]).to_numpy()
        starts, ends = (
            offsets[rows] + x.to_numpy() for x in chunk["ranges"].flatten().flatten()
        )
        order = np.argsort(starts)
        rows, starts, ends = (
            rows[order],
            starts[order],
            np.maximum.accumulate(ends[order]),
        )
        rows, starts, ends = (
            x.to_numpy() for x in _merge_ranges(rows, starts, ends).columns
        )

        keep_mask = np.ones(len(data), bool)
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            keep_mask[start:end] = False
        removed_bytes = np.bincount(rows, ends - starts, len(chunk)).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], fields=list(SPAN_TYPE)
        )
        span_offsets = arrays.lengths_to_offsets(
            np.bincount(rows, minlength=len(chunk))
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": arrays.from_flat_bytes(
                    data[keep_mask], offsets - arrays.lengths_to_offsets(removed_bytes)
                ),
            }
        )
