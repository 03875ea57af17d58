"""Fixed-size locality-sensitive text fingerprints, using a TLSH-style quartile bucket digest.

A five-byte window slides over the text. Its last byte forms a triplet with each pair of the four
preceding bytes, and each triplet is hashed to a bucket and counted. The digest starts with a
five-byte header (the log-scaled length, two quartile ratios and a checksum), followed by two bits
per bucket that encode the quartile of the bucket's count.
"""

import zlib
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, unhex

from orderlens.llm import batches as arrays

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
WINDOW_BYTES = 5
HEADER_BYTES = 5
LENGTH_LOG_BASE = 1.1
CHUNK_BYTES = 1 << 16

# Multipliers for the triplet hash, taken from 32-bit xxHash.
PRIME_1 = np.uint32(2654435761)
PRIME_2 = np.uint32(2246822519)

# Distance added by a bucket whose quartile codes differ by 0, 1, 2 or 3.
QUARTILE_COST = np.array([0, 1, 2, 6], np.uint8)
# Per header byte: the cost of each unit of difference, and the cap on that difference.
HEADER_COST = np.array([8, 1, 1, 1, 1])
HEADER_MAX_STEPS = np.array([16, 16, 16, 1, 1])
MAX_DISTANCE = NUM_BUCKETS * int(QUARTILE_COST[-1]) + int(
    HEADER_COST @ HEADER_MAX_STEPS
)


def fingerprint(text: Column) -> Column:
    """Return the hex digest of the full text. Never null: null input is treated as empty text."""

    @arrow_udf("string")
    def digest_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = arrays.to_flat_bytes(texts)
            digests = []
            for rows in arrays.slice_by_size(
                np.diff(offsets) + NUM_BUCKETS, CHUNK_BYTES
            ):
                digests += _compute_digests(data, offsets[rows.start : rows.stop + 1])
            yield pa.array(digests, pa.string())

    return digest_udf(coalesce(text.cast("string"), lit("")).cast("binary"))


def fingerprint_distance(left: Column, right: Column) -> Column:
    """Return a distance from 0 (identical) to ``MAX_DISTANCE``, or null if either input is null."""

    @arrow_udf("int")
    def distance_udf(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        a = _decode_digests(left_digests)
        b = _decode_digests(right_digests)
        header_diffs = np.abs(
            a[:, :HEADER_BYTES].astype(np.int64) - b[:, :HEADER_BYTES]
        )
        distances = np.minimum(header_diffs, HEADER_MAX_STEPS) @ HEADER_COST
        for shift in range(0, 8, 2):
            x, y = ((digests[:, HEADER_BYTES:] >> shift) & 3 for digests in (a, b))
            distances += QUARTILE_COST[np.maximum(x, y) - np.minimum(x, y)].sum(
                1, np.int64
            )
        null_mask = arrays.as_objects(left_digests.is_null()) | arrays.as_objects(
            right_digests.is_null()
        )
        return pa.array(distances, pa.int32(), mask=null_mask)

    return distance_udf(unhex(left), unhex(right))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return a similarity from 1 (identical fingerprints) to 0 (maximum distance)."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def _decode_digests(digests: pa.Array) -> np.ndarray:
    size = HEADER_BYTES + NUM_BUCKETS // 4
    data, offsets = arrays.to_flat_bytes(digests.fill_null(bytes(size)))
    if np.any(np.diff(offsets) != size):
        raise ValueError(f"A fingerprint has {2 * size} hexadecimal digits.")
    return data.reshape(-1, size)


def _bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count triplets per text and bucket, zero-padding each text so its first windows are full."""
    lengths = np.diff(offsets)
    pad_width = WINDOW_BYTES - 1
    pad_positions = np.repeat(offsets[:-1] - offsets[0], pad_width)
    padded = np.insert(data[offsets[0] : offsets[-1]], pad_positions, 0)
    # Windows that end in the padding are counted in an extra row, which is dropped on return.
    rows = np.column_stack(
        [np.full(len(lengths), len(lengths)), np.arange(len(lengths))]
    )
    sizes = np.column_stack([np.full(len(lengths), pad_width), lengths])
    bucket_offsets = np.repeat(
        (rows * NUM_BUCKETS).astype(np.uint32).ravel(), sizes.ravel()
    )

    counts = np.zeros((len(lengths) + 1) * NUM_BUCKETS, np.int64)
    for start in range(pad_width, len(padded), CHUNK_BYTES):
        chunk = padded[start - pad_width : start + CHUNK_BYTES].astype(np.uint32)
        lagged = [
            chunk[pad_width - lag : len(chunk) - lag] for lag in range(WINDOW_BYTES)
        ]
        for salt, (second, third) in enumerate(combinations(lagged[1:], 2)):
            hashes = (
                lagged[0] | second << 8 | third << 16 | np.uint32(salt << 24)
            ) * PRIME_1
            hashes ^= hashes >> 15
            hashes *= PRIME_2
            hashes >>= 32 - BUCKET_BITS
            hashes += bucket_offsets[start : start + CHUNK_BYTES]
            counts += np.bincount(hashes, minlength=len(counts))
    return counts.reshape(-1, NUM_BUCKETS)[:-1]


def _compute_digests(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    counts = _bucket_counts(data, offsets)
    quartiles = np.sort(counts, axis=1)[
        :, [NUM_BUCKETS * k // 4 - 1 for k in (1, 2, 3)]
    ]
    codes = sum((counts > quartiles[:, [k]]).astype(np.uint8) for k in range(3))
    body = sum(codes[:, k::4] << 2 * k for k in range(4))
    log_lengths = np.log1p(np.diff(offsets)) / np.log(LENGTH_LOG_BASE)
    ratios = 100 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    checksums = np.array(
        [zlib.crc32(data[start:end]) for start, end in pairwise(offsets)]
    )
    header = np.column_stack(
        [log_lengths.astype(np.int64), ratios, checksums, checksums >> 8]
    )
    return [row.tobytes().hex() for row in np.hstack([header.astype(np.uint8), body])]
