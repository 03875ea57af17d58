"""Array helpers for the Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers with well-spread bits, from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items whose sizes sum to at most ``limit``; a larger item comes alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        room = limit + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, room, "right")))
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = 1 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Batches cut to about ``limit`` bytes of text, which bounds the arrays made from them."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for rows in slice_by_size(sizes + 16, limit):
            yield batch[rows]
        # A worker serves many stages, and Arrow would keep each one's peak for good.
        pa.default_memory_pool().release_unused()


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array without nulls, and the offsets at which its texts start and end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every position of the ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    bounds = [*find_run_starts(values).tolist(), len(values)]
    return map(slice, bounds, bounds[1:])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts cut at ASCII white space: the distinct words, and each word's index and text."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = lists.flatten().view(pa.binary())
    filled = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    owners = pc.list_parent_indices(lists).to_numpy()
    return encoded.dictionary, encoded.indices.to_numpy()[filled], owners[filled]


def as_objects(values: pa.Array) -> np.ndarray:
    """Python ``bytes`` or ``str`` for each value; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)
