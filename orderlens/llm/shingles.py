"""Word shingling over full texts and MinHash signatures for near-duplicate detection."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderlens.llm import batches as arrays


def compute_shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``words_per_shingle`` words yields one shingle, and a text with no words yields none.
    """
    lowercased = pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    words, word_ids, doc_indices = arrays.split_words(lowercased)
    hashes = map(xxhash.xxh3_64_intdigest, arrays.as_objects(words))
    hashes = np.fromiter(hashes, np.uint64, len(words))[word_ids]
    shingles = hashes.copy()
    for offset in range(1, min(words_per_shingle, len(hashes))):
        extended = arrays.mix64(shingles[:-offset]) + hashes[offset:]
        np.copyto(
            shingles[:-offset],
            extended,
            where=doc_indices[offset:] == doc_indices[:-offset],
        )
    shingles = arrays.mix64(shingles)
    doc_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1)).tolist()
    for start, stop in pairwise(doc_offsets):
        doc_shingles = np.sort(
            shingles[start : max(stop - words_per_shingle + 1, min(start + 1, stop))]
        )
        yield doc_shingles[arrays.find_run_starts(doc_shingles)]


def generate_permutations(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each defining a permutation of the 64-bit integers."""
    return (
        arrays.mix64(np.arange(1, count + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64)
        | 1
    )


def compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each permutation from ``generate_permutations``."""
    signature = np.full(len(multipliers), 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 4096):
        signature = np.minimum(
            signature, (multipliers[:, None] * shingles[start : start + 4096]).min(1)
        )
    return signature
