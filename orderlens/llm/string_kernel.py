"""A subsequence string kernel on words, and an SVM trained with the Nyström approximation.

Two words are similar when they contain the same characters in the same order, contiguous or not.
The features are subsequences of three or four characters, including the word boundary markers,
with a weight that decays for each skipped character. As a result, ``idiot``, ``idiiot`` and
``idxot`` are similar. The kernel is the cosine similarity of these weighted counts.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

from orderlens.llm import batches as arrays

NGRAM_ORDERS = (3, 4)
MAX_SKIPS = 2
DECAY = 0.7
FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS
CHUNK_CHARACTERS = 1 << 13

# Character offsets of each subsequence pattern, relative to its first character.
SUBSEQUENCE_PATTERNS = [
    (0, *offsets)
    for order in NGRAM_ORDERS
    for offsets in combinations(range(1, order + MAX_SKIPS), order - 1)
]


class SparseVectors(NamedTuple):
    """L2-normalised word vectors in COO format: row, hashed subsequence and value per entry."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def vectorize(words: Sequence[str]) -> SparseVectors:
    encoded = "".join(f"<{word}>" for word in words).encode("utf-32-le")
    code_points = np.frombuffer(encoded, "<u4").astype(np.uint64)
    word_ids = np.repeat(
        np.arange(len(words), dtype=np.uint64), [len(word) + 2 for word in words]
    )
    entries = []
    for pattern in SUBSEQUENCE_PATTERNS:
        count = max(len(code_points) - pattern[-1], 0)
        hashes = np.zeros(count, np.uint64)
        for offset in pattern:
            hashes = (
                hashes + code_points[offset : offset + count]
            ) * arrays.GOLDEN_RATIO_64
        keys = word_ids[:count] << FEATURE_BITS | hashes >> (64 - FEATURE_BITS)
        num_skips = pattern[-1] + 1 - len(pattern)
        entries.append(
            (keys << 2 | num_skips)[word_ids[:count] == word_ids[pattern[-1] :]]
        )
    keys = np.sort(np.concatenate(entries)).view(np.int64)
    run_starts = arrays.find_run_starts(keys >> 2)
    values = np.add.reduceat((DECAY ** np.arange(4))[keys & 3], run_starts)
    keys = keys[run_starts] >> 2
    rows = keys >> FEATURE_BITS
    norms = np.sqrt(np.bincount(rows, values * values))
    return SparseVectors(rows, keys & (NUM_FEATURES - 1), values / norms[rows])


def iter_vector_chunks(words: np.ndarray) -> Iterator[tuple[slice, SparseVectors]]:
    for chunk in arrays.slice_by_size(
        np.fromiter(map(len, words), np.int64) + 2, CHUNK_CHARACTERS
    ):
        yield chunk, vectorize(words[chunk])


def project(words: np.ndarray, weights: np.ndarray, power: int = 1) -> np.ndarray:
    """Return the dot product of ``weights`` with each word's feature values raised to ``power``."""
    sums = np.zeros(len(words))
    for chunk, (rows, features, values) in iter_vector_chunks(words):
        sums[chunk] = np.bincount(
            rows, values**power * weights[features], chunk.stop - chunk.start
        )
    return sums


def kernel(words: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the kernel matrix between ``words`` and ``landmarks``."""
    landmark_vectors = vectorize(landmarks)
    order = np.argsort(landmark_vectors.features, kind="stable")
    sorted_features = landmark_vectors.features[order]
    result = np.zeros((len(words), len(landmarks)))
    for chunk, (rows, features, values) in iter_vector_chunks(words):
        match_starts = np.searchsorted(sorted_features, features)
        match_counts = (
            np.searchsorted(sorted_features, features, "right") - match_starts
        )
        matches = order[arrays.expand_ranges(match_starts, match_counts)]
        cells = (
            np.repeat(rows, match_counts) * len(landmarks)
            + landmark_vectors.rows[matches]
        )
        products = np.repeat(values, match_counts) * landmark_vectors.values[matches]
        result[chunk] = np.bincount(cells, products, result[chunk].size).reshape(
            result[chunk].shape
        )
    return result


def fit_svm(
    words: np.ndarray, labels: np.ndarray, costs: np.ndarray, landmarks: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an SVM on ``words`` with +1/-1 ``labels`` and return its feature weights and bias.

    The decision function is a weighted sum of kernels with the landmarks. Collapsing their vectors
    into one weight vector makes the cost of prediction independent of the number of landmarks.
    """
    kernels = kernel(words, landmarks), kernel(landmarks, landmarks)
    landmark_weights, bias = fit_nystrom(*kernels, labels, costs)
    rows, features, values = vectorize(landmarks)
    return (
        np.bincount(features, values * landmark_weights[rows], NUM_FEATURES).astype(
            np.float32
        ),
        bias,
    )


def fit_nystrom(
    sample_kernel: np.ndarray,
    landmark_kernel: np.ndarray,
    labels: np.ndarray,
    costs: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit the landmark weights and bias from the sample-landmark and landmark-landmark kernels.

    The Nyström map projects kernel values into a feature space in which the SVM is linear.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_stable = eigenvalues > 1e-6
    nystrom_map = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
    features = np.column_stack([sample_kernel @ nystrom_map, np.ones(len(labels))])
    solution = _minimize_squared_hinge(features * labels[:, None], costs)
    return nystrom_map @ solution[:-1], float(solution[-1])


def _minimize_squared_hinge(
    signed_features: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise ``|w|² + Σ cost · max(0, 1 - w·x)²`` with Newton's method until convergence."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        is_active = signed_features @ weights < 1
        weighted = signed_features[is_active].T * costs[is_active]
        target = np.linalg.solve(
            np.eye(len(weights)) + weighted @ signed_features[is_active],
            weighted.sum(1),
        )
        best = min(
            (weights + (target - weights) / 2**halvings for halvings in range(8)),
            key=loss,
        )
        if loss(best) > loss(weights) * (1 - 1e-6):
            return best
        weights = best
