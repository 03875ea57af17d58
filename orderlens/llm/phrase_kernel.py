"""A subsequence kernel over word windows, for detecting toxic phrases made of non-toxic words.

A *window* is a bigram, or a trigram that skips at most one word. The kernel between two windows is
the product of the string kernels of their words at each position, so it tolerates an inserted word
as well as inserted characters. Overlapping windows cover every sentence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from orderlens.llm import batches as arrays
from orderlens.llm import string_kernel

# Word offsets for each window pattern, relative to the first word.
CONTIGUOUS_PATTERNS = [(0, 1), (0, 1, 2)]
WINDOW_PATTERNS = [*CONTIGUOUS_PATTERNS, (0, 1, 3), (0, 2, 3)]

# Windows are rows of three word ids. Bigrams are padded with this id, which maps to the empty word.
NO_WORD = -1


@dataclass(frozen=True)
class PhraseSvm:
    """A kernel SVM over windows: ``margin = kernel(window, landmarks) @ weights + bias``."""

    landmarks: np.ndarray
    weights: np.ndarray
    bias: float

    def hits(
        self,
        words: np.ndarray,
        word_ids: np.ndarray,
        doc_indices: np.ndarray,
        floor: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text, margin and document index of each window with a margin above ``floor``.

        Every kernel factor is at most 1, so each word gives an upper bound on the margin of its
        windows, which is used to prune candidates.
        """
        eligible = np.zeros((3, len(words)), bool)
        is_positive = self.weights > 0
        for batch in (
            arrays.slice_by_size(np.ones(len(words), int), 10_000)
            if is_positive.any()
            else ()
        ):
            similarity = string_kernel.kernel(
                words[batch], self.landmarks[is_positive].T.ravel()
            )
            bounds = (
                similarity.reshape(len(similarity), 3, -1) @ self.weights[is_positive]
                + self.bias
            )
            eligible[:, batch] = bounds.T > floor
        windows, window_docs = extract_windows(
            word_ids, doc_indices, eligible, WINDOW_PATTERNS
        )
        ngrams = np.append(words, "")[windows]
        margins = compute_kernel(ngrams, self.landmarks) @ self.weights + self.bias
        texts = np.array(
            [" ".join(ngram).strip() for ngram in ngrams[margins > floor]], object
        )
        return texts, margins[margins > floor], window_docs[margins > floor]


EMPTY_PHRASE_SVM = PhraseSvm(np.empty((0, 3), object), np.empty(0), -1.0)


def extract_windows(
    word_ids: np.ndarray,
    doc_indices: np.ndarray,
    eligible: np.ndarray,
    patterns: Sequence[tuple],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows with an ``eligible`` word at each position, and their document indices."""
    windows = []
    window_docs = []
    candidate_starts = np.flatnonzero(eligible[0][word_ids])
    for pattern in patterns:
        starts = candidate_starts[candidate_starts + pattern[-1] < len(word_ids)]
        for position, offset in enumerate(pattern):
            is_eligible = eligible[position][word_ids[starts + offset]]
            starts = starts[
                is_eligible & (doc_indices[starts + offset] == doc_indices[starts])
            ]
        matches = np.full((len(starts), 3), NO_WORD, np.int32)
        matches[:, : len(pattern)] = word_ids[starts[:, None] + pattern]
        windows.append(matches)
        window_docs.append(doc_indices[starts])
    return np.concatenate(windows), np.concatenate(window_docs)


def compute_kernel(ngrams: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the window-by-landmark kernel matrix. The empty word matches only itself."""
    result = np.ones((len(ngrams), len(landmarks)))
    for left, right in zip(ngrams.T, landmarks.T, strict=True) if result.size else ():
        # Words never contain a hyphen, so it is a safe placeholder for the empty word.
        result *= string_kernel.kernel(
            *(np.where(side == "", "-", side) for side in (left, right))
        )
    return result


def fit_phrase_svm(
    words: np.ndarray,
    word_ids: np.ndarray,
    doc_indices: np.ndarray,
    is_toxic: np.ndarray,
    is_candidate: np.ndarray,
    cost: float,
    max_landmarks: int,
) -> PhraseSvm:
    """Fit an SVM on windows of candidate words that recur almost exclusively in toxic documents.

    The most similar windows from clean documents are used as hard negatives.
    """
    windows, window_docs = extract_windows(
        word_ids, doc_indices, np.tile(is_candidate, (3, 1)), CONTIGUOUS_PATTERNS
    )
    prefix_keys = (windows[:, 0] * np.int64(len(words) + 1) + windows[:, 1]) * (
        len(words) + 1
    )
    _, unique_idx, ngram_ids = np.unique(
        prefix_keys + windows[:, 2], return_index=True, return_inverse=True
    )
    window_docs, ngram_ids = np.divmod(
        np.unique(window_docs * len(unique_idx) + ngram_ids), max(len(unique_idx), 1)
    )
    toxic_counts = np.bincount(
        ngram_ids[is_toxic[window_docs]], minlength=len(unique_idx)
    )
    clean_counts = np.bincount(ngram_ids, minlength=len(unique_idx)) - toxic_counts
    toxic_ids = np.flatnonzero(
        is_significant_term(
            toxic_counts, clean_counts, is_toxic[doc_indices].mean(), len(doc_indices)
        )
    )
    if not len(toxic_ids):
        return EMPTY_PHRASE_SVM

    ngrams = np.append(words, "")[windows[unique_idx]]
    toxic_ids = toxic_ids[np.argsort(-toxic_counts[toxic_ids], kind="stable")]
    overlap = sum(
        np.isin(column, column[toxic_ids]) for column in windows[unique_idx].T
    )
    clean_ids = np.flatnonzero(
        (clean_counts > 0) & ~np.isin(np.arange(len(unique_idx)), toxic_ids)
    )
    clean_ids = clean_ids[
        np.lexsort([-clean_counts[clean_ids], -overlap[clean_ids]])[:max_landmarks]
    ]
    # A single empty window represents all clean windows that are not similar to any landmark.
    examples = np.concatenate(
        [ngrams[toxic_ids], ngrams[clean_ids], np.full((1, 3), "", object)]
    )
    landmarks = np.concatenate(
        [ngrams[toxic_ids[: max_landmarks // 2]], ngrams[clean_ids]]
    )[:max_landmarks]
    labels = np.repeat([1.0, -1.0], [len(toxic_ids), len(clean_ids) + 1])
    costs = cost * np.sqrt(
        np.concatenate(
            [toxic_counts[toxic_ids], clean_counts[clean_ids], [len(doc_indices)]]
        )
    )
    params = string_kernel.fit_nystrom(
        compute_kernel(examples, landmarks),
        compute_kernel(landmarks, landmarks),
        labels,
        costs,
    )
    return PhraseSvm(landmarks, *params)


def is_significant_term(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic_share: float, n_tests: int
) -> np.ndarray:
    """Flag terms that occur almost exclusively in toxic documents, and too often to be chance.

    The significance level is Bonferroni-corrected for ``n_tests`` comparisons. ``toxic_share`` is
    the fraction of all text that comes from toxic documents.
    """
    return (toxic_share**toxic_counts < 0.1 / n_tests) & (
        toxic_counts * (1 - toxic_share) > 20 * clean_counts * toxic_share
    )
