"""Exact Jaccard comparison within a *tile*: a bounded set of candidate documents in one task."""

from collections.abc import Iterator, Sequence

import numpy as np

from orderlens.llm import batches as arrays


def find_spanning_edges(
    shingle_sets: Sequence[np.ndarray], components: Sequence[int], threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield enough edges to produce the same connected components as an all-pairs comparison.

    Only edges between ``components`` that are not yet connected are emitted, so there are fewer
    edges than sets.

    Each set is encoded as its symmetric difference from the majority shingles, which preserves
    pairwise differences. Copies of a template or passage then have little overlap left, and an
    inverted index finds what remains. The most central set of the largest component is queried
    first. The rest of that component can be skipped, because all sets outside it are queried.
    """
    num_sets = len(shingle_sets)
    labels = np.unique(components, return_inverse=True)[1]
    sizes = np.fromiter(map(len, shingle_sets), np.int64, num_sets)
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(num_sets), sizes)[order]
    run_starts = arrays.find_run_starts(shingles[order])
    doc_freqs = np.diff(run_starts, append=len(set_ids))
    term_ids = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    # A set with too many shingles unique to it cannot reach the similarity threshold.
    unique_counts = np.bincount(set_ids[run_starts[doc_freqs == 1]], minlength=num_sets)
    is_candidate = 100 * unique_counts <= (100 - threshold_pct) * sizes
    if is_candidate.sum() < 2:
        return

    is_majority = 2 * doc_freqs > num_sets
    majority_mask = is_majority[term_ids]
    minority_mask = (~is_majority & (doc_freqs > 1))[term_ids]
    is_missing = np.ones((is_majority.sum(), num_sets), bool)
    is_missing[
        (np.cumsum(is_majority) - 1)[term_ids[majority_mask]], set_ids[majority_mask]
    ] = False
    missing_term_ids, missing_set_ids = np.nonzero(is_missing)
    term_ids = np.concatenate(
        [term_ids[minority_mask], len(doc_freqs) + missing_term_ids]
    )
    set_ids = np.concatenate([set_ids[minority_mask], missing_set_ids])
    posting_lengths = np.bincount(term_ids)
    indexed_counts = np.bincount(set_ids, minlength=num_sets)
    posting_offsets = arrays.lengths_to_offsets(posting_lengths)
    set_offsets = arrays.lengths_to_offsets(indexed_counts)
    terms_by_set = term_ids[np.argsort(set_ids, kind="stable")]
    distances = unique_counts + indexed_counts

    query_order = np.lexsort([distances, -np.bincount(labels)[labels]])
    query_order = query_order[is_candidate[query_order]].tolist()
    for query in query_order:
        if query != query_order[0] and labels[query] == labels[query_order[0]]:
            continue
        terms = terms_by_set[set_offsets[query] : set_offsets[query + 1]]
        overlaps = np.bincount(
            set_ids[
                arrays.expand_ranges(posting_offsets[terms], posting_lengths[terms])
            ],
            minlength=num_sets,
        )
        diff_sizes = distances[query] + distances - 2 * overlaps
        is_similar = (100 + threshold_pct) * diff_sizes <= (100 - threshold_pct) * (
            sizes[query] + sizes
        )
        neighbors = np.flatnonzero(is_similar & (labels != labels[query]))
        if len(neighbors):
            merged_labels, first_indices = np.unique(
                labels[neighbors], return_index=True
            )
            yield from (
                (query, neighbor) for neighbor in neighbors[first_indices].tolist()
            )
            labels[np.isin(labels, merged_labels)] = labels[query]


def find_shared_shingles(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sorted shingles that occur in more than one set."""
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return shingles[counts > 1]


def prefix_filter_keys(
    shingles: np.ndarray, template: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return blocking keys such that any two sets meeting the threshold share at least one.

    Shingles in the sorted ``template`` are ordered last. Similar sets differ in so few shingles
    that their first shared one falls within the first ``100 - threshold_pct`` percent of both. If
    that prefix extends into the template, the sentinel key 0 represents all template shingles.
    """
    prefix_length = len(shingles) * (100 - threshold_pct) // 100 + 1
    not_in_template = np.searchsorted(template, shingles) == np.searchsorted(
        template, shingles, "right"
    )
    return np.append(shingles[not_in_template], np.uint64(0))[:prefix_length]
