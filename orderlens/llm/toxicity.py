"""Toxicity scoring with a string-kernel SVM that is robust to obfuscated spellings.

The SVM is trained on labelled sentences, represented as overlapping n-grams of one to three words,
so it detects toxic phrases made of harmless words as well as single toxic words. The kernel between
n-grams of different lengths is 0, so the SVM decomposes into a word model (``string_kernel``) and a
phrase model (``phrase_kernel``), which are fitted separately.

Document-level labels are also supported: every sentence of a clean document is clean, and the
sentence labels of a toxic document are inferred during training. A text's score is a logistic
function of its maximum margin and a support feature that discounts isolated false matches. The
number of toxic n-grams needed for full support is also learned from the labels, and is capped so
that surrounding clean text cannot dilute it.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, xxhash64

from orderlens.llm import batches as arrays
from orderlens.llm import shingles, string_kernel
from orderlens.llm.corpus import select_document_bytes, documents
from orderlens.llm.phrase_kernel import (
    EMPTY_PHRASE_SVM,
    PhraseSvm,
    fit_phrase_svm,
    is_significant_term,
)

MAX_WORD_LENGTH = 32
MIN_SPELLED_LETTERS = 4
SENTENCE_END_PATTERN = re.compile(rb"(?<=[.!?])\s|\n")
CHUNK_BYTES = 6 << 20

# Each n-gram adds a soft toxic count, given by a sigmoid that rises steeply around margin 0.
STEEPNESS = 6
CLEAN_MARGIN = -0.5
MIN_MARGIN = -1.5

# Candidate (toxic n-gram count, fraction of words) thresholds; reaching either gives full support.
# Training selects the pair that best fits the labels.
EVIDENCE_THRESHOLDS = [(1, 1.0), *product((1, 2, 3), (0.02, 0.01, 0.005))]

# Logistic coefficients that score every text as 0.
ALWAYS_CLEAN_COEFFICIENTS = np.array([0.0, 0.0, -np.inf])


@dataclass(frozen=True)
class TrainingConfig:
    """SVM hyperparameters. The word and phrase models each use at most ``landmarks`` landmarks.

    Sentence labels are inferred ``rounds`` times. Each round adds the ``hard_words`` clean words
    with the highest margins as hard negatives; the rest would not be support vectors. ``cost`` is
    the misclassification penalty.
    """

    landmarks: int = 512
    rounds: int = 3
    hard_words: int = 1000
    cost: float = 10.0


class ToxicityEvidence(NamedTuple):
    """Per text with words: index, top n-gram, its margin, soft toxic count and word count."""

    texts: np.ndarray
    worst: np.ndarray
    margin: np.ndarray
    toxic_windows: np.ndarray
    words: np.ndarray

    def inputs(self, thresholds: tuple[int, float]) -> np.ndarray:
        """Return the calibration features: margin, toxic n-gram support (0 to 1) and intercept."""
        support = np.minimum(
            self.toxic_windows / np.minimum(thresholds[0], thresholds[1] * self.words),
            1,
        )
        return np.column_stack([self.margin, support, np.ones(len(support))])


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted SVM (4 MB) and the logistic calibration that maps a text's margins to a score."""

    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(string_kernel.NUM_FEATURES, "f4")
    )
    bias: float = -1.0
    phrases: PhraseSvm = EMPTY_PHRASE_SVM
    enough: tuple[int, float] = EVIDENCE_THRESHOLDS[0]
    curve: np.ndarray = field(default_factory=ALWAYS_CLEAN_COEFFICIENTS.copy)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's score and most toxic n-gram, or 0 and None if it has no words."""
        evidence = self.examine(*_words(texts))
        scores = np.zeros(len(texts))
        top_ngrams = np.full(len(texts), None)
        scores[evidence.texts] = _sigmoid(evidence.inputs(self.enough) @ self.curve)
        top_ngrams[evidence.texts] = evidence.worst
        return scores, top_ngrams

    def examine(
        self, words: np.ndarray, term_ids: np.ndarray, text_ids: np.ndarray
    ) -> ToxicityEvidence:
        word_counts = np.bincount(text_ids)
        margins = string_kernel.project(words, self.weights) + self.bias
        phrases, phrase_margins, phrase_text_ids = self.phrases.hits(
            words, term_ids, text_ids, CLEAN_MARGIN
        )
        term_ids = np.append(term_ids, len(words) + np.arange(len(phrases)))
        margins = np.append(margins, phrase_margins)
        text_ids = np.append(text_ids, phrase_text_ids)
        nonempty_ids, top_ids = _find_max_margin_words(margins, term_ids, text_ids)
        soft_counts = np.where(margins > CLEAN_MARGIN, _sigmoid(STEEPNESS * margins), 0)
        toxic_counts = np.bincount(text_ids, soft_counts[term_ids])[nonempty_ids]
        max_margins = np.maximum(margins[top_ids], MIN_MARGIN)
        return ToxicityEvidence(
            nonempty_ids,
            np.append(words, phrases)[top_ids],
            max_margins,
            toxic_counts,
            word_counts[nonempty_ids],
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = 4000,
    sample_bytes: int = 8 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on the documents marked 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Training uses a hash-based sample of at most ``sample_texts`` whole texts and ``sample_bytes``
    bytes, with both budgets split evenly between the classes. Null labels are ignored, and a text
    with conflicting labels is toxic. If either class has no words, the model scores every text 0.
    """
    texts_df = select_document_bytes(docs)
    labels_df = documents(labels.filter(col("toxic").cast("int").isin(0, 1)), "toxic")
    sizes_df = texts_df.select("doc_id", length("text").alias("size")).join(
        labels_df, "doc_id"
    )
    sizes_df = sizes_df.filter(col("size").between(1, sample_bytes // 2))
    candidates = [
        sizes_df.filter(col("toxic").cast("int") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_texts // 2)
        .collect()
        for label in (0, 1)
    ]
    sampled_labels = {}
    for label, rows in enumerate(candidates):
        remaining_bytes = sample_bytes // 2
        for row in rows:
            if row.size <= remaining_bytes:
                sampled_labels[row.doc_id], remaining_bytes = (
                    label,
                    remaining_bytes - row.size,
                )
    sample = (
        texts_df.filter(col("doc_id").isin(*sampled_labels)).toArrow().sort_by("doc_id")
    )
    is_toxic = np.array(
        [sampled_labels[doc_id] for doc_id in sample["doc_id"].to_pylist()], bool
    )
    return fit_on_texts(sample["text"].to_pylist(), is_toxic, config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document's full text, returning ``doc_id``, ``score`` (0 to 1) and ``worst_word``.

    ``worst_word`` is the most toxic word or phrase. Null and empty texts score 0 and have a null
    ``worst_word``.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches, CHUNK_BYTES):
            scores, top_ngrams = model.score(chunk["text"])
            columns = [chunk["doc_id"], scores, pa.array(top_ngrams, pa.string())]
            yield pa.record_batch(columns, ["doc_id", "score", "worst_word"])

    return select_document_bytes(docs).mapInArrow(
        score_batches, "doc_id long, score double, worst_word string"
    )


def fit_on_texts(
    texts: Sequence[bytes], is_toxic: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Fit a toxicity model on a bounded sample of labelled sentences or documents."""
    unique_rows = _deduplicate_texts(texts, is_toxic)
    texts, is_toxic = [texts[row] for row in unique_rows], is_toxic[unique_rows]
    split_texts = [SENTENCE_END_PATTERN.split(text) for text in texts]
    sentence_to_text = np.repeat(
        np.arange(len(texts)), [len(sentences) for sentences in split_texts]
    )
    words, word_ids, sentence_ids = _words(
        pa.array([x for xs in split_texts for x in xs], pa.binary())
    )
    text_ids = sentence_to_text[sentence_ids]
    if len(set(is_toxic[np.unique(text_ids)])) < 2:
        return ToxicityModel()

    pairs = np.unique(text_ids * len(words) + word_ids)
    toxic_doc_freq, clean_doc_freq = (
        np.bincount(
            pairs[is_toxic[pairs // len(words)] == label] % len(words), None, len(words)
        )
        for label in (True, False)
    )
    base_rate = toxic_doc_freq.sum() / len(pairs)
    is_significant = is_significant_term(
        toxic_doc_freq, clean_doc_freq, base_rate, len(words)
    )
    # A phrase is no more frequent than its words, and is only useful if none is toxic on its own.
    is_phrase_candidate = (
        is_significant_term(toxic_doc_freq, 0, base_rate, len(text_ids))
        & ~is_significant
    )
    tokenized = words, word_ids, text_ids
    phrase_svm = fit_phrase_svm(
        *tokenized, is_toxic, is_phrase_candidate, config.cost, config.landmarks
    )

    is_unexplained = is_toxic.copy()
    is_unexplained[phrase_svm.hits(*tokenized, floor=0)[2]] = False
    model = ToxicityModel(phrases=phrase_svm)
    if is_unexplained[text_ids].any():
        label_masks = is_unexplained[text_ids], ~is_toxic[text_ids]
        word_stats = toxic_doc_freq, clean_doc_freq, np.flatnonzero(is_significant)
        model = ToxicityModel(
            *_fit_word_svm(*tokenized, sentence_ids, *label_masks, *word_stats, config),
            phrase_svm
        )

    evidence = model.examine(*tokenized)
    fits = [
        (
            *_fit_platt_scaling(evidence.inputs(thresholds), is_toxic[evidence.texts]),
            thresholds,
        )
        for thresholds in EVIDENCE_THRESHOLDS
    ]
    _, coefficients, thresholds = min(fits, key=lambda fit: round(fit[0], 3))
    return replace(model, enough=thresholds, curve=coefficients)


def _fit_word_svm(
    words: np.ndarray,
    word_ids: np.ndarray,
    text_ids: np.ndarray,
    sentence_ids: np.ndarray,
    toxic_mask: np.ndarray,
    clean_mask: np.ndarray,
    toxic_doc_freq: np.ndarray,
    clean_doc_freq: np.ndarray,
    significant_ids: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit the single-word SVM, using the toxic texts that the phrase model does not explain."""
    # Rescale the document frequencies as if both classes had the same amount of text.
    rates = toxic_doc_freq, clean_doc_freq * toxic_doc_freq.sum() / clean_doc_freq.sum()
    is_candidate = rates[0] > 3 * rates[1]
    hard_negatives = np.empty(0, np.int64)
    margins = string_kernel.project(words, _initial_log_ratios(words, *rates), power=2)
    _, top_per_text = _find_max_margin_words(
        margins, word_ids[toxic_mask], text_ids[toxic_mask]
    )
    threshold = np.median(margins[top_per_text]) / 2

    for _ in range(config.rounds):
        # Positives: the top word of each toxic text, the top word of each of its sentences if it
        # reaches the threshold, and words significantly associated with toxic texts.
        candidate_margins = np.where(is_candidate, margins, margins.min() - 1)
        _, top_per_text = _find_max_margin_words(
            candidate_margins, word_ids[toxic_mask], text_ids[toxic_mask]
        )
        _, top_per_sentence = _find_max_margin_words(
            candidate_margins, word_ids[toxic_mask], sentence_ids[toxic_mask]
        )
        positives = np.unique(
            np.concatenate(
                [
                    top_per_text,
                    top_per_sentence[candidate_margins[top_per_sentence] >= threshold],
                    significant_ids,
                ]
            )
        )
        positives = positives[np.argsort(-toxic_doc_freq[positives], kind="stable")]

        _, negatives = _find_max_margin_words(
            margins, word_ids[clean_mask], sentence_ids[clean_mask]
        )
        negatives = np.setdiff1d(negatives, np.concatenate([positives, hard_negatives]))
        hard_negatives = np.union1d(
            hard_negatives,
            negatives[np.argsort(-margins[negatives])[: config.hard_words]],
        )
        hard_negatives = hard_negatives[
            np.argsort(-margins[hard_negatives], kind="stable")
        ]

        examples = np.concatenate([positives, hard_negatives])
        landmarks = np.concatenate(
            [positives[: config.landmarks // 2], hard_negatives]
        )[: config.landmarks]
        labels = np.repeat([1.0, -1.0], [len(positives), len(hard_negatives)])
        costs = config.cost * np.sqrt(
            np.concatenate([toxic_doc_freq[positives], clean_doc_freq[hard_negatives]])
        )
        weights, bias = string_kernel.fit_svm(
            words[examples], labels, costs, words[landmarks]
        )
        margins = string_kernel.project(words, weights) + bias
        threshold = 0
    return weights, bias


def _deduplicate_texts(texts: Sequence[bytes], is_toxic: np.ndarray) -> list[int]:
    """Return the index of the first text in each group of near-duplicates with the same label.

    This prevents many copies of one text from being learned as a pattern.
    """
    multipliers = shingles.generate_permutations(16)
    seen_bands = set()
    unique_rows = []
    for chunk in arrays.slice_by_size(np.array([len(text) for text in texts]), 1 << 20):
        shingle_sets = shingles.compute_shingle_sets(
            pa.array(texts[chunk], pa.binary()), 5
        )
        for row, shingle_set in enumerate(shingle_sets, chunk.start):
            hash_pairs = (
                shingles.compute_minhashes(shingle_set, multipliers)
                .reshape(-1, 2)
                .tolist()
            )
            bands = {(is_toxic[row], *pair) for pair in hash_pairs}
            if seen_bands.isdisjoint(bands):
                unique_rows.append(row)
            seen_bands |= bands
    return unique_rows


def _initial_log_ratios(
    words: np.ndarray, toxic_rates: np.ndarray, clean_rates: np.ndarray
) -> np.ndarray:
    """Return each subsequence's log ratio of toxic to weighted clean frequency, floored at 0."""
    toxic_counts, clean_counts = np.ones((2, string_kernel.NUM_FEATURES))
    for chunk, (rows, features, _) in string_kernel.iter_vector_chunks(words):
        np.add.at(toxic_counts, features, toxic_rates[chunk][rows].astype(float))
        np.add.at(clean_counts, features, 3 * clean_rates[chunk][rows])
    return np.log(np.maximum(toxic_counts / clean_counts, 1))


def _fit_platt_scaling(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a class-balanced logistic model on smoothed labels; return its loss and coefficients."""
    class_sizes = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    targets = np.where(is_toxic, class_sizes + 1, 1) / (class_sizes + 2)
    ridge = 1e-3 * np.eye(features.shape[1])
    coefficients = np.zeros(len(ridge))
    step = np.ones(len(ridge))
    # Using an upper bound on the Hessian guarantees that every step decreases the loss.
    inv_hessian_bound = np.linalg.inv(features.T / class_sizes @ features / 4 + ridge)
    while np.abs(step).max() > 1e-5:
        step = inv_hessian_bound @ (
            features.T @ ((targets - _sigmoid(features @ coefficients)) / class_sizes)
            - ridge @ coefficients
        )
        coefficients += step
    logits = features @ coefficients
    return (
        float(((np.logaddexp(0, logits) - targets * logits) / class_sizes).sum()),
        coefficients,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _find_max_margin_words(
    margins: np.ndarray, word_ids: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of the non-empty groups and of the highest-margin word in each."""
    sort_order = np.argsort(margins, kind="stable")
    ranks = np.argsort(sort_order)
    max_ranks = np.full(group_ids.max(initial=-1) + 1, -1)
    np.maximum.at(max_ranks, group_ids, ranks[word_ids])
    nonempty_ids = np.flatnonzero(max_ranks >= 0)
    return nonempty_ids, sort_order[max_ranks[nonempty_ids]]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts, returning the vocabulary and each token's word ID and text ID.

    Words are lower-cased and stripped to letters and digits, which normalizes obfuscations such as
    ``i.d.i.o.t``. A run of single letters is also emitted as one word, and an overlong word is
    split into overlapping segments.
    """
    tokens, word_ids, text_ids = arrays.split_words(texts)
    decoded = [token.decode(errors="ignore") for token in arrays.as_objects(tokens)]
    lowered = pc.utf8_lower(pa.array(decoded, pa.string()))
    normalized = pc.replace_substring_regex(
        lowered, r"[^\pL\pN]", ""
    ).dictionary_encode()
    words = arrays.as_objects(normalized.dictionary)
    word_ids = normalized.indices.to_numpy()[word_ids]
    word_lengths = pc.utf8_length(normalized.dictionary).to_numpy()
    token_lengths = word_lengths[word_ids]

    extra_words = [
        (text_ids[i], words[word_ids[i]])
        for i in np.flatnonzero(token_lengths > MAX_WORD_LENGTH)
    ]
    letter_positions = np.flatnonzero(token_lengths == 1)
    run_starts = arrays.find_run_starts(
        letter_positions - np.arange(len(letter_positions)) + text_ids[letter_positions]
    )
    run_lengths = np.diff(run_starts, append=len(letter_positions))
    is_spelled_out = run_lengths >= MIN_SPELLED_LETTERS
    for run_start, run_length in zip(
        letter_positions[run_starts[is_spelled_out]],
        run_lengths[is_spelled_out],
        strict=True,
    ):
        extra_words.append(
            (
                text_ids[run_start],
                "".join(words[word_ids[run_start : run_start + run_length]]),
            )
        )
    stride = MAX_WORD_LENGTH // 2
    segments = [
        (text_id, word[start : start + MAX_WORD_LENGTH])
        for text_id, word in extra_words
        for start in range(0, max(len(word) - stride, 1), stride)
    ]

    valid_mask = (token_lengths > 0) & (token_lengths <= MAX_WORD_LENGTH)
    words[word_lengths > MAX_WORD_LENGTH] = ""
    return (
        np.concatenate([words, np.array([word for _, word in segments], object)]),
        np.concatenate([word_ids[valid_mask], len(words) + np.arange(len(segments))]),
        np.concatenate(
            [
                text_ids[valid_mask],
                np.array([text_id for text_id, _ in segments], np.int64),
            ]
        ),
    )
