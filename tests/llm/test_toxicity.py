import math
import random
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import phrase_kernel, queries, string_kernel, toxicity
from tests.llm import corpora

# All sentences and insults are synthetic test data.
INSULTS = ["idiot", "moron", "dimwit", "scoundrel"]
TOXIC_PHRASE = "go kick rocks"


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(0), {}
    for doc_id in range(400):
        sentence = corpora.words(rng, 12)
        if doc_id < 80:
            sentence[rng.randrange(12)] = rng.choice(INSULTS)
        texts[doc_id] = " ".join(sentence) + "."
    labels = [(doc_id, int(doc_id < 80)) for doc_id in texts]
    labels += [(0, 0), (90, None), (None, 1), (999, 1)]
    return toxicity.fit_toxicity(
        corpora.make_documents_df(spark, texts), make_labels_df(spark, labels)
    )


def score_texts(spark, model, texts):
    docs_df = corpora.make_documents_df(spark, list(enumerate(texts)))
    rows = corpora.collect_by_id(toxicity.score_toxicity(docs_df, model))
    return [rows[doc_id].score for doc_id in range(len(texts))]


@cache
def counted(word):
    padded, counts = f"<{word}>", Counter()
    for order in string_kernel.NGRAM_ORDERS:
        for indices in combinations(range(len(padded)), order):
            num_skips = indices[-1] - indices[0] + 1 - order
            if num_skips <= string_kernel.MAX_SKIPS:
                counts["".join(padded[i] for i in indices)] += (
                    string_kernel.DECAY**num_skips
                )
    norm = math.hypot(*counts.values())
    return Counter({ngram: count / norm for ngram, count in counts.items()})


def plain_kernel(a, b):
    return (
        1
        if a == b
        else sum(weight * counted(b)[ngram] for ngram, weight in counted(a).items())
    )


def test_string_kernel_counts_gapped_subsequences():
    words = np.array(["idiot", "idiiot", "a", "aaaaaa", "tennis", "漢字字"], object)
    expected = [[plain_kernel(a, b) for b in words] for a in words]
    assert string_kernel.kernel(words, words) == pytest.approx(np.array(expected))


def random_sentence(rng, *phrase_parts):
    """Return random text with the ``TOXIC_PHRASE`` words scattered and ``phrase_parts`` inserted contiguously."""
    words = corpora.words(rng, 12)
    for index, word in zip(
        (1, 6, 11), rng.sample(TOXIC_PHRASE.split(), 3), strict=True
    ):
        words[index] = word
    words.insert(rng.randrange(12), " ".join(phrase_parts))
    return " ".join(words).encode()


@pytest.fixture(
    scope="module",
    params=[[TOXIC_PHRASE], [TOXIC_PHRASE, "idiot"]],
    ids=["alone", "mixed"],
)
def phrase_model(request):
    rng = random.Random(4)
    texts = [random_sentence(rng, rng.choice(request.param)) for _ in range(150)]
    texts += [random_sentence(rng) for _ in range(450)]
    return toxicity.fit_on_texts(texts, np.arange(600) < 150, toxicity.TrainingConfig())


@pytest.mark.parametrize(
    "insult", [TOXIC_PHRASE, "Go, kiick ro-cks!", "go kick some rocks"]
)
def test_detects_toxic_phrase_of_benign_words_in_unseen_sentences(phrase_model, insult):
    rng = random.Random(5)
    texts = [
        *(random_sentence(rng, insult) for _ in range(200)),
        *(random_sentence(rng) for _ in range(200)),
    ]
    scores, _ = phrase_model.score(pa.array(texts))
    assert scores[:200].min() >= 0.7 > scores[200:].max()


def test_scores_match_brute_force_window_scan(phrase_model):
    rng = random.Random(6)
    classifier = phrase_model.phrases
    texts = [
        random_sentence(rng, *parts)
        for parts in ([], [TOXIC_PHRASE], ["go kicks a rock"], ["idiiot", "x"])
    ]
    for text, score in zip(texts, phrase_model.score(pa.array(texts))[0], strict=True):
        words = text.decode().split()
        margins = (
            string_kernel.project(np.array(words), phrase_model.weights)
            + phrase_model.bias
        )
        margins = margins.tolist()
        for pattern in phrase_kernel.WINDOW_PATTERNS:
            for start in range(len(words) - pattern[-1]):
                window = [*(words[start + offset] for offset in pattern), ""]
                similarities = [
                    math.prod(map(plain_kernel, window, landmark))
                    for landmark in classifier.landmarks
                ]
                if (
                    margin := classifier.weights @ similarities + classifier.bias
                ) > toxicity.CLEAN_MARGIN:
                    margins.append(margin)
        soft_count = sum(
            1 / (1 + math.exp(-6 * margin)) for margin in margins if margin > -0.5
        )
        count_cap, fraction_cap = phrase_model.enough
        features = (
            max(*margins, -1.5),
            min(soft_count / min(count_cap, fraction_cap * len(words)), 1),
            1,
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(-phrase_model.curve @ features)), abs=1e-4
        )


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "IDIOT!",
        "i.d.i.o.t",
        "i d i o t",
        "idiiot",
        "dim-wit",
        "mo*ron",
        "scoxundrel",
    ]
    assert (
        min(score_texts(spark, model, [f"bake {insult} rate" for insult in obfuscated]))
        >= 0.7
    )


def test_detects_insult_at_end_of_very_long_text(spark, model):
    long_text = corpora.random_prose(random.Random(1), 200_000)
    clean_score, toxic_score = score_texts(
        spark, model, [long_text, long_text + " moron, idiot"]
    )
    assert clean_score < 0.5 and toxic_score >= 0.7


def test_edge_case_documents_get_one_low_score_each(spark, model):
    texts = corpora.generate_corpus() | {10**6: "z" * 100_000}
    docs_df = corpora.make_documents_df(
        spark, corpora.add_duplicate_and_null_ids(texts)
    )
    rows = corpora.collect_by_id(toxicity.score_toxicity(docs_df, model))
    assert rows.keys() == texts.keys() and all(
        0 <= row.score < 0.7 for row in rows.values()
    )
    assert {rows[k][1:] for k, text in texts.items() if not text} == {(0.0, None)}
    assert (
        toxicity.score_toxicity(corpora.make_documents_df(spark, {}), model).collect()
        == []
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 0)], [(1, 0), (3, 1)]])
def test_model_scores_zero_when_trained_without_both_classes(spark, labels):
    docs_df = corpora.make_documents_df(spark, {1: "you idiot", 2: "good day", 3: None})
    empty_model = toxicity.fit_toxicity(docs_df, make_labels_df(spark, labels))
    assert score_texts(spark, empty_model, ["you idiot", ""]) == [0, 0]


def test_holdout_predictions_are_accurate_without_label_leakage(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    predictions = corpora.collect_by_id(queries.toxicity_scores(spark, sample_dir))
    labeled_predictions = [
        (predictions[row.doc_id], row.toxic) for row in labels_df.collect()
    ]
    confusion = Counter(
        (row.predicted, label) for row, label in labeled_predictions if row.held_out
    )
    assert confusion[1, 1] >= 0.7 * (confusion[1, 1] + confusion[0, 1])
    assert confusion[1, 0] <= 0.02 * confusion[0, 0]
    train_only_predictions_df = queries.classify_toxicity(
        docs_df, labels_df.filter(~queries.held_out())
    )
    assert corpora.collect_by_id(train_only_predictions_df) == predictions
