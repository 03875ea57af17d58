import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import corpus, near_dedup, tiles
from orderlens.llm.components import connected_components
from orderlens.llm.near_dedup import SimilarityConfig
from orderlens.scratch import Scratch
from tests.llm import corpora

SIMILARITY_CONFIGS = {
    "one block": SimilarityConfig(),
    "pairs of blocks": SimilarityConfig(block_shingles=700, crowded_blocks=1000),
    "prefixes": SimilarityConfig(block_shingles=1500, crowded_blocks=0),
    "some blocks empty": SimilarityConfig(block_shingles=1, crowded_blocks=0),
}


def brute_force_near_dedup(texts, threshold_pct=75):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for (id_a, set_a), (id_b, set_b) in combinations(shingles.items(), 2):
        if set_a and 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b):
            low, high = sorted([cluster_ids[id_a], cluster_ids[id_b]])
            cluster_ids = {
                k: low if root == high else root for k, root in cluster_ids.items()
            }
    return {
        k: (k, len(shingles[k]), cluster_ids[k], cluster_ids[k] == k) for k in shingles
    }


def borderline_texts():
    """Return a similarity chain, pairs at and just below the threshold, and short texts that mostly overlap."""
    rng = random.Random(5)
    tokens = [f"w{i}" for i in range(400)]
    texts = [" ".join(tokens[start : start + 104]) for start in range(0, 280, 14)]
    for prefix, num_extra in ("on", 25), ("off", 26):
        tokens = [f"{prefix}{i}" for i in range(79 + num_extra)]
        texts += [" ".join(tokens[:79]), " ".join(tokens)]
    passage = corpora.words(rng, 60)
    texts += [
        " ".join(passage + corpora.words(rng, rng.randint(7, 30))) for _ in range(80)
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=20_000))


@pytest.mark.parametrize(
    "similarity", SIMILARITY_CONFIGS.values(), ids=SIMILARITY_CONFIGS
)
def test_clusters_match_brute_force(spark, similarity):
    texts = corpora.generate_corpus() | borderline_texts()
    docs_df = corpora.make_documents_df(
        spark, corpora.add_duplicate_and_null_ids(texts)
    )
    actual_df = near_dedup.cluster_near_duplicates(docs_df, similarity)
    assert corpora.collect_by_id(actual_df) == brute_force_near_dedup(texts)


def test_links_outliers_of_large_cluster_across_blocks(spark):
    """Each outlier is too dissimilar to match the cluster's base text, but is close to one member."""
    rng = random.Random(2)
    base_text = " ".join(f"w{i}" for i in range(150))
    members = [corpora.apply_random_edits(rng, base_text, 3) for _ in range(120)]
    outliers = [
        corpora.apply_random_edits(rng, text, rng.randint(3, 5))
        for text in members[:40]
    ]
    texts = dict(enumerate(rng.sample([base_text, *members, *outliers], 161)))
    expected = brute_force_near_dedup(texts)
    assert 1 < sum(is_kept for *_, is_kept in expected.values()) < len(outliers)
    docs_df = corpora.make_documents_df(spark, texts).repartition(7)
    actual_df = near_dedup.cluster_near_duplicates(
        docs_df, SIMILARITY_CONFIGS["prefixes"]
    )
    assert corpora.collect_by_id(actual_df) == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sets(st.integers(0, 24)), st.integers(0, 9))))
def test_spanning_edges_match_all_pairs_components_without_redundant_edges(members):
    members = [
        ({*range(-1, 16)} ^ toggled, label) for toggled, label in [(set(), 0), *members]
    ]
    sets, components = zip(*members, strict=True)

    def merge_components(edges):
        labels = list(components)
        for edge in edges:
            low, high = sorted(labels[node] for node in edge)
            labels = [low if label == high else label for label in labels]
        return labels

    pairs = combinations(range(len(sets)), 2)
    all_edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    arrays = [np.array(sorted(shingles)) for shingles in sets]
    spanning_edges = list(tiles.find_spanning_edges(arrays, components, 75))
    assert {tuple(sorted(edge)) for edge in spanning_edges} <= set(all_edges)
    assert merge_components(spanning_edges) == merge_components(all_edges)
    assert len(spanning_edges) == len(set(components)) - len(
        set(merge_components(spanning_edges))
    )


def test_intermediate_rows_scale_linearly_for_similar_texts_below_threshold(
    spark, monkeypatch
):
    """Every intermediate table is materialized, so the row count includes the tile assignments."""
    rng = random.Random(3)
    stored_dfs = []
    original_keep = Scratch.keep
    template = " ".join(f"w{i}" for i in range(200))
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda *args: stored_dfs.append(original_keep(*args)) or stored_dfs[-1],
    )
    monkeypatch.setattr(Scratch, "__exit__", lambda *args: None)

    def count_intermediate_rows(num_docs):
        stored_dfs.clear()
        texts = {
            doc_id: corpora.apply_random_edits(rng, template, 5)
            for doc_id in range(num_docs)
        }
        actual_df = near_dedup.cluster_near_duplicates(
            corpora.make_documents_df(spark, texts).repartition(211)
        )
        assert corpora.collect_by_id(actual_df) == brute_force_near_dedup(texts)
        return sum(df.count() for df in stored_dfs)

    assert count_intermediate_rows(600) < 2.4 * count_intermediate_rows(300)


def test_compares_very_long_texts_without_truncation(spark):
    rng = random.Random(1)
    prefix, suffix, other_suffix = (corpora.random_prose(rng, 70_000) for _ in range(3))
    texts = {
        1: prefix + suffix,
        2: prefix + other_suffix,
        3: "another opening " + prefix + suffix,
    }
    actual_df = near_dedup.cluster_near_duplicates(
        corpora.make_documents_df(spark, texts)
    )
    assert corpora.collect_by_id(actual_df) == brute_force_near_dedup(texts)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "", 3: " ", 4: " "}])
def test_handles_empty_table_and_blank_texts(spark, texts):
    actual_df = near_dedup.cluster_near_duplicates(
        corpora.make_documents_df(spark, texts)
    )
    assert corpora.collect_by_id(actual_df) == brute_force_near_dedup(texts)


@pytest.mark.parametrize("broadcast_values", [0, 10_000])
def test_connected_components_of_chain_and_star_graphs(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr(corpus, "BROADCAST_VALUES", broadcast_values)
    chain = random.Random(0).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(2000, leaf) for leaf in range(1000, 1100)]
    with Scratch(spark) as scratch:
        components_df = connected_components(
            spark.createDataFrame(edges, "high long, low long"), scratch
        )
        expected = [(k, 0) for k in range(1, 300)] + [
            (k, 1000) for k in [*range(1001, 1100), 2000]
        ]
        assert sorted(components_df.collect()) == expected


def test_false_negative_probability_at_threshold_is_negligible():
    assert SimilarityConfig().miss_probability() < 2e-6
