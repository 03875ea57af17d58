import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderlens.llm import queries, suffix_dedup
from tests.llm import corpora


def brute_force_suffix_dedup(texts, width):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                mask[start : start + width] = b"\x01" * width
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\x01+", mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(b for b, is_removed in zip(data, mask) if not is_removed),
        )
    return results


def run_suffix_dedup(docs_df, width, **kwargs):
    rows = corpora.collect_by_id(
        suffix_dedup.remove_duplicate_substrings(docs_df, width, **kwargs)
    )
    return {
        k: (row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for k, row in rows.items()
    }


@pytest.mark.parametrize("width", [1, 9, 50])
def test_removed_bytes_match_brute_force(spark, width):
    texts = corpora.generate_corpus()
    docs_df = corpora.make_documents_df(
        spark, corpora.add_duplicate_and_null_ids(texts)
    )
    assert run_suffix_dedup(docs_df, width) == brute_force_suffix_dedup(texts, width)


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_suffix_dedup(corpora.load_sample_texts(sample_dir), 50)
    assert corpora.collect_by_id(queries.repeated_passages(spark, sample_dir)) == {
        doc_id: (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (n_bytes, spans, deduped) in expected.items()
    }


def test_multiple_passes_and_hot_anchors_do_not_change_result(spark):
    texts = corpora.generate_corpus(seed=1)
    docs_df = corpora.make_documents_df(spark, texts)
    bytes_df = suffix_dedup.select_document_bytes(docs_df)
    assert len(suffix_dedup._find_hot_anchors(bytes_df, 50, bucket_bytes=400))
    assert run_suffix_dedup(
        docs_df, 50, bucket_bytes=400, fan_out=8
    ) == brute_force_suffix_dedup(texts, 50)


def test_finds_duplicates_across_chunk_boundaries(spark):
    long_text = corpora.random_prose(random.Random(2), 100_000)
    boundary = len(
        long_text.encode()[: suffix_dedup.PIECE_BYTES].decode(errors="ignore")
    )
    texts = {
        1: long_text[boundary - 40 : boundary + 40],
        2: long_text,
        3: long_text[:70] + "|" + long_text[boundary - 90 :],
    }
    assert run_suffix_dedup(
        corpora.make_documents_df(spark, texts), 50
    ) == brute_force_suffix_dedup(texts, 50)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "", 3: "short"}])
def test_handles_empty_table_and_short_texts(spark, texts):
    assert run_suffix_dedup(
        corpora.make_documents_df(spark, texts), 50
    ) == brute_force_suffix_dedup(texts, 50)


@given(st.text("ab\x00", max_size=120), st.integers(1, 20))
def test_find_tied_suffixes_returns_sorted_duplicate_windows(text, depth):
    data = text.encode()
    starts = np.arange(max(len(text) - depth + 1, 0))
    suffixes, groups = suffix_dedup.find_tied_suffixes(
        np.frombuffer(data, np.uint8), starts, depth
    )
    windows = [data[start : start + depth] for start in starts]
    duplicates = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[start] for start in suffixes] == duplicates
    assert groups.tolist() == [
        sorted(set(duplicates)).index(window) for window in duplicates
    ]
