import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlens.llm import packing, queries, tokenizing
from tests.llm import corpora

TEXT_FRAGMENTS = [
    *"ab Z.,'s\n\r\t1é×Σ漢́  <|>-",
    "'ll",
    "<|endoftext|>",
    "  ",
    "µ",
    "ß",
]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizing.read_vocabulary(queries.WORD_VOCABULARY_FILE)


def make_reference_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 200)
    vocabulary = tokenizing.read_vocabulary(name)
    encoder = tokenizing.CachingEncoder(vocabulary)
    tokenize = make_reference_tokenizer(vocabulary)
    assert encoder._by_word

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            max_size=8,
        )
    )
    def check_encoding(texts):
        texts = [*texts, " ".join(tokenizing.LETTERS), tokenizing.LETTERS]
        ids, offsets = encoder.encode(
            pa.array([text.encode() for text in texts], pa.binary())
        )
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(tokenize, texts)
        )

    check_encoding()


@given(st.lists(st.integers(1, 12), max_size=40))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    gaps = {}
    for length, bin_id, offset in zip(
        lengths, *packing.pack_sum_of_squares(lengths, 12), strict=True
    ):
        costs = {
            k: sum_of_squares(gaps | {k: gap - length})
            for k, gap in gaps.items()
            if gap >= length
        }
        assert costs[bin_id] == min(costs.values()) if costs else bin_id not in gaps
        assert offset == 12 - gaps.get(bin_id, 12)
        gaps[bin_id] = 12 - offset - length


@pytest.mark.parametrize("shard_pieces", [20_000, 500])
def test_documents_round_trip_through_packed_sequences(spark, vocabulary, shard_pieces):
    texts = corpora.generate_corpus() | {
        10**6: corpora.random_prose(random.Random(1), 50_000)
    }
    texts |= {10**7: "1" * 127, 10**8: "1" * 128}
    docs_df = corpora.make_documents_df(
        spark, corpora.add_duplicate_and_null_ids(texts)
    )
    packed_df = packing.pack(
        packing.tokenize_and_chunk(docs_df, vocabulary, 128), 128, shard_pieces
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    tokenize = make_reference_tokenizer(vocabulary)
    for row in sorted(packed_df.drop("ids").collect()):
        assert row.start == len(restored[row.doc_id]) == 128 * row.piece
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert restored == {doc_id: [*tokenize(text), 0] for doc_id, text in texts.items()}
    num_tokens = sum(map(len, restored.values()))
    assert sum(map(len, sequences.values())) == 4 * num_tokens
    assert max(map(len, sequences.values())) == 4 * 128
    assert len(sequences) <= 1.01 * math.ceil(num_tokens / 128)


def test_sample_sequence_count_is_near_lower_bound(spark, sample_dir):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    lower_bound = math.ceil(sum(row.length for row in rows) / 2048)
    assert len({row.sequence_id for row in rows}) <= lower_bound + 1


def test_empty_table_produces_no_sequences(spark, vocabulary):
    assert (
        packing.pack(
            packing.tokenize_and_chunk(corpora.make_documents_df(spark, {}), vocabulary)
        ).collect()
        == []
    )


def test_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="1 to 12 tokens"):
        packing.pack_sum_of_squares([13], 12)


def test_query_matches_reference_tokenizer(spark, sample_dir, vocabulary):
    tokenize = make_reference_tokenizer(vocabulary)
    expected = []
    for doc_id, text in corpora.load_sample_texts(sample_dir).items():
        for chunk_index, ids in enumerate(batched([*tokenize(text), 0], 2048)):
            checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
            expected.append(
                (doc_id, chunk_index, 2048 * chunk_index, len(ids), checksum)
            )
    rows = queries.packed_sequences(spark, sample_dir).collect()
    sequence_lengths = Counter()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= 2048 - row.length
        sequence_lengths[row.sequence_id] += row.length


def test_pack_follows_given_order_and_deduplicates_chunks(spark):
    chunks_df = spark.range(600).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 11 + 1 AS length"
    )
    order_df = chunks_df.selectExpr("doc_id", "599 - doc_id AS position")
    rows = (
        packing.pack(chunks_df.union(chunks_df), 12, 100, order_df)
        .sort("sequence_id")
        .collect()
    )
    first_doc_ids = [row.doc_id for row in rows if row.offset == 0]
    assert len(rows) == 600 and first_doc_ids == sorted(first_doc_ids, reverse=True)
    assert [row.doc_id // 100 for row in rows] == [i // 100 for i in range(599, -1, -1)]
