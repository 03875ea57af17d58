import random
from collections import Counter

import pytest
from pyspark.sql.functions import raise_error

from orderlens.llm import queries, token_totals
from orderlens.llm.token_totals import (
    TokenTotalsStore,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from orderlens.llm.tokenizing import read_vocabulary
from tests.llm import corpora
from tests.llm.test_packing import make_reference_tokenizer


@pytest.fixture
def totals(spark, tmp_path):
    return TokenTotalsStore(spark, str(tmp_path / "totals"))


def counts(spark, rows):
    schema = "source string, lang string, tokenizer string, n_tokens long"
    return spark.createDataFrame(rows, schema)


def test_incremental_totals_match_full_recompute_after_each_batch(spark, totals):
    rng, current_rows = random.Random(0), []

    def generate_rows(num_rows):
        choices = ["web", None], ["en", "de", None], ["v1", "v2"], range(50)
        return [tuple(map(rng.choice, choices)) for _ in range(num_rows)]

    for batch_id in range(4):
        rng.shuffle(current_rows)
        deleted = current_rows[:10]
        before = current_rows[10:20]
        inserted = generate_rows(30)
        after = generate_rows(len(before))
        current_rows = current_rows[20:] + inserted + after
        deltas = insert_deltas(counts(spark, inserted)), delete_deltas(
            counts(spark, deleted)
        )
        deltas += (update_deltas(counts(spark, before), counts(spark, after)),)
        assert totals.commit(batch_id, *deltas) and not totals.commit(batch_id, *deltas)
        groups = Counter(row[:3] for row in current_rows)
        expected = {
            (*k, n, sum(row[3] for row in current_rows if row[:3] == k))
            for k, n in groups.items()
        }
        assert set(totals.read().collect()) == expected
    assert not totals.commit(0, insert_deltas(counts(spark, generate_rows(3))))
    assert totals.batches() == ["0", "1", "2", "3"]


def test_failed_or_invalid_batch_leaves_totals_unchanged(spark, totals):
    counts_df = counts(spark, [("web", "en", "v1", 5)])
    totals.commit("first", insert_deltas(counts_df))
    failing_df = insert_deltas(counts_df).filter(raise_error("stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        totals.commit("second", failing_df)
    with pytest.raises(ValueError, match="never added"):
        totals.commit("second", delete_deltas(counts_df), delete_deltas(counts_df))
    assert totals.read().collect() == [("web", "en", "v1", 1, 5)]
    assert (
        totals.commit("second", delete_deltas(counts_df))
        and totals.read().collect() == []
    )
    with pytest.raises(ValueError, match="batch id"):
        totals.commit("../third")


def test_edge_case_documents_are_counted_once(spark, totals):
    vocabulary = read_vocabulary(queries.WORD_VOCABULARY_FILE)
    texts = corpora.generate_corpus() | {
        10**6: corpora.random_prose(random.Random(1), 100_000)
    }
    for batch_id, rows in ("none", {}), (
        "all",
        corpora.add_duplicate_and_null_ids(texts),
    ):
        counts_df = token_totals.compute_token_counts(
            corpora.make_documents_df(spark, rows), vocabulary, "v1"
        )
        assert totals.commit(batch_id, insert_deltas(counts_df))
    num_tokens = sum(
        map(len, map(make_reference_tokenizer(vocabulary), texts.values()))
    )
    assert totals.read().collect() == [(None, None, "v1", len(texts), num_tokens)]
