import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit

from orderlens.llm import fill_in_middle, piece_table, queries, queries_sql
from orderlens.llm.fill_in_middle import FimConfig
from tests.llm import corpora
from tests.support import assert_rows, run_sql


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_fill_in_middle(doc_id, text):
    """Return the expected text length, FIM form, prefix length, middle length and output."""
    draws = [
        int(digest(f"1:{doc_id}")[offset : offset + 8], 16)
        for offset in range(0, 32, 8)
    ]
    start, end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    if (
        not text
        or any(sentinel in text for sentinel in ("<P>", "<S>", "<M>"))
        or draws[2] % 100 >= 90
    ):
        return len(text), "plain", None, None, text
    if draws[3] % 100 < 20:
        return (
            len(text),
            "spm",
            start,
            end - start,
            f"<S>{text[end:]}<P>{text[:start]}<M>{text[start:end]}",
        )
    return (
        len(text),
        "psm",
        start,
        end - start,
        f"<P>{text[:start]}<S>{text[end:]}<M>{text[start:end]}",
    )


@pytest.fixture(scope="module")
def texts():
    """Return the base corpus plus sentinel fragments, multi-byte characters and one very long text."""
    rng = random.Random(0)
    fragments = [
        "".join(rng.choices("<<>>PSMé漢😀́", k=rng.randint(1, 12))) for _ in range(600)
    ]
    return corpora.generate_corpus() | dict(
        enumerate([*fragments, "é😀 x" * 10**6], start=20_000)
    )


def test_query_matches_reference_implementation(spark, tmp_path, texts):
    data_dir = corpora.write_documents(
        spark, tmp_path, corpora.add_duplicate_and_null_ids(texts)
    )
    expected = {}
    for doc_id, text in texts.items():
        *metadata, output = reference_fill_in_middle(doc_id, text or "")
        expected[doc_id] = (doc_id, *metadata, digest(output), digest(text or ""))
    assert {row[2] for row in expected.values()} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in expected.values())
    assert (
        corpora.collect_by_id(queries.infilling_examples(spark, data_dir)) == expected
    )


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.infilling_examples(spark, sample_dir).toArrow()
    expected = run_sql(sample_dir, queries_sql.INFILLING_EXAMPLES)
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)


@pytest.mark.parametrize(
    "infilling", [FimConfig(), FimConfig(100, 50, 7, ("⟨a⟩", "⟨mid⟩", "⟨⟩"))]
)
def test_invert_fim_restores_text_from_output_and_form(spark, texts, infilling):
    examples_df = fill_in_middle.apply_fim(
        corpora.make_documents_df(spark, texts), infilling
    )
    examples_df = examples_df.select(
        "doc_id", "output", "form", lit(0).alias("restored_pieces")
    )
    actual = corpora.collect_by_id(fill_in_middle.invert_fim(examples_df, infilling))
    assert {k: row.restored for k, row in actual.items()} == {
        k: text or "" for k, text in texts.items()
    }
    if infilling == FimConfig():
        assert all(
            row.output == reference_fill_in_middle(k, row.restored)[-1]
            for k, row in actual.items()
        )


def test_round_trip_preserves_invalid_utf8(spark):
    docs_df = spark.range(40).selectExpr(
        "id AS doc_id", "CAST(X'61FF62C3E6BC63F09F' AS STRING) text"
    )
    restored_df = fill_in_middle.invert_fim(fill_in_middle.apply_fim(docs_df))
    assert restored_df.filter("hex(restored) = hex(text)").count() == 40


def test_piece_table_splits_and_permutes_descriptors_without_text(spark):
    text, order = lit("abcdef"), (2, 0, 3, 1)
    pieces = piece_table.split_pieces(piece_table.from_text(text), lit([1, 4, 4]))
    permuted = piece_table.permute(pieces, order)
    restored = piece_table.permute(permuted, piece_table.invert_permutation(order))
    row = (
        spark.range(1)
        .select(pieces, restored, piece_table.render(permuted, text))
        .first()
    )
    assert (
        row[0] == row[1] == [(0, 0, 1), (0, 1, 3), (0, 4, 0), (0, 4, 2)]
        and row[2] == "aefbcd"
    )


def test_handles_null_examples_and_empty_table(spark, tmp_path):
    examples_df = spark.createDataFrame(
        [(None, "psm"), ("<P>", None)], "output string, form string"
    )
    assert_rows(
        fill_in_middle.invert_fim(examples_df).select("restored"), [(None,), ("<P>",)]
    )
    assert (
        queries.infilling_examples(
            spark, corpora.write_documents(spark, tmp_path, {})
        ).collect()
        == []
    )


def test_invert_fim_returns_null_for_malformed_output(spark):
    # Synthetic examples, most of them deliberately malformed.
    cases = [
        ("<P>a<S>c<M>b", "psm", "abc"),
        ("<S><P><M>", "spm", ""),
        ("<P>a<S>c<M>b<M>", "psm", "ab<M>c"),
        ("<P>a<S>c<M>b", "spm", None),
        ("<P>a<M>b<S>c", "psm", None),
        ("x<P>a<S>c<M>b", "psm", None),
        ("<P>a<S>c<M>b", "mps", None),
        *(("<P>a<S>c<M>"[:end], "psm", None) for end in range(11)),
        (None, "plain", None),
        ("é", "plain", "é"),
    ]
    examples_df = spark.createDataFrame(
        cases, "output string, form string, restored string"
    )
    restored_hash = piece_table.sha256(col("restored_pieces"), col("output"))
    actual_df = fill_in_middle.invert_fim(examples_df.coalesce(1)).select(
        *examples_df.columns, restored_hash
    )
    assert_rows(
        actual_df,
        [(*case, None if case[2] is None else digest(case[2])) for case in cases],
    )


@pytest.mark.parametrize(
    "sentinels", [("<a>", "<a>", "b"), ("|a|", "b", "c"), ("", "a", "b")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="told apart"):
        FimConfig(sentinels=sentinels)
