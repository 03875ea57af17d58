import random

import duckdb
import pytest

import corpus_pipeline
from orderlens.llm import queries, queries_sql
from orderlens.llm.corpus import documents, materialize
from tests.llm import corpora


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.common_lines, queries_sql.COMMON_LINES),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.quality_verdicts, queries_sql.QUALITY_COUNTS),
    ],
    ids=["lines", "near duplicates", "quality"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, sql):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(sql)
    actual = query(spark, sample_dir).select(expected.columns).collect()
    assert sorted(actual) == sorted(expected.fetchall())


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write synthetic documents and labels, and return their directory.

    IDs 0-29 are toxic, 30-44 share a line, 45-49 are near duplicates, and 100 onward come from
    the overrepresented "hot" source.
    """
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: corpora.random_prose(rng, 120) for doc_id in range(300)}
    texts |= {doc_id: f"{texts[doc_id]} you idiot, you moron" for doc_id in range(30)}
    texts |= {doc_id: f"{texts[doc_id]}\nSubscribe" for doc_id in range(30, 45)}
    texts |= {
        doc_id: corpora.apply_random_edits(rng, texts[45], 1)
        for doc_id in range(46, 50)
    }
    texts |= {97: None, 98: "", 99: corpora.random_prose(rng, 30_000)}
    rows = corpora.add_duplicate_and_null_ids(texts)
    sources = ["hot" if (k or 0) >= 100 else ["a", None][(k or 0) % 2] for k, _ in rows]
    corpora.make_documents_df(spark, rows, source=sources).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(
        [(k, int(k < 30)) for k in texts], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, planted):
    docs_df, results = queries.read_table(spark, planted, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = stage(spark, docs_df, planted)
        assert name == "packing" or output_df.columns == list(corpus_pipeline.COLUMNS)
        docs_df = materialize(output_df)
        results[name] = {row.doc_id: row for row in docs_df.collect()}
    assert (
        results["toxicity"].keys()
        == results["line_dedup"].keys()
        == set(range(30, 300))
    )
    for row in results["line_dedup"].values():
        assert "Subscribe" not in row.text and row.n_chars == len(row.text)
    assert results["toxicity"].keys() - results["near_dedup"].keys() == {46, 47, 48, 49}
    dropped_ids = results["near_dedup"].keys() - results["mixing"].keys()
    assert min(dropped_ids) >= 100 and 100 < len(dropped_ids) < 130
    assert results["packing"].keys() == results["mixing"].keys()
    mixing_order = list(results["mixing"])
    first_doc_ids = [
        row.doc_id for row in docs_df.filter("offset = 0").sort("sequence_id").collect()
    ]
    assert first_doc_ids == sorted(first_doc_ids, key=mixing_order.index)
    assert sorted(corpus_pipeline.run(spark, planted).collect()) == sorted(
        docs_df.collect()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_cases_in_isolation(spark, planted, name, stage):
    """Cover null, empty and very long texts, duplicate and null IDs, and conflicting column names."""
    long_text = corpora.random_prose(random.Random(1), 30_000)
    texts = dict(
        enumerate([None, "", " ", long_text, "one", "two words", None, "", "last"])
    )
    rows = stage(
        spark,
        corpora.make_documents_df(spark, corpora.add_duplicate_and_null_ids(texts)),
        planted,
    ).collect()
    if name == "packing":
        assert sorted(row.doc_id for row in rows if row.piece == 0) == list(texts)
        assert [row.length for row in rows if not texts[row.doc_id]] == [1] * 4
    else:
        actual = sorted((row.doc_id, row.text or "") for row in rows)
        assert actual == [(doc_id, text or "") for doc_id, text in texts.items()]


def test_id_validation_runs_once_but_reruns_on_derived_dataframes(spark):
    validated_df = documents(
        corpora.make_documents_df(spark, [(1, "a"), (1, "b"), (None, "c")]),
        "text",
        "source",
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            type(validated_df),
            "count",
            lambda df: pytest.fail("The ids were read again."),
        )
        reused_df = documents(validated_df, "text")
    assert (
        reused_df.collect()
        == documents(validated_df.union(validated_df), "text").collect()
        == [(1, "b")]
    )


def test_all_stages_handle_empty_table(spark, planted):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, corpora.make_documents_df(spark, {}), planted).collect() == []
        )
