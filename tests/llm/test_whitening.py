import math
from dataclasses import astuple
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlens.llm import queries, queries_sql, whitening
from orderlens.llm.whitening import QuantizationGrid
from tests.support import assert_rows, run_sql

GRID = QuantizationGrid(64, 1_000_000)
INVALID_VECTORS = [None, [1.0, None, 2.0], [math.nan] * 40, [0.0] * 50 + [-math.inf]]


def table(vectors, ids=None):
    columns = {
        "vec_id": pa.array(ids or range(len(vectors)), pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    conflicting_columns = ("n", "whitened", "deviation", "place", "total", "pos", "col")
    return pa.table(
        columns
        | dict.fromkeys(
            conflicting_columns, pa.array(["x"] * len(vectors), pa.string())
        )
    )


def make_vectors_df(spark, vectors, ids=None, partitions=3):
    return spark.createDataFrame(table(vectors, ids)).repartition(partitions)


def random_correlated_vectors(num_rows, width, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(num_rows, width)) @ rng.normal(size=(width, width))


def centre_exactly(vectors):
    """Return ``n * (x - mean)`` for each quantized vector, using exact Python integers."""
    quantized = np.array(
        [[math.floor(64 * x) + 1_000_000 for x in row] for row in vectors], object
    )
    return len(quantized) * quantized - quantized.sum(axis=0)


@pytest.mark.parametrize(("spread", "shift"), [(1, 0), (1, 1e13), (1e9, 0)])
def test_covariance_is_bit_exact(spark, spread, shift):
    vectors = (random_correlated_vectors(1500, 5) * spread + shift).tolist()
    centred = centre_exactly(vectors)
    expected = [
        [float(Fraction(total, 1500**3)) for total in row]
        for row in centred.T @ centred
    ]
    for partitions in (1, 7):
        model = whitening.fit_whitening(
            make_vectors_df(spark, vectors, partitions=partitions), 5, GRID
        )
        assert model.covariance.tolist() == expected
    assert model.centre.sums[0] == sum(
        math.floor(64 * row[0]) + 1_000_000 for row in vectors
    )
    actual_df = whitening.whiten(make_vectors_df(spark, vectors), model).select(
        "vec_id", "deviation"
    )
    assert sorted(actual_df.collect()) == list(
        enumerate((centred * centred).sum(axis=1))
    )


@pytest.mark.parametrize(
    ("n", "width", "tasks"), [(8000, 64, 2), (10**6, 1024, 16), (10**9, 8, 50)]
)
def test_resize_partitions_keeps_parallelism_for_wide_vectors(spark, n, width, tasks):
    centroid = whitening.Centroid(GRID, n, *np.zeros((2, width), np.int64))
    resized_df = whitening._resize_partitions(spark.range(0, 50, 1, 50), centroid)
    assert resized_df.selectExpr("spark_partition_id()").distinct().count() == tasks


def test_query_matches_numpy_svd(spark, tmp_path):
    vectors = random_correlated_vectors(200, 40).tolist()
    vectors += vectors[:1] * 100
    pq.write_table(table(vectors + INVALID_VECTORS), tmp_path / "embeddings.parquet")
    actual = queries.whitened_embeddings(spark, str(tmp_path)).toArrow()
    actual = actual.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    columns = {
        name: actual[name].to_numpy().reshape(300, 32) for name in actual.column_names
    }

    centred = centre_exactly(vectors)
    left_vectors, singular_values, _ = np.linalg.svd(
        centred.astype(float), full_matrices=False
    )
    expected = left_vectors[:, :32] * math.sqrt(300)
    expected *= np.sign((expected * columns["whitened"]).sum(axis=0))
    assert (columns["vec_id"].T == np.arange(300)).all() and (columns["n"] == 300).all()
    assert (columns["component"] == np.arange(1, 33)).all()
    assert (columns["deviation"].T == (centred * centred).sum(axis=1)).all()
    assert np.allclose(columns["whitened"], expected, atol=1e-9)
    assert np.allclose(
        columns["explained"],
        singular_values[:32] ** 2 / (singular_values**2).sum(),
        rtol=1e-10,
    )
    assert len(np.unique(columns["identity_error"])) == 1
    assert 0 < columns["identity_error"][0, 0] < 1e-10


def test_deviations_match_reference_sql(spark, sample_dir):
    actual_df = queries.whitened_embeddings(spark, sample_dir).filter("component = 32")
    expected = run_sql(sample_dir, queries_sql.EMBEDDING_DEVIATIONS)
    assert_rows(actual_df.select(expected.column_names), expected)


def test_identity_error_detects_distribution_drift(spark):
    vectors = random_correlated_vectors(300, 4)
    model = whitening.fit_whitening(make_vectors_df(spark, vectors.tolist()))
    drifted_df = make_vectors_df(spark, (2 * vectors + 5).tolist())
    assert whitening.identity_error(drifted_df, model) == pytest.approx(3, abs=1e-3)


def test_keeps_duplicate_and_null_ids_and_zero_pads_short_vectors(spark):
    vectors_df = make_vectors_df(
        spark, [[1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [4.0], []], ids=[7, 7, None, 8]
    )
    model = whitening.fit_whitening(vectors_df, 32, QuantizationGrid(1))
    assert (model.centre.n, model.centre.sums, len(model.eigenvalues)) == (
        4,
        [6, 4, 6],
        2,
    )
    actual_df = whitening.whiten(vectors_df, model).select("vec_id", "deviation")
    assert_rows(actual_df, [(7, 56), (7, 56), (None, 152), (8, 88)])
    assert whitening.identity_error(vectors_df, model) < 1e-12


@pytest.mark.parametrize(
    ("fitted_on", "expected"), [([[0.0], [2.0]], (0, [2.0], 52)), ([], (0, [], 0))]
)
def test_whiten_accepts_vectors_longer_than_training_vectors(
    spark, fitted_on, expected
):
    model = whitening.fit_whitening(
        make_vectors_df(spark, fitted_on), grid=QuantizationGrid(1)
    )
    assert whitening.whiten(make_vectors_df(spark, [[3.0, 3.0]]), model).collect() == [
        expected
    ]


@pytest.mark.parametrize("vectors", [random_correlated_vectors(50, 6).tolist(), []])
def test_model_save_load_round_trip_is_exact(spark, tmp_path, vectors):
    model = whitening.fit_whitening(make_vectors_df(spark, vectors), 4, GRID)
    model.save(spark, str(tmp_path / "fit"))
    loaded = whitening.WhiteningModel.load(spark, str(tmp_path / "fit"))
    np.testing.assert_equal(astuple(loaded), astuple(model))


@pytest.mark.parametrize("components", [5, 2])
def test_reconstruction_error_equals_discarded_variance(spark, components):
    vectors = np.floor(64 * (random_correlated_vectors(200, 5) + 9)) / 64
    vectors_df = make_vectors_df(spark, vectors.tolist() + INVALID_VECTORS)
    model = whitening.fit_whitening(vectors_df, components, GRID)
    reconstructed_df = whitening.unwhiten(whitening.whiten(vectors_df, model), model)
    errors = (
        np.array([row.embedding for row in sorted(reconstructed_df.collect())])
        - vectors
    )
    discarded_variance = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[
        :-components
    ].sum()
    assert (errors**2).sum(axis=1).mean() == pytest.approx(
        discarded_variance, abs=1e-20, rel=1e-9
    )


def test_unwhiten_handles_short_long_and_invalid_vectors(spark):
    model = whitening.fit_whitening(
        make_vectors_df(spark, [[0.0], [4.0]]), grid=QuantizationGrid(1)
    )
    whitened_df = make_vectors_df(spark, [[], [1.0, 9.0], *INVALID_VECTORS]).selectExpr(
        "vec_id", "embedding AS whitened"
    )
    assert sorted(whitening.unwhiten(whitened_df, model).collect()) == [
        (0, [2.0]),
        (1, [4.0]),
    ]


def test_repeated_eigenvalues_still_yield_identity_covariance(spark):
    vectors_df = make_vectors_df(spark, [*np.eye(4).tolist(), *(-np.eye(4)).tolist()])
    model = whitening.fit_whitening(vectors_df, 3)
    assert (
        model.explained == [0.25] * 3
        and whitening.identity_error(vectors_df, model) < 1e-12
    )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[]], [[0.5, 0.25]] * 3])
def test_zero_variance_input_yields_no_components(spark, tmp_path, vectors):
    pq.write_table(table(vectors), tmp_path / "embeddings.parquet")
    actual_df = queries.whitened_embeddings(spark, str(tmp_path))
    assert actual_df.collect() == [] and len(actual_df.columns) == 7
