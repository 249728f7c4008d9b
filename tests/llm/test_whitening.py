"""Whitening matches NumPy where double precision is sufficient and stays exact where it is not."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tastegrid.llm.jobs import read_table, whitened_embeddings
from tastegrid.llm.kernels import spectrum
from tastegrid.llm.whitening import Whitening, WhiteningModel
from tastegrid.sources.workspace import Workspace
from tests.checks import physical_plan
from tests.llm.corpus import CLASHING_COLUMNS, with_clashing_columns

ENTRIES = st.integers(-2, 2) | st.integers(-(2**61), 2**61)
MATRICES = arrays(
    np.int64, array_shapes(min_dims=2, max_dims=2, max_side=7), elements=ENTRIES
)


def table(spark, vectors):
    rows = [
        (
            vec_id,
            vector.astype(float).tolist() if isinstance(vector, np.ndarray) else vector,
        )
        for vec_id, vector in vectors
    ]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        3
    )


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    primes = spectrum.select_moduli(matrix)
    return spectrum.reconstruct_from_residues(
        {
            prime: spectrum.characteristic_polynomial_mod(matrix, prime)
            for prime in primes
        }
    )


def faddeev_leverrier_polynomial(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial with the Faddeev-LeVerrier recurrence."""
    coefficients, power = [1], matrix * 0
    for k in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.eye(len(matrix), dtype=object))
        coefficients.append(-power.trace() // k)
    return coefficients


@given(MATRICES)
@settings(deadline=None)
def test_scatter_matrix_and_characteristic_polynomial_are_exact(vectors):
    scatter = vectors.astype(object).T @ vectors.astype(object)
    assert (
        sum(
            part.astype(object) << shift
            for shift, part in spectrum.product_sums(vectors)
        )
        == scatter
    ).all()
    assert characteristic_polynomial(scatter) == faddeev_leverrier_polynomial(scatter)


def test_isolates_repeated_roots_and_roots_closer_than_double_precision():
    eigenvalues = [10**30 + 1, 10**30, 7, 7, 7, 1, 0]
    householder = 7 * np.eye(7, dtype=object) - 2
    matrix = householder @ np.diag(np.array(eigenvalues, dtype=object)) @ householder
    polynomial = characteristic_polynomial(matrix)
    assert spectrum.count_roots_above(polynomial, Fraction(0)) == 6
    for index, eigenvalue in enumerate(eigenvalues[:6]):
        root = spectrum.isolate_root(polynomial, index)
        assert root.low < 49 * eigenvalue <= root.high
        assert (root.larger, root.multiplicity) == (
            eigenvalues.index(eigenvalue),
            eigenvalues.count(eigenvalue),
        )
        basis = spectrum.null_space(matrix, root)
        expected_basis = (
            householder[:, np.array(eigenvalues) == eigenvalue].astype(float) / 7
        )
        np.testing.assert_allclose(
            basis @ basis.T, expected_basis @ expected_basis.T, atol=1e-14
        )


def test_job_matches_numpy_on_sample_embeddings(spark, small_dir):
    rows = sorted(
        read_table(spark, small_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    quantised = (
        np.floor(1024 * np.array([row.embedding for row in rows])).astype(np.int64)
        + 100_000
    )
    centred = quantised - quantised.mean(axis=0)
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / len(quantised))
    )
    expected = centred @ eigenvectors[:, :8] / np.sqrt(eigenvalues[:8])

    result = whitened_embeddings(spark, small_dir)
    assert physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(result)
    actual = result.toPandas().sort_values(["vec_id", "component"])
    whitened = actual.whitened.to_numpy().reshape(-1, 8)
    np.testing.assert_allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-10
    )
    np.testing.assert_allclose(
        actual.explained[:8], eigenvalues[:8] / eigenvalues.sum(), rtol=1e-12
    )
    assert (
        actual.deviation[::8].tolist()
        == ((len(quantised) * quantised - quantised.sum(axis=0)) ** 2)
        .sum(axis=1)
        .tolist()
    )
    assert set(actual.n) == {len(quantised)} and actual.identity_error.max() < 1e-12


def test_fit_is_bitwise_invariant_to_large_offset_and_partitioning(spark):
    vectors = np.random.default_rng(1).integers(-50, 50, (200, 5)) * [
        10**6,
        1000,
        1,
        1,
        1,
    ]
    base_df = table(spark, enumerate(vectors))
    shifted_df = table(spark, enumerate(vectors + 10**15)).repartition(7)
    base_model, shifted_model = (
        Whitening(scale=1).fit(df) for df in (base_df, shifted_df)
    )
    assert (base_model.directions == shifted_model.directions).all() and (
        base_model.variances == shifted_model.variances
    ).all()
    assert shifted_model.identity_error(shifted_df) < 1e-9
    exact = ((200 * vectors - vectors.sum(axis=0)).astype(object) ** 2).sum(axis=1)
    actual = [
        row.deviation
        for row in shifted_model.transform(shifted_df).orderBy("vec_id").collect()
    ]
    assert (
        actual == [value if value < 2**63 else None for value in exact]
        and None in actual
    )


def test_equal_variances_get_orthonormal_basis_and_zero_variance_directions_are_dropped(
    spark,
):
    df = table(spark, enumerate(np.vstack([np.eye(4, 6), -np.eye(4, 6)])))
    model = Whitening().fit(df)
    assert model.explained == [0.25] * 4 and model.identity_error(df) < 1e-12
    assert Whitening(components=3).fit(df).identity_error(df) < 1e-12


def test_drops_invalid_vectors_and_preserves_other_columns(spark):
    valid_rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [0.0, 0.0]), (3, [0.5, 2.0])]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e300, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = with_clashing_columns(
        table(spark, [*valid_rows, *enumerate(invalid_vectors, 10)])
    )
    model = Whitening().fit(df)
    actual = model.transform(df.selectExpr("*", "'old' AS whitened")).collect()
    assert (
        model.count == 4
        and [(row.vec_id, row.embedding) for row in actual] == valid_rows
    )
    np.testing.assert_allclose(
        np.cov([row.whitened for row in actual], rowvar=False, bias=True),
        np.eye(2),
        atol=1e-12,
    )
    assert all(row[name] == name for row in actual for name in CLASHING_COLUMNS)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_job_returns_no_rows_when_input_has_no_variance(spark, tmp_path, vectors):
    table(spark, enumerate(vectors)).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("count", [0, 1, 30])
def test_reloaded_model_transforms_new_vectors_identically(spark, tmp_path, count):
    # The zero point makes the sums too large for 64 bits.
    vectors = np.random.default_rng(5).standard_normal((40, 4))
    workspace = Workspace(spark, str(tmp_path))
    fitted = Whitening(components=3, zero_point=1 << 60).fit(
        table(spark, enumerate(vectors[:count]))
    )
    fitted.save(workspace)
    loaded = WhiteningModel.load(workspace)
    held_out_df = table(spark, enumerate(vectors[30:]))
    assert (
        loaded.sums.tolist() == fitted.sums.tolist()
        and loaded.explained == fitted.explained
    )
    assert (
        loaded.transform(held_out_df).collect()
        == fitted.transform(held_out_df).collect()
    )
