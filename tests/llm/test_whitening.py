import numpy as np
import pytest
from numpy.polynomial.chebyshev import chebval

from tests.llm.making import create_test_df
from trendweave.llm import chebyshev
from trendweave.llm.chebyshev import SolverConfig, leading_eigenpairs
from trendweave.llm.whitening import Whitening, _downcast

SCHEMA = "embedding array<double>"

# Test case name -> (eigenvalues, maximum allowed solver passes).
SPECTRA = {
    "nearly flat": (np.linspace(1.2, 1, 64), 30),
    "flat below two peaks": (np.r_[6, 2, np.linspace(1.2, 1, 62)], 35),
    "many dimensions": (np.linspace(2, 1, 500), 100),
    "falling steeply": (0.1 ** np.arange(100.0), 20),
    "one that dwarfs the rest": (np.r_[1e9, np.linspace(2, 1, 99)], 40),
    "three directions only": (np.r_[3, 2, 1, np.zeros(97)], 15),
    "a tie that fills the block": (np.r_[np.ones(50), np.zeros(50)], 80),
    "a tie across the last wanted": (
        np.r_[9, 8, np.full(10, 5), np.linspace(4, 0, 88)],
        40,
    ),
    "all equal": (np.ones(100), 1),
    "nothing": (np.zeros(100), 1),
}


def random_orthogonal_matrix(size):
    return np.linalg.qr(np.random.default_rng(1).normal(size=(size, size))).Q


def whiten_vectors(spark, model, vectors):
    df = create_test_df(spark, [(vector,) for vector in vectors], SCHEMA)
    return [row[0] for row in df.select(model.whiten("embedding")).collect()]


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_converge_within_pass_limit(name):
    eigenvalues, max_passes = SPECTRA[name]
    matrix = (
        random_orthogonal_matrix(len(eigenvalues))
        * eigenvalues
        @ random_orthogonal_matrix(len(eigenvalues)).T
    )
    result = leading_eigenpairs(matrix.__matmul__, len(eigenvalues), 8)
    assert result.values == pytest.approx(eigenvalues[:8], abs=1e-13 * eigenvalues[0])
    assert (
        np.abs(matrix @ result.vectors - result.vectors * result.values).max()
        <= 1e-13 * eigenvalues[0]
    )
    assert result.vectors.T @ result.vectors == pytest.approx(np.eye(8), abs=1e-13)
    assert result.passes <= max_passes


def test_filter_recurrence_matches_chebyshev_polynomial():
    eigenvalues = np.linspace(0, 3, 7)
    vectors = np.eye(7)
    filtered = chebyshev._apply_chebyshev_filter(
        np.diag(eigenvalues).__matmul__,
        vectors,
        np.diag(eigenvalues),
        vectors[:, :0],
        1,
        1,
        degree=5,
    )
    assert np.diag(filtered) == pytest.approx(chebval(eigenvalues - 1, [0] * 5 + [1]))


def test_solver_raises_when_not_converged():
    with pytest.raises(ArithmeticError, match="not certified"):
        leading_eigenpairs(
            np.diag(np.linspace(2, 1, 300)).__matmul__,
            300,
            8,
            SolverConfig(max_passes=10),
        )


def test_whitening_matches_full_eigendecomposition_with_large_mean(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(400, 48))
        * np.geomspace(9, 1, 48)
        @ random_orthogonal_matrix(48)
        + 1e7
    )
    points = np.vstack([points, points[[0] * 200]])
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [None] * 48,
        [np.nan] * 48,
        [*points[0, 1:], -np.inf],
        [1e200] * 48,
    ]
    vectors = [*points.tolist(), *invalid_vectors]
    model = Whitening.fit(
        create_test_df(spark, [(vector,) for vector in vectors], SCHEMA), components=5
    )

    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(points.T, bias=True))
    )
    eigenvectors *= np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(48)]
    )
    actual = whiten_vectors(spark, model, vectors)
    expected = (
        (points - points.mean(axis=0)) @ eigenvectors[:, :5] / np.sqrt(eigenvalues[:5])
    )
    assert np.array(actual[:600]) == pytest.approx(expected, abs=1e-6) and actual[
        600:
    ] == [None] * len(invalid_vectors)
    assert model.components == pytest.approx(eigenvectors[:, :5], abs=1e-10)
    assert model.explained == pytest.approx(
        eigenvalues[:5] / eigenvalues.sum(), rel=1e-12
    )
    assert model.count == 600 and model.identity_error < 1e-12


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None], [None]),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[1.0, 5.0], [3.0, 5.0]], [[-1], [1]]),
    ],
    ids=["no rows", "no vector", "no variance", "one direction"],
)
def test_zero_variance_components_are_dropped(spark, vectors, expected):
    model = Whitening.fit(
        create_test_df(spark, [(vector,) for vector in vectors], SCHEMA)
    )
    assert whiten_vectors(spark, model, vectors) == [
        pytest.approx(vector) for vector in expected
    ]


@pytest.mark.parametrize(
    ("entries", "size"),
    [
        ([-128, 127], 1),
        ([128, 0], 2),
        ([100_000, 0.5], 4),
        ([2**24 + 1], 8),
        ([0.1, 1e60], 8),
    ],
)
def test_downcast_uses_smallest_lossless_dtype(entries, size):
    result = _downcast(np.array(entries, float))
    assert result.itemsize == size and result.tolist() == entries


@pytest.mark.parametrize("count", [0, 1, 30])
def test_loaded_model_matches_fitted_model_on_unseen_vectors(spark, tmp_path, count):
    *vectors, unseen_vector = (
        np.random.default_rng(2).normal(size=(count + 1, 5)).tolist()
    )
    model = Whitening.fit(
        create_test_df(spark, [(vector,) for vector in vectors], SCHEMA)
    )
    path = f"{tmp_path}/model.json"
    model.save(spark, path)
    assert whiten_vectors(
        spark, Whitening.load(spark, path), [unseen_vector, None]
    ) == whiten_vectors(spark, model, [unseen_vector, None])
    with pytest.raises(FileExistsError):
        model.save(spark, path)


def test_whitening_is_independent_of_component_memory_layout(spark):
    components = random_orthogonal_matrix(64)[:, :8]
    vector = np.random.default_rng(3).normal(size=64).tolist()
    row_major_model, column_major_model = (
        Whitening(1, np.zeros(64), components.copy(order), np.arange(8.0, 0, -1))
        for order in "CF"
    )
    assert whiten_vectors(spark, row_major_model, [vector]) == whiten_vectors(
        spark, column_major_model, [vector]
    )
