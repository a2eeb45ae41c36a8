"""Whitening against a singular value decomposition of all vectors at once."""

import numpy as np
import pytest

from whitespark.llm.whitening import describe_whitening, fit_whitening, identity_error, usable_vectors, with_whitened


def table(spark, vectors, kind="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], f"vec_id long, embedding array<{kind}>")


def test_components_match_a_decomposition_of_all_rows(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(700, 7)) @ rng.normal(size=(7, 7)) * [1e5, 1, 1e-3, 1, 1, 1, 1] + 1e6
    rows[:, 5], rows[:, 6] = rows[:, 0] + rows[:, 1], 3  # one column that follows from others and one without variance
    vectors = table(spark, rows.tolist())
    fitted = fit_whitening(vectors)
    _, width, directions = np.linalg.svd(rows - rows.mean(0), full_matrices=False)
    assert fitted.variance == pytest.approx(width[:5] ** 2 / 700, rel=1e-6)
    assert np.abs((fitted.directions * directions[:5].T).sum(0)) == pytest.approx(1, abs=1e-6)
    assert fitted.explained.sum() == pytest.approx(1) and identity_error(vectors, fitted) < 1e-6
    found = np.array([r.whitened for r in with_whitened(vectors, fitted).orderBy("vec_id").collect()])
    assert np.cov(found.T, bias=True) == pytest.approx(np.eye(5), abs=1e-6)


def test_rows_without_usable_vectors_are_left_out(spark):
    nan, infinite = float("nan"), float("inf")
    odd = [None, [], [None, 1.0], [nan, 1.0], [infinite, 1.0], [1.0, 2.0], [1.0, 2.0], [3.0, -1.0]]
    assert sorted(r.vec_id for r in usable_vectors(table(spark, odd)).collect()) == [5, 6, 7]


def test_description_of_whole_vectors(spark):
    rng = np.random.default_rng(2)
    rows = rng.integers(-50, 50, size=(300, 40)) + 1_000_000
    found = describe_whitening(table(spark, [*rows.tolist(), None], "long")).toPandas()
    assert len(found) == 300 * 32 and set(found.component) == set(range(1, 33)) and set(found.n) == {300}
    exact = {i: sum(int(x) ** 2 for x in 300 * row - rows.sum(0)) for i, row in enumerate(rows)}
    assert dict(zip(found.vec_id, found.deviation)) == exact
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


def test_few_or_equal_vectors_have_no_components(spark):
    one = table(spark, [[1, 2], [1, 2]], "long")
    assert describe_whitening(one).count() == 0 and describe_whitening(one.limit(0)).count() == 0


def test_a_deviation_beyond_a_long_is_null(spark):
    far = table(spark, [[0, 0], [1 << 40, 1]], "long")
    assert {r.deviation for r in describe_whitening(far).collect()} == {None}


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="1 to 2 entries"):
        fit_whitening(table(spark, [[1.0], [1.0, 2.0]]))
