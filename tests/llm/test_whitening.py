"""Whitened components against the covariance worked out in one piece, on small made-up vectors."""

import numpy as np
import pytest

from thermocast.llm.whitening import fit_whitening, identity_error, upper_factor, solved, whiten, whitened_components

VECTORS = "vec_id long, embedding array<float>"


def table(spark, vectors):
    return spark.createDataFrame([(k, v if v is None else [x if x is None else float(x) for x in v]) for k, v in enumerate(vectors)], VECTORS)


def test_components_match_the_covariance(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 6)) * [3, 1, 0.5, 0.4, 0.3, 0.2] @ draw.normal(size=(6, 6))).astype(np.float32)
    odd = [None, [], [1, 2, None, 4, 5, 6], [float("nan")] * 6, [1, 2, 3, 4, 5, float("inf")]]
    rows = whitened_components(table(spark, [*vectors.tolist(), *odd]), components=4).toPandas()
    assert sorted(rows["vec_id"].unique()) == list(range(300)) and len(rows) == 1200
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    away = 300 * x - x.sum(axis=0)
    assert rows[rows.component == 1].sort_values("vec_id")["deviation"].tolist() == (away ** 2).sum(axis=1).tolist()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(4):
        got = rows[rows.component == k + 1].sort_values("vec_id")
        want = away / 300 @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(np.abs(got["whitened"]), np.abs(want), atol=1e-8)
        assert got["explained"].iloc[0] == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9)
    assert set(rows["n"]) == {300} and rows["identity_error"].max() < 1e-9


def test_small_components_far_from_zero_keep_their_digits(spark):
    """Deviations from 1 to 1e-7 around a million: a covariance of plain products would lose the small ones."""
    draw = np.random.default_rng(5)
    turn = np.linalg.qr(draw.normal(size=(5, 5)))[0]
    rows = draw.normal(size=(400, 5)) * [1, 1e-2, 1e-4, 1e-6, 1e-7] @ turn
    vectors = spark.createDataFrame([(row.tolist(),) for row in rows], "x array<double>").repartition(4)
    model = fit_whitening(vectors)
    want = np.linalg.svd(rows - rows.mean(axis=0), compute_uv=False) / 20
    assert np.allclose(np.sqrt(model.variance), want, rtol=1e-6)
    assert identity_error(vectors, model) < 1e-6


def test_flat_directions_have_no_value(spark):
    same = whitened_components(table(spark, [[1, 2, 3]] * 4)).collect()
    assert len(same) == 12 and all(r.whitened is None and r.explained == 0 and r.deviation == 0 for r in same)
    line = whitened_components(table(spark, [[1, 1, 0], [2, 2, 0], [3, 3, 0]])).collect()
    assert sorted(round(r.whitened, 6) for r in line if r.component == 1) == pytest.approx([-1.224745, 0, 1.224745])
    assert all(r.whitened is None for r in line if r.component > 1) and len(line) == 9


def test_each_length_has_its_own_components(spark):
    rows = whitened_components(table(spark, [[1, 2], [3, 5], [1, 2, 3], [1, 1, 1], [4, 2, 0]])).collect()
    assert {(r.vec_id, r.n) for r in rows} == {(0, 2), (1, 2), (2, 3), (3, 3), (4, 3)} and len(rows) == 13


def test_an_empty_table_gives_no_rows(spark):
    assert whitened_components(table(spark, [])).count() == 0 and whitened_components(table(spark, [None])).count() == 0


def test_other_columns_stay(spark):
    rows = spark.createDataFrame([([0.0, 1.0], "a", 1), ([2.0, 0.0], "b", 2)], "x array<double>, row string, whitened int")
    got = whiten(rows, "x", fit_whitening(rows.select("x")))
    assert got.columns == ["x", "row", "whitened"] and {r.row: len(r.whitened) for r in got.collect()} == {"a": 2, "b": 2}


def test_solving_undoes_the_factor():
    draw = np.random.default_rng(1)
    a = draw.normal(size=(50, 4))
    factor = upper_factor(a.T @ a, 0.0)
    assert np.allclose(np.tril(factor, -1), 0) and np.allclose(solved(a, factor) @ factor, a)
