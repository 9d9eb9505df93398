"""Rolling means and deviations against exact sliding frames."""

import random

import numpy as np
import pytest
from pyspark.sql import Window

from thermocast.operators.windows import rolling_mean, rolling_moments, rolling_std, with_rolling_moments


def test_moments_equal_exact_frames(spark):
    """Includes a series that jumps far away and then hardly moves, where differenced sums would lose all digits."""
    draw = random.Random(8)
    calm = [(1, k, 1e6 * (k < 50) + 1e-6 * (k % 3), 5.0) for k in range(120)]
    rows = calm + [(2, k, None if k % 41 == 7 else draw.gauss(50, 20), draw.gauss(0, 1)) for k in range(300)] + [(3, k, 7.0, 1.0) for k in range(5)]
    table = spark.createDataFrame(rows, "series int, at int, x double, y double")
    w, sizes = Window.partitionBy("series").orderBy("at"), (3, 7, 14, 30)
    got = with_rolling_moments(table, w, ["x", "y"], sizes)
    names = [f"{c}_{kind}{n}" for c in ("x", "y") for n in sizes for kind in ("roll", "std")]
    assert set(got.columns) == {"series", "at", "x", "y", *names}
    frames = {"roll": rolling_mean, "std": rolling_std}
    want = table.select("series", "at", *[frames[kind](w, c, n).alias(f"{c}_{kind}{n}") for c in ("x", "y") for n in sizes for kind in ("roll", "std")])
    want = {(r.series, r.at): r for r in want.collect()}
    for row in got.collect():
        for name in names:
            exact = want[row.series, row.at][name]
            assert row[name] == (None if exact is None else pytest.approx(exact, rel=1e-9, abs=1e-9)), (row.series, row.at, name)


def test_moments_of_arrays_equal_each_window():
    draw = random.Random(9)
    values = np.array([[draw.gauss(50, 20) for _ in range(200)], [1e6 * (k < 50) + 1e-6 * (k % 3) for k in range(200)]])
    assert all(np.isnan(mean).all() for mean, _ in rolling_moments(values[:, :3], (7, 14, 30)).values())
    for n, (mean, deviation) in rolling_moments(values, (7, 14, 30)).items():
        for at in range(200):
            window = values[:, max(at + 1 - n, 0):at + 1]
            if at + 1 < n:
                assert np.isnan(mean[:, at]).all() and np.isnan(deviation[:, at]).all()
            else:
                assert mean[:, at] == pytest.approx(window.mean(axis=1), rel=1e-9)
                assert deviation[:, at] == pytest.approx(window.std(axis=1, ddof=1), rel=1e-6, abs=1e-9)
