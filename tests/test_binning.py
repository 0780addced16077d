"""Risk bins against a search over all possible bins, on made-up rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from fraudlens.operators.binning import risk_bins


def value_of(x, y, limits) -> float:
    total = 0.0
    for low, high in zip([-np.inf, *limits], [*limits, np.inf]):
        inside = (x > low) & (x <= high)
        if inside.sum() < 0.05 * len(x):
            return -np.inf
        a, b = [((inside & (y == c)).sum() + 0.5) / (y == c).sum() for c in (0, 1)]
        total += (b - a) * np.log(b / a)
    return total


def test_bins_equal_an_exact_search(spark):
    draw = np.random.default_rng(4)
    x = np.where(draw.random(900) < 0.3, 3.0, draw.integers(0, 18, 900))
    y = (draw.random(900) < np.where((x < 4) | (x > 14), 0.6, 0.1)).astype(int)
    rows = [(float(a), None, float(a), 7.0, int(b)) for a, b in zip(x, y)] + [(float("inf"), None, None, float("nan"), 1), (1.0, None, None, None, 2), (1.0, None, None, None, None)]
    df = spark.createDataFrame(rows, "x double, empty double, x2 double, flat double, Class int").repartition(4)
    got = risk_bins(df, ["x", "empty", "x2", "flat"]).toPandas()
    best = max(value_of(x, y, limits) for n in range(5) for limits in combinations(range(17), n))
    for name in ("x", "x2"):
        bins = got[got.feature == name].sort_values("bin")
        assert bins.iv.iloc[0] == pytest.approx(best) == pytest.approx(value_of(x, y, bins.upper.iloc[:-1]))
        assert np.isnan(bins.lower.iloc[0]) and list(bins.lower.iloc[1:]) == list(bins.upper.iloc[:-1])
        for b in bins.itertuples():
            inside = (x > (-np.inf if np.isnan(b.lower) else b.lower)) & (x <= (np.inf if np.isnan(b.upper) else b.upper))
            assert (b.n_neg, b.n_pos) == ((inside & (y == 0)).sum(), (inside & (y == 1)).sum())
    flat = got[got.feature == "flat"]
    assert len(flat) == 1 and flat.iv.iloc[0] == pytest.approx(0, abs=1e-4) and not (got.feature == "empty").any()


def test_one_class_or_no_rows(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "x double, Class int")
    (only,) = risk_bins(df, ["x"]).collect()
    assert tuple(only) == ("x", 1, None, None, 0, 2, None, None)
    assert risk_bins(df.limit(0), ["x"]).count() == 0
