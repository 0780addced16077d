"""Feature selection against proximal gradient descent in NumPy, on made-up rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fraudlens.functions import unit_hash
from fraudlens.plans.selection import select_features


def penalised(x, y, w, penalty):
    """Coefficients, intercept first, of the penalised weighted log-loss."""
    rows, w = np.column_stack([np.ones(len(x)), x]), w / w.sum()
    step = 4 / np.linalg.eigvalsh((rows * w[:, None]).T @ rows)[-1]
    beta = np.zeros(rows.shape[1])
    for _ in range(20_000):
        beta = beta - step * rows.T @ (w * (1 / (1 + np.exp(-rows @ beta)) - y))
        beta[1:] = np.sign(beta[1:]) * np.maximum(abs(beta[1:]) - step * penalty, 0)
    return beta


def test_selection_equals_numpy(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(size=(400, 3)) * [1, 50, 1]
    y = (x[:, 0] + draw.logistic(size=400) > 1).astype(int)
    rows = pd.DataFrame({"id": np.arange(400), "a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "same": 4.0, "Class": y, "weight": np.where(y == 1, 2.0, 0.7)})
    df = spark.createDataFrame(rows)
    got = select_features(df, (0.1, 0.01), ["a", "b", "c", "same"]).toPandas().set_index(["penalty", "feature"])
    fold = (3 * df.select(unit_hash("fold", "id").alias("u")).toPandas().u).astype(int).to_numpy()
    scaled, w = x / x.std(axis=0, ddof=1), rows.weight.to_numpy()
    losses = {}
    for penalty in (0.1, 0.01):
        want = penalised(scaled, y, w, penalty)
        assert got.loc[penalty].coefficient[["a", "b", "c"]].to_numpy() == pytest.approx(want[1:], abs=1e-5)
        assert got.loc[penalty].coefficient["same"] == 0
        margin = np.zeros(400)
        for f in range(3):
            beta = penalised(scaled[fold != f], y[fold != f], w[fold != f], penalty)
            margin[fold == f] = beta[0] + scaled[fold == f] @ beta[1:]
        losses[penalty] = np.average(np.logaddexp(0, np.where(y == 1, -margin, margin)), weights=w)
        assert got.loc[penalty].loss.to_numpy() == pytest.approx(losses[penalty], rel=1e-5)
    assert set(got[got.chosen].index.get_level_values(0)) == {min(losses, key=losses.get)}
    with pytest.raises(ValueError, match="both classes"):
        select_features(df.filter("Class = 0"), (0.1,), ["a"])
