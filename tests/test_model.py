"""The logistic experiment against an independent NumPy fit of the same objective."""

from __future__ import annotations

import hashlib
import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from helpers import data_root

from fraudlens.operators.metrics import evaluate
from fraudlens.plans import experiment
from fraudlens.schema import FEATURES


def u(salt: str, key: int) -> float:
    return int(hashlib.md5(f"{salt}:42:{key}".encode()).hexdigest()[:8], 16) / 2**32


def model_rows(folder: Path, fraction: float = 0.05):
    t = pq.read_table(folder / "card_txn.parquet", columns=["id", *FEATURES, "Class"]).to_pandas()
    x = t[FEATURES].to_numpy(dtype=float)
    ok = t["Class"].isin([0, 1]).to_numpy() & np.isfinite(x).all(axis=1)
    t, x = t[ok], x[ok]
    y = t["Class"].to_numpy(dtype=float)
    ids = t["id"].to_numpy()
    keep = (y == 0) | np.array([u("sample", int(i)) < fraction for i in ids])
    t, x, y, ids = t[keep], x[keep], y[keep], ids[keep]
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    train = np.array([u("split", int(i)) < 0.8 for i in ids])
    return ids, x, y, w, train


def newton(x, y, w, iters: int = 100):
    """Unpenalised weighted logistic regression by Newton's method on standardised columns."""
    mu, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1.0
    z = np.column_stack([np.ones(len(y)), (x - mu) / sd])
    beta = np.zeros(z.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(z @ beta)))
        grad = z.T @ (w * (p - y))
        hess = (z * (w * p * (1 - p))[:, None]).T @ z
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    coef = beta[1:] / sd
    return beta[0] - (coef * mu).sum(), coef


def exact_auc(score, y):
    pos, neg = score[y == 1], score[y == 0]
    greater = (pos[:, None] > neg[None, :]).sum()
    ties = (pos[:, None] == neg[None, :]).sum()
    return (greater + 0.5 * ties) / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="module")
def reference(sf01):
    ids, x, y, w, train = model_rows(Path(sf01))
    b0, coef = newton(x[train], y[train], w[train])
    if max(abs(b0), *np.abs(coef)) > 1e3:
        pytest.skip("training rows are separable; the optimum is not finite")
    return ids, x, y, w, train, b0, coef


def test_weighted_fit_matches_newton(spark, sf01, reference):
    *_, b0, coef = reference
    got = {r["term"]: r["coefficient"] for r in experiment.logistic_fit(spark, sf01).collect()}
    want = {"intercept": b0, **dict(zip(FEATURES, coef))}
    for term, value in want.items():
        assert got[term] == pytest.approx(value, rel=1e-3, abs=1e-4), term


def test_unweighted_fit_matches_newton(spark, sf01, reference):
    ids, x, y, w, train, *_ = reference
    b0, coef = newton(x[train], y[train], np.ones(train.sum()))
    got = {r["term"]: r["coefficient"] for r in experiment.logistic_fit_unweighted(spark, sf01).collect()}
    for term, value in {"intercept": b0, **dict(zip(FEATURES, coef))}.items():
        assert got[term] == pytest.approx(value, rel=1e-3, abs=1e-4), term


def test_experiment_metrics_and_predictions(spark, sf01, reference):
    ids, x, y, w, train, b0, coef = reference
    test = ~train
    margin = b0 + x[test] @ coef
    pred = (margin > 0).astype(int)
    yt = y[test].astype(int)
    preds = experiment.experiment_predictions(spark, sf01).toPandas().sort_values("id")
    order = np.argsort(ids[test], kind="stable")
    assert len(preds) == test.sum()
    np.testing.assert_allclose(preds["margin"].to_numpy(), margin[order], rtol=2e-3, atol=2e-3)
    m = experiment.imbalance_experiment(spark, sf01).first()
    assert m["auc"] == pytest.approx(exact_auc(margin, yt), abs=1e-3)
    recall = (pred == yt).mean()
    assert m["recall"] == pytest.approx(recall, abs=2e-3)
    report = {r["Class"]: r for r in experiment.experiment_class_report(spark, sf01).collect()}
    assert report[0]["support"] + report[1]["support"] == test.sum()
    assert report[0]["tp"] + report[1]["tp"] == pytest.approx((pred == yt).sum(), abs=2)


def test_roc_curve_of_experiment_ends_at_totals(spark, sf01, reference):
    ids, x, y, w, train, *_ = reference
    curve = experiment.experiment_roc_curve(spark, sf01).toPandas()
    yt = y[~train]
    assert curve["threshold"].isna().sum() == 1
    last = curve.dropna(subset=["threshold"]).sort_values("threshold").iloc[0]
    assert (last["fp"], last["tp"]) == ((yt == 0).sum(), (yt == 1).sum())
    ordered = curve.dropna(subset=["threshold"]).sort_values("threshold", ascending=False)
    assert ordered["fp"].is_monotonic_increasing and ordered["tp"].is_monotonic_increasing


def test_sweep_row_at_five_percent_equals_experiment(spark, sf01):
    sweep = {r["fraction"]: r for r in experiment.keep_fraction_sweep(spark, sf01).collect()}
    assert sorted(sweep) == [0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0]
    one = experiment.imbalance_experiment(spark, sf01).first()
    for k in ("auc", "f1", "precision", "recall"):
        assert sweep[0.05][k] == pytest.approx(one[k], abs=1e-6)
    ids, x, y, w, train = model_rows(Path(sf01), 0.5)
    assert sweep[0.5]["n_pos_train"] == int(((y == 1) & train).sum())


def test_reference_recipe_runs(spark, sf01):
    row = experiment.reference_recipe_experiment(spark, sf01).first()
    assert 0.0 <= row["auc"] <= 1.0 and 0.0 <= row["recall"] <= 1.0


def test_evaluate_agrees_with_brute_force(spark):
    rng = np.random.default_rng(7)
    score = np.round(rng.normal(size=400), 1)
    y = (rng.random(400) < 1 / (1 + np.exp(-2 * score))).astype(int)
    df = spark.createDataFrame(
        [(float(s), int(c), int(s > 0)) for s, c in zip(score, y)], "margin double, Class int, prediction int"
    )
    got = evaluate(df).first()
    assert got["auc"] == pytest.approx(exact_auc(score, y), abs=1e-12)
    assert got["recall"] == pytest.approx(((score > 0).astype(int) == y).mean(), abs=1e-12)
    assert math.isclose(evaluate(df).first()["auc"], got["auc"], abs_tol=1e-12)


def test_sweep_keeps_a_row_for_a_fraction_without_fraud(spark):
    sweep = {r["fraction"]: r for r in experiment.keep_fraction_sweep(spark, str(data_root() / "sf0.001")).collect()}
    assert len(sweep) == 7
    for row in sweep.values():
        if row["n_pos_train"] == 0:
            assert row["auc"] is None and row["f1"] is None
