"""Period fits against separate fits, and intervals against plain resampling, on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fraudlens import operators as op
from fraudlens.operators.backtest import fit_periods
from fraudlens.operators.intervals import id_weights, metric_intervals, resampled_metrics
from fraudlens.plans.monitoring import backtest
from fraudlens.sources import read_parquet


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    x = draw.normal(size=(900, 2)) * [1, 400] + [0, 5000]
    label = (x[:, 0] + (x[:, 1] - 5000) / 400 + draw.logistic(size=900) > 1).astype(int)
    return pd.DataFrame({"label": label, "known_from": np.arange(900) // 300 + 1, "a": x[:, 0], "b": x[:, 1], "same": 1.0})


def test_periods_fitted_together_equal_separate_fits(spark, rows):
    df = spark.createDataFrame(rows).repartition(5)
    fits = fit_periods(df, ["a", "b", "same"], [0, 1, 2, 3])
    assert fits[0].coefficients is None and fits[0].n_train == 0
    for period in (1, 2, 3):
        alone = op.with_class_weights(df.filter(F.col("known_from") <= period).withColumnRenamed("label", "Class"), "Class")
        model = op.fit(alone, ["a", "b"], weight="weight")
        want = [model.intercept, *model.coefficients.toArray()]
        assert np.allclose(fits[period].coefficients[:3], want, rtol=1e-4) and fits[period].converged


def test_separable_classes_do_not_converge(spark, rows):
    df = spark.createDataFrame(rows.assign(label=(rows.a > 0).astype(int)))
    fit = fit_periods(df, ["a"], [3])[3]
    assert np.isfinite(fit.coefficients).all() and fit.coefficients[1] > 10


def test_backtest_trains_on_what_was_known(spark, rows, out):
    start = dt.datetime(2026, 3, 1, 1, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(hours=12 * (i // 20)) for i in range(len(rows))]
    txn = rows.rename(columns={"label": "Class"}).assign(txn_ts=times, load_ts=[t + dt.timedelta(days=8 * (i % 4 == 0)) for i, t in enumerate(times)])
    txn.loc[3, "a"] = np.inf
    got = {str(r.week_start): r for r in backtest(spark.createDataFrame(txn), out, ["a", "b"]).collect()}
    assert list(sorted(got)) == ["2026-03-08", "2026-03-15", "2026-03-22"]
    known, finite = txn[["txn_ts", "load_ts"]].max(axis=1), np.isfinite(txn.a)
    assert all(r.n_train == (finite & (known < pd.Timestamp(w, tz="UTC"))).sum() for w, r in got.items()) and got["2026-03-08"].n_test == 280
    assert all(0.7 < r.auc <= 1 and 0.6 < r.f1 <= 1 for r in got.values())
    fits = read_parquet(spark, f"{out}/fits").collect()
    assert len(fits) == 3 and all(f.converged for f in fits)


@pytest.fixture(scope="module")
def scores():
    """Runs with repeated ids, many ties, missing values and a run without fraud."""
    draw = np.random.default_rng(2)
    n = 4000
    label = draw.choice([0, 1, 2, None], n, p=[0.7, 0.28, 0.01, 0.01])
    margin = np.round(draw.normal(size=n) + np.array([v == 1 for v in label]), 1)
    margin[draw.random(n) < 0.4] = 0.5
    margin[draw.random(n) < 0.02] = np.nan
    found = pd.DataFrame({"run_id": draw.choice(["x", "y"], n), "id": draw.integers(0, 1500, n), "Class": label, "margin": margin})
    found["prediction"] = np.where(found.margin.isna(), None, found.margin > 0.6)
    return pd.concat([found, pd.DataFrame({"run_id": "no fraud", "id": range(5), "Class": 0, "margin": 1.0, "prediction": True})])


def as_frame(spark, scores):
    rows = [[None if pd.isna(v) else v for v in r] for r in scores.itertuples(index=False)]
    rows = [(r[0], int(r[1]), None if r[2] is None else int(r[2]), r[3], None if r[4] is None else int(r[4])) for r in rows]
    return spark.createDataFrame(rows, "run_id string, id long, Class int, margin double, prediction int")


def test_every_resample_equals_its_weighted_rows(spark, scores):
    df = as_frame(spark, scores).repartition(6)
    got = {(r.run_id, r.resample): r for r in resampled_metrics(df, "run_id", resamples=6).collect()}
    local = df.filter("run_id = 'x'").select("Class", "margin", "prediction", F.xxhash64("run_id", "id").alias("key")).toPandas()
    times = id_weights(local.key.to_numpy(), 6).astype(int)
    for i in range(6):
        drawn = local.loc[local.index.repeat(times[:, i])].drop(columns="key")
        want = op.evaluate(as_frame(spark, drawn.assign(run_id="x", id=0)[["run_id", "id", "Class", "margin", "prediction"]])).first()
        for metric in ("auc", "f1", "precision", "recall"):
            assert got["x", i][metric] == pytest.approx(want[metric], abs=1e-12)


def test_intervals(spark, scores):
    df = as_frame(spark, scores)
    got = {(r.run_id, r.metric): r for r in metric_intervals(df, "run_id").collect()}
    assert len(got) == 12 and all(r.lower <= r.estimate <= r.upper for r in got.values() if r.estimate is not None)
    assert got["no fraud", "auc"][2:] == (None, None, None)
    again = {(r.run_id, r.metric): r for r in metric_intervals(df.union(df).repartition(3), "run_id").collect()}
    assert all(again[k].estimate == pytest.approx(r.estimate) and again[k].lower == pytest.approx(r.lower) for k, r in got.items() if r.estimate is not None)
    draw, x = np.random.default_rng(1), scores[(scores.run_id == "x") & scores.Class.isin([0, 1]) & scores.prediction.notna()]
    ids, at = np.unique(x.id, return_inverse=True)
    right = (x.prediction.astype(int) == x.Class.astype(int)).to_numpy()
    plain = [np.average(right, weights=np.bincount(draw.integers(0, len(ids), len(ids)), minlength=len(ids))[at]) for _ in range(4000)]
    assert 0.01 < np.mean(plain < np.float64(got["x", "recall"].lower)) < 0.04 and 0.01 < np.mean(plain > np.float64(got["x", "recall"].upper)) < 0.04
