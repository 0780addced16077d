"""History features, drift and review queues on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fraudlens import operators as op
from fraudlens.operators import metrics
from fraudlens.operators.drift import weekly_drift
from fraudlens.operators.history import merchant_history
from fraudlens.operators.review import latest_margins, review_queue


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def test_history_uses_labels_as_known_then(spark):
    rows = [
        (1, 7, at(0), at(1), 0),
        (1, 7, at(0), at(5), 1),  # corrected later
        (2, 7, at(1), at(2), None),
        (3, 7, at(3), at(3), 1),  # lands when it happens
        (4, 7, at(3), at(9), 0),
        (5, 7, at(6), at(7), 1),
        (6, None, at(6), at(7), 1),
    ]
    df = spark.createDataFrame(rows, "id long, merchant_id long, txn_ts timestamp, load_ts timestamp, Class int")
    got = {r.id: (r.n_known, r.n_fraud, r.fraud_share) for r in merchant_history(df.union(df)).collect()}
    assert got == {1: (0, 0, None), 2: (0, 0, None), 3: (1, 0, 0.0), 4: (1, 0, 0.0), 5: (2, 2, 1.0), 6: (0, 0, None)}
    assert merchant_history(df.limit(0)).count() == 0


def test_drift_ignores_scale_and_keeps_weeks_without_values(spark):
    rows = [(at(i), float(i % 4)) for i in range(64)] + [(at(170 + i), float(i % 4) + 3) for i in range(64)] + [(at(400), None)]
    df = spark.createDataFrame(rows, "txn_ts timestamp, x double").withColumn("y", F.exp("x") * 1e-9)
    got = {(str(r.week_start), r.feature): (r.n_base, r.n_week, r.ks) for r in weekly_drift(df, ["x", "y"]).collect()}
    assert got["2026-03-08", "x"] == got["2026-03-08", "y"] == (64, 64, 0.75)
    assert got["2026-03-15", "x"] == (64, 0, None) and len(got) == 4
    assert weekly_drift(df.limit(0), ["x"]).count() == 0


def test_drift_does_not_read_the_payments_again_for_its_sizes(spark, out):
    rows = [(at(1), 1.0, None), (at(1), 1.0, None), (None, 5.0, 1.0), (at(170), float("nan"), 2.0), (at(171), 3.0, None), (at(400), 1.0, 2.0)]
    spark.createDataFrame(rows, "txn_ts timestamp, x double, y double").write.parquet(out)
    drift = weekly_drift(spark.read.parquet(out), ["x", "y"])
    assert not [f for f in drift.inputFiles() if out in f]
    got = {(str(r.week_start), r.feature): (r.n_base, r.n_week, r.ks) for r in drift.collect()}
    assert got == {("2026-03-08", "x"): (2, 1, 1.0), ("2026-03-15", "x"): (2, 1, 0.0), ("2026-03-08", "y"): (0, 1, None), ("2026-03-15", "y"): (0, 1, None)}


def test_queue_takes_each_id_once_by_its_latest_rows(spark):
    rows = [(1, at(0), 9.0), (1, at(30), 1.0), (1, at(30), 2.0), (2, at(25), 2.0), (3, at(26), 5.0), (4, at(27), None), (5, at(1), float("nan")), (6, at(2), 0.0)]
    df = spark.createDataFrame(rows, "id long, load_ts timestamp, V1 double")
    margins = latest_margins(df.union(df), {"intercept": 1.0, "V1": 1.0})
    assert {r.id for r in margins.filter("margin IS NULL").collect()} == {4, 5}
    queue = review_queue(margins, places=2)
    assert [(str(r.day), r.rank, r.id, r.margin) for r in queue.orderBy("day", "rank").collect()] == [
        ("2026-03-01", 1, 6, 1.0), ("2026-03-02", 1, 3, 6.0), ("2026-03-02", 2, 1, 3.0)
    ]
    plan = queue._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2, "a day must be cut down before the shuffle as well"


def test_auc_holds_with_billions_of_rows(spark, monkeypatch):
    counts = [(0.9, 3 * 10**9, 3 * 10**9, 0), (0.1, 91 * 10**9, 10**9, 90 * 10**9)]
    by_score = spark.createDataFrame(counts, "margin double, rows long, pos long, neg long")
    monkeypatch.setattr(metrics, "_by_score", lambda *_: by_score)
    assert metrics.evaluate(by_score, prediction=None).first().auc == 0.875


def test_matrix_of_a_column_of_tiny_scale(spark):
    df = spark.range(1000).select((F.col("id") * 1e-16).alias("a"), (F.col("id") % 7 + F.col("id") * 1.0).alias("b"), F.lit(0.1).alias("c"))
    cells = {(r.feature_x, r.feature_y): r.corr for r in op.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert abs(cells["a", "b"] - op.pearson(df.withColumn("a", F.col("a") * 1e16), "a", "b").first().corr) < 1e-9
    assert cells["a", "c"] is None and cells["c", "c"] == 1.0
