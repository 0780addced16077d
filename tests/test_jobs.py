"""End-to-end jobs and evaluation rules that no SQL states: profile, study, binned AUC."""

from __future__ import annotations

import glob
import math

import numpy as np
import pytest
from helpers import assert_same_rows

from fraudlens import operators as op
from fraudlens.plans import evaluation, ingest, profiling, screening, study
from fraudlens.plans.screening import correlation_report_of
from fraudlens.schema import FEATURES, PROFILE_FEATURES, VARIABLES
from fraudlens.sources import read_parquet
from fraudlens.tables import CARD_TXN, load


def test_binned_auc_is_close_to_exact(spark, data_dir):
    exact = {r["run_id"]: r["auc"] for r in evaluation.roc_auc(spark, data_dir).collect()}
    binned = {r["run_id"]: r["auc"] for r in evaluation.binned_roc_auc(spark, data_dir).collect()}
    assert exact.keys() == binned.keys()
    for run, value in exact.items():
        if value is None:
            assert binned[run] is None
        else:
            assert binned[run] == pytest.approx(value, abs=0.005)


def test_binned_auc_with_many_scores(spark):
    rng = np.random.default_rng(3)
    score = rng.normal(size=20_000)
    y = (rng.random(20_000) < 1 / (1 + np.exp(-score))).astype(int)
    df = spark.createDataFrame([(float(s), int(c)) for s, c in zip(score, y)], "margin double, Class int")
    exact = op.roc_auc(df).first()["auc"]
    binned = op.binned_roc_auc(df, num_bins=100).first()["auc"]
    assert binned == pytest.approx(exact, abs=0.005) and binned != exact


def test_ingest_profile(spark, data_dir, out):
    profile = {(r["metric"], r["name"]): r["value"] for r in ingest.ingest_profile(spark, data_dir, out).collect()}
    staged = read_parquet(spark, f"{out}/staged")
    parsed = ingest.csv_scan(spark, data_dir)
    assert staged.count() == parsed.count() == profile[("class_total", "all")]
    assert staged.columns == ["id", *VARIABLES]
    counts = {str(r["Class"]) if r["Class"] is not None else "null": r["n"]
              for r in op.class_distribution(parsed).collect()}
    assert {k[1]: v for k, v in profile.items() if k[0] == "class_count"} == counts
    fraud = profile[("class_name_count", "Fraud (Class 1)")]
    assert fraud + profile[("class_name_count", "Normal (Class 0)")] == profile[("class_total", "all")]
    corr = {r["feature"]: r["corr"] for r in op.target_correlations(parsed, features=PROFILE_FEATURES).collect()}
    for f in PROFILE_FEATURES:
        got = profile[("label_corr", f)]
        assert (got is None and corr[f] is None) or got == pytest.approx(corr[f], abs=1e-12)
    assert read_parquet(spark, f"{out}/quarantine").count() == ingest.csv_quarantine(spark, data_dir).count()


def test_report_is_one_headed_csv_file_replaced_on_rerun(spark, data_dir, out):
    txn = load(spark, data_dir, CARD_TXN)
    first = correlation_report_of(spark, txn, out).collect()
    second = correlation_report_of(spark, txn, out)
    files = [p for p in glob.glob(f"{out}/*") if not p.split("/")[-1].startswith(("_", "."))]
    assert len(files) == 1
    with open(files[0]) as fh:
        assert fh.readline().strip() == ",".join(["Fitur", *VARIABLES])
    assert_same_rows(second, first)
    sink = screening.csv_report_sink(spark, data_dir, f"{out}-sink")
    assert_same_rows(sink, load(spark, data_dir, "corr_saved").select("Fitur", *VARIABLES).collect())


def test_matrix_laws(spark, data_dir):
    cells = screening.correlation_matrix(spark, data_dir).toPandas()
    m = cells.pivot(index="feature_x", columns="feature_y", values="corr").loc[VARIABLES, VARIABLES]
    a = m.to_numpy(dtype=float)
    assert np.allclose(np.diag(a), 1.0)
    finite = np.isfinite(a)
    assert np.allclose(a[finite], a.T[finite])
    assert np.all(np.abs(a[finite]) <= 1.0)
    if finite.all():
        assert np.linalg.eigvalsh(a).min() > -1e-9


def test_three_phase_run(spark, data_dir, out):
    lines = load(spark, data_dir, "txn_csv_lines")
    usable = op.usable_rows(ingest.csv_scan(spark, data_dir))
    positives = op.downsample(usable).filter("Class = 1").count()
    if positives == 0:
        with pytest.raises(Exception, match="both classes"):
            study.run_study(spark, lines, out)
        return
    outputs = study.run_study(spark, lines, out)
    assert read_parquet(spark, f"{out}/phase1/staged").count() == ingest.csv_scan(spark, data_dir).count()
    assert outputs["matrix"].count() == 30
    row = outputs["metrics"].first()
    assert all(row[k] is None or 0.0 <= row[k] <= 1.0 for k in ("auc", "f1", "precision", "recall"))
    again = study.run_study(spark, lines, out)
    assert again["matrix"].count() == 30


def test_class_weights_fail_without_a_class(spark):
    df = spark.createDataFrame([(0,), (0,)], "Class int")
    with pytest.raises(Exception, match="both classes"):
        op.class_weights(df).collect()


def test_pearson_laws(spark, data_dir):
    txn = load(spark, data_dir, CARD_TXN)
    a = op.pearson(txn, "V4", "Class").first()["corr"]
    b = op.pearson(txn, "Class", "V4").first()["corr"]
    scaled = txn.withColumn("V4", txn["V4"] * 3.0 + 7.0)
    c = op.pearson(scaled, "V4", "Class").first()["corr"]
    assert a == pytest.approx(b, abs=1e-12) and a == pytest.approx(c, abs=1e-9)
    assert -1.0 <= a <= 1.0 and not math.isnan(a)
    assert profiling.target_correlations_all(spark, data_dir).count() == len(FEATURES)


def test_bucketed_running_totals_equal_single_bucket(spark):
    rng = np.random.default_rng(11)
    score = np.round(rng.normal(size=5000), 2)
    score[:1500] = 0.25
    y = (rng.random(5000) < 0.3).astype(int)
    groups = np.where(rng.random(5000) < 0.4, "big", "small")
    df = spark.createDataFrame(
        [(str(g), float(s), int(c)) for g, s, c in zip(groups, score, y)], "run_id string, margin double, Class int"
    )
    one = op.roc_curve(df, group_cols=["run_id"]).collect()
    auc_one = op.roc_auc(df, group_cols=["run_id"]).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_same_rows(op.roc_curve(df, group_cols=["run_id"]), one)
        assert_same_rows(op.roc_auc(df, group_cols=["run_id"]), auc_one)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_groups_without_usable_rows_keep_their_row(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("a", 0.5, 0), ("b", None, 1)], "run_id string, margin double, Class int")
    assert {r.run_id: r.auc for r in op.binned_roc_auc(df, group_cols=["run_id"]).collect()} == {"a": 1.0, "b": None}
    assert [r.tp for r in op.roc_curve(df, group_cols=["run_id"]).where("run_id = 'b'").collect()] == [0]


def test_constant_columns_have_no_correlation(spark):
    df = spark.createDataFrame([(1.0, float(i), i % 2) for i in range(6)], "V1 double, V2 double, Class int")
    assert op.pearson(df, "V1", "Class").first()["corr"] is None
    assert op.pearson(df, "V2", "V1").first()["corr"] is None
    assert op.pearson(df, "V2", "Class").first()["corr"] is not None


def test_matrix_is_stable_for_large_means(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=3000)
    y = 0.5 * x + rng.normal(size=3000)
    df = spark.createDataFrame(
        [(float(a + 1e9), float(b - 1e9)) for a, b in zip(x, y)], "a double, b double"
    )
    got = {(r["feature_x"], r["feature_y"]): r["corr"] for r in op.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-6)


def test_saved_matrix_round_trips_through_a_csv_report(spark, data_dir, out):
    from fraudlens.sources import matrix_from_table, read_matrix, write_report

    saved = load(spark, data_dir, "corr_saved")
    write_report(saved, out)
    assert_same_rows(read_matrix(spark, out), matrix_from_table(saved).collect())
