"""Plan shape and agreement with MLlib's evaluators."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fraudlens import operators as op
from fraudlens.functions import all_usable
from fraudlens.plans import evaluation, experiment, profiling, sampling, screening
from fraudlens.schema import VARIABLES
from fraudlens.tables import SCORES, load

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_label_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(profiling.class_filter(spark, data_dir))
    assert "EqualTo(Class,1)" in plan


def test_screens_and_thinning_scan_once(spark, data_dir):
    for df in (profiling.target_correlations_all(spark, data_dir), sampling.class_downsample(spark, data_dir)):
        assert plan_of(df).count("FileScan parquet") == 1


def test_projections_read_only_their_columns(spark, data_dir):
    plan = plan_of(profiling.class_rate_by_merchant(spark, data_dir))
    assert "ReadSchema: struct<Class:int,merchant_id:bigint>" in plan


def test_no_plan_evaluates_python(spark, data_dir):
    jobs = [
        profiling.target_correlations_all,
        profiling.id_version_conflicts,
        screening.top_features_entry,
        sampling.train_test_split,
        evaluation.run_metrics_summary,
        evaluation.roc_curve,
        evaluation.saved_model_evaluation,
        experiment.weighted_split_tables,
    ]
    for job in jobs:
        plan = plan_of(job(spark, data_dir))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_metrics_agree_with_mllib(spark, data_dir):
    scores = load(spark, data_dir, SCORES)
    used = scores.filter(F.col("Class").isin(0, 1) & F.col("margin").isNotNull())
    runs = [r[0] for r in used.select("run_id").distinct().collect()]
    ours = {r["run_id"]: r for r in op.evaluate(scores, group_cols=["run_id"]).collect()}
    for run in runs:
        part = used.filter(F.col("run_id") == run).select(
            F.col("Class").cast("double").alias("label"),
            array_to_vector(F.array(-F.col("margin"), F.col("margin"))).alias("raw"),
        )
        if part.select("label").distinct().count() < 2:
            continue
        auc = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", numBins=0).evaluate(part)
        assert ours[run]["auc"] == pytest.approx(auc, abs=1e-9)
        predicted = scores.filter(
            (F.col("run_id") == run) & F.col("Class").isin(0, 1) & F.col("prediction").isNotNull()
        ).select(F.col("Class").cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction"))
        multi = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
        for ours_name, theirs in (("f1", "f1"), ("precision", "weightedPrecision"), ("recall", "weightedRecall")):
            value = multi.evaluate(predicted, {multi.metricName: theirs})
            assert ours[run][ours_name] == pytest.approx(value, abs=1e-9), (run, ours_name)


def test_pair_and_matrix_agree(spark, data_dir):
    txn = load(spark, data_dir, "card_txn")
    cells = {(r["feature_x"], r["feature_y"]): r["corr"] for r in op.correlation_matrix(txn).collect()}
    listwise = txn.filter(all_usable(VARIABLES))
    pair = op.pearson(listwise, "V4", "Class").first()["corr"]
    assert cells[("V4", "Class")] == pytest.approx(pair, abs=1e-9)
