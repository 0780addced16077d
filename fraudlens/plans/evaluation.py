"""Evaluation of stored scoring runs (``txn_scores``) and saved models (``model_terms``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import operators as op
from fraudlens.operators import intervals
from fraudlens.schema import ID, LABEL
from fraudlens.tables import CARD_TXN, MODEL_TERMS, SCORES, load

RUN = ["run_id"]
SAVED_MODEL = "cc-lr-weighted-v1"
#: Operating points that fraud review chooses from.
THRESHOLDS = (0.01, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, SCORES)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the margin per scoring run, ties counted half."""
    return op.roc_auc(_scores(spark, data_dir), LABEL, "margin", RUN)


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per run from at most 1001 exact ROC points."""
    return op.binned_roc_auc(_scores(spark, data_dir), LABEL, "margin", RUN, num_bins=1000)


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean of per-class F1 per run."""
    return op.weighted_metrics(_scores(spark, data_dir), LABEL, "prediction", RUN).select("run_id", "f1")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean of per-class precision per run."""
    return op.weighted_metrics(_scores(spark, data_dir), LABEL, "prediction", RUN).select("run_id", "precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean of per-class recall (accuracy) per run."""
    return op.weighted_metrics(_scores(spark, data_dir), LABEL, "prediction", RUN).select("run_id", "recall")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics per run and class."""
    return op.class_report(_scores(spark, data_dir), LABEL, "prediction", RUN)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC points per run: one per distinct margin, plus the origin."""
    return op.roc_curve(_scores(spark, data_dir), LABEL, "margin", RUN)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall points and average precision per run."""
    return op.pr_curve(_scores(spark, data_dir), LABEL, "margin", RUN)


def threshold_report(spark: SparkSession, data_dir: str, thresholds=THRESHOLDS) -> DataFrame:
    """What flagging above each probability threshold would catch and miss, per run."""
    return op.threshold_report(_scores(spark, data_dir), thresholds, LABEL, "probability", RUN)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted probability against the observed fraud share, per run and tenth."""
    return op.calibration_table(_scores(spark, data_dir), LABEL, "probability", RUN)


def run_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One evaluation row per run: counts, exact AUC, weighted F1/precision/recall."""
    ev = op.evaluate(_scores(spark, data_dir), LABEL, "margin", "prediction", RUN)
    return ev.select("run_id", "n_rows", "n_neg", "n_pos", "auc", "f1", "precision", "recall")


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and weighted F1, precision and recall per run, with 95% confidence intervals."""
    return intervals.metric_intervals(_scores(spark, data_dir), "run_id")


def logistic_score(spark: SparkSession, data_dir: str, model_id: str = SAVED_MODEL) -> DataFrame:
    """Score the staged transactions with a saved model."""
    terms = op.load_terms(load(spark, data_dir, MODEL_TERMS), model_id)
    return op.score(load(spark, data_dir, CARD_TXN), terms, keep=[ID])


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved model scored on the staged transactions and evaluated.

    All models score each row in one scan; the evaluation then groups by
    model.
    """
    models = op.load_models(load(spark, data_dir, MODEL_TERMS))
    scored = op.score_models(load(spark, data_dir, CARD_TXN), models, keep=[LABEL])
    ev = op.evaluate(scored, LABEL, "margin", "prediction", ["model_id"])
    return ev.select("model_id", (F.col("n_neg") + F.col("n_pos")).alias("n"), "auc", "f1", "precision", "recall")
