"""Keeping a fraud model in use: history features, drift, backtests, review queues."""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import is_finite
from fraudlens.operators.backtest import fit_periods, period_margins
from fraudlens.operators.drift import week_start, weekly_drift
from fraudlens.operators.history import merchant_history
from fraudlens.operators.metrics import evaluate
from fraudlens.operators.model import load_terms, prediction_expr
from fraudlens.operators.review import latest_margins, review_queue
from fraudlens.plans.evaluation import SAVED_MODEL
from fraudlens.schema import FEATURES, LABEL
from fraudlens.session import run_dir
from fraudlens.sources import read_parquet, write_parquet
from fraudlens.tables import CARD_TXN, MODEL_TERMS, load

PLACES = 50
RESULT_SCHEMA = "week_start date, n_train bigint, n_test bigint, auc double, f1 double, precision double, recall double"


def merchant_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment with its merchant's fraud record as known when it happened."""
    return merchant_history(load(spark, data_dir, CARD_TXN))


def weekly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature has moved from the first week, week by week."""
    return weekly_drift(load(spark, data_dir, CARD_TXN))


def fraud_review_queue(spark: SparkSession, data_dir: str, out_dir: str | None = None, places: int = PLACES) -> DataFrame:
    """Write each day's review queue, and the ids a saved model can't score.

    The queue goes to ``<out_dir>/queue`` and is returned; ids without a margin
    go to ``<out_dir>/unscored`` with their day.
    """
    base = out_dir or run_dir(spark, "review")
    terms = load_terms(load(spark, data_dir, MODEL_TERMS), SAVED_MODEL)
    write_parquet(latest_margins(load(spark, data_dir, CARD_TXN), terms), f"{base}/margins")
    margins = read_parquet(spark, f"{base}/margins")
    write_parquet(margins.filter(F.col("margin").isNull()).drop("margin"), f"{base}/unscored")
    write_parquet(review_queue(margins, places), f"{base}/queue")
    return read_parquet(spark, f"{base}/queue")


def backtest(txn: DataFrame, out_dir: str, features=FEATURES) -> DataFrame:
    """Test each week's payments with a model fitted on what was known before that week.

    A row trains the models of the weeks that start after both its payment and
    its load time. Weeks are numbered from the first one. ``<out_dir>/fits``
    gets a row per week: training rows, passes, and whether the fit converged.
    Returns ``(week_start, n_train, n_test, auc, f1, precision, recall)`` for
    every week with usable rows but the first.
    """
    spark, feats = txn.sparkSession, list(features)
    usable = txn.filter(F.col(LABEL).isin(0, 1) & reduce(lambda a, b: a & b, [is_finite(c) for c in feats]))
    rows = usable.select(
        F.col(LABEL).alias("label"),
        week_start("txn_ts").alias("week"),
        F.date_add(week_start(F.greatest("txn_ts", "load_ts")), 7).alias("known_week"),
        *feats,
    )
    write_parquet(rows, f"{out_dir}/rows")
    rows = read_parquet(spark, f"{out_dir}/rows")
    # One row per calendar week.
    weeks = sorted(r.week for r in rows.select("week").distinct().collect())
    if not weeks:
        return spark.createDataFrame([], RESULT_SCHEMA)
    number = {w: (w - weeks[0]).days // 7 for w in weeks[1:]}
    since = [F.floor(F.date_diff(F.col(c), F.lit(weeks[0])) / 7).cast("int") for c in ("week", "known_week")]
    rows = rows.select("label", since[0].alias("period"), since[1].alias("known_from"), *feats)

    fits = fit_periods(rows, feats, list(number.values()))
    report = [(w, fits[p].n_train, fits[p].passes, fits[p].converged) for w, p in number.items()]
    write_parquet(spark.createDataFrame(report, "week_start date, n_train bigint, passes int, converged boolean"), f"{out_dir}/fits")
    for week, n_train, passes, converged in report:
        if passes and not converged:
            warnings.warn(f"the fit for the week of {week} stopped after {passes} passes without converging", stacklevel=2)

    margins = period_margins(rows.filter("period > 0"), feats, fits).withColumn("prediction", prediction_expr(F.col("margin")))
    tested = evaluate(margins, "label", "margin", "prediction", ["period"])
    trained = spark.createDataFrame([(p, fits[p].n_train) for p in number.values()], "period int, n_train bigint")
    start = F.date_add(F.lit(weeks[0]), F.col("period") * 7).alias("week_start")
    return tested.join(trained, "period").select(start, "n_train", F.col("n_rows").alias("n_test"), "auc", "f1", "precision", "recall")


def out_of_time_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly test metrics of the class-weighted model on payments it has not seen."""
    return backtest(load(spark, data_dir, CARD_TXN), out_dir or run_dir(spark, "backtest"))
