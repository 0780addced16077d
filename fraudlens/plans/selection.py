"""Choosing a fraud model's features by cross-validation instead of by hand.

A penalty on the size of the coefficients sets those of weak features to zero.
Greater penalties keep fewer features. Each is judged by the log-loss of rows
that its fits have not seen.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import unit_hash
from fraudlens.operators.model import margin_expr
from fraudlens.plans.experiment import fitted_terms, training_rows
from fraudlens.schema import FEATURES, ID, LABEL
from fraudlens.session import run_dir
from fraudlens.sources import read_parquet, write_parquet

PENALTIES = (0.1, 0.03, 0.01, 0.003, 0.001)
FOLDS = 3

RESULT_SCHEMA = "penalty double, feature string, coefficient double, loss double, chosen boolean"


def _terms(rows: DataFrame, features: list[str], penalty: float) -> dict[str, float]:
    """A penalised fit of rows with a vector ``_features``, a label and a weight."""
    fit = LogisticRegression(
        featuresCol="_features", labelCol=LABEL, weightCol="weight", regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=500, tol=1e-8, family="binomial"
    )
    return fitted_terms(fit.fit(rows), features)


def select_features(rows: DataFrame, penalties=PENALTIES, features=FEATURES, folds: int = FOLDS) -> DataFrame:
    """One row per penalty and feature: ``coefficient``, the penalty's ``loss``, and whether it is ``chosen``.

    ``rows`` is a written table with an id, finite features, the label and a
    ``weight``. Features are divided by their sample deviation, and the
    coefficients belong to these; a constant feature gets 0. ``loss`` is the
    weighted mean log-loss of all rows, each scored by the fit on the other
    folds. Ids are dealt to folds by hash, so all rows of an id are in one.
    """
    feats = list(features)
    held = rows.select(
        F.count_if(F.col(LABEL) == 0), F.count_if(F.col(LABEL) == 1), *[F.stddev_samp(f"`{c}`") for c in feats]
    ).first()
    if not held[0] or not held[1]:
        raise ValueError(f"feature selection needs rows of both classes; got {held[0]} of class 0 and {held[1]} of class 1")
    varied = [c for c, d in zip(feats, held[2:]) if d]
    scale = {c: float(d) for c, d in zip(feats, held[2:]) if d}
    fold = F.floor(F.lit(folds) * unit_hash("fold", ID)).cast("int")
    scaled = rows.select(*[(F.col(f"`{c}`") / F.lit(scale[c])).alias(c) for c in varied], F.col(LABEL).cast("double").alias(LABEL), "weight", fold.alias("fold"))
    path = run_dir(rows.sparkSession, "scaled")
    write_parquet(VectorAssembler(inputCols=varied, outputCol="_features").transform(scaled), path)
    scaled = read_parquet(rows.sparkSession, path).persist()
    try:
        classes = scaled.groupBy("fold").agg(*[F.count_if(F.col(LABEL) == c) for c in (0, 1)]).collect()
        for f in range(folds):
            if any(sum(r[c] for r in classes if r.fold != f) == 0 for c in (1, 2)):
                raise ValueError(f"the rows outside fold {f} lack a class")
        whole = {p: _terms(scaled, varied, p) for p in penalties}
        parts = {(p, f): _terms(scaled.filter(F.col("fold") != f), varied, p) for p in penalties for f in range(folds)}
        side = F.when(F.col(LABEL) == 1, -1.0).otherwise(1.0)
        losses = []
        for p in penalties:
            margin = F.coalesce(*[F.when(F.col("fold") == f, margin_expr(parts[p, f])) for f in range(folds)]) * side
            # log(1 + e^m), written so that a great m doesn't overflow.
            losses.append(F.sum(F.col("weight") * (F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))))) / F.sum("weight"))
        loss = dict(zip(penalties, scaled.agg(*losses).first()))
    finally:
        scaled.unpersist()
    best = min(penalties, key=lambda p: (loss[p], -p))
    found = [(p, c, whole[p].get(c, 0.0), float(loss[p]), p == best) for p in penalties for c in feats]
    return rows.sparkSession.createDataFrame(found, RESULT_SCHEMA)


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and held-out loss of the fraud model at five penalties."""
    return select_features(training_rows(spark, data_dir, "selection"))
