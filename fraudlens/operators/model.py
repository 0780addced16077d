"""Cost-sensitive logistic regression: fitting with MLlib, scoring in SQL.

Fitting uses MLlib's distributed L-BFGS (one tree aggregation of the weighted
gradient per iteration). The objective is the weighted log-loss without a
penalty, whose optimum does not depend on MLlib's internal standardisation;
the tolerance is tighter than MLlib's default so the fit reaches that optimum.

A fitted or saved model is a small ``(term, coefficient)`` table: one
intercept and one coefficient per feature on the raw, unscaled feature.
Scoring turns it into a plain column expression
``margin = intercept + sum(coefficient * feature)``, so scoring stays inside
generated code with no vector conversion and no Python.
"""

from __future__ import annotations

import warnings

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import all_usable
from fraudlens.schema import FEATURES, INTERCEPT, LABEL


def fit(
    df: DataFrame,
    features=FEATURES,
    label: str = LABEL,
    weight: str | None = None,
    max_iter: int = 200,
    tol: float = 1e-10,
    reg_param: float = 0.0,
) -> LogisticRegressionModel:
    """Fit a binary logistic regression of ``label`` on ``features``.

    ``weight`` names a per-row weight column (class weights make the fit
    cost-sensitive). Each L-BFGS iteration is one pass over the rows; the
    card data converge in 30 to 60 iterations at this tolerance, and
    ``max_iter`` bounds the passes when training rows are separable and no
    optimum exists; a fit that reaches it warns. Rows must have labels 0/1 and complete features. Fails
    with a clear error when a class is missing, since the fit has no optimum.
    """
    feats = list(features)
    y = F.col(label)
    counts = df.agg(F.count_if(y == 0).alias("n0"), F.count_if(y == 1).alias("n1")).first()
    if not counts["n0"] or not counts["n1"]:
        raise ValueError(
            f"logistic fit needs rows of both classes; got {counts['n0']} of class 0 and {counts['n1']} of class 1"
        )
    cols = [y.cast("double").alias(label)] + [F.col(f"`{c}`").cast("double").alias(c) for c in feats]
    if weight is not None:
        cols.append(F.col(weight).cast("double").alias(weight))
    data = VectorAssembler(inputCols=feats, outputCol="_features").transform(df.select(*cols))
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol=label,
        maxIter=max_iter,
        tol=tol,
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        family="binomial",
    )
    if weight is not None:
        lr.setWeightCol(weight)
    model = lr.fit(data.select(label, "_features", *([weight] if weight else [])))
    if model.summary.totalIterations >= max_iter:
        warnings.warn(f"the logistic fit stopped after {max_iter} iterations without converging", stacklevel=2)
    return model


def model_terms(spark: SparkSession, model: LogisticRegressionModel, features=FEATURES) -> DataFrame:
    """The model as ``(term, coefficient)`` rows: the intercept, then each feature."""
    coefs = [float(c) for c in model.coefficients.toArray()]
    rows = [(INTERCEPT, float(model.intercept))] + list(zip(list(features), coefs))
    return spark.createDataFrame(rows, "term string, coefficient double")


def load_terms(terms: DataFrame, model_id: str | None = None) -> dict[str, float]:
    """Read one model's terms to the driver as ``{term: coefficient}``.

    A model has one row per feature, whatever the data size.
    """
    rows = terms if model_id is None else terms.filter(F.col("model_id") == model_id)
    picked = rows.select("term", "coefficient").collect()
    if not picked:
        raise ValueError(f"no terms found for model {model_id!r}")
    return {r["term"]: float(r["coefficient"]) for r in picked}


def load_models(terms: DataFrame) -> dict[str, dict[str, float]]:
    """All models of a terms table as ``{model_id: {term: coefficient}}``."""
    picked = terms.select("model_id", "term", "coefficient").collect()
    models: dict[str, dict[str, float]] = {}
    for r in picked:
        models.setdefault(r["model_id"], {})[r["term"]] = float(r["coefficient"])
    return models


def margin_expr(terms: dict[str, float]) -> Column:
    """``intercept + sum(coefficient * feature)``, NULL if a used feature is NULL or NaN."""
    feats = [t for t in terms if t != INTERCEPT]
    total = F.lit(float(terms.get(INTERCEPT, 0.0)))
    for t in feats:
        total = total + F.lit(terms[t]) * F.col(f"`{t}`").cast("double")
    if not feats:
        return total
    return F.when(all_usable(feats), total)


def probability_expr(margin: Column) -> Column:
    """The logistic function of the margin."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def prediction_expr(margin: Column) -> Column:
    """1 when the probability exceeds 0.5, that is when the margin is positive."""
    return F.when(margin.isNotNull(), (margin > 0).cast("int"))


def score(df: DataFrame, terms: dict[str, float], keep=None) -> DataFrame:
    """Score rows with a model: ``keep`` columns plus margin, probability, prediction."""
    m = margin_expr(terms)
    kept = list(df.columns if keep is None else keep)
    scored = df.select(*kept, m.alias("margin"))
    return scored.select(
        *kept,
        "margin",
        probability_expr(F.col("margin")).alias("probability"),
        prediction_expr(F.col("margin")).alias("prediction"),
    )


def score_models(df: DataFrame, models: dict[str, dict[str, float]], keep=None) -> DataFrame:
    """Score every row with every model in one scan.

    Output: ``model_id``, the ``keep`` columns, margin, probability and
    prediction; one row per input row and model.
    """
    kept = list(df.columns if keep is None else keep)
    per_model = F.array(
        *[
            F.struct(F.lit(mid).alias("model_id"), margin_expr(t).alias("margin"))
            for mid, t in sorted(models.items())
        ]
    )
    long = df.select(*kept, F.inline(per_model))
    return long.select(
        "model_id",
        *kept,
        "margin",
        probability_expr(F.col("margin")).alias("probability"),
        prediction_expr(F.col("margin")).alias("prediction"),
    )
