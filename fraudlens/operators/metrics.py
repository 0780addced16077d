"""Evaluation of scored rows: ROC curves, AUC and per-class metrics.

Rows count when their label is 0 or 1. The ROC side uses rows with a
non-NULL score; the class side uses rows with a non-NULL prediction. For
class ``c`` with ``n_c`` rows: ``P_c = TP_c / predicted_c``,
``R_c = TP_c / n_c`` and ``F_c = 2 P_c R_c / (P_c + R_c)``, each 0 on a zero
denominator; "weighted" averages them by ``n_c / n``. Weighted recall is
therefore accuracy, and weighted F1 is not the harmonic mean of weighted
precision and recall.

Everything is computed from one aggregate of the rows by (group, score):
counts of positives and negatives at each distinct score plus partial
confusion counts. Running totals over descending scores
(:mod:`fraudlens.operators.cumulative`) then give exact ROC points, and

    AUC = sum over scores of  neg(s) * (tp(>= s) - pos(s) / 2)  / (P * N),

which counts tied positive-negative pairs as one half and needs no lag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import guarded_ratio, is_usable
from fraudlens.operators.cumulative import running_totals
from fraudlens.schema import LABEL


def _by_score(df: DataFrame, groups: list[str], label: str, score: str, prediction: str | None) -> DataFrame:
    y = F.col(label)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == 1).alias("pos"),
        F.count_if(y == 0).alias("neg"),
    ]
    if prediction is not None:
        p = F.col(prediction)
        aggs += [
            F.count_if((y == 0) & p.isNotNull()).alias("c_n0"),
            F.count_if((y == 1) & p.isNotNull()).alias("c_n1"),
            F.count_if((p == 0) & y.isin(0, 1)).alias("c_p0"),
            F.count_if((p == 1) & y.isin(0, 1)).alias("c_p1"),
            F.count_if((p == 0) & (y == 0)).alias("c_tp0"),
            F.count_if((p == 1) & (y == 1)).alias("c_tp1"),
        ]
    return df.groupBy(*groups, score).agg(*aggs)


def _attach_totals(rows: DataFrame, totals: DataFrame, groups: list[str], cols: list[str]) -> DataFrame:
    """Give every row its group's totals.

    With groups this is a join against one row per group (broadcast by
    adaptive execution when small). Without groups the single totals row is
    read as a scalar subquery, so no join is needed.
    """
    if not groups:
        one = totals.select(F.struct(*cols).alias("_t")).scalar()
        return rows.select("*", *[one.getField(c).alias(c) for c in cols])
    keyed = totals.select(*[F.col(g).alias(f"_k_{g}") for g in groups], *cols)
    joined = rows.join(keyed, [rows[g].eqNullSafe(keyed[f"_k_{g}"]) for g in groups], "inner")
    return joined.drop(*[f"_k_{g}" for g in groups])


def _class_metrics(n_c: Column, pred_c: Column, tp_c: Column) -> tuple[Column, Column, Column]:
    precision = F.coalesce(guarded_ratio(tp_c.cast("double"), pred_c.cast("double")), F.lit(0.0))
    recall = F.coalesce(guarded_ratio(tp_c.cast("double"), n_c.cast("double")), F.lit(0.0))
    f1 = F.coalesce(guarded_ratio(F.lit(2.0) * precision * recall, precision + recall), F.lit(0.0))
    return precision, recall, f1


def _weighted(n0: Column, n1: Column, v0: Column, v1: Column) -> Column:
    n = (n0 + n1).cast("double")
    return guarded_ratio(n0 * v0 + n1 * v1, n)


def evaluate(
    df: DataFrame,
    label: str = LABEL,
    score: str = "margin",
    prediction: str | None = "prediction",
    group_cols=(),
) -> DataFrame:
    """One evaluation row per group.

    Columns: the group columns, ``n_rows`` (all rows), ``n_neg``/``n_pos``
    (label 0/1 with a score), ``auc`` (exact, NULL without both classes) and,
    with a prediction column, the confusion counts ``n0, n1, pred0, pred1,
    tp0, tp1`` and the weighted ``f1``, ``precision`` and ``recall``.
    """
    groups = list(group_cols)
    by_score = _by_score(df, groups, label, score, prediction)
    cum = running_totals(by_score, groups, score, ["pos"])
    has = F.col(score).isNotNull()
    aggs = [
        F.sum("rows").alias("n_rows"),
        F.sum(F.when(has, F.col("neg")).otherwise(0)).alias("n_neg"),
        F.sum(F.when(has, F.col("pos")).otherwise(0)).alias("n_pos"),
        F.sum(F.when(has, F.col("neg") * (F.col("cum_pos") - F.col("pos") / F.lit(2.0)))).alias("_area"),
    ]
    if prediction is not None:
        aggs += [F.sum(f"c_{k}").alias(k) for k in ("n0", "n1", "p0", "p1", "tp0", "tp1")]
    out = cum.groupBy(*groups).agg(*aggs)
    pn = F.col("n_pos").cast("double") * F.col("n_neg")
    cols = [*groups, "n_rows", "n_neg", "n_pos", F.when(pn > 0, F.col("_area") / pn).alias("auc")]
    if prediction is not None:
        p0, r0, f0 = _class_metrics(F.col("n0"), F.col("p0"), F.col("tp0"))
        p1, r1, f1 = _class_metrics(F.col("n1"), F.col("p1"), F.col("tp1"))
        n0, n1 = F.col("n0"), F.col("n1")
        cols += [
            "n0",
            "n1",
            F.col("p0").alias("pred0"),
            F.col("p1").alias("pred1"),
            "tp0",
            "tp1",
            _weighted(n0, n1, f0, f1).alias("f1"),
            _weighted(n0, n1, p0, p1).alias("precision"),
            _weighted(n0, n1, r0, r1).alias("recall"),
        ]
    return out.select(*cols)


def confusion(df: DataFrame, label: str = LABEL, prediction: str = "prediction", group_cols=()) -> DataFrame:
    """Confusion counts per group: ``n0, n1, pred0, pred1, tp0, tp1``.

    Rows count when the label is 0 or 1 and the prediction is not NULL.
    """
    y, p = F.col(label), F.col(prediction)
    # No pre-filter: every group keeps a row even when none of its rows count.
    return df.groupBy(*group_cols).agg(
        F.count_if((y == 0) & p.isNotNull()).alias("n0"),
        F.count_if((y == 1) & p.isNotNull()).alias("n1"),
        F.count_if((p == 0) & y.isin(0, 1)).alias("pred0"),
        F.count_if((p == 1) & y.isin(0, 1)).alias("pred1"),
        F.count_if((p == 0) & (y == 0)).alias("tp0"),
        F.count_if((p == 1) & (y == 1)).alias("tp1"),
    )


def weighted_metrics(df: DataFrame, label: str = LABEL, prediction: str = "prediction", group_cols=()) -> DataFrame:
    """Weighted F1, precision and recall per group, from one aggregate."""
    return weighted_from_counts(confusion(df, label, prediction, group_cols), group_cols)


def weighted_from_counts(counts: DataFrame, keep=()) -> DataFrame:
    """Weighted F1, precision and recall from the counts of :func:`confusion`, beside the ``keep`` columns."""
    p0, r0, f0 = _class_metrics(F.col("n0"), F.col("pred0"), F.col("tp0"))
    p1, r1, f1 = _class_metrics(F.col("n1"), F.col("pred1"), F.col("tp1"))
    n0, n1 = F.col("n0"), F.col("n1")
    return counts.select(
        *keep,
        _weighted(n0, n1, f0, f1).alias("f1"),
        _weighted(n0, n1, p0, p1).alias("precision"),
        _weighted(n0, n1, r0, r1).alias("recall"),
    )


def class_report(df: DataFrame, label: str = LABEL, prediction: str = "prediction", group_cols=()) -> DataFrame:
    """Per group and class 0 and 1: ``support, tp, fp, fn, precision, recall, f1``."""
    c = confusion(df, label, prediction, group_cols)

    def row(cls: int) -> Column:
        me = str(cls)
        n, pred, tp = F.col(f"n{me}"), F.col(f"pred{me}"), F.col(f"tp{me}")
        precision, recall, f1 = _class_metrics(n, pred, tp)
        return F.struct(
            F.lit(cls).alias(label),
            n.alias("support"),
            tp.alias("tp"),
            (pred - tp).alias("fp"),
            (n - tp).alias("fn"),
            precision.alias("precision"),
            recall.alias("recall"),
            f1.alias("f1"),
        )

    return c.select(*group_cols, F.inline(F.array(row(0), row(1))))


def roc_curve(
    df: DataFrame,
    label: str = LABEL,
    score: str = "margin",
    group_cols=(),
) -> DataFrame:
    """Exact ROC points per group: one per distinct score, plus the origin.

    ``(groups, threshold, fp, tp, fpr, tpr)``: ``fp``/``tp`` count negatives and
    positives with a score at or above the threshold. The origin has a NULL
    threshold and ``fp = tp = 0``. Rates are NULL on a zero denominator.
    """
    groups = list(group_cols)
    used = df.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull())
    by_score = _by_score(used, groups, label, score, None)
    cum = running_totals(by_score, groups, score, ["pos", "neg"])
    scored = F.col(score).isNotNull()
    totals = df.groupBy(*groups).agg(
        F.count_if(scored & (F.col(label) == 1)).alias("_P"), F.count_if(scored & (F.col(label) == 0)).alias("_N")
    )
    points = _attach_totals(cum, totals, groups, ["_P", "_N"])
    curve = points.select(
        *groups,
        F.col(score).alias("threshold"),
        F.col("cum_neg").cast("long").alias("fp"),
        F.col("cum_pos").cast("long").alias("tp"),
        guarded_ratio(F.col("cum_neg").cast("double"), F.col("_N").cast("double")).alias("fpr"),
        guarded_ratio(F.col("cum_pos").cast("double"), F.col("_P").cast("double")).alias("tpr"),
    )
    origin = totals.select(
        *groups,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("fp"),
        F.lit(0).cast("long").alias("tp"),
        guarded_ratio(F.lit(0.0), F.col("_N").cast("double")).alias("fpr"),
        guarded_ratio(F.lit(0.0), F.col("_P").cast("double")).alias("tpr"),
    )
    return curve.unionByName(origin)


def pr_curve(df: DataFrame, label: str = LABEL, score: str = "margin", group_cols=()) -> DataFrame:
    """Exact precision-recall points per group, one per distinct score.

    ``(groups, threshold, tp, fp, precision, recall, average_precision)``. The
    average weights each point's precision by the recall it adds, without
    interpolation. It and the recall are NULL in a group without positives.
    """
    groups = list(group_cols)
    used = df.filter(F.col(label).isin(0, 1) & is_usable(score))
    cum = running_totals(_by_score(used, groups, label, score, None), groups, score, ["pos", "neg"])
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    cum = cum.withColumn("precision", precision)
    totals = cum.groupBy(*groups).agg(F.sum("pos").alias("_P"), F.sum(F.col("precision") * F.col("pos")).alias("_area"))
    positives = F.col("_P").cast("double")
    return _attach_totals(cum, totals, groups, ["_P", "_area"]).select(
        *groups,
        F.col(score).alias("threshold"),
        F.col("cum_pos").cast("long").alias("tp"),
        F.col("cum_neg").cast("long").alias("fp"),
        "precision",
        guarded_ratio(F.col("cum_pos").cast("double"), positives).alias("recall"),
        guarded_ratio(F.col("_area"), positives).alias("average_precision"),
    )


def threshold_report(df: DataFrame, thresholds, label: str = LABEL, score: str = "probability", group_cols=()) -> DataFrame:
    """Confusion counts, precision and recall of flagging scores above each threshold.

    All thresholds are counted in one aggregate, and every group keeps its rows.
    """
    y, s = F.col(label), F.col(score)
    counts = [F.count_if((y == c) & is_usable(score)).alias(f"n{c}") for c in (0, 1)]
    counts += [
        F.count_if((y == c) & is_usable(score) & (s > F.lit(float(t)))).alias(f"above{c}_{i}") for i, t in enumerate(thresholds) for c in (0, 1)
    ]

    def row(i: int, threshold: float) -> Column:
        tp, fp = F.col(f"above1_{i}"), F.col(f"above0_{i}")
        precision, recall, _ = _class_metrics(F.col("n1"), tp + fp, tp)
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            tp.alias("tp"),
            fp.alias("fp"),
            (F.col("n1") - tp).alias("fn"),
            (F.col("n0") - fp).alias("tn"),
            precision.alias("precision"),
            recall.alias("recall"),
        )

    rows = F.array(*[row(i, t) for i, t in enumerate(thresholds)])
    return df.groupBy(*group_cols).agg(*counts).select(*group_cols, F.inline(rows))


def calibration_table(df: DataFrame, label: str = LABEL, probability: str = "probability", group_cols=(), bins: int = 10) -> DataFrame:
    """Mean predicted probability and observed share of positives per group and bin.

    Bin ``k`` starts at ``k / bins``; the last one includes 1.
    """
    p = F.col(probability)
    number = sum(((p >= F.lit(k / bins)).cast("int") for k in range(1, bins)), F.lit(0))
    used = df.filter(F.col(label).isin(0, 1) & p.between(0.0, 1.0))
    return used.groupBy(*group_cols, number.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 1).alias("n_pos"),
        F.avg(p).alias("mean_probability"),
        F.avg(F.col(label).cast("double")).alias("fraud_share"),
    )


def roc_auc(
    df: DataFrame,
    label: str = LABEL,
    score: str = "margin",
    group_cols=(),
) -> DataFrame:
    """Exact area under the ROC curve per group, ties counted half."""
    ev = evaluate(df, label, score, None, group_cols)
    return ev.select(*group_cols, "auc")


def binned_roc_auc(
    df: DataFrame,
    label: str = LABEL,
    score: str = "margin",
    group_cols=(),
    num_bins: int = 1000,
) -> DataFrame:
    """Area under an ROC curve of at most ``num_bins + 1`` points per group.

    Consecutive distinct scores are merged into bins of equal count, as
    MLlib's binary evaluator does by default, and the exact ROC points at bin
    ends are joined by straight lines from (0, 0) to (1, 1). NULL without both
    classes. Each group keeps at most ``num_bins`` points, so the final window
    per group is bounded.
    """
    groups = list(group_cols)
    used = df.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull())
    by_score = _by_score(used, groups, label, score, None)
    cum = running_totals(by_score, groups, score, ["pos", "neg"])
    totals = by_score.groupBy(*groups).agg(
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N"), F.count(F.lit(1)).alias("_D")
    )
    points = _attach_totals(cum, totals, groups, ["_P", "_N", "_D"])
    width = F.ceil(F.col("_D") / F.lit(float(num_bins)))
    kept = points.filter((F.col("rank") % width == 0) | (F.col("rank") == F.col("_D")))
    rates = kept.select(
        *groups,
        "rank",
        "_P",
        "_N",
        guarded_ratio(F.col("cum_neg").cast("double"), F.col("_N").cast("double")).alias("x"),
        guarded_ratio(F.col("cum_pos").cast("double"), F.col("_P").cast("double")).alias("y"),
    )
    w = Window.partitionBy(*groups).orderBy("rank") if groups else Window.orderBy("rank")
    prev_x = F.coalesce(F.lag("x").over(w), F.lit(0.0))
    prev_y = F.coalesce(F.lag("y").over(w), F.lit(0.0))
    trapezoids = rates.select(
        *groups, "_P", "_N", ((F.col("x") - prev_x) * (F.col("y") + prev_y) / F.lit(2.0)).alias("_a")
    )
    area = trapezoids.groupBy(*groups).agg(
        F.sum("_a").alias("_area"), F.max("_P").alias("_P"), F.max("_N").alias("_N")
    )
    area = area.select(*groups, F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_area")).alias("auc"))
    if not groups:
        return area
    # A group without any usable row keeps its row, with a NULL area.
    every = df.select(*groups).distinct()
    keyed = area.select(*[F.col(g).alias(f"_k_{g}") for g in groups], "auc")
    return every.join(keyed, [every[g].eqNullSafe(keyed[f"_k_{g}"]) for g in groups], "left").select(*groups, "auc")
