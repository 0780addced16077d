"""Pearson correlations: pairs, label screens and the full matrix.

Pairs and label screens come from Spark's co-moment aggregates
(``regr_sxy``, ``regr_sxx``, ``regr_syy``), which update centred sums one row
at a time and merge partial results exactly, so they are numerically stable
and run with map-side partial aggregation. Rows are expanded to one row per
(feature, label) pair inside the scan's pipeline and
aggregated per pair: the expanded rows are never materialised or shuffled,
only one small state per pair and partition is. Each pair drops its own
incomplete rows (pairwise deletion).

The full matrix uses listwise deletion and MLlib's ``Correlation``, which
accumulates the Gram matrix of the rows with BLAS in one tree aggregation:
the cost per row is one symmetric rank-one update instead of hundreds of
aggregate expressions, and only a k x k state crosses the network.

An undefined correlation (fewer than two rows, or a side without variance)
is NULL; values are clipped to [-1, 1] against rounding.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import all_usable, clean, pearson_from_moments
from fraudlens.schema import FEATURES, LABEL, VARIABLES

PAIRWISE = "pairwise"
ZERO = "zero"


def _prepared(c: str, nulls: str) -> Column:
    if nulls == ZERO:
        # NULL counts as 0.0; a NaN stays NaN and poisons the result.
        return F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0))
    return clean(F.col(f"`{c}`"))


def pearson_stats(df: DataFrame, pairs: list[tuple[str, str]], nulls: str = PAIRWISE) -> DataFrame:
    """Co-moment sums per pair: ``(feature_x, feature_y, n, sxy, sxx, syy, nan)``.

    This is the mergeable state of a correlation: it also runs as a streaming
    aggregation, where it is updated as rows arrive.
    """
    cols = sorted({c for p in pairs for c in p})
    prepared = df.select(*[_prepared(c, nulls).alias(c) for c in cols])
    values = F.array(*[F.struct(F.col(f"`{a}`").alias("x"), F.col(f"`{b}`").alias("y")) for a, b in pairs])
    # A pair's position is cheaper to group by than its two names.
    long = prepared.select(F.posexplode(values).alias("pair", "v")).select("pair", "v.x", "v.y")
    sums = long.groupBy("pair").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.max(F.when(F.isnan("x") | F.isnan("y"), F.lit(1)).otherwise(F.lit(0))).alias("nan"),
    )
    names = [F.array(*[F.lit(p[side]) for p in pairs])[F.col("pair")].alias(c) for side, c in enumerate(("feature_x", "feature_y"))]
    return sums.select(*names, "n", "sxy", "sxx", "syy", "nan")


def correlation_from_stats(stats: DataFrame, nulls: str = PAIRWISE) -> DataFrame:
    """Pearson's r from :func:`pearson_stats`: ``(feature_x, feature_y, n, corr)``."""
    corr = pearson_from_moments(F.col("sxy"), F.col("sxx"), F.col("syy"))
    if nulls == ZERO:
        corr = F.when(F.col("nan") == 0, corr)
    return stats.select("feature_x", "feature_y", "n", F.when(F.col("n") >= 2, corr).alias("corr"))


def _pair_stats(df: DataFrame, pairs: list[tuple[str, str]], nulls: str = PAIRWISE) -> DataFrame:
    """One row per pair: ``(feature_x, feature_y, n, corr)``."""
    return correlation_from_stats(pearson_stats(df, pairs, nulls), nulls)


def pearson(df: DataFrame, x: str, y: str, nulls: str = PAIRWISE) -> DataFrame:
    """Pearson correlation of two columns: one row ``(corr)``.

    ``nulls="pairwise"`` skips rows where either value is NULL or NaN.
    ``nulls="zero"`` counts a NULL as 0.0 like the quick ``stat.corr`` check,
    and gives NULL when any value is NaN.
    """
    stats = _pair_stats(df, [(x, y)], nulls)
    # A global aggregate always returns one row, also for an empty table.
    return stats.agg(F.max("corr").alias("corr"))


def target_correlations(
    df: DataFrame, label: str = LABEL, features=None, nulls: str = PAIRWISE
) -> DataFrame:
    """Correlate each feature with the label: ``(feature, corr)``.

    Each feature is paired with the label on its own, so a row missing one
    feature still counts for the others. The label is used as a number.
    """
    feats = list(FEATURES if features is None else features)
    stats = _pair_stats(df, [(f, label) for f in feats], nulls)
    found = stats.select(F.col("feature_x").alias("feature"), "corr")
    # Keep one row per requested feature even when the table is empty.
    wanted = df.sparkSession.createDataFrame([(f,) for f in feats], "feature string")
    return wanted.join(F.broadcast(found), "feature", "left")


def correlation_matrix(df: DataFrame, cols=None) -> DataFrame:
    """All-pairs Pearson correlation over listwise-complete rows.

    Rows with a NULL or NaN in any of ``cols`` are dropped first, so every
    cell uses the same rows. The matrix comes from MLlib's ``Correlation``:
    one tree aggregation of the column sums and the Gram matrix, whose size is
    fixed by the column count, then a 30 x 30 array on the driver. Output:
    ``(feature_x, feature_y, corr)``, one row per ordered pair. The diagonal
    is 1; an undefined cell (a constant column, or under two rows) is NULL.
    """
    variables = list(VARIABLES if cols is None else cols)
    spark = df.sparkSession
    complete = df.filter(all_usable(variables)).select(*[F.col(f"`{v}`").cast("double").alias(v) for v in variables])
    k = len(variables)
    values = [[None] * k for _ in range(k)]
    # Pearson's r does not change when a column is shifted or scaled. Taking
    # off the mean keeps the one-pass covariance free of cancellation when a
    # mean is large against the spread, and dividing by the deviation keeps
    # columns of very small scale from counting as constant.
    head = complete.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(v).alias(v) for v in variables],
        *[F.stddev_pop(v).alias(f"_d_{v}") for v in variables],
    ).first()
    if head["_n"] >= 2:
        shifted = complete.select(
            *[((F.col(v) - F.lit(float(head[v]))) / F.lit(float(head[f"_d_{v}"] or 1.0))).alias(v) for v in variables]
        )
        vectors = VectorAssembler(inputCols=variables, outputCol="_v").transform(shifted).select("_v")
        matrix = Correlation.corr(vectors, "_v", "pearson").head()[0].toArray()
        for i in range(k):
            for j in range(k):
                v = float(matrix[i][j])
                values[i][j] = None if math.isnan(v) else max(-1.0, min(1.0, v))
    rows = [
        (variables[i], variables[j], 1.0 if i == j else values[i][j]) for i in range(k) for j in range(k)
    ]
    return spark.createDataFrame(rows, "feature_x string, feature_y string, corr double")


def to_wide(cells: DataFrame, cols=None, key: str = "feature") -> DataFrame:
    """Lay matrix cells out as a labelled square table ``(key, *cols)``.

    Values are read by name: the row comes from ``feature_x`` and the column
    from ``feature_y``. The pivot values are given, so no extra pass is needed
    to find them.
    """
    variables = list(VARIABLES if cols is None else cols)
    wide = cells.groupBy(F.col("feature_x").alias(key)).pivot("feature_y", variables).agg(F.first("corr"))
    return wide.select(key, *[F.col(f"`{v}`").cast("double").alias(v) for v in variables])


def heatmap_cells(wide: DataFrame, cols=None, key: str = "feature") -> DataFrame:
    """One row per matrix cell with grid positions and colour intensity.

    ``row_idx``/``col_idx`` are 1-based positions in ``cols`` on both axes and
    ``intensity = (corr + 1) / 2`` maps the fixed scale -1..1 onto 0..1. A
    NULL or NaN cell gives NULL for both.
    """
    variables = list(VARIABLES if cols is None else cols)
    order = F.array(*[F.lit(v) for v in variables])
    long = wide.select(F.col(key).alias("feature_x"), *[F.col(f"`{v}`") for v in variables]).unpivot(
        "feature_x", variables, "feature_y", "corr"
    )
    corr = clean("corr")
    return long.select(
        "feature_x",
        "feature_y",
        F.array_position(order, F.col("feature_x")).cast("int").alias("row_idx"),
        F.array_position(order, F.col("feature_y")).cast("int").alias("col_idx"),
        corr.alias("corr"),
        ((corr + F.lit(1.0)) / F.lit(2.0)).alias("intensity"),
    )


def target_slice(wide: DataFrame, label: str = LABEL, key: str = "feature") -> DataFrame:
    """The label's column of a wide matrix without its self-correlation."""
    return wide.filter(F.col(key) != label).select(
        F.col(key).alias("feature"), clean(F.col(f"`{label}`")).alias("corr")
    )
