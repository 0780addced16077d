"""Class profiles and inverse-frequency class weights.

Every operator here is one aggregation with map-side partial aggregation, so
the shuffle carries one row per group and partition, never the table. Weights
are joined back as a two-row table (one row per class), a size that holds at
any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import guarded_ratio
from fraudlens.schema import FEATURES, LABEL


def class_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value, NULL and unknown codes included: ``(label, n)``."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def class_totals(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value plus a grand total: ``(label, is_total, n)``.

    The total comes from a rollup; ``grouping`` tells it apart from the group
    of NULL labels, which also shows a NULL label.
    """
    return (
        df.rollup(label)
        .agg(F.count(F.lit(1)).alias("n"), F.grouping(label).alias("_g"))
        .select(label, (F.col("_g") == 1).alias("is_total"), "n")
    )


def binary_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Negatives, positives and their sum in one pass: ``(n_neg, n_pos, n)``.

    Rows whose label is NULL or another code are not counted.
    """
    c = F.col(label)
    return df.agg(F.count_if(c == 0).alias("n_neg"), F.count_if(c == 1).alias("n_pos")).select(
        "n_neg", "n_pos", (F.col("n_neg") + F.col("n_pos")).alias("n")
    )


def _weights_row(n_neg: Column, n_pos: Column) -> list[Column]:
    total = (n_neg + n_pos).cast("double")
    missing = F.raise_error(F.lit("class weights need rows of both classes 0 and 1"))
    w_neg = F.when((n_neg > 0) & (n_pos > 0), total / (F.lit(2.0) * n_neg)).otherwise(missing)
    w_pos = F.when((n_neg > 0) & (n_pos > 0), total / (F.lit(2.0) * n_pos)).otherwise(missing)
    return [w_neg.cast("double").alias("w_neg"), w_pos.cast("double").alias("w_pos")]


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Inverse-frequency weights ``N / (2 n_c)``: ``(label, n, weight)``.

    Only labels 0 and 1 count. Each class then weighs ``N / 2`` in total. The
    job fails with a clear error when either class has no rows, instead of
    dividing by zero.
    """
    counts = binary_counts(df, label)
    rows = counts.select("n_neg", "n_pos", *_weights_row(F.col("n_neg"), F.col("n_pos")))
    return rows.select(
        F.inline(
            F.array(
                F.struct(F.lit(0).alias(label), F.col("n_neg").alias("n"), F.col("w_neg").alias("weight")),
                F.struct(F.lit(1).alias(label), F.col("n_pos").alias("n"), F.col("w_pos").alias("weight")),
            )
        )
    )


def with_class_weights(
    df: DataFrame, label: str = LABEL, weights: DataFrame | None = None, out: str = "weight"
) -> DataFrame:
    """Rows with label 0 or 1, each with the weight of its class.

    ``weights`` defaults to :func:`class_weights` of the same rows; pass the
    weights of another table (for example a training part) to reuse them.
    The weight table has exactly two rows, so it is broadcast.
    """
    rows = df.filter(F.col(label).isin(0, 1))
    w = class_weights(rows, label) if weights is None else weights
    w = w.select(F.col(label).alias("_wl"), F.col("weight").alias(out))
    return rows.join(F.broadcast(w), rows[label] == w["_wl"], "inner").drop("_wl")


def class_rates(df: DataFrame, by: Column, name: str, label: str = LABEL) -> DataFrame:
    """Label counts and fraud share per group of ``by``.

    ``(name, n, n_neg, n_pos, n_other, fraud_share)``: ``n_other`` counts NULL
    and unknown labels, and ``fraud_share = n_pos / (n_neg + n_pos)`` is NULL
    when the group has no labelled rows. A NULL group is a group of its own.
    """
    c = F.col(label)
    agg = df.groupBy(by.alias(name)).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(c == 0).alias("n_neg"),
        F.count_if(c == 1).alias("n_pos"),
    )
    return agg.select(
        name,
        "n",
        "n_neg",
        "n_pos",
        (F.col("n") - F.col("n_neg") - F.col("n_pos")).alias("n_other"),
        guarded_ratio(F.col("n_pos").cast("double"), (F.col("n_neg") + F.col("n_pos")).cast("double")).alias(
            "fraud_share"
        ),
    )


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def feature_shift(df: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Count, mean and deviation of each feature per class, and their standardised difference.

    Missing and infinite values are left out feature by feature. Values are
    laid out by feature position within the scan and combined before the
    shuffle, so only one small state per feature and partition moves.
    """
    values = F.array(*[F.col(f"`{f}`").cast("double") for f in features])
    long = df.filter(F.col(label).isin(0, 1)).select(label, F.posexplode(values).alias("at", "x"))
    sides = [(name, F.when(F.col(label) == c, F.col("x"))) for c, name in ((0, "neg"), (1, "pos"))]
    stats = long.filter(F.abs("x") < float("inf")).groupBy("at").agg(
        *[f(x).alias(f"{part}_{name}") for name, x in sides for part, f in (("n", F.count), ("mean", F.avg), ("sd", F.stddev_samp))]
    )
    wanted = df.sparkSession.createDataFrame(list(enumerate(features)), "at int, feature string")
    pooled = F.sqrt((F.col("sd_neg") * F.col("sd_neg") + F.col("sd_pos") * F.col("sd_pos")) / 2)
    return wanted.join(F.broadcast(stats), "at", "left").select(
        "feature",
        F.coalesce("n_neg", F.lit(0)).alias("n_neg"),
        "mean_neg",
        "sd_neg",
        F.coalesce("n_pos", F.lit(0)).alias("n_pos"),
        "mean_pos",
        "sd_pos",
        guarded_ratio(F.col("mean_pos") - F.col("mean_neg"), pooled).alias("std_diff"),
    )
