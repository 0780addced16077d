"""Drift of feature distributions between weeks.

The distance between two weeks is the two-sample Kolmogorov-Smirnov statistic:
the greatest difference between their cumulative shares. It is exact, needs no
bins and does not depend on a feature's scale.

A first pass counts each week's values. Rows are then counted per feature, week
and distinct value. Each later week's counts stand beside the first week's in
one table, and a single pass of running totals over all features and weeks gives
both cumulative shares at every value. The totals are taken over ranges of
values, so neither a week nor a feature is handled by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import clean, guarded_ratio
from fraudlens.operators.classes import utc_day
from fraudlens.operators.cumulative import running_totals
from fraudlens.schema import FEATURES


def week_start(ts: Column | str) -> Column:
    """The date of the Sunday on which the timestamp's UTC week starts."""
    return F.date_sub(F.next_day(utc_day(ts), "SUN"), 7)


def weekly_drift(df: DataFrame, features=FEATURES, event_ts: str = "txn_ts") -> DataFrame:
    """Distance of every later week from the first, per feature.

    ``(week_start, feature, n_base, n_week, ks)``: the feature's values in the
    first week and in this one (neither NULL nor NaN), and their distance from
    0 to 1, NULL when either week has no values.
    """
    feats = list(features)
    used = [clean(f"`{c}`") for c in feats]
    # One row per calendar week: how many values of each feature it has.
    sizes = df.groupBy(week_start(event_ts)).agg(F.count(F.lit(1)), *[F.count(v) for v in used]).collect()
    sizes = {week: ns for week, _, *ns in sizes if week is not None}
    found = sorted(sizes)
    later = F.array(*[F.lit(w) for w in found[1:]]).cast("array<date>")

    values = df.select(week_start(event_ts).alias("week"), F.posexplode(F.array(*used)).alias("feature", "value"))
    counts = values.filter(F.col("value").isNotNull()).groupBy("feature", "week", "value").agg(F.count(F.lit(1)).alias("n"))
    first = F.col("week") == F.lit(found[0] if found else None).cast("date")
    beside = counts.select(
        "feature",
        F.explode(F.when(first, later).otherwise(F.array("week"))).alias("week"),
        "value",
        F.when(first, F.col("n")).otherwise(0).alias("base"),
        F.when(first, 0).otherwise(F.col("n")).alias("now"),
    )
    sides = beside.groupBy("feature", "week", "value").agg(F.sum("base").alias("base"), F.sum("now").alias("now"))
    running = running_totals(sides, ["feature", "week"], "value", ["base", "now"])
    wanted = [(i, c, w, sizes[found[0]][i], sizes[w][i]) for i, c in enumerate(feats) for w in found[1:]]
    wanted = df.sparkSession.createDataFrame(wanted, "feature int, name string, week date, n_base long, n_week long")
    apart = F.abs(guarded_ratio(F.col("cum_base").cast("double"), F.col("n_base")) - guarded_ratio(F.col("cum_now").cast("double"), F.col("n_week")))
    return (
        wanted.join(running, ["feature", "week"], "left")
        .groupBy(F.col("week").alias("week_start"), F.col("name").alias("feature"), "n_base", "n_week")
        .agg(F.max(apart).alias("ks"))
    )
