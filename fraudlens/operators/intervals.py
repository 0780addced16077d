"""Confidence intervals for evaluation metrics, by resampling ids.

A resample draws ids with replacement, so an id counts 0, 1, 2 or more times.
Over many ids these numbers are Poisson(1) draws, and a hash of the id gives
them: all rows of an id get the same ones in any task, nothing is drawn twice,
and a rerun gives the same intervals. One pass over the rows serves every
resample.

For the area under the ROC curve, rows are sorted by score over the whole
cluster. Each task adds up its stretch of scores for all resamples. The scores
at both ends of a stretch may go on in the next task, so they are handed on by
themselves and combined before the running totals are joined up. A score shared
by a third of all rows is therefore no load for one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import guarded_ratio
from fraudlens.operators.metrics import evaluate, weighted_from_counts
from fraudlens.schema import ID, LABEL

RESAMPLES = 2000
ROWS_AT_ONCE = 2048

COUNTS = ["n0", "n1", "pred0", "pred1", "tp0", "tp1"]
SUMS = ["pos", "neg", "area", *COUNTS]

# How often a 16-bit uniform draw means that an id counts 0, 1, 2 ... times.
_SHARES = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)]))
_TIMES = np.searchsorted(_SHARES, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)


def id_weights(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each id counts in each resample: a row per key, a column per resample."""
    x = keys.astype(np.uint64)[:, None] + np.arange(1, (resamples + 3) // 4 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return _TIMES[(x ^ (x >> np.uint64(31))).view(np.uint16)[:, :resamples]]


class _Stretch:
    """Sums of one group's rows in one task, for all resamples, by falling score."""

    def __init__(self, group, resamples: int):
        self.group, self.n = group, resamples
        self.counts = np.zeros((len(COUNTS), resamples))
        self.area, self.pos, self.neg = np.zeros((3, resamples))
        self.top = None
        self.first = None
        self.open = None

    def add(self, keys, label, score, prediction) -> None:
        times = id_weights(keys, self.n)
        known, yes = ~np.isnan(prediction), [(label == c) for c in (0, 1)]
        flags = [y & known for y in yes] + [(prediction == c) & (yes[0] | yes[1]) for c in (0, 1)] + [(prediction == c) & yes[c] for c in (0, 1)]
        self.counts += np.array(flags, dtype=np.float32) @ times
        ranked = ~np.isnan(score) & (yes[0] | yes[1])
        if not ranked.any():
            return
        times, score, positive = times[ranked], score[ranked], yes[1][ranked]
        starts = np.flatnonzero(np.concatenate(([True], score[1:] != score[:-1])))
        pos = np.add.reduceat(times * positive[:, None], starts, axis=0, dtype=np.float64)
        neg = np.add.reduceat(times * ~positive[:, None], starts, axis=0, dtype=np.float64)
        scores = score[starts]
        if self.open is not None:
            if self.open[0] == scores[0]:
                pos[0] += self.open[1]
                neg[0] += self.open[2]
            else:
                scores = np.concatenate(([self.open[0]], scores))
                pos, neg = np.vstack((self.open[1], pos)), np.vstack((self.open[2], neg))
        self.open = scores[-1], pos[-1], neg[-1]
        skip = 0
        if self.first is None and len(scores) > 1:
            self.first, skip = (scores[0], pos[0], neg[0]), 1
        pos, neg = pos[skip:-1], neg[skip:-1]
        if len(pos):
            self.top = scores[skip] if self.top is None else self.top
            self.area += (neg * (self.pos + np.cumsum(pos, axis=0) - pos / 2)).sum(axis=0)
            self.pos, self.neg = self.pos + pos.sum(axis=0), self.neg + neg.sum(axis=0)

    def rows(self) -> Iterator[pa.RecordBatch]:
        none = np.zeros(self.n)
        parts = [(self.top, False, self.pos, self.neg, self.area, self.counts)]
        parts += [(end[0], True, end[1], end[2], none, [none] * len(COUNTS)) for end in (self.first, self.open) if end]
        for score, tied, pos, neg, area, counts in parts:
            fixed = [pa.repeat(pa.scalar(v, t), self.n) for v, t in ((self.group, pa.string()), (score, pa.float64()), (tied, pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*fixed, pa.array(np.arange(self.n, dtype=np.int32)), *[pa.array(v) for v in (pos, neg, area, *counts)]], names=["group", "score", "tied", "resample", *SUMS])


def resampled_metrics(df: DataFrame, group: str, key: str = ID, label: str = LABEL, score: str = "margin", prediction: str = "prediction", resamples: int = RESAMPLES) -> DataFrame:
    """``(group, resample, auc, f1, precision, recall)`` of every resample; undefined metrics are NULL."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            groups = batch.column(0).to_pylist()
            ends = [i for i in range(1, len(groups)) if groups[i] != groups[i - 1]]
            for lo, hi in zip([0, *ends], [*ends, len(groups)]):
                if held is None or held.group != groups[lo]:
                    if held is not None:
                        yield from held.rows()
                    held = _Stretch(groups[lo], resamples)
                for at in range(lo, hi, ROWS_AT_ONCE):
                    part = batch.slice(at, min(ROWS_AT_ONCE, hi - at))
                    held.add(*[part.column(i).to_numpy(zero_copy_only=False) for i in range(1, 5)])
        if held is not None:
            yield from held.rows()

    g = F.col(group).cast("string").alias("group")
    rows = df.select(g, F.xxhash64(group, key).alias("key"), *[F.col(c).cast("double").alias(n) for c, n in ((label, "label"), (score, "score"), (prediction, "prediction"))])
    order = ["group", F.desc_nulls_last("score"), "key"]
    parts = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        summed, "group string, score double, tied boolean, resample int, " + ", ".join(f"{c} double" for c in SUMS)
    )
    sums = parts.groupBy("group", "resample", "tied", "score").agg(*[F.sum(c).alias(c) for c in SUMS])
    above = Window.partitionBy("group", "resample").orderBy(F.desc_nulls_last("score")).rowsBetween(Window.unboundedPreceding, -1)
    own = F.when(F.col("tied"), F.col("pos") * F.col("neg") / 2).otherwise(F.col("area"))
    sums = sums.withColumn("area", own + F.col("neg") * F.coalesce(F.sum("pos").over(above), F.lit(0.0)))
    total = sums.groupBy("group", "resample").agg(*[F.sum(c).alias(c) for c in SUMS])
    auc = guarded_ratio(F.col("area"), F.col("pos") * F.col("neg")).alias("auc")
    return weighted_from_counts(total, [F.col("group").alias(group), "resample", auc])


def metric_intervals(df: DataFrame, group: str, key: str = ID, label: str = LABEL, score: str = "margin", prediction: str = "prediction", confidence: float = 0.95, resamples: int = RESAMPLES) -> DataFrame:
    """``(group, metric, estimate, lower, upper)`` for AUC and weighted F1, precision and recall.

    ``estimate`` is the metric on the group's own rows. ``lower`` and ``upper``
    leave out equal shares of the resamples at both ends; resamples without a
    value don't count. All three are NULL where the estimate is undefined.
    """
    metrics = ["auc", "f1", "precision", "recall"]
    ends = {"lower": (1 - confidence) / 2, "upper": (1 + confidence) / 2}
    bounds = resampled_metrics(df, group, key, label, score, prediction, resamples).groupBy(F.col(group).alias("_group")).agg(
        *[F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {m})").alias(f"{m}_{end}") for m in metrics for end, share in ends.items()]
    )
    own = evaluate(df, label, score, prediction, [group])
    both = own.join(bounds, F.col(group).cast("string").eqNullSafe(F.col("_group")), "left")
    rows = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("estimate"), *[F.when(F.col(m).isNotNull(), F.col(f"{m}_{end}")).alias(end) for end in ends]) for m in metrics]
    return both.select(group, F.inline(F.array(*rows)))
