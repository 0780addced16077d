"""Risk bins: the ranges of a feature that best separate fraud from normal rows.

A linear correlation misses a feature that is risky at both ends or only in the
middle. Bins show that. Each has a weight of evidence, the log of how much more
of the fraud than of the normal rows falls into it, and together they have an
information value, which the choice of bins maximises.

Spark's quantile sketch cuts every feature into cells of about equal size, and
one pass counts both classes per cell. The best joins of neighbouring cells
are then found exactly from these counts, whose number depends on the features
and not on the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import is_finite
from fraudlens.schema import FEATURES, LABEL

CELLS = 400
MAX_BINS = 5
MIN_SHARE = 0.05

RESULT_SCHEMA = "feature string, bin int, lower double, upper double, n_neg bigint, n_pos bigint, woe double, iv double"


def cell_counts(df: DataFrame, edges: list[np.ndarray], label: str) -> list[np.ndarray]:
    """Rows per cell and class of each feature: cell ``i`` holds values above edge ``i - 1`` up to edge ``i``.

    ``df`` has the label and then the features, NULL where a value doesn't count.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(e), 2), dtype=np.int64) for e in edges]
        for batch in batches:
            y = batch.column(0).to_numpy()
            for i, e in enumerate(edges):
                x = batch.column(i + 1).to_numpy(zero_copy_only=False)
                used = ~np.isnan(x)
                # Sketches may end just below the greatest value, which still belongs to the last cell.
                cell = np.minimum(np.searchsorted(e, x[used]), len(e) - 1)
                total[i] += np.bincount(2 * cell + y[used], minlength=2 * len(e)).reshape(-1, 2)
        where = [(i, c) for i, e in enumerate(edges) for c in range(len(e))]
        flat = np.concatenate(total)
        yield pa.RecordBatch.from_arrays([*[pa.array(v, pa.int32()) for v in zip(*where)], pa.array(flat[:, 0]), pa.array(flat[:, 1])], names=["feature", "cell", "neg", "pos"])

    sums = df.mapInArrow(counted, "feature int, cell int, neg bigint, pos bigint").groupBy("feature", "cell").agg(F.sum("neg"), F.sum("pos"))
    found = [np.zeros((len(e), 2), dtype=np.int64) for e in edges]
    for feature, cell, neg, pos in sums.collect():
        found[feature][cell] = neg, pos
    return found


def best_cuts(counts: np.ndarray, max_bins: int = MAX_BINS, min_share: float = MIN_SHARE) -> list[int]:
    """Ends of the joins of neighbouring cells with the greatest information value."""
    sums = np.concatenate(([[0, 0]], counts.cumsum(axis=0)))
    held = sums[None, :] - sums[:, None]
    share = (held + 0.5) / sums[-1]
    with np.errstate(invalid="ignore", divide="ignore"):
        value = (share[..., 1] - share[..., 0]) * np.log(share[..., 1] / share[..., 0])
    value[(held.sum(axis=2) < min_share * sums[-1].sum()) | (held.sum(axis=2) <= 0)] = -np.inf
    best, starts = value[0], []
    options = [(best[-1], 0)]
    for bins in range(1, max_bins):
        reach = best[:, None] + value
        starts.append(reach.argmax(axis=0))
        best = reach.max(axis=0)
        options.append((best[-1], bins))
    ends, bins = [len(counts)], max(options, key=lambda o: o[0])[1]
    for start in reversed(starts[:bins]):
        ends.append(int(start[ends[-1]]))
    return ends[::-1]


def risk_bins(df: DataFrame, features=FEATURES, label: str = LABEL, max_bins: int = MAX_BINS, min_share: float = MIN_SHARE) -> DataFrame:
    """One row per feature and bin: ``lower < value <= upper``, counts per class, ``woe`` and ``iv``.

    Finite values of rows labelled 0 or 1 count. Every bin holds at least
    ``min_share`` of a feature's values; the outer ends are NULL. A feature
    with one class only has one bin without ``woe`` and ``iv``, one without
    values has none.
    """
    feats = list(features)
    used = df.filter(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias(label), *[F.when(is_finite(f"`{c}`"), F.col(f"`{c}`").cast("double")).alias(c) for c in feats])
    cuts = used.approxQuantile([f"`{c}`" for c in feats], [i / CELLS for i in range(CELLS + 1)], 0.2 / CELLS)
    kept = [(c, np.unique(q)) for c, q in zip(feats, cuts) if q]
    rows = []
    counted = cell_counts(used.select(label, *[f"`{c}`" for c, _ in kept]), [e for _, e in kept], label) if kept else []
    for (feature, edges), counts in zip(kept, counted):
        total = counts.sum(axis=0)
        ends = best_cuts(counts, max_bins, min_share) if total.all() else [len(counts)]
        parts = [counts[lo:hi].sum(axis=0) for lo, hi in zip([0, *ends], ends)]
        shares = [(n + 0.5) / total for n in parts] if total.all() else []
        woe = [math.log(b / a) for a, b in shares] or [None]
        iv = float(sum((b - a) * w for (a, b), w in zip(shares, woe))) if shares else None
        limits = [None, *[float(edges[e - 1]) for e in ends[:-1]], None]
        rows += [(feature, i + 1, limits[i], limits[i + 1], int(n[0]), int(n[1]), w, iv) for i, (n, w) in enumerate(zip(parts, woe))]
    return df.sparkSession.createDataFrame(rows, RESULT_SCHEMA)
