"""Logistic fits for many training periods at once, by Newton's method.

A backtest fits one model per week, each on the records known before that week.
The periods overlap, so fitting them one after another would read the early
rows again for every week and step. Here one pass over the rows gives every
open week's log-loss, gradient and curvature at that week's own coefficients.
They are summed across tasks by Spark, and the driver solves one small
system per week.

Newton's method needs few passes. A step that would raise a week's loss is
halved, so the fit can't run away from its optimum. A week has converged when
the next step would lower its mean loss by less than ``TOLERANCE``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-13
MAX_PASSES = 60


@dataclass
class PeriodFit:
    """One period's model: ``coefficients`` start with the intercept and are None without both classes."""

    n_train: int
    coefficients: np.ndarray | None
    passes: int = 0
    converged: bool = False


def _matrix(batch: pa.RecordBatch, features: list[str]) -> np.ndarray:
    columns = [batch.column(batch.schema.get_field_index(f)).to_numpy(zero_copy_only=False) for f in features]
    return np.column_stack([np.ones(batch.num_rows), *columns]).astype(np.float64)


def _sums(rows: DataFrame, features: list[str], at: dict[int, np.ndarray], weights: dict[int, tuple[float, float]]) -> dict[int, np.ndarray]:
    """Loss, gradient and curvature of each period of ``at`` at its coefficients, in one pass."""
    width = len(features) + 1
    upper = np.triu_indices(width)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {p: np.zeros(1 + width + len(upper[0])) for p in at}
        for batch in batches:
            x, y, known = _matrix(batch, features), batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for p, beta in at.items():
                used = known <= p
                xs, ys = x[used], y[used]
                margin = xs @ beta
                w = np.where(ys == 1, weights[p][1], weights[p][0])
                share = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                curve = (xs * (w * share * (1 - share))[:, None]).T @ xs
                total[p] += np.concatenate(([w @ np.logaddexp(0, np.where(ys == 1, -margin, margin))], xs.T @ (w * (share - ys)), curve[upper]))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.list_(pa.float64()))], names=["period", "sums"])

    parts = rows.select("label", "known_from", *features).mapInArrow(summed, "period int, sums array<double>")
    return {r.period: r.sums.toArray() for r in parts.groupBy("period").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).collect()}


def fit_periods(rows: DataFrame, features: list[str], periods: list[int]) -> dict[int, PeriodFit]:
    """Fit each period on the rows whose ``known_from`` is at most that period.

    ``rows`` has ``label`` (0 or 1), the number ``known_from`` of the first
    period that may train on the row, and finite ``features``; write it before,
    since every pass reads it. Each class weighs half of its period's rows.
    The log-loss bears no penalty. Where a period's classes can be separated
    no optimum exists, and its fit ends unconverged.
    """
    counts = rows.groupBy("known_from").agg(*[F.count_if(F.col("label") == c).alias(f"n{c}") for c in (0, 1)]).collect()
    size = {p: [sum(r[c] for r in counts if r.known_from <= p) for c in ("n0", "n1")] for p in periods}
    fits = {p: PeriodFit(sum(n), None) for p, n in size.items()}
    weights = {p: (sum(n) / (2 * n[0]), sum(n) / (2 * n[1])) for p, n in size.items() if all(n)}
    if not weights:
        return fits

    spread = rows.agg(*[f(c) for c in features for f in (F.avg, F.stddev_pop)]).first()
    mean, scale = np.array(spread[::2]), np.array([d or 1.0 for d in spread[1::2]])
    rows = rows.select("label", "known_from", *[((F.col(c) - F.lit(float(m))) / F.lit(float(d))).alias(c) for c, m, d in zip(features, mean, scale)])

    width = len(features) + 1
    tried = {p: np.zeros(width) for p in weights}
    best: dict[int, tuple[float, np.ndarray]] = {}
    while tried and max(fits[p].passes for p in tried) < MAX_PASSES:
        sums = _sums(rows, features, tried, weights)
        for p in list(tried):
            fit, loss = fits[p], sums[p][0] / fits[p].n_train
            fit.passes += 1
            if p in best and not loss <= best[p][0] + TOLERANCE:
                tried[p] = (best[p][1] + tried[p]) / 2
                continue
            best[p] = loss, tried[p]
            slope, curve = sums[p][1 : width + 1], np.zeros((width, width))
            curve[np.triu_indices(width)] = sums[p][width + 1 :]
            curve = curve + np.triu(curve, 1).T
            # Constant and repeated features leave directions without slope, which the smallest solution doesn't take.
            step = np.linalg.lstsq(curve, slope, rcond=1e-13)[0]
            if slope @ step / fit.n_train < TOLERANCE:
                fit.converged = True
                del tried[p]
            else:
                tried[p] = tried[p] - step
    for p, (_, beta) in best.items():
        raw = beta[1:] / scale
        fits[p].coefficients = np.concatenate(([beta[0] - raw @ mean], raw))
    return fits


def period_margins(rows: DataFrame, features: list[str], fits: dict[int, PeriodFit]) -> DataFrame:
    """``period``, ``label`` and the ``margin`` of each row by its own period's model (NULL without one)."""
    models = {p: f.coefficients for p, f in fits.items() if f.coefficients is not None}

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, period = _matrix(batch, features), batch.column(1).to_numpy()
            margin = np.full(len(x), np.nan)
            for p, beta in models.items():
                margin[period == p] = x[period == p] @ beta
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(0), pa.array(margin, from_pandas=True)], names=["period", "label", "margin"])

    return rows.select(F.col("label").cast("int"), "period", *features).mapInArrow(scored, "period int, label int, margin double")
