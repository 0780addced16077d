"""Cleaned training rows: one row per payment, a valid label, no gaps.

A gap is a feature that is NULL, NaN or infinite. It is filled with its
least-squares linear prediction from the features that the row does have,
fitted on all rows without gaps. One mean and one covariance matrix give that
prediction for every pattern of gaps, so the fit is one pass however many
patterns there are. The label takes no part: a model trained on the filled rows
must not find it there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import is_finite
from fraudlens.schema import FEATURES, ID, LABEL

CONFLICT = "conflicting rows"
NO_LABEL = "no valid label"


def settled_rows(df: DataFrame, features=FEATURES, label: str = LABEL, key: str = ID, load_ts: str = "load_ts") -> DataFrame:
    """One row per id from its latest records: features with NULL for gaps, label, ``n_gaps`` and ``reason``.

    ``reason`` is set where the latest records disagree or have no label 0 or 1.
    Copies collapse before the only shuffle.
    """
    feats = list(features)
    rows = df.select(key, load_ts, *[F.when(is_finite(f"`{c}`"), F.col(f"`{c}`").cast("double")).alias(c) for c in feats], F.col(label))
    # Hashing skips NULLs, so gaps get a value of their own.
    marks = [F.coalesce(c, F.lit(float("nan"))) for c in feats] + [F.coalesce(F.col(label).cast("string"), F.lit(""))]
    rows = rows.withColumn("_hash", F.xxhash64(*marks))
    last = rows.groupBy(key).agg(
        F.max(F.struct(load_ts, "_hash", *feats, label)).alias("_row"), F.max(F.struct(load_ts, F.bitwise_not("_hash").alias("_least"))).alias("_other")
    )
    reason = F.when(F.col("_row._hash") != F.bitwise_not(F.col("_other._least")), CONFLICT).when(~F.coalesce(F.col(f"_row.{label}").isin(0, 1), F.lit(False)), NO_LABEL)
    gaps = sum((F.col(f"_row.{c}").isNull().cast("int") for c in feats), F.lit(0))
    return last.select(key, *[F.col(f"_row.{c}").alias(c) for c in feats], F.col(f"_row.{label}").alias(label), gaps.alias("n_gaps"), reason.alias("reason"))


def covariance(df: DataFrame, features: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Means and covariances of complete rows; zeros without rows.

    Products are summed around the means, so large means lose no digits.
    """
    found = df.agg(F.count(F.lit(1)), *[F.avg(f"`{c}`") for c in features]).first()
    n, mean = found[0], np.array([v or 0.0 for v in found[1:]])
    width = len(features)
    if n < 2:
        return mean, np.zeros((width, width))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - mean
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["sums"])

    parts = df.select(*[f"`{c}`" for c in features]).mapInArrow(products, "sums array<double>")
    sums = parts.agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).first().sums
    return mean, sums.toArray().reshape(width, width) / (n - 1)


def fill(rows: np.ndarray, mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
    """The rows with every NaN replaced by its prediction from the row's other values."""
    out, gaps = rows.copy(), np.isnan(rows)
    scale = np.sqrt(np.diag(cov))
    scale[scale == 0] = 1.0
    related = cov / np.outer(scale, scale)
    for pattern in np.unique(gaps, axis=0):
        held, at = ~pattern, (gaps == pattern).all(axis=1)
        if pattern.any():
            known = (rows[at][:, held] - mean[held]) / scale[held]
            # Features that repeat others leave the share of each open; the smallest solution is finite.
            shares = np.linalg.lstsq(related[np.ix_(held, held)], related[np.ix_(held, pattern)], rcond=1e-12)[0]
            out[np.ix_(at, pattern)] = mean[pattern] + (known @ shares) * scale[pattern]
    return out


def filled_rows(settled: DataFrame, features=FEATURES, label: str = LABEL, key: str = ID) -> DataFrame:
    """The rows of :func:`settled_rows` without a reason, gaps filled, with ``n_filled``.

    ``settled`` should be a written table, since it is read for the fit and for
    the result. Only rows with gaps leave Spark's own engine.
    """
    feats = list(features)
    kept = settled.filter("reason IS NULL").select(key, *feats, label, F.col("n_gaps").alias("n_filled"))
    whole = kept.filter("n_filled = 0")
    mean, cov = covariance(whole, feats)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:-2]]).astype(np.float64)
            columns = [batch.column(0), *[pa.array(c) for c in fill(x, mean, cov).T], *batch.columns[-2:]]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return whole.union(kept.filter("n_filled > 0").mapInArrow(predicted, kept.schema))
