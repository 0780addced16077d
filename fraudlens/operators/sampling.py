"""Sampling, thinning and splitting.

Two flavours are offered. Keyed operators draw one uniform per key with
:func:`fraudlens.functions.unit_hash`, so a result never depends on how the
data is partitioned and every row of a key falls on the same side. Unkeyed
operators use Spark's seeded per-partition generators: they repeat only on the
same partitioning, which is what a plain ``sample``/``randomSplit`` gives.
All are single-pass, narrow transformations with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import unit_hash
from fraudlens.schema import ID, LABEL

SAMPLE_SALT = "sample"
SPLIT_SALT = "split"


def sample(df: DataFrame, fraction: float = 0.05, seed: int = 42, key: str | None = ID) -> DataFrame:
    """Keep each row (or each key) with probability ``fraction``.

    With a key, a row is kept when ``u('sample', key) < fraction``; without,
    Spark's Bernoulli sampler decides per row. The size is not exact.
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.filter(unit_hash(SAMPLE_SALT, key, seed) < F.lit(fraction))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def downsample(
    df: DataFrame,
    label: str = LABEL,
    fractions: dict | None = None,
    seed: int = 42,
    key: str | None = ID,
) -> DataFrame:
    """Keep each class with its own keep-fraction in one scan.

    The default keeps every normal row and 5% of the fraud rows; the fraction
    is the share of a class kept, not the resulting prevalence. Labels not
    listed are dropped. With a key the choice is a hash filter; without, rows
    are drawn by a seeded per-partition uniform.
    """
    fractions = {0: 1.0, 1: 0.05} if fractions is None else fractions
    u = unit_hash(SAMPLE_SALT, key, seed) if key is not None else F.rand(seed)
    keep = None
    for value, frac in fractions.items():
        cond = F.col(label) == F.lit(value)
        if frac < 1.0:
            cond = cond & (u < F.lit(float(frac)))
        keep = cond if keep is None else keep | cond
    return df.filter(keep)


def split(
    df: DataFrame,
    weights=(0.8, 0.2),
    seed: int = 42,
    key: str | None = ID,
    names=("train", "test"),
    out: str = "split",
) -> DataFrame:
    """Label every row with its part of a random split, exactly once.

    Parts are disjoint and exhaustive. With a key, a row goes to part ``i``
    when ``u('split', key)`` falls in the i-th share of [0, 1); without, a
    seeded per-partition uniform is used. The split salt differs from the
    sampling salt, so thinning and splitting are independent draws.
    """
    total = float(sum(weights))
    u = unit_hash(SPLIT_SALT, key, seed) if key is not None else F.rand(seed)
    expr = None
    bound = 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        bound += w / total
        expr = (F.when(u < F.lit(bound), F.lit(name))) if expr is None else expr.when(u < F.lit(bound), F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(out, expr)


def split_parts(df: DataFrame, out: str = "split", names=("train", "test")) -> tuple[DataFrame, ...]:
    """The parts of a labelled split as separate DataFrames, without the label."""
    return tuple(df.filter(F.col(out) == name).drop(out) for name in names)
