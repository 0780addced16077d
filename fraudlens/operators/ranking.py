"""Feature rankings by correlation with the label.

Inputs hold one row per feature, a size fixed by the table's width, so the
global windows here order a few dozen rows. Ties break by feature name and a
NULL correlation ranks after every number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_features(corrs: DataFrame, corr: str = "corr", feature: str = "feature") -> DataFrame:
    """All features by signed correlation, highest first: ``(rank, feature, corr)``."""
    w = Window.orderBy(F.col(corr).desc_nulls_last(), F.col(feature).asc())
    return corrs.select(F.row_number().over(w).cast("int").alias("rank"), feature, corr)


def top_features(corrs: DataFrame, k: int = 5, corr: str = "corr", feature: str = "feature") -> DataFrame:
    """The ``k`` features of largest absolute correlation, sign kept."""
    w = Window.orderBy(F.abs(F.col(corr)).desc_nulls_last(), F.col(feature).asc())
    ranked = corrs.select(F.row_number().over(w).cast("int").alias("rank"), feature, corr)
    return ranked.filter(F.col("rank") <= k)
