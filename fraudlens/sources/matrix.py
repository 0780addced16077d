"""Saved wide correlation matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.schema import MATRIX_KEY, VARIABLES


def matrix_from_table(wide: DataFrame, key: str = MATRIX_KEY, variables=VARIABLES) -> DataFrame:
    """Normalise a wide matrix to ``(feature, *variables)`` by column name.

    Saved matrices may list their columns in any order (a report writer that
    sorts dictionary keys puts the label column among the values), so every
    value column is taken by its name and cast to double.
    """
    return wide.select(
        F.col(f"`{key}`").cast("string").alias("feature"),
        *[F.col(f"`{v}`").cast("double").alias(v) for v in variables],
    )


def read_matrix(
    spark: SparkSession, path: str, key: str = MATRIX_KEY, variables=VARIABLES, fmt: str = "csv"
) -> DataFrame:
    """Load a saved matrix from a headed CSV report (or Parquet) by column name."""
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    return matrix_from_table(raw, key, variables)
