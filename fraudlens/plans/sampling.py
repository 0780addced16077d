"""Repeatable sampling, thinning and splitting of the staged transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import operators as op
from fraudlens.schema import ID, LABEL, VARIABLES
from fraudlens.sources import parse_csv_lines
from fraudlens.tables import CARD_TXN, CSV_LINES, load

FRACTION = 0.05
SEED = 42


def _txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, CARD_TXN)


def bernoulli_sample(spark: SparkSession, data_dir: str, fraction: float = FRACTION, seed: int = SEED) -> DataFrame:
    """Each id kept with probability ``fraction`` by a hash of the id."""
    return op.sample(_txn(spark, data_dir), fraction, seed, key=ID)


def bernoulli_sample_unkeyed(
    spark: SparkSession, data_dir: str, fraction: float = FRACTION, seed: int = SEED
) -> DataFrame:
    """Each row kept with probability ``fraction`` by Spark's seeded sampler."""
    return op.sample(_txn(spark, data_dir), fraction, seed, key=None)


def class_downsample(spark: SparkSession, data_dir: str, fraction: float = FRACTION, seed: int = SEED) -> DataFrame:
    """Every normal row and a ``fraction`` of the fraud rows."""
    return op.downsample(_txn(spark, data_dir), LABEL, {0: 1.0, 1: fraction}, seed, key=ID)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every row labelled 'train' or 'test', 80/20, by a hash of its id."""
    return op.split(_txn(spark, data_dir), (0.8, 0.2), seed, key=ID)


def train_test_split_unkeyed(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every row labelled 'train' or 'test', 80/20, by a seeded per-row draw."""
    return op.split(_txn(spark, data_dir), (0.8, 0.2), seed, key=None)


def _thinned(spark: SparkSession, data_dir: str, fraction: float, seed: int) -> DataFrame:
    return op.downsample(_txn(spark, data_dir), LABEL, {0: 1.0, 1: fraction}, seed, key=ID)


def thinned_class_weights(
    spark: SparkSession, data_dir: str, fraction: float = FRACTION, seed: int = SEED
) -> DataFrame:
    """Class weights of the thinned data set, as used before splitting."""
    return op.class_weights(_thinned(spark, data_dir, fraction, seed))


def thinned_split_counts(spark: SparkSession, data_dir: str, fraction: float = FRACTION, seed: int = SEED) -> DataFrame:
    """Rows per (split, class) of the thinned data set."""
    parts = op.split(_thinned(spark, data_dir, fraction, seed), (0.8, 0.2), seed, key=ID)
    return parts.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("n"))


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows and freshly parsed CSV rows in one table, duplicates kept."""
    cols = [ID, *VARIABLES]
    staged = op.project(_txn(spark, data_dir), include=cols)
    parsed = op.project(parse_csv_lines(load(spark, data_dir, CSV_LINES)), include=cols)
    return op.union_all(staged, parsed)
