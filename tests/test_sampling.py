"""Sampling and splitting: sizes, independence from partitioning, disjoint parts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fraudlens import operators as op
from fraudlens.plans import sampling
from fraudlens.tables import CARD_TXN, load


def test_keyed_sample_ignores_partitioning(spark, data_dir):
    txn = load(spark, data_dir, CARD_TXN)
    a = op.sample(txn, 0.05).select("id").collect()
    b = op.sample(txn.repartition(7, "merchant_id"), 0.05).select("id").collect()
    assert sorted(a) == sorted(b)


def test_unkeyed_sample_size_is_within_bounds(spark, data_dir):
    n = load(spark, data_dir, CARD_TXN).count()
    k = sampling.bernoulli_sample_unkeyed(spark, data_dir).count()
    assert abs(k - 0.05 * n) <= 5 * math.sqrt(0.05 * 0.95 * n)
    again = sampling.bernoulli_sample_unkeyed(spark, data_dir).count()
    assert again == k


def test_unkeyed_split_is_exhaustive(spark, data_dir):
    n = load(spark, data_dir, CARD_TXN).count()
    parts = sampling.train_test_split_unkeyed(spark, data_dir)
    assert parts.count() == n
    train = parts.filter(F.col("split") == "train").count()
    assert abs(train - 0.8 * n) <= 5 * math.sqrt(0.16 * n)


def test_split_and_thinning_are_independent(spark, data_dir):
    counts = {(r["split"], r["Class"]): r["n"] for r in sampling.thinned_split_counts(spark, data_dir).collect()}
    assert sum(counts.values()) == sampling.class_downsample(spark, data_dir).count()
    parts = sampling.train_test_split(spark, data_dir)
    per_id = parts.groupBy("id").agg(F.countDistinct("split").alias("k"))
    assert per_id.filter(F.col("k") > 1).count() == 0


def test_union_all_keeps_every_row(spark, data_dir):
    from fraudlens.plans import ingest

    n = load(spark, data_dir, CARD_TXN).count() + ingest.csv_scan(spark, data_dir).count()
    assert sampling.union_all(spark, data_dir).count() == n
