"""Data-quality checks on landed transactions.

Each check returns the offending rows with a reason instead of dropping them,
so that nothing is lost silently. Copies and versions are found by grouping;
Spark's grouping treats NULL as equal to NULL and NaN as equal to NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.schema import FEATURES, ID, LABEL

UNKNOWN_CLASS = "unknown_class"
MISSING_FEATURE = "missing_feature"
NAN_FEATURE = "nan_feature"


def row_problem(features=FEATURES, label: str = LABEL) -> Column:
    """The first reason a row is unusable for a model, NULL for a good row."""
    any_null = F.lit(False)
    any_nan = F.lit(False)
    for c in features:
        any_null = any_null | F.col(c).isNull()
        any_nan = any_nan | F.isnan(F.col(c))
    return (
        F.when(~F.coalesce(F.col(label).isin(0, 1), F.lit(False)), F.lit(UNKNOWN_CLASS))
        .when(any_null, F.lit(MISSING_FEATURE))
        .when(any_nan, F.lit(NAN_FEATURE))
    )


def validate_rows(df: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """The input with a ``reason`` column: NULL for usable rows."""
    return df.withColumn("reason", row_problem(features, label))


def bad_rows(df: DataFrame, features=FEATURES, label: str = LABEL, keep=(ID, "load_ts", "src_file")) -> DataFrame:
    """Rows a model cannot use, each with the first reason that applies."""
    checked = validate_rows(df, features, label)
    return checked.filter(F.col("reason").isNotNull()).select(*keep, "reason")


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Rows delivered more than once, with the number of ``copies``."""
    cols = df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def _changed(c: str) -> Column:
    # More than one distinct value, NULL counting as a value of its own.
    col = F.col(c)
    distinct_values = F.when(F.min(col) != F.max(col), 2).otherwise(F.when(F.count(col) > 0, 1).otherwise(0))
    has_null = F.max(col.isNull().cast("int"))
    return (distinct_values + has_null) > 1


def version_conflicts(df: DataFrame, key: str = ID, load_ts: str = "load_ts") -> DataFrame:
    """Keys delivered in more than one version, with what changed.

    A version is a distinct row. Copies collapse first, in an aggregate by
    every column that combines them on the map side; the per-key aggregate
    then sees one row per version and also combines partially before its
    shuffle. A key delivered many times over (a third of the table, say)
    therefore never reaches one task as raw rows.
    """
    cols = df.columns
    versions = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min(load_ts).alias("first_load_ts"),
            F.max(load_ts).alias("last_load_ts"),
            _changed(LABEL).alias("class_changed"),
            _changed("Amount").alias("amount_changed"),
        )
        .filter(F.col("versions") >= 2)
    )


def late_arrivals(df: DataFrame, hours: float = 24.0, event_ts: str = "txn_ts", load_ts: str = "load_ts") -> DataFrame:
    """Rows that landed more than ``hours`` after they happened, with the delay.

    The delay is compared in whole microseconds, so a row that lands exactly at
    the limit is not late.
    """
    delay = F.unix_micros(F.col(load_ts)) - F.unix_micros(F.col(event_ts))
    limit = int(round(hours * 3_600_000_000))
    return df.filter(delay > F.lit(limit)).select(
        ID, event_ts, load_ts, (delay / F.lit(3_600_000_000.0)).alias("delay_hours")
    )


def latest_versions(df: DataFrame, key: str = ID, order: str = "load_ts") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    A hash aggregate with map-side partial merging keeps, per key, the
    greatest struct ordered by ``order`` first and then by the other columns,
    so ties resolve the same way every time and applying the same records
    again, in any order or batches, gives the same table.
    """
    others = [c for c in df.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_best")
    picked = df.groupBy(key).agg(best)
    return picked.select(key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c != key]).select(*df.columns)
