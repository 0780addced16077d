"""Profiles and checks of the staged transactions (``card_txn``).

Each function takes the session and the folder that holds the tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import operators as op
from fraudlens.operators.correlation import PAIRWISE, ZERO
from fraudlens.schema import FEATURES, ID, LABEL, PROFILE_FEATURES, VARIABLES
from fraudlens.session import run_dir
from fraudlens.sources import read_parquet, write_parquet
from fraudlens.tables import CARD_TXN, load


def _txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, CARD_TXN)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged table as stored."""
    return _txn(spark, data_dir)


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis columns V1..V28, Amount and Class, in that order."""
    return op.project(_txn(spark, data_dir), include=VARIABLES)


def class_filter(spark: SparkSession, data_dir: str, value: int = 1) -> DataFrame:
    """Transactions whose label equals ``value`` (fraud by default)."""
    return op.of_class(_txn(spark, data_dir), LABEL, value)


def class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's label with its display name."""
    return op.name_classes(_txn(spark, data_dir).select(ID, LABEL))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value, NULL and unknown codes included."""
    return op.class_distribution(_txn(spark, data_dir))


def class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value plus a grand total row."""
    return op.class_totals(_txn(spark, data_dir))


def binary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negatives, positives and their sum."""
    return op.binary_counts(_txn(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-frequency weight of classes 0 and 1."""
    return op.class_weights(_txn(spark, data_dir))


def weighted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled transactions, each with its class weight."""
    return op.with_class_weights(_txn(spark, data_dir))


def class_rate_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and fraud share per merchant (NULL merchant is a group)."""
    return op.class_rates(_txn(spark, data_dir), F.col("merchant_id"), "merchant_id")


def class_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and fraud share per UTC day of payment."""
    return op.class_rates(_txn(spark, data_dir), op.utc_day("txn_ts"), "day")


def pearson_pair(spark: SparkSession, data_dir: str, x: str = "V4", y: str = LABEL) -> DataFrame:
    """Correlation of two columns over complete pairs."""
    return op.pearson(_txn(spark, data_dir), x, y, PAIRWISE)


def pearson_pair_zero_fill(spark: SparkSession, data_dir: str, x: str = "V4", y: str = LABEL) -> DataFrame:
    """Correlation of two columns with NULL counted as zero."""
    return op.pearson(_txn(spark, data_dir), x, y, ZERO)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile's five features against the label."""
    return op.target_correlations(_txn(spark, data_dir), LABEL, PROFILE_FEATURES)


def target_correlations_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 29 features against the label."""
    return op.target_correlations(_txn(spark, data_dir), LABEL, FEATURES)


def feature_shift_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature's mean differs between the classes, in standard deviations."""
    return op.feature_shift(_txn(spark, data_dir))


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 29 features of each complete row as one ordered array."""
    return op.assemble(_txn(spark, data_dir))


def staged_row_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows a model cannot use, with a reason, written to a quarantine table."""
    path = out_dir or run_dir(spark, "quarantine")
    write_parquet(op.bad_rows(_txn(spark, data_dir)), path)
    return read_parquet(spark, path)


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    return op.exact_duplicates(_txn(spark, data_dir))


def id_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered in more than one version, with what changed."""
    return op.version_conflicts(_txn(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, hours: float = 24.0) -> DataFrame:
    """Transactions that landed more than ``hours`` after they happened."""
    return op.late_arrivals(_txn(spark, data_dir), hours)
