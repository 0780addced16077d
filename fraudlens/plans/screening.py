"""Feature screening: correlation matrices, label screens and chart data.

The matrix and the label screens are computed from the staged transactions;
chart data can also be taken from a matrix saved by an earlier report
(``corr_saved``), read by column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fraudlens import operators as op
from fraudlens.operators.binning import risk_bins
from fraudlens.schema import FEATURES, LABEL, MATRIX_KEY, VARIABLES
from fraudlens.session import run_dir
from fraudlens.sources import matrix_from_table, read_report, write_report
from fraudlens.tables import CARD_TXN, SAVED_MATRIX, load

REPORT_SCHEMA = T.StructType(
    [T.StructField(MATRIX_KEY, T.StringType())] + [T.StructField(v, T.DoubleType()) for v in VARIABLES]
)


def _txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, CARD_TXN)


def _saved(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_from_table(load(spark, data_dir, SAVED_MATRIX))


def _saved_label_corrs(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.target_slice(_saved(spark, data_dir), LABEL)


def _table_label_corrs(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.target_correlations(_txn(spark, data_dir), LABEL, FEATURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-pairs Pearson correlation of V1..V28, Amount and Class, one row per cell."""
    return op.correlation_matrix(_txn(spark, data_dir), VARIABLES)


def matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The computed matrix as a labelled square table."""
    return op.to_wide(op.correlation_matrix(_txn(spark, data_dir), VARIABLES), VARIABLES)


def correlation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 30 x 30 matrix saved as one headed CSV report, read back by name."""
    return correlation_report_of(spark, _txn(spark, data_dir), out_dir or run_dir(spark, "matrix"))


def correlation_report_of(spark: SparkSession, staged: DataFrame, out_dir: str) -> DataFrame:
    """Write the matrix of ``staged`` as a CSV report at ``out_dir`` and read it back."""
    wide = op.to_wide(op.correlation_matrix(staged, VARIABLES), VARIABLES, key=MATRIX_KEY)
    write_report(wide, out_dir)
    return read_report(spark, out_dir, REPORT_SCHEMA)


def csv_report_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the saved matrix as a single CSV report and read it back."""
    path = out_dir or run_dir(spark, "report")
    table = load(spark, data_dir, SAVED_MATRIX)
    schema = T.StructType([table.schema[MATRIX_KEY]] + [table.schema[v] for v in VARIABLES])
    write_report(table.select(MATRIX_KEY, *VARIABLES), path)
    return read_report(spark, path, schema)


def matrix_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A saved matrix keyed by its label column, values read by column name."""
    return _saved(spark, data_dir)


def heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap cells of the saved matrix on the fixed -1..1 scale."""
    return op.heatmap_cells(_saved(spark, data_dir), VARIABLES)


def heatmap_cells_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap cells of the matrix computed from the staged transactions."""
    wide = op.to_wide(op.correlation_matrix(_txn(spark, data_dir), VARIABLES), VARIABLES)
    return op.heatmap_cells(wide, VARIABLES)


def matrix_target_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label's column of the saved matrix, without its self-correlation."""
    return _saved_label_corrs(spark, data_dir)


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the saved matrix by signed label correlation."""
    return op.rank_features(_saved_label_corrs(spark, data_dir))


def feature_ranking_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the staged transactions by signed label correlation."""
    return op.rank_features(_table_label_corrs(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k features of the saved matrix with the largest absolute label correlation."""
    return op.top_features(_saved_label_corrs(spark, data_dir), k)


def top_features_entry(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Which five features move most with the label, screened from the staged table."""
    return op.top_features(_table_label_corrs(spark, data_dir), k)


def correlation_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved label correlations tagged by sign, with a 2-decimal value."""
    return op.with_direction(_saved_label_corrs(spark, data_dir), 2)


def all_features_bar_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar chart rows of all saved label correlations, ranked by signed value."""
    ranked = op.rank_features(_saved_label_corrs(spark, data_dir))
    return op.with_direction(ranked, 2, ties_to_even=False).select("rank", "feature", "corr", "direction", "corr_2dp")


def top_features_bar_data(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Bar chart rows of the five largest absolute label correlations of the staged table."""
    top = op.top_features(_table_label_corrs(spark, data_dir), k)
    return op.with_direction(top, 4, ties_to_even=False).select("rank", "feature", "corr", "direction", "corr_4dp")


def fraud_risk_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature in at most five ranges that best separate fraud from normal payments."""
    return risk_bins(_txn(spark, data_dir))
