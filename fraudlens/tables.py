"""The named tables of a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CARD_TXN = "card_txn"
CSV_LINES = "txn_csv_lines"
SCORES = "txn_scores"
MODEL_TERMS = "model_terms"
SAVED_MATRIX = "corr_saved"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))
