"""Headed CSV files read with Spark's own CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read headed CSV files from any Hadoop path.

    Without ``schema`` the types are inferred, which costs an extra pass over
    the files; pass the schema for large inputs. Fields map to columns by
    position; for exports whose header order differs between files, use
    :mod:`fraudlens.sources.csv_lines` instead.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", True)
    return reader.csv(path)
