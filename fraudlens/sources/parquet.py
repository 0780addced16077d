"""Parquet staging: the columnar hand-off between the phases of a study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fraudlens.sources.snapshots import ensure_replaceable


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a staged Parquet table with its stored schema.

    Filters and projections applied later are pushed into the scan, so only
    the needed columns and row groups are read.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` unchanged to one Parquet folder.

    The default mode replaces whatever the folder held, so writing twice leaves
    one copy. Spark's commit protocol makes the files visible only when the
    whole job succeeds, so a failed write never leaves half a table behind.
    A folder that is not an earlier Spark output is never replaced.
    """
    if mode == "overwrite":
        ensure_replaceable(df.sparkSession, path)
    df.write.mode(mode).parquet(path)
