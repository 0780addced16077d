"""Small result tables as single headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudlens.sources.snapshots import ensure_replaceable


def write_report(df: DataFrame, path: str) -> None:
    """Write a small table as one headed CSV file in the folder ``path``.

    Earlier content of the folder is replaced. The rows go through one final
    task, so use this only for results sized by features or classes, never for
    data-sized tables. ``repartition(1)`` is used instead of ``coalesce(1)``
    so that the work upstream keeps its parallelism. A folder that is not an
    earlier Spark output is never replaced.
    """
    ensure_replaceable(df.sparkSession, path)
    (
        df.repartition(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV report back, casting each column to ``schema`` by name.

    Columns are matched by header name, never by position, so a report whose
    columns were written in another order reads back the same.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
