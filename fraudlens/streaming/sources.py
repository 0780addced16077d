"""Streaming readers for landed transactions and CSV export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudlens.schema import STAGED_SCHEMA


def landed_transactions(
    spark: SparkSession,
    landing: str,
    schema: StructType = STAGED_SCHEMA,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files of landed transactions as a stream, oldest files first.

    Each micro-batch takes whole files, so a file is never split between two
    batches. ``files_per_trigger`` bounds the files of one batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(landing)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI that file listings report."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def csv_export_lines(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of CSV export files arriving under ``landing``, as a stream.

    Rows are ``(file_name, _block, line)``: ``file_name`` is the path relative
    to ``landing`` and ``_block`` the offset of the file split the line came
    from. Files are split across tasks like any text input, and a
    micro-batch always takes whole files, so each batch can number its lines
    with :func:`fraudlens.sources.csv_lines.number_lines`. Lines end at a
    line feed only; a carriage return stays part of its line.
    """
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", True)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    raw = reader.load(landing)
    prefix = qualified(spark, landing) + "/"
    path = F.col("_metadata.file_path")
    name = F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))).otherwise(path)
    return raw.select(
        name.alias("file_name"), F.col("_metadata.file_block_start").alias("_block"), F.col("value").alias("line")
    )
