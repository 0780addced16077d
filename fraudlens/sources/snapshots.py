"""Versioned Parquet tables: each version is a complete snapshot folder.

A table kept current by merges (for example the latest version of every
transaction id) cannot be rewritten in place: Spark refuses to overwrite a
path it is reading, and a job that fails halfway must not leave half a table.
So every merge writes a new folder ``<root>/v=<n>``, and a version counts only
once Spark's job commit has written its ``_SUCCESS`` marker. Readers take the
highest committed version; a folder left behind by a failed job is ignored and
replaced by the next attempt at the same version number.

Version numbers are chosen by the caller, so a stream can tie them to its
micro-batch ids and a replayed batch finds its version already committed.
The folders are listed through Hadoop's ``FileSystem``, so any path Spark can
write (HDFS, object stores, local disk) works. Where a table format with
``MERGE INTO`` is installed on the cluster, it does the same job in place.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)$")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def ensure_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to overwrite a folder that is not an earlier Spark output.

    Replacing is allowed when ``path`` does not exist, holds a committed
    output (a ``_SUCCESS`` marker), or holds only what a failed write leaves:
    hidden entries and part files moved before the commit ended. Anything else may be someone
    else's data, so it raises instead of deleting it.
    """
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return
    if not fs.getFileStatus(hpath).isDirectory():
        raise ValueError(f"refusing to replace {path}: it is a file, not an output folder")
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    if "_SUCCESS" in names or all(n.startswith(("_", ".", "part-")) for n in names):
        return
    raise ValueError(f"refusing to replace {path}: it is not the output of an earlier write")


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={int(version):08d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    fs, hpath = file_system(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def current_version(spark: SparkSession, root: str) -> int | None:
    """The highest committed version, or None for a table not yet written."""
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    fs, _ = file_system(spark, root)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(version_path(root, version) + "/_SUCCESS")))


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the table, replacing a failed attempt."""
    path = version_path(root, version)
    ensure_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return path


def read_version(spark: SparkSession, root: str, version: int, schema: StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(root, version))


def read_current(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The latest committed snapshot, or None when there is none yet."""
    version = current_version(spark, root)
    if version is None:
        return None
    return read_version(spark, root, version, schema)
