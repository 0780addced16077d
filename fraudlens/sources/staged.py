"""Staged tables written by incremental jobs.

Two write patterns cover every incremental job in the library:

* **Append by batch.** Each unit of work (a micro-batch, a group of landed
  files) is written to its own folder ``<root>/batch=<n>`` in overwrite
  mode. Replaying a unit after a failure rewrites the same folder with the
  same rows, so nothing is lost or doubled. Readers see the union of all
  committed batch folders.
* **Merge into a snapshot.** Tables keyed by id are kept as versioned
  snapshots (:mod:`fraudlens.sources.snapshots`); a merge writes the next
  version from the current one and the new records.
* **Merge on read.** A stream that keeps the latest row per id appends each
  micro-batch's records to a change log, so a batch costs what the batch
  holds, not what the table holds. Readers take the latest row per key over
  the last snapshot and the changes after it; a compaction folds the changes
  into a new snapshot now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fraudlens.operators.quality import latest_versions
from fraudlens.schema import ID
from fraudlens.sources.snapshots import (
    current_version,
    ensure_replaceable,
    file_system,
    is_committed,
    read_current,
    read_version,
    write_version,
)

BATCH_COL = "batch"


def batch_path(root: str, batch: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COL}={int(batch)}"


def write_batch(df: DataFrame, root: str, batch: int) -> None:
    """Write one unit of work to its own folder, replacing an earlier attempt."""
    ensure_replaceable(df.sparkSession, batch_path(root, batch))
    df.write.mode("overwrite").parquet(batch_path(root, batch))


def as_struct(spark: SparkSession, schema: StructType | str) -> StructType:
    """A schema given as a ``StructType`` or a DDL string, as a ``StructType``."""
    return schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema


def read_batches(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """All committed batch folders of ``root`` as one table with ``schema``.

    An empty table of that schema when nothing has been written yet.
    """
    schema = as_struct(spark, schema)
    batches = committed_batches(spark, root)
    if not batches:
        return spark.createDataFrame([], schema)
    table = spark.read.option("basePath", root).schema(schema).parquet(*[batch_path(root, b) for b in batches])
    return table.select(*[F.col(f"`{f.name}`") for f in schema.fields])


def merge_latest(
    spark: SparkSession,
    root: str,
    updates: DataFrame,
    key: str = ID,
    order: str = "load_ts",
    version: int | None = None,
) -> int:
    """Merge records into a snapshot table keeping each key's latest row.

    The next version is ``latest(current snapshot + updates)``: for every key
    the row with the greatest ``order`` value (ties broken the same way every
    time). Applying the same records again, or in other batches or orders,
    gives the same table. With ``version`` given (a micro-batch id, say), a
    version that is already committed is left alone, so a replayed batch is
    applied once. Returns the version written or found.
    """
    if version is not None and is_committed(spark, root, version):
        return version
    current = current_version(spark, root)
    target = version if version is not None else (current or 0) + 1
    if current is not None and current >= target:
        raise ValueError(f"version {target} is not newer than the committed version {current}")
    rows = updates if current is None else read_version(spark, root, current).unionByName(updates)
    write_version(latest_versions(rows, key, order), root, target)
    return target


def read_snapshot(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """The current snapshot of ``root``, or an empty table of ``schema``."""
    schema = as_struct(spark, schema)
    current = read_current(spark, root, schema)
    return spark.createDataFrame([], schema) if current is None else current


CHANGES = "changes"
SNAPSHOT = "snapshot"


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed batch folders under ``root``, ascending."""
    fs, hpath = file_system(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH_COL}=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def append_changes(df: DataFrame, table: str, batch: int) -> None:
    """Append one batch of records to the change log of a merge-on-read table."""
    write_batch(df, f"{table.rstrip('/')}/{CHANGES}", batch)


def _rows_since_snapshot(spark: SparkSession, table: str, schema: StructType):
    root = table.rstrip("/")
    snap = current_version(spark, f"{root}/{SNAPSHOT}")
    first = 0 if snap is None else snap
    batches = [b for b in committed_batches(spark, f"{root}/{CHANGES}") if b >= first]
    parts = [] if snap is None else [read_version(spark, f"{root}/{SNAPSHOT}", snap, schema)]
    if batches:
        with_batch = StructType(schema.fields + [StructField(BATCH_COL, IntegerType())])
        changes = read_batches(spark, f"{root}/{CHANGES}", with_batch).filter(F.col(BATCH_COL).isin(batches))
        parts.append(changes.drop(BATCH_COL))
    return parts, batches


def read_latest(
    spark: SparkSession, table: str, schema: StructType | str, key: str = ID, order: str = "load_ts"
) -> DataFrame:
    """The latest row per key of a merge-on-read table.

    Snapshot version ``v`` holds every change batch below ``v``; the batches
    from ``v`` on are merged in at read time with one aggregate by key.
    """
    schema = as_struct(spark, schema)
    parts, _ = _rows_since_snapshot(spark, table, schema)
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return latest_versions(rows, key, order)


def compact_latest(
    spark: SparkSession, table: str, schema: StructType | str, key: str = ID, order: str = "load_ts"
) -> int | None:
    """Fold the committed change batches into a new snapshot; return its version.

    The new version is one past the last batch it holds, so a reader skips
    exactly the batches it contains. Running it again changes nothing.
    """
    schema = as_struct(spark, schema)
    parts, batches = _rows_since_snapshot(spark, table, schema)
    if not batches:
        return None
    target = batches[-1] + 1
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    write_version(latest_versions(rows, key, order), f"{table.rstrip('/')}/{SNAPSHOT}", target)
    return target
