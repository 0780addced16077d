"""Upserts and exactly-once file appends, including reruns and stops."""

from __future__ import annotations

from helpers import normalise
from pyspark.sql import functions as F

from fraudlens.plans import ingest, staging
from fraudlens.schema import STAGED_SCHEMA
from fraudlens.sources.staged import merge_latest, read_snapshot
from fraudlens.tables import CARD_TXN, load


def _rows(df):
    return normalise(df.collect())


def test_upsert_is_idempotent_and_order_free(spark, data_dir, tmp_path):
    txn = load(spark, data_dir, CARD_TXN)
    once = str(tmp_path / "once")
    first = _rows(staging.upsert(spark, once, txn))
    assert _rows(staging.upsert(spark, once, txn)) == first
    assert _rows(staging.upsert(spark, once, txn, compact_every=1)) == first

    batched = str(tmp_path / "batched")
    days = sorted(r[0] for r in txn.select(F.to_date("load_ts")).distinct().collect())
    for day in reversed(days):
        again = staging.upsert(spark, batched, txn.filter(F.to_date("load_ts") == day), compact_every=3)
    ids = txn.select("id").distinct().count()
    assert again.count() == ids == len(first)
    latest = txn.groupBy("id").agg(F.max("load_ts").alias("load_ts"))
    assert again.join(latest, ["id", "load_ts"]).count() == ids


def test_replayed_version_is_not_applied_twice(spark, tmp_path):
    root = str(tmp_path / "t")
    a = spark.createDataFrame([(1, 1), (2, 1)], "id bigint, load_ts bigint")
    b = spark.createDataFrame([(1, 2)], "id bigint, load_ts bigint")
    assert merge_latest(spark, root, a, version=1) == 1
    assert merge_latest(spark, root, b, version=2) == 2
    assert merge_latest(spark, root, a, version=1) == 1
    assert sorted(read_snapshot(spark, root, "id bigint, load_ts bigint").collect()) == [(1, 2), (2, 1)]


def test_file_ingest_resumes_after_a_stop(spark, data_dir, tmp_path):
    txn = load(spark, data_dir, CARD_TXN)
    table, log = str(tmp_path / "staged"), str(tmp_path / "log")
    files = sorted(r[0] for r in txn.select("src_file").distinct().collect())
    first = txn.filter(F.col("src_file").isin(files[: len(files) // 2]))
    assert staging.append_new_files(spark, first, table, log) == 0
    # A stop after the rows of the next batch were written but before the log.
    pending = txn.join(first.select("src_file").distinct(), "src_file", "left_anti")
    pending.write.mode("overwrite").parquet(f"{table}/batch=1")
    assert staging.append_new_files(spark, txn, table, log) == 1
    assert staging.append_new_files(spark, txn, table, log) is None
    got = staging.read_appended(spark, table, log, STAGED_SCHEMA)
    assert _rows(got) == _rows(txn)


def test_sinks_never_replace_a_foreign_folder(spark, tmp_path):
    import pytest

    from fraudlens.sources import write_parquet, write_report

    foreign = tmp_path / "notes"
    foreign.mkdir()
    (foreign / "keep.txt").write_text("not a table")
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError, match="refusing to replace"):
        write_parquet(df, str(foreign))
    with pytest.raises(ValueError, match="refusing to replace"):
        write_report(df, str(foreign))
    assert (foreign / "keep.txt").read_text() == "not a table"
    out = str(tmp_path / "table")
    write_parquet(df, out)
    write_parquet(df, out)
    assert spark.read.parquet(out).count() == 1


def test_written_table_replaces_earlier_output(spark, data_dir, out):
    ingest.parquet_sink(spark, data_dir, out)
    again = ingest.parquet_sink(spark, data_dir, out)
    assert again.count() == load(spark, data_dir, CARD_TXN).count()
