"""Streaming jobs: results equal the batch jobs, across a stop and restart."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from helpers import assert_same_rows
from pyspark.sql import functions as F

from fraudlens import operators as op
from fraudlens.plans import ingest, profiling
from fraudlens.schema import PARSED_CSV_SCHEMA, STAGED_SCHEMA
from fraudlens.sources.staged import compact_latest, read_batches, read_latest, read_snapshot
from fraudlens.streaming import jobs
from fraudlens.streaming.sources import csv_export_lines, landed_transactions
from fraudlens.tables import CARD_TXN, load


def land(spark, data_dir, landing, part):
    txn = load(spark, data_dir, CARD_TXN)
    cut = F.col("load_ts") < F.lit("2026-03-16").cast("timestamp")
    txn.filter(cut if part == 0 else ~cut).repartition(3).write.mode("append").parquet(landing)


def two_sittings(spark, data_dir, base, start):
    for part in (0, 1):
        land(spark, data_dir, f"{base}/landing", part)
        jobs.run(start(landed_transactions(spark, f"{base}/landing", files_per_trigger=2)))


def test_stage_ingest_splits_good_and_bad(spark, data_dir, tmp_path):
    base = str(tmp_path)
    two_sittings(
        spark, data_dir, base,
        lambda s: jobs.stage_ingest(s, f"{base}/staged", f"{base}/bad", f"{base}/ckpt"),
    )
    txn = load(spark, data_dir, CARD_TXN)
    good = read_batches(spark, f"{base}/staged", STAGED_SCHEMA)
    assert_same_rows(good, op.validate_rows(txn).filter("reason IS NULL").drop("reason").collect())
    bad = read_batches(spark, f"{base}/bad", "id bigint, load_ts timestamp, src_file string, reason string")
    assert_same_rows(bad, op.bad_rows(txn).collect())


def test_latest_version_and_counts(spark, data_dir, tmp_path):
    base = str(tmp_path)
    two_sittings(spark, data_dir, f"{base}/a", lambda s: jobs.latest_version(s, f"{base}/t", f"{base}/c1"))
    two_sittings(spark, data_dir, f"{base}/b", lambda s: jobs.class_counts(s, f"{base}/n", f"{base}/c2"))
    two_sittings(spark, data_dir, f"{base}/c", lambda s: jobs.target_correlations(s, f"{base}/r", f"{base}/c3"))
    txn = load(spark, data_dir, CARD_TXN)
    assert_same_rows(read_latest(spark, f"{base}/t", STAGED_SCHEMA), op.latest_versions(txn).collect())
    assert_same_rows(read_snapshot(spark, f"{base}/n", "Class int, n bigint"),
                     profiling.class_distribution(spark, data_dir).collect())
    assert_same_rows(read_snapshot(spark, f"{base}/r", "feature string, corr double"),
                     profiling.target_correlations(spark, data_dir).collect())


def test_dedup_keeps_one_of_each_row(spark, data_dir, tmp_path):
    base = str(tmp_path)
    two_sittings(spark, data_dir, base, lambda s: jobs.dedup_ingest(s, f"{base}/staged", f"{base}/ckpt"))
    got = read_batches(spark, f"{base}/staged", STAGED_SCHEMA)
    assert_same_rows(got, load(spark, data_dir, CARD_TXN).distinct().collect())


def test_rerun_with_nothing_new_changes_nothing(spark, data_dir, tmp_path):
    base = str(tmp_path)
    def start(s):
        return jobs.stage_ingest(s, f"{base}/staged", f"{base}/bad", f"{base}/ckpt")

    two_sittings(spark, data_dir, base, start)
    before = read_batches(spark, f"{base}/staged", STAGED_SCHEMA).count()
    jobs.run(start(landed_transactions(spark, f"{base}/landing")))
    assert read_batches(spark, f"{base}/staged", STAGED_SCHEMA).count() == before


def test_csv_stream_equals_batch_parse(spark, data_dir, tmp_path):
    landing = tmp_path / "landing"
    table = pq.read_table(Path(data_dir) / "txn_csv_lines.parquet").to_pylist()
    files: dict[str, list] = {}
    for r in table:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, lines in files.items():
        path = landing / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + "\n" for _, line in sorted(lines)).encode("utf-8"))
    base = str(tmp_path)
    stream = csv_export_lines(spark, str(landing), files_per_trigger=1)
    jobs.run(jobs.csv_ingest(stream, f"{base}/staged", f"{base}/bad", f"{base}/ckpt"))
    got = read_batches(spark, f"{base}/staged", PARSED_CSV_SCHEMA)
    assert_same_rows(got, ingest.csv_scan(spark, data_dir).collect())
    bad = read_batches(spark, f"{base}/bad", "file_name string, line_no bigint, line string, reason string")
    assert_same_rows(bad, ingest.csv_quarantine(spark, data_dir).collect())


def test_hourly_counts_drop_late_rows(spark, tmp_path):
    # Made-up landed records: three on time, one too late for its hour.
    rows = [
        (1, 0, "2026-03-01 10:05:00", "2026-03-01 10:06:00"),
        (2, 1, "2026-03-01 10:50:00", "2026-03-01 12:59:00"),
        (3, None, "2026-03-01 10:10:00", "2026-03-01 13:00:00"),
        (4, 0, "2026-03-01 10:20:00", "2026-03-01 13:00:01"),
    ]
    df = spark.createDataFrame(rows, "id bigint, Class int, t string, l string").select(
        "id", "Class", F.col("t").cast("timestamp").alias("txn_ts"), F.col("l").cast("timestamp").alias("load_ts")
    )
    base = str(tmp_path)
    df.write.parquet(f"{base}/landing")
    stream = spark.readStream.schema(df.schema).parquet(f"{base}/landing")
    jobs.run(jobs.hourly_class_counts(stream, f"{base}/h", f"{base}/ckpt"))
    got = read_snapshot(spark, f"{base}/h", "window_start timestamp, n_neg bigint, n_pos bigint, n_other bigint")
    assert [(r["n_neg"], r["n_pos"], r["n_other"]) for r in got.collect()] == [(1, 1, 1)]


def test_latest_version_compacts_without_changing_the_table(spark, data_dir, tmp_path):
    base = str(tmp_path)
    two_sittings(
        spark, data_dir, f"{base}/a", lambda s: jobs.latest_version(s, f"{base}/t", f"{base}/c", compact_every=1)
    )
    want = op.latest_versions(load(spark, data_dir, CARD_TXN)).collect()
    assert_same_rows(read_latest(spark, f"{base}/t", STAGED_SCHEMA), want)
    assert compact_latest(spark, f"{base}/t", STAGED_SCHEMA) is None
    assert_same_rows(read_latest(spark, f"{base}/t", STAGED_SCHEMA), want)
