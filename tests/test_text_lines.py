"""Reading export files from disk gives back the numbered lines exactly."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from helpers import assert_same_rows
from pyspark.sql import functions as F

from fraudlens.sources import read_text_lines
from fraudlens.streaming.sources import qualified


def test_read_text_lines_round_trip(spark, data_dir, tmp_path):
    table = pq.read_table(Path(data_dir) / "txn_csv_lines.parquet").to_pylist()
    files: dict[str, list] = {}
    for r in table:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    root = tmp_path / "exports"
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + "\n" for _, line in sorted(lines)).encode("utf-8"))
    prefix = qualified(spark, str(root)) + "/"
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, f"{root}/*/*/*/*.csv").select(
            F.regexp_replace("file_name", "^" + prefix.replace(".", "\\."), "").alias("file_name"),
            "line_no",
            "line",
        )
        assert spark.read.text(f"{root}/*/*/*/*.csv").rdd.getNumPartitions() > len(files)
        assert_same_rows(got, [(r["file_name"], r["line_no"], r["line"]) for r in table])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_ingest_from_files_equals_ingest_from_lines(spark, data_dir, tmp_path):
    from fraudlens.plans import ingest

    table = pq.read_table(Path(data_dir) / "txn_csv_lines.parquet").to_pylist()
    files: dict[str, list] = {}
    for r in table:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    root = tmp_path / "exports"
    for name, lines in files.items():
        path = root / Path(name).name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + "\n" for _, line in sorted(lines)).encode("utf-8"))
    from_files = ingest.ingest_exports(spark, str(root), str(tmp_path / "a")).collect()
    from_lines = ingest.ingest_profile(spark, data_dir, str(tmp_path / "b"))
    assert_same_rows(from_lines, from_files)


def test_read_csv_infers_types_or_takes_a_schema(spark, tmp_path):
    from fraudlens.schema import TRANSACTION_SCHEMA
    from fraudlens.sources import read_csv

    header = ",".join(f.name for f in TRANSACTION_SCHEMA.fields)
    rows = [",".join(["7"] + ["0.25"] * 29 + ["1"]), ",".join(["8"] + ["-1.5"] * 29 + ["0"])]
    path = tmp_path / "export.csv"
    path.write_text(header + "\n" + "\n".join(rows) + "\n")
    inferred = read_csv(spark, str(path))
    types = dict(inferred.dtypes)
    assert types["id"] == "int" and types["V1"] == "double" and types["Class"] == "int"
    typed = read_csv(spark, str(path), TRANSACTION_SCHEMA)
    assert typed.schema == TRANSACTION_SCHEMA
    assert sorted((r["id"], r["Amount"], r["Class"]) for r in typed.collect()) == [(7, 0.25, 1), (8, -1.5, 0)]
