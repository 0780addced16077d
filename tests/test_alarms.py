"""Merchant alarms equal a row-by-row rule however the stream is cut, on made-up and given rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fraudlens.schema import STAGED_SCHEMA
from fraudlens.streaming import jobs
from fraudlens.streaming.alarms import merchant_alarms, read_alarms
from fraudlens.streaming.sources import landed_transactions
from fraudlens.tables import CARD_TXN, load

DAY = 86_400_000_000


def by_rule(txn) -> set:
    reports = defaultdict(set)
    for r in txn.filter("Class = 1 AND merchant_id IS NOT NULL").select("merchant_id", "id", F.unix_micros("load_ts").alias("t")).collect():
        reports[r.merchant_id].add((r.t, r.id))
    found = set()
    for merchant, rows in reports.items():
        last = None
        for t in sorted({t for t, _ in rows}):
            n = len({i for at, i in rows if t - DAY < at <= t})
            if n >= 3 and (last is None or last <= t - DAY):
                found.add((merchant, t, n))
                last = t
    return found


@pytest.mark.parametrize("cuts", [1, 4])
def test_alarms_do_not_depend_on_batches(spark, data_dir, tmp_path, cuts):
    # Half days make many equal load times, and the cuts fall between them.
    half_day = F.timestamp_seconds(F.floor(F.unix_seconds("load_ts") / 43_200) * 43_200)
    txn = load(spark, data_dir, CARD_TXN).withColumn("load_ts", half_day).select(*STAGED_SCHEMA.names)
    txn = txn.withColumn("merchant_id", F.col("merchant_id") % 5).withColumn("src_file", F.lit("x")).cache()
    ranked = txn.withColumn("place", F.expr("ntile(4) OVER (PARTITION BY src_file ORDER BY load_ts, id)")).cache()
    assert ranked.groupBy("load_ts").agg(F.countDistinct("place").alias("n")).filter("n > 1").count() > 0
    for place in range(cuts):
        part = ranked.filter(F.col("place") == place + 1) if cuts > 1 else ranked
        part.drop("place").write.mode("append").parquet(f"{tmp_path}/landing")
        jobs.run(merchant_alarms(landed_transactions(spark, f"{tmp_path}/landing"), f"{tmp_path}/alarms", f"{tmp_path}/ckpt"))
    got = {tuple(r) for r in read_alarms(spark, f"{tmp_path}/alarms").select("merchant_id", F.unix_micros("alarm_ts"), "n_recent").collect()}
    assert got == by_rule(txn) and got
