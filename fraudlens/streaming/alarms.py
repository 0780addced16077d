"""Alarms when fraud reports pile up at a merchant, while records land.

Each merchant keeps its own state: when each id was last reported within the
window, and its last alarms. A micro-batch may end between two records of the
same load time. Such a moment is then judged again with all its reports in the
next batch, which can only raise its count, so the alarms do not depend on how
the stream is cut. :func:`read_alarms` takes the highest count of each alarm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fraudlens.schema import ID, LABEL
from fraudlens.sources.staged import read_batches, write_batch
from fraudlens.streaming.jobs import AVAILABLE_NOW

WINDOW_HOURS = 24
LEAST_REPORTS = 3

ALARM_SCHEMA = "merchant_id bigint, alarm_ts timestamp, n_recent bigint"


def judge(ids: np.ndarray, times: np.ndarray, last: dict[int, int], alarms: list[int], window: int, least: int) -> list[tuple[int, int]]:
    """New alarms ``(time, reports)`` of one merchant; ``last`` and ``alarms`` are brought up to date.

    ``last`` maps each id to its latest report within the window, oldest first.
    ``alarms`` holds the last two alarm times.
    """
    order = np.argsort(times, kind="stable")
    ids, times = ids[order], times[order]
    found = []
    ends = np.flatnonzero(np.append(times[1:] != times[:-1], True)) + 1
    for lo, hi in zip([0, *ends[:-1]], ends):
        now = int(times[lo])
        for i in ids[lo:hi].tolist():
            last.pop(i, None)
            last[i] = now
        while last[oldest := next(iter(last))] <= now - window:
            del last[oldest]
        earlier = [a for a in alarms if a < now]
        if len(last) >= least and (not earlier or earlier[-1] <= now - window):
            found.append((now, len(last)))
            alarms[:] = [*earlier[-1:], now]
    return found


def merchant_alarms(
    stream: DataFrame, results: str, checkpoint: str, window_hours: int = WINDOW_HOURS, least: int = LEAST_REPORTS, trigger=None
) -> StreamingQuery:
    """Append an alarm when a merchant has ``least`` ids reported as fraud within the window.

    Time is load time: an alarm at ``t`` counts the distinct ids reported in the
    ``window_hours`` up to ``t``, and none follows at that merchant within as
    many hours. Micro-batches must arrive in load order; within a batch the order
    is free. A later record with another label withdraws no report. Bound the
    files of a batch at the source, since a merchant's new reports are sorted
    together.
    """
    window = window_hours * 3_600_000_000

    def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ids, times, alarms = state.get if state.exists else ([], [], [])
        last, alarms = dict(zip(ids, times)), list(alarms)
        new = pd.concat(parts)
        found = judge(new["id"].to_numpy(), new["at"].to_numpy(), last, alarms, window, least)
        state.update((list(last), list(last.values()), alarms))
        yield pd.DataFrame({"merchant_id": key[0], "at": [t for t, _ in found], "n_recent": [n for _, n in found]}, dtype="int64")

    reports = stream.filter((F.col(LABEL) == 1) & F.col("merchant_id").isNotNull())
    alarms = reports.select("merchant_id", F.col(ID).alias("id"), F.unix_micros("load_ts").alias("at")).groupBy("merchant_id").applyInPandasWithState(
        update,
        "merchant_id bigint, at bigint, n_recent bigint",
        "ids array<bigint>, times array<bigint>, alarms array<bigint>",
        "append",
        GroupStateTimeout.NoTimeout,
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("merchant_id", F.timestamp_micros("at").alias("alarm_ts"), "n_recent"), results, batch_id)

    writer = alarms.writeStream.queryName("merchant_alarms").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(handle).trigger(**(trigger or AVAILABLE_NOW)).start()


def read_alarms(spark: SparkSession, results: str) -> DataFrame:
    """All alarms: ``(merchant_id, alarm_ts, n_recent)``."""
    return read_batches(spark, results, ALARM_SCHEMA).groupBy("merchant_id", "alarm_ts").agg(F.max("n_recent").alias("n_recent"))
