"""Incremental jobs on landed transactions, run as Structured Streaming queries.

Every job takes a streaming DataFrame, the folders of its output tables and a
checkpoint folder, and returns the started query. The checkpoint records
which input files each micro-batch took; outputs are written per batch id
(:mod:`fraudlens.sources.staged`), so a batch that is replayed after a
failure rewrites exactly what it wrote before. Together that gives
exactly-once results across stops and restarts.

By default a query processes everything available and stops
(``availableNow``); pass ``trigger`` to keep it running, for example
``{"processingTime": "1 minute"}``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.operators.correlation import correlation_from_stats, pearson_stats
from fraudlens.operators.model import margin_expr, prediction_expr, probability_expr
from fraudlens.operators.quality import row_problem
from fraudlens.schema import FEATURES, ID, LABEL, PROFILE_FEATURES
from fraudlens.sources.csv_lines import classify_lines, number_lines, parsed_rows, quarantine
from fraudlens.sources.snapshots import is_committed, write_version
from fraudlens.sources.staged import append_changes, compact_latest, merge_latest, write_batch

AVAILABLE_NOW = {"availableNow": True}


def _start(df: DataFrame, name: str, checkpoint: str, handler, trigger=None, mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    return writer.start()


def stage_ingest(
    stream: DataFrame, staged: str, quarantined: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    """Append rows a model can use to ``staged`` and the rest, with a reason, to ``quarantined``.

    A row is bad when its label is not 0 or 1 or a feature is NULL or NaN;
    the reason is the first that applies. Good rows keep every column.
    """
    cols = stream.columns

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("_reason", row_problem(FEATURES, LABEL)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(checked.filter(F.col("_reason").isNull()).select(*cols), staged, batch_id)
            bad = checked.filter(F.col("_reason").isNotNull())
            write_batch(bad.select(ID, "load_ts", "src_file", F.col("_reason").alias("reason")), quarantined, batch_id)
        finally:
            checked.unpersist()

    return _start(stream, "stage_ingest", checkpoint, handle, trigger)


def csv_ingest(files: DataFrame, staged: str, quarantined: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Parse arriving CSV export files; append good rows and quarantine bad lines.

    ``files`` is a stream of export lines ``(file_name, _block, line)``
    (:func:`fraudlens.streaming.sources.csv_export_lines`). A batch holds
    whole files: their lines are numbered across file splits and parsed
    against each file's own header, so no file is read by a single task.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(number_lines(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(parsed_rows(classified), staged, batch_id)
            write_batch(quarantine(classified), quarantined, batch_id)
        finally:
            classified.unpersist()

    return _start(files, "csv_ingest", checkpoint, handle, trigger)


def latest_version(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    key: str = ID,
    order: str = "load_ts",
    compact_every: int = 50,
    trigger=None,
) -> StreamingQuery:
    """Keep ``table`` holding each key's latest loaded row, merged on read.

    Each micro-batch appends its records to the table's change log under its
    batch id, so a batch writes what it holds, not the whole table, and a
    replayed batch rewrites the same folder. Every ``compact_every`` batches
    the changes are folded into a new snapshot. Read the table with
    :func:`fraudlens.sources.staged.read_latest`: the latest row per key,
    where a record older than the stored one never wins, whatever order
    records arrive in.
    """
    schema = stream.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, table, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_latest(batch.sparkSession, table, schema, key, order)

    return _start(stream, "latest_version", checkpoint, handle, trigger)


def dedup_ingest(stream: DataFrame, staged: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append rows, dropping exact copies of a row already seen, however late.

    Copies are rows equal in every column. The rows seen so far are kept in
    the query's state store (keyed by the whole row), with no time limit, so
    the state grows with the distinct rows: run it with the RocksDB state
    store provider on a cluster.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, staged, batch_id)

    return _start(stream.dropDuplicates(), "dedup_ingest", checkpoint, handle, trigger)


def _write_result_version(results: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if not is_committed(batch.sparkSession, results, batch_id + 1):
            write_version(batch, results, batch_id + 1)

    return handle


def class_counts(stream: DataFrame, results: str, checkpoint: str, label: str = LABEL, trigger=None) -> StreamingQuery:
    """Running rows per label value; each batch writes the full counts as a new version."""
    counts = stream.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, "class_counts", checkpoint, _write_result_version(results), trigger, mode="complete")


def hourly_class_counts(
    stream: DataFrame,
    results: str,
    checkpoint: str,
    lateness: str = "2 hours",
    watermark_delay: str = "4 hours",
    label: str = LABEL,
    event_ts: str = "txn_ts",
    load_ts: str = "load_ts",
    trigger=None,
) -> StreamingQuery:
    """Counts per UTC hour of payment and label, dropping records that land too late.

    A record counts in its hour only if it lands at most ``lateness`` after
    the hour ends; later records are dropped by that rule, whatever batch they
    arrive in. The watermark on payment time lets the state of closed hours be
    dropped. Records arrive in load order, so a record that passes the rule
    lands before the newest payment seen is more than ``lateness`` plus one
    hour past its hour's start; ``watermark_delay`` must cover that span.
    Each batch merges its updated hours into the results table by hour.
    """
    y = F.col(label)
    timed = stream.withWatermark(event_ts, watermark_delay).withColumn("_w", F.window(F.col(event_ts), "1 hour"))
    on_time = timed.filter(F.col(load_ts) <= F.col("_w.end") + F.expr(f"INTERVAL {lateness}"))
    counts = (
        on_time.groupBy("_w")
        .agg(
            F.count_if(y == 0).alias("n_neg"),
            F.count_if(y == 1).alias("n_pos"),
            F.count_if(y.isNull() | ~y.isin(0, 1)).alias("n_other"),
        )
        .select(
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            "n_neg",
            "n_pos",
            "n_other",
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        merge_latest(batch.sparkSession, results, updates, "window_start", "_batch", version=batch_id + 1)

    return _start(counts, "hourly_class_counts", checkpoint, handle, trigger, mode="update")


def target_correlations(
    stream: DataFrame, results: str, checkpoint: str, label: str = LABEL, features=PROFILE_FEATURES, trigger=None
) -> StreamingQuery:
    """Running Pearson correlation of each feature with the label.

    The state is one set of co-moment sums per feature, updated as records
    land; each batch writes the current correlations as a new version.
    """
    stats = pearson_stats(stream, [(f, label) for f in features])
    return _start(stats, "target_correlations", checkpoint, _correlations_version(results), trigger, mode="complete")


def _correlations_version(results: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if not is_committed(batch.sparkSession, results, batch_id + 1):
            corr = correlation_from_stats(batch).select(F.col("feature_x").alias("feature"), "corr")
            write_version(corr, results, batch_id + 1)

    return handle


def scoring(stream: DataFrame, terms: dict, results: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Score landed rows with a model and append ``(id, margin, probability, prediction)``."""
    m = margin_expr(terms)
    scored = stream.select(ID, m.alias("margin")).select(
        ID,
        "margin",
        probability_expr(F.col("margin")).alias("probability"),
        prediction_expr(F.col("margin")).alias("prediction"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, results, batch_id)

    return _start(scored, "scoring", checkpoint, handle, trigger)


def run(query: StreamingQuery) -> None:
    """Wait for a query to finish and raise its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {err}")
