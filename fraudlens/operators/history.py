"""A merchant's fraud record as it was known when a payment happened.

Records land after the payments they describe, and a later record of an id can
correct its label. So a record belongs to a merchant's history from its load
time on, until a later record of the same id replaces it. Two clocks meet in
one order per merchant: load times, where the record changes, and payment
times, where it is read.

Each change counts as a difference, so the record at any time is a running
total of the differences before it. The totals are taken over ranges of time
(:mod:`fraudlens.operators.cumulative`), so a merchant with a tenth of all
payments spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import guarded_ratio
from fraudlens.operators.cumulative import running_totals
from fraudlens.schema import ID, LABEL
from fraudlens.session import run_dir

COUNTS = ["known", "fraud"]


def merchant_history(
    df: DataFrame, merchant: str = "merchant_id", key: str = ID, label: str = LABEL, event_ts: str = "txn_ts", load_ts: str = "load_ts"
) -> DataFrame:
    """One row per distinct payment ``(key, merchant, event_ts)`` with its merchant's record.

    ``n_known`` counts the merchant's other ids with a label 0 or 1 that had
    landed before the payment, ``n_fraud`` those labelled 1, and
    ``fraud_share`` is their ratio (NULL when ``n_known`` is 0). An id counts
    by its latest records landed by then; among records landed together, a 1
    wins. A NULL merchant has no history.
    """
    m, i = F.col(merchant).alias("_m"), F.col(key).alias("_i")
    payments = df.select(i, m, F.col(event_ts).alias("_at")).distinct()
    labels = [F.max(F.col(label).isin(0, 1)), F.max(F.col(label) == 1)]
    records = df.groupBy(i, m, F.col(load_ts).alias("_at")).agg(
        *[F.coalesce(x, F.lit(False)).cast("long").alias(c) for x, c in zip(labels, COUNTS)]
    )
    # Of equal times the payment comes first: a record landing at that moment isn't known yet.
    events = payments.select("*", F.lit(0).alias("_landed"), *[F.lit(None).cast("long").alias(c) for c in COUNTS])
    events = events.union(records.select("_i", "_m", "_at", F.lit(1), *COUNTS)).filter("_m IS NOT NULL")
    before = Window.partitionBy("_m", "_i").orderBy("_at", "_landed").rowsBetween(Window.unboundedPreceding, -1)
    own = [F.coalesce(F.last(c, ignorenulls=True).over(before), F.lit(0)).alias(f"own_{c}") for c in COUNTS]
    path = run_dir(df.sparkSession, "merchant-events")
    events.select("*", *own).write.parquet(path)
    events = df.sparkSession.read.parquet(path)

    changes = events.groupBy("_m", "_at").agg(*[F.coalesce(F.sum(F.col(c) - F.col(f"own_{c}")), F.lit(0)).alias(c) for c in COUNTS])
    # Running totals go from the highest score down, so the earliest time scores highest.
    totals = running_totals(changes.withColumn("_score", -F.unix_micros("_at")), ["_m"], "_score", COUNTS)
    record = totals.select("_m", "_at", *[(F.col(f"cum_{c}") - F.col(c)).alias(f"all_{c}") for c in COUNTS])
    known = events.filter("_landed = 0").join(record, ["_m", "_at"])
    known = known.select("_i", "_m", "_at", *[(F.col(f"all_{c}") - F.col(f"own_{c}")).alias(f"n_{c}") for c in COUNTS])
    unknown = payments.filter("_m IS NULL").select("*", *[F.lit(0).cast("long").alias(f"n_{c}") for c in COUNTS])
    share = guarded_ratio(F.col("n_fraud").cast("double"), F.col("n_known").cast("double"))
    return known.union(unknown).select(
        F.col("_i").alias(key), F.col("_m").alias(merchant), F.col("_at").alias(event_ts), "n_known", "n_fraud", share.alias("fraud_share")
    )
