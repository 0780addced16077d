"""Running totals by descending score without one task per group.

An ROC curve needs, for every distinct score, the counts at or above it. A
window partitioned by the group (say, a scoring run) would send every distinct
score of the group to one task, and one run may hold a large share of all
rows. Instead:

1. Rows are range-partitioned by group and descending score and written with
   the number of their partition, so a large group spreads over many.
2. Running sums are taken per (group, partition) with a window.
3. Totals per (group, partition) are accumulated into offsets and added back
   with a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.session import run_dir


def running_totals(df: DataFrame, group_cols, score: str, value_cols) -> DataFrame:
    """Add ``cum_<v>`` (sum of ``v`` over rows of the group with a score at or
    above this row's) and ``rank`` (1-based position by descending score).

    ``df`` must hold one row per (group, score); NULL scores sort last.
    """
    groups = list(group_cols)
    s = F.col(score)
    placed = df.repartitionByRange(*groups, s.desc_nulls_last()).withColumn("_bucket", F.spark_partition_id())
    path = run_dir(df.sparkSession, "running-totals")
    placed.write.parquet(path)
    x = df.sparkSession.read.schema(placed.schema).parquet(path)
    order = Window.partitionBy(*groups, "_bucket").orderBy(s.desc_nulls_last())
    frame = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.select(
        "*",
        *[F.sum(v).over(frame).alias(f"_in_{v}") for v in value_cols],
        F.row_number().over(order).alias("_in_rank"),
    )
    totals = x.groupBy(*groups, "_bucket").agg(
        *[F.sum(v).alias(f"_t_{v}") for v in value_cols], F.count(F.lit(1)).alias("_t_rows")
    )
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(g).alias(f"_k_{g}") for g in groups],
        F.col("_bucket").alias("_k_bucket"),
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols],
        F.coalesce(F.sum("_t_rows").over(before), F.lit(0)).alias("_o_rows"),
    )
    cond = [x[g].eqNullSafe(offsets[f"_k_{g}"]) for g in groups] + [x["_bucket"] == offsets["_k_bucket"]]
    joined = x.join(offsets, cond, "inner")
    return joined.select(
        *[x[c] for c in df.columns],
        *[(F.col(f"_o_{v}") + F.col(f"_in_{v}")).alias(f"cum_{v}") for v in value_cols],
        (F.col("_o_rows") + F.col("_in_rank")).cast("long").alias("rank"),
    )
