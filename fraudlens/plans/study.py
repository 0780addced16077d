"""The whole study in three phases: ingest, matrix report, experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.plans.experiment import run_experiment
from fraudlens.plans.ingest import ingest
from fraudlens.plans.screening import correlation_report_of
from fraudlens.session import run_dir
from fraudlens.sources import read_parquet, write_parquet
from fraudlens.tables import CSV_LINES, load


def run_study(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Run the three phases on CSV export lines, writing under ``out_dir``.

    Phase 1 stages the parsed rows as Parquet (and sets bad lines aside).
    Phases 2 and 3 start only after it has finished and read only the staged
    table. Every output is replaced on a rerun.
    """
    write_parquet(ingest(spark, lines, f"{out_dir}/phase1"), f"{out_dir}/phase1/profile")
    profile = read_parquet(spark, f"{out_dir}/phase1/profile")
    staged = read_parquet(spark, f"{out_dir}/phase1/staged")
    matrix = correlation_report_of(spark, staged, f"{out_dir}/phase2/matrix")
    result = run_experiment(spark, staged, f"{out_dir}/phase3")
    return {"profile": profile, "matrix": matrix, "metrics": result.metrics}


def three_phase_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The study on the CSV exports of ``data_dir``; returns the experiment's metrics."""
    outputs = run_study(spark, load(spark, data_dir, CSV_LINES), out_dir or run_dir(spark, "study"))
    return outputs["metrics"]
