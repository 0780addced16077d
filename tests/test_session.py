"""Intermediate tables go under the shared folder named by spark.checkpoint.dir."""

from __future__ import annotations

from fraudlens.session import run_dir, work_dir


def test_work_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert work_dir(spark) == configured.rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b
    assert a.startswith(configured.rstrip("/") + "/job-") and b.startswith(configured.rstrip("/") + "/job-")
