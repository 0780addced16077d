"""Shared fixtures: one local Spark session, the test data folders, DuckDB views."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parents[1]
for folder in (ROOT, ROOT / "tests"):
    if str(folder) not in sys.path:
        sys.path.insert(0, str(folder))

from helpers import data_root, duck_for


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark-work")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fraudlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", str(work / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(work / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def out(tmp_path) -> str:
    """A fresh output folder for one test."""
    return str(tmp_path / "out")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request) -> str:
    """Each small data folder in turn: a scale sample and the folder of odd rows."""
    return str(data_root() / request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    con = duck_for(Path(data_dir))
    yield con
    con.close()
