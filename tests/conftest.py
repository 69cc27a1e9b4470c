"""Shared fixtures: one local SparkSession and table folders."""

from __future__ import annotations

import tempfile

import pytest
from table_checks import data_dir

from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("tidemark-tests", master="local[8]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture
def tables(spark, tmp_path):
    """Write small tables built by a test into a folder, with the declared schemas."""
    from tidemark.sources.tables import SCHEMAS

    def make(**rows) -> str:
        folder = str(tmp_path / "tables")
        for name, data in rows.items():
            spark.createDataFrame(data, SCHEMAS[name]).write.mode("overwrite").parquet(
                f"{folder}/{name}.parquet")
        return folder
    return make
