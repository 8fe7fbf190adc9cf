from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pitwall-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="pitwall-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the lap tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("raw_laps", "lap_feed", "race_sessions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canonical(pdf):
    """Rows as sorted tuples of text, with NULL and NaN alike, for order-free comparison."""
    import math

    import pandas as pd

    def cell(v):
        if v is None or v is pd.NA or v is pd.NaT:
            return "NULL"
        if isinstance(v, float) and math.isnan(v):
            return "NULL"
        if isinstance(v, float) and v.is_integer():
            return str(int(v))
        if hasattr(v, "__len__") and not isinstance(v, str):
            return str(list(v))
        if isinstance(v, pd.Timestamp):
            return str(v.tz_convert(None) if v.tzinfo else v)
        return str(v)

    return sorted(tuple(cell(v) for v in row) for row in pdf.itertuples(index=False))
