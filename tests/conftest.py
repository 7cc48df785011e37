"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from blendscope.plans.reference_sql import reference_sql
from blendscope.session import local_session

EXPORT_NAMES = ["p1_log", "p2_additions", "p2_orders"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="blendscope-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="blendscope-tests-")
        session.sparkContext.setCheckpointDir(folder + "/rdd")
    yield session


def run_reference(data_dir: str, job: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in EXPORT_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(reference_sql(job))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df, places: int = 6) -> list[tuple]:
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=sort_key)


def reference_rows(data_dir: str, job: str, columns: list[str], places: int = 6) -> list[tuple]:
    cols, rows = run_reference(data_dir, job)
    idx = [cols.index(c) for c in columns]
    return sorted((tuple(norm(r[i], places) for i in idx) for r in rows), key=sort_key)
