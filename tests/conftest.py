"""Shared test fixtures: one local Spark session and helpers for small tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import pytest

from tillstar.session import build_session
from tillstar.sources.schemas import RAW_SCHEMAS


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder of the test tables")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tillstar-tests-")
    session = build_session(
        "local[4]",
        app_name="tillstar-tests",
        shuffle_partitions=4,
        checkpoint_dir=checkpoints,
        extra_conf={"spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's tables."""
    return tempfile.mkdtemp(prefix="tillstar-case-")


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write small raw tables as ``<folder>/<table>.parquet`` with the fixed schemas."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return norm(tuple(v.values()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def as_rows(values) -> list[tuple]:
    """Rows as sorted tuples of comparable values."""
    rows = [tuple(norm(x) for x in r) for r in values]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def same_rows(a, b) -> bool:
    ra, rb = as_rows(a), as_rows(b)
    if len(ra) != len(rb):
        return False
    for x, y in zip(ra, rb):
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                if not math.isclose(p, q, rel_tol=1e-6, abs_tol=1e-6):
                    return False
            elif p != q:
                return False
    return True


D = decimal.Decimal
