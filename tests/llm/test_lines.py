"""Repeated lines against a comparison of all pairs. All lines are made up for the tests."""

from __future__ import annotations

import random

import pytest
from tillstar.llm import lines


def similar(a: str, b: str) -> bool:
    x, y = sorted((a.encode().lower(), b.encode().lower()), key=len)
    if x == y:
        return True
    if len(x) < lines.SHORTEST or len(y) - len(x) > 1:
        return False
    k = next((k for k in range(len(x)) if x[k] != y[k]), len(x))
    return x[k + 1 :] == y[k + 1 :] if len(x) == len(y) else x[k:] == y[k + 1 :]


def edited(rng, line: str) -> str:
    k = rng.randrange(len(line))
    return line[:k] + rng.choice(["", "x", "é", line[k] + "q", line[k]]) + line[k + 1 :]


def test_columns_with_any_names(spark):
    docs = spark.createDataFrame([(1, "same line", 1, "a"), (2, "same line\nown", 2, "b"), (3, None, 3, "c")], "doc_id long, text string, key long, numbers string")
    found = lines.without_repeats(docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, "same line", 1, "a"), (2, "own", 2, "b"), (3, None, 3, "c")]
