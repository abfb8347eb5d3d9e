"""Rearranged documents against a version that walks the characters one by one. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.llm import fill_in_middle as fim


def expected(key, text, unit="token", seed=1):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]" if unit == "token" else r".", text, re.S)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(tokens)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rng = random.Random(2)
    pieces = ["plain words ", "é", "😀", "日本", "x", "\n", "  ", "<", "<P", "S>", "12.5", "İ", "́", "Zz"]
    made = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    return [*made, None, "", "a", "é", "holds <M> itself", "😀" * 5, "word " * 300_000, "é" * 600_000]


@pytest.mark.parametrize("unit", ["token", "character"])
def test_cuts_and_round_trip(spark, unit):
    rows = [*enumerate(texts()), (None, "a text without id"), (3, "a repeated id"), (3, "a repeated id")]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, n long, output string")
    found = fim.fill_in_middle(docs, unit=unit).withColumn("restored", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.row.doc_id, r.row.text, unit)
        assert r.restored == (r.row.text or "") and r.row.n == r.row.doc_id
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table_and_unknown_unit(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fim.fill_in_middle(docs).count() == 0
    with pytest.raises(ValueError):
        fim.fill_in_middle(docs, unit="byte")


def test_multibyte_index_converts_both_ways():
    text = "aé日b😀c"
    index = fim.MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    cuts = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
    assert index.to_chars(cuts).tolist() == list(range(len(text) + 1))
    assert index.to_bytes(np.arange(len(text) + 1)).tolist() == cuts.tolist()


def test_documents_of_a_folder(spark, scratch):
    rows = list(enumerate(texts()[:50]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = {i: (*expected(i, t)[:4], sha(expected(i, t)[4]), sha(t or "")) for i, t in rows}
    assert {r[0]: tuple(r[1:]) for r in fim.fill_in_middle_digests(spark, scratch).collect()} == want
