"""Remove lines that repeat an earlier line exactly or with a small edit.

If two lines differ by one edit at most and are cut in halves, one half appears
unchanged in both. An index of the halves, by the lengths that can match, thus
brings all such lines together; their edit distance then decides.

Many different lines may share one half, such as those made from a template.
They are not compared with each other: their open half is cut into parts again,
all but one of which must be equal, until few lines share a key or the key
leaves a single byte open. Lines that differ in one byte at one place are all
similar, so each is linked to the first of them alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.components import components
from tillstar.llm.frames import packed, settled, small_side, stored, table
from tillstar.llm.words import SPACE, _BASE, _INVERSE, _LETTER, _power, byte_blocks, mix64, words

EDITS = 1  # of UTF-8 bytes, whatever the case of A-Z
SHORTEST = 24  # shorter lines, in bytes, repeat others only if they are equal
GROUP = 16  # lines that may share a key and be compared with each other
PARTS = 8
KEY = "key long, line long, longer boolean, begin long, end long"
NEWLINE = np.arange(256) == 10
_U = np.uint64


def _lines(column: pa.Array):
    """(first row, lines as Words, indexes of those that are not blank, their rows and line numbers) per block."""
    for first, data, offsets in byte_blocks(column):
        w = words(data, offsets, NEWLINE)
        row = w.row_of_word()
        breaks = np.append(0, np.cumsum(data == 10))
        number = breaks[w.starts] - breaks[offsets[row]]
        ink = np.append(0, np.cumsum(~SPACE[data]))
        at = np.flatnonzero(ink[w.ends] > ink[w.starts])
        yield first, w, at, row[at], number[at]


def _occurrences(docs: DataFrame, text: bool = False) -> DataFrame:
    """(line, doc_id, number, bytes) of every line that takes part; with ``text``, (line, value)."""

    def run(batches):
        for batch in batches:
            for first, w, at, row, number in _lines(batch.column(1)):
                line = pa.array(w.hashes[at].view(np.int64))
                if text:
                    raw = w.data.tobytes()
                    values = [raw[s:e].decode("utf-8", "replace") for s, e in zip(w.starts[at], w.ends[at])]
                    yield pa.RecordBatch.from_arrays([line, pa.array(values, pa.string())], ["line", "value"])
                else:
                    ids = batch.column(0).take(pa.array(first + row))
                    size = pa.array((w.ends - w.starts)[at])
                    yield pa.RecordBatch.from_arrays([line, ids, pa.array(number), size], ["line", "doc_id", "number", "bytes"])

    return docs.mapInArrow(run, "line long, value string" if text else "line long, doc_id long, number long, bytes long")


def _half_keys(docs: DataFrame) -> DataFrame:
    """Keys of each line's halves: the other half lies between ``begin`` and ``end``, open to an edit.

    A line has keys for its own length, and (``longer``) those of a line that
    lacks one of its bytes.
    """

    def run(batches):
        for batch in batches:
            for _, w, at, _, _ in _lines(batch.column(1)):
                at = at[(w.ends - w.starts)[at] >= SHORTEST]
                at = at[np.unique(w.hashes[at], return_index=True)[1]]
                sums = np.zeros(len(w.data) + 1, _U)
                np.cumsum(_LETTER[w.data] * _power(_BASE, len(w.data)), out=sums[1:])
                unscale, lines = _power(_INVERSE, len(sums)), pa.array(w.hashes[at].view(np.int64))
                starts, ends = w.starts[at], w.ends[at]
                for longer in (0, 1):
                    length = ends - starts - longer
                    middle = length // 2
                    for s, e, begin, end in (
                        (starts, starts + middle, middle, length),
                        (starts + middle + longer, ends, np.zeros_like(middle), middle),
                    ):
                        keys = mix64((sums[e] - sums[s]) * unscale[s] + mix64(length.astype(_U) * _U(2) + _U(begin is middle)))
                        flags = pa.array(np.full(len(at), bool(longer)))
                        columns = [pa.array(keys.view(np.int64)), lines, flags, pa.array(begin), pa.array(end)]
                        yield pa.RecordBatch.from_arrays(columns, ["key", "line", "longer", "begin", "end"])

    return docs.mapInArrow(run, KEY)


def _digest(kind: bytes, length: int, place: int, *parts: bytes) -> int:
    head = b"%b %d %d %d " % (kind, length, place, len(parts[0]))
    return int.from_bytes(hashlib.blake2b(head + b"".join(parts), digest_size=8).digest(), "little", signed=True)


def narrower_keys(line: bytes, longer: bool, begin: int, end: int) -> Iterator[tuple[int, int, int]]:
    """(key, begin, end) of the parts of a line's open stretch, each alone left open.

    Where one byte would be left open, the keys (with an empty stretch) are
    such that all lines with one of them are similar to those of its own
    length.
    """
    length, size = len(line) - longer, end - begin
    parts = min(PARTS, size)
    for k in range(parts):
        b, e = begin + size * k // parts, begin + size * (k + 1) // parts
        before, after = line[:b], line[e + longer :]
        if e - b > 1:
            yield _digest(b"part", length, b, before, after), b, e
        elif longer:  # without either of its two open bytes it may be a shorter line
            for byte in {line[b : b + 1], line[b + 1 : b + 2]}:
                yield _digest(b"line", length, b, before, byte, after), b, b
        else:
            yield _digest(b"byte", length, b, before, after), b, b
            yield _digest(b"line", length, b, before, line[b:e], after), b, b


def _contended(keys: DataFrame, label: str) -> DataFrame:
    """Distinct rows of the keys that different lines share, one of them by its own length."""
    shared = keys.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high"), F.min("longer").alias("no_own"))
    shared = settled(shared.where((F.col("low") < F.col("high")) & ~F.col("no_own")).select("key"))
    return stored(keys.join(small_side(shared), "key").distinct(), label)


def _candidates(docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of lines that link all lines within one edit, and few others."""
    keys, texts = _contended(_half_keys(docs), "line-halves"), None
    found = []
    while True:
        settled_keys = keys.where("begin = end")
        firsts = settled_keys.where("NOT longer").groupBy("key").agg(F.min("line").alias("first"))
        linked = settled_keys.join(small_side(firsts), "key").where("line != first")
        found.append(linked.select(F.least("line", "first").alias("a"), F.greatest("line", "first").alias("b")))

        open_keys = keys.where("begin < end")
        crowded = small_side(settled(open_keys.groupBy("key").count().where(F.col("count") > GROUP).select("key")))
        few = open_keys.join(crowded, "key", "left_anti").groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct("line", "longer"))).alias("lines")
        )
        pairs = few.select("lines", F.posexplode("lines").alias("place", "x")).select(
            "x", F.explode(F.slice("lines", F.col("place") + 2, F.size("lines"))).alias("y")
        )
        found.append(pairs.where("NOT (x.longer AND y.longer)").select(F.col("x.line").alias("a"), F.col("y.line").alias("b")))

        rows = open_keys.join(crowded, "key", "left_semi")
        if rows.isEmpty():
            break
        if texts is None:
            texts = _texts(docs, rows.select("line"))

        def narrow(batches):
            for batch in batches:
                out = [
                    (key, line, longer, b, e)
                    for line, longer, begin, end, value in zip(*(c.to_pylist() for c in batch.columns))
                    for key, b, e in narrower_keys(value.encode().lower(), longer, begin, end)
                ]
                types = (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64())
                columns = [pa.array([row[k] for row in out], t) for k, t in enumerate(types)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "line", "longer", "begin", "end"])

        rows = rows.join(texts, "line").select("line", "longer", "begin", "end", "value")
        keys = _contended(stored(rows.mapInArrow(narrow, KEY), "line-keys"), "line-parts")
    return reduce(DataFrame.unionByName, found).where("a < b").distinct()


def _texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """(line, value) of the given line hashes."""
    named = small_side(settled(lines.distinct()))
    return stored(_occurrences(docs, text=True).join(named, "line").groupBy("line").agg(F.min("value").alias("value")), "line-texts")


def within(a: str, b: str, edits: int) -> bool:
    """Whether two lines differ by at most ``edits`` inserted, removed or replaced bytes, case of A-Z aside.

    Each number of edits has a row of bits, one for each diagonal within the
    band that the edits allow; a set bit says that the bytes so far match.
    """
    x, y = (s.encode().lower() for s in (a, b))
    if abs(len(x) - len(y)) > edits:
        return False
    band, width = 2 * edits + 1, (1 << (2 * edits + 1)) - 1
    rows = [((1 << (k + 1)) - 1) << edits & width for k in range(edits + 1)]  # the empty prefix of x against y[:0..k]
    for i, byte in enumerate(x):
        same = 0
        for d in range(band):
            j = i + d - edits
            if 0 <= j < len(y) and y[j] == byte:
                same |= 1 << d
        before = rows
        rows = [before[0] & same]
        for k in range(1, edits + 1):
            bits = before[k] & same | before[k - 1] | before[k - 1] >> 1  # equal, replaced, removed from x
            bits |= rows[k - 1] << 1  # inserted into x
            rows.append(bits & width)
        if not rows[-1]:
            return False
    end = len(y) - len(x) + edits
    return bool(rows[-1] >> end & 1)


def _similar(docs: DataFrame) -> DataFrame:
    """Links (a, b) between different lines within one edit."""
    pairs = settled(_candidates(docs))
    values = _texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("line")))

    def run(batches):
        for batch in batches:
            x, y = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            yield batch.filter(pa.array([within(a, b, EDITS) for a, b in zip(x, y)], pa.bool_())).select(["a", "b"])

    return (
        pairs.join(values.select(F.col("line").alias("a"), F.col("value").alias("x")), "a")
        .join(values.select(F.col("line").alias("b"), F.col("value").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(run, "a long, b long")
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, numbers, bytes): lines of each document (doc_id, text) that repeat an earlier one.

    Of lines linked by small edits or equality, the first by document id and
    place stays. Numbers count from 0; ``bytes`` is the lines' length. Lines
    below 24 bytes are linked by equality alone. Null and empty texts, blank
    lines and rows without an id have none.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    place = F.struct("doc_id", "number")
    lines = stored(_occurrences(docs), "lines")
    classes = lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    roots = components(_similar(docs))
    rooted = stored(
        classes.join(roots, F.col("line") == F.col("node"), "left").select("line", "first", "n", F.coalesce("root", "line").alias("root")),
        "line-classes",
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where(F.col("n") > 1)
    repeated = rooted.select("line", "root").join(groups, "root").select("line", "kept")
    return (
        lines.join(repeated, "line")
        .where(place != F.col("kept"))
        .groupBy("doc_id")
        .agg(F.collect_set("number").alias("numbers"), F.sum("bytes").alias("bytes"))
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns, repeated lines taken out of the texts.

    A document of which only blank lines would be left holds nothing of its
    own and goes. Texts without repeated lines stay as they are, blank or not.
    """
    found = repeated_lines(docs.select("doc_id", "text"))
    found = stored(found.select(F.col("doc_id").alias("key"), F.struct("numbers").alias("repeated")), "repeated-lines")
    rows = docs.select(packed(docs).alias("row"), F.col("doc_id").alias("id"))
    lines = F.split("row.text", "\n", -1)
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("repeated.numbers", i.cast("long"))), "\n")
    text = F.when(F.col("repeated").isNotNull(), left).otherwise(F.col("row.text"))
    joined = rows.join(found, F.col("id") == F.col("key"), "left").where(F.col("repeated").isNull() | left.rlike(r"\S"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines of every document: doc_id, n_repeated, repeated_bytes, lines (their numbers)."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = repeated_lines(docs).withColumnRenamed("doc_id", "of")
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("of"), "left").select(
        "doc_id",
        F.coalesce(F.size("numbers"), F.lit(0)).alias("n_repeated"),
        F.coalesce("bytes", F.lit(0)).alias("repeated_bytes"),
        F.coalesce(F.sort_array("numbers"), F.array().cast("array<bigint>")).alias("lines"),
    )
