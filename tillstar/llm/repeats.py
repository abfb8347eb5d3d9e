"""Remove passages of 50 bytes or more that an earlier document also holds.

Every 50-byte window has a mark: the least hash of the shorter strings in it.
Equal windows have equal marks, and neighbouring windows mostly share theirs.
Neighbours with one mark form a run, about one per 14 bytes of text. A small
table of marks shows which runs can repeat at all, and equal runs are compared
as one. Single windows are compared only between different runs with the same
mark: where a passage begins, ends or has been edited.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.frames import packed, stored, table
from tillstar.llm.words import _BASE, _INVERSE, _power, byte_blocks, mix64

LENGTH = 50
INNER = 24
MARKS = 1 << 25  # bits of the table of marks
_U = np.uint64
_BYTE = mix64(np.arange(1, 257, dtype=_U))


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, mark, row, place in the row) of every window that lies within one row."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, _U), np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=sums[1:])
    unscale = _power(_INVERSE, len(sums))
    of = lambda size: mix64((sums[size:] - sums[:-size]) * unscale[: len(sums) - size])
    low, width, span = of(INNER), 1, LENGTH - INNER + 1
    while width * 2 <= span:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    low = np.minimum(low[:n], low[span - width : span - width + n])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = np.flatnonzero(row[:n] == row[LENGTH - 1 :])
    return of(LENGTH)[whole], low[whole], row[whole], whole - offsets[row[whole]]


def _repeated_marks(docs: DataFrame) -> np.ndarray:
    """A table of ``MARKS`` bits, set where several documents may share a mark.

    Half of a mark's bits are counted; marks that agree in them only let a few
    more runs through.
    """

    def run(batches):
        for batch in batches:
            for _, data, offsets in byte_blocks(batch.column(0)):
                _, mark, row, _ = _windows(data, offsets)
                new = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (row[1:] != row[:-1]))[: len(mark)])
                once = np.unique(row[new].astype(_U) << _U(32) | mark[new] & _U(0xFFFFFFFF))  # per document
                yield pa.RecordBatch.from_arrays([pa.array(once.astype(np.uint32).view(np.int32))], ["mark"])

    bit = F.col("mark").bitwiseAND(F.lit(MARKS - 1))
    several = docs.select("text").mapInArrow(run, "mark int").groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    words = several.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 as int))")).alias("bits"))
    found = words.toArrow()  # MARKS / 64 rows at most
    out = np.zeros(MARKS // 64, np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return np.unpackbits(out.view(np.uint8), bitorder="little").view(bool)


def _runs(docs: DataFrame, marks: np.ndarray) -> DataFrame:
    """(run, mark, doc_id, edition, place, size) of neighbouring windows whose mark is set in ``marks``.

    ``run`` is a hash of the whole run, ``mark`` 40 bits of its mark, ``size``
    its number of windows, and ``edition`` tells apart texts that share an id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def run(batches):
        marks = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            for first, data, offsets in byte_blocks(batch.column(2)):
                found, mark, row, place = _windows(data, offsets)
                start = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (row[1:] != row[:-1]))[: len(mark)])
                if not len(start):
                    continue
                size = np.diff(np.append(start, len(mark)))
                within = np.arange(len(mark)) - np.repeat(start, size)
                hashes = np.add.reduceat(mix64(found + within.astype(_U) * _U(_BASE)), start)
                hit = marks[mark[start] & _U(MARKS - 1)]
                start = start[hit]
                at = pa.array(first + row[start])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[hit].view(np.int64)),
                        pa.array((mark[start] >> _U(24)).view(np.int64)),
                        batch.column(0).take(at),
                        batch.column(1).take(at),
                        pa.array(place[start].astype(np.int32)),
                        pa.array(size[hit].astype(np.int32)),
                    ],
                    ["run", "mark", "doc_id", "edition", "place", "size"],
                )

    return docs.select("doc_id", "edition", "text").mapInArrow(run, "run long, mark long, doc_id long, edition long, place int, size int")


def _with_found(rows: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """``rows`` (row, doc_id, edition) with an array of all (place, size) that ``found`` has for them.

    Place and size are the upper and lower half of one number.
    Every use has the same join, so that Spark moves the texts only once.
    """
    lists = found.groupBy(F.col("doc_id").alias("of"), F.col("edition").alias("in")).agg(
        F.collect_list(F.shiftleft(F.col("place").cast("long"), 32) + F.col("size")).alias("found")
    )
    joined = rows.join(lists, (F.col("doc_id") == F.col("of")) & (F.col("edition") == F.col("in")), "left")
    none = F.array().cast("array<long>")
    return joined.select("row", "doc_id", "edition", F.coalesce("found", none).alias(name))


def _listed_windows(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """(window, doc_id, edition, place) of every window in the ``listed`` runs (doc_id, edition, place, size)."""

    def run(batches):
        for batch in batches:
            for first, data, offsets in byte_blocks(pc.struct_field(batch.column(0), "text")):
                found, _, row, place = _windows(data, offsets)
                begins = np.searchsorted(row, np.arange(len(offsets) - 1))
                runs = batch.column(3).slice(first, len(offsets) - 1)
                flat = runs.flatten().to_numpy()
                start = np.repeat(begins, runs.value_lengths().to_numpy()) + (flat >> 32)
                size = flat & 0xFFFFFFFF
                at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
                ids = pa.array(first + row[at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[at].view(np.int64)), batch.column(1).take(ids), batch.column(2).take(ids), pa.array(place[at].astype(np.int32))],
                    ["window", "doc_id", "edition", "place"],
                )

    return _with_found(rows, listed, "runs").mapInArrow(run, "window long, doc_id long, edition long, place int")


def repeated_places(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """(doc_id, edition, place, size): where windows start that a document with a smaller id holds too.

    ``docs`` has doc_id, edition and text, and ``rows`` the same with the text
    in a struct ``row``; ``size`` is a number of windows in a row.
    """
    # All runs with one mark meet in one place, so a single shuffle shows both
    # where a run was first and whether other runs with its mark began elsewhere:
    # windows of a run's first document may then have appeared before.
    with_mark, same = Window.partitionBy("mark"), Window.partitionBy("mark", "run")
    runs = _runs(docs, _repeated_marks(docs)).repartition("mark").withColumn("first", F.min("doc_id").over(same))
    runs = runs.withColumn("mixed", F.min("first").over(with_mark) < F.max("first").over(with_mark))
    again = F.col("doc_id") > F.col("first")
    met = stored(runs.where(again | F.col("mixed")).select("doc_id", "edition", "place", "size", again.alias("again")), "run-places")
    windows = _listed_windows(rows, met.where(~F.col("again"))).withColumn("low", F.min("doc_id").over(Window.partitionBy("window")))
    single = windows.where(F.col("doc_id") > F.col("low")).select("doc_id", "edition", "place", F.lit(1).alias("size"))
    return met.where("again").select("doc_id", "edition", "place", "size").unionByName(single)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(row, kept, n_bytes, n_spans): every row of ``docs`` (doc_id, text, ...) with the bytes that stay.

    A byte goes if a 50-byte string over it also starts in a document with a
    smaller id. Null texts are empty. Rows without an id stay whole and are no
    one's source; rows that share an id are not compared with each other.
    """
    edition = F.coalesce(F.crc32("text"), F.lit(0))
    known = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), edition.alias("edition"), "text")
    rows = docs.select(packed(docs).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), edition.alias("edition"))

    def run(batches):
        for batch in batches:
            kept, sizes, spans = [], [], []
            for text, at in zip(pc.struct_field(batch.column(0), "text").to_pylist(), batch.column(3)):
                data = np.frombuffer((text or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if len(at):
                    start, size = at.values.to_numpy() >> 32, at.values.to_numpy() & 0xFFFFFFFF
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + size + LENGTH - 1, -1)
                gone = np.cumsum(edges)[: len(data)] > 0
                kept.append(data[~gone].tobytes())
                sizes.append(len(data))
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(spans, pa.int64())], ["row", "kept", "n_bytes", "n_spans"]
            )

    joined = _with_found(rows, repeated_places(known, rows), "places")
    schema = joined.select("row").schema.add("kept", "binary").add("n_bytes", "long").add("n_spans", "long")
    return joined.mapInArrow(run, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    found = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
