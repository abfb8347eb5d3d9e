"""Find benchmark questions in documents, even with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed
placeholders. Windows of template words are hash-joined between documents and
benchmark items. The values behind the placeholders must correspond in at
least one occurrence: where the item repeats a value, it must repeat its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.frames import small_side, stored, table
from tillstar.llm.words import PUNCTUATION, byte_blocks, mix64, words

WINDOW = 5
SHARE = 0.8
# Values that may correspond to more than one value of the document.
UNEVEN = 0.2
BITS = 1 << 21
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l litre litres liter liters "
    "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years percent dollar dollars euro euros "
    "cent cents degree degrees"
).split()
_U = np.uint64
NUMBER, NAME, UNIT = (mix64(np.array([k], _U))[0] for k in (101, 102, 103))


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return np.sort(words(data, np.array([0, len(data)])).hashes)


def _whole_numbers(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``data`` with points and commas between two digits of a text made part of the number."""
    digit = (data >= 48) & (data <= 57)
    inner = np.flatnonzero(digit[:-2] & digit[2:] & ((data[1:-1] == 44) | (data[1:-1] == 46))) + 1
    inner = inner[~np.isin(inner, offsets) & ~np.isin(inner + 1, offsets)]
    data = data.copy()
    data[inner] |= 128  # no longer a separator
    return data


def windows(data: np.ndarray, offsets: np.ndarray, bits=None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row, place, values) of each window of template words; values are 0 but behind placeholders.

    ``place`` is the number of words before the window in its text. A name
    starts with a capital followed by a small letter. Where such a word begins
    a sentence it may be a name or not, so its windows come in both readings.
    A text with fewer words than a window is one window. With ``bits``, only
    windows whose bit is set are returned.
    """
    data = _whole_numbers(data, offsets)
    w = words(data, offsets, PUNCTUATION)
    if not len(w.hashes):
        return np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, WINDOW), np.int64)
    row, first = w.row_of_word(), data[w.starts]
    second = data[np.minimum(w.starts + 1, len(data) - 1)]
    ended = np.append(0, np.cumsum(np.isin(data, np.frombuffer(b".!?:\n", np.uint8))))
    opens = np.ones(len(row), bool)
    opens[1:] = (row[1:] != row[:-1]) | (ended[w.starts[1:]] > ended[w.ends[:-1]])
    number = (first >= 48) & (first <= 57)
    unit = np.isin(w.hashes, _unit_hashes())
    capital = (first >= 65) & (first <= 90) & (second >= 97) & (w.ends - w.starts > 1) & ~unit
    name, either = capital & ~opens, capital & opens
    template = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, w.hashes)))
    values = np.where(number | unit | name, w.hashes, _U(0))
    place = np.arange(len(row)) - w.rows[row]
    begin = np.flatnonzero((place == 0) | (place + WINDOW <= w.counts()[row]))
    at = begin[:, None] + np.arange(WINDOW)
    inside = at < w.rows[row[begin] + 1][:, None]
    at = np.minimum(at, len(row) - 1)
    plain, slots = np.where(inside, template[at], _U(0)), np.where(inside, values[at], _U(0))
    open_places = ((either[at] & inside) << np.arange(WINDOW)).sum(axis=1)
    parts = []
    for reading in range(1 << WINDOW):  # the sentence openings that are read as names, one bit each
        these = np.flatnonzero(open_places & reading == reading)
        named = (reading >> np.arange(WINDOW) & 1).astype(bool)
        found = _hashed(np.where(named, NAME, plain[these]))
        if bits is not None:
            hit = bits[found & _U(BITS - 1)]
            found, these = found[hit], these[hit]
        parts.append((found, row[begin[these]], place[begin[these]], np.where(named, w.hashes[at[these]], slots[these]).view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _hashed(template: np.ndarray) -> np.ndarray:
    out = np.full(len(template), 17, _U)
    for k in range(WINDOW):
        out = mix64(out * _U(0x2545F4914F6CDD1D) + template[:, k])
    return out


def _key(name: str) -> Column:
    """Stands for a row's id and text, so that rows that share an id, or have none, are told apart."""
    return F.xxhash64(F.col(name).cast("long"), "text")


def _window_rows(rows: DataFrame, bits=None) -> DataFrame:
    """(key, place, window, slots) of ``rows`` (key, text); with ``bits``, only windows whose bit is set."""
    shared = None if bits is None else rows.sparkSession.sparkContext.broadcast(bits)

    def run(batches):
        for batch in batches:
            for first, data, offsets in byte_blocks(batch.column(1)):
                found, row, place, slots = windows(data, offsets, shared and shared.value)
                edges = pa.array(np.arange(len(found) + 1, dtype=np.int32) * WINDOW)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + row)),
                        pa.array(place),
                        pa.array(found.view(np.int64)),
                        pa.ListArray.from_arrays(edges, pa.array(slots.ravel())),
                    ],
                    ["key", "place", "window", "slots"],
                )

    return rows.mapInArrow(run, "key long, place long, window long, slots array<long>")


def consistent(place: np.ndarray, start: np.ndarray, asked: np.ndarray, own: np.ndarray) -> bool:
    """Whether the values correspond in any one occurrence of an item in a document.

    Each hit has the place of the item's window, the place in the document
    where the item would then start, and the values of both windows. An
    occurrence takes for each of the item's windows the hit whose start is
    nearest to its own, so words put in or left out do not split it.
    """
    order = np.lexsort((np.count_nonzero(asked, axis=1), start, place))
    place, start, asked, own = place[order], start[order], asked[order], own[order]
    edges = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    groups = list(zip(edges, np.append(edges[1:], len(place))))
    starts, hits = np.unique(start, return_counts=True)
    for s in starts[np.argsort(-hits, kind="stable")]:
        chosen = []
        for low, high in groups:
            k = low + np.searchsorted(start[low:high], s)
            if k == high or (k > low and s - start[k - 1] < start[k] - s):
                k = low + np.searchsorted(start[low:high], start[k - 1])
            chosen.append(k)
        pairs = {(a, b) for a, b in zip(asked[chosen].ravel().tolist(), own[chosen].ravel().tolist()) if a}
        if len(pairs) <= len({a for a, _ in pairs}) * (1 + UNEVEN):
            return True
    return False


def _leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(key, item_id, share) of every document that holds an item, by the document's ``_key``."""
    items = items.where(F.col("item_id").isNotNull()).select(_key("item_id").alias("item"), F.col("item_id").cast("long"), "text")
    wanted = stored(_window_rows(items.select("item", "text").distinct()), "item-windows").select(
        F.col("key").alias("item"), F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots")
    )
    # One bit per window hash in a table of fixed size lets most windows of the documents go at once.
    bits = np.zeros(BITS, bool)
    for (k,) in wanted.select(F.col("window").bitwiseAND(F.lit(BITS - 1))).distinct().collect():  # BITS rows at most
        bits[k] = True
    sizes = wanted.groupBy("item").agg(F.count_distinct("item_place").alias("size"))
    hits = stored(_window_rows(docs.select(_key("doc_id").alias("key"), "text"), bits), "document-windows")
    met = hits.select("key", "window").join(wanted.drop("item_slots"), "window").groupBy("key", "item").agg(F.count_distinct("item_place").alias("found"))
    share = F.col("found") / F.col("size")
    likely = stored(met.join(sizes, "item").select("key", "item", share.alias("share")).where(F.col("share") >= SHARE), "likely-leaks")
    hit = F.struct("item_place", (F.col("place") - F.col("item_place")).alias("start"), "item_slots", "slots")
    grouped = (
        hits.join(small_side(likely), "key").join(wanted, ["item", "window"]).groupBy("key", "item", "share").agg(F.collect_set(hit).alias("hits"))
    )

    def run(batches):
        for batch in batches:
            keep = []
            for of_pair in batch.column(3):
                place, start, asked, own = of_pair.values.flatten()
                values = [x.flatten().to_numpy().reshape(-1, WINDOW) for x in (asked, own)]
                keep.append(consistent(place.to_numpy(), start.to_numpy(), *values))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["key", "item", "share"])

    found = grouped.mapInArrow(run, "key long, item long, share double")
    return found.join(items.select("item", "item_id").distinct(), "item").select("key", "item_id", "share")


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, share): documents (doc_id, text) that hold a benchmark item (item_id, text).

    ``share`` is the part of the item's template windows found in the
    document, 0.8 or more. Null and empty texts hold nothing and are held by
    nothing.
    """
    return docs.select("doc_id", _key("doc_id").alias("key")).join(_leaks(docs, items), "key").select("doc_id", "item_id", "share")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items of every document: doc_id, item_ids, leaked."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = _leaks(docs, table(spark, folder, "benchmark")).groupBy("key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return docs.select("doc_id", _key("doc_id").alias("key")).join(found, "key", "left").select(
        "doc_id", F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"), F.col("item_ids").isNotNull().alias("leaked")
    )


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = _leaks(docs, items).select(F.col("key").alias("leaked")).distinct()
    return docs.join(small_side(stored(found, "leaks")), _key("doc_id") == F.col("leaked"), "left_anti")
