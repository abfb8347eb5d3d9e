"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its k smallest
values. Two documents whose sets have a Jaccard similarity of 0.8 share most
of their sketches, so they also share one of the rarest values of each.
Inverted lists of those values bring them together, while passages and phrases
that many documents hold do not. The sketch of their union then estimates the
similarity, and the full sets confirm it.

Large groups need no comparison of all pairs. Documents with equal sets are
one class from the start. Every inverted list first compares its classes with
one of them only, the one with the fewest values of its own, as the original
of many edited copies has. What then still lies in different groups is
compared in full, where the parity bits of two sets leave room for the
similarity.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.components import components
from tillstar.llm.frames import settled, small_side, stored, table
from tillstar.llm.words import byte_blocks, mix64, shingle_sets, words

SIMILARITY = 80  # per cent
SKETCH = 128
# Two sets at the least similarity share fewer of the 128 smallest values of
# their union than this with a chance below one in a million.
SHARED = 78
# Sets from this size on can be similar to one above the sketch's size.
LARGE_SET = 103
PARITY = [f"parity{k}" for k in range(8)]
_U = np.uint64
TOP = _U(1 << 63)  # Spark orders longs with a sign: with the top bit flipped, sketches keep their order there


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, key1, key2, parity0..7, sketch) of every row.

    The keys stand for the whole set. The parity bits tell whether an odd
    number of the set's values falls in each of 512 bins.
    """

    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in byte_blocks(batch.column(1)):
                n = len(offsets) - 1
                hashes, rows = shingle_sets(words(data, offsets), size)
                held = np.diff(rows)
                place = np.arange(len(hashes)) - np.repeat(rows[:-1], held)
                full = np.flatnonzero(held)
                numbers = np.zeros((2 + len(PARITY), n), _U)
                if len(full):
                    starts = rows[full]
                    numbers[0, full] = np.add.reduceat(mix64(hashes), starts)
                    numbers[1, full] = np.bitwise_xor.reduceat(mix64(hashes ^ _U(0x5851F42D4C957F2D)), starts)
                    bit, part = _U(1) << (hashes & _U(63)), hashes >> _U(6) & _U(7)
                    for k in range(len(PARITY)):
                        numbers[2 + k, full] = np.bitwise_xor.reduceat(np.where(part == k, bit, _U(0)), starts)
                kept = np.append(0, np.cumsum(np.minimum(held, SKETCH))).astype(np.int32)
                sketch = pa.ListArray.from_arrays(pa.array(kept), pa.array((hashes[place < SKETCH] ^ TOP).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [ids[first : first + n], pa.array(held), *[pa.array(x.view(np.int64)) for x in numbers], sketch],
                    ["doc_id", "n_shingles", "key1", "key2", *PARITY, "sketch"],
                )

    parity = ", ".join(f"{c} long" for c in PARITY)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, n_shingles long, key1 long, key2 long, {parity}, sketch array<long>"
    )


def rare_values(n: Column) -> Column:
    """How many of its rarest sketch values a set of ``n`` shingles is listed under.

    Two lists of m values with t in common meet within the first m - t + 1 of
    each, in whatever order both follow. Similar sets share ``SHARED`` sketch
    values, or all but a fifth if the sketches hold them whole.
    """
    whole = n - F.ceil(n * SIMILARITY / 100) + 1
    return F.when(n < LARGE_SET, whole).otherwise(F.least(n, F.lit(SKETCH)) - SHARED + 1)


def postings(classes: DataFrame) -> DataFrame:
    """Inverted lists (value, id, centre) of the rarest sketch values of ``classes`` (id, n_shingles, sketch).

    Values that only one class has are the rarest of all and need no list.
    """
    size = F.least("n_shingles", F.lit(SKETCH))
    held = classes.select("id", "n_shingles", F.explode("sketch").alias("value"))
    held = held.withColumn("classes", F.count("*").over(Window.partitionBy("value"))).where("classes > 1")
    ranked = held.groupBy("id", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("classes", "value"))).alias("values"))
    alone = size - F.size("values")
    listed = (
        ranked.withColumn("own", alone / size)
        .withColumn("room", (rare_values(F.col("n_shingles")) - alone).cast("int"))
        .where("room > 0")
        .select("id", "own", F.explode(F.slice("values", F.lit(1), F.col("room"))).alias("x"))
        .select("id", "own", "x.value")
    )
    members = Window.partitionBy("value")
    centre = F.first("id").over(members.orderBy("own", F.xxhash64("id"), "id"))
    return listed.select("value", "id", centre.alias("centre"), F.count("*").over(members).alias("n")).where("n > 1").drop("n")


def _may_match(a: str, b: str) -> Column:
    """Whether sizes and parity bits of two rows, given as column prefixes, allow the least similarity.

    Every bin with different parity holds a value that only one set has.
    """
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differ = reduce(Column.__add__, [F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in PARITY])
    return (F.least(x, y) * 100 >= F.greatest(x, y) * SIMILARITY) & (differ * (100 + SIMILARITY) <= (x + y) * (100 - SIMILARITY))


def _estimate(a: Column, b: Column) -> Column:
    """Whether the sketch of the union leaves room for the least similarity."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return shared * SKETCH >= F.size(union) * SHARED


def _both_sides(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the other column of ``rows`` (id, ...) for each side.

    Only rows that some pair names take part in the shuffles.
    """
    named = small_side(settled(pairs.select(F.explode(F.array("a", "b")).alias("named")).distinct()))
    own = rows.join(named, F.col("id") == F.col("named")).drop("named")
    for side in ("a", "b"):
        pairs = pairs.join(own.select(*[F.col(c).alias(side if c == "id" else f"{c}_{side}") for c in own.columns]), side)
    return pairs


def _confirm(pairs: DataFrame, size: int) -> DataFrame:
    """The pairs (a, b, text_a, text_b) whose full shingle sets are similar enough."""

    def sets(column):
        for _, data, offsets in byte_blocks(column):
            hashes, rows = shingle_sets(words(data, offsets), size)
            for i in range(len(rows) - 1):
                yield hashes[rows[i] : rows[i + 1]]

    def run(batches):
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(sets(batch.column(2)), sets(batch.column(3)))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = 100 * both >= SIMILARITY * (len(x) + len(y) - both)
            yield batch.filter(pa.array(keep)).select(["a", "b"])

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5) -> DataFrame:
    """Groups of documents (doc_id, text) linked by sets of ``size``-word shingles with Jaccard >= 0.8.

    Returns doc_id, n_shingles, component_id (the smallest id reachable over
    links) and kept (whether that is the document itself), one row per row
    given. Null and empty texts link with nothing. Rows that share an id count
    as one document with several texts. A row without an id joins the group of
    documents with the same set, and is kept if there is none.
    """
    held = stored(sketches(docs, size), "sketches")
    some = held.where(F.col("n_shingles") > 0)
    traits = ["n_shingles", *PARITY]
    classes = stored(
        some.groupBy("key1", "key2").agg(F.min("doc_id").alias("id"), *[F.any_value(c).alias(c) for c in traits]), "classes"
    )
    known = classes.where(F.col("id").isNotNull()).select("id", *traits)
    sketch = some.select(F.col("doc_id").alias("id"), "n_shingles", "sketch")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")

    lists = stored(postings(sketch.join(small_side(known.select("id")), "id", "left_semi")), "lists")

    def linked(pairs: DataFrame) -> DataFrame:
        sides = _both_sides(pairs, sketch.drop("n_shingles"))
        near = settled(sides.where(_estimate(F.col("sketch_a"), F.col("sketch_b"))).select("a", "b").distinct())
        return settled(_confirm(_both_sides(near, texts), size).distinct())

    met = lists.where(F.col("id") != F.col("centre")).select("id", "centre").distinct()
    x, y = known.alias("x"), known.alias("y")
    stars = met.join(x, met["id"] == F.col("x.id")).join(y, (F.col("centre") == F.col("y.id")) & _may_match("x", "y"))
    links = linked(settled(stars.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))))
    roots = components(links)

    rooted = known.join(roots, F.col("id") == F.col("node"), "left").select(*known.columns, F.coalesce("root", "id").alias("root"))
    grouped = lists.select("value", "id").join(rooted, "id")
    several = grouped.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("value")
    apart = stored(grouped.join(several, "value"), "open-lists")
    x, y = apart.alias("x"), apart.alias("y")
    rest = x.join(y, (F.col("x.value") == F.col("y.value")) & (F.col("x.root") < F.col("y.root")) & _may_match("x", "y"))
    more = linked(settled(rest.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()))
    return _labelled(held, classes, components(links.unionByName(more)))


def _labelled(held: DataFrame, classes: DataFrame, roots: DataFrame) -> DataFrame:
    """Every row with the root of its class."""
    rooted = classes.join(roots, classes["id"] == roots["node"], "left").select(
        F.col("key1").alias("k1"), F.col("key2").alias("k2"), F.coalesce("root", "id").alias("root")
    )
    same = (F.col("key1") == F.col("k1")) & (F.col("key2") == F.col("k2")) & (F.col("n_shingles") > 0)
    return held.join(rooted, same, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("root", "doc_id").eqNullSafe(F.col("doc_id")), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    return near_duplicates(table(spark, folder, "documents").select("doc_id", "text"), size=2)
