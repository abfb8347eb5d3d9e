"""Near-duplicate vectors by PCA-ordered comparison in tiles.

Vectors of a label are dealt into blocks, and every two blocks meet in one
tile. Within a tile, the products over the leading principal dimensions come
first; the norms of the rest bound what can still be added, and only pairs
that can reach the threshold are computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.components import components
from tillstar.llm.frames import small_side, stored, table

THRESHOLD = 0.98
BLOCK_ROWS = 4096
LEADING = 0.25  # share of the dimensions that is multiplied first


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the principal axes of the unit vectors, strongest first.

    Sums of outer products are added up per part of the table; what reaches
    the driver is one square matrix per length and part.
    """

    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for unit, _ in _units(batch.column(0)):
                sums[unit.shape[1]] = sums.get(unit.shape[1], 0) + unit.T @ unit
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([m.tobytes() for m in sums.values()], pa.binary())], ["dims", "sums"]
        )

    total: dict[int, np.ndarray] = {}
    for dims, part in vectors.select("embedding").mapInArrow(run, "dims long, sums binary").collect():
        total[dims] = total.get(dims, 0) + np.frombuffer(part).reshape(dims, dims)
    return {dims: np.linalg.eigh(m)[1][:, ::-1] for dims, m in total.items()}


def _units(column: pa.Array):
    """(unit vectors, their positions) for each vector length in a column."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    starts = np.cumsum(lengths) - lengths
    for dims in np.unique(lengths):
        at = np.flatnonzero(lengths == dims)
        found = values[starts[at][:, None] + np.arange(dims)]
        yield found / np.linalg.norm(found, axis=1, keepdims=True), at


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable over the links (a, b) from each of ``n`` positions."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between vectors (vec_id, embedding, label) of one label with a cosine of ``threshold`` or more.

    Returns vec_id, n_links (other vectors linked directly), component_id
    (smallest id reachable) and kept (whether that is the vector itself), one
    row per row given. Vectors that are null, empty, zero or hold a null, NaN
    or infinite number, and those without a label or id, link with nothing.
    Vectors of different lengths do not link. Equal vectors count as one class
    with several members, so many copies cost no more than one vector.
    """
    value = F.col("embedding")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & ~bad & F.exists(value, lambda x: x != 0)
    rows = vectors.select("vec_id", "label", value.cast("array<double>").alias("embedding"))
    good = rows.where(F.coalesce(usable, F.lit(False)))
    classes = stored(
        good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("members")), "vector-classes"
    )
    axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(classes))
    blocks = small_side(
        classes.groupBy("label").agg(F.ceil(F.count("*") / F.lit(BLOCK_ROWS)).cast("int").alias("blocks"))
    )
    own = classes.join(blocks, "label").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    tiles = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "members", "embedding"
    )

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        ids, members = tile["id"].to_numpy(), tile["members"].to_numpy()
        block, across = tile["block"].to_numpy(), tile["i"][0].as_py() != tile["j"][0].as_py()
        links, low = np.zeros(len(ids), np.int64), ids.copy()
        for unit, at in _units(tile["embedding"].combine_chunks()):
            turned = unit @ axes.value[unit.shape[1]]
            lead = max(1, int(unit.shape[1] * LEADING))
            rest = np.linalg.norm(turned[:, lead:], axis=1)
            found = []
            for start in range(0, len(at), 512):
                part = slice(start, start + 512)
                most = turned[part, :lead] @ turned[:, :lead].T + rest[part, None] * rest[None, :]
                a, b = np.nonzero(most >= threshold - 1e-9)
                a += start
                fit = (a < b) & ((block[at[a]] != block[at[b]]) if across else True)
                a, b = a[fit], b[fit]
                near = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
                found.append((a[near], b[near]))
            a, b = (np.concatenate(x) for x in zip(*found))
            np.add.at(links, at[a], members[at[b]])
            np.add.at(links, at[b], members[at[a]])
            order = np.argsort(ids[at])
            place = np.empty(len(at), np.int64)
            place[order] = np.arange(len(at))
            low[at] = ids[at][order][_roots(len(at), place[a], place[b])][place]
        return pa.table({"id": ids, "links": links, "low": low})

    found = stored(tiles.groupBy("label", "i", "j").applyInArrow(compare, "id long, links long, low long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    groups = (
        classes.join(counts, "id")
        .join(roots, F.col("id") == F.col("node"), "left")
        .select("label", "embedding", (F.col("links") + F.col("members") - 1).alias("links"), F.coalesce("root", "id").alias("root"))
    )
    linked = good.join(groups, ["label", "embedding"]).select("vec_id", F.col("links").alias("n_links"), F.col("root").alias("component_id"))
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return similar_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
