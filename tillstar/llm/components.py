"""Connected components of a link table, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import settled


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest id reachable from every id in ``links`` (a, b), roots left out.

    Alternates two steps until nothing changes: every id's larger neighbours
    are linked to its smallest neighbour, then its smaller ones. Each step is
    one aggregation and one join, whatever the size of a component, and the
    number of rounds grows with the logarithm of the longest chain. Ids are
    whole numbers; links to null are ignored.
    """
    edges = settled(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("least", "node"))
        far = both.join(least, "node").where(F.col("root") > F.col("node"))
        up = far.select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        low = up.groupBy("node").agg(F.min("root").alias("least"))
        near = up.join(low, "node").where(F.col("root") != F.col("least"))
        edges = settled(
            near.select(F.col("root").alias("node"), F.col("least").alias("root"))
            .unionByName(low.withColumnRenamed("least", "root"))
            .distinct()
        )
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges
