"""Trie of the beginnings that conversations share, with the totals of every subtree.

Conversations that begin alike can share the work on their first turns. Each
distinct sequence of first turns is a node. The trie is built as a van Emde
Boas recursion: all sequences are cut at half their greatest depth, the cut
prefixes get names, and the upper trie and the forest below the cuts are cut
again in the same way, all of them in the same Spark jobs. Totals of the lower
tries are then grafted onto the cut nodes and their ancestors in the upper
trie, from the smallest tries to the whole. Every level of the recursion costs
at most one pass over the turns, however deep the trie is, and no conversation
or node ever has to fit into one task.

Names are 128 bits of a SHA-256 hash, so different sequences have different
names for all purposes.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.frames import stored

ROOT = bytes(16)  # the root's name
# Conversation ids are joined to texts in blocks of 1,024 before hashing.
BLOCK_BITS = 10
TIE_CHARS = 64


def _name(*parts: Column) -> Column:
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def turn_positions(turns: DataFrame) -> DataFrame:
    """(conv_id, position, name, size) of every turn of (conv_id, turn, role, text).

    Positions count from 1 in the order of ``turn``, nulls first. Turns with
    the same number follow role and text. Null roles and texts are empty, and
    rows without a conversation are left out. ``name`` stands for role and
    text; ``size`` is the text's length in UTF-8 bytes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("role"), text.alias("text"))
    name = _name(F.octet_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text"))
    # Sorted over all tasks: a conversation may span several of them.
    ordered = stored(
        rows.orderBy(
            "conv_id", F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, TIE_CHARS), F.xxhash64("text")
        ).select(
            "conv_id",
            name.alias("name"),
            F.octet_length("text").cast("long").alias("size"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "turns",
    )
    runs = ordered.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("conv_id", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return ordered.join(runs, ["conv_id", "part"]).select(
        "conv_id", (F.col("row") + F.col("shift")).alias("position"), "name", "size"
    )


def _prefixes(turns: DataFrame, levels: int) -> DataFrame:
    """(conv_id, depth, name) of every conversation's first ``depth`` turns, for all depths from 1 on.

    Blocks of 1, 2, 4, ... turns are named from their halves. Then cut depths
    are named from the largest block size down: a prefix is the nearest cut
    above it and the block between them.
    """
    blocks = [turns.select("conv_id", (F.col("position") - 1).alias("block"), "name")]
    for level in range(1, levels):
        halves = blocks[-1].groupBy("conv_id", F.shiftright("block", 1).alias("block")).agg(
            F.max(F.when(F.col("block") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("block") % 2 == 1, F.col("name"))).alias("right"),
        )
        whole = halves.where(F.col("left").isNotNull() & F.col("right").isNotNull())
        blocks.append(stored(whole.select("conv_id", "block", _name(F.col("left"), F.col("right")).alias("name")), f"blocks-{level}"))
    named = None
    for level in reversed(range(levels)):
        size = 1 << level
        upper = blocks[level].where(F.col("block") % 2 == 0).select(
            "conv_id", (F.col("block") * size).alias("cut"), F.col("name").alias("piece")
        )
        if named is None:  # the largest blocks begin at the root
            found = upper.withColumn("above", F.lit(ROOT))
        else:
            cuts = named.select("conv_id", F.col("depth").alias("cut"), F.col("name").alias("above"))
            found = upper.join(cuts, ["conv_id", "cut"], "left")
        found = found.select(
            "conv_id",
            (F.col("cut") + size).alias("depth"),
            _name(F.coalesce("above", F.lit(ROOT)), F.col("piece")).alias("name"),
        )
        named = stored(found if named is None else named.unionByName(found), f"prefixes-{level}")
    return named


def _graft(totals: DataFrame, prefixes: DataFrame, size: int) -> DataFrame:
    """Totals within tries of ``2 * size`` turns, from those within tries of ``size`` turns."""
    below = totals.where((F.col("depth") - 1) % (2 * size) == size)
    sums = [F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens")]
    cuts = below.groupBy(F.col("parent").alias("name")).agg(*sums)
    trie = F.floor((F.col("depth") - 1) / size).alias("trie")
    cuts = cuts.join(totals.select("name", "conv_id", trie), "name").drop("name")
    ancestors = cuts.join(prefixes.select("conv_id", trie, "name"), ["conv_id", "trie"])
    more = ancestors.groupBy("name").agg(
        F.sum("more_leaves").alias("more_leaves"), F.sum("more_tokens").alias("more_tokens")
    )
    return totals.join(more, "name", "left").select(
        *[c for c in totals.columns if c not in ("n_leaves", "saved_tokens")],
        (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("more_tokens", F.lit(0))).alias("saved_tokens"),
    )


def _hash_blocks(batches):
    """(name, hex SHA-256) of the comma-joined blocks of each name; rows come sorted by name and block."""
    name, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == name:
                digest.update(b"," + ids.encode())
                continue
            if name is not None:
                done.append((name, digest.hexdigest()))
            name, digest = key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in ((0, pa.binary()), (1, pa.string()))], ["name", "ends_sha256"])
    if name is not None:
        yield pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([digest.hexdigest()])], ["name", "ends_sha256"])


def _ends(turns: DataFrame, conversations: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(name, ends_sha256): hash of the ids of the conversations that end at a node, in ascending order."""
    lengths = turns.groupBy("conv_id").agg(F.max("position").alias("depth"))
    last = conversations.join(lengths, "conv_id", "left").join(prefixes, ["conv_id", "depth"], "left")
    blocks = last.groupBy(
        F.coalesce("name", F.lit(ROOT)).alias("name"), F.shiftright("conv_id", BLOCK_BITS).alias("block")
    ).agg(F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = blocks.repartition("name").sortWithinPartitions("name", "block").select("name", "ids")
    return ordered.mapInArrow(_hash_blocks, "name binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie over ``turns``, rows as ``turn_positions`` gives them.

    ``conversations`` has the distinct ``conv_id`` of all conversations; those
    without turns belong to the root alone. Columns:

    - conv_id: the smallest conversation that begins with the node's turns;
      with ``depth`` (0 for the root) it tells nodes apart
    - parent_conv_id: the parent's conv_id, null for the root
    - n_convs, n_children, n_leaves: conversations that begin with the node's
      turns, nodes one turn longer, and childless nodes in its subtree
    - saved_tokens: summed over the subtree, each node's last text in bytes
      for every conversation beyond the first
    - ends_sha256: hash of the comma-joined ids of the conversations that end here

    Without conversations the result is empty.
    """
    turns = stored(turns, "conversation-turns")
    depth = turns.agg(F.max("position")).first()[0] or 0
    levels = max(1, depth.bit_length())
    prefixes = _prefixes(turns, levels)
    nodes = prefixes.groupBy("name", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    above = prefixes.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    nodes = (
        nodes.join(turns.select("conv_id", F.col("position").alias("depth"), "size"), ["conv_id", "depth"])
        .join(above, ["conv_id", "depth"], "left")
        .withColumn("parent", F.coalesce("parent", F.lit(ROOT)))
        .unionByName(root.withColumns({"name": F.lit(ROOT), "depth": F.lit(0), "size": F.lit(0)}), allowMissingColumns=True)
    )
    nodes = stored(nodes, "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    totals = nodes.select(
        "name",
        "parent",
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "n_convs",
        "n_children",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    for level in range(levels):
        totals = stored(_graft(totals, prefixes, 1 << level), f"trie-totals-{level}")
    # What lies below the root: the sums over its children.
    below = totals.where("depth = 1").groupBy(F.col("parent").alias("name")).agg(
        F.sum("n_leaves").alias("all_leaves"), F.sum("saved_tokens").alias("all_tokens")
    )
    parents = totals.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        totals.join(parents, "parent", "left")
        .join(_ends(turns, conversations, prefixes), "name", "left")
        .join(below, "name", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            F.coalesce("all_leaves", "n_leaves").alias("n_leaves"),
            F.coalesce("all_tokens", "saved_tokens").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
