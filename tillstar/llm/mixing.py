"""Mix documents so that every source reaches its share of the words.

Entropy balancing picks, among all document rates that meet the sources' word
targets, those closest to taking each document once. The convex dual has one
multiplier per source, and a document's rate is exp(multiplier * size), up to
the most copies allowed. Each Newton step sums over all documents, counted by
source and size. The rates are then rounded to whole copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.frames import packed, settled, small_side, stored, table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Newton's steps end when every source is this close to its target; rounding
# makes up for the rest. The brackets halve at least, so the steps are bounded.
CLOSE = 1e-3
NEWTON_STEPS = 60
# So many of a source's smallest sizes make up for the rounding of the others.
LAST_SIZES = 500
# Documents of one source and size are dealt to tasks in parts of about so many rows.
PART_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Word target of each source: (source, source_size, target).

    ``sizes`` has source, size and n, the number of documents of that size.
    Sources in code-point order (null last) get the weights in turn and share
    the words of all documents by them. No target is above ``max_repeats``
    times its source's size; what is above is shared again by weight. That
    share per unit of weight is the largest of the shares left after granting
    the sources with the lowest caps theirs.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = totals.withColumn(
        "weight", F.element_at(cycle, (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * F.lit(max_repeats))
    by_cap = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    ) / F.sum("weight").over(rest)
    return (
        ranked.withColumn("share", share)
        .withColumn("share", F.max("share").over(everything))
        .select("source", "source_size", F.least(F.col("most").cast("double"), F.col("share") * F.col("weight")).alias("target"))
    )


def _by_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source; null is a source of its own."""
    named = sources.withColumnRenamed("source", "of_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def tilts(sizes: DataFrame, targets: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``targets`` with the multiplier ``tilt`` of each source that has words.

    Newton's method solves log(words taken) = log(target), which is the dual's
    stationary point. A step that leaves the bracket known to hold the solution
    is replaced by the bracket's middle.
    """
    size, tilt, low, high = (F.col(c) for c in ("size", "tilt", "low", "high"))
    some = sizes.where(size > 0)
    smallest = some.groupBy("source").agg(F.min("size").alias("smallest"))
    less = F.log(F.col("target") / F.col("source_size")) / F.col("smallest")
    more = F.lit(math.log(max_repeats)) / F.col("smallest")
    state = settled(
        _by_source(targets, smallest).select(
            *targets.columns,
            F.least(less, F.lit(0.0)).alias("low"),
            F.when(less > 0, more).otherwise(F.lit(0.0)).alias("high"),
            F.lit(0.0).alias("tilt"),
            F.lit(True).alias("open"),
        )
    )
    rate = F.exp(tilt * size)
    words = F.sum(F.col("n") * size * F.least(rate, F.lit(float(max_repeats))))
    slope = F.sum(F.when(rate < max_repeats, F.col("n") * size * size * rate).otherwise(F.lit(0.0)))
    for _ in range(NEWTON_STEPS):
        sums = _by_source(some, small_side(state.where("open"))).groupBy(state.columns).agg(words.alias("words"), slope.alias("slope"))
        above = F.col("words") > F.col("target")
        sums = sums.withColumns({"high": F.when(above, tilt).otherwise(high), "low": F.when(above, low).otherwise(tilt)})
        step = tilt - F.log(F.col("words") / F.col("target")) * F.col("words") / F.nullif(F.col("slope"), F.lit(0.0))
        middle = F.when(low * high > 0, F.signum(low) * F.sqrt(low * high)).otherwise((low + high) / 16)
        still = F.abs(F.col("words") - F.col("target")) > CLOSE * F.col("target")
        sums = sums.withColumns({"tilt": F.when(~still, tilt).when((step > low) & (step < high), step).otherwise(middle), "open": still})
        state = settled(sums.select(state.columns).unionByName(state.where("NOT open")).coalesce(8))
        if state.where("open").isEmpty():
            break
    return state.select(*targets.columns, "tilt")


def copies_by_size(sizes: DataFrame, tilted: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Whole number of copies for all documents of a source and size: (source, size, n, source_size, target, total).

    From the largest size down, the copies so far are within half a copy of the
    sum of the rates. The smallest sizes then take up the words still missing
    or exceeded, each in turn.
    """
    size, n = F.col("size"), F.col("n")
    rate = F.least(F.exp(F.col("tilt") * size), F.lit(float(max_repeats)))
    bins = _by_source(sizes.where(size > 0), small_side(tilted)).withColumn("wanted", n * rate)
    upward, downward = Window.partitionBy("source").orderBy("size"), Window.partitionBy("source").orderBy(F.desc("size"))
    so_far = F.sum("wanted").over(downward.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bins = bins.withColumns({"rank": F.row_number().over(upward), "so_far": so_far})
    whole = F.floor(F.col("so_far") + 0.5) - F.floor(F.greatest(F.col("so_far") - F.col("wanted"), F.lit(0.0)) + 0.5)
    bins = settled(bins.withColumn("total", F.greatest(F.lit(0), F.least(whole, n * max_repeats)).cast("long")))
    last = F.col("rank") <= LAST_SIZES
    grouped = bins.groupBy("source", "source_size", "target").agg(
        (F.col("target") - F.sum(size * F.when(last, F.col("wanted")).otherwise(F.col("total")))).alias("missing"),
        F.reverse(F.sort_array(F.collect_list(F.when(last, F.struct("size", "n", "wanted"))))).alias("bins"),
    )

    def add(state, b):
        wanted = state["missing"] + b["wanted"] * b["size"]
        total = F.greatest(F.lit(0), F.least(b["n"] * max_repeats, F.round(wanted / b["size"]).cast("long")))
        return F.struct((wanted - total * b["size"]).alias("missing"), F.concat(state["totals"], F.array(total)).alias("totals"))

    start = F.struct(F.col("missing").alias("missing"), F.array().cast("array<bigint>").alias("totals"))
    ends = grouped.withColumn("totals", F.aggregate("bins", start, add)["totals"]).select(
        "source", "source_size", "target", F.explode(F.arrays_zip("bins", "totals")).alias("x")
    )
    columns = ["source", "size", "n", "source_size", "target", "total"]
    return bins.where(~last).select(columns).unionByName(
        ends.select("source", "x.bins.size", "x.bins.n", "source_size", "target", F.col("x.totals").alias("total"))
    )


def mix(docs: DataFrame, source: str = "source", text: str | None = "text", size: str | None = None, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Number of copies of every document that brings each source near its word target.

    Returns (row, size, source_size, target, copies), one row per document;
    ``row`` is a struct of all columns given, whatever their names. Documents
    are measured in words of ``text``, or by the column ``size`` if it is
    given. Copies are 0 to ``max_repeats``. Rerunning on the same rows gives
    the same copies; repeated rows are interchangeable. Null texts count 0
    words and are taken 0 times; null is a source of its own; an empty table
    gives an empty result.

    A source's error is at most half its smallest document, unless its small
    documents are too few to make up for the large ones.
    """
    sized = docs.select(
        packed(docs).alias("row"),
        F.col(source).cast("string").alias("source"),
        (word_count(F.col(text)) if size is None else F.col(size)).alias("size"),
    ).withColumn("tie", F.xxhash64("row"))
    narrow = stored(sized.select("source", "size", "tie"), "sizes")
    sizes = settled(narrow.groupBy("source", "size").agg(F.count("*").alias("n")))
    targets = settled(source_targets(sizes, weights, max_repeats))
    totals = copies_by_size(sizes, tilts(sizes, targets, max_repeats), max_repeats)
    none = _by_source(sizes.where("size = 0"), targets).withColumn("total", F.lit(0).cast("long"))
    totals = settled(totals.unionByName(none.select(totals.columns)))

    def dealt(rows: DataFrame) -> DataFrame:
        own = totals.withColumnsRenamed({"source": "of_source", "size": "of_size"})
        same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size"))
        parts = F.ceil(F.col("n") / PART_ROWS)
        return rows.join(small_side(own), same).drop("of_source", "of_size").withColumn("part", F.pmod("tie", parts))

    cell = ["source", "size", "part"]
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt(narrow).where(F.col("n") > PART_ROWS).groupBy(cell).agg(F.count("*").alias("held"))
    before = settled(counts.select(*cell, F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before")))
    before = before.withColumnsRenamed({c: f"of_{c}" for c in cell})
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size")) & (F.col("part") == F.col("of_part"))
    placed = dealt(sized).join(small_side(before), same, "left")
    place = F.coalesce("before", F.lit(0)) + F.row_number().over(Window.partitionBy(cell).orderBy("tie"))
    # The copies beyond the same number for all are spread evenly over the places.
    share = F.col("total") % F.col("n") / F.col("n")
    spread = F.floor(F.col("place") * share + 1e-6) - F.floor((F.col("place") - 1) * share + 1e-6)
    copies = (F.floor(F.col("total") / F.col("n")) + spread).cast("int")
    return placed.withColumn("place", place).select("row", "size", "source_size", "target", copies.alias("copies"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from each document: doc_id, size, source_size, target, taken, copies."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(stored(docs, "document-sizes"), size="size").select(
        F.col("row.doc_id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
    )
