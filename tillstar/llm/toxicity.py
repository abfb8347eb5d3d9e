"""Toxicity scores from a sparse logistic regression over hashed word features.

The model is fitted by FTRL-proximal: every feature has a learning rate of
its own, and an L1 penalty keeps the weights of uninformative features at
exactly zero, so that what is sent to the executors is small. The features of
a text are the hashed words, their stems (first bytes), pairs of adjacent
words and pairs with one word left out between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.frames import fold, in_fold, packed, small_side, table
from tillstar.llm.words import PUNCTUATION, Words, byte_blocks, runs, words

FEATURES = 1 << 20
STEMS = (4, 5, 6)
# The model is fitted in one task on at most about so many labelled texts,
# spread evenly over all of them; every text is scored.
FIT_ROWS = 30_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.3, 1.0, 3.0, 0.1
FOLDS, TEST_FOLD = 5, 0


def features(w: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(feature indexes, rows) of each kind of feature."""
    mask = np.uint64(FEATURES - 1)
    row = w.row_of_word()
    yield (w.hashes & mask).astype(np.int64), row
    for size in STEMS:
        stems, at = w.prefixes(size)
        yield ((stems + np.uint64(size)) & mask).astype(np.int64), row[at]
    for skip in (0, 1):
        pairs, at = runs(w, 2, skip)
        yield (pairs & mask).astype(np.int64), at


def _distinct(parts, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs as features in row order with row offsets."""
    keys = np.sort(np.concatenate([row * FEATURES + index for index, row in parts]))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    return (keys % FEATURES).astype(np.int32), np.searchsorted(keys, np.arange(n_rows + 1) * FEATURES)


def fit(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal over (feature indexes, label) rows: the non-zero weights' indexes and values.

    Index ``FEATURES`` is the intercept, which has no L1 penalty.
    """
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == FEATURES, 0.0, L1), 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(epochs):
        for own, label in examples:
            at = np.append(own, FEATURES)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA
            z[at] += error - rate * w
            n[at] += error * error
    everything = np.arange(FEATURES + 1)
    w = weights(everything)
    used = np.flatnonzero(w)
    return used, w[used]


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for first, data, offsets in byte_blocks(batch.column(0)):
            found, rows = _distinct(list(features(words(data, offsets, PUNCTUATION))), len(offsets) - 1)
            for i in range(len(offsets) - 1):
                examples.append((found[rows[i] : rows[i + 1]], int(labels[first + i])))
    index, weight = fit(examples)
    yield pa.RecordBatch.from_arrays([pa.array(index), pa.array(weight)], ["index", "weight"])


def train(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weights from a bounded number of ``examples`` (text, label 0 or 1), fitted in one task.

    The order of learning is the rows' hash, so that the same rows give the
    same model. Without examples nothing is known to be toxic, so every text
    scores about 0.
    """
    rows = (
        examples.withColumn("place", F.xxhash64("text", "label"))
        .repartition(1)
        .sortWithinPartitions("place")
        .select("text", F.col("label").cast("int"))
        .mapInArrow(_fit_batches, "index long, weight double")
        .collect()
    )  # at most FEATURES + 1 numbers, of which L1 leaves few
    if not rows:
        return np.array([FEATURES]), np.array([-35.0])
    return np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows])


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text") -> DataFrame:
    """(row, score): every row of ``docs`` as a struct with its probability of being toxic.

    Whole texts are scored. Null and empty texts get the intercept's
    probability. Columns of any name are kept in ``row``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        dense = np.zeros(FEATURES + 1)
        dense[shared.value[0]] = shared.value[1]
        used = dense != 0
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for first, data, offsets in byte_blocks(batch.column(1)):
                parts = [(i[keep], r[keep]) for i, r in features(words(data, offsets, PUNCTUATION)) for keep in [used[i]]]
                found, rows = _distinct(parts, len(offsets) - 1)
                total = np.append(0, np.cumsum(dense[found]))
                out[first : first + len(offsets) - 1] = total[rows[1:]] - total[rows[:-1]] + dense[FEATURES]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(out, -35, 35))))], ["row", "score"])

    rows = docs.select(packed(docs).alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(run, rows.select("row").schema.add("score", "double"))


def labelled(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """(text, label) of the learning folds' labelled documents, about ``fit_rows`` at most.

    Above that, an even share of the labels is taken, chosen by the hash of
    the id, before any text is read. Rows without an id or label are left out.
    """
    known = labels.where(F.col("toxic").isNotNull() & (fold(F.col("doc_id"), FOLDS) != TEST_FOLD)).select(
        F.col("doc_id").alias("id"), F.col("toxic").alias("label")
    )
    share = min(1.0, fit_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(int(1_000_000 * share)))
    return docs.select("doc_id", "text").join(small_side(chosen), F.col("doc_id") == F.col("id")).select("text", "label")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document: doc_id, held_out, score, predicted."""
    docs = table(spark, folder, "documents")
    model = train(labelled(docs, table(spark, folder, "labels")))
    return score(docs.select("doc_id", "text"), model).select(
        F.col("row.doc_id").alias("doc_id"),
        in_fold("row.doc_id", FOLDS, TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
