"""Clean a corpus of documents and mix its sources: five stages, each on what the one before kept.

Every stage takes (spark, docs, folder of the tables) and returns a DataFrame,
which is written as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import contamination, lines, mixing, near_duplicates, toxicity
from tillstar.llm.frames import small_side, stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.train(toxicity.labelled(docs, table(spark, folder, "labels")))
    return toxicity.score(docs, model).where(F.col("score") < 0.5).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; those with no line of their own go."""
    return lines.without_repeats(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = near_duplicates.near_duplicates(docs.select("doc_id", "text"))
    copies = groups.where(~F.col("kept")).select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(small_side(stored(copies, "copies")), F.col("doc_id") == F.col("copy"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.without_leaks(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the number of copies that brings each source to its share; those taken 0 times go."""
    return mixing.mix(docs).where(F.col("copies") > 0).select("row.*", "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made from the documents table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
