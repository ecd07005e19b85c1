"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, folder of the other tables) and returns what it
keeps, with the columns of ``documents``; the last returns the training mix,
piece by piece with its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbuch.llm import decontamination, line_dedup, near_duplicates, quality, source_mixing
from kursbuch.sources.tables import read_table
from kursbuch.storage import materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.keep_good_documents(docs, read_table(spark, root, "labels"))


def cut_boilerplate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    cut = line_dedup.remove_boilerplate(docs)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(
        F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_duplicates.keep_one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return source_mixing.mix_sources(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", cut_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_by_source),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
