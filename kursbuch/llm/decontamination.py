"""Benchmark decontamination: mark documents that contain passages of test items.

Every run of ``window`` words of an item (the whole item if it is shorter) goes
into a broadcast hash table; each place of each document is looked up there and
compared word by word. A document word inside any matching window is hit.

Null and empty texts have no words and are clean. Items without words match
nothing; an item without ``item_id`` hits words but isn't listed. Repeated rows
are judged alike, each on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursbuch.llm.word_scan import find_sequences, normalised_words

SEED_WORDS = 4


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows of all items, each with the ids of the items that have it."""
    words = items.select("item_id", normalised_words("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (words.select("item_id", "words", F.explode(starts).alias("start"))
            .groupBy(F.slice("words", F.col("start"), F.lit(window)).alias("sequence"))
            .agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 13, min_percent: int = 5) -> DataFrame:
    """One row per document: n_words, n_hit, the ``items`` found in it and ``contaminated``.

    A document is contaminated if at least ``min_percent`` of its words are hit.
    """
    spans = F.array_sort(F.collect_list(F.when(F.col("items").isNotNull(), F.struct(
        F.col("at").cast("long").alias("start"), (F.col("at") + F.size("sequence")).cast("long").alias("end")))))
    step = lambda done, span: F.struct(
        (done["n"] + F.greatest(span["end"] - F.greatest(span["start"], done["end"]), F.lit(0))).alias("n"),
        F.greatest(span["end"], done["end"]).alias("end"))
    return (find_sequences(docs, normalised_words("text"), item_windows(items, window), SEED_WORDS)
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
                                spans.alias("spans"), F.collect_set("items").alias("items"))
            .select("row", "doc_id", "n_words",
                    F.aggregate("spans", F.expr("named_struct('n', 0L, 'end', 0L)"), step)["n"].alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, unchanged. Ids must tell documents apart; rows without one stay."""
    bad = benchmark_hits(docs, items).where("contaminated and doc_id is not null").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)
