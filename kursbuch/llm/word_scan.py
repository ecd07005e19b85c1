"""Find given word sequences in texts with Spark's own functions.

A text becomes one row per word that still carries the whole word array, so a
broadcast join can look up the words that start at each place and compare the
full sequence at once. Only places that match leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACED_WORDS = r"[ \t-\r]+"
NORMALISED_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MOST_BROADCAST_ROWS = 500_000


def lower_ascii(text: Column | str) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_words(text: Column | str, separators: str = SPACED_WORDS) -> Column:
    """The words between separators; null has none."""
    return F.coalesce(F.array_remove(F.split(text, separators), ""), F.array().cast("array<string>"))


def normalised_words(text: str) -> Column:
    """Lower-cased words of ASCII letters, digits and all characters beyond ASCII."""
    return split_words(lower_ascii(text), NORMALISED_WORDS)


def word_rows(docs: DataFrame, words: Column) -> DataFrame:
    """A row per word (``at`` from 0), or one with null ``at`` for a text without words.

    ``row`` tells the rows of ``docs`` apart, also where ``doc_id`` is null or repeated.
    """
    return (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("words"))
            .select("row", "doc_id", "words", F.posexplode_outer("words").alias("at", "word")))


def seed(words: Column | str, at: Column, size: int) -> Column:
    """Hash of the size words from place at on."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(size)])


def find_sequences(docs: DataFrame, words: Column, sequences: DataFrame, seed_size: int) -> DataFrame:
    """Every place where one of the sequences stands, and the first word's row of each text.

    ``sequences`` has an array column ``sequence`` of at least one word and any
    others, which matching rows get. Sequences shorter than ``seed_size`` are
    looked up by fewer words. More than MOST_BROADCAST_ROWS sequences are
    searched in blocks, one pass over the texts for each. ``docs`` may come back
    with several rows for a text; those without a match have null columns.
    """
    looked_up = sequences.withColumn("seed_size", F.least(F.size("sequence"), F.lit(seed_size)))
    sizes = {r.seed_size: r["count"] for r in looked_up.groupBy("seed_size").count().collect()} or {seed_size: 0}
    found = None
    for size, count in sorted(sizes.items()):
        blocks = -(-count // MOST_BROADCAST_ROWS) or 1
        for block in range(blocks):
            some = (looked_up.where(F.col("seed_size") == size).drop("seed_size")
                    .withColumn("seed", seed("sequence", F.lit(0), size))
                    .where(F.pmod(F.hash("seed"), F.lit(blocks)) == block))
            places = word_rows(docs, words)
            same = (seed("words", F.col("at"), size) == F.col("seed")) & (
                F.slice("words", F.col("at") + 1, F.size("sequence")) == F.col("sequence"))
            hits = (places.join(F.broadcast(some), same, "left")
                    .where("at is null or at = 0 or seed is not null")
                    .withColumn("n_words", F.size("words").cast("long")).drop("words", "word", "seed"))
            found = hits if found is None else found.unionByName(hits)
    return found
