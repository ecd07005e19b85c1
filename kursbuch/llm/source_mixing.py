"""Mix sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled by hash and laid end to end; that line of
words is cut into blocks of ``block_words`` words, whatever its length. The points of a golden-ratio sequence,
read against the sources' cumulative shares, say which source each slot of the
mix takes its next block from, so every stretch of the mix has nearly the target
shares. A source whose target exceeds its size is read again from its start.

The mix is a table of pieces. Read by slot, source and place in the slot, their
texts joined together are the training text. A piece keeps the white space after
its words, and a text's first piece also that before them.

A null source is a source of its own, listed last. Null and empty texts have no
words and are never taken. Repeated rows are documents of their own. The same
rows always give the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kursbuch.llm.word_scan import split_words
from kursbuch.operators.ordering import number_rows
from kursbuch.storage import materialize

GOLDEN_STEP = 0.6180339887498949
SHARE_CELLS = 1024
SPACED_WORD = r"[ \t-\r]*+[^ \t-\r]++[ \t-\r]*+"


def document_sizes(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, the words in the text, and a hash that fixes the shuffled order."""
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text",
                       F.size(split_words("text")).cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("place"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total_percent: int, max_repeat: int) -> DataFrame:
    """One row per source: its size, the words the mix takes from it, and its interval of shares [low, high).

    Sources in name order take the weights in turn. A target stops at
    ``max_repeat`` times the source's size; the others share what is left over
    by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    cap = max_repeat * F.col("source_size")
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(in_order) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
               .withColumn("total", F.sum("source_size").over(everything) * total_percent / 100))
    # In order of cap / weight, a source is full if the shares at that point would exceed its cap.
    filling = Window.orderBy(cap / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("total") - F.coalesce(F.sum(cap).over(filling), F.lit(0))
    of_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0))
    full = sources.withColumn("full", cap * of_weight <= left * F.col("weight"))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    open_total = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), cap)).over(everything), F.lit(0))
    return (full.withColumn("target", F.when(F.col("full"), cap.cast("double")).otherwise(
                open_total * F.col("weight") / open_weight))
            .withColumn("high", F.sum("target").over(in_order) / F.nullif(F.sum("target").over(everything), F.lit(0.0)))
            .withColumn("low", F.coalesce(F.lag("high").over(in_order), F.lit(0.0)))
            .select("source", "source_no", "source_size", "target", F.round("target").cast("long").alias("take"),
                    "low", "high"))


def block_schedule(sources: DataFrame, slots: int, block_words: int) -> DataFrame:
    """The slot of the mix that takes each block (source_no, block)."""
    sources = sources.withColumn("blocks", F.expr(f"(take + {block_words - 1}) div {block_words}")).where("blocks > 0")
    cells = sources.where("high > low").select(
        "source_no", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * SHARE_CELLS), F.floor(F.col("high") * SHARE_CELLS))).alias("cell"))
    points = (sources.sparkSession.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", F.pmod((F.col("slot") + 0.5) * GOLDEN_STEP, F.lit(1.0)))
              .withColumn("cell", F.floor(F.col("point") * SHARE_CELLS)))
    turns = number_rows(points.join(cells, "cell").where("low <= point and point < high").select("source_no", "slot"),
                        ["slot"], within=["source_no"], name="turn")
    reached = turns.groupBy("source_no").agg(F.max("turn").alias("reached"))
    # The few blocks that the sequence hasn't reached by its end follow after it.
    late = (sources.join(reached, "source_no", "left").withColumn("reached", F.coalesce("reached", F.lit(0))).where("reached < blocks")
            .select("source_no", F.explode(F.sequence("reached", F.col("blocks") - 1)).alias("block")))
    return (turns.join(sources.select("source_no", "blocks"), "source_no").where("turn <= blocks")
            .select("source_no", (F.col("turn") - 1).alias("block"), "slot")
            .unionByName(late.withColumn("slot", slots + F.col("block"))))


def placed_documents(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Where each document begins on its source's line of words."""
    known = sizes.drop("text").join(sources, sizes["source"].eqNullSafe(sources["source"])).drop(sources["source"]).withColumn(
        "part", F.shiftright("place", 52))
    parts = known.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_no", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("source_no", "part").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (known.join(parts, ["source_no", "part"])
            .withColumn("start", F.col("part_start") + F.sum("size").over(within) - F.col("size")))


def cut_pieces(sizes: DataFrame, sources: DataFrame, max_repeat: int, block_words: int) -> DataFrame:
    """The pieces that the mix takes from each document, with their texts.

    Columns: row, slot, slot_word (words before the piece in its slot), doc_id,
    source, first_word (from 0), n_words and text.
    """
    total = sources.agg(F.sum("take")).first()[0] or 0
    slots = -(-total // block_words)
    reads = F.transform(F.sequence(F.lit(0), F.lit(max_repeat - 1)), lambda again: F.struct(
        (F.col("start") + again * F.col("source_size")).alias("begin"),
        F.least(F.col("start") + F.col("size") + again * F.col("source_size"), F.col("take")).alias("end")))
    blocks = (placed_documents(sizes, sources)
              .select("row", "source_no", F.explode(F.filter(reads, lambda p: p["begin"] < p["end"])).alias("read"))
              .select("row", "source_no", "read.*")
              .withColumn("block", F.explode(F.expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})"))))
    block_start = F.col("block") * block_words
    first = F.greatest("begin", block_start)
    pieces = (blocks.join(block_schedule(sources, slots, block_words), ["source_no", "block"])
              .groupBy("row").agg(F.collect_list(F.struct(
                  "slot", (first - block_start).alias("slot_word"), (first - F.col("begin")).alias("first_word"),
                  (F.least("end", block_start + block_words) - first).alias("n_words"))).alias("pieces")))
    # Each text is split once, before its pieces become rows.
    return (sizes.join(pieces, "row")
            .select("row", "doc_id", "source", F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0)).alias("words"), "pieces")
            .select("row", "doc_id", "source", "words", F.explode("pieces").alias("piece"))
            .select("row", "piece.slot", "piece.slot_word", "doc_id", "source", "piece.first_word", "piece.n_words",
                    F.array_join(F.slice("words", (F.col("piece.first_word") + 1).cast("int"), F.col("piece.n_words").cast("int")),
                                 "").alias("text")))


def mix_sources(docs: DataFrame, *, weights: tuple[int, ...] = (5, 2, 1), total_percent: int = 150,
                max_repeat: int = 2, block_words: int = 4096) -> DataFrame:
    """The mix, one row per piece: slot, slot_word, doc_id, source, first_word, n_words and text."""
    sizes = materialize(document_sizes(docs), "document_sizes")
    sources = materialize(source_targets(sizes, weights, total_percent, max_repeat), "source_targets")
    return cut_pieces(sizes, sources, max_repeat, block_words).drop("row")


def document_shares(docs: DataFrame, *, weights: tuple[int, ...] = (5, 2, 1), total_percent: int = 150,
                    max_repeat: int = 2, block_words: int = 4096) -> DataFrame:
    """What the mix takes from each document, one row for each.

    Columns: doc_id, source, size, source_size, target of its source, words
    taken, its first slot in the mix, and a hash of its pieces and their places.
    """
    sizes = materialize(document_sizes(docs), "document_sizes")
    sources = materialize(source_targets(sizes, weights, total_percent, max_repeat), "source_targets")
    taken = cut_pieces(sizes, sources, max_repeat, block_words).groupBy("row").agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"),
        F.bit_xor(F.xxhash64("slot", "slot_word", "first_word", "text")).alias("pieces_hash"))
    return (sizes.join(F.broadcast(sources), sizes["source"].eqNullSafe(sources["source"])).drop(sources["source"])
            .join(taken, "row", "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    "first_slot", "pieces_hash"))
