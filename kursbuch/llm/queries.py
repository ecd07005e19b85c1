"""Jobs over the corpus tables: each reads whole tables from a folder and applies one operator."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbuch.llm import (chat_template, conversation_trie, decontamination, license_scan, line_dedup, near_duplicates,
                          neighbour_voting, ngram_scoring, quality, repeated_passages, source_mixing, vector_codes, warc)
from kursbuch.sources.tables import read_table
from kursbuch.storage import materialize

MOST_BROADCAST = 100_000  # rows of a small table that travels with the tasks; a longer one is joined by shuffling

def held_out(fold: int = 1) -> Column:
    """A fifth of the documents, by the checksum of their id; rows without an id are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == fold, F.lit(False))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality.quality_verdicts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat an earlier 20-word passage, and a digest of what is left."""
    return repeated_passages.remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    hits = decontamination.benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicates_grouped(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))


def warc_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    archives = warc.write_archives(read_table(spark, root, "pages"))
    return warc.read_archives(archives, with_payload=False).drop("payload")


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by target weights takes from each document."""
    return source_mixing.document_shares(read_table(spark, root, "documents"))


def boilerplate_removed(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that stand on many sites."""
    return line_dedup.remove_boilerplate(read_table(spark, root, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def formatted_turns_read_back(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned text, both read back from the formatted conversations."""
    def read_back(formatted, learned):
        turns_text = [f"{role}\n{text}\n" for role, text in chat_template.read_turns(formatted)]
        loss = "".join(chat_template.unescape(formatted[span["start"]:span["end"]]) for span in learned)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        return len(turns_text), digest("".join(turns_text)), len(loss), digest(loss)

    checked = F.udf(read_back, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    return (chat_template.format_conversations(turns)
            .select("conv_id", checked("formatted", "learned").alias("read"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "read.*", "formatted_chars"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents under a model of those not held out."""
    return (ngram_scoring.score_documents(read_table(spark, root, "documents"), ~held_out())
            .withColumn("held_out", held_out()))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The code and error of every embedding, with the summed error of its label and a digest of the codebooks."""
    vectors = vector_codes.integer_vectors(read_table(spark, root, "embeddings"))
    codebooks = vector_codes.fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = materialize(vector_codes.encode(vectors, codebooks).select("vec_id", "label", "code", "error"), "codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    if by_label.count() <= MOST_BROADCAST:
        by_label = F.broadcast(by_label)
    return (codes.join(by_label.withColumnRenamed("label", "of"), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good each document is by the labels of similar ones, learned without a fifth of the labels."""
    docs = read_table(spark, root, "documents")
    voters = neighbour_voting.fit_voters(docs, read_table(spark, root, "labels").where(~held_out(0)))
    return neighbour_voting.score_quality(docs, voters).select(
        "doc_id", held_out(0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def list_digests(lists: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """SHA-256 of each key's whole numbers, ascending and joined by commas.

    Numbers are joined in blocks of neighbours first, so that no task holds the whole list of a frequent key.
    """
    blocks = (lists.groupBy(key, F.shiftright(value, 14).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list(value)).cast("array<string>"), ",").alias("part")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, state = None, None
        for batch in batches:
            done = []
            for at, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is not None and at == own:
                    state.update(b"," + part.encode())
                    continue
                if state is not None:
                    done.append((own, state.hexdigest()))
                own, state = at, hashlib.sha256(part.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [key, name])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([own]), pa.array([state.hexdigest()])], [key, name])

    return (blocks.repartition(key).sortWithinPartitions(key, "block").select(key, "part")
            .mapInArrow(digest, f"{key} {lists.schema[key].dataType.simpleString()}, {name} string"))


def trie_with_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of shared beginnings, with a digest of the conversations that end at each node."""
    nodes, ends = conversation_trie.prefix_trie(turns, conversations)
    return (nodes.join(list_digests(ends, "node", "conv_id", "ends_sha256"), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
