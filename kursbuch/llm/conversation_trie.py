"""The tree of shared beginnings of conversations.

A node stands for the first turns, one or more, that some conversations have in
common; the root stands for no turns. A model that reads conversations along the
tree computes each shared turn once.

Every turn gets a name that covers all turns up to it. Identical conversations
collapse into one sequence with their number as its weight, so copies cost
nothing later. Sequences that others continue are found by an anti-join; the
rest are the leaves. Nodes are sums over the beginnings of the weighted
sequences. To add up savings below each node, every node is given to one leaf
below it; the nodes of a leaf form the lower end of its path, so that running
sums along the paths of all leaves count each node once.

Turns go by ``turn``, null first; turns with the same number by a digest of
their content, repeated rows included. Null roles and texts read as empty. Rows
without a ``conv_id`` belong to no conversation and are left out. Only names and
sizes of turns are shuffled. The turns of one conversation pass through one
task, one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kursbuch.llm.joins import look_up
from kursbuch.storage import materialize

ROOT = bytes(16)
PREFIXES = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                      ("bytes", pa.int64()), ("ends", pa.bool_())])


def name_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for the beginning of each conversation and one for each turn; turns (conv_id, name, bytes) come in order.

    Rows without a name only say that the conversation exists.
    """
    def batch_of(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PREFIXES)], schema=PREFIXES)

    last: list = []
    for batch in batches:
        rows = [last] if last else []
        for conv_id, name, size in zip(*(c.to_pylist() for c in batch.columns)):
            if not rows or rows[-1][0] != conv_id:
                if rows:
                    rows[-1][5] = True
                rows.append([conv_id, 0, ROOT, None, 0, False])
            if name is not None:
                _, depth, parent, *_ = rows[-1]
                node = hashlib.blake2b(parent + name.encode(), digest_size=16).digest()
                rows.append([conv_id, depth + 1, node, parent, size, False])
        if rows:
            last = rows.pop()
        if rows:
            yield batch_of(rows)
    if last:
        last[5] = True
        yield batch_of([last])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and which conversations end where, as rows (node, conv_id).

    Each node has its ``depth`` in turns, the smallest ``conv_id`` among its members and its parent's, n_convs
    (members), n_children, n_leaves (childless nodes below it or itself) and saved_bytes: the text that its members
    share from there on and a reader along the tree skips. ``conversations`` may name some that have no turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    named = turns.select("conv_id", "turn", F.md5(F.concat_ws(":", F.octet_length(role), role, text)).alias("name"),
                         F.octet_length(text).cast("long").alias("bytes"))
    if conversations is not None:
        named = named.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    prefixes = materialize(
        named.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "name")
        .select(F.col("conv_id").cast("long"), "name", "bytes")
        .mapInArrow(name_prefixes, "conv_id long, depth long, node binary, parent binary, bytes long, ends boolean"), "prefixes")
    ends = prefixes.where("ends").select("node", "conv_id")

    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    paths = materialize(prefixes.join(sequences.select("conv_id", "weight"), "conv_id"), "paths")
    continued = paths.select(F.col("parent").alias("node")).distinct()
    leaves = paths.where("ends").join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    paths = paths.join(leaves, "conv_id", "left")
    nodes = materialize(paths.groupBy("node", "parent", "depth", "bytes").agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.min(F.when(F.col("leaf") == 1, F.col("conv_id"))).alias("leaf_conv_id")), "nodes")

    own = nodes.select(F.col("leaf_conv_id").alias("conv_id"), "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    below = (paths.where("leaf = 1").select("conv_id", "depth", "node").join(own, ["conv_id", "depth"], "left")
             .select("node", F.sum(F.coalesce("saved", F.lit(0))).over(upwards).alias("saved"), F.lit(0).alias("child")))
    children = nodes.where("parent is not null").select(F.col("parent").alias("node"), F.lit(0).alias("saved"), F.lit(1).alias("child"))
    sums = below.unionByName(children).groupBy("node").agg(F.sum("saved").alias("saved_bytes"), F.sum("child").alias("n_children"))
    nodes = materialize(nodes.join(sums, "node"), "nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                    F.col("n_children").alias("uses"))
    return look_up(nodes, parents, "parent", "uses").select(
        "node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"), ends
