"""The prefix trie of conversations: which openings they share, and what sharing saves.

Every opening of some conversation is a node: its first d turns. The trie is never built as a
structure. Conversations with equal turns are collapsed into one weighted sequence, whose
smallest conversation speaks for it. Sequences that are an opening of a longer one are taken
out by an anti-join, which leaves the leaves. Then each sequence hands its weight to all its
openings, and one aggregation per opening gives the node.

An opening is named by a 128-bit digest of its turns. The texts themselves never move: they are
digested where they lie.

What is summed over a subtree is handed upwards by sequences too. The smallest conversation
below a node owns it; as that holds for all deeper nodes on its way as well, a sequence owns
its own end from some depth on, and each node is counted once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsight.llm.stage import drop_staged, staged

CHUNK_CHARS = 1 << 20  # length from which a list of conversation ids goes on in another row
ROOT = hashlib.blake2b(digest_size=16).digest()


def openings(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, depth, node, parent, text_bytes, is_end): a row for each opening, the empty one included.

    See ``prefix_trie`` for the two tables. Rows pass by in order, so a conversation's length
    does not matter to a task's memory.
    """
    role, text = (F.coalesce(c, F.lit("")).cast("binary") for c in ("role", "text"))
    turns = conversations.select(
        F.col("conv_id").cast("long"), "turn", "role", F.unhex(F.md5(text)).alias("text_digest"),
        F.octet_length(text).cast("long").alias("text_bytes")).withColumn(
            "turn_digest", F.unhex(F.md5(F.concat(F.unhex(F.md5(role)), "text_digest"))))
    if ids is not None:
        turns = turns.unionByName(ids.select(F.col("conv_id").cast("long")), allowMissingColumns=True)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # an opening is given out when the next row tells whether the conversation ends there
        held, state = None, None
        for batch in batches:
            out = []
            for conv, digest, size in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn_digest", "text_bytes"))):
                if held is None or held[0] != conv:
                    if held:
                        out.append((*held, True))
                    state, held = hashlib.blake2b(digest_size=16), (conv, 0, ROOT, None, 0)
                if digest is not None:
                    out.append((*held, False))
                    state.update(digest)
                    held = (conv, held[1] + 1, state.digest(), held[2], size)
            yield as_batch(out)
        if held:
            yield as_batch([(*held, True)])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["conv_id", "depth", "node", "parent", "text_bytes", "is_end"])

    in_order = ["conv_id", F.col("turn_digest").isNotNull(), F.col("turn").asc_nulls_first(), "role", "text_digest"]
    return (turns.filter("conv_id is not null").repartition("conv_id").sortWithinPartitions(*in_order)
            .select("conv_id", "turn_digest", "text_bytes")
            .mapInArrow(walk, "conv_id long, depth long, node binary, parent binary, text_bytes long, is_end boolean"))


def end_lists(ends: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """(node, ends_sha256) of ``ends`` (node, conv_id): digest of each node's ids, ascending and comma-joined.

    The ids are sorted across tasks, so one node's may span many; each task joins its own into
    long texts. Only those meet in the task that digests a node, one after the other.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first, ids, length = None, None, [], 0
        for batch in batches:
            out = []
            for own, conv in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if own != node or length >= chunk_chars:
                    if ids:
                        out.append((node, first, ",".join(ids)))
                    node, first, ids, length = own, conv, [], 0
                ids.append(str(conv))
                length += len(ids[-1]) + 1
            yield as_batch(out, [pa.binary(), pa.int64(), pa.string()], ["node", "first", "ids"])
        if ids:
            yield as_batch([(node, first, ",".join(ids))], [pa.binary(), pa.int64(), pa.string()], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            out = []
            for own, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if own != node:
                    if state:
                        out.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield as_batch(out, [pa.binary(), pa.string()], ["node", "ends_sha256"])
        if state:
            yield as_batch([(node, state.hexdigest())], [pa.binary(), pa.string()], ["node", "ends_sha256"])

    def as_batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    lists = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
             .select("node", "conv_id").mapInArrow(join, "node binary, first long, ids string"))
    return (lists.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``conversations`` (conv_id, turn, role, text; other columns are ignored).

    conv_id and depth name a node: the smallest conversation that opens with it, and its number
    of turns. parent_conv_id is the parent's; n_convs the conversations that open with the
    node, n_children and n_leaves the nodes right below and the childless ones in its subtree;
    saved_tokens sums (n_convs - 1) * bytes of the last text over the subtree; ends_sha256
    digests the ids of the conversations that end there.

    ``ids`` (conv_id) may name conversations that have no turns; they end at the root. Turns are
    ordered by number, null first, then by role and text digest; repeated rows are turns of
    their own. A null role or text is empty, and rows with a null conv_id are left out. Without
    conversations there is no node.
    """
    spark = conversations.sparkSession
    all_openings, all_path = staged(openings(conversations, ids))
    ends = all_openings.filter("is_end").select("node", "conv_id", "depth")
    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    own = all_openings.join(sequences.select("conv_id", "weight", F.col("node").alias("whole")), "conv_id")
    prefixes, prefixes_path = staged(own)

    inner = prefixes.filter("not is_end").select(F.col("node").alias("whole")).distinct()
    leaves = prefixes.filter("is_end").select("conv_id", "whole").join(inner, "whole", "left_anti").select(
        "conv_id", F.lit(1).alias("leaf"))
    nodes, nodes_path = staged(
        prefixes.join(leaves, "conv_id", "left").groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
            F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves")))

    owned_from = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned_from"))
    deepest_first = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spared = (F.col("weight") - (F.col("depth") >= F.col("owned_from")).cast("long")) * F.col("text_bytes")
    saved = (prefixes.join(owned_from, "conv_id", "left").withColumn("spared", F.coalesce(spared, F.col("weight") * F.col("text_bytes")))
             .select("node", F.sum("spared").over(deepest_first).alias("below"))
             .groupBy("node").agg(F.sum("below").alias("saved_tokens")))
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie, _ = staged(nodes.join(saved, "node").join(children, "node", "left").join(end_lists(ends), "node", "left")
                     .join(parents, "parent", "left").select(
                         "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                         "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
    for path in (all_path, prefixes_path, nodes_path):
        drop_staged(spark, path)
    return trie
