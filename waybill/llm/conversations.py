"""The prefix trie of conversations: which opening turns they share.

A node of the trie is a distinct sequence of opening turns; the root has none.
Identical conversations are first collapsed into one weighted sequence each, so
a conversation that a third of all rows repeat costs as much as a single one.
Sequences that merely begin another one are told apart by an anti-join; what is
left are the leaves. Every node's figures are then sums over the sequences that
start with it.

Texts are read once and replaced by digests. A node is known by ``node``: 128
bits that combine the digests and places of its turns, so a sequence's nodes
follow from a running combination, and no text or list of turns is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.tables import materialise

_ROOT = "struct(0L AS a, 0L AS b)"


def _steps(turns: DataFrame, size: Column) -> DataFrame:
    """One row per turn: ``depth``, the ``node`` it leads to, the size of all turns
    ``before`` it and ``upto`` it, and whether the conversation is ``over``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digests = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    return (digests
            .withColumn("depth", F.row_number().over(order).cast("long"))
            .withColumn("over", F.lead("x").over(order).isNull())
            .select("conv_id", "depth", "over",
                    F.struct(F.bit_xor(F.xxhash64("depth", "x", "y")).over(upto).alias("a"),
                             F.bit_xor(F.xxhash64("y", "depth", "x")).over(upto).alias("b")).alias("node"),
                    (F.sum("size").over(upto) - F.col("size")).alias("before"),
                    F.sum("size").over(upto).alias("upto")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                size: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie, and which conversations end at which node.

    ``turns`` needs ``conv_id``, ``turn`` (their order, null first), ``role`` and
    ``text``; a null role or text counts as empty. Turns of a conversation with
    the same number follow each other in an order fixed by their content, and a
    repeated row is a repeated turn. Rows without ``conv_id`` are left out.
    ``conversations`` may name further ``conv_id``: those without turns end at
    the root. ``size`` is what a turn costs to process, by default the code
    points of its text. Other columns are ignored; without conversations there
    are no nodes.

    The first result has a row per node: ``node``, ``conv_id`` (the smallest of
    its members, the conversations that start with it; with ``depth`` it names
    the node), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself
    included) and ``saved``, the size that is processed once instead of once for
    each member, summed over its subtree. The second has ``node`` and ``conv_id``
    for every conversation.
    """
    size = F.char_length("text") if size is None else size
    steps = materialise(_steps(turns, size), "conversation-steps")
    ends = steps.where("over").select("conv_id", "node", "depth", "upto")
    if conversations is not None:
        turnless = (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
                    .distinct().join(ends, "conv_id", "left_anti"))
        ends = ends.unionByName(turnless.selectExpr("conv_id", f"{_ROOT} AS node", "0L AS depth", "0L AS upto"))
    ends = materialise(ends, "conversation-ends")

    # Identical conversations as one sequence, named after the smallest of them.
    sequences = materialise(ends.groupBy("node", "depth", "upto").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight")), "conversation-sequences")
    whole = sequences.select("conv_id", "weight", F.col("depth").alias("turns"), F.col("upto").alias("total"))
    paths = steps.select("conv_id", "depth", "node", "before").join(whole, "conv_id")
    roots = whole.selectExpr("*", "0L AS depth", f"{_ROOT} AS node", "0L AS before")
    paths = materialise(paths.unionByName(roots), "conversation-paths")

    inner = paths.where("depth < turns").select("node").distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    # A sequence is the smallest member of its nodes from some depth on (or of
    # none). Counting a node's size there alone counts it once in every subtree.
    parent = F.lag("node").over(Window.partitionBy("conv_id").orderBy("depth"))
    named = paths.groupBy("node", "depth", "before").agg(F.min("conv_id").alias("conv_id"))
    named = materialise(named, "conversation-nodes")
    owned = named.groupBy("conv_id").agg(F.min("depth").alias("first_owned"), F.min("before").alias("owned_from"))
    known = paths.join(owned, "conv_id", "left").join(leaves, "conv_id", "left")
    rest = F.col("total") - F.col("before")  # this turn and all after it
    once = F.least(rest, F.col("total") - F.coalesce("owned_from", "total"))
    figures = known.groupBy("node").agg(
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * rest - once).alias("saved"))

    # A node's parent has the same smallest member, unless the node is where its
    # own begins; only there is the parent looked up.
    links = (paths.select("conv_id", "depth", "node", parent.alias("parent"))
             .join(named.select("conv_id", "depth"), ["conv_id", "depth"]).where("depth > 0"))
    children = links.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    branches = (links.join(owned, "conv_id").where("depth = first_owned").select("node", "parent")
                .join(named.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")), "parent")
                .select("node", "above"))
    nodes = (named.join(figures, "node").join(children, "node", "left").join(branches, "node", "left")
             .select("node", "conv_id", "depth",
                     F.when(F.col("depth") > 0, F.coalesce("above", "conv_id")).alias("parent_conv_id"),
                     "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                     "n_leaves", "saved"))
    return nodes, ends.select("node", "conv_id")


def end_checksums(ends: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of the conversations that end there: ascending
    decimal ``conv_id``, joined by commas.

    The identifiers of a node pass through one task in order, as the checksum
    asks for, but are never held together.
    """
    def digest(batches: Iterator) -> Iterator:
        import hashlib

        import numpy as np
        import pyarrow as pa

        def rows(finished: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"a": a, "b": b, "ends_sha256": h.hexdigest()} for a, b, h in finished],
                pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))

        last: list = []
        for batch in batches:
            a, b, ids = (c.to_numpy() for c in batch.columns)
            if not len(ids):
                continue
            starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
            finished = []
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
                listed = ",".join(map(str, ids[start:end].tolist())).encode()
                if last and (a[start], b[start]) == last[0][:2]:
                    last[0][2].update(b"," + listed)
                else:
                    finished += last
                    last = [(int(a[start]), int(b[start]), hashlib.sha256(listed))]
            yield rows(finished)
        yield rows(last)

    ordered = ends.select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return ordered.mapInArrow(digest, "a long, b long, ends_sha256 string").select(
        F.struct("a", "b").alias("node"), "ends_sha256")
