"""Prefix trie of conversations, built by halving the depth.

Conversations that begin alike share those turns when their texts are cached
or packed, so the trie tells how much a corpus saves.  Sequences are cut at
half of the largest depth.  Every distinct first half is named and becomes one
node; what lies above the cut (each distinct half once) and what lies below
(by the name it hangs from) are tries of half the depth, which the next step
cuts in the same way, all at once.  A trie of depth d takes log2(d) steps.
Totals then travel upward along the same cuts: a node's total is what lies
below it in its own half, and is grafted on its parent before smaller halves
are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.llm.tables import written
from colscope.session import ship_package

#: Name of the node without a turn.
ROOT = ""
#: Ids in one piece of a node's list of conversations, at most.
IDS_PER_PIECE = 1 << 14


def turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order: a digest and the text's UTF-8 bytes for each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null turn
    number comes first, a null role or text is empty, equal numbers are ordered
    by digest and rows without ``conv_id`` are left out.  Texts of any length
    are digested where they are read; a conversation's list has one row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    listed = F.sort_array(F.collect_list(F.struct("numbered", "turn", "digest", "bytes")))
    return (turns.filter("conv_id IS NOT NULL")
            .select("conv_id", F.col("turn").isNotNull().alias("numbered"), "turn", digest.alias("digest"),
                    F.octet_length(text).cast("long").alias("bytes"))
            .groupBy("conv_id").agg(F.transform(listed, lambda t: F.struct(t["digest"].alias("digest"),
                                                                          t["bytes"].alias("bytes"))).alias("turns")))


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _halves(longest: int) -> list[int]:
    """The powers of two up to ``longest``, largest first."""
    return [1 << k for k in reversed(range(longest.bit_length()))]


def _cut(pieces: DataFrame, half: int) -> DataFrame:
    """Pieces with the name of the node that their first ``half`` turns lead to.

    ``line`` lists the cuts above the piece from the root on; the last one is
    the node that the piece hangs from.
    """
    head = F.slice("turns", 1, half)
    name = F.md5(F.concat_ws("", F.element_at("line", -1), F.transform(head, lambda t: t["digest"])).cast("binary"))
    return pieces.withColumn("name", name)


def _named_nodes(conversations: DataFrame, longest: int) -> tuple[DataFrame, DataFrame]:
    """All nodes but the root, and what hangs from each node: child nodes and ended conversations."""
    kept = [conversations.select(
        "conv_id", F.lit(1).cast("long").alias("n_convs"), F.array(F.lit(ROOT)).alias("line"),
        F.lit(0).alias("depth"), "turns", F.size("turns").alias("length"), F.lit(None).cast("string").alias("child"),
        F.lit(None).cast("long").alias("bytes"))]
    for half in _halves(longest):
        # a piece is cut once: at the largest half that it reaches
        live = _cut(_union([t.filter(F.col("length").between(half, 2 * half - 1)) for t in kept]), half)
        above = (live.groupBy("line", "depth", F.slice("turns", 1, half - 1).alias("turns"), F.col("name").alias("child"),
                              F.element_at("turns", half)["bytes"].alias("bytes"))
                 .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
                 .withColumn("length", F.lit(half - 1)))
        below = live.select(
            "conv_id", "n_convs", F.concat("line", F.array("name")).alias("line"), (F.col("depth") + half).alias("depth"),
            F.slice("turns", half + 1, F.col("length")).alias("turns"), (F.col("length") - half).alias("length"),
            "child", F.lit(None).cast("long").alias("bytes"))
        kept.append(written(above.unionByName(below), "trie-pieces"))
    # the piece above a cut also tells of the node below it
    nodes = _union(kept).filter("bytes IS NOT NULL").select(
        F.col("child").alias("name"), F.concat("line", F.array("child")).alias("line"),
        (F.col("depth") + F.col("length") + 1).alias("depth"), "bytes", "conv_id", "n_convs")
    return nodes, _union(kept).filter("length = 0").select("line", "depth", "conv_id", "child")


def _subtree_sums(nodes: DataFrame, longest: int) -> DataFrame:
    """``name`` with the sums of ``n_leaves`` and ``saved_tokens`` over each node's subtree.

    ``nodes`` has the ``line`` and ``depth`` of each node and of its parent.
    """
    sums = [F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")]
    parts = [nodes.select("line", "depth", "n_leaves", "saved_tokens")]
    above = nodes.select("name", "parent_line", (F.col("depth") - 1).alias("parent_depth"))
    totals = []
    for half in _halves(longest):
        cut = F.element_at("line", (F.bit_count(F.floor(F.col("depth") / half).cast("int")) + 1).cast("int"))
        total = written(_union(parts).filter(F.col("depth").bitwiseAND(F.lit(half)) != 0)
                        .groupBy(cut.alias("name")).agg(*sums).join(above, "name"), "trie-totals")
        totals.append(total.select("name", "n_leaves", "saved_tokens"))
        parts.append(total.select(F.col("parent_line").alias("line"), F.col("parent_depth").alias("depth"),
                                  "n_leaves", "saved_tokens"))
    totals.append(_union(parts).filter("depth = 0").groupBy(F.lit(ROOT).alias("name")).agg(*sums))
    return _union(totals)


def _list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of every ``name``.

    A digest has to see its bytes in order.  Ids first become pieces of text of
    bounded size; a node's pieces then pass through one running digest in key
    order, so no list is ever held.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, digest = None, None
        for rows in batches:
            done = []
            for node, ids in zip(rows.name, rows.ids):
                if node == name:
                    digest.update(b",")
                else:
                    if digest is not None:
                        done.append((name, digest.hexdigest()))
                    name, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["name", "ends_sha256"])
        if digest is not None:
            yield pd.DataFrame([(name, digest.hexdigest())], columns=["name", "ends_sha256"])

    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    return (ends.groupBy("name", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(ids.alias("ids"))
            .repartition("name").sortWithinPartitions("name", "piece")
            .mapInPandas(run, "name string, ends_sha256 string"))


def _last(line: str) -> Column:
    return F.element_at(line, -1)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``conversations`` has one row per ``conv_id`` (a long) with ``turns`` as made
    by ``turn_lists``; a null list has no turn.  A node is known by its
    ``depth`` and the smallest ``conv_id`` that begins with it; ``n_convs`` counts
    those conversations, ``n_children`` the next turns that occur, ``n_leaves`` the
    childless nodes of its subtree.  ``saved_tokens`` adds up, over the subtree, the
    bytes of a node's last text times the conversations that repeat it.
    ``ends_sha256`` digests the ids of the conversations that end there.
    Without a conversation there is no node.
    """
    ship_package(conversations.sparkSession)
    conversations = written(conversations.select("conv_id", F.coalesce(
        "turns", F.array().cast(conversations.schema["turns"].dataType)).alias("turns")), "conversations")
    longest = conversations.agg(F.max(F.size("turns"))).first()[0] or 0
    nodes, hanging = _named_nodes(conversations, longest)
    root = (conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
            .select(F.lit(ROOT).alias("name"), F.array(F.lit(ROOT)).alias("line"), F.lit(0).alias("depth"),
                    F.lit(0).cast("long").alias("bytes"), "conv_id", "n_convs"))
    nodes = nodes.unionByName(root)
    children = hanging.filter("child IS NOT NULL").select(
        F.col("child").alias("name"), F.col("line").alias("parent_line"))
    counts = children.groupBy(_last("parent_line").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "name", "left").join(counts, "name", "left")
                    .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                    .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                    .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("bytes")), "trie")
    ends = _list_digests(hanging.filter("child IS NULL").select(_last("line").alias("name"), "conv_id"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(_subtree_sums(nodes, longest), "name")
            .join(ends, "name", "left").withColumn("parent", _last("parent_line")).join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
