"""The trie of conversations that begin alike, built by van Emde Boas recursion.

A conversation is a sequence of turns; each distinct beginning is a node of the trie.
The recursion cuts the range of depths in half.  The part above a cut names the beginning
that ends there, and each name is the root of its own tree below.  Both parts are then cut
again, all of them in the same pass, until every beginning has a name.  Totals go the
other way: trees one turn high are known, and joining an upper tree with the lower trees
under it adds the totals of their roots to the upper nodes above them.  The number of
passes is thus the logarithm of the longest conversation, however long that is, and no
conversation or subtree is ever gathered in one place.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.llm.frames import Workspace, staged

# A beginning: how many turns it has and a name of 128 bits that only equal beginnings share.
NAME = ["depth", "name1", "name2"]


class Trie(NamedTuple):
    """``nodes``, and for every conversation the node at which it ends (``ends``)."""
    nodes: DataFrame
    ends: DataFrame


def _turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row per beginning of every conversation, with hashes of the turn that follows it.

    The last row of a conversation stands for all of it, so nothing follows (``ends``).
    """
    turns = turns.where("conv_id IS NOT NULL")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select("conv_id", F.lit(False).alias("ends"), "turn", role.alias("role"),
                        F.octet_length(text).cast("long").alias("bytes"),
                        F.xxhash64(F.lit(1), role, text).alias("turn1"), F.xxhash64(F.lit(2), text, role).alias("turn2"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    order = Window.partitionBy("conv_id").orderBy("ends", F.col("turn").asc_nulls_first(), "role", "turn1", "turn2")
    rows = said.unionByName(ids.distinct().withColumn("ends", F.lit(True)), allowMissingColumns=True)
    return rows.select("conv_id", "ends", (F.row_number().over(order) - 1).cast("long").alias("depth"), "turn1", "turn2",
                       F.coalesce(F.lag("bytes").over(order), F.lit(0)).alias("bytes"))


def _halves(longest: int) -> list[int]:
    """Heights of the parts after each cut: powers of two down to one, the first ones over half of the depths."""
    return [1 << k for k in reversed(range(longest.bit_length()))]


def _named(rows: DataFrame, longest: int) -> DataFrame:
    """Beginnings with their names, cut by cut from the middle outwards.

    ``root1`` and ``root2`` name the beginning at the top of the part that a row is in.  A
    cut's name combines that of its part's root with the turns between the two.
    """
    placed = lambda k: F.xxhash64(F.lit(k), "depth", "turn1", "turn2").alias(f"step{k}")
    rows = rows.select("conv_id", "ends", "depth", "bytes", placed(1), placed(2),
                       *[F.lit(0).cast("long").alias(f"root{k}") for k in (1, 2)])
    for half in _halves(longest):
        part = Window.partitionBy("conv_id", F.floor(F.col("depth") / (2 * half)))
        upper = F.col("depth") % (2 * half) < half
        between = [F.bit_xor(F.when(upper, F.col(f"step{k}"))).over(part) for k in (1, 2)]
        rows = rows.select("conv_id", "ends", "depth", "bytes", "step1", "step2", *[
            F.when(upper, F.col(f"root{k}")).otherwise(F.xxhash64(F.lit(k), "root1", "root2", *between)).alias(f"root{k}")
            for k in (1, 2)])
    before = Window.partitionBy("conv_id").orderBy("depth")
    return rows.select("conv_id", "ends", "depth", "bytes", F.col("root1").alias("name1"), F.col("root2").alias("name2"),
                       F.lag("root1").over(before).alias("up1"), F.lag("root2").over(before).alias("up2"))


def _grafted(work: Workspace, totals: DataFrame, paths: DataFrame, longest: int, sums: list[str]) -> DataFrame:
    """``totals`` of single nodes summed over the nodes' subtrees, lower trees onto upper ones.

    A lower tree's root knows the nodes above it from the path of its smallest member.
    """
    for half in reversed(_halves(longest)):
        part = F.floor(F.col("depth") / (2 * half)).alias("part")
        roots = totals.where(F.col("depth") % (2 * half) == half).select("conv_id", part, *sums)
        above = paths.where(F.col("depth") % (2 * half) < half).select("conv_id", part, *NAME)
        grafts = above.join(roots, ["conv_id", "part"]).select(*NAME, F.lit(None).cast("long").alias("conv_id"), *sums)
        totals = work.staged(totals.unionByName(grafts).groupBy(*NAME).agg(
            F.min("conv_id").alias("conv_id"), *[F.sum(s).alias(s) for s in sums]))
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), other columns ignored.

    A node's ``conv_id`` is the smallest of the conversations that begin with it; with
    ``depth`` it identifies the node.  ``parent_conv_id`` is that of the node one turn up,
    null for the root.  ``n_convs`` counts those conversations, ``n_children`` the nodes one
    turn down, ``n_leaves`` the childless nodes of the subtree (itself included), and
    ``saved_tokens`` the bytes of text that sharing beginnings saves in the subtree.

    Turns count in the order of ``turn``, nulls first; equal ones by role, then in a fixed
    order that depends on their text alone.  Null roles and texts count as empty, repeated
    rows as repeated turns; rows without ``conv_id`` take no part.  ``conversations`` may name
    further ones (``conv_id``), which have no turns.  Empty tables give an empty trie.
    """
    with Workspace(turns.sparkSession, "trie") as work:
        rows = work.staged(_turns(turns, conversations))
        longest = rows.agg(F.max("depth")).first()[0] or 0
        paths = work.staged(_named(rows, longest))
        nodes = work.staged(paths.groupBy(*NAME).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("ending"),
            F.max("bytes").alias("bytes"), F.min("up1").alias("up1"), F.min("up2").alias("up2")))
        leaf: Column = (F.col("ending") == F.col("n_convs")).cast("long")
        totals = _grafted(work, nodes.select(*NAME, "conv_id", leaf.alias("n_leaves"), (
            (F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), paths, longest, ["n_leaves", "saved_tokens"])
        up = nodes.select((F.col("depth") - 1).alias("depth"), F.col("up1").alias("name1"), F.col("up2").alias("name2"))
        parents = nodes.join(up.groupBy(*NAME).agg(F.count("*").alias("n_children")), NAME, "left").select(
            *NAME, "conv_id", F.coalesce("n_children", F.lit(0)).alias("n_children"))
        parents = work.staged(parents)
        above = parents.select((F.col("depth") + 1).alias("depth"), F.col("name1").alias("up1"), F.col("name2").alias("up2"),
                               F.col("conv_id").alias("parent_conv_id"))
        made = nodes.join(above, ["depth", "up1", "up2"], "left").join(
            parents.select(*NAME, "n_children"), NAME).join(totals.drop("conv_id"), NAME)
        ends = paths.where("ends").select(*NAME, F.col("conv_id").alias("member")).join(nodes.select(*NAME, "conv_id"), NAME)
        return Trie(staged(made.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                       "saved_tokens"), "trie-nodes"),
                    staged(ends.select("member", "conv_id", "depth"), "trie-ends"))
