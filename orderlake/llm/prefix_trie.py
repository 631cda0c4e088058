"""A trie of conversation prefixes, built and summed by van Emde Boas recursion.

Each distinct sequence of first turns (role and text) is a node; conversations
that start with it are its members.  A trie is cut at half its depth: the cut
prefixes get names, and the part above the cut and the parts below it are
tries of their own.  All tries of one recursion level are handled together, so
a trie of depth D takes log2(D) levels, however many conversations it holds.
Totals come back the same way: once the parts are summed, those below a cut
are grafted onto every node above it.

A node's name is the smallest conversation that starts with it; name and
depth identify the node.

Turns are ordered by ``turn``, null first; equal turn numbers by a hash
of role and text.  A null role or text counts as empty.  Repeated rows are turns of their
own.  Conversations without turns are members of the root only; name them in
``conversations``.  Rows with a null conversation form one conversation.
Without any conversation there is no node.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import numbered, stored


@dataclass
class PrefixTrie:
    """``nodes`` has one row per node; ``ends`` has one row per conversation:
    ``conv_id`` and the node (``node_id``, ``depth``) that holds all its turns."""

    nodes: DataFrame
    ends: DataFrame


def _lowest_bit(depth: str) -> Column:
    """The recursion level that cuts at a depth: its greatest power of two."""
    return F.col(depth).bitwiseAND(-F.col(depth))


def _cuts(turns: DataFrame, height: int) -> DataFrame:
    """For every depth, a digest of the turns since the trie's root that is cut there.

    Tries of height 2s are cut s below their roots, at the odd multiples of s;
    a turn counts for the cut at or below it unless that multiple is even.
    """
    steps = F.array(*[F.lit(1 << n).cast("bigint") for n in range(height.bit_length() - 1)])
    reached = F.transform(steps, lambda s: F.ceil(F.col("depth") / s) * s)
    cut = F.filter(F.arrays_zip(reached.alias("at"), steps.alias("step")),
                   lambda c: (c["at"] / c["step"] % 2 == 1) & (c["at"] <= F.col("length")))
    spread = turns.select("conv_id", "length", "digest1", "digest2", F.explode(cut["at"]).alias("depth"))
    return (spread.groupBy("conv_id", "depth")
                  .agg(F.bit_xor("digest1").alias("digest1"), F.bit_xor("digest2").alias("digest2")))


def _name_prefixes(cuts: DataFrame, roots: DataFrame, height: int) -> DataFrame:
    """(conv_id, depth, node_id) of every prefix, from the highest cut down."""
    named = [roots]
    step = height // 2
    while step:
        here = cuts.where(_lowest_bit("depth") == step)
        above = _all(named).where(F.col("depth") % (2 * step) == 0)
        here = here.join(above.select(F.col("conv_id").alias("_conv"), (F.col("depth") + step).alias("_cut"),
                                      F.col("node_id").alias("root_id")),
                         F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("depth") == F.col("_cut")))
        here = here.select("conv_id", "depth", "root_id", "digest1", "digest2")
        same = ["depth", "root_id", "digest1", "digest2"]
        names = here.groupBy(*same).agg(F.min("conv_id").alias("node_id"))
        names = names.select(*[F.col(c).alias(f"_{c}") for c in same], "node_id")
        match = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same])
        named.append(stored(here.join(names, match).select("conv_id", "depth", "node_id"), "prefix_names"))
        step //= 2
    return _all(named)


def _all(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _graft(values: DataFrame, names: DataFrame, height: int, sums: list[str]) -> DataFrame:
    """Sum ``sums`` over the subtree of every node, its own values included."""
    totals, step = [values], 1
    while step < height:
        # Tries of this height are summed; those rooted at a cut hang below one above.
        below = (_all(totals).where(_lowest_bit("depth") == step)
                 .groupBy("node_id", "depth").agg(*[F.sum(c).alias(c) for c in sums]))
        below = below.select("node_id", F.expr(f"depth div {step} - 1").alias("part"), *sums)
        above = names.where(F.expr(f"depth div {step} % 2 = 0"))
        above = above.select(F.col("conv_id").alias("_conv"), "depth", F.expr(f"depth div {step}").alias("_part"),
                             F.col("node_id").alias("upper_id"))
        onto = below.join(above, F.col("node_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part")))
        totals.append(stored(onto.groupBy(F.col("upper_id").alias("node_id"), "depth")
                                 .agg(*[F.sum(c).alias(c) for c in sums]), "subtree_sums"))
        step *= 2
    return _all(totals).groupBy("node_id", "depth").agg(*[F.sum(c).alias(c) for c in sums])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Each node has ``node_id`` (its smallest member), ``depth``, ``parent_id``
    (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes of its subtree) and ``saved_bytes``: the UTF-8 bytes of
    text that its subtree shares, counting a turn once for every member but one.
    """
    empty = F.lit("")
    content = [F.xxhash64(F.lit(seed), F.coalesce("role", empty), F.coalesce("text", empty)).alias(f"content{seed}")
               for seed in (1, 2)]
    hashed = stored(turns.select("conv_id", "turn", *content,
                                 F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes")), "turns")
    ordered = numbered(hashed, ["conv_id"], ["turn", "content1", "content2"], "place")
    depth = F.col("place") + 1
    # With the depth in the hash, an exclusive or over some turns tells sequences of turns apart.
    digests = stored(ordered.select("conv_id", depth.alias("depth"), "bytes", *[
        F.xxhash64(F.lit(seed), depth, "content1", "content2").alias(f"digest{seed}") for seed in (1, 2)]), "turn_digests")
    lengths = digests.select("conv_id", F.col("depth").alias("length"))
    if conversations is not None:
        lengths = lengths.unionByName(conversations.select("conv_id", F.lit(0).cast("bigint").alias("length")))
    lengths = stored(lengths.groupBy("conv_id").agg(F.max("length").alias("length")), "lengths")
    longest, first = lengths.agg(F.coalesce(F.max("length"), F.lit(0)), F.min("conv_id")).first()
    height = 1 << longest.bit_length()
    roots = lengths.select("conv_id", F.lit(0).cast("bigint").alias("depth"),
                           F.lit(first).cast(lengths.schema["conv_id"].dataType).alias("node_id"))
    other = lengths.withColumnRenamed("conv_id", "_conv")
    sized = digests.join(other, digests["conv_id"].eqNullSafe(other["_conv"])).drop("_conv")
    cuts = stored(_cuts(sized, height), "cuts") if longest else None
    names = _name_prefixes(cuts, roots, height) if longest else roots

    members = names.groupBy("node_id", "depth").agg(F.count(F.lit(1)).alias("n_convs"))
    own = _own_path(members, names, digests)
    children = own.where("depth > 0").groupBy("parent_id", (F.col("depth") - 1).alias("depth")) \
                  .agg(F.count(F.lit(1)).alias("n_children"))
    children = children.select(F.col("parent_id").alias("_parent"), F.col("depth").alias("_depth"), "n_children")
    nodes = stored(own.join(children, F.col("node_id").eqNullSafe(F.col("_parent")) & (F.col("depth") == F.col("_depth")),
                            "left").select("node_id", "depth", "parent_id", "n_convs", "bytes",
                                           F.coalesce("n_children", F.lit(0)).alias("n_children")), "trie_nodes")
    values = nodes.select("node_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.coalesce("bytes", F.lit(0))).alias("saved_bytes"))
    sums = _graft(values, names, height, ["n_leaves", "saved_bytes"])
    sums = sums.select(F.col("node_id").alias("_node"), F.col("depth").alias("_depth"), "n_leaves", "saved_bytes")
    whole = nodes.drop("bytes").join(sums, F.col("node_id").eqNullSafe(F.col("_node")) & (F.col("depth") == F.col("_depth")))
    ends = names.join(other, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("depth") == F.col("length")))
    return PrefixTrie(whole.drop("_node", "_depth"), ends.select("conv_id", "node_id", "depth"))


def _own_path(members: DataFrame, names: DataFrame, digests: DataFrame) -> DataFrame:
    """Nodes with their parent and the bytes of their last turn, both read from
    the conversation that names them."""
    up = names.select(F.col("conv_id").alias("_conv"), (F.col("depth") + 1).alias("_depth"),
                      F.col("node_id").alias("parent_id"))
    last = digests.select(F.col("conv_id").alias("_owner"), F.col("depth").alias("_at"), "bytes")
    return (members.join(up, F.col("node_id").eqNullSafe(F.col("_conv")) & (F.col("depth") == F.col("_depth")), "left")
                   .join(last, F.col("node_id").eqNullSafe(F.col("_owner")) & (F.col("depth") == F.col("_at")), "left")
                   .select("node_id", "depth", "parent_id", "n_convs", "bytes"))
