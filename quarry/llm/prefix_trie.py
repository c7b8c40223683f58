"""The prefix trie of conversations: what they share from their first turn on, and what sharing saves.

A node stands for a distinct sequence of first turns.  Its key is the sum of one
hash per turn, which depends on the turn's place; sums need no order, so a
long conversation is keyed in blocks.

Figures of whole subtrees are summed in bands of ``BAND`` depths.  A node adds its
figures only to its ancestors within the band.  That completes the lowest
nodes' share of each band's root.  The roots form a trie ``BAND`` times as
flat, which is summed the same way, and their totals then go to the ancestors
in the band above.  A node never yields more than ``BAND`` rows, and the number
of passes is the logarithm of the greatest depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.digests import EMPTY_SHA256, joined_sha256
from quarry.llm.tables import stored

BAND = 16
#: Turns of one conversation whose keys are summed in one group.
BLOCK_TURNS = 4096
FIGURES = ["n_leaves", "saved_tokens"]


def running_sum(rows: DataFrame, value: str, block: str, order: str) -> DataFrame:
    """Replaces ``value`` by its sum from the conversation's first turn on; ``block`` splits long conversations.

    Only blocks after a conversation's first need a start, and few conversations have any.
    """
    up_to = Window.partitionBy("conv_id").orderBy(block)
    starts = rows.groupBy("conv_id", block).agg(F.sum(value).alias("own")).select(
        "conv_id", block, (F.sum("own").over(up_to) - F.col("own")).alias("start"), F.row_number().over(up_to).alias("n")).where("n > 1").drop("n")
    within = F.sum(value).over(Window.partitionBy("conv_id", block).orderBy(order))
    return rows.withColumn(value, within).join(starts, ["conv_id", block], "left") \
        .withColumn(value, F.col(value) + F.coalesce("start", F.lit(0))).drop("start")


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, tokens) of each turn: the keys of the prefixes with and without it, and its text's length."""
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    row = F.monotonically_increasing_id()
    rows = stored(rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text").select(
        "conv_id", row.alias("row"), F.unhex(F.sha2(F.concat(F.sha2("role", 256), "text"), 256)).alias("content"),
        F.length("text").cast("long").alias("tokens")), "turns")
    depths = stored(running_sum(rows.withColumn("task", F.shiftright("row", 33)).withColumn("depth", F.lit(1).cast("long")),
                                "depth", "task", "row").select("conv_id", "depth", "content", "tokens"), "depths")
    high, low = (F.xxhash64(F.lit(seed), "depth", "content").cast("decimal(38,0)") for seed in (1, 2))
    hashed = depths.withColumn("turn_key", (high * 2**32 + F.pmod(low, F.lit(2**32))).cast("decimal(38,0)"))
    keyed = running_sum(hashed.withColumns({"node": F.col("turn_key"), "block": F.floor(F.col("depth") / BLOCK_TURNS)}), "node", "block", "depth")
    return keyed.select("conv_id", "depth", F.col("node").cast("decimal(38,0)").alias("node"),
                        (F.col("node") - F.col("turn_key")).cast("decimal(38,0)").alias("parent"), "tokens")


def chains(members: DataFrame, unit: int, band: int) -> DataFrame:
    """(node, above, hanging): each node's ancestors within its band, itself included.

    Only every ``unit``-th depth counts.  A band's root comes once more with the
    whole chain that it hangs from in the band above.
    """
    place = F.col("depth") / (unit * band)
    rows = members.where(F.col("depth") % unit == 0).select("conv_id", "depth", "node", F.floor(place).alias("band"), F.lit(False).alias("hanging"))
    roots = rows.where((F.col("depth") > 0) & (F.col("depth") % (unit * band) == 0)).withColumns(
        {"band": F.col("band") - 1, "hanging": F.lit(True)})
    up_to = Window.partitionBy("conv_id", "band").orderBy("depth")
    rows = rows.union(roots).withColumn("above", F.collect_list("node").over(up_to))
    above = F.when(F.col("hanging"), F.slice("above", 1, band)).otherwise(F.col("above"))
    return rows.groupBy("node", "hanging").agg(F.min_by(above, "conv_id").alias("above"))


def subtree_sums(members: DataFrame, figures: DataFrame, deepest: int, band: int = BAND, unit: int = 1) -> DataFrame:
    """(node, ``FIGURES``) summed over each node's subtree; ``figures`` has those of single nodes."""
    above = stored(chains(members, unit, band), "chains")

    def spread(sums: DataFrame, hanging: bool) -> DataFrame:
        return sums.join(above.where(F.col("hanging") == hanging), "node").select(F.explode("above").alias("node"), *FIGURES)

    def summed(parts: DataFrame) -> DataFrame:
        return parts.groupBy("node").agg(*[F.sum(c).alias(c) for c in FIGURES])

    own = summed(spread(figures, False))
    if deepest < unit * band:
        return own
    own = stored(own, "band-sums")
    roots = members.where(F.col("depth") % (unit * band) == 0).select("node").distinct()
    return summed(own.union(spread(subtree_sums(members, own.join(roots, "node"), deepest, band, unit * band), True)))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per node of the trie over conversations (conv_id, turn, role, text).

    A conversation belongs to the nodes of all its beginnings, from the root
    without turns on.  Columns: conv_id (the node's smallest member), depth,
    parent_conv_id, n_convs (members), n_children, n_leaves (nodes without
    children in the subtree), saved_tokens (characters of last turns that need
    no second copy, in the subtree) and ends_sha256 (of the ids of members that
    end here, in order and comma-joined).

    Turns are ordered by number, those without one first, and then by role and
    text.  A null role or text is an empty one.  Turns without conv_id are
    ignored, and so are other columns.  ``ids`` names further conversations,
    which have no turns and end at the root.  Without any conversation there
    are no nodes.
    """
    below = stored(prefixes(turns), "prefixes")
    found = below.select("conv_id") if ids is None else below.select("conv_id").union(ids.select("conv_id").where("conv_id IS NOT NULL"))
    zero = F.lit(0)
    root = found.distinct().select("conv_id", zero.cast("long").alias("depth"), zero.cast("decimal(38,0)").alias("node"),
                                   F.lit(None).cast("decimal(38,0)").alias("parent"), zero.cast("long").alias("tokens"))
    members = below.union(root)
    nodes = members.groupBy("node", "depth", "parent").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                                           F.max("tokens").alias("tokens"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, "n_children"), "nodes")
    sums = subtree_sums(members, nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                              ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved_tokens")),
                        nodes.agg(F.max("depth")).first()[0] or 0, band)
    ends = members.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    # Ids that are close together are joined before the shuffle by node, so a very common end comes in few rows.
    ends = ends.groupBy("node", F.shiftright("conv_id", 10).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(joined_sha256(ends, "node", "part", "ids", ","), "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *FIGURES, F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))
