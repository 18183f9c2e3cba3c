"""What conversations share from their beginning: the trie of their openings.

A node stands for one sequence of first turns.  To sum up subtrees, the trie is walked
around once: an enter arc goes down to each node, an exit arc leads back up.  The arcs form
one long list.  Its ranking gives every arc the sums from there to the end of the walk, and
a subtree is the difference between its enter and exit arc.

No step depends on one conversation, opening or node being small.  Turns and nodes are
numbered over the whole table, and groups are cut into pieces of neighbouring numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.delivery import global_rank
from tidemark.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
PIECE = 10_000
TASK_ARCS = 500_000
KEY = ("depth", "key1", "key2")
SUMS = ("steps", "n_leaves", "saved_tokens")


@dataclass(frozen=True)
class Trie:
    """``nodes`` has one row per node; ``ends`` says at which node each conversation ends.

    Nodes have ``depth, key1, key2`` (the opening's length and hash), ``conv_id,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens`` and ``steps``, the number
    of arcs of the walk through the node's subtree.  ``ends`` has ``depth, key1, key2, conv_id``.
    """

    nodes: DataFrame
    ends: DataFrame


def _piece(number: str) -> Column:
    return F.floor(F.col(number) / PIECE)


def _openings(turns: DataFrame) -> DataFrame:
    """``conv_id``, the key of the opening that ends at each turn, the turn's own hashes, words.

    The key is the XOR of one hash for every turn and its place, so the opening without the
    last turn has the same key but for that turn's hashes.
    """
    numbered = global_rank(turns, ["conv_id", F.col("turn").asc_nulls_first(), "hash1", "hash2"])
    numbered = numbered.withColumn("piece", _piece("rank"))
    conv, piece = Window.partitionBy("conv_id"), ["conv_id", "piece"]
    first = (numbered.groupBy(*piece).agg(F.min("rank").alias("first"))
             .withColumn("first", F.min("first").over(conv)))
    placed = numbered.join(first, piece).withColumn("depth", F.col("rank") - F.col("first") + 1)
    placed = placed.withColumns({f"turn{i}": F.xxhash64("depth", f"hash{i}") for i in (1, 2)})
    so_far = Window.partitionBy(*piece).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = conv.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(*piece).agg(*(F.bit_xor(f"turn{i}").alias(f"turn{i}") for i in (1, 2)))
    before = before.select(*piece, *(F.coalesce(F.bit_xor(f"turn{i}").over(earlier), F.lit(0))
                                     .alias(f"before{i}") for i in (1, 2)))
    return placed.join(before, piece).select(
        "conv_id", "depth", "n_words", "turn1", "turn2",
        *(F.bit_xor(f"turn{i}").over(so_far).bitwiseXOR(F.col(f"before{i}")).alias(f"key{i}")
          for i in (1, 2)))


def _linked_nodes(openings: DataFrame, root: DataFrame) -> DataFrame:
    """The nodes, numbered so that siblings are neighbours, each with its parent and children."""
    nodes = openings.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.min("n_words").alias("n_words"), F.min("turn1").alias("turn1"), F.min("turn2").alias("turn2"))
    nodes = nodes.select(
        *KEY, "conv_id", "n_convs", "n_words", (F.col("depth") - 1).alias("up"),
        *(F.col(f"key{i}").bitwiseXOR(F.col(f"turn{i}")).alias(f"up{i}") for i in (1, 2)))
    up = ["up", "up1", "up2"]
    nodes = global_rank(nodes.unionByName(root, allowMissingColumns=True), [*up, "conv_id"], "node")
    families = nodes.where("up IS NOT NULL").groupBy(*(F.col(u).alias(k) for u, k in zip(up, KEY))).agg(
        F.min("node").alias("first_child"), F.max("node").alias("last_child"),
        F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(families, list(KEY), "left"))
    # A parent meets its children in pieces, however many it has.
    parents = nodes.where("n_children > 0").select(
        *(F.col(k).alias(u) for u, k in zip(up, KEY)), F.col("conv_id").alias("parent_conv_id"),
        F.col("node").alias("parent"), F.col("last_child").alias("last_sibling"),
        F.explode(F.sequence(_piece("first_child"), _piece("last_child"))).alias("piece"))
    return materialize(nodes.withColumn("piece", _piece("node"))
                       .join(parents, [*up, "piece"], "left").drop("piece", *up))


def _arcs(nodes: DataFrame) -> DataFrame:
    """``arc, next`` and what each arc adds to the sums; the last arc has no next one."""
    enter = lambda node: F.col(node) * 2
    leave = lambda node: F.col(node) * 2 + 1
    down = F.coalesce(enter("first_child"), leave("node"))
    onward = F.when(F.col("node") < F.col("last_sibling"), enter("node") + 2).otherwise(leave("parent"))
    saved = (F.col("n_convs") - 1) * F.col("n_words")
    none = F.lit(0).cast("long")
    arc = lambda *values: F.struct(*(v.cast("long").alias(n) for v, n in zip(values, ("arc", "next", *SUMS))))
    return nodes.select("conv_id", "depth", F.inline(F.array(
        arc(enter("node"), down, F.lit(1), F.col("first_child").isNull(), saved),
        arc(leave("node"), onward, F.lit(1), none, none))))


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the list inside one task.

    Each arc gets the sums up to where the list leaves the task, and ``next``, the arc of
    another task there.  ``head`` marks arcs that no arc of this task leads to.
    """
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    arcs = table["arc"].to_numpy()
    after = table["next"].fill_null(-1).to_numpy()
    sums = np.stack([table[c].to_numpy() for c in SUMS])
    order = np.argsort(arcs)
    at = np.minimum(np.searchsorted(arcs, after, sorter=order), len(arcs) - 1)
    follower = np.where(arcs[order[at]] == after, order[at], -1)
    head = np.ones(len(arcs), bool)
    head[follower[follower >= 0]] = False
    last = np.arange(len(arcs))
    going = np.flatnonzero(follower >= 0)
    while len(going):
        to = follower[going]
        ahead, end, beyond = sums[:, to], last[to], follower[to]
        sums[:, going] += ahead
        last[going], follower[going] = end, beyond
        going = going[beyond >= 0]
    leads_to = after[last]
    yield pa.RecordBatch.from_arrays(
        [pa.array(arcs), pa.array(leads_to, mask=leads_to < 0), pa.array(head), *map(pa.array, sums)],
        names=["arc", "next", "head", *SUMS])


def _jump(heads: DataFrame) -> DataFrame:
    """Let every head skip to where its next one leads, adding that one's sums."""
    ahead = heads.select(F.col("arc").alias("next"), F.col("next").alias("beyond"),
                         *(F.col(c).alias(f"more_{c}") for c in SUMS))
    moved = heads.where("next IS NOT NULL").join(ahead, "next").select(
        "arc", F.col("beyond").alias("next"), *((F.col(c) + F.col(f"more_{c}")).alias(c) for c in SUMS))
    return heads.where("next IS NULL").unionByName(moved)


def _sums_to_end(arcs: DataFrame, n_arcs: int) -> DataFrame:
    """``arc`` and the sums from it to the end of the list.

    Tasks first follow the list as far as they hold it.  Only the arcs at which it enters a
    task are left, and they reach the end by skipping twice as far each time.
    """
    tasks = max(int(arcs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_arcs // TASK_ARCS))
    kinds = ", ".join(f"{c} long" for c in SUMS)
    parts = materialize(arcs.repartitionByRange(tasks, "conv_id", "depth").select("arc", "next", *SUMS)
                        .mapInArrow(_followed, f"arc long, next long, head boolean, {kinds}"))
    heads = parts.where("head").drop("head")
    while heads.where("next IS NOT NULL").limit(1).count():
        heads = materialize(_jump(heads))
    rest = heads.select(F.col("arc").alias("next"), *(F.col(c).alias(f"more_{c}") for c in SUMS))
    return parts.join(rest, "next", "left").select(
        "arc", *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in SUMS))


def build(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (``conv_id, turn, role, text``).

    ``turn`` may have any type that can be sorted, nulls come first.  Turns with the same
    number follow each other in an order that depends on their content alone, and repeated
    rows are repeated turns.  Null roles and texts count as empty.  Rows without a
    ``conv_id`` belong to no conversation and are left out.  ``conversations`` may name
    further ones in ``conv_id``, which have no turns and end at the root.  Without any
    conversation there is no node.
    """
    content = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    words = F.size(F.array_remove(F.split(content[1], SPACE), ""))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), *content).alias("hash1"),
        F.xxhash64(F.lit(2), *content).alias("hash2"), words.alias("n_words"))
    openings = materialize(_openings(rows))
    ends = openings.groupBy("conv_id").agg(
        F.max_by(F.struct(*KEY), "depth").alias("end")).select("end.*", "conv_id")
    top = [F.lit(0).cast("long").alias(k) for k in KEY]
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(
            ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select(*top, "conv_id"))
    ends = materialize(ends)
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where(
        "n_convs > 0").select(*top, "conv_id", "n_convs", F.lit(0).alias("n_words"))
    nodes = _linked_nodes(openings, root)
    signed = lambda c: F.sum(F.when(F.col("arc") % 2 == 0, F.col(c)).otherwise(-F.col(c))).alias(c)
    totals = _sums_to_end(_arcs(nodes), 2 * nodes.count()).groupBy(
        F.floor(F.col("arc") / 2).alias("node")).agg(*map(signed, SUMS))
    return Trie(nodes.join(totals, "node").select(
        *KEY, "conv_id", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), *SUMS), ends)
