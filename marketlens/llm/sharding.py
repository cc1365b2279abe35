"""Sharding by a weighted hash tree of regions, racks and shards.

A document goes down the tree by its doc_id alone.  On every level each subtree
draws an exponential variate, from a hash of doc_id and the subtree's name and
with the subtree's weight as its rate, and the smallest draw wins.  So a subtree
gets its weight's share of the documents, and a new weight changes only the draws
of the subtrees that hold it: documents enter or leave these and none moves
between two others.  ``grown`` adds a shard as a region of its own, so it takes
documents from all shards and none of these gets any.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import sequence_within
from .text import whole_text

#: Weights of the shards, by region and rack.  Shards are numbered from 0 in this order.
Tree = tuple[tuple[tuple[float, ...], ...], ...]
EIGHT_SHARDS: Tree = (((1, 1), (1, 1)), ((1, 1), (1, 1)))


def grown(tree: Tree, weight: float = 1) -> Tree:
    """``tree`` with one more shard, which takes documents only into itself."""
    return (*tree, ((weight,),))


def _weight(node) -> float:
    return sum(map(_weight, node)) if isinstance(node, tuple) else float(node)


def _winner(children: tuple, name: str, seed: int) -> Column:
    """The number of the child of node ``name`` with the smallest draw.

    A child without weight never wins, unless all are without.
    """
    if len(children) == 1:
        return F.lit(0)
    draws = []
    for i, child in enumerate(children):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}{name}/{i}"), "doc_id"), 11)
        weight = _weight(child)
        draw = -F.log((bits + 0.5) / float(1 << 53)) / weight if weight > 0 else F.lit(float("inf"))
        draws.append(F.struct(draw.alias("draw"), F.lit(i).alias("child")))
    return F.least(*draws)["child"]


def _chosen(cases: list[tuple[Column, Column]]) -> Column:
    """The value of the first condition that holds; only that one is worked out."""
    (first, value), *others = cases
    return reduce(lambda chain, case: chain.when(*case), others, F.when(first, value))


def place(docs: DataFrame, tree: Tree, name: str = "shard", seed: int = 1) -> DataFrame:
    """Add ``name``, the number of the shard of each row; rows with one doc_id, or none, share a shard."""
    region, rack = F.col("_region"), F.col("_rack")
    racks = [(region == r, _winner(racks, f"/{r}", seed)) for r, racks in enumerate(tree)]
    shards, before = [], 0
    for r, region_racks in enumerate(tree):
        for k, members in enumerate(region_racks):
            shards.append(((region == r) & (rack == k), _winner(members, f"/{r}/{k}", seed) + before))
            before += len(members)
    return (docs.withColumn("_region", _winner(tree, "", seed)).withColumn("_rack", _chosen(racks))
            .withColumn(name, _chosen(shards)).drop("_region", "_rack"))


def shard_documents(docs: DataFrame, tree: Tree = EIGHT_SHARDS, seed: int = 1) -> DataFrame:
    """The shard of every row of ``docs`` (doc_id, text), and its place there.

    Returns doc_id, size (bytes of the text and one more), text_crc32, law,
    shard, slot and grown_shard.  ``slot`` counts the rows of a shard from 0, by
    doc_id; ``grown_shard`` is the row's shard once ``tree`` has ``grown``.  The
    law is ``key``: doc_id and the tree decide alone, so a hot source or a group
    of equal texts spreads over all shards.  A NULL text is empty, NULL is a
    doc_id like any other, rows that repeat a doc_id share a shard, and other
    columns are ignored.  Only these narrow rows are shuffled, never texts.
    """
    text = whole_text()
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = place(place(rows, tree, "shard", seed), grown(tree), "grown_shard", seed)
    counted = sequence_within(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
    return counted.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("slot") - 1).alias("slot"), "grown_shard")
