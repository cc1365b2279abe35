"""Connected parts of a graph whose links are rows.

Each step replaces links by others that point to smaller nodes, until every node of
a part points straight at its smallest one.  The number of steps grows with the
logarithm of a part's size, not with its length, and nothing passes through the driver
but a count and a checksum per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(links: DataFrame) -> DataFrame:
    """``links`` with ``low``, the smallest node that each node points to."""
    return links.join(links.groupBy("node").agg(F.min("to").alias("low")), "node")


def smallest_connected(links: DataFrame) -> DataFrame:
    """One row (node, low) per linked node but the smallest of its part, which is ``low``.

    ``links`` has two columns of one type, ``a`` and ``b``; direction and repeats
    don't matter, and links from a node to itself are ignored.  Needs a checkpoint folder.
    """
    links = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
             .where("node != to").distinct().checkpoint())
    seen = None
    while (state := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()) != seen:
        seen = state
        # Larger neighbours of a node move to the smallest node around it.
        around = _lowest(links.union(links.select("to", "node")))
        moved = around.where("to > node").select(F.col("to").alias("node"), F.least("node", "low").alias("to")).distinct()
        # Then a node and all that it points to move to the smallest of these.
        pair = F.explode(F.array("node", "to")).alias("node")
        links = _lowest(moved).select(pair, F.col("low").alias("to")).where("node != to").distinct().checkpoint()
    return links.withColumnRenamed("to", "low")
