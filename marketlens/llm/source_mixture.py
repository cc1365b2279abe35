"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target size in words.  Whole epochs of a source come first;
the rest of its target is a sample.  The sample follows Efraimidis and Spirakis:
every document draws an exponential key whose rate is its quality weight, and
the documents with the smallest keys are taken until their sizes fill the rest.

Keys come from a hash of the document, so reruns agree.  The running sizes are
computed over narrow (source, key, size) rows that are range-partitioned, which
splits a hot source over many tasks; only one row per source comes out, and
texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..operators.ordering import running_totals
from ..session import ensure_checkpoint_dir
from .text import WORD, count_matches, whole_text

#: Sources in code point order take these weights in turn.
WEIGHTS = (5, 2, 1)
#: No document is used more often than this.
MAX_EPOCHS = 3
#: The plan, one narrow row per source, is broadcast up to this many sources.
BROADCAST_ROWS = 1_000_000


def quality_weight() -> Column:
    """Between 0 and 1: lower for texts with many symbols per word."""
    text = whole_text()
    return 1 / (1 + count_matches(text, r"[#*$%&|<>]") / F.greatest(count_matches(text, WORD), F.lit(1)))


def sampling_key(weight: Column, seed: int) -> Column:
    """An exponential variate with rate ``weight``, fixed by doc_id, text and ``seed``.

    A weight that is NULL or not positive counts as very small.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    uniform = (bits + 0.5) / float(1 << 53)
    return -F.log(uniform) / F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(1e-9))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Targets share the sum of all sizes by weight.  None is above ``max_epochs``
    times its source's size; what that cuts off goes to the others by weight.
    So a target is the smaller of that limit and ``level`` times the weight,
    with one level for all.  The level follows from the sources in order of
    limit per weight: those before some place are at their limit, and the
    others share what these leave.  The windows run over one row per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    limit = F.col("source_size") * float(max_epochs)
    by_room = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levelled = weighted.withColumn("level", left / F.sum("weight").over(from_here))
    # The first source that its share does not fill to the limit sets the level.
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    return levelled.withColumn("level", F.first(fits, ignorenulls=True).over(everything)).select(
        "source", "source_size", F.least(limit, F.col("level") * F.col("weight")).alias("target"))


def sampling_plan(sized: DataFrame, **mix) -> DataFrame:
    """Per source: target, whole ``epochs`` and the ``cut`` below which keys join the sample.

    ``sized`` has source, key and size.  The document whose middle word lies
    beyond the rest of the target, and all after it, stay out, so the taken
    words miss the target by half a document at most.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (source_targets(sizes, **mix).withColumn("epochs", epochs.cast("int"))
            .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))).checkpoint()
    summed = running_totals(sized.where("size > 0").select("source", "key", "size"), ["key"],
                            {"upto": "size"}, position=None, group_by=["source"])
    rest = broadcast_if_small(plan.select(F.col("source").alias("of"), "rest"), BROADCAST_ROWS)
    cuts = (summed.join(rest, F.col("source").eqNullSafe(F.col("of")))
            .where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
            .groupBy("of").agg(F.max("key").alias("cut")))
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest")


def _sized(docs: DataFrame, seed: int, *keep: str) -> DataFrame:
    return docs.select(*keep, "source", count_matches(whole_text(), WORD).alias("size"),
                       sampling_key(quality_weight(), seed).alias("key"))


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (item, source, key) with their source's plan and ``copies``, how often the mix uses each."""
    named = broadcast_if_small(plan.withColumnRenamed("source", "of").checkpoint(), BROADCAST_ROWS)
    sampled = F.coalesce(F.col("key") <= F.col("cut"), F.lit(False)).cast("int")
    return rows.join(named, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "copies", F.col("epochs") + sampled)


def mixture(docs: DataFrame, seed: int = 1, **mix) -> DataFrame:
    """How many words the mix takes from each document.

    Returns doc_id, size, source_size, target (of the source) and taken, one
    row per row of ``docs``.  A NULL text has size 0, and a NULL source is a
    source of its own.  Rows that repeat doc_id and text share a key, so the
    sample has all of them or none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = _sized(docs, seed, "doc_id").checkpoint()
    return _with_copies(sized, sampling_plan(sized, **mix)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 1, **mix) -> DataFrame:
    """The documents of the mix with their columns, each as often as the mix uses it."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("doc"), "source",
                       sampling_key(quality_weight(), seed).alias("key"))
    copied = _with_copies(rows, sampling_plan(_sized(docs, seed).checkpoint(), **mix))
    return copied.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")
