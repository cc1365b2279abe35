"""Exact ordinal operators that stay distributed when keys are skewed.

A window such as ``row_number() OVER (PARTITION BY person ORDER BY ts)``
sends every row of one person to one task, and a window without
``PARTITION BY`` sends the whole table to one task.  When one person (or
the whole table) holds a large share of the rows, that task becomes the
job.  ``sequence_within`` and ``running_totals`` compute the same exact
values with every task bounded:

1. range-partition the rows on (group, order) columns; Spark samples the
   key distribution, so a hot group is cut across several partitions;
2. sort inside each partition, tag each row with its partition and
   position, and cut the lineage with a reliable checkpoint so the
   partitioning is fixed;
3. number the rows and accumulate sums inside each (partition, group);
4. a group can only continue across a partition boundary as the first or
   last group of a partition, so per partition at most two groups need an
   offset from earlier partitions.  Those offsets come from a summary with
   at most 2 × partitions rows, which is broadcast back (its size is bounded
   by the partition count, not by the data).

``order_statistics`` gives exact k-th smallest values: rows are first
counted per distinct value (combined map-side, so a hot value costs one
row per task), then cumulated over the sorted distinct values.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_PART = "_range_part"
_POS = "_range_pos"
_LOCAL_SEQ = "_local_seq"
_OFFSET_SEQ = "_offset_seq"


def _sort_exprs(order_by: list[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order_by]


def _ranged(df: DataFrame, group_by: list[str], order_by: list[Column]) -> DataFrame:
    """Rows range-partitioned and sorted on (group, order), tagged and checkpointed.

    ``_range_part`` is the partition and ``_range_pos`` increases with the
    sort order inside it, so a partition's first and last rows are found by
    an aggregate on two numbers.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [*[F.col(g).asc_nulls_first() for g in group_by], *order_by]
    ranged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    return ranged.checkpoint(eager=True)


def _match(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(and_, [left[c].eqNullSafe(right[c]) for c in columns])


def _segmented(df: DataFrame, group_by: list[str], order_by: list[Column | str],
               sums: dict[str, Column | str], seq_name: str | None) -> DataFrame:
    order = _sort_exprs(order_by)
    ranged = _ranged(df, group_by, order)
    local_window = Window.partitionBy(_PART, *group_by).orderBy(*order)
    running = local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn(_LOCAL_SEQ, F.row_number().over(local_window).cast("bigint"))
    for name, value in sums.items():
        value = F.col(value) if isinstance(value, str) else value
        local = local.withColumn(f"_local_{name}", F.sum(value).over(running))

    # Groups at the edges of each partition: the only ones that can span partitions.
    # They sit in each partition's first and last row (at most 2 per partition).
    edges = ranged.groupBy(_PART).agg(F.min(_POS).alias("_lo"), F.max(_POS).alias("_hi"))
    if group_by:
        edge_positions = edges.select(_PART, F.explode(F.array("_lo", "_hi")).alias(_POS))
        edge_keys = (ranged.join(F.broadcast(edge_positions), [_PART, _POS], "left_semi")
                     .select(_PART, *group_by).distinct())
    else:
        edge_keys = edges.select(_PART)
    keys = [_PART, *group_by]
    edge_rows = ranged.join(F.broadcast(edge_keys), _match(ranged, edge_keys, keys), "left_semi")
    segment_aggs = [F.count(F.lit(1)).alias("_seg_n")]
    for name, value in sums.items():
        value = F.col(value) if isinstance(value, str) else value
        segment_aggs.append(F.sum(value).alias(f"_seg_{name}"))
    segments = edge_rows.groupBy(*keys).agg(*segment_aggs)
    before = Window.partitionBy(*group_by).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = segments.select(
        *keys,
        F.coalesce(F.sum("_seg_n").over(before), F.lit(0)).alias(_OFFSET_SEQ),
        *[F.sum(f"_seg_{name}").over(before).alias(f"_offset_{name}") for name in sums],
    )
    offsets = offsets.select(*[F.col(c).alias(f"_o{c}") if c in keys else F.col(c)
                               for c in offsets.columns])
    cond = reduce(and_, [local[c].eqNullSafe(offsets[f"_o{c}"]) for c in keys])
    joined = local.join(F.broadcast(offsets), cond, "left")

    out = joined
    if seq_name:
        out = out.withColumn(seq_name, F.col(_LOCAL_SEQ) + F.coalesce(F.col(_OFFSET_SEQ), F.lit(0)))
    for name in sums:
        local_sum = F.col(f"_local_{name}")
        offset = F.col(f"_offset_{name}")
        out = out.withColumn(name, F.when(offset.isNull(), local_sum).otherwise(local_sum + offset))
    return out.select(*df.columns, *([seq_name] if seq_name else []), *sums.keys())


def sequence_within(df: DataFrame, group_by: list[str], order_by: list[Column | str],
                    name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group.

    ``order_by`` must order the rows of a group totally (end it with a
    unique column) for the numbering to be deterministic.
    """
    return _segmented(df, group_by, order_by, {}, name)


def running_totals(df: DataFrame, order_by: list[Column | str],
                   sums: dict[str, Column | str], position: str | None = "position",
                   group_by: list[str] | None = None) -> DataFrame:
    """Add inclusive running sums (and a 1-based position) in a total order.

    With ``group_by`` the sums restart for every group.
    """
    return _segmented(df, list(group_by or []), order_by, sums, position)


def value_counts_cumulative(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` with ``rows`` and ``rows_upto``.

    ``rows_upto`` is the number of rows whose value is less than or equal
    to the value.  Counting per value first collapses hot values.
    """
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))
    return running_totals(counts, [F.col(column).asc()], {"rows_upto": "rows"}, position=None)


def median_row(df: DataFrame, column: str) -> DataFrame:
    """One row with ``low`` and ``high``: the values at ranks floor((n+1)/2), floor((n+2)/2).

    ``n`` (non-NULL values) is read from the checkpointed cumulative counts,
    so the source is scanned once.
    """
    cumulative = value_counts_cumulative(df, column)
    n = cumulative.agg(F.max("rows_upto")).first()[0] or 0
    low, high = (n + 1) // 2, (n + 2) // 2
    return cumulative.agg(F.max(F.when(_at_rank(low), F.col(column))).alias("low"),
                          F.max(F.when(_at_rank(high), F.col(column))).alias("high"))


def _at_rank(k: int) -> Column:
    """True on the distinct value whose cumulative count covers rank ``k``."""
    return (F.col("rows_upto") - F.col("rows") < k) & (F.col("rows_upto") >= k)


def order_statistics(df: DataFrame, column: str, ranks: list[int]) -> dict[int, object]:
    """Exact k-th smallest non-NULL values of ``column`` for each k in ``ranks``.

    Ranks count repeated values each time (1 = smallest).  Only one value
    per requested rank reaches the driver.
    """
    wanted = sorted({int(k) for k in ranks if k >= 1})
    if not wanted:
        return {}
    cumulative = value_counts_cumulative(df, column)
    hit = reduce(lambda a, b: a | b,
                 [(F.col("rows_upto") - F.col("rows") < k) & (F.col("rows_upto") >= k)
                  for k in wanted])
    found = cumulative.where(hit).select(column, "rows", "rows_upto").collect()
    result: dict[int, object] = {}
    for row in found:
        low, high = row["rows_upto"] - row["rows"], row["rows_upto"]
        for k in wanted:
            if low < k <= high:
                result[k] = row[column]
    return result
