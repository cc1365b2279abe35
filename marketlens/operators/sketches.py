"""Approximate answers that stay cheap at any size.

* distinct counts use HyperLogLog sketches, whose per-task parts merge in the
  aggregate's final stage; a sketch keeps a small set as it is, so small
  groups are all but exact;
* quantiles use Spark's mergeable quantile summaries
  (``percentile_approx``), so no global sort is needed and the answer is a
  value present in the data with a bounded rank error;
* heavy sellers are found from a single grouped count, which Spark combines
  map-side, so each task ships at most one row per seller it saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

# Log2 of the registers per distinct-count sketch: a standard error below 0.5%.
DISTINCT_LOG2_REGISTERS = 16
# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_distinct_by(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Estimated number of distinct ``value`` per group, in one pass."""
    sketch = F.hll_sketch_agg(value, DISTINCT_LOG2_REGISTERS)
    return df.groupBy(group).agg(F.hll_sketch_estimate(sketch).alias(name))


def approx_quantiles(df: DataFrame, value: str, quantiles: tuple[float, ...] = QUANTILES,
                     value_type: str = "decimal(22,2)") -> DataFrame:
    """One row per quantile with a data value near that rank (no rows if empty)."""
    found = df.agg(F.percentile_approx(value, list(quantiles), QUANTILE_ACCURACY).alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"),
                         F.col("values").alias("value"))
    return (found.where(F.col("values").isNotNull())
            .select(F.explode(pairs).alias("p"))
            .select(F.col("p.quantile").cast("double").alias("quantile"),
                    F.col("p.value").cast(value_type).alias("value")))


def heavy_hitters(df: DataFrame, key: str, min_share: float, name: str) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    Counts are exact, so every key at or above the share is reported and no
    key below it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # One pass over the rows; the per-key counts are cut from the lineage so
    # the total and the filter read them instead of rescanning the rows.
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).checkpoint(eager=True)
    total = counts.agg(F.sum(name)).first()[0] or 0
    return counts.where(F.col(name) >= F.lit(total * min_share))
