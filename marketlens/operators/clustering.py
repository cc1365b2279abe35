"""Exact k-means fixed points over standardised features.

Spark ML's ``KMeans`` (k-means|| seeding, distributed Lloyd steps) gives the
starting centres; it stops on a tolerance, so its result need not be a
fixed point.  Lloyd steps are then repeated until every point is as near to
the mean of its own points as to any other mean, up to ``TOLERANCE``.  Each step
is one distributed pass: distances to the k centres are column expressions (the
centres are k small vectors on the driver) and the new centres come from one
grouped average.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

SEGMENT = "segment"
# How much farther, relative to the nearest centre, a point's own centre may be.
TOLERANCE = 1e-7


def standardise(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each column to mean 0 and population standard deviation 1 (constant → 0)."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in columns]).first()
    out = []
    for c in columns:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(c))
    return df.select(*[x for x in df.columns if x not in columns], *out)


def _squared_distance(columns: list[str], centre: list[float]) -> Column:
    return reduce(lambda a, b: a + b,
                  [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
                   for c, v in zip(columns, centre)])


def _assign(df: DataFrame, columns: list[str], centres: list[list[float]]) -> DataFrame:
    distances = [_squared_distance(columns, c) for c in centres]
    best = F.lit(0)
    best_distance = distances[0]
    for i, d in enumerate(distances[1:], start=1):
        better = d < best_distance
        best = F.when(better, F.lit(i)).otherwise(best)
        best_distance = F.when(better, d).otherwise(best_distance)
    return df.withColumn(SEGMENT, best.cast("int"))


def _own_distance(columns: list[str], centres: list[list[float]]) -> Column:
    """Squared distance to the centre of the row's segment."""
    own = F.lit(0.0)
    for i, centre in enumerate(centres):
        own = F.when(F.col(SEGMENT) == i, _squared_distance(columns, centre)).otherwise(own)
    return own


def kmeans_fixed_point(df: DataFrame, columns: list[str], k: int = 5, seed: int = 7) -> DataFrame:
    """``df`` with ``segment`` in 0..k-1 forming a k-means fixed point.

    Segments stay non-empty when at least k distinct points exist: an empty
    segment is re-seeded with the point farthest from its current centre.
    With fewer than two distinct points everything is in segment 0.
    """
    ensure_checkpoint_dir(df.sparkSession)
    points = df.checkpoint(eager=True)
    distinct_points = points.select(*columns).distinct().limit(k).count()
    if distinct_points < 2:
        return points.withColumn(SEGMENT, F.lit(0))
    k = min(k, distinct_points)
    vectors = VectorAssembler(inputCols=columns, outputCol="_features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_features", initMode="k-means||").fit(vectors)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        assigned = _assign(points, columns, centres)
        rows = assigned.groupBy(SEGMENT).agg(*[F.avg(c).alias(c) for c in columns]).collect()
        means = {r[SEGMENT]: [r[c] for c in columns] for r in rows}
        empty = [i for i in range(k) if i not in means]
        if empty:
            seeds = (assigned.orderBy(F.desc(_own_distance(columns, centres))).limit(len(empty))
                     .select(*columns).collect())
            for i, row in zip(empty, seeds):
                means[i] = [float(row[c]) for c in columns]
        centres_of_members = [means[i] for i in range(k)]
        nearest = F.least(*[_squared_distance(columns, c) for c in centres_of_members])
        nearer_elsewhere = _own_distance(columns, centres_of_members) > nearest * (1 + TOLERANCE)
        if not empty and assigned.where(nearer_elsewhere).isEmpty():
            return assigned
        centres = centres_of_members
