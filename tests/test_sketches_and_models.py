"""Approximate answers against exact counts, k-means fixed points, model quality."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators.clustering import kmeans_fixed_point, standardise
from marketlens.operators.sketches import approx_distinct_by, approx_quantiles, heavy_hitters
from marketlens.plans import late_delivery


def test_distinct_counts_within_five_percent(spark):
    rows = [(g, f"v{i % (g * 700 + 3)}") for g in range(1, 25) for i in range(g * 900)]
    df = spark.createDataFrame(rows, "g int, v string")
    got = {r["g"]: r["n"] for r in approx_distinct_by(df, "g", "v", "n").collect()}
    exact = {r["g"]: r["n"] for r in df.groupBy("g").agg(F.count_distinct("v").alias("n")).collect()}
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n
        if n < 4000:
            assert got[g] == n


def test_quantiles_are_data_values_with_small_rank_error(spark):
    values = [i % 997 for i in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    out = approx_quantiles(df, "x", value_type="int").collect()
    ordered = sorted(values)
    n = len(values)
    for q, v in out:
        target = math.ceil(q * n)
        lo, hi = ordered.index(v) + 1, n - ordered[::-1].index(v)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    assert approx_quantiles(df.where("x < 0"), "x").count() == 0


def test_heavy_hitters_exact_threshold(spark):
    rows = [("big",)] * 500 + [("mid",)] * 20 + [(f"s{i}",) for i in range(480)]
    df = spark.createDataFrame(rows, "k string")
    got = {r["k"]: r["n"] for r in heavy_hitters(df, "k", 0.01, "n").collect()}
    assert got == {"big": 500, "mid": 20}


def test_kmeans_fixed_point(spark):
    rows = [(f"p{i}", float(i % 7), float((i * 3) % 11), float(i % 5) * 10) for i in range(400)]
    df = standardise(spark.createDataFrame(rows, "id string, a double, b double, c double"),
                     ["a", "b", "c"])
    out = kmeans_fixed_point(df, ["a", "b", "c"], k=5).collect()
    members = {}
    for r in out:
        members.setdefault(r["segment"], []).append((r["a"], r["b"], r["c"]))
    assert sorted(members) == [0, 1, 2, 3, 4]
    centres = {s: tuple(sum(p[i] for p in pts) / len(pts) for i in range(3))
               for s, pts in members.items()}
    for r in out:
        point = (r["a"], r["b"], r["c"])
        dist = {s: sum((point[i] - c[i]) ** 2 for i in range(3)) for s, c in centres.items()}
        assert dist[r["segment"]] <= min(dist.values()) * (1 + 1e-6) + 1e-12


def test_kmeans_of_equal_points_is_one_segment(spark):
    same = spark.createDataFrame([("a", 0.0), ("b", 0.0)], "id string, x double")
    for points in (same, same.limit(0)):
        assert {r["segment"] for r in kmeans_fixed_point(points, ["x"]).collect()} <= {0}


def test_rfm_segments_cover_every_person(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    segments = jobs.rfm_kmeans_segments(spark, folder)
    persons = jobs.rfm_scores(spark, folder)
    assert segments.count() == persons.count()
    assert len(Counter(r["segment"] for r in segments.collect())) == 5


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_late_delivery_model_holdout_auc(spark, data_dir, folder):
    staging_dir = os.path.join(data_dir, folder)
    scores = jobs.late_delivery_model(spark, staging_dir)
    probabilities = [r["late_probability"] for r in scores.collect()]
    assert all(0.0 <= p <= 1.0 for p in probabilities)
    assert late_delivery.holdout_auc(jobs.warehouse(spark, staging_dir), scores) >= 0.75


def test_every_open_order_is_scored_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    scores = jobs.late_delivery_scoring(spark, folder).collect()
    is_open = ("delivered_ts IS NULL AND estimated_delivery_date IS NOT NULL "
               "AND order_status NOT IN ('canceled', 'unavailable')")
    expected = [r["order_id"] for r in jobs.warehouse(spark, folder).orders.where(is_open).collect()]
    assert expected and sorted(r["order_id"] for r in scores) == sorted(expected)
    assert all(0.0 <= r["late_probability"] <= 1.0 for r in scores)
