"""Skew-safe ordinal operators against brute force, with a hot group."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators.ordering import order_statistics, running_totals, sequence_within


def _rows(n_hot=3000, n_cold=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n_hot):
        rows.append(("hot", rnd.randint(0, 50), f"id{i:06d}", Decimal(rnd.randint(0, 999)) / 100))
    for i in range(n_cold):
        rows.append((f"g{rnd.randint(0, 60)}", rnd.randint(0, 50), f"c{i:06d}",
                     Decimal(rnd.randint(0, 999)) / 100))
    rows.append((None, 1, "null-group", Decimal("1.00")))
    return rows


def test_sequence_within_matches_sorted_numbering(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, t int, id string, v decimal(10,2)").repartition(7)
    got = {r["id"]: r["seq"] for r in sequence_within(df, ["g"], ["t", "id"]).collect()}
    expected = {}
    groups = {}
    for g, t, i, _ in rows:
        groups.setdefault(g, []).append((t, i))
    for members in groups.values():
        for n, (_, i) in enumerate(sorted(members), start=1):
            expected[i] = n
    assert got == expected


def test_running_totals_global_order(spark):
    rows = _rows(800, 200)
    df = spark.createDataFrame(rows, "g string, t int, id string, v decimal(10,2)")
    out = running_totals(df, [F.col("v").desc(), F.col("id").asc()], {"cum": "v"}, "rank")
    got = {r["id"]: (r["rank"], r["cum"]) for r in out.collect()}
    ordered = sorted(rows, key=lambda r: (-r[3], r[2]))
    total = Decimal(0)
    for n, r in enumerate(ordered, start=1):
        total += r[3]
        assert got[r[2]] == (n, total)


def test_order_statistics_with_repeats(spark):
    values = [5] * 50 + [1, 2, 3] + [9] * 10
    df = spark.createDataFrame([(v,) for v in values], "x int")
    ranks = [1, 2, 3, 4, 53, 54, 63]
    found = order_statistics(df, "x", ranks)
    ordered = sorted(values)
    assert found == {k: ordered[k - 1] for k in ranks}
    assert order_statistics(df, "x", [64]) == {}


def test_hot_group_split_across_partitions(spark):
    rows = _rows(n_hot=5000, n_cold=300, seed=9)
    df = spark.createDataFrame(rows, "g string, t int, id string, v decimal(10,2)").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = sequence_within(df, ["g"], ["t", "id"])
        got = {r["id"]: r["seq"] for r in numbered.collect()}
        cum = running_totals(df, [F.col("v").asc(), F.col("id").asc()], {"cum": "v"}, "rank",
                             group_by=["g"])
        got_cum = {r["id"]: (r["rank"], r["cum"]) for r in cum.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = {}
    for g, t, i, v in rows:
        groups.setdefault(g, []).append((t, i, v))
    for members in groups.values():
        for n, (_, i, _) in enumerate(sorted(members), start=1):
            assert got[i] == n
        total = Decimal(0)
        for n, (_, i, v) in enumerate(sorted(members, key=lambda m: (m[2], m[1])), start=1):
            total += v
            assert got_cum[i] == (n, total)
