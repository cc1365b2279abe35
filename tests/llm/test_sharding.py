"""The hash tree: shares by weight, and which documents move when weights change."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.llm import sharding
from marketlens.llm.sharding import EIGHT_SHARDS, grown, place

SCHEMA = "doc_id bigint, text string, shard string, _rack int"


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(40_000).withColumnRenamed("id", "doc_id")


def moves(ids, old, new) -> Counter:
    """How many documents go from one shard to another."""
    both = place(place(ids, old, "a"), new, "b").where("a != b")
    return Counter({(r.a, r.b): r["count"] for r in both.groupBy("a", "b").count().collect()})


def test_shares_follow_the_weights(ids):
    tree = (((3, 1), (2,)), ((0, 2),))
    counts = Counter({r.shard: r["count"] for r in place(ids, tree).groupBy("shard").count().collect()})
    assert set(counts) == {0, 1, 2, 4}
    for shard, weight in {0: 3, 1: 1, 2: 2, 4: 2}.items():
        assert counts[shard] == pytest.approx(40_000 * weight / 8, rel=0.05)


def test_a_new_shard_takes_documents_only_into_itself(ids):
    tree = EIGHT_SHARDS
    for shard in (8, 9):
        moved = moves(ids, tree, grown(tree))
        assert {to for _, to in moved} == {shard} and len(moved) == shard
        assert moved.total() == pytest.approx(40_000 / (shard + 1), rel=0.1)
        tree = grown(tree)


def test_other_subtrees_keep_their_documents(ids):
    moved = moves(ids, EIGHT_SHARDS, (((1, 1), (1, 3)), ((1, 1), (1, 1))))
    region, rack = lambda s: s // 4, lambda s: s // 2
    assert moved
    for old, new in moved:
        if region(old) != region(new):
            assert region(new) == 0
        elif rack(old) != rack(new):
            assert rack(new) == 1
        else:
            assert (old, new) == (2, 3)


def test_rows(spark):
    # Made up: a third of the rows are copies of one text.
    rows = [(i, "copy" if i % 3 else f"é {i}", "clash", 1) for i in range(900)]
    rows += [(900, None, None, None), (901, "", "x", 1), (5, "again", "x", 1), (5, "again", "x", 1),
             (None, "no id", None, None), (None, None, None, None), (902, "long " * 100_000, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = sharding.shard_documents(docs.repartition(5)).collect()
    content = lambda text: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in out) == Counter((r[0], *content(r[1])) for r in rows)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in out:
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add((r.shard, r.grown_shard))
        assert r.grown_shard in (r.shard, 8) and r.law == "key"
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    again = sharding.shard_documents(docs.repartition(2, "text")).collect()
    assert sorted(map(str, again)) == sorted(map(str, out))


def test_empty_table(spark):
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
