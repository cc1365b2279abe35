"""Versioned table store: atomic replacement and restart safety."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketlens.plans.maintenance import append_checked_rows, merge_latest
from marketlens.schemas import STAR_SCHEMAS
from marketlens.sources.store import TableStore


def test_replace_and_read_latest(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write("t", spark.range(3))
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    assert store.tables() == ["t"]


def test_uncommitted_files_stay_invisible(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root)
    store.write("t", spark.range(2))
    spark.range(100).write.parquet(f"{root}/t/v-half-written")
    assert store.read("t").count() == 2
    with pytest.raises(FileNotFoundError):
        store.read("missing")


def _files(root: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.startswith("part-")}


def test_hex_ids_take_about_half_their_length(spark):
    root = tempfile.mkdtemp(prefix="store-")
    ids = spark.range(20_000).selectExpr("md5(CAST(id AS string)) AS id", "id % 2 AS part").coalesce(1)
    store = TableStore(spark, root)
    store.write("t", ids)
    store.append("t", ids)
    store.replace("t", ids, [])
    store.write_split(ids, "part", {"0": ("even", ["id"]), "1": ("odd", ["id"])})
    assert sum(map(os.path.getsize, _files(root))) < 4 * 20_000 * 32 * 0.65


def test_append_leaves_stored_files_untouched(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root)
    store.write("t", spark.range(3))
    before = _files(root)
    store.append("t", spark.range(10, 12))
    assert before < _files(root)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 10, 11]


def test_merges_keep_the_greatest_position(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    batch = lambda *rows: spark.createDataFrame(rows, "k string, v string, at int")
    store.write("t", batch(("old", "o", 0), ("a", "o", 0)).drop("at"))
    first, second = batch(("a", "1", 1), ("b", "1", 2)), batch(("a", "2", 3))
    for rows in (first, second, first, first, second, first):
        merge_latest(store, "t", rows, "k", "at")
        assert ("b", "1") in {tuple(r) for r in store.read("t").collect()}
    assert sorted(tuple(r) for r in store.read("t").collect()) == [("a", "2"), ("b", "1"), ("old", "o")]


def test_a_merge_writes_only_folders_with_replaced_rows_anew(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root)
    for at, key in enumerate(("a", "b", "c")):
        merge_latest(store, "t", spark.createDataFrame([(key, at)], "k string, at int"), "k", "at")
    first, second, third = store._manifest("t")["locations"]
    merge_latest(store, "t", spark.createDataFrame([("b", 5), ("d", 5)], "k string, at int"), "k", "at")
    assert store._manifest("t")["locations"][:2] == [first, third]
    assert sorted(r.k for r in store.read("t").collect()) == ["a", "b", "c", "d"]


def test_superseded_rows_are_deleted(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root)
    store.write("t", spark.range(3))
    store.write("t", spark.range(0))
    store.drop_superseded("t")
    assert store.read("t").count() == 0
    assert sum(spark.read.parquet(f).count() for f in _files(root)) == 0


def test_checked_append_rejects_all_rows_of_a_conflicting_key(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    for name in ("dim_products", "dim_sellers", "fact_orders", "fact_order_items"):
        store.write(name, spark.createDataFrame([], STAR_SCHEMAS[name]))
    ids = {"fact_orders": "order_id", "dim_products": "product_id", "dim_sellers": "seller_id"}
    for name, column in ids.items():
        names = [f.name for f in STAR_SCHEMAS[name].fields]
        store.write(name, spark.createDataFrame([tuple("x" if n == column else None for n in names)], STAR_SCHEMAS[name]))
    item = lambda number, price, order="x": (order, number, "x", "x", None, price, "1.00")
    # Made-up items: item 1 comes with a price and without, item 3 twice the same.
    rows = [item(1, "5.00"), item(1, None), item(2, "5.00", "unknown"), item(3, "5.00"), item(3, "5.00")]
    batch = spark.createDataFrame(rows, "order_id string, order_item_id int, product_id string, seller_id string, "
                                        "shipping_limit_ts string, price string, freight_value string")
    assert [r.order_item_id for r in append_checked_rows(store, batch).collect()] == [3]
    reasons = {(r.order_item_id, r.reject_reason) for r in store.read("rejected_append_fact_order_items").collect()}
    assert reasons == {(1, "null"), (1, "conflicting_rows"), (2, "fk:fact_orders")}
    assert append_checked_rows(store, batch).count() == 1
