"""Refreshes against one build from all exports; the faulty rows are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from marketlens.plans import refresh
from marketlens.plans.refresh import refresh_warehouse
from marketlens.plans.warehouse import build_warehouse
from marketlens.schemas import ENFORCEMENT_ORDER, STAGING_SCHEMAS
from marketlens.sources.staging import read_staging
from marketlens.sources.store import TableStore

from .fixture_rows import STAGING_ROWS

FAULTS = {
    # Two rows for c7 take its order o7 with them; c8 comes with its order; c9 never does.
    "stg_customers": [("c7", "u5", "80010", "Curitiba", "PR"), ("c8", "u8", "", "recife", "PE")],
    "stg_sellers": [("s2", "", "Natal", "RN")],
    "stg_orders": [("o8", "c8", "delivered", "2018-05-01 10:00:00", "", "", "", ""),
                   ("o9", "c9", "delivered", "2018-05-01 10:00:00", "", "", "", ""),
                   ("o4", "c4", "shipped", "2018-03-01 00:00:00", "", "", "", "")],
    "stg_order_items": [("o8", "1", "p1", "s1", "", "10.00", "1.00"), ("o8", "2", "p1", "s404", "", "10.00", "1.00"),
                        ("o9", "1", "p1", "s404", "", "1.00", "1.00"), ("o1", "x", "p1", "s1", "", "2.00", "1.00"),
                        ("o1", "x", "p1", "s1", "", "2.00", "1.00"), ("o1", "1", "p1", "s1", "", "12,90", "1.00")],
    "stg_payments": [("", "1", "boleto", "1", "5.00"), ("o8", "1", "boleto", "1", "11.00")],
    "stg_reviews": [("r5", "o8", "4", "", "", "", ""), ("", "o1", "4", "", "", "", ""), ("", "", "5", "", "", "", "")],
}
ROWS = {name: [*STAGING_ROWS[name], *FAULTS.get(name, [])] for name in STAGING_ROWS}


def frames(spark, rows: dict[str, list]) -> dict:
    rows = rows | {"stg_category_translation": ROWS["stg_category_translation"]}
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in STAGING_SCHEMAS.items()}


def contents(store: TableStore) -> dict[str, Counter]:
    names = [*ENFORCEMENT_ORDER, *(f"rejected_{n}" for n in ENFORCEMENT_ORDER)]
    return {name: Counter(map(str, store.read(name).collect())) for name in names}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("built")))
    report = build_warehouse(spark, frames(spark, ROWS), store)
    return contents(store), sorted(map(tuple, report.collect()))


def test_any_cut_into_batches_equals_one_build(spark, tmp_path, built):
    rng = random.Random(5)
    store = TableStore(spark, str(tmp_path))
    batches = [{name: [] for name in ROWS} for _ in range(2)]
    for name, rows in ROWS.items():
        for row in rows:
            rng.choice(batches)[name].append(row)
    for batch in batches:
        report = refresh_warehouse(spark, frames(spark, batch), store)
    assert contents(store) == built[0]
    assert sorted(map(tuple, report.collect())) == built[1]
    folders = {name: store._manifest(name)["locations"] for name in built[0]}
    refresh_warehouse(spark, frames(spark, batches[0]), store)
    assert contents(store) == built[0]
    reduced = ("fact_reviews", "rejected_fact_reviews")
    assert {n: f for n, f in folders.items() if store._manifest(n)["locations"] != f and n not in reduced} == {}


def test_an_export_sent_again_is_not_judged_again(spark, tmp_path, built, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    refresh_warehouse(spark, frames(spark, ROWS), store)

    def judge(*_):
        raise AssertionError("no row is new")

    monkeypatch.setattr(refresh, "annotate_large", judge)
    refresh_warehouse(spark, frames(spark, ROWS), store)
    assert contents(store) == built[0]


def test_children_first(spark, tmp_path, built):
    """Facts arrive before their orders, and orders before their customers, products and sellers."""
    store = TableStore(spark, str(tmp_path))
    for names in (("stg_order_items", "stg_payments", "stg_reviews"), ("stg_orders",),
                  ("stg_customers", "stg_products", "stg_sellers")):
        refresh_warehouse(spark, frames(spark, {n: ROWS[n] for n in names}), store)
    assert contents(store) == built[0]


def test_a_stopped_refresh_is_finished_by_the_next(spark, tmp_path, built, monkeypatch):
    store, whole = TableStore(spark, str(tmp_path)), refresh._refresh_table
    late = {"stg_customers": ROWS["stg_customers"], "stg_orders": ROWS["stg_orders"][4:]}
    early = {name: [row for row in rows if row not in late.get(name, [])] for name, rows in ROWS.items()}
    refresh_warehouse(spark, frames(spark, early), store)

    def stopping(store, name, *rest):
        if name == "fact_order_items":
            raise RuntimeError("stopped")
        whole(store, name, *rest)

    monkeypatch.setattr(refresh, "_refresh_table", stopping)
    with pytest.raises(RuntimeError):
        refresh_warehouse(spark, frames(spark, late), store)
    monkeypatch.undo()
    refresh_warehouse(spark, frames(spark, {}), store)
    assert contents(store) == built[0]


def test_exports_with_all_their_faults(spark, data_dir, tmp_path):
    staging = read_staging(spark, os.path.join(data_dir, "sf0.001"))
    store, full = TableStore(spark, str(tmp_path / "refreshed")), TableStore(spark, str(tmp_path / "built"))
    build_warehouse(spark, staging, full)
    translation = staging.pop("stg_category_translation")
    halves = {name: df.randomSplit([1.0, 1.0], 3) for name, df in staging.items()}
    for half in (0, 1):
        refresh_warehouse(spark, {n: h[half] for n, h in halves.items()} | {"stg_category_translation": translation}, store)
    assert contents(store) == contents(full)
