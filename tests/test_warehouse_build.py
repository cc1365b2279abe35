"""The written warehouse: kept rows, rejected rows with their rule, reruns."""

from __future__ import annotations

import tempfile

from marketlens.plans import publish, stored_views, views
from marketlens.plans.warehouse import Warehouse, build_warehouse
from marketlens.schemas import STAGING_SCHEMAS
from marketlens.sources.store import TableStore

from .fixture_rows import STAGING_ROWS, staging_frames


def _faulty(spark):
    # The hand-made rows plus deliberately broken ones, made up for the test.
    rows = {k: list(v) for k, v in STAGING_ROWS.items()}
    rows["stg_customers"] += [("c8", "u8", "", "recife", "PE"), ("c8", "u8", "", "Recife", "PE")]
    rows["stg_orders"] += [("o8", "c8", "delivered", "2018-05-01 10:00:00", "", "", "", ""),
                           ("o9", "c404", "delivered", "2018-05-01 10:00:00", "", "", "", "")]
    rows["stg_order_items"] += [("o9", "1", "p1", "s1", "", "10.00", "1.00"),
                                ("o1", "3", "p1", "s1", "", "12,90", "1.00")]
    rows["stg_payments"] += [("", "1", "boleto", "1", "5.00")]
    return {name: spark.createDataFrame(rows.get(name, []), schema)
            for name, schema in STAGING_SCHEMAS.items()}


def _rules(store, table):
    return sorted((r[0], r[1]) for r in store.read(f"rejected_{table}").select(
        store.read(f"rejected_{table}").columns[0], "reject_rule").collect())


def test_rejects_carry_their_rule_and_cascade(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="build-"))
    report = {r["table_name"]: (r["rows_written"], r["rows_rejected"])
              for r in build_warehouse(spark, _faulty(spark), store).collect()}
    assert _rules(store, "dim_customers") == [("c8", "duplicate_key"), ("c8", "duplicate_key")]
    assert _rules(store, "fact_orders") == [("o8", "fk:dim_customers"), ("o9", "fk:dim_customers")]
    assert _rules(store, "fact_order_items") == [("o1", "null"), ("o9", "fk:fact_orders")]
    assert _rules(store, "fact_payments") == [(None, "null")]
    assert report["dim_customers"] == (7, 2) and report["fact_order_items"] == (8, 2)
    w = Warehouse.from_store(store)
    assert w.orders.count() == 7


def test_rerun_gives_the_same_tables(spark):
    staging = _faulty(spark)
    store = TableStore(spark, tempfile.mkdtemp(prefix="build-"))
    first = sorted(tuple(r) for r in build_warehouse(spark, staging, store).collect())
    items = sorted(tuple(r) for r in store.read("fact_order_items").collect())
    second = sorted(tuple(r) for r in build_warehouse(spark, staging, store).collect())
    assert first == second
    assert sorted(tuple(r) for r in store.read("fact_order_items").collect()) == items


def test_checked_append_to_payments(spark):
    from decimal import Decimal

    from marketlens.plans.maintenance import append_checked_rows

    store = TableStore(spark, tempfile.mkdtemp(prefix="append-"))
    build_warehouse(spark, _faulty(spark), store)
    # Made-up payment batch: one new, one already stored, one conflicting pair,
    # one exact repeat, one for an unknown order.
    batch = spark.createDataFrame(
        [("o7", 1, "boleto", 1, Decimal("66.00")), ("o7", 1, "boleto", 1, Decimal("66.00")),
         ("o1", 1, "credit_card", 3, Decimal("160.00")),
         ("o4", 2, "voucher", 1, Decimal("1.00")), ("o4", 2, "voucher", 1, Decimal("2.00")),
         ("o404", 1, "boleto", 1, Decimal("9.00"))],
        "order_id string, payment_seq int, payment_type string, installments int, "
        "payment_value decimal(12,2)")
    before = store.read("fact_payments").count()
    after = append_checked_rows(store, batch, table="fact_payments")
    assert after.count() == before + 1
    reasons = sorted((r["order_id"], r["reject_reason"])
                     for r in store.read("rejected_append_fact_payments").collect())
    assert reasons == [("o1", "key_exists"), ("o4", "conflicting_rows"),
                       ("o4", "conflicting_rows"), ("o404", "fk:fact_orders")]


def test_views_show_the_current_tables_in_every_session(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    build_warehouse(spark, {n: df.limit(0) for n, df in staging_frames(spark).items()}, store)
    later = spark.newSession()
    names = stored_views.open_views(later, store.root)
    assert {r["view_name"]: r["row_count"] for r in publish.count_views(later, names).collect()} == {
        name: int(name == "v_kpi") for name in stored_views.STATEMENTS}
    build_warehouse(spark, _faulty(spark), store)
    w = Warehouse.from_store(store)
    expected = {
        "v_order_revenue": views.order_revenue(w.orders, w.items), "v_order_payments": views.order_payments(w.payments),
        "v_customer_orders": views.customer_orders(w.orders, w.customers), "v_delivery_metrics": views.delivery_metrics(w.orders),
        "v_kpi": views.kpi(w.orders, w.customers, w.items), "v_monthly_perf": views.monthly_perf(w.orders, w.items),
        "v_category_perf": views.category_perf(w.items, w.products), "v_delivery_review": views.delivery_review(w.orders, w.reviews)}
    for name in names:
        shown, df = later.sql(f"SELECT * FROM {name}"), expected[name]
        assert [(f.name, f.dataType) for f in shown.schema] == [(f.name, f.dataType) for f in df.schema]
        assert sorted(map(str, shown.collect())) == sorted(map(str, df.collect())) != []


def test_views_join_orders_once_and_shuffle_short_ids(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    build_warehouse(spark, _faulty(spark), store)
    short = Warehouse.from_store(store).with_short_ids().tables()
    for name, df in short.items():
        assert sorted(map(str, spark.table(f"short_{name}").select(df.columns).collect())) == sorted(map(str, df.collect())), name
    for name in ("v_order_revenue", "v_kpi", "v_monthly_perf", "v_delivery_review"):
        plan = spark.table(name)._jdf.queryExecution().optimizedPlan().toString()
        assert len([line for line in plan.splitlines() if "Relation" in line and "purchase_ts" in line]) == 1, name
