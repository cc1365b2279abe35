"""Plans for large exports give the rows of the plain ones and shuffle less; all rows are made up."""

from __future__ import annotations

from collections import Counter

import pytest

from marketlens.operators.enforce import mark_orphans
from marketlens.plans import publish, reports, views
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import RULES, STAGING_SCHEMAS, STAR_SCHEMAS

from .fixture_rows import STAGING_ROWS


@pytest.fixture(scope="module")
def staging(spark):
    return {name: spark.createDataFrame(STAGING_ROWS[name], schema) for name, schema in STAGING_SCHEMAS.items()}


def test_keys_checked_at_once_keep_the_same_rows(spark, staging):
    checked = ("dim_customers", "fact_orders", "fact_order_items")
    plain, large = Warehouse.from_staging(staging).tables(), Warehouse.from_large_exports(staging, checked).tables()
    for name in checked:
        rows, expected = (Counter(map(tuple, t[name].select(STAR_SCHEMAS[name].fieldNames()).collect())) for t in (large, plain))
        assert rows == expected and rows, name


def test_reports_share_a_stored_revenue(spark, staging, monkeypatch):
    w = Warehouse.from_staging(staging)
    revenue = reports.order_revenue(w.orders, w.items)
    monkeypatch.setattr(reports, "order_revenue", None)
    assert len(reports.all_reports(w, revenue)) == 14


@pytest.mark.parametrize("few", [0, 100])
def test_rows_without_a_parent_get_the_first_missing_one_as_reason(spark, few):
    items = spark.createDataFrame([("o", "p", "s", None), ("x", "p", "x", None), ("o", "p", "x", None), ("x", "x", "x", "null"),
                                   (None, "p", "s", None)], "order_id string, product_id string, seller_id string, reason string")
    parents = {name: spark.createDataFrame([(key,)], f"{column} string") for name, column, key in (
        ("fact_orders", "order_id", "o"), ("dim_products", "product_id", "p"), ("dim_sellers", "seller_id", "s"))}
    marked = mark_orphans(items, items, RULES["fact_order_items"], parents, few, "reason")
    assert Counter(r.reason for r in marked.collect()) == {None: 1, "fk:fact_orders": 2, "fk:dim_sellers": 1, "null": 1}


def test_dashboard_panels_share_the_months_and_shuffle_short_ids(spark, staging, monkeypatch):
    w, runs = Warehouse.from_staging(staging), []
    monkeypatch.setattr(publish, "monthly_perf", lambda *tables: runs.append(views.monthly_perf(*tables)) or runs[-1])
    panels = publish.dashboard_datasets(w)
    monthly = views.monthly_perf(w.orders, w.items)
    expected = {
        "revenue_trend": monthly.select("month", "gross_revenue"), "kpi_tiles": views.kpi(w.orders, w.customers, w.items),
        "delivery_vs_rating": views.delivery_review(w.orders, w.reviews),
        "created_vs_delivered": monthly.select("month", "created_orders", "delivered_orders"),
        "top_categories": views.category_perf(w.items, w.products)}
    for name, df in expected.items():
        assert panels[name].dtypes == df.dtypes
        assert Counter(map(tuple, panels[name].collect())) == Counter(map(tuple, df.collect())) != Counter(), name
    assert dict(runs[0].dtypes)["month"] == "string" and len(runs) == 1
    for name in ("revenue_trend", "created_vs_delivered"):
        plan = panels[name]._jdf.queryExecution().executedPlan().toString()
        assert "ExistingRDD" in plan and "Exchange" not in plan, name
    assert {dict(t.dtypes)["order_id"] for t in (w.with_short_ids().orders, w.with_short_ids().items)} == {"binary"}
