"""Edge cases on small made-up tables: empty input, boundaries, ties, zero months."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.plans import reports, views
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import STAGING_SCHEMAS

from .fixture_rows import STAGING_ROWS


def _warehouse(spark, rows: dict) -> Warehouse:
    frames = {name: spark.createDataFrame(rows.get(name, []), schema)
              for name, schema in STAGING_SCHEMAS.items()}
    return Warehouse.from_staging(frames)


def test_empty_tables_give_one_row_tiles(spark):
    w = _warehouse(spark, {})
    revenue = views.order_revenue(w.orders, w.items)
    assert [tuple(r) for r in views.kpi(w.orders, w.customers, w.items).collect()] == [
        (0, 0, None, None, None, None)]
    assert [tuple(r) for r in reports.fulfillment_funnel(w.orders, w.reviews).collect()] == [
        (0, None, None, None, None, None, None, None, None)]
    assert reports.median_order_value(revenue).collect()[0][0] is None
    assert reports.average_order_value(revenue).collect()[0][0] is None
    assert [tuple(r) for r in reports.repeat_customer_rate(
        views.customer_orders(w.orders, w.customers)).collect()] == [(0, 0, 0, None)]
    assert reports.monthly_revenue(revenue).count() == 0


def _orders_with(spark, purchase: str, delivered: str, estimate: str):
    # Made-up single order with one item and one review.
    rows = {
        "stg_customers": [("c1", "u1", "", "", "")],
        "stg_sellers": [("s1", "", "", "")],
        "stg_products": [("p1", "", "", "", "", "", "", "", "")],
        "stg_orders": [("o1", "c1", "delivered", purchase, "", "", delivered, estimate)],
        "stg_order_items": [("o1", "1", "p1", "s1", "", "10.00", "1.00")],
        "stg_reviews": [("r1", "o1", "4", "", "", "", "")],
    }
    return _warehouse(spark, rows)


@pytest.mark.parametrize("delivered, bucket, days", [
    ("2018-01-15 10:00:00", "8-14 days", 14),
    ("2018-01-15 09:59:59", "8-14 days", 13),
    ("2018-01-16 10:00:00", "15+ days", 15),
    ("2017-12-30 10:00:00", "0-3 days", -2),
])
def test_delivery_buckets_at_the_edges(spark, delivered, bucket, days):
    w = _orders_with(spark, "2018-01-01 10:00:00", delivered, "2018-02-01 00:00:00")
    metrics = views.delivery_metrics(w.orders).collect()[0]
    assert metrics["days_purchase_to_delivery"] == days
    got = reports.review_score_by_delivery_time(w.orders, w.reviews).collect()
    assert [(r[0], r[1]) for r in got] == [(bucket, 1)]


def test_delivery_on_the_estimated_day_is_on_time(spark):
    w = _orders_with(spark, "2018-01-01 10:00:00", "2018-01-20 23:59:59", "2018-01-20 00:00:00")
    assert views.delivery_metrics(w.orders).collect()[0]["is_late"] == 0


def test_top_k_ties_break_on_the_name(spark):
    rows = {k: list(v) for k, v in STAGING_ROWS.items()}
    rows["stg_category_translation"] = []
    rows["stg_products"] = [("p1", "b", "", "", "", "", "", "", ""),
                            ("p2", "a", "", "", "", "", "", "", ""),
                            ("p3", "c", "", "", "", "", "", "", "")]
    rows["stg_order_items"] = [("o1", "1", "p1", "s1", "", "10.00", "0.00"),
                               ("o2", "1", "p2", "s1", "", "10.00", "0.00"),
                               ("o4", "1", "p3", "s1", "", "5.00", "0.00")]
    w = _warehouse(spark, rows)
    got = [r["category"] for r in reports.top_categories(w.items, w.products, n=2).collect()]
    assert got == ["a", "b"]


def test_growth_after_a_zero_month_is_null(spark):
    rows = {k: list(v) for k, v in STAGING_ROWS.items()}
    rows["stg_order_items"] = [("o1", "1", "p1", "s1", "", "0.00", "0.00"),
                               ("o4", "1", "p1", "s1", "", "50.00", "0.00")]
    w = _warehouse(spark, rows)
    got = [tuple(r) for r in reports.revenue_growth_mom(
        views.order_revenue(w.orders, w.items)).collect()]
    assert got == [("2018-01-01", Decimal("0.00"), None), ("2018-03-01", Decimal("50.00"), None)]


def test_midnight_in_a_clock_change_hour_keeps_its_day(spark):
    w = _orders_with(spark, "2017-10-15 00:30:00", "2017-10-16 00:30:00", "2017-10-20 00:00:00")
    revenue = views.order_revenue(w.orders, w.items).collect()[0]
    assert revenue["purchase_date"] == dt.date(2017, 10, 15)
    assert revenue["purchase_month"] == "2017-10-01"
    assert views.delivery_metrics(w.orders).collect()[0]["days_purchase_to_delivery"] == 1
