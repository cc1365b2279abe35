"""Every view and report on the hand-made seven-order marketplace.

Expected values were worked out by hand from the definitions.  Several sit
on half-cent ties on purpose (93.335, 55.005, 33.005, 104.505).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from marketlens.operators.transforms import build_typed_tables
from marketlens.plans import reports, views
from marketlens.plans.warehouse import Warehouse

from .fixture_rows import staging_frames

N = None


def D(text):
    return None if text is None else Decimal(text)


@pytest.fixture(scope="module")
def staging(spark):
    return staging_frames(spark)


@pytest.fixture(scope="module")
def w(staging) -> Warehouse:
    return Warehouse.from_staging(staging)


def rows(df, *columns):
    return [tuple(r[c] for c in columns) if columns else tuple(r) for r in df.collect()]


def test_typed_customers_collapse_repeats_and_zip_loses_zero(staging):
    typed = build_typed_tables(staging)
    zips = {r["customer_id"]: r["zip_prefix"] for r in typed["dim_customers"].collect()}
    assert zips["c1"] == 1310 and zips["c3"] is None
    assert typed["dim_customers"].count() == 7


def test_reviews_take_independent_maxima(staging):
    typed = build_typed_tables(staging)
    r3 = typed["fact_reviews"].where("review_id = 'r3'").collect()[0]
    assert (r3.order_id, r3.review_score, r3.review_created_date, r3.review_answer_ts) == (
        "o2", 3, dt.date(2018, 1, 19), dt.datetime(2018, 1, 21, 8, 0, 0))
    r1 = typed["fact_reviews"].where("review_id = 'r1'").collect()[0]
    assert r1.review_answer_ts == dt.datetime(2018, 1, 16, 10, 0, 0)


def test_order_revenue(w):
    got = sorted(rows(views.order_revenue(w.orders, w.items), "order_id", "gross_revenue",
                      "items_count"))
    assert got == [("o1", D("165.00"), 2), ("o2", D("44.01"), 1), ("o4", D("230.00"), 2),
                   ("o5", D("33.00"), 1), ("o6", D("22.00"), 1), ("o7", D("66.00"), 1)]


def test_order_payments(w):
    got = sorted(rows(views.order_payments(w.payments)))
    assert got == [("o1", D("165.00"), "voucher", 3, 2), ("o2", D("44.01"), "boleto", 1, 1),
                   ("o3", D("15.00"), "credit_card", 1, 1),
                   ("o4", D("230.00"), "credit_card", 10, 1), ("o5", D("33.00"), N, N, 1),
                   ("o6", D("22.00"), "boleto", 1, 1)]


def test_customer_orders(w):
    got = sorted(rows(views.customer_orders(w.orders, w.customers), "customer_unique_id",
                      "order_id", "order_number"))
    assert got == [("u1", "o1", 1), ("u1", "o2", 2), ("u2", "o3", 1), ("u3", "o4", 1),
                   ("u3", "o5", 2), ("u5", "o7", 1)]


def test_delivery_metrics(w):
    got = sorted(rows(views.delivery_metrics(w.orders), "order_id", "days_purchase_to_delivery",
                      "is_late"))
    assert got == [("o1", 3, 0), ("o2", 8, 1), ("o3", N, N), ("o4", 15, N), ("o5", N, N),
                   ("o6", N, 0), ("o7", 7, 0)]


def test_kpi(w):
    assert rows(views.kpi(w.orders, w.customers, w.items)) == [
        (4, 3, D("505.01"), D("126.25"), D("8.25"), D("33.33"))]


def test_monthly_perf(w):
    got = sorted(rows(views.monthly_perf(w.orders, w.items)))
    assert got == [("2018-01-01", 2, 1, 2, 2, D("209.01"), D("104.51")),
                   ("2018-03-01", 2, 2, 2, 2, D("296.00"), D("148.00")),
                   ("2018-09-01", 1, 1, 1, 0, D("33.00"), D("33.00"))]


def test_category_perf(w):
    got = sorted(rows(views.category_perf(w.items, w.products)))
    assert got == [("Unknown", 2, D("30.00"), D("2.00"), D("32.00")),
                   ("beauty", 2, D("350.00"), D("35.00"), D("385.00")),
                   ("pc_gamer", 3, D("130.00"), D("13.01"), D("143.01"))]


def test_delivery_review(w):
    got = sorted(rows(views.delivery_review(w.orders, w.reviews)))
    assert got == [("o1", 3, 0, 5), ("o2", 8, 1, 3), ("o4", 15, N, N)]


def test_table_row_counts(w):
    assert rows(reports.table_row_counts(w)) == [
        ("customers", 7), ("sellers", 2), ("products", 3), ("orders", 7), ("items", 8),
        ("payments", 7), ("reviews", 6)]


def test_orders_by_status(w):
    assert rows(reports.orders_by_status(w.orders)) == [
        ("delivered", 5), ("canceled", 1), ("shipped", 1)]


def test_monthly_revenue(w):
    revenue = views.order_revenue(w.orders, w.items)
    assert rows(reports.monthly_revenue(revenue)) == [
        ("2018 Jan", D("209.01"), 2), ("2018 Mar", D("296.00"), 2), ("2018 Sep", D("33.00"), 1)]


def test_average_and_median_round_half_cents_up(w):
    revenue = views.order_revenue(w.orders, w.items)
    assert rows(reports.average_order_value(revenue)) == [(D("93.34"),)]
    assert rows(reports.median_order_value(revenue)) == [(D("55.01"),)]


def test_top_categories(w):
    assert rows(reports.top_categories(w.items, w.products)) == [
        ("beauty", D("350.00"), D("35.00"), D("385.00"), 2),
        ("pc_gamer", D("130.00"), D("13.01"), D("143.01"), 3),
        ("Unknown", D("30.00"), D("2.00"), D("32.00"), 2)]


def test_revenue_by_payment_type(w):
    revenue = views.order_revenue(w.orders, w.items)
    got = rows(reports.revenue_by_payment_type(revenue, views.order_payments(w.payments)))
    assert got == [("credit_card", 1, D("230.00"), D("230.00")),
                   ("voucher", 1, D("165.00"), D("165.00")),
                   ("boleto", 2, D("66.01"), D("33.01")), (N, 1, D("33.00"), D("33.00"))]


def test_revenue_growth_mom(w):
    revenue = views.order_revenue(w.orders, w.items)
    assert rows(reports.revenue_growth_mom(revenue)) == [
        ("2018-01-01", D("209.01"), N), ("2018-03-01", D("296.00"), D("41.62"))]


def test_fulfillment_funnel(w):
    assert rows(reports.fulfillment_funnel(w.orders, w.reviews)) == [
        (6, 4, 5, 4, 4, D("66.67"), D("125.00"), D("80.00"), D("75.00"))]


def test_monthly_funnel(w):
    assert rows(reports.monthly_funnel(w.orders, w.reviews)) == [
        ("2018-01-01", "2018 January", 2, 1, 2, 2, 2, D("50.00"), D("200.00"), D("100.00"),
         D("100.00")),
        ("2018-02-01", "2018 February", 1, 0, 0, 0, 1, D("0.00"), N, N, N),
        ("2018-03-01", "2018 March", 2, 2, 2, 2, 1, D("100.00"), D("100.00"), D("100.00"),
         D("50.00")),
        ("2018-09-01", "2018 September", 1, 1, 1, 0, 0, D("100.00"), D("100.00"), D("0.00"), N)]


def test_repeat_customer_rate(w):
    person_orders = views.customer_orders(w.orders, w.customers)
    assert rows(reports.repeat_customer_rate(person_orders)) == [(4, 2, 2, D("50.00"))]


def test_top_customers(w):
    revenue = views.order_revenue(w.orders, w.items)
    assert rows(reports.top_customers(revenue, w.customers)) == [
        ("u3", 2, D("263.00"), D("131.50")), ("u1", 2, D("209.01"), D("104.51")),
        ("u5", 1, D("66.00"), D("66.00")), ("u4", 1, D("22.00"), D("22.00"))]


def test_review_score_by_lateness(w):
    assert rows(reports.review_score_by_lateness(w.orders, w.reviews)) == [
        (N, 1, N), (0, 3, D("3.67")), (1, 1, D("3.00"))]


def test_review_score_by_delivery_time(w):
    assert rows(reports.review_score_by_delivery_time(w.orders, w.reviews)) == [
        ("0-3 days", 2, D("4.50")), ("8-14 days", 1, D("3.00")), ("15+ days", 1, N)]


def test_invariants(w):
    revenue = views.order_revenue(w.orders, w.items)
    total_v1 = revenue.agg({"gross_revenue": "sum"}).first()[0]
    total_v7 = views.category_perf(w.items, w.products).agg({"gross_revenue": "sum"}).first()[0]
    assert total_v1 == total_v7
    funnel = rows(reports.fulfillment_funnel(w.orders, w.reviews))[0]
    monthly = rows(reports.monthly_funnel(w.orders, w.reviews))
    for i in range(5):
        assert sum(m[2 + i] for m in monthly) == funnel[i]
