"""Physical plans: no Python in the hot path, no cartesian products, bounded windows."""

from __future__ import annotations

import os
import re

import pytest

from marketlens.operators.enforce import annotate_keys, enforce_keys
from marketlens.operators.transforms import build_typed_tables
from marketlens.plans import insights, reports, views
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import RULES
from marketlens.sources.staging import read_staging


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def w(spark, data_dir):
    return Warehouse.from_staging(read_staging(spark, os.path.join(data_dir, "sf0.001")))


def _frames(w):
    revenue = views.order_revenue(w.orders, w.items)
    return {
        "kpi": views.kpi(w.orders, w.customers, w.items),
        "monthly_perf": views.monthly_perf(w.orders, w.items),
        "category_perf": views.category_perf(w.items, w.products),
        "delivery_review": views.delivery_review(w.orders, w.reviews),
        "monthly_funnel": reports.monthly_funnel(w.orders, w.reviews),
        "top_customers": reports.top_customers(revenue, w.customers),
        "revenue_by_payment_type": reports.revenue_by_payment_type(
            revenue, views.order_payments(w.payments)),
        "review_score_by_delivery_time": reports.review_score_by_delivery_time(w.orders, w.reviews),
        "seller_performance": insights.seller_performance(w.orders, w.items, w.sellers),
        "route_late_rate": insights.route_late_rate(w.orders, w.items, w.sellers, w.customers),
        "payment_reconciliation": insights.payment_reconciliation(w.orders, w.items, w.payments),
    }


def test_no_python_and_no_cartesian_product(w):
    for name, df in _frames(w).items():
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
            assert node not in plan, f"{name} plans a {node}"


def test_windows_over_orders_are_partitioned(w):
    for name, df in _frames(w).items():
        for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", _plan(df)):
            # Partition columns come before sort orders, which say ASC or DESC.
            first = spec.split(",")[0]
            assert not re.search("specifiedwindowframe| ASC| DESC", first), f"{name}: unpartitioned window"


def test_reports_that_need_no_order_numbers_start_no_job(spark, w):
    tracker = spark.sparkContext.statusTracker()
    persons = views.person_orders(w.orders, w.customers)
    before = set(tracker.getJobIdsForGroup())
    reports.repeat_customer_rate(persons)
    insights.cohort_retention(persons)
    insights.customer_lifetime_summary(persons, w.orders, w.items)
    assert set(tracker.getJobIdsForGroup()) == before


def test_key_enforcement_shuffles_once(spark, data_dir):
    typed = build_typed_tables(read_staging(spark, os.path.join(data_dir, "sf0.001")))
    plan = _plan(enforce_keys(typed["dim_sellers"], RULES["dim_sellers"]))
    assert plan.count("Exchange hashpartitioning") == 1


def test_review_scan_reads_only_needed_columns(w):
    plan = _plan(views.delivery_review(w.orders, w.reviews))
    review_scans = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "review_id" in s]
    assert review_scans
    assert all("review_comment_message" not in s for s in review_scans)


def test_repeated_rows_are_combined_before_the_key_shuffle(spark):
    # A made-up seller whose row repeats a million times, next to one with two different rows.
    rows = spark.range(1_000_000).selectExpr("'hot' AS seller_id", "1 AS zip_prefix", "'x' AS city", "'SP' AS state")
    other = spark.createDataFrame([("two", 1, "x", "SP"), ("two", 2, "x", "SP"), ("one", None, None, None)], rows.schema.simpleString()[7:-1].replace(":", " "))
    sellers = rows.unionByName(other)
    kept = enforce_keys(sellers, RULES["dim_sellers"])
    assert {r.seller_id for r in kept.collect()} == {"hot", "one"}
    plan = _plan(kept)
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning")  # below it: it runs first
    labelled = annotate_keys(sellers, RULES["dim_sellers"]).collect()
    assert sorted((r.seller_id, r.reject_rule) for r in labelled) == [
        ("hot", None), ("one", None), ("two", "duplicate_key"), ("two", "duplicate_key")]
