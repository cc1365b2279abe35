"""Drill-down analytics over the star schema: cohorts, RFM, sellers, routes.

All of them are grouped aggregates over the kept tables.  Where a result
needs an ordering over a large set (seller concentration, RFM quintiles)
the exact distributed operators of ``operators.ordering`` are used, never
a window over the whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import (day_span, month_key, months_between_keys,
                                  whole_days, whole_hours)
from ..functions.measures import count_where, mean2, money2, pct2, ratio2
from ..operators.ordering import order_statistics, running_totals
from ..session import ensure_checkpoint_dir
from .views import category_items, delivery_metrics, order_payments, order_revenue


def cohort_retention(person_orders: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active in each later month.

    Orders are first reduced to distinct (person, month) pairs, so the
    per-person window that finds the cohort month sees at most one row per
    month even for a person with very many orders.
    """
    active = (person_orders.select("customer_unique_id", month_key("purchase_ts").alias("month"))
              .distinct())
    cohort = F.min("month").over(Window.partitionBy("customer_unique_id"))
    offsets = (active.withColumn("cohort_month", cohort)
               .withColumn("month_offset", months_between_keys("cohort_month", "month")))
    counts = offsets.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    # Everyone is active in their cohort month, so offset 0 counts the cohort.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "month_offset", "cohort_size", "active_customers",
        pct2(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"))


def _quintile_score(value: F.Column, thresholds: list, larger_is_better: bool) -> F.Column:
    """1 + number of thresholds passed (each threshold is an exact order statistic)."""
    passed = [F.when(value > t if larger_is_better else value < t, 1).otherwise(0)
              for t in thresholds if t is not None]
    return (F.lit(1) + sum(passed, F.lit(0))).cast("int")


def rfm_scores(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per person with exact 1-5 scores.

    A score is 1 + floor(5 × (persons strictly worse) / N).  It only changes
    where the count of worse persons crosses a multiple of N/5, so each
    score is fixed by four exact order statistics of its measure, which are
    found without sorting the persons (``order_statistics``).
    """
    revenue = (order_revenue(orders, items).where(F.col("purchase_ts").isNotNull())
               .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner"))
    ensure_checkpoint_dir(orders.sparkSession)
    # One row per person, computed once and reused by every statistic below.
    # Revenue rows are one per order, so the row count is the order count.
    per_person = revenue.groupBy("customer_unique_id").agg(
        F.max("purchase_date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        money2(F.sum("gross_revenue")).alias("monetary")).checkpoint(eager=True)
    summary = per_person.agg(F.max("last_date").alias("latest"),
                             F.count(F.lit(1)).alias("persons")).first()
    latest, persons = summary["latest"], summary["persons"]
    if latest is None or persons == 0:
        as_of = F.lit(None).cast("date")
    else:
        as_of = F.date_add(F.lit(latest), 1)
    values = per_person.select(
        "customer_unique_id",
        day_span(F.col("last_date"), as_of).cast("int").alias("recency_days"),
        "frequency", "monetary")
    ranks = [math.ceil(j * persons / 5) for j in range(1, 5)] if persons else []
    scores = {}
    for measure in ("recency_days", "frequency", "monetary"):
        if measure == "recency_days":
            wanted = [persons + 1 - t for t in ranks]
        else:
            wanted = ranks
        found = order_statistics(values, measure, wanted)
        scores[measure] = [found.get(k) for k in wanted]
    r = _quintile_score(F.col("recency_days"), scores["recency_days"], larger_is_better=False)
    f = _quintile_score(F.col("frequency"), scores["frequency"], larger_is_better=True)
    m = _quintile_score(F.col("monetary"), scores["monetary"], larger_is_better=True)
    return values.select(
        "customer_unique_id", "recency_days", "frequency", "monetary",
        r.alias("r_score"), f.alias("f_score"), m.alias("m_score"),
    ).withColumn("rfm_cell", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                      F.col("m_score").cast("string")))


def _seller_orders(items: DataFrame) -> DataFrame:
    """Distinct (seller, order) pairs with the seller's items and revenue in the order."""
    return items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("price") + F.col("freight_value")).alias("gross"))


def seller_performance(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: orders, items, revenue, delivery time and late-delivery rate."""
    pairs = _seller_orders(items).join(delivery_metrics(orders), "order_id", "inner")
    per_seller = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").alias("items"),
        money2(F.sum("gross")).alias("gross_revenue"),
        count_where(F.col("delivered_ts").isNotNull()).alias("delivered_orders"),
        mean2(F.col("days_purchase_to_delivery")).alias("avg_delivery_days"),
        pct2(F.sum("is_late"), F.count("is_late")).alias("late_rate_pct"))
    return per_seller.join(sellers.select("seller_id", F.col("state").alias("seller_state")),
                           "seller_id", "inner").select(
        "seller_id", "seller_state", "orders", "items", "gross_revenue", "delivered_orders",
        "avg_delivery_days", "late_rate_pct")


def route_late_rate(orders: DataFrame, items: DataFrame, sellers: DataFrame,
                    customers: DataFrame) -> DataFrame:
    """Late rate and delivery days per (seller state, customer state) pair."""
    seller_states = (items.select("order_id", "seller_id").distinct()
                     .join(sellers.select("seller_id", F.col("state").alias("seller_state")),
                           "seller_id", "inner")
                     .select("order_id", "seller_state").distinct())
    order_side = (orders.select("order_id", "customer_id", "purchase_ts", "delivered_ts",
                                "estimated_delivery_date")
                  .join(customers.select("customer_id", F.col("state").alias("customer_state")),
                        "customer_id", "inner"))
    routes = seller_states.join(order_side, "order_id", "inner").select(
        "seller_state", "customer_state",
        whole_days("purchase_ts", "delivered_ts").alias("days"),
        (F.to_date("delivered_ts") > F.col("estimated_delivery_date")).cast("int").alias("is_late"))
    return routes.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(F.col("is_late") == 1).alias("late_orders"),
        pct2(F.sum("is_late"), F.count("is_late")).alias("late_rate_pct"),
        mean2(F.col("days")).alias("avg_delivery_days"))


def customer_state_revenue(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, buyers, revenue and order value per customer state."""
    joined = order_revenue(orders, items).join(
        customers.select("customer_id", "customer_unique_id", "state"), "customer_id", "inner")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
        money2(F.sum("gross_revenue")).alias("gross_revenue"),
        mean2(F.col("gross_revenue")).alias("avg_order_value"))


def category_monthly_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and orders per (purchase month, category)."""
    months = (orders.where(F.col("purchase_ts").isNotNull())
              .select("order_id", month_key("purchase_ts").alias("month")))
    rows = category_items(items, products).join(months, "order_id", "inner")
    return rows.groupBy("month", "category").agg(
        F.count_distinct("order_id").alias("orders"),
        money2(F.sum(F.col("price") + F.col("freight_value"))).alias("gross_revenue"))


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from item price plus freight, or lack either."""
    revenue = order_revenue(orders, items).select("order_id", "gross_revenue")
    paid = order_payments(payments).select("order_id", "paid_value")
    both = revenue.join(paid, "order_id", "full_outer")
    difference = F.col("paid_value") - F.col("gross_revenue")
    return (both.select("order_id", money2(F.col("gross_revenue")).alias("gross_revenue"),
                        money2(F.col("paid_value")).alias("paid_value"),
                        difference.cast("decimal(23,2)").alias("difference"))
            .where(F.col("difference").isNull() | (F.col("difference") != 0)))


def payment_installment_mix(payments: DataFrame) -> DataFrame:
    """Payments, orders and value per (type, installments) with each share of all value.

    The share's denominator is summed over the grouped rows, which are few.
    """
    grouped = payments.groupBy("payment_type", "installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("value"))
    total = F.sum("value").over(Window.partitionBy())
    return grouped.select("payment_type", "installments", "payments", "orders",
                          money2(F.col("value")).alias("payment_value"),
                          pct2(F.col("value"), total).alias("value_share_pct"))


def monthly_delivery_performance(orders: DataFrame) -> DataFrame:
    """Per purchase month: deliveries, delivery days, days ahead of estimate, late rate."""
    delivered = (delivery_metrics(orders)
                 .where(F.col("purchase_ts").isNotNull() & F.col("delivered_ts").isNotNull())
                 .withColumn("days_early",
                             day_span(F.to_date("delivered_ts"), F.col("estimated_delivery_date"))))
    return delivered.groupBy(month_key("purchase_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        mean2(F.col("days_purchase_to_delivery")).alias("avg_delivery_days"),
        mean2(F.col("days_early")).alias("avg_days_before_estimate"),
        pct2(F.sum("is_late"), F.count("is_late")).alias("late_rate_pct"))


def customer_lifetime_summary(person_orders: DataFrame, orders: DataFrame,
                              items: DataFrame) -> DataFrame:
    """Per person: first and last purchase, orders, orders with items and revenue."""
    revenue = order_revenue(orders, items).select("order_id", "gross_revenue")
    rows = person_orders.join(revenue, "order_id", "left")
    summary = rows.groupBy("customer_unique_id").agg(
        F.min("purchase_ts").alias("first_purchase_ts"),
        F.max("purchase_ts").alias("last_purchase_ts"),
        F.count(F.lit(1)).alias("orders"),
        F.count("gross_revenue").alias("orders_with_items"),
        F.sum("gross_revenue").alias("gross"))
    return summary.select(
        "customer_unique_id", "first_purchase_ts", "last_purchase_ts", "orders",
        "orders_with_items",
        money2(F.coalesce(F.col("gross"), F.lit(0))).alias("gross_revenue"),
        whole_days("first_purchase_ts", "last_purchase_ts").alias("active_days"))


def repeat_purchase_interval(person_orders: DataFrame) -> DataFrame:
    """Days from each repeat order back to the same person's previous order.

    The previous order is found by an equi-join on (person, number - 1),
    a unique key, so a person with many orders spreads over many tasks.
    """
    current = person_orders.where(F.col("order_number") >= 2)
    previous = person_orders.select(
        "customer_unique_id", (F.col("order_number") + 1).alias("order_number"),
        F.col("order_id").alias("previous_order_id"),
        F.col("purchase_ts").alias("previous_ts"))
    return current.join(previous, ["customer_unique_id", "order_number"], "inner").select(
        "order_id", "customer_unique_id", "order_number", "previous_order_id",
        whole_days("previous_ts", "purchase_ts").alias("days_since_previous"))


def review_answer_lag(reviews: DataFrame) -> DataFrame:
    """Whole hours from a review's creation day to its answer, per score."""
    answered = (reviews.where(F.col("review_created_date").isNotNull()
                              & F.col("review_answer_ts").isNotNull())
                .withColumn("lag_hours", whole_hours(
                    F.col("review_created_date").cast("timestamp_ntz"), F.col("review_answer_ts"))))
    return answered.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        mean2(F.col("lag_hours")).alias("avg_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"))


def daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, items and gross revenue per wall-clock purchase day."""
    return (order_revenue(orders, items).where(F.col("purchase_date").isNotNull())
            .groupBy("purchase_date").agg(
                F.count(F.lit(1)).alias("orders"),
                F.sum("items_count").alias("items"),
                money2(F.sum("gross_revenue")).alias("gross_revenue")))


def seller_revenue_concentration(items: DataFrame) -> DataFrame:
    """Sellers ranked by revenue with the cumulative share of all revenue.

    Ranks and running sums come from ``running_totals`` (range-partitioned,
    exact), not from a window over all sellers in one task.
    """
    ensure_checkpoint_dir(items.sparkSession)
    per_seller = items.groupBy("seller_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("gross")).checkpoint(eager=True)
    total = per_seller.agg(F.sum("gross")).first()[0]
    ranked = running_totals(per_seller, [F.col("gross").desc(), F.col("seller_id").asc()],
                            {"cumulative": "gross"}, position="seller_rank")
    share = pct2(F.col("cumulative"), F.lit(total).cast("decimal(38,2)")) if total is not None \
        else F.lit(None).cast("decimal(22,2)")
    return ranked.select("seller_id", "seller_rank", money2(F.col("gross")).alias("gross_revenue"),
                         share.alias("cumulative_share_pct"))


def product_category_sizes(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: products sold, units, mean weight, mean freight and freight share."""
    rows = category_items(items, products)
    return rows.groupBy("category").agg(
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("units"),
        mean2(F.col("weight_g")).alias("avg_weight_g"),
        mean2(F.col("freight_value")).alias("avg_freight"),
        pct2(F.sum("freight_value"), F.sum(F.col("price") + F.col("freight_value")))
        .alias("freight_share_pct"))


def orders_by_status_month(orders: DataFrame) -> DataFrame:
    """Orders per (purchase month, status) and each status's share of its month."""
    grouped = (orders.select(month_key("purchase_ts").alias("month"), "order_status")
               .groupBy("month", "order_status").agg(F.count(F.lit(1)).alias("orders")))
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return grouped.select("month", "order_status", "orders",
                          pct2(F.col("orders"), month_total).alias("share_pct"))


def freight_to_price_by_route(items: DataFrame, sellers: DataFrame, orders: DataFrame,
                              customers: DataFrame) -> DataFrame:
    """Freight against price per (seller state, customer state) route.

    Shows routes where shipping is a large part of what the buyer pays.
    Item rows are reduced per (order, seller) before the joins.
    """
    per_order_seller = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"))
    routed = (per_order_seller
              .join(sellers.select("seller_id", F.col("state").alias("seller_state")), "seller_id")
              .join(orders.select("order_id", "customer_id"), "order_id")
              .join(customers.select("customer_id", F.col("state").alias("customer_state")),
                    "customer_id"))
    return routed.groupBy("seller_state", "customer_state").agg(
        F.sum("items").alias("items"),
        F.count_distinct("order_id").alias("orders"),
        money2(F.sum("price")).alias("price"),
        money2(F.sum("freight")).alias("freight"),
        pct2(F.sum("freight"), F.sum(F.col("price") + F.col("freight"))).alias("freight_share_pct"),
        ratio2(F.sum("freight"), F.sum("items")).alias("avg_freight_per_item"))


def review_comment_rate(reviews: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Share of reviews that carry a comment title or message, per score.

    A review counts as commented when any of its export rows has non-blank
    title or message text; the comment text itself is not kept.
    """
    commented = (stg_reviews.groupBy("review_id").agg(
        F.max((F.coalesce(F.col("review_comment_title"), F.lit("")) != "")
              | (F.coalesce(F.col("review_comment_message"), F.lit("")) != ""))
        .alias("commented")))
    joined = reviews.join(commented, "review_id", "left")
    with_comment = count_where(F.col("commented"))
    return joined.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        with_comment.alias("commented_reviews"),
        pct2(with_comment, F.count(F.lit(1))).alias("comment_rate_pct"))
