"""The eight semantic views over the star schema.

Each view is a function of the kept star tables returning a lazy
DataFrame.  ``stored_views`` publishes the same views under their ``v_`` names
for SQL users and the dashboard.

Plan notes:

* item and review tables are reduced to one row per order *before* they
  meet the orders table (partial aggregation runs map-side), which is
  valid because ``order_id`` is the orders key;
* the KPI tiles and the monthly view join the orders table once and take only
  the measures they need into that join;
* numbering a person's orders uses ``sequence_within``, which stays
  distributed even if one person holds a large share of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import date_of, month_key, whole_days
from ..functions.measures import count_where, mean2, money2, pct2
from ..operators.ordering import sequence_within

def item_totals(items: DataFrame) -> DataFrame:
    """Per order: item price, freight, their sum and the number of item rows."""
    return items.groupBy("order_id").agg(
        F.sum("price").alias("items_revenue"),
        F.sum("freight_value").alias("freight_revenue"),
        F.sum(F.col("price") + F.col("freight_value")).alias("gross_revenue"),
        F.count(F.lit(1)).alias("items_count"),
    )


def order_facts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that have items, with all order columns, revenue and delivery measures."""
    o = orders
    return o.join(item_totals(items), "order_id", "inner").select(
        "order_id", "customer_id", "order_status", "purchase_ts", "approved_ts",
        "carrier_ts", "delivered_ts", "estimated_delivery_date",
        date_of("purchase_ts").alias("purchase_date"),
        F.when(F.col("purchase_ts").isNotNull(), month_key("purchase_ts")).alias("purchase_month"),
        "items_revenue", "freight_revenue", "gross_revenue", "items_count",
        whole_days("purchase_ts", "delivered_ts").alias("days_purchase_to_delivery"),
        is_late_flag().alias("is_late"),
    )


def is_late_flag() -> F.Column:
    """1 if delivered on a later calendar date than estimated, 0 if not, NULL if unknown."""
    return (date_of("delivered_ts") > F.col("estimated_delivery_date")).cast("int")


def order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per order with at least one item: revenue sums and item count."""
    return order_facts(orders, items).select(
        "order_id", "customer_id", "order_status", "purchase_ts", "purchase_date",
        "purchase_month", "items_revenue", "freight_revenue", "gross_revenue", "items_count")


def order_payments(payments: DataFrame) -> DataFrame:
    """One row per paid order; the primary type is the greatest type in byte order."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid_value"),
        F.max("payment_type").alias("primary_payment_type"),
        F.max("installments").alias("max_installments"),
        F.count(F.lit(1)).alias("payment_records"),
    )


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each purchased order with the person who placed it."""
    persons = customers.select("customer_id", "customer_unique_id")
    purchased = (orders.where(F.col("purchase_ts").isNotNull())
                 .select("order_id", "customer_id", "purchase_ts"))
    return purchased.join(persons, "customer_id", "inner").select(
        "customer_unique_id", "order_id", "purchase_ts")


def customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's purchased orders numbered from 1 by time, then order id."""
    return sequence_within(person_orders(orders, customers), ["customer_unique_id"],
                           [F.col("purchase_ts").asc(), F.col("order_id").asc()],
                           name="order_number")


def delivery_metrics(orders: DataFrame) -> DataFrame:
    """Every order's milestones, whole days to delivery and lateness flag."""
    return orders.select(
        "order_id", "purchase_ts", "approved_ts", "carrier_ts", "delivered_ts",
        "estimated_delivery_date",
        whole_days("purchase_ts", "delivered_ts").alias("days_purchase_to_delivery"),
        is_late_flag().alias("is_late"),
    )


def kpi(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Headline tiles over purchased and delivered orders that have items."""
    delivered = orders.where(F.col("purchase_ts").isNotNull() & F.col("delivered_ts").isNotNull()).select(
        "order_id", "customer_id", whole_days("purchase_ts", "delivered_ts").alias("days_purchase_to_delivery"),
        is_late_flag().alias("is_late"))
    base = (delivered.join(item_totals(items), "order_id", "inner")
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner"))
    return base.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("total_customers"),
        money2(F.sum("gross_revenue")).alias("total_gross_revenue"),
        mean2(F.col("gross_revenue")).alias("avg_order_value"),
        mean2(F.col("days_purchase_to_delivery")).alias("avg_delivery_days"),
        pct2(F.sum("is_late"), F.count("is_late")).alias("late_delivery_rate_pct"),
    )


def monthly_perf(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Milestone counts, revenue and order value per purchase month."""
    purchased = orders.where(F.col("purchase_ts").isNotNull()).select(
        "order_id", month_key("purchase_ts").alias("month"), F.col("approved_ts").isNotNull().alias("approved"),
        F.col("carrier_ts").isNotNull().alias("shipped"), F.col("delivered_ts").isNotNull().alias("delivered"))
    return purchased.join(item_totals(items), "order_id", "inner").groupBy("month").agg(
        F.count(F.lit(1)).alias("created_orders"),
        count_where(F.col("approved")).alias("approved_orders"),
        count_where(F.col("shipped")).alias("shipped_orders"),
        count_where(F.col("delivered")).alias("delivered_orders"),
        money2(F.sum("gross_revenue")).alias("gross_revenue"),
        mean2(F.col("gross_revenue")).alias("aov"),
    )


def category_name() -> F.Column:
    """English category, else the Portuguese key, else 'Unknown'."""
    return F.coalesce(F.col("category_en"), F.col("category_pt"), F.lit("Unknown"))


def category_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Item rows with their product's category name and attributes."""
    return items.join(products, "product_id", "inner").withColumn("category", category_name())


def category_perf(items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders and revenue per category; an order counts once per category it touches."""
    return category_items(items, products).groupBy("category").agg(
        F.count_distinct("order_id").alias("orders"),
        money2(F.sum("price")).alias("items_revenue"),
        money2(F.sum("freight_value")).alias("freight_revenue"),
        money2(F.sum(F.col("price") + F.col("freight_value"))).alias("gross_revenue"),
    )


def delivery_review(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed orders with a known delivery duration and their highest score."""
    best = reviews.groupBy("order_id").agg(F.max("review_score").alias("review_score"))
    timed = delivery_metrics(orders).where(F.col("days_purchase_to_delivery").isNotNull())
    return timed.join(best, "order_id", "inner").select(
        "order_id", "days_purchase_to_delivery", "is_late", "review_score")
