"""The fourteen sales, funnel and customer reports.

Money, means and percentages have two places, rounded half away from zero
on the exact value (``functions.measures``).  Sorted reports return an
ordered DataFrame; ties are broken on the group key so output is stable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_key, month_label_long, month_label_short
from ..functions.measures import count_where, mean2, money2, pct2, ratio2
from ..operators.ordering import median_row
from .views import category_perf, delivery_metrics, order_payments, order_revenue
from .warehouse import Warehouse

DELIVERY_BUCKETS = ("0-3 days", "4-7 days", "8-14 days", "15+ days")


def table_row_counts(w: Warehouse) -> DataFrame:
    """Rows in each of the seven star tables."""
    parts = [("customers", w.customers), ("sellers", w.sellers), ("products", w.products),
             ("orders", w.orders), ("items", w.items), ("payments", w.payments),
             ("reviews", w.reviews)]
    counted = [df.agg(F.count(F.lit(1)).alias("counts"))
               .select(F.lit(label).alias("components"), "counts") for label, df in parts]
    return reduce(DataFrame.unionByName, counted)


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Orders per status text (byte for byte), largest first."""
    return (orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("number_of_orders"))
            .orderBy(F.desc("number_of_orders"), F.asc("order_status")))


def monthly_revenue(revenue: DataFrame) -> DataFrame:
    """Gross revenue and orders per purchase month, labelled like '2018 Jan'."""
    return (revenue.where(F.col("purchase_month").isNotNull())
            .groupBy("purchase_month").agg(
                money2(F.sum("gross_revenue")).alias("gross_revenue"),
                F.count(F.lit(1)).alias("number_of_orders"))
            .orderBy("purchase_month")
            .select(month_label_short("purchase_month").alias("month_label"),
                    "gross_revenue", "number_of_orders"))


def average_order_value(revenue: DataFrame) -> DataFrame:
    """Mean gross revenue over every order with items."""
    return revenue.agg(mean2(F.col("gross_revenue")).alias("avg_order_value"))


def median_order_value(revenue: DataFrame) -> DataFrame:
    """Exact median gross revenue per order, computed without a global sort.

    The values at ranks floor((n+1)/2) and floor((n+2)/2) are found with
    ``median_row`` (counts per distinct value, cumulated over a
    range-partitioned order, one scan of the source); their mean is rounded
    exactly.
    """
    pair = median_row(revenue.select("gross_revenue"), "gross_revenue")
    return pair.select(ratio2(F.col("low") + F.col("high"), F.lit(2)).alias("median_order_value"))


def top_categories(items: DataFrame, products: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` categories with the largest gross revenue."""
    return (category_perf(items, products)
            .orderBy(F.desc("gross_revenue"), F.asc("category")).limit(n)
            .select("category", "items_revenue",
                    F.col("freight_revenue").alias("freight"), "gross_revenue", "orders"))


def revenue_by_payment_type(revenue: DataFrame, payments_per_order: DataFrame) -> DataFrame:
    """Item-based revenue credited to each order's primary payment type."""
    joined = revenue.join(payments_per_order, "order_id", "inner")
    return (joined.groupBy(F.col("primary_payment_type").alias("payment_type")).agg(
                F.count(F.lit(1)).alias("orders"),
                money2(F.sum("gross_revenue")).alias("gross_revenue"),
                mean2(F.col("gross_revenue")).alias("aov"))
            .orderBy(F.desc("gross_revenue"), F.asc_nulls_first("payment_type")))


def revenue_growth_mom(revenue: DataFrame, before: str = "2018-09-01") -> DataFrame:
    """Monthly revenue and growth over the previous month present, before a cutoff.

    The window runs over one row per month, so its single partition is
    bounded by the number of months.
    """
    monthly = (revenue.where(F.col("purchase_month").isNotNull()
                             & (F.col("purchase_month") < F.lit(before)))
               .groupBy("purchase_month").agg(F.sum("gross_revenue").alias("revenue")))
    previous = F.lag("revenue").over(Window.orderBy("purchase_month"))
    return (monthly.withColumn("previous", previous)
            .select("purchase_month", money2(F.col("revenue")).alias("revenue"),
                    pct2(F.col("revenue") - F.col("previous"), F.col("previous"))
                    .alias("mom_growth_pct"))
            .orderBy("purchase_month"))


def _funnel_orders(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Purchased orders with a flag for having at least one review."""
    reviewed = reviews.select("order_id").distinct().withColumn("reviewed", F.lit(True))
    return (orders.where(F.col("purchase_ts").isNotNull())
            .join(reviewed, "order_id", "left")
            .select("order_id", "purchase_ts", "approved_ts", "carrier_ts", "delivered_ts",
                    F.coalesce("reviewed", F.lit(False)).alias("reviewed")))


def _funnel_measures() -> list:
    created = F.count(F.lit(1))
    approved = count_where(F.col("approved_ts").isNotNull())
    shipped = count_where(F.col("carrier_ts").isNotNull())
    delivered = count_where(F.col("delivered_ts").isNotNull())
    reviewed = count_where(F.col("reviewed"))
    delivered_reviewed = count_where(F.col("reviewed") & F.col("delivered_ts").isNotNull())
    return [
        created.alias("created_orders"), approved.alias("approved_orders"),
        shipped.alias("shipped_orders"), delivered.alias("delivered_orders"),
        reviewed.alias("reviewed_orders"),
        pct2(approved, created).alias("created_to_approved_pct"),
        pct2(shipped, approved).alias("approved_to_shipped_pct"),
        pct2(delivered, shipped).alias("shipped_to_delivered_pct"),
        pct2(delivered_reviewed, delivered).alias("delivered_to_reviewed_pct"),
    ]


FUNNEL_COUNTS = ("approved_orders", "shipped_orders", "delivered_orders", "reviewed_orders")


def fulfillment_funnel(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Purchase → approval → hand-over → delivery → review counts and rates."""
    out = _funnel_orders(orders, reviews).agg(*_funnel_measures())
    # On an empty set only created_orders is 0; the stage counts are unknown.
    empty = F.col("created_orders") == 0
    return out.select("created_orders",
                      *[F.when(~empty, F.col(c)).alias(c) for c in FUNNEL_COUNTS],
                      *[c for c in out.columns if c.endswith("_pct")])


def monthly_funnel(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """The fulfilment funnel per purchase month, labelled like '2018 January'."""
    monthly = (_funnel_orders(orders, reviews)
               .groupBy(month_key("purchase_ts").alias("month_start"))
               .agg(*_funnel_measures()))
    return (monthly.select("month_start", month_label_long("month_start").alias("month_label"),
                           *[c for c in monthly.columns if c != "month_start"])
            .orderBy("month_start"))


def repeat_customer_rate(person_orders: DataFrame) -> DataFrame:
    """People who bought once, people who bought again, and the repeat share."""
    per_person = person_orders.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"))
    customers = F.count(F.lit(1))
    repeat = count_where(F.col("orders") >= 2)
    return per_person.agg(
        customers.alias("customers"),
        count_where(F.col("orders") == 1).alias("one_time_customers"),
        repeat.alias("repeat_customers"),
        pct2(repeat, customers).alias("repeat_rate_pct"),
    )


def top_customers(revenue: DataFrame, customers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` people with the largest lifetime gross revenue."""
    joined = revenue.join(customers.select("customer_id", "customer_unique_id"),
                          "customer_id", "inner")
    # Revenue rows are one per order, so counting rows counts distinct orders.
    per_person = joined.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gross_revenue").alias("total"),
        mean2(F.col("gross_revenue")).alias("avg_order_value"))
    return (per_person.orderBy(F.desc("total"), F.asc("customer_unique_id")).limit(n)
            .select("customer_unique_id", "orders", money2(F.col("total")).alias("total_revenue"),
                    "avg_order_value"))


def _reviewed_deliveries(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    return delivery_metrics(orders).join(
        reviews.select("order_id", "review_score"), "order_id", "inner")


def review_score_by_lateness(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review rows and mean score of delivered orders: unknown, on time, late."""
    base = _reviewed_deliveries(orders, reviews).where(F.col("delivered_ts").isNotNull())
    return (base.groupBy("is_late").agg(
                F.count(F.lit(1)).alias("reviewed_orders"),
                mean2(F.col("review_score")).alias("avg_review_score"))
            .orderBy(F.asc_nulls_first("is_late")))


def delivery_bucket(days: F.Column) -> F.Column:
    return (F.when(days <= 3, DELIVERY_BUCKETS[0]).when(days <= 7, DELIVERY_BUCKETS[1])
            .when(days <= 14, DELIVERY_BUCKETS[2]).otherwise(DELIVERY_BUCKETS[3]))


def review_score_by_delivery_time(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review rows and mean score per delivery-duration bucket."""
    base = (_reviewed_deliveries(orders, reviews)
            .where(F.col("days_purchase_to_delivery").isNotNull())
            .withColumn("delivery_bucket", delivery_bucket(F.col("days_purchase_to_delivery"))))
    grouped = base.groupBy("delivery_bucket").agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        mean2(F.col("review_score")).alias("avg_review_score"))
    position = F.array_position(F.array(*[F.lit(b) for b in DELIVERY_BUCKETS]),
                                F.col("delivery_bucket"))
    return grouped.orderBy(position).select("delivery_bucket", "reviewed_orders",
                                            "avg_review_score")


def all_reports(w: Warehouse, revenue: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every report with its default parameters, by report name.

    ``revenue`` holds the rows of ``order_revenue`` if they are stored already.
    """
    from .views import person_orders
    revenue = order_revenue(w.orders, w.items) if revenue is None else revenue
    return {
        "table_row_counts": table_row_counts(w),
        "orders_by_status": orders_by_status(w.orders),
        "monthly_revenue": monthly_revenue(revenue),
        "average_order_value": average_order_value(revenue),
        "median_order_value": median_order_value(revenue),
        "top_categories": top_categories(w.items, w.products),
        "revenue_by_payment_type": revenue_by_payment_type(revenue, order_payments(w.payments)),
        "revenue_growth_mom": revenue_growth_mom(revenue),
        "fulfillment_funnel": fulfillment_funnel(w.orders, w.reviews),
        "monthly_funnel": monthly_funnel(w.orders, w.reviews),
        "repeat_customer_rate": repeat_customer_rate(person_orders(w.orders, w.customers)),
        "top_customers": top_customers(revenue, w.customers),
        "review_score_by_lateness": review_score_by_lateness(w.orders, w.reviews),
        "review_score_by_delivery_time": review_score_by_delivery_time(w.orders, w.reviews),
    }
