"""Analytics behind decisions: delivery promises, seller retention, bundles, ratings.

Each function takes the kept star tables and returns a lazy DataFrame.  Rows are
reduced to what a result counts (distinct orders, pairs of order and seller)
before they are joined or grouped further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import date_of, day_span, month_key, months_between_keys
from ..functions.cleaning import blank_to_null, text_to_int
from ..functions.measures import count_where, mean2, money2, pct2
from .views import category_items, is_late_flag

CUBE = ("month", "category", "state")


def delivery_estimate_accuracy(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Orders per seller state, month and days before the estimate, and the share at least as early."""
    early = day_span(date_of("delivered_ts"), F.col("estimated_delivery_date"))
    delivered = orders.select("order_id", month_key("purchase_ts").alias("month"), early.alias("days_early")).where(
        F.col("month").isNotNull() & F.col("days_early").isNotNull())
    states = (items.select("order_id", "seller_id").join(sellers.select("seller_id", "state"), "seller_id")
              .select("order_id", F.col("state").alias("seller_state")).distinct())
    counts = delivered.join(states, "order_id").groupBy("seller_state", "month", "days_early").agg(
        F.count(F.lit(1)).alias("orders"))
    # One row per day of difference, so these windows are short.
    group = Window.partitionBy("seller_state", "month")
    as_early = F.sum("orders").over(group.orderBy(F.desc("days_early")).rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("on_time_pct", pct2(as_early, F.sum("orders").over(group)))


def seller_cohort_activity(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sellers by the month of their first sale, and how many sell in each later month."""
    sold = (items.select("order_id", "seller_id")
            .join(orders.select("order_id", month_key("purchase_ts").alias("month")).where("month IS NOT NULL"), "order_id")
            .select("seller_id", "month").distinct())
    cohort = F.min("month").over(Window.partitionBy("seller_id"))
    counts = (sold.withColumn("cohort_month", cohort)
              .groupBy("cohort_month", months_between_keys("cohort_month", "month").alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_sellers")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_sellers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "month_offset", "cohort_size", "active_sellers",
        pct2(F.col("active_sellers"), F.col("cohort_size")).alias("active_pct"))


def sales_cube(orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, buyers, items and revenue by month, category and state, with all subtotals.

    ``level`` names the columns a row is grouped by; the others are NULL.  Buyers and
    orders are counted by marks: in each grouping, one row of a person or order is marked
    per group.  So the groupings only add up numbers and no id is copied eight times.
    """
    sales = (category_items(items, products).groupBy("order_id", "category")
             .agg(F.count(F.lit(1)).alias("units"), F.sum(F.col("price") + F.col("freight_value")).alias("revenue")))
    # An order has one month and one state, so its rows differ in category alone.
    marked = F.col("category") == F.min("category").over(Window.partitionBy("order_id"))
    buyers = customers.select("customer_id", "customer_unique_id", "state")
    rows = (sales.withColumn("marked", marked.cast("int"))
            .join(orders.select("order_id", "customer_id", month_key("purchase_ts").alias("month"))
                  .where("month IS NOT NULL"), "order_id").join(buyers, "customer_id"))
    persons = rows.groupBy("customer_unique_id", *CUBE).agg(
        F.count(F.lit(1)).alias("in_category"), F.sum("marked").alias("in_all"),
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    levels = {}
    for turn in range(len(CUBE)):  # groupings that begin alike share one sort
        columns = CUBE[turn:] + CUBE[:turn]
        for n in range(1 if turn else 0, len(CUBE) if turn else len(CUBE) + 1):
            level = ",".join(c for c in CUBE if c in columns[:n]) or "all"
            order = columns[n:] or ("customer_unique_id",)
            first = F.row_number().over(Window.partitionBy("customer_unique_id", *columns[:n]).orderBy(*order)) == 1
            levels[level] = f"buyers_{len(levels)}"
            persons = persons.withColumn(levels[level], (first & F.col("customer_unique_id").isNotNull()).cast("int"))
    cube = persons.cube(*CUBE).agg(
        *[F.grouping(c).alias(f"no_{c}") for c in CUBE], *[F.sum(c).alias(c) for c in ("in_category", "in_all", *levels.values())],
        F.sum("units").alias("items"), money2(F.sum("revenue")).alias("gross_revenue"))
    named = F.concat_ws(",", *[F.when(F.col(f"no_{c}") == 0, c) for c in CUBE])
    return cube.where("items > 0").withColumn("level", F.when(named == "", "all").otherwise(named)).select(
        "level", *CUBE, F.when(F.col("no_category") == 0, F.col("in_category")).otherwise(F.col("in_all")).alias("orders"),
        F.coalesce(*[F.when(F.col("level") == level, F.col(c)) for level, c in levels.items()]).alias("customers"),
        "items", "gross_revenue")


def late_delivery_causes(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: late orders handed over after the shipping limit, or late in transit."""
    late = orders.where(is_late_flag() == 1).select("order_id", "carrier_ts")
    pairs = items.groupBy("order_id", "seller_id").agg(F.min("shipping_limit_ts").alias("limit_ts"))
    handover = F.col("carrier_ts") > F.col("limit_ts")
    return (pairs.join(late, "order_id").join(sellers.select("seller_id", F.col("state").alias("seller_state")), "seller_id")
            .groupBy("seller_id", "seller_state").agg(
                F.count(F.lit(1)).alias("late_orders"), count_where(handover).alias("late_handover"),
                count_where(~handover).alias("late_transit"), count_where(handover.isNull()).alias("unknown_cause")))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products in one order, with their lift over chance."""
    held = items.select("order_id", "product_id").distinct()
    orders_with = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    side = lambda x: orders_with.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"orders_{x}"))
    pairs = (held.withColumnRenamed("product_id", "product_a")
             .join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    total = items.select(F.count_distinct("order_id").alias("total"))
    lift = F.col("orders_together").cast("double") * F.col("total") / F.col("orders_a") / F.col("orders_b")
    return (pairs.join(side("a"), "product_a").join(side("b"), "product_b").crossJoin(F.broadcast(total))  # one row
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


def review_words_by_score(stg_reviews: DataFrame) -> DataFrame:
    """Words of review comments with the reviews that hold them and their mean score."""
    reviews = stg_reviews.select([blank_to_null(c).alias(c) for c in stg_reviews.columns]).distinct()
    found = [F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
             for c in ("review_comment_title", "review_comment_message")]
    words = F.array_distinct(F.transform(F.concat(*found), F.lower))
    return (reviews.select(text_to_int("review_score").alias("score"), F.explode(words).alias("word"))
            .where("score IS NOT NULL").groupBy("word")
            .agg(F.count(F.lit(1)).alias("reviews"), mean2(F.col("score")).alias("avg_score")))
