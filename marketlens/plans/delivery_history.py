"""The late-delivery record of sellers and routes, as known when an order is placed.

Each seller, and each route from a seller's state to a customer's, has a timeline.
Deliveries add to it when they happen, and purchases read the totals before their
own moment, so no order sees a delivery that was still to come.  A timeline is
reduced to one row per moment before anything is summed, and the running totals cut
hot sellers and routes across tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import running_totals
from ..session import ensure_checkpoint_dir
from .views import is_late_flag

SELLER = ("seller_number",)  # shorter than the id in every shuffle
ROUTE = ("seller_state", "customer_state")


def sold_orders(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order and seller with both times, lateness and the two states."""
    pairs = items.select("order_id", "seller_id").distinct()
    placed = orders.select("order_id", "customer_id", "purchase_ts", "delivered_ts", is_late_flag().alias("is_late"))
    return (pairs.join(placed, "order_id")
            .join(customers.select("customer_id", F.col("state").alias("customer_state")), "customer_id")
            .join(sellers.select("seller_id", F.col("state").alias("seller_state")), "seller_id").drop("customer_id"))


def record_before(sold: DataFrame, group: tuple[str, ...], name: str) -> DataFrame:
    """Per group and moment of purchase: ``<name>_deliveries`` and ``<name>_late`` before that moment.

    An order counts once in a group, however many of its sellers belong to it.
    """
    once = sold.select("order_id", *group, "purchase_ts", "delivered_ts", "is_late").distinct()
    deliveries = once.where(F.col("delivered_ts").isNotNull() & F.col("is_late").isNotNull()).select(
        *group, F.col("delivered_ts").alias("at"), F.lit(1).alias("delivered"), "is_late", F.lit(False).alias("asked"))
    purchases = once.where(F.col("purchase_ts").isNotNull()).select(
        *group, F.col("purchase_ts").alias("at"), F.lit(0).alias("delivered"), F.lit(0).alias("is_late"),
        F.lit(True).alias("asked"))
    moments = deliveries.unionByName(purchases).groupBy(*group, "at").agg(
        F.sum("delivered").alias("delivered"), F.sum("is_late").alias("late"), F.max("asked").alias("asked"))
    totals = running_totals(moments, ["at"], {"upto": "delivered", "late_upto": "late"}, position=None, group_by=[*group])
    return totals.where("asked").select(  # a delivery at the very moment is not before it
        *group, F.col("at").alias("purchase_ts"), (F.col("upto") - F.col("delivered")).alias(f"{name}_deliveries"),
        (F.col("late_upto") - F.col("late")).alias(f"{name}_late"))


def late_delivery_history(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Past deliveries, and late ones, of each purchased order's sellers and routes.

    One row per order and seller.  An order that was delivered before its own
    purchase, by the recorded times, doesn't count for itself.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    numbers = sellers.select("seller_id").distinct().withColumn("seller_number", F.monotonically_increasing_id()).checkpoint()
    sold = sold_orders(orders, items, customers, sellers).join(numbers, "seller_id").checkpoint()
    own = F.coalesce(F.col("is_late").isNotNull() & (F.col("delivered_ts") < F.col("purchase_ts")), F.lit(False))
    result = sold.where(F.col("purchase_ts").isNotNull()).withColumn("_own", own.cast("int"))
    for group, name in ((SELLER, "seller"), (ROUTE, "route")):
        keys = [*group, "purchase_ts"]
        record = record_before(sold, group, name)
        record = record.select(*[F.col(c).alias(f"_{c}") for c in keys], f"{name}_deliveries", f"{name}_late")
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
        result = result.join(record, same).drop(*[f"_{c}" for c in keys])
    less = lambda name, mine: (F.col(name) - mine).alias(name)
    late = F.col("_own") * F.coalesce("is_late", F.lit(0))
    return result.select("order_id", "seller_id", less("seller_deliveries", F.col("_own")), less("seller_late", late),
                         less("route_deliveries", F.col("_own")), less("route_late", late))
