"""Orders on their way: how many are open each day, and how long deliveries take.

Both count open orders as what they are, not as missing deliveries.  An order
without a delivery time whose status says that it ended is left out, since nobody
knows when that was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import date_of, whole_days
from ..functions.measures import count_where

ENDED = ("delivered", "canceled", "unavailable")


def followed_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchased orders whose end is known or still to come, with ``state`` and ``last_ts``.

    ``last_ts`` is the latest purchase or delivery of any order: the end of what is known.
    """
    last = orders.agg(F.max(F.greatest("purchase_ts", "delivered_ts")).alias("last_ts"))  # one row
    ended_unseen = F.col("delivered_ts").isNull() & F.lower("order_status").isin(*ENDED)
    return (orders.where(F.col("purchase_ts").isNotNull() & ~ended_unseen)
            .join(customers.select("customer_id", "state"), "customer_id").crossJoin(F.broadcast(last)))


def open_orders_by_day(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Open and overdue orders at the end of each day per customer state.

    Each order adds one on the day it opens and takes one away on the day it
    closes, and likewise for the days on which it is overdue.  Only the sums of
    these changes, one row per state and day, are ordered; running totals over
    all days in between then give the stock.
    """
    followed = followed_orders(orders, customers)
    first, last = date_of("purchase_ts"), date_of("last_ts")
    closed = F.coalesce(date_of("delivered_ts"), F.date_add(last, 1))  # the first day it is no longer open
    overdue = F.greatest(first, F.col("estimated_delivery_date"))

    def change(day: Column, opened: int, late: int) -> Column:
        return F.struct(day.alias("day"), F.lit(opened).alias("opened"), F.lit(late).alias("late"))

    late = F.when(F.col("estimated_delivery_date").isNotNull() & (overdue < closed),
                  F.array(change(overdue, 0, 1), change(closed, 0, -1))).otherwise(F.array().cast("array<struct<day:date,opened:int,late:int>>"))
    changes = followed.where(first < closed).select(
        "state", last.alias("last"), F.explode(F.concat(F.array(change(first, 1, 0), change(closed, -1, 0)), late)).alias("c"))
    daily = changes.groupBy("state", "c.day").agg(
        F.sum("c.opened").alias("opened"), F.sum("c.late").alias("late"), F.first("last").alias("last"))
    # One row per state and day of change from here on, so a state's window is short.
    in_order = Window.partitionBy("state").orderBy("day")
    stock = daily.select("state", "day", F.sum("opened").over(in_order).alias("open_orders"),
                         F.sum("late").over(in_order).alias("overdue_orders"),
                         F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), "last").alias("until"))
    days = F.explode(F.sequence("day", "until"))
    return stock.where("open_orders > 0").select(days.alias("day"), "state", "open_orders", "overdue_orders")


def delivery_time_curve(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state and number of days: the share of orders not delivered by then.

    The product-limit estimate: an open order counts as at risk for the days it has
    been open, and then leaves without a delivery.  Orders are first counted per
    state and number of days.
    """
    end = F.coalesce("delivered_ts", "last_ts")
    days = F.greatest(whole_days("purchase_ts", end), F.lit(0))
    counts = followed_orders(orders, customers).groupBy("state", days.alias("days")).agg(
        F.count(F.lit(1)).alias("ending"), count_where(F.col("delivered_ts").isNotNull()).alias("delivered_orders"))
    later = Window.partitionBy("state").orderBy(F.desc("days"))
    so_far = Window.partitionBy("state").orderBy("days")
    at_risk = counts.withColumn("at_risk", F.sum("ending").over(later)).where("delivered_orders > 0")
    stay = F.col("at_risk") - F.col("delivered_orders")
    # The last delivery may leave nobody; a product of logarithms can't hold that zero.
    share = F.when(F.min(stay).over(so_far) == 0, 0.0).otherwise(
        F.exp(F.sum(F.log(F.when(stay > 0, stay / F.col("at_risk")))).over(so_far)))
    return at_risk.select("state", "days", "at_risk", "delivered_orders", share.alias("undelivered_share"))
