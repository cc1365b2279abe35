"""Live tiles over arriving export files.

Stateful streams (no watermark: rows may arrive arbitrarily late and none
may be dropped, so state is kept per key; use the RocksDB state store for
large key counts):

* ``start_review_dedup`` keeps one row per review id with the per-field
  maxima, emitting changed ids in update mode and upserting them into a
  stored table;
* ``start_order_status_counts`` counts each distinct order id once per
  status (state: the order ids seen), rewriting the small result table;
* ``start_late_delivery_alerts`` emits one alert per late order id to a
  file sink, which with the checkpoint is exactly-once across restarts.

Tiles that need the whole star schema (monthly performance, KPI tiles)
apply key enforcement across all rows, which a per-row stream cannot do:
their streams capture the arriving rows (``ingest.CapturedStaging``) and
the tiles are the batch plans over the captured rows joined with the
static dimension exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.cleaning import blank_to_null, text_to_int, text_to_timestamp19
from ..operators.transforms import build_fact_orders, reduce_reviews
from ..plans import views
from ..plans.maintenance import merge_latest
from ..plans.warehouse import Warehouse
from ..sources.store import TableStore
from .ingest import ARRIVAL, CapturedStaging, read_export_stream

REVIEWS_LIVE = "fact_reviews_live"
STATUS_COUNTS = "order_status_counts"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")


def start_review_dedup(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                       available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    """Maintain one row per review id as review rows arrive."""
    r = read_export_stream(spark, "stg_reviews", source, fmt).drop(ARRIVAL)
    typed = r.select(
        blank_to_null(r.review_id).alias("review_id"),
        blank_to_null(r.order_id).alias("order_id"),
        text_to_int(r.review_score).alias("review_score"),
        F.to_date(text_to_timestamp19(r.review_creation_date)).alias("review_created_date"),
        text_to_timestamp19(r.review_answer_timestamp).alias("review_answer_ts"))
    reduced = reduce_reviews(typed)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # A batch holds the reviews that changed, each reduced over all its rows so far.
        merge_latest(store, REVIEWS_LIVE, batch.withColumn("_batch", F.lit(batch_id)), "review_id", "_batch")

    writer = (reduced.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def start_order_status_counts(spark: SparkSession, source: str, store: TableStore,
                              checkpoint: str, available_now: bool = True,
                              fmt: str = "parquet") -> StreamingQuery:
    """Count distinct order ids per status as order rows arrive."""
    orders = build_fact_orders(read_export_stream(spark, "stg_orders", source, fmt))
    counts = (orders.select("order_id", "order_status").dropDuplicates(["order_id"])
              .groupBy("order_status").agg(F.count(F.lit(1)).alias("number_of_orders")))

    def replace(batch: DataFrame, batch_id: int) -> None:
        store.write(STATUS_COUNTS, batch.coalesce(1))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(replace)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def late_alerts(orders: DataFrame) -> DataFrame:
    """Alert rows for typed orders delivered on a later date than estimated."""
    late = orders.where(F.to_date("delivered_ts") > F.col("estimated_delivery_date"))
    return late.select(
        "order_id", "customer_id", "estimated_delivery_date", "delivered_ts",
        F.datediff(F.to_date("delivered_ts"), F.col("estimated_delivery_date")).alias("days_late"))


def start_late_delivery_alerts(spark: SparkSession, source: str, output: str, checkpoint: str,
                               available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    """Emit one alert per late order id to a Parquet file sink."""
    orders = build_fact_orders(read_export_stream(spark, "stg_orders", source, fmt))
    alerts = late_alerts(orders).dropDuplicates(["order_id"])
    writer = (alerts.writeStream.outputMode("append").format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def captured_warehouse(captured: CapturedStaging, static: dict[str, DataFrame],
                       streamed: tuple[str, ...]) -> Warehouse:
    """The kept star tables over captured stream rows plus static exports."""
    staging = dict(static)
    for table in streamed:
        staging[table] = captured.read(table)
    return Warehouse.from_large_exports(staging, ("dim_customers", "fact_orders", "fact_order_items"))


def live_monthly_perf(captured: CapturedStaging, static: dict[str, DataFrame]) -> DataFrame:
    """Monthly performance over the order and item rows captured so far."""
    w = captured_warehouse(captured, static, ("stg_orders", "stg_order_items"))
    return views.monthly_perf(w.orders, w.items)


def live_kpi(captured: CapturedStaging, static: dict[str, DataFrame]) -> DataFrame:
    """Headline tiles over the order, item and customer rows captured so far."""
    w = captured_warehouse(captured, static, ("stg_orders", "stg_order_items", "stg_customers"))
    return views.kpi(w.orders, w.customers, w.items)
