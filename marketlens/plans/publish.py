"""Publishing: views for SQL users, dashboard datasets, report datasets, resets.

Everything written goes through ``TableStore``, so each dataset is replaced
atomically and a rerun never appends to, or mixes with, an earlier run.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.enforce import long_key
from ..schemas import STAGING_SCHEMAS, STAR_SCHEMAS
from ..session import ensure_checkpoint_dir
from ..sources.store import TableStore, new_run_id
from . import reports
from .stored_views import STATEMENTS
from .views import category_perf, delivery_review, kpi, monthly_perf, order_revenue
from .warehouse import Warehouse, build_warehouse

DASHBOARD_PANELS = ("revenue_trend", "kpi_tiles", "delivery_vs_rating",
                    "created_vs_delivered", "top_categories")


def _counts(spark: SparkSession, label: str, named: dict[str, DataFrame]) -> DataFrame:
    """``label, row_count`` for each named DataFrame (one count job per frame)."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias(label), "row_count") for name, df in named.items()]
    return reduce(DataFrame.unionByName, frames)


def count_views(spark: SparkSession, names: Iterable[str] = STATEMENTS) -> DataFrame:
    """``view_name, row_count`` of published views, as the session sees them by name."""
    return _counts(spark, "view_name", {name: spark.table(name) for name in names})


def dashboard_datasets(w: Warehouse) -> dict[str, DataFrame]:
    """The five dashboard panels as DataFrames.

    Two panels show months, which are computed at once and kept in the checkpoint
    folder.  Ids are shuffled in their short form; one panel shows them again.
    """
    ensure_checkpoint_dir(w.orders.sparkSession)
    w = w.with_short_ids()
    monthly = monthly_perf(w.orders, w.items).checkpoint()
    return {
        "revenue_trend": monthly.select("month", "gross_revenue"),
        "kpi_tiles": kpi(w.orders, w.customers, w.items),
        "delivery_vs_rating": delivery_review(w.orders, w.reviews).withColumn("order_id", long_key(F.col("order_id"))),
        "created_vs_delivered": monthly.select("month", "created_orders", "delivered_orders"),
        "top_categories": (category_perf(w.items, w.products)
                           .orderBy(F.desc("gross_revenue"), F.asc("category"))),
    }


def export_dashboard_data(w: Warehouse, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Write the five panels (replacing earlier exports); return ``panel, row_count``."""
    run_id = run_id or new_run_id()
    for name, df in dashboard_datasets(w).items():
        store.write(name, df, run_id)
    spark = w.orders.sparkSession
    return _counts(spark, "panel", {name: store.read(name) for name in DASHBOARD_PANELS})


def run_all_reports(spark: SparkSession, staging: dict[str, DataFrame],
                    warehouse_store: TableStore, report_store: TableStore,
                    run_id: str | None = None) -> DataFrame:
    """Build the warehouse, then write each of the fourteen reports as a dataset.

    Reports read the written star tables, so the build runs once for all of
    them.  Returns ``report_name, row_count`` read back from the datasets.
    """
    run_id = run_id or new_run_id()
    build_warehouse(spark, staging, warehouse_store, run_id)
    w = Warehouse.from_store(warehouse_store)
    written = {}
    revenue = order_revenue(w.orders, w.items).checkpoint()  # six reports read it
    for name, df in reports.all_reports(w, revenue).items():
        report_store.write(name, df, run_id)
        written[name] = report_store.read(name)
    return _counts(spark, "report_name", written)


def reset_warehouse_tables(spark: SparkSession, store: TableStore,
                           run_id: str | None = None) -> DataFrame:
    """Replace the 8 staging and 7 star tables with empty tables of their schemas.

    Works whether or not the tables exist.  Returns ``table_name,
    column_count, row_count`` read back from the store.
    """
    run_id = run_id or new_run_id()
    schemas = {**STAGING_SCHEMAS, **STAR_SCHEMAS}
    for name, schema in schemas.items():
        store.write(name, spark.createDataFrame([], schema), run_id)
        store.drop_superseded(name)
    frames = []
    for name in schemas:
        table = store.read(name)
        frames.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(len(table.columns)).alias("column_count"),
            "row_count"))
    return reduce(DataFrame.unionByName, frames)
