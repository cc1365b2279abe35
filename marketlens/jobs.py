"""Runnable jobs: each takes a session and a folder of staging exports.

The folder holds one ``<table>.parquet`` per staging table (see
``sources.staging.read_staging``).  Jobs that only read return a lazy
DataFrame built on the kept star tables; jobs that write put their output
in a new folder under the session's shared checkpoint folder and return
what they wrote, read back.

Every function here is a thin composition of the library's plans; a data
team would call the plans directly with their own tables and paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .functions.calendar import month_key
from .operators import checks as checks_ops
from .operators import sketches
from .operators.clustering import kmeans_fixed_point, standardise
from .operators.transforms import (build_dim_customers, build_dim_products,
                                   build_dim_sellers, build_fact_order_items,
                                   build_fact_orders, build_fact_payments,
                                   build_fact_reviews, build_typed_tables)
from .plans import backlog, delivery_history, insights, late_delivery, places, planning, publish, reports, stored_views, views
from .plans import warehouse as warehouse_plan
from .plans.warehouse import Warehouse
from .session import ensure_checkpoint_dir, scratch_folder
from .sources.staging import read_staging
from .sources.store import TableStore


def staged(spark: SparkSession, staging_dir: str) -> dict[str, DataFrame]:
    return read_staging(spark, staging_dir)


def warehouse(spark: SparkSession, staging_dir: str) -> Warehouse:
    """The kept star tables as one lazy plan over the staging folder."""
    return Warehouse.from_staging(staged(spark, staging_dir))


# -- typed tables -------------------------------------------------------------

def dim_customers(spark: SparkSession, staging_dir: str) -> DataFrame:
    return build_dim_customers(staged(spark, staging_dir)["stg_customers"])


def dim_sellers(spark: SparkSession, staging_dir: str) -> DataFrame:
    return build_dim_sellers(staged(spark, staging_dir)["stg_sellers"])


def dim_products(spark: SparkSession, staging_dir: str) -> DataFrame:
    s = staged(spark, staging_dir)
    return build_dim_products(s["stg_products"], s["stg_category_translation"])


def fact_orders(spark: SparkSession, staging_dir: str) -> DataFrame:
    return build_fact_orders(staged(spark, staging_dir)["stg_orders"])


def fact_order_items(spark: SparkSession, staging_dir: str) -> DataFrame:
    return build_fact_order_items(staged(spark, staging_dir)["stg_order_items"])


def fact_payments(spark: SparkSession, staging_dir: str) -> DataFrame:
    return build_fact_payments(staged(spark, staging_dir)["stg_payments"])


def fact_reviews(spark: SparkSession, staging_dir: str) -> DataFrame:
    return build_fact_reviews(staged(spark, staging_dir)["stg_reviews"])


# -- integrity checks ---------------------------------------------------------

def primary_key_check(spark: SparkSession, staging_dir: str) -> DataFrame:
    return checks_ops.check_primary_keys(build_typed_tables(staged(spark, staging_dir)))


def foreign_key_check(spark: SparkSession, staging_dir: str) -> DataFrame:
    return checks_ops.check_foreign_keys(build_typed_tables(staged(spark, staging_dir)))


def not_null_check(spark: SparkSession, staging_dir: str) -> DataFrame:
    return checks_ops.check_not_null(build_typed_tables(staged(spark, staging_dir)))


def column_type_check(spark: SparkSession, staging_dir: str) -> DataFrame:
    return checks_ops.check_column_types(staged(spark, staging_dir))


def quality_report(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Write every check's counts as one table and read it back."""
    store = new_store(spark, "quality")
    store.write("data_quality_report", checks_ops.data_quality_report(staged(spark, staging_dir)))
    return store.read("data_quality_report")


# -- semantic views -----------------------------------------------------------

def order_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return views.order_revenue(w.orders, w.items)


def order_payments(spark: SparkSession, staging_dir: str) -> DataFrame:
    return views.order_payments(warehouse(spark, staging_dir).payments)


def customer_orders(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return views.customer_orders(w.orders, w.customers)


def _person_orders(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return views.person_orders(w.orders, w.customers)


def delivery_metrics(spark: SparkSession, staging_dir: str) -> DataFrame:
    return views.delivery_metrics(warehouse(spark, staging_dir).orders)


def kpi(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return views.kpi(w.orders, w.customers, w.items)


def monthly_perf(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return views.monthly_perf(w.orders, w.items)


def category_perf(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return views.category_perf(w.items, w.products)


def delivery_review(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return views.delivery_review(w.orders, w.reviews)


# -- reports ------------------------------------------------------------------

def table_row_counts(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.table_row_counts(warehouse(spark, staging_dir))


def orders_by_status(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.orders_by_status(warehouse(spark, staging_dir).orders)


def _revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return views.order_revenue(w.orders, w.items)


def monthly_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.monthly_revenue(_revenue(spark, staging_dir))


def average_order_value(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.average_order_value(_revenue(spark, staging_dir))


def median_order_value(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.median_order_value(_revenue(spark, staging_dir))


def top_categories(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return reports.top_categories(w.items, w.products)


def revenue_by_payment_type(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return reports.revenue_by_payment_type(views.order_revenue(w.orders, w.items),
                                           views.order_payments(w.payments))


def revenue_growth_mom(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.revenue_growth_mom(_revenue(spark, staging_dir))


def fulfillment_funnel(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return reports.fulfillment_funnel(w.orders, w.reviews)


def monthly_funnel(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return reports.monthly_funnel(w.orders, w.reviews)


def repeat_customer_rate(spark: SparkSession, staging_dir: str) -> DataFrame:
    return reports.repeat_customer_rate(_person_orders(spark, staging_dir))


def top_customers(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return reports.top_customers(views.order_revenue(w.orders, w.items), w.customers)


def review_score_by_lateness(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return reports.review_score_by_lateness(w.orders, w.reviews)


def review_score_by_delivery_time(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return reports.review_score_by_delivery_time(w.orders, w.reviews)


# -- drill-down analytics -------------------------------------------------------

def cohort_retention(spark: SparkSession, staging_dir: str) -> DataFrame:
    return insights.cohort_retention(_person_orders(spark, staging_dir))


def rfm_scores(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return insights.rfm_scores(w.orders, w.items, w.customers)


def seller_performance(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return insights.seller_performance(w.orders, w.items, w.sellers)


def route_late_rate(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return insights.route_late_rate(w.orders, w.items, w.sellers, w.customers)


def customer_state_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return insights.customer_state_revenue(w.orders, w.items, w.customers)


def category_monthly_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return insights.category_monthly_revenue(w.orders, w.items, w.products)


def payment_reconciliation(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return insights.payment_reconciliation(w.orders, w.items, w.payments)


def payment_installment_mix(spark: SparkSession, staging_dir: str) -> DataFrame:
    return insights.payment_installment_mix(warehouse(spark, staging_dir).payments)


def monthly_delivery_performance(spark: SparkSession, staging_dir: str) -> DataFrame:
    return insights.monthly_delivery_performance(warehouse(spark, staging_dir).orders)


def customer_lifetime_summary(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return insights.customer_lifetime_summary(views.person_orders(w.orders, w.customers),
                                              w.orders, w.items)


def repeat_purchase_interval(spark: SparkSession, staging_dir: str) -> DataFrame:
    return insights.repeat_purchase_interval(customer_orders(spark, staging_dir))


def review_answer_lag(spark: SparkSession, staging_dir: str) -> DataFrame:
    return insights.review_answer_lag(warehouse(spark, staging_dir).reviews)


def daily_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return insights.daily_revenue(w.orders, w.items)


def seller_revenue_concentration(spark: SparkSession, staging_dir: str) -> DataFrame:
    return insights.seller_revenue_concentration(warehouse(spark, staging_dir).items)


def product_category_sizes(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return insights.product_category_sizes(w.items, w.products)


def orders_by_status_month(spark: SparkSession, staging_dir: str) -> DataFrame:
    return insights.orders_by_status_month(warehouse(spark, staging_dir).orders)


# -- writing jobs -------------------------------------------------------------

def new_store(spark: SparkSession, purpose: str) -> TableStore:
    """A table store in a new folder under the shared checkpoint folder."""
    return TableStore(spark, scratch_folder(spark, purpose))


def build_warehouse(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Write the checked star schema; return rows written and rejected per table."""
    return warehouse_plan.build_warehouse(spark, staged(spark, staging_dir),
                                          new_store(spark, "warehouse"))


def register_semantic_views(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Build the warehouse, publish the eight views, and count their rows."""
    store = new_store(spark, "warehouse")
    warehouse_plan.build_warehouse(spark, staged(spark, staging_dir), store)
    return publish.count_views(spark)


def query_stored_views(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Build the warehouse, then count the rows of its views in a new session."""
    store = new_store(spark, "warehouse")
    warehouse_plan.build_warehouse(spark, staged(spark, staging_dir), store)
    later = spark.newSession()
    return publish.count_views(later, stored_views.open_views(later, store.root))


def export_dashboard_data(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Build the warehouse and write the five dashboard datasets."""
    store = new_store(spark, "warehouse")
    warehouse_plan.build_warehouse(spark, staged(spark, staging_dir), store)
    return publish.export_dashboard_data(Warehouse.from_store(store),
                                         new_store(spark, "dashboard"))


def run_all_reports(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Build the warehouse, then write every report as its own dataset."""
    return publish.run_all_reports(spark, staged(spark, staging_dir),
                                   new_store(spark, "warehouse"), new_store(spark, "reports"))


def reset_warehouse_tables(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Stage the exports and build the star tables, then reset all fifteen empty."""
    store = new_store(spark, "warehouse")
    staging = staged(spark, staging_dir)
    for name, df in staging.items():
        store.write(name, df)
    warehouse_plan.build_warehouse(spark, staging, store)
    return publish.reset_warehouse_tables(spark, store)


# -- approximate answers --------------------------------------------------------

def approx_customers_by_month(spark: SparkSession, staging_dir: str) -> DataFrame:
    monthly = _person_orders(spark, staging_dir).select(month_key("purchase_ts").alias("month"), "customer_unique_id")
    return sketches.approx_distinct_by(monthly, "month", "customer_unique_id", "approx_customers")


def approx_order_value_quantiles(spark: SparkSession, staging_dir: str) -> DataFrame:
    return sketches.approx_quantiles(_revenue(spark, staging_dir), "gross_revenue")


def approx_top_sellers(spark: SparkSession, staging_dir: str) -> DataFrame:
    items = warehouse(spark, staging_dir).items
    return sketches.heavy_hitters(items, "seller_id", 0.01, "approx_items")


def approx_products_by_category(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return sketches.approx_distinct_by(views.category_items(w.items, w.products), "category",
                                       "product_id", "approx_products")


# -- models -------------------------------------------------------------------

def rfm_kmeans_segments(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Five behaviour segments: a k-means fixed point on standardised R, F and M."""
    rfm = rfm_scores(spark, staging_dir)
    measures = ["recency_days", "frequency", "monetary"]
    features = standardise(rfm.select("customer_unique_id", *measures), measures)
    return kmeans_fixed_point(features, measures, k=5).select("customer_unique_id", "segment")


def late_delivery_model(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Train before 2018-06-01, save the model, score the later holdout orders."""
    model_path = scratch_folder(spark, "late-model") + "/model"
    return late_delivery.late_delivery_model(warehouse(spark, staging_dir), model_path)


def late_delivery_scoring(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Train and save the model as above, then load it and score every open order."""
    model_path = scratch_folder(spark, "late-model") + "/model"
    # Fitting and scoring read the features several times; compute them once.
    features = late_delivery.purchase_features(warehouse(spark, staging_dir)).checkpoint()
    late_delivery.train(features).write().save(model_path)
    return late_delivery.late_delivery_scoring(features, model_path)


# -- further drill-downs ----------------------------------------------------------

def freight_to_price_by_route(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return insights.freight_to_price_by_route(w.items, w.sellers, w.orders, w.customers)


def review_comment_rate(spark: SparkSession, staging_dir: str) -> DataFrame:
    staging = staged(spark, staging_dir)
    w = Warehouse.from_staging(staging)
    return insights.review_comment_rate(w.reviews, staging["stg_reviews"])


# -- planning ---------------------------------------------------------------------

def delivery_estimate_accuracy(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return planning.delivery_estimate_accuracy(w.orders, w.items, w.sellers)


def seller_cohort_activity(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return planning.seller_cohort_activity(w.orders, w.items)


def sales_cube(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return planning.sales_cube(w.orders, w.items, w.products, w.customers)


def late_delivery_causes(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return planning.late_delivery_causes(w.orders, w.items, w.sellers)


def products_bought_together(spark: SparkSession, staging_dir: str) -> DataFrame:
    return planning.products_bought_together(warehouse(spark, staging_dir).items)


def review_words_by_score(spark: SparkSession, staging_dir: str) -> DataFrame:
    return planning.review_words_by_score(staged(spark, staging_dir)["stg_reviews"])


# -- deliveries over time -----------------------------------------------------------

def late_delivery_history(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = Warehouse.from_large_exports(staged(spark, staging_dir), ("dim_customers", "fact_orders", "fact_order_items"))
    return delivery_history.late_delivery_history(w.orders, w.items, w.customers, w.sellers)


def open_orders_by_day(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return backlog.open_orders_by_day(w.orders, w.customers)


def delivery_time_curve(spark: SparkSession, staging_dir: str) -> DataFrame:
    w = warehouse(spark, staging_dir)
    return backlog.delivery_time_curve(w.orders, w.customers)


def unify_city_names(spark: SparkSession, staging_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    s = read_staging(spark, staging_dir, ("stg_customers", "stg_sellers"))
    return places.unify_city_names(s["stg_customers"], s["stg_sellers"])
