"""Late-delivery risk: a classifier trained on what is known at purchase.

Features per order use only purchase-time facts: the purchase calendar
(month, weekday, hour), the promised lead time (estimated delivery date
minus purchase date), the number of items, price, freight and weight.  The
feature table also carries the customer and seller states and category for
inspection.  No approval, hand-over or delivery time, review or label of a
later order enters a feature.

The model is a Spark ML pipeline (vector assembler, standard scaler and an
L2-regularised logistic regression), trained and applied as distributed
jobs and saved with ``PipelineModel.save`` so that scoring jobs load it.
The late rate falls steeply with the promised lead time and then flattens,
so the lead time enters as itself, its square and its inverse.  Indexed
states and categories, and gradient-boosted trees over them, were tried
and scored worse on later orders (they fit the training months' noise).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import date_of, day_span
from ..session import ensure_checkpoint_dir
from .views import category_name
from .warehouse import Warehouse

CUTOFF = "2018-06-01"
LABEL = "is_late"
NUMERIC = ("lead_days", "lead_days_sq", "lead_days_inv", "purchase_month", "purchase_weekday",
           "purchase_hour", "items", "price", "freight", "weight_g")
CLOSED_STATUSES = ("canceled", "unavailable")


def purchase_features(w: Warehouse) -> DataFrame:
    """One row per order: purchase-time features, the label and the order state."""
    products = w.products.select("product_id", category_name().alias("category"), "weight_g",
                                 (F.col("length_cm") * F.col("height_cm") * F.col("width_cm"))
                                 .alias("volume_cm3"))
    item_rows = (w.items.join(products, "product_id", "inner")
                 .join(w.sellers.select("seller_id", F.col("state").alias("seller_state")),
                       "seller_id", "inner"))
    per_order = item_rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("seller_id").alias("sellers"),
        F.sum("price").cast("double").alias("price"),
        F.sum("freight_value").cast("double").alias("freight"),
        F.sum("weight_g").cast("double").alias("weight_g"),
        F.sum("volume_cm3").cast("double").alias("volume_cm3"),
        F.min("seller_state").alias("seller_state"),
        F.min("category").alias("category"))
    orders = w.orders.join(w.customers.select("customer_id", F.col("state").alias("customer_state")),
                           "customer_id", "inner")
    purchase_date = date_of("purchase_ts")
    base = orders.join(per_order, "order_id", "left").select(
        "order_id", "order_status", "purchase_ts", "delivered_ts", "estimated_delivery_date",
        "customer_state", "seller_state", "category",
        day_span(purchase_date, F.col("estimated_delivery_date")).cast("double").alias("lead_days"),
        F.month(purchase_date).cast("double").alias("purchase_month"),
        F.dayofweek(purchase_date).cast("double").alias("purchase_weekday"),
        F.hour("purchase_ts").cast("double").alias("purchase_hour"),
        F.coalesce(F.col("items").cast("double"), F.lit(0.0)).alias("items"),
        F.coalesce(F.col("sellers").cast("double"), F.lit(0.0)).alias("sellers"),
        F.coalesce("price", F.lit(0.0)).alias("price"),
        F.coalesce("freight", F.lit(0.0)).alias("freight"),
        F.coalesce("weight_g", F.lit(0.0)).alias("weight_g"),
        F.coalesce("volume_cm3", F.lit(0.0)).alias("volume_cm3"),
        F.col("weight_g").isNotNull().cast("double").alias("known_weight"),
        (date_of("delivered_ts") > F.col("estimated_delivery_date")).cast("double").alias(LABEL))
    filled = base.fillna({"lead_days": 0.0, "purchase_month": 0.0, "purchase_weekday": 0.0,
                          "purchase_hour": 0.0})
    return (filled.withColumn("lead_days_sq", F.col("lead_days") * F.col("lead_days"))
            .withColumn("lead_days_inv", F.lit(1.0) / F.greatest(F.col("lead_days"), F.lit(1.0))))


def _pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=list(NUMERIC), outputCol="raw_features",
                                handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True,
                            withStd=True)
    model = LogisticRegression(labelCol=LABEL, featuresCol="features", regParam=0.01,
                               elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[assembler, scaler, model])


def _before(cutoff: str) -> F.Column:
    return F.col("purchase_ts") < F.lit(f"{cutoff} 00:00:00").cast("timestamp_ntz")


def train(features: DataFrame, cutoff: str = CUTOFF) -> PipelineModel:
    """Fit on labelled orders purchased before ``cutoff`` only."""
    training = features.where(F.col(LABEL).isNotNull() & _before(cutoff))
    return _pipeline().fit(training)


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """``order_id, late_probability`` for the given feature rows."""
    scored = model.transform(orders)
    return scored.select("order_id", vector_to_array("probability")[1].alias("late_probability"))


def late_delivery_model(w: Warehouse, model_path: str, cutoff: str = CUTOFF) -> DataFrame:
    """Train before the cutoff, save the model, and score the later holdout orders."""
    ensure_checkpoint_dir(w.orders.sparkSession)
    # Fitting reads the features several times; compute them once.
    features = purchase_features(w).checkpoint(eager=True)
    model = train(features, cutoff)
    model.write().save(model_path)
    holdout = features.where(F.col(LABEL).isNotNull() & ~_before(cutoff)
                             & F.col("purchase_ts").isNotNull())
    return score(PipelineModel.load(model_path), holdout)


def late_delivery_scoring(features: DataFrame, model_path: str) -> DataFrame:
    """Score every open order (not delivered, with an estimate, not closed) of ``purchase_features``."""
    open_orders = features.where(F.col("delivered_ts").isNull()
                                 & F.col("estimated_delivery_date").isNotNull()
                                 & ~F.col("order_status").isin(*CLOSED_STATUSES))
    return score(PipelineModel.load(model_path), open_orders)


def holdout_auc(w: Warehouse, scores: DataFrame, cutoff: str = CUTOFF) -> float:
    """Area under the ROC curve of holdout scores against the true lateness."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    labels = purchase_features(w).where(F.col(LABEL).isNotNull() & ~_before(cutoff)).select(
        "order_id", LABEL)
    joined = scores.join(labels, "order_id", "inner")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol=LABEL,
                                              metricName="areaUnderROC")
    return evaluator.evaluate(joined)
