"""Which orders will arrive after the promised date, judged when they are bought.

Features are what is known at purchase: the promise, the basket, the buyer's and the
sellers' states, and how often sellers delivered late before. That history ends at a
fixed date before the first order it is used for, so no order tells about itself.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.measures import is_late

CUT_OFF = date(2023, 7, 1)
# Orders bought this long before the cut-off are learned from; history for them is older still.
LEARNED_DAYS = 365
# A seller without history counts as this many deliveries of average lateness.
PRIOR_DELIVERIES = 20

FEATURES = ("promised_days", "items", "sellers", "log_price", "log_freight", "other_state", "seller_late_share")


def late_history(orders: DataFrame, items: DataFrame, before: date) -> DataFrame:
    """(seller_id, seller_late_share) over orders bought and delivered before a date, drawn towards the mean of all."""
    past = orders.where((F.col("order_delivered_customer_date") < F.lit(before))
                        & (F.col("order_purchase_timestamp") < F.lit(before)))
    sold = (items.select("order_id", "seller_id").distinct()
            .join(past.select("order_id", is_late().cast("double").alias("late")), "order_id"))
    mean = sold.agg(F.coalesce(F.avg("late"), F.lit(0.0)).alias("_mean"))
    return (sold.groupBy("seller_id").agg(F.sum("late").alias("_late"), F.count(F.lit(1)).alias("_sold")).crossJoin(mean)
            .select("seller_id", ((F.col("_late") + PRIOR_DELIVERIES * F.col("_mean"))
                                  / (F.col("_sold") + PRIOR_DELIVERIES)).alias("seller_late_share"), "_mean"))


def purchase_facts(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                   history: DataFrame) -> DataFrame:
    """``orders`` with the features, none of which reads their status, approval, hand-off or delivery."""
    lines = (items.select("order_id", "seller_id", "price", "freight_value")
             .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
             .join(history.select("seller_id", "seller_late_share"), "seller_id", "left"))
    baskets = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.approx_count_distinct("seller_id").alias("sellers"),
        F.log1p(F.greatest(F.sum("price"), F.lit(0.0))).alias("log_price"),
        F.log1p(F.greatest(F.sum("freight_value"), F.lit(0.0))).alias("log_freight"),
        F.max("seller_state").alias("_seller_state"), F.max("seller_late_share").alias("seller_late_share"))
    promised = F.unix_timestamp("order_estimated_delivery_date") - F.unix_timestamp("order_purchase_timestamp")
    mean = history.agg(F.coalesce(F.max("_mean"), F.lit(0.0)).alias("_mean"))
    facts = (orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
             .join(baskets, "order_id", "left").crossJoin(mean)
             .withColumn("promised_days", promised / 86400)
             .withColumn("other_state", (F.col("_seller_state") != F.col("customer_state")).cast("double"))
             .withColumn("seller_late_share", F.coalesce("seller_late_share", "_mean")))
    return facts.fillna(0, list(FEATURES))


def train_late_model(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, path: str,
                     cut_off: date = CUT_OFF) -> PipelineModel | None:
    """Learn from orders delivered before ``cut_off``, store the model at ``path`` and load it.

    None if these orders were all late or all on time, so that there is nothing to tell apart.
    """
    start = cut_off - timedelta(days=LEARNED_DAYS)
    learned = orders.where((F.col("order_purchase_timestamp") >= F.lit(start))
                           & (F.col("order_delivered_customer_date") < F.lit(cut_off))
                           & F.col("order_estimated_delivery_date").isNotNull())
    labelled = purchase_facts(learned, items, customers, sellers, late_history(orders, items, start)).withColumn(
        "label", is_late().cast("double"))
    if labelled.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", probabilityCol="_probability",
                           rawPredictionCol="_raw", predictionCol="_prediction", regParam=0.001),
    ]).fit(labelled)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def score_orders(model: PipelineModel | None, orders: DataFrame, items: DataFrame, customers: DataFrame,
                 sellers: DataFrame, cut_off: date = CUT_OFF) -> DataFrame:
    """(order_id, p_late) of orders bought from ``cut_off`` on that have a promised date; 0.5 without a model."""
    newer = orders.where((F.col("order_purchase_timestamp") >= F.lit(cut_off))
                         & F.col("order_estimated_delivery_date").isNotNull())
    if model is None:
        return newer.select("order_id", F.lit(0.5).alias("p_late"))
    facts = purchase_facts(newer, items, customers, sellers, late_history(orders, items, cut_off))
    return model.transform(facts).select("order_id", vector_to_array("_probability")[1].alias("p_late"))
