"""Buyers over time: who comes back, and how much each is worth addressing.

A purchase is an order with a purchase time and a known customer. Customer ids are
made per order, so people are told apart by ``customer_unique_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import exact_percent, exact_sum, half_up, month_start
from emporium.operators.concentration import with_running_totals

SCORES = 5


def purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(order_id, customer_unique_id, order_purchase_timestamp) of every purchase, whatever its status."""
    return (orders.where(F.col("order_purchase_timestamp").isNotNull())
            .select("order_id", "customer_id", "order_purchase_timestamp")
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .select("order_id", "customer_unique_id", "order_purchase_timestamp"))


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: persons who bought again, and their share of the cohort."""
    active = purchases(orders, customers).select("customer_unique_id", month_start().alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    buyers = (active.withColumn("cohort_month", first)
              .groupBy("cohort_month", months.alias("months_since")).agg(F.count(F.lit(1)).alias("buyers")))
    # Everyone buys in month 0, so its count is the size of the cohort.
    size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return buyers.withColumn("retention_pct", exact_percent(F.col("buyers"), size, 2))


def _score(persons: DataFrame, value: str, name: str) -> DataFrame:
    """(value, name): 1 + the number of fifths of all persons that lie below the value."""
    counts = persons.groupBy(value).agg(F.count(F.lit(1)).alias("_persons"))
    ranked = with_running_totals(counts, [F.asc(value)], "_persons")
    total = persons.agg(F.count(F.lit(1)).alias("_total"))
    below = F.col("running") - F.col("_persons")
    return ranked.crossJoin(total).select(
        value, (1 + F.floor(below * SCORES / F.col("_total"))).cast("int").alias(name))


def rfm_scores(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Per person: last purchase, number of orders and money spent, each with a score from 1 to 5."""
    spent = items.groupBy("order_id").agg(exact_sum("price").alias("spent"))
    persons = (purchases(orders, customers).join(spent, "order_id", "left")
               .groupBy("customer_unique_id")
               .agg(F.to_date(F.max("order_purchase_timestamp")).alias("last_purchase"),
                    F.count(F.lit(1)).alias("orders"),
                    half_up(F.coalesce(F.sum("spent"), F.lit(0)), 2).alias("spent")))
    scored = persons
    for value, name in (("last_purchase", "recency_score"), ("orders", "frequency_score"), ("spent", "value_score")):
        scored = scored.join(_score(persons, value, name), value)
    return scored.select("customer_unique_id", "last_purchase", "orders", "spent",
                         "recency_score", "frequency_score", "value_score")
