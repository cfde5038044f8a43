"""Approximate distinct counts and quantiles, computed in one pass with bounded memory.

``approx_count_distinct`` keeps a HyperLogLog++ sketch per group and
``percentile_approx`` a quantile summary per group; both merge partial
results across tasks, so a month or state holding a large share of the rows
never has to be gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.measures import exact_sum, lead_days, month_start

# Relative standard deviation of the distinct-count sketch (errors well under 5%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_monthly(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and approximate distinct buying persons per purchase month.

    An order counts when its customer is known; the person is the customer's
    ``customer_unique_id``.
    """
    people = customers.select("customer_id", "customer_unique_id")
    return (orders.select("customer_id", "order_purchase_timestamp")
            .join(people, "customer_id", "inner")
            .groupBy(month_start().alias("mois"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customer_unique_id", DISTINCT_RSD)
                 .cast("double").alias("buyers_approx"))
            .orderBy(F.col("mois").asc_nulls_first()))


def _quantiles(value: str):
    q = F.percentile_approx(value, [0.5, 0.9], QUANTILE_ACCURACY)
    return q[0].cast("double"), q[1].cast("double")


def approx_lead_time_quantiles(delivery: DataFrame) -> DataFrame:
    """Delivered rows and approximate median and 90th-percentile lead days per customer state."""
    rows = (delivery
            .where(F.col("order_delivered_customer_date").isNotNull()
                   & F.col("order_purchase_timestamp").isNotNull())
            .select("customer_state", lead_days().alias("lead_days")))
    p50, p90 = _quantiles("lead_days")
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_rows"), p50.alias("p50_days"), p90.alias("p90_days"))


def approx_basket_quantiles(sales: DataFrame) -> DataFrame:
    """Orders and approximate median and 90th-percentile basket per purchase month."""
    baskets = (sales.groupBy("order_id", month_start().alias("mois"))
               .agg(exact_sum("price").cast("double").alias("basket")))
    p50, p90 = _quantiles("basket")
    return (baskets.groupBy("mois").agg(
        F.count(F.lit(1)).alias("orders"), p50.alias("p50_basket"), p90.alias("p90_basket"))
        .orderBy(F.col("mois").asc_nulls_first()))
