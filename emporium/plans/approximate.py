"""Approximate distinct counts and quantiles of one folder of raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import approximate
from emporium.plans.inputs import Marketplace


def approx_distinct_buyers_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Orders and approximate distinct buyers per purchase month."""
    m = Marketplace(spark, source)
    return approximate.approx_distinct_buyers_monthly(m.orders, m.customers)


def approx_lead_time_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and 90th-percentile lead days per customer state."""
    return approximate.approx_lead_time_quantiles(Marketplace(spark, source).delivery)


def approx_basket_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and 90th-percentile basket per purchase month."""
    return approximate.approx_basket_quantiles(Marketplace(spark, source).sales)
