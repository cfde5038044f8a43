"""Marts and exploratory joins of one folder of raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import marts, quality
from emporium.plans.inputs import Marketplace


def items_base(spark: SparkSession, source: str) -> DataFrame:
    """The wide item table: items with order, product, seller, customer and English category."""
    return Marketplace(spark, source).items_base


def mart_sales(spark: SparkSession, source: str) -> DataFrame:
    """Sales mart: one row per item of the wide item table."""
    return Marketplace(spark, source).sales


def mart_delivery(spark: SparkSession, source: str) -> DataFrame:
    """Delivery mart: one row per order and seller with the order's chosen review."""
    return Marketplace(spark, source).delivery


def mart_payments(spark: SparkSession, source: str) -> DataFrame:
    """Payments mart: every silver payment with order and customer context."""
    return Marketplace(spark, source).payments_mart


def mart_geo(spark: SparkSession, source: str) -> DataFrame:
    """Geography mart: item rows with the customer zip's mean coordinates."""
    return Marketplace(spark, source).geo


def orders_with_customers(spark: SparkSession, source: str) -> DataFrame:
    """Every silver order with its customer's city."""
    m = Marketplace(spark, source)
    return marts.orders_with_customers(m.orders, m.customers)


def orders_with_items(spark: SparkSession, source: str) -> DataFrame:
    """Every silver order with its items, orders without items kept."""
    m = Marketplace(spark, source)
    return marts.orders_with_items(m.orders, m.items)


def products_with_sales(spark: SparkSession, source: str) -> DataFrame:
    """Every silver product with its sold items' prices, unsold products kept."""
    m = Marketplace(spark, source)
    return marts.products_with_sales(m.products, m.items)


def orders_with_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Every silver order with all its review scores, unreviewed orders kept."""
    m = Marketplace(spark, source)
    return marts.orders_with_reviews(m.orders, m.reviews)


def orphan_rows_report(spark: SparkSession, source: str) -> DataFrame:
    """Counts of silver rows whose parent is missing, per reference."""
    m = Marketplace(spark, source)
    return quality.orphan_rows_report(m.orders, m.customers, m.items, m.payments, m.reviews,
                                      m.products, m.sellers)
