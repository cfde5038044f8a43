"""Reports on buyers, baskets, payments and sellers of one folder of raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import baskets, buyers, concentration, demand, lateness
from emporium.plans.inputs import Marketplace
from emporium.session import run_folder


def buyer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """How many of the people who first bought in a month buy again in each later month."""
    m = Marketplace(spark, source)
    return buyers.cohort_retention(m.orders, m.customers)


def buyer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Every buyer by how recently, how often and for how much they bought."""
    m = Marketplace(spark, source)
    return buyers.rfm_scores(m.orders, m.customers, m.items)


def categories_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of product categories that share orders, with their lift."""
    m = Marketplace(spark, source)
    return baskets.categories_together(m.items, m.products)


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose payments don't add up to their items."""
    m = Marketplace(spark, source)
    return baskets.payment_differences(m.items, m.payments)


def seller_revenue_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Every seller by rank, with the share of revenue earned down to that rank."""
    return concentration.seller_concentration(Marketplace(spark, source).sales)


def late_delivery_model(spark: SparkSession, source: str) -> DataFrame:
    """Learn from past deliveries which orders arrive late, store the model, and score newer orders."""
    m = Marketplace(spark, source)
    tables = m.orders, m.items, m.customers, m.sellers
    model = lateness.train_late_model(*tables, f"{run_folder(spark, 'models')}/late_delivery")
    return lateness.score_orders(model, *tables)


def category_demand_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Items expected per category in the months after the last known one."""
    m = Marketplace(spark, source)
    return demand.category_forecast(m.items, m.orders, m.products)
