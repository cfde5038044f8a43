"""Cleaned tables of one folder of raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import cleaning
from emporium.plans.inputs import Marketplace


def clean_orders(spark: SparkSession, source: str) -> DataFrame:
    """Silver orders: one per order id, both ids present, possible dates only."""
    return Marketplace(spark, source).orders


def clean_customers(spark: SparkSession, source: str) -> DataFrame:
    """Silver customers: one per customer id, 'unknown' for a missing city or state."""
    return Marketplace(spark, source).customers


def clean_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Silver items: distinct rows with order, product and seller; amounts default to 0.0."""
    return Marketplace(spark, source).items


def clean_payments(spark: SparkSession, source: str) -> DataFrame:
    """Silver payments: distinct rows with an order id and defaults for missing values."""
    return Marketplace(spark, source).payments


def clean_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Silver reviews: one per (review, order), lenient integer score, empty missing text."""
    return Marketplace(spark, source).reviews


def clean_products(spark: SparkSession, source: str) -> DataFrame:
    """Silver products: one per product id, 'unknown' category and zero missing dimensions."""
    return Marketplace(spark, source).products


def clean_geolocation(spark: SparkSession, source: str) -> DataFrame:
    """Silver geolocation: mean coordinates per zip, city and state."""
    return Marketplace(spark, source).geolocation


def clean_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Silver sellers: one per seller id, 'unknown' for a missing city or state."""
    return Marketplace(spark, source).sellers


def clean_category(spark: SparkSession, source: str) -> DataFrame:
    """Silver category translation: distinct rows with a category name."""
    return Marketplace(spark, source).translation


def review_score_guard(spark: SparkSession, source: str) -> DataFrame:
    """Raw reviews with every score that is not exactly one digit 1-5 blanked out."""
    return cleaning.review_score_guard(Marketplace(spark, source).raw("order_reviews"))
