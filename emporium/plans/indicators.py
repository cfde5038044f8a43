"""Indicators and scorecards of one folder of raw exports, computed through the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import exploration, geography
from emporium.operators import indicators as ind
from emporium.plans.inputs import Marketplace


def revenue_total(spark: SparkSession, source: str) -> DataFrame:
    """Total revenue of the sales mart, 2 decimals."""
    return ind.revenue_total(Marketplace(spark, source).sales)


def revenue_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Revenue per month of purchase."""
    return ind.revenue_monthly(Marketplace(spark, source).sales)


def average_basket(spark: SparkSession, source: str) -> DataFrame:
    """Mean order basket."""
    return ind.average_basket(Marketplace(spark, source).sales)


def top_categories(spark: SparkSession, source: str) -> DataFrame:
    """The ten English categories with the most revenue."""
    return ind.top_categories(Marketplace(spark, source).sales)


def top_sellers(spark: SparkSession, source: str) -> DataFrame:
    """The ten sellers with the most revenue."""
    return ind.top_sellers(Marketplace(spark, source).sales)


def lead_time_mean(spark: SparkSession, source: str) -> DataFrame:
    """Mean days from purchase to delivery over delivered order-seller rows."""
    return ind.lead_time_mean(Marketplace(spark, source).delivery)


def late_rate(spark: SparkSession, source: str) -> DataFrame:
    """Percentage of delivered order-seller rows delivered late."""
    return ind.late_rate(Marketplace(spark, source).delivery)


def review_score_mean(spark: SparkSession, source: str) -> DataFrame:
    """Mean review score over all order-seller rows."""
    return ind.review_score_mean(Marketplace(spark, source).delivery)


def score_by_lateness(spark: SparkSession, source: str) -> DataFrame:
    """Mean review score of late versus on-time delivered rows."""
    return ind.score_by_lateness(Marketplace(spark, source).delivery)


def payment_mix(spark: SparkSession, source: str) -> DataFrame:
    """Payment rows and value per payment type.

    The payments mart joins orders and customers with left joins on keys the
    cleaners make unique, so it holds each silver payment exactly once; the
    mix reads only payment columns and is therefore taken from the silver
    payments directly, without the two joins.
    """
    return ind.payment_mix(Marketplace(spark, source).payments)


def revenue_by_state(spark: SparkSession, source: str) -> DataFrame:
    """The ten customer states with the most revenue."""
    return ind.revenue_by_state(Marketplace(spark, source).sales)


def status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Item rows per order status."""
    return ind.status_counts(Marketplace(spark, source).sales)


def score_by_category(spark: SparkSession, source: str) -> DataFrame:
    """The ten English categories with the best mean review score."""
    m = Marketplace(spark, source).with_stored_items()
    return ind.score_by_category(m.delivery, m.sales)


def lead_time_by_state(spark: SparkSession, source: str) -> DataFrame:
    """The ten customer states with the slowest mean delivery."""
    return ind.lead_time_by_state(Marketplace(spark, source).delivery)


def revenue_by_seller_state(spark: SparkSession, source: str) -> DataFrame:
    """The ten sellers with the most revenue, with their state."""
    return ind.revenue_by_seller_state(Marketplace(spark, source).sales)


def state_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Per customer state: revenue, items, delivered rows, lead time, late rate, score."""
    m = Marketplace(spark, source).with_stored_items()
    return ind.state_scorecard(m.sales, m.delivery)


def seller_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Per seller: revenue, items, orders, late rate and mean score."""
    m = Marketplace(spark, source).with_stored_items()
    return ind.seller_scorecard(m.sales, m.delivery)


def late_rate_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Late-delivery percentage per month of purchase."""
    return ind.late_rate_monthly(Marketplace(spark, source).delivery)


def payments_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Payment rows and value per customer state and payment type."""
    return ind.payments_by_state(Marketplace(spark, source).payments_mart)


def category_monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Revenue per purchase month and English category."""
    return ind.category_monthly_revenue(Marketplace(spark, source).sales)


def top_sellers_masked(spark: SparkSession, source: str) -> DataFrame:
    """The top-ten seller ranking with ids replaced by rank labels."""
    return ind.top_sellers_masked(Marketplace(spark, source).sales)


def payment_share(spark: SparkSession, source: str) -> DataFrame:
    """Each payment type's share of payment rows and value."""
    return ind.payment_share(payment_mix(spark, source))


def item_revenue_total(spark: SparkSession, source: str) -> DataFrame:
    """Unrounded revenue of all silver items."""
    return exploration.item_revenue_total(Marketplace(spark, source).items)


def item_revenue_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Unrounded silver item revenue per 'yyyy-MM' purchase month."""
    m = Marketplace(spark, source)
    return exploration.item_revenue_monthly(m.items, m.orders)


def item_top_categories(spark: SparkSession, source: str) -> DataFrame:
    """The ten untranslated categories with the most silver item revenue."""
    m = Marketplace(spark, source)
    return exploration.item_top_categories(m.items, m.products)


def item_top_sellers(spark: SparkSession, source: str) -> DataFrame:
    """The ten sellers with the most silver item revenue."""
    return exploration.item_top_sellers(Marketplace(spark, source).items)


def all_reviews_mean(spark: SparkSession, source: str) -> DataFrame:
    """Unrounded mean score of all silver reviews."""
    return exploration.all_reviews_mean(Marketplace(spark, source).reviews)


def order_delay_impact(spark: SparkSession, source: str) -> DataFrame:
    """Mean score of delivered orders, late versus on time."""
    m = Marketplace(spark, source)
    return exploration.order_delay_impact(m.orders, m.reviews)


def delivery_vs_estimate_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Days delivered ahead of the promise and on-time share per customer state."""
    return ind.delivery_vs_estimate_by_state(Marketplace(spark, source).delivery)


def freight_share_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Freight as a percentage of price per English category."""
    return ind.freight_share_by_category(Marketplace(spark, source).sales)


def seller_lead_time_ranking(spark: SparkSession, source: str) -> DataFrame:
    """The ten sellers with the slowest deliveries, over at least five delivered rows."""
    return ind.seller_lead_time_ranking(Marketplace(spark, source).delivery)


def repeat_buyer_share_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Buying persons per month and the share who had bought before."""
    m = Marketplace(spark, source)
    return exploration.repeat_buyer_share_monthly(m.orders, m.customers)


def state_trade_flows(spark: SparkSession, source: str) -> DataFrame:
    """Item rows and revenue per seller state and customer state."""
    return ind.state_trade_flows(Marketplace(spark, source).sales)


def delivery_distance_bands(spark: SparkSession, source: str) -> DataFrame:
    """Delivered order-seller rows, distance and lead time per seller-to-customer distance band."""
    m = Marketplace(spark, source)
    return geography.delivery_distance_bands(m.items_base, m.raw("geolocation"))
