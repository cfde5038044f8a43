"""Revenue, logistics and satisfaction indicators over the marts.

Shared definitions:

* revenue (``ca``): exact sum of item prices, freight excluded, every status
  and negative prices included, rounded half up to 2 decimals;
* delivered: the delivery date is known, whatever the status;
* lead time: calendar days from purchase date to delivery date;
* late: delivered strictly after the promised timestamp; no promise is on time;
* score: mean of the known review scores, rounded half up to 2 decimals.

Rankings sort on the rounded measure, break ties on the group key ascending
with nulls last, and keep ``limit`` rows (10 by default).

Order counts named ``nb_commandes`` follow the historical reports: in
``status_counts`` they count item rows, in ``payment_mix`` payment rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import (
    exact_percent, exact_sum, half_up, is_late, lead_days, month_start, percent, round_mean,
)

TOP = 10


def _delivered(delivery: DataFrame) -> DataFrame:
    return delivery.where(F.col("order_delivered_customer_date").isNotNull())


def _ranked(df: DataFrame, measure: str, keys: list[str], limit: int | None) -> DataFrame:
    ordered = df.orderBy(F.col(measure).desc_nulls_last(),
                         *[F.col(k).asc_nulls_last() for k in keys])
    return ordered.limit(limit) if limit is not None else ordered


def _revenue_by(sales: DataFrame, keys: list[Column | str]) -> DataFrame:
    return sales.groupBy(*keys).agg(half_up(exact_sum("price"), 2).alias("ca"))


def revenue_total(sales: DataFrame) -> DataFrame:
    """Total revenue of the sales mart (null when it is empty)."""
    return sales.agg(half_up(exact_sum("price"), 2).alias("ca_total"))


def revenue_monthly(sales: DataFrame) -> DataFrame:
    """Revenue per month of purchase; a missing purchase time is a null month."""
    return (sales.groupBy(month_start().alias("mois"))
            .agg(half_up(exact_sum("price"), 2).alias("ca_mensuel"))
            .orderBy(F.col("mois").asc_nulls_first()))


def average_basket(sales: DataFrame) -> DataFrame:
    """Mean over orders of the order's unrounded price total."""
    baskets = sales.groupBy("order_id").agg(exact_sum("price").alias("basket"))
    return baskets.agg(half_up(F.avg("basket"), 2).alias("panier_moyen"))


def top_categories(sales: DataFrame, limit: int | None = TOP) -> DataFrame:
    """English categories by revenue; untranslated categories form the null group."""
    return _ranked(_revenue_by(sales, ["product_category_name_english"]), "ca",
                   ["product_category_name_english"], limit)


def top_sellers(sales: DataFrame, limit: int | None = TOP) -> DataFrame:
    """Sellers by revenue."""
    return _ranked(_revenue_by(sales, ["seller_id"]), "ca", ["seller_id"], limit)


def lead_time_mean(delivery: DataFrame) -> DataFrame:
    """Mean lead time in days of delivered order-seller rows, 1 decimal."""
    return _delivered(delivery).agg(round_mean(lead_days(), 1).alias("delai_moyen_jours"))


def late_rate(delivery: DataFrame) -> DataFrame:
    """Percentage of delivered order-seller rows delivered late, 2 decimals."""
    return _delivered(delivery).agg(
        percent(F.sum(is_late().cast("long")), F.count(F.lit(1)), 2).alias("taux_retard_pct"))


def review_score_mean(delivery: DataFrame) -> DataFrame:
    """Mean review score over all order-seller rows, delivered or not."""
    return delivery.agg(round_mean("review_score", 2).alias("note_moyenne"))


def _lateness_label() -> Column:
    return F.when(is_late(), F.lit("retard")).otherwise(F.lit("a_temps"))


def score_by_lateness(delivery: DataFrame) -> DataFrame:
    """Mean review score of late ('retard') and on-time ('a_temps') delivered rows."""
    return (_delivered(delivery).groupBy(_lateness_label().alias("en_retard"))
            .agg(round_mean("review_score", 2).alias("note_moyenne")))


def payment_mix(payments: DataFrame) -> DataFrame:
    """Payment rows (``nb_commandes``) and summed value per payment type, most used first."""
    return (payments.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("nb_commandes"),
                 half_up(exact_sum("payment_value"), 2).alias("montant_total"))
            .orderBy(F.col("nb_commandes").desc(), F.col("payment_type").asc_nulls_last()))


def revenue_by_state(sales: DataFrame, limit: int | None = TOP) -> DataFrame:
    """Customer states by revenue."""
    return _ranked(_revenue_by(sales, ["customer_state"]), "ca", ["customer_state"], limit)


def status_counts(sales: DataFrame) -> DataFrame:
    """Item rows (``nb_commandes``) per order status text as stored, most frequent first."""
    return (sales.groupBy("order_status").agg(F.count(F.lit(1)).alias("nb_commandes"))
            .orderBy(F.col("nb_commandes").desc(), F.col("order_status").asc_nulls_last()))


def score_by_category(delivery: DataFrame, sales: DataFrame, limit: int | None = TOP,
                      weight_by_item: bool = False) -> DataFrame:
    """Categories by mean review score.

    Each order-seller row counts once toward every English category of its
    order (distinct order-category pairs). With ``weight_by_item`` the pairs
    are not made distinct, so a row counts once per item of the category.
    """
    pairs = sales.select("order_id", "product_category_name_english")
    if not weight_by_item:
        pairs = pairs.distinct()
    scored = (delivery.select("order_id", "review_score")
              .join(pairs, "order_id", "left")
              .groupBy("product_category_name_english")
              .agg(round_mean("review_score", 2).alias("note_moyenne")))
    return _ranked(scored, "note_moyenne", ["product_category_name_english"], limit)


def lead_time_by_state(delivery: DataFrame, limit: int | None = TOP) -> DataFrame:
    """Customer states by mean lead time of delivered rows, slowest first."""
    per_state = (_delivered(delivery).groupBy("customer_state")
                 .agg(round_mean(lead_days(), 1).alias("delai_moyen_jours")))
    return _ranked(per_state, "delai_moyen_jours", ["customer_state"], limit)


def revenue_by_seller_state(sales: DataFrame, limit: int | None = TOP) -> DataFrame:
    """Sellers, with their own state, by revenue."""
    return _ranked(_revenue_by(sales, ["seller_id", "seller_state"]), "ca",
                   ["seller_id", "seller_state"], limit)


# The fifteen indicators written as gold tables, by name, with the marts they read.
KPI_INPUTS = {
    "revenue_total": ("sales",),
    "revenue_monthly": ("sales",),
    "average_basket": ("sales",),
    "top_categories": ("sales",),
    "top_sellers": ("sales",),
    "lead_time_mean": ("delivery",),
    "late_rate": ("delivery",),
    "review_score_mean": ("delivery",),
    "score_by_lateness": ("delivery",),
    "payment_mix": ("payments",),
    "revenue_by_state": ("sales",),
    "status_counts": ("sales",),
    "score_by_category": ("delivery", "sales"),
    "lead_time_by_state": ("delivery",),
    "revenue_by_seller_state": ("sales",),
}


def kpi(name: str, marts: dict[str, DataFrame]) -> DataFrame:
    """Indicator ``name`` computed from ``marts`` (keys 'sales', 'delivery', 'payments')."""
    return globals()[name](*[marts[m] for m in KPI_INPUTS[name]])


def _delivery_measures(delivery: DataFrame, keys: list[str]) -> DataFrame:
    delivered = F.col("order_delivered_customer_date").isNotNull()
    return delivery.groupBy(*keys).agg(
        F.count_if(delivered).alias("delivered_rows"),
        round_mean(F.when(delivered, lead_days()), 1).alias("delai_moyen_jours"),
        F.sum(F.when(delivered & is_late(), 1).otherwise(0)).alias("_late_rows"),
        round_mean("review_score", 2).alias("note_moyenne"),
    ).withColumn("taux_retard_pct", percent(F.col("_late_rows"), F.col("delivered_rows"), 2))


def state_scorecard(sales: DataFrame, delivery: DataFrame) -> DataFrame:
    """Per customer state: revenue, items, delivered rows, lead time, late rate and score."""
    revenue = sales.groupBy("customer_state").agg(
        half_up(exact_sum("price"), 2).alias("ca"), F.count(F.lit(1)).alias("item_rows"))
    measures = _delivery_measures(delivery, ["customer_state"])
    return (revenue.join(measures, revenue["customer_state"].eqNullSafe(measures["customer_state"]),
                         "left")
            .select(revenue["customer_state"], "ca", "item_rows",
                    F.coalesce("delivered_rows", F.lit(0)).alias("delivered_rows"),
                    "delai_moyen_jours", "taux_retard_pct", "note_moyenne"))


def seller_scorecard(sales: DataFrame, delivery: DataFrame) -> DataFrame:
    """Per seller: revenue, items, distinct orders, late rate and mean score."""
    revenue = sales.groupBy("seller_id").agg(
        half_up(exact_sum("price"), 2).alias("ca"), F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_id").alias("order_count"))
    measures = _delivery_measures(delivery, ["seller_id"])
    return (revenue.join(measures, "seller_id", "left")
            .select("seller_id", "ca", "item_rows", "order_count", "taux_retard_pct",
                    "note_moyenne"))


def late_rate_monthly(delivery: DataFrame) -> DataFrame:
    """Delivered rows and late percentage per month of purchase."""
    return (_delivered(delivery).groupBy(month_start().alias("mois"))
            .agg(F.count(F.lit(1)).alias("delivered_rows"),
                 F.sum(is_late().cast("long")).alias("_late"))
            .select("mois", "delivered_rows",
                    percent(F.col("_late"), F.col("delivered_rows"), 2).alias("taux_retard_pct"))
            .orderBy(F.col("mois").asc_nulls_first()))


def payments_by_state(payments: DataFrame) -> DataFrame:
    """Payment rows and value per customer state and type; orphans form the null state."""
    return (payments.groupBy("customer_state", "payment_type")
            .agg(F.count(F.lit(1)).alias("nb_paiements"),
                 half_up(exact_sum("payment_value"), 2).alias("montant_total")))


def category_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per purchase month and English category."""
    return (sales.groupBy(month_start().alias("mois"), "product_category_name_english")
            .agg(half_up(exact_sum("price"), 2).alias("ca")))


def top_sellers_masked(sales: DataFrame, limit: int = TOP) -> DataFrame:
    """The seller ranking with each id replaced by 'Vendeur <position>', for publication.

    The unpartitioned window numbers at most ``limit`` rows.
    """
    ranking = top_sellers(sales, limit)
    position = F.row_number().over(
        Window.orderBy(F.col("ca").desc_nulls_last(), F.col("seller_id").asc_nulls_last()))
    return (ranking.select(F.concat(F.lit("Vendeur "), position.cast("string")).alias("seller_id"),
                           F.col("ca").alias("revenue"), position.alias("_position"))
            .orderBy("_position").drop("_position"))


def payment_share(mix: DataFrame) -> DataFrame:
    """Each payment type's percentage of payment rows and of payment value, 1 decimal.

    The window over all types runs on the few aggregated rows of the mix.
    """
    everything = Window.partitionBy()
    value = F.col("montant_total").cast("decimal(30,2)")
    total_value = F.sum(value).over(everything)
    total_count = F.sum("nb_commandes").over(everything)
    return mix.select(
        "payment_type",
        percent(F.col("nb_commandes"), total_count, 1).alias("count_pct"),
        exact_percent(value, total_value, 1).alias("value_pct"),
    )


def delivery_vs_estimate_by_state(delivery: DataFrame) -> DataFrame:
    """Per customer state: how many days before the promised date deliveries arrive.

    Over delivered order-seller rows with a promise: ``days_early`` is the
    promised calendar date minus the delivery date (negative when late),
    averaged and rounded half up to 1 decimal; ``on_time_pct`` is the share
    not delivered after the promised timestamp, 2 decimals.
    """
    promised = _delivered(delivery).where(F.col("order_estimated_delivery_date").isNotNull())
    days_early = F.datediff(F.to_date("order_estimated_delivery_date"),
                            F.to_date("order_delivered_customer_date"))
    return (promised.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("delivered_rows"),
                 round_mean(days_early, 1).alias("mean_days_early"),
                 F.sum((~is_late()).cast("long")).alias("_on_time"))
            .select("customer_state", "delivered_rows", "mean_days_early",
                    percent(F.col("_on_time"), F.col("delivered_rows"), 2).alias("on_time_pct"))
            .orderBy(F.col("customer_state").asc_nulls_last()))


def freight_share_by_category(sales: DataFrame) -> DataFrame:
    """Per English category: item rows and freight as a percentage of price (2 decimals)."""
    return (sales.groupBy("product_category_name_english")
            .agg(F.count(F.lit(1)).alias("item_rows"),
                 exact_sum("freight_value").alias("_freight"), exact_sum("price").alias("_price"))
            .select("product_category_name_english", "item_rows",
                    exact_percent(F.col("_freight"), F.col("_price"), 2).alias("freight_pct"))
            .orderBy(F.col("product_category_name_english").asc_nulls_last()))


MIN_SELLER_ROWS = 5


def seller_lead_time_ranking(delivery: DataFrame, limit: int = TOP,
                             min_rows: int = MIN_SELLER_ROWS) -> DataFrame:
    """Sellers with the slowest mean lead time over at least ``min_rows`` delivered rows."""
    per_seller = (_delivered(delivery).where(F.col("order_purchase_timestamp").isNotNull())
                  .groupBy("seller_id")
                  .agg(F.count(F.lit(1)).alias("delivered_rows"),
                       round_mean(lead_days(), 1).alias("delai_moyen_jours"))
                  .where(F.col("delivered_rows") >= min_rows))
    return (per_seller.orderBy(F.col("delai_moyen_jours").desc_nulls_last(),
                               F.col("seller_id").asc_nulls_last())
            .limit(limit))


def state_trade_flows(sales: DataFrame) -> DataFrame:
    """Item rows and revenue per (seller state, customer state) pair: who sells to whom."""
    return (sales.groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("item_rows"),
                 half_up(exact_sum("price"), 2).alias("ca")))
