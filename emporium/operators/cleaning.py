"""Silver-layer cleaners, one per raw table.

Each cleaner runs its steps in a fixed order: keyed deduplication first, then
required columns, then defaults, then row rules. Deduplication therefore sees
the raw values, so a copy that later fails a rule is not replaced by another
copy, and defaults can make two kept rows equal (both stay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.measures import lenient_int
from emporium.functions.ordering import first_per_key

UNKNOWN = "unknown"
NEUTRAL_SCORE = 3


def _zero_if_missing(column: str) -> F.Column:
    """0.0 for a null or NaN double, else the value."""
    c = F.col(column)
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def possible_dates() -> F.Column:
    """Whether an order's dates can have happened; null where a date to compare with is missing."""
    delivered = F.col("order_delivered_customer_date")
    purchased = F.col("order_purchase_timestamp")
    approved = F.col("order_approved_at")
    return (
        (delivered.isNull()
         | ((delivered >= purchased) & (delivered >= F.col("order_delivered_carrier_date"))))
        & (approved.isNull() | (approved >= purchased))
    )


def order_rules(orders: DataFrame) -> DataFrame:
    """The rules clean_orders applies after deduplication: ids, status default, dates."""
    return (orders
            .where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
            .withColumn("order_status", F.coalesce(F.col("order_status"), F.lit(UNKNOWN)))
            .where(possible_dates()))


def clean_orders(orders: DataFrame) -> DataFrame:
    """One order per order_id with both ids, a status, and possible dates.

    The survivor of an order_id (null included) is the first row when the
    other columns, in name order, are sorted ascending with nulls last. A
    survivor is kept only if it was delivered at or after both purchase and
    carrier hand-off (or not delivered), and approved at or after purchase
    (or not approved); a comparison with a missing date fails.
    """
    return order_rules(first_per_key(orders, ["order_id"]))


def clean_customers(customers: DataFrame) -> DataFrame:
    """One customer per customer_id; a missing city or state becomes 'unknown'."""
    return (first_per_key(customers, ["customer_id"])
            .where(F.col("customer_id").isNotNull())
            .withColumns({
                "customer_city": F.coalesce(F.col("customer_city"), F.lit(UNKNOWN)),
                "customer_state": F.coalesce(F.col("customer_state"), F.lit(UNKNOWN)),
            }))


def item_rules(items: DataFrame) -> DataFrame:
    """The rules clean_order_items applies after deduplication: ids and amount defaults."""
    return (items
            .where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
                   & F.col("seller_id").isNotNull())
            .withColumns({
                "price": _zero_if_missing("price"),
                "freight_value": _zero_if_missing("freight_value"),
            }))


def clean_order_items(items: DataFrame) -> DataFrame:
    """Distinct item rows with order, product and seller; missing amounts become 0.0.

    Rows equal only after the defaults are filled all stay. Negative amounts stay.
    """
    return item_rules(items.distinct())


def payment_rules(payments: DataFrame) -> DataFrame:
    """The rules clean_payments applies after deduplication: order id and defaults."""
    return (payments
            .where(F.col("order_id").isNotNull())
            .withColumns({
                "payment_type": F.coalesce(F.col("payment_type"), F.lit(UNKNOWN)),
                "payment_installments": F.coalesce(F.col("payment_installments"), F.lit(1)),
                "payment_value": _zero_if_missing("payment_value"),
            }))


def clean_payments(payments: DataFrame) -> DataFrame:
    """Distinct payment rows with an order id; defaults for type, instalments and value."""
    return payment_rules(payments.distinct())


def review_rules(reviews: DataFrame) -> DataFrame:
    """The rules clean_reviews applies after deduplication: ids, score, comment defaults."""
    return (reviews
            .where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull())
            .withColumns({
                "review_score": F.coalesce(lenient_int("review_score"), F.lit(NEUTRAL_SCORE)),
                "review_comment_title": F.coalesce(F.col("review_comment_title"), F.lit("")),
                "review_comment_message": F.coalesce(F.col("review_comment_message"), F.lit("")),
            }))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """One review per (review_id, order_id); the score read leniently, 3 when unreadable.

    The survivor is chosen on the raw text of the score. Missing comment title
    and message become empty text.
    """
    return review_rules(first_per_key(reviews, ["review_id", "order_id"]))


def clean_products(products: DataFrame) -> DataFrame:
    """One product per product_id; category 'unknown' and zero dimensions when missing.

    Name length, description length and photo count stay null when missing.
    """
    zero = {c: F.coalesce(F.col(c), F.lit(0)) for c in
            ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")}
    return (first_per_key(products, ["product_id"])
            .where(F.col("product_id").isNotNull())
            .withColumns({
                "product_category_name": F.coalesce(F.col("product_category_name"), F.lit(UNKNOWN)),
                **zero,
            }))


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """One seller per seller_id; a missing city or state becomes 'unknown'."""
    return (first_per_key(sellers, ["seller_id"])
            .where(F.col("seller_id").isNotNull())
            .withColumns({
                "seller_city": F.coalesce(F.col("seller_city"), F.lit(UNKNOWN)),
                "seller_state": F.coalesce(F.col("seller_state"), F.lit(UNKNOWN)),
            }))


GEO_KEYS = ("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state")


def clean_geolocation(geolocation: DataFrame, keys: tuple[str, ...] = GEO_KEYS) -> DataFrame:
    """Mean coordinates per (zip, city, state), every reading counted.

    City and state compare exactly, so a zip read under two spellings gives
    two rows. ``keys`` can be narrowed to the zip alone for one row per zip.
    The aggregate is computed partially before the shuffle, so a zip holding
    a large share of all readings costs one partial row per map task.
    """
    return (geolocation
            .where(F.col("geolocation_zip_code_prefix").isNotNull())
            .groupBy(*keys)
            .agg(F.avg("geolocation_lat").alias("geolocation_lat"),
                 F.avg("geolocation_lng").alias("geolocation_lng")))


def clean_category(translation: DataFrame) -> DataFrame:
    """Distinct translation rows with a category name (two English names both stay)."""
    return (translation.distinct()
            .where(F.col("product_category_name").isNotNull()))


def guard_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Null out values of ``column`` that do not match the whole of ``pattern``."""
    c = F.col(column)
    return df.withColumn(column, F.when(c.rlike(pattern), c))


# A review score written as one digit from 1 to 5 and nothing else.
SCORE_PATTERN = r"\A[1-5]\z"


def review_score_guard(reviews: DataFrame) -> DataFrame:
    """Raw reviews with scores that are not exactly one digit 1-5 set to null."""
    return guard_pattern(reviews, "review_score", SCORE_PATTERN)


# Cleaner of each raw table.
CLEANERS = {
    "market_orders": clean_orders,
    "customers": clean_customers,
    "order_items": clean_order_items,
    "order_payments": clean_payments,
    "order_reviews": clean_reviews,
    "products": clean_products,
    "sellers": clean_sellers,
    "geolocation": clean_geolocation,
    "category_translation": clean_category,
}
