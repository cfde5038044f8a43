"""Declared layouts of the nine raw marketplace tables and their layer names."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw tables in the order the jobs load them, with their declared column types.
RAW_SCHEMAS: dict[str, str] = {
    "market_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz"),
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
        "customer_city string, customer_state string"),
    "order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double"),
    "order_payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value double"),
    "order_reviews": (
        "review_id string, order_id string, review_score string, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz"),
    "products": (
        "product_id string, product_category_name string, product_name_lenght int, "
        "product_description_lenght int, product_photos_qty int, product_weight_g int, "
        "product_length_cm int, product_height_cm int, product_width_cm int"),
    "sellers": (
        "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string"),
    "geolocation": (
        "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"),
    "category_translation": (
        "product_category_name string, product_category_name_english string"),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Name of each raw table's cleaned copy in the silver layer.
SILVER_NAMES: dict[str, str] = {
    "market_orders": "orders",
    "customers": "customers",
    "order_items": "order_items",
    "order_payments": "payments",
    "order_reviews": "reviews",
    "products": "products",
    "sellers": "sellers",
    "geolocation": "geolocation",
    "category_translation": "product_category_translation",
}

# Logical key of each raw table, as the duplicate-key check reads it.
LOGICAL_KEYS: dict[str, tuple[str, ...]] = {
    "market_orders": ("order_id",),
    "customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_translation": ("product_category_name",),
}


def raw_schema(name: str) -> StructType:
    """The declared StructType of raw table ``name``."""
    return StructType.fromDDL(RAW_SCHEMAS[name])
