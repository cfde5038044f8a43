"""The wide item table, the four themed marts and the exploratory joins.

Grains, stated once here because every indicator depends on them:

* ``items_base`` / ``mart_sales``: one row per silver item that has an order,
  product, seller and customer, times the English names of its category.
* ``mart_delivery``: one row per (order, seller); a two-seller order counts twice.
* ``mart_payments``: one row per silver payment, orphans kept.
* ``mart_geo``: one row per item and matching (zip, city, state) group.

Items and payments never share a fact table: an order with two items and two
payments would otherwise count each item twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ITEMS_BASE_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
    "freight_value", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "product_category_name", "product_name_lenght",
    "product_description_lenght", "product_photos_qty", "product_weight_g", "product_length_cm",
    "product_height_cm", "product_width_cm", "seller_zip_code_prefix", "seller_city",
    "seller_state", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
    "customer_state", "product_category_name_english",
)

SALES_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "seller_state", "price",
    "freight_value", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
    "order_estimated_delivery_date", "product_category_name_english", "customer_id",
    "customer_state",
)

DELIVERY_TUPLE = (
    "order_id", "seller_id", "customer_state", "order_purchase_timestamp",
    "order_delivered_customer_date", "order_estimated_delivery_date", "order_status",
)

GEO_COLUMNS = (
    "order_id", "price", "freight_value", "order_purchase_timestamp",
    "product_category_name_english", "customer_state", "customer_city", "seller_state",
    "seller_city",
)


def shuffled_anew(df: DataFrame, key: str) -> DataFrame:
    """``df`` with its key computed again, so that a join on the key shuffles ``df`` right below the join.

    Adaptive execution can split a hot key's partition only there. A cleaned table is
    already partitioned by its key, and would otherwise be joined as it lies.
    """
    return df.withColumn(key, F.concat(F.col(key), F.lit("")))


def items_base(items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame,
               customers: DataFrame, translation: DataFrame) -> DataFrame:
    """Each silver item with its order, product, seller, customer and English category.

    Inner joins drop items lacking any parent; the translation join is a left
    join, so an untranslated category keeps its item once with a null name and
    a category with two names gives two rows.
    """
    return items_with_orders(items, orders.join(customers, "customer_id", "inner"), products, sellers, translation)


def items_with_orders(items: DataFrame, orders_with_customer: DataFrame, products: DataFrame, sellers: DataFrame,
                      translation: DataFrame) -> DataFrame:
    """The rows of :func:`items_base` from orders already joined with their customers.

    One seller or product can hold a large share of the items. Adaptive execution
    splits the partition of such a key over several tasks; the order join comes last,
    so the table leaves hash-partitioned by order.
    """
    categorised = products.join(translation, "product_category_name", "left")
    return (items.join(shuffled_anew(categorised, "product_id"), "product_id", "inner")
            .join(shuffled_anew(sellers, "seller_id"), "seller_id", "inner")
            .join(orders_with_customer, "order_id", "inner")
            .select(*ITEMS_BASE_COLUMNS))


def orders_with_known_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every silver order with all columns of its customer; ``customer_known`` is null where there is none."""
    return orders.join(customers.withColumn("customer_known", F.lit(True)), "customer_id", "left")


def mart_sales(base: DataFrame) -> DataFrame:
    """Sales mart: the item-level columns the revenue indicators read."""
    return base.select(*SALES_COLUMNS)


def chosen_review(reviews: DataFrame) -> DataFrame:
    """One review per order: latest answer time (nulls last), then lowest review id."""
    window = Window.partitionBy("order_id").orderBy(
        F.col("review_answer_timestamp").desc_nulls_last(), F.col("review_id").asc_nulls_last())
    return (reviews
            .select("order_id", "review_id", "review_answer_timestamp", "review_score",
                    "review_comment_message")
            .withColumn("_rank", F.row_number().over(window))
            .where(F.col("_rank") == 1)
            .select("order_id", "review_score", "review_comment_message"))


def mart_delivery(base: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivery mart: distinct (order, seller, delivery facts) with the order's chosen review.

    Joined first, the rows lie by order and need no second shuffle to become distinct.
    """
    return (base.select(*DELIVERY_TUPLE).join(chosen_review(reviews), "order_id", "left")
            .select(*DELIVERY_TUPLE, "review_score", "review_comment_message").distinct())


def mart_payments(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Payments mart: every silver payment with its order's status, time and customer state."""
    order_context = (orders.select("order_id", "customer_id", "order_status",
                                   "order_purchase_timestamp")
                     .join(customers.select("customer_id", "customer_state"), "customer_id", "left"))
    return payments_with_orders(payments, order_context)


def payments_with_orders(payments: DataFrame, order_context: DataFrame) -> DataFrame:
    """The rows of :func:`mart_payments` from orders already joined with their customers."""
    return (payments
            .join(order_context, "order_id", "left")
            .select("order_id", "payment_type", "payment_value", "payment_installments",
                    "payment_sequential", "order_status", "order_purchase_timestamp",
                    "customer_state"))


def mart_geo(base: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Geography mart: item rows with the mean coordinates of each group of the customer's zip."""
    places = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
        "geolocation_lat", "geolocation_lng")
    return (base.select(*GEO_COLUMNS, "customer_zip_code_prefix").join(places, "customer_zip_code_prefix", "left")
            .select(*GEO_COLUMNS, "geolocation_lat", "geolocation_lng"))


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every silver order with its customer's city (null when the customer is missing)."""
    return (orders.select("order_id", "customer_id", "order_status")
            .join(customers.select("customer_id", "customer_city"), "customer_id", "left")
            .select("order_id", "customer_id", "customer_city", "order_status"))


def orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every silver order with each of its items; an order without items once, with nulls."""
    return (orders.select("order_id")
            .join(items.select("order_id", "product_id", "price", "freight_value"),
                  "order_id", "left"))


def products_with_sales(products: DataFrame, items: DataFrame) -> DataFrame:
    """Every silver product with the price of each sold item; unsold products once.

    Built as sold items joined to their product plus the products no item names, found
    against the distinct sold product ids.
    """
    catalogue = products.select("product_id", "product_category_name")
    sold = (items.select("product_id", "price").join(shuffled_anew(catalogue, "product_id"), "product_id", "inner")
            .select("product_id", "product_category_name", "price"))
    unsold = (catalogue.join(items.select("product_id").distinct(), "product_id", "left_anti")
              .select("product_id", "product_category_name",
                      F.lit(None).cast("double").alias("price")))
    return sold.unionByName(unsold)


def orders_with_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every silver order with the score of each review; unreviewed orders once."""
    return (orders.select("order_id", "order_status")
            .join(reviews.select("order_id", "review_score"), "order_id", "left")
            .select("order_id", "review_score", "order_status"))
