"""Raw tables without the rows of buyers who asked to be erased.

Erased buyers are remembered by a hash of their id, so the list that keeps them out
doesn't name them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables whose rows belong to an order.
ORDER_TABLES = ("order_items", "order_payments", "order_reviews")


def buyer_hashes(buyers: DataFrame) -> DataFrame:
    """(buyer_hash) of the different non-null ``customer_unique_id`` values of ``buyers``."""
    return (buyers.where("customer_unique_id is not null")
            .select(F.sha2("customer_unique_id", 256).alias("buyer_hash")).distinct())


def _without(df: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    return df.join(gone, key, "left_anti").select(*df.columns)


def without_buyers(raw: Mapping[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """``raw`` less all rows of the buyers in ``erased`` (buyer_hash).

    These are their customers rows, the orders of these rows, other rows with the ids of
    these orders, and what belongs to the orders. A null id equals nothing.
    """
    customers, orders = raw["customers"], raw["market_orders"]
    hashed = customers.withColumn("buyer_hash", F.sha2("customer_unique_id", 256))
    accounts = hashed.join(erased, "buyer_hash", "left_semi").select("customer_id").distinct()
    order_ids = orders.join(accounts, "customer_id", "left_semi").select("order_id").distinct()
    kept = dict(raw)
    kept["customers"] = hashed.join(erased, "buyer_hash", "left_anti").select(*customers.columns)
    kept["market_orders"] = _without(_without(orders, accounts, "customer_id"), order_ids, "order_id")
    for name in ORDER_TABLES:
        kept[name] = _without(raw[name], order_ids, "order_id")
    return kept
