"""Lazy access to the raw, silver and mart tables of one folder of raw exports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import cleaning, marts
from emporium.session import run_folder, shared_dir
from emporium.sources.lake import Lake
from emporium.sources.raw import read_raw
from emporium.tables import RAW_TABLES


class Marketplace:
    """The tables derived from the raw exports in ``source``.

    Nothing is read or computed until a table is used; each table's plan is
    built once per instance, so a report that reads two marts shares their
    common subplans (Spark reuses identical exchanges within one query).
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.source, name)
        return self._raw[name]

    def raw_tables(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in RAW_TABLES}

    # Silver tables.
    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("market_orders"))

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw("customers"))

    @cached_property
    def items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw("order_items"))

    @cached_property
    def payments(self) -> DataFrame:
        return cleaning.clean_payments(self.raw("order_payments"))

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw("order_reviews"))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("products"))

    @cached_property
    def sellers(self) -> DataFrame:
        return cleaning.clean_sellers(self.raw("sellers"))

    @cached_property
    def geolocation(self) -> DataFrame:
        return cleaning.clean_geolocation(self.raw("geolocation"))

    @cached_property
    def translation(self) -> DataFrame:
        return cleaning.clean_category(self.raw("category_translation"))

    def silver(self) -> dict[str, DataFrame]:
        """Silver tables under their silver-layer names."""
        return {
            "orders": self.orders, "customers": self.customers, "order_items": self.items,
            "payments": self.payments, "reviews": self.reviews, "products": self.products,
            "sellers": self.sellers, "geolocation": self.geolocation,
            "product_category_translation": self.translation,
        }

    # Marts.
    @cached_property
    def items_base(self) -> DataFrame:
        return marts.items_base(self.items, self.orders, self.products, self.sellers,
                                self.customers, self.translation)

    @cached_property
    def sales(self) -> DataFrame:
        return marts.mart_sales(self.items_base)

    @cached_property
    def delivery(self) -> DataFrame:
        return marts.mart_delivery(self.items_base, self.reviews)

    @cached_property
    def payments_mart(self) -> DataFrame:
        return marts.mart_payments(self.payments, self.orders, self.customers)

    @cached_property
    def geo(self) -> DataFrame:
        return marts.mart_geo(self.items_base, self.geolocation)

    def with_stored_items(self) -> Marketplace:
        """Store the item rows once, with the columns that the sales and delivery marts read."""
        folder = run_folder(self.spark, "items-base")
        marts.mart_sales(self.items_base).write.parquet(folder)
        self.items_base = self.spark.read.parquet(folder)
        return self

    def marts(self) -> dict[str, DataFrame]:
        """The marts the indicators read, by role."""
        return {"sales": self.sales, "delivery": self.delivery, "payments": self.payments_mart}

    def checkpoint_marts(self) -> Marketplace:
        """Compute the silver tables and marts once and cut their lineage.

        Each is written by ``DataFrame.checkpoint`` to the session's shared
        checkpoint folder; reports run afterwards on this instance read those
        files instead of recomputing the cleaning and the joins, and a lost
        executor costs a re-read, not a recomputation.
        """
        context = self.spark.sparkContext
        if not context.getCheckpointDir():
            context.setCheckpointDir(shared_dir(self.spark))
        for name in ("orders", "customers", "items", "payments", "reviews", "products",
                     "sellers", "geolocation", "translation"):
            setattr(self, name, getattr(self, name).checkpoint(eager=True))
        # The marts are built from the checkpointed silver tables.
        for name in ("items_base", "sales", "delivery", "payments_mart", "geo"):
            self.__dict__.pop(name, None)
        self.items_base = self.items_base.checkpoint(eager=True)
        for name in ("sales", "delivery", "payments_mart"):
            setattr(self, name, getattr(self, name).checkpoint(eager=True))
        return self


class StoredMarketplace(Marketplace):
    """The same tables read from a lake written by the layered job.

    Raw tables come from bronze, cleaned tables from silver and the marts from
    gold, so reports built on it start from Parquet instead of recomputing
    the cleaning and the joins.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake.spark, lake.root)
        self.lake = lake

    def raw(self, name: str) -> DataFrame:
        return self.lake.read("bronze", name)

    @cached_property
    def orders(self) -> DataFrame:
        return self.lake.read("silver", "orders")

    @cached_property
    def customers(self) -> DataFrame:
        return self.lake.read("silver", "customers")

    @cached_property
    def items(self) -> DataFrame:
        return self.lake.read("silver", "order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self.lake.read("silver", "payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.lake.read("silver", "reviews")

    @cached_property
    def products(self) -> DataFrame:
        return self.lake.read("silver", "products")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.lake.read("silver", "sellers")

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.lake.read("silver", "geolocation")

    @cached_property
    def translation(self) -> DataFrame:
        return self.lake.read("silver", "product_category_translation")

    @cached_property
    def items_base(self) -> DataFrame:
        return self.lake.read("silver", "items_base")

    @cached_property
    def sales(self) -> DataFrame:
        return self.lake.read("gold", "mart_sales")

    @cached_property
    def delivery(self) -> DataFrame:
        return self.lake.read("gold", "mart_delivery")

    @cached_property
    def payments_mart(self) -> DataFrame:
        return self.lake.read("gold", "mart_payments")

    @cached_property
    def geo(self) -> DataFrame:
        return self.lake.read("gold", "mart_geo")
