"""Silver tables, marts and indicators kept current batch by batch, without rebuilding from all raw rows.

Each batch of raw rows is reduced by itself and added to what is stored. Then only the
orders that it touches are joined anew, and each mart is stored again with their rows in
place of the earlier ones. So indicators and readers take the marts as they lie, without
a join. Two copies of each mart are kept in turn, the current one and the one before it.

A batch counts once it is noted as applied, which is its last step. What a stopped run
left behind is not read, and is replaced when that or another batch takes its place. So
any split of the rows, in any order, with repeats and restarts, ends with the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.ordering import first_per_key, ordering_columns
from emporium.operators import cleaning, indicators, marts
from emporium.plans.layers import _all
from emporium.sources.lake import Lake
from emporium.tables import RAW_SCHEMAS, SILVER_NAMES

KEYS = {"market_orders": ["order_id"], "customers": ["customer_id"], "order_reviews": ["review_id", "order_id"],
        "products": ["product_id"], "sellers": ["seller_id"]}
PLACE = list(cleaning.GEO_KEYS)
_SUMS = "lat double, lat_n long, lng double, lng_n long"
_STATE_SCHEMAS = RAW_SCHEMAS | {
    "geolocation": f"geolocation_zip_code_prefix int, geolocation_city string, geolocation_state string, {_SUMS}"}


def _reduced(name: str, rows: DataFrame) -> DataFrame:
    """What a batch of raw rows adds: its first row per key, its distinct rows, or its sums per place."""
    if name == "geolocation":
        return rows.groupBy(*PLACE).agg(F.sum("geolocation_lat").alias("lat"), F.count("geolocation_lat").alias("lat_n"),
                                        F.sum("geolocation_lng").alias("lng"), F.count("geolocation_lng").alias("lng_n"))
    return first_per_key(rows, KEYS[name]) if name in KEYS else rows.distinct()


def _cleaned(name: str, state: DataFrame) -> DataFrame:
    """The silver table of stored, reduced rows."""
    if name != "geolocation":
        return cleaning.CLEANERS[name](state)
    return (state.where("geolocation_zip_code_prefix is not null").groupBy(*PLACE)
            .agg((F.sum("lat") / F.nullif(F.sum("lat_n"), F.lit(0))).alias("geolocation_lat"),
                 (F.sum("lng") / F.nullif(F.sum("lng_n"), F.lit(0))).alias("geolocation_lng")))


class IncrementalStore:
    """The stored tables below ``root`` and the batches they are made of."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.lake = Lake(spark, self.root)

    def _read(self, folder: str, schema: str, batches: int) -> DataFrame:
        """Rows stored by the first ``batches`` batches, with their ``_batch``; none if there are none."""
        try:
            return self.spark.read.schema(f"{schema}, _batch int").parquet(f"{self.root}/{folder}").where(
                F.col("_batch") < batches)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], f"{schema}, _batch int")

    def _write(self, df: DataFrame, folder: str, batch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{folder}/_batch={batch}")

    def applied(self) -> list[str]:
        """Names of the batches that count, in the order in which they were applied."""
        noted = self._read("applied", "name string", 1 << 30)
        return [r["name"] for r in noted.orderBy("_batch").collect()]

    def state(self, name: str, batches: int) -> DataFrame:
        return self._read(f"state/{name}", _STATE_SCHEMAS[name], batches).drop("_batch")

    def silver(self, name: str) -> DataFrame:
        """The cleaned rows of raw table ``name`` over all applied batches."""
        return _cleaned(name, self.state(name, len(self.applied())))

    def mart(self, name: str, batches: int | None = None) -> DataFrame:
        """A mart over all applied batches; the sales and geography marts are taken from the item rows."""
        batches = len(self.applied()) if batches is None else batches
        if name == "mart_sales":
            return marts.mart_sales(self.mart("items_base", batches))
        if name == "mart_geo":
            return marts.mart_geo(self.mart("items_base", batches), _cleaned("geolocation", self.state("geolocation", batches)))
        return self._stored_mart(name, batches).drop("_built")

    def _mart_folder(self, name: str, batches: int) -> str:
        return f"{self.root}/marts/{name}/copy={batches % 2}"

    def _stored_mart(self, name: str, batches: int) -> DataFrame:
        """A mart as the first ``batches`` batches left it; ``_built`` is the batch that built a row."""
        schema = f"{self._mart_schemas[name]}, _built int"
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._mart_folder(name, batches))

    def _replace_orders(self, name: str, built: DataFrame, touched: DataFrame, batch: int) -> None:
        """Store a mart with the rows ``built`` for the touched orders and the earlier rows of all others."""
        others = self._stored_mart(name, batch).join(touched, "order_id", "left_anti")
        (others.unionByName(built.withColumn("_built", F.lit(batch)))
         .write.mode("overwrite").parquet(self._mart_folder(name, batch + 1)))

    @cached_property
    def _mart_schemas(self) -> dict[str, str]:
        silver = {name: cleaning.CLEANERS[name](self.spark.createDataFrame([], schema)) for name, schema in RAW_SCHEMAS.items()}
        orders = marts.orders_with_known_customers(silver["market_orders"], silver["customers"])
        base = self._items(silver, orders)
        built = {"items_base": base, "mart_delivery": marts.mart_delivery(base, silver["order_reviews"]),
                 "mart_payments": marts.payments_with_orders(silver["order_payments"], orders)}
        return {name: ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema) for name, df in built.items()}

    @staticmethod
    def _items(silver: Mapping[str, DataFrame], orders: DataFrame) -> DataFrame:
        return marts.items_with_orders(silver["order_items"], orders.where("customer_known"), silver["products"],
                                       silver["sellers"], silver["category_translation"])

    def _stored_once(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` stored for the batch at hand, in place of the earlier batch's, because several steps read it."""
        df.write.mode("overwrite").parquet(f"{self.root}/at_hand/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/at_hand/{name}")

    def _changed(self, name: str, batch: int) -> DataFrame:
        """Keys of a parent table whose stored row is another one since this batch."""
        key = KEYS[name][0]
        rows = self._read(f"state/{name}", RAW_SCHEMAS[name], batch + 1)
        seen = rows.where(F.col("_batch") == batch).select(key).distinct()
        # Of equal rows the earliest comes first, so a copy changes nothing.
        order = [*ordering_columns(rows.drop("_batch"), [key]), F.col("_batch")]
        return first_per_key(rows.join(seen, key, "left_semi"), [key], order).where(F.col("_batch") == batch).select(key)

    def _touched(self, batch: int) -> DataFrame:
        """Orders whose mart rows can differ since this batch."""
        def added(name: str) -> DataFrame:
            return self._read(f"state/{name}", RAW_SCHEMAS[name], batch + 1).where(F.col("_batch") == batch)

        direct = [added(name).select("order_id") for name in ("market_orders", "order_items", "order_payments", "order_reviews")]
        # Orders and items of this batch are touched anyway; its parents can only change earlier ones.
        orders, items = self.state("market_orders", batch), self.state("order_items", batch)
        products = self.state("products", batch + 1)
        earlier = self.state("category_translation", batch)
        names = added("category_translation").drop("_batch").subtract(earlier).select("product_category_name")
        renamed = products.join(names, "product_category_name", "left_semi").select("product_id")
        through = [orders.join(self._changed("customers", batch), "customer_id", "left_semi"),
                   items.join(self._changed("products", batch).union(renamed).distinct(), "product_id", "left_semi"),
                   items.join(self._changed("sellers", batch), "seller_id", "left_semi")]
        return (reduce(DataFrame.union, [*direct, *[df.select("order_id") for df in through]])
                .where("order_id is not null").distinct())

    def apply(self, name: str, raw: Mapping[str, DataFrame]) -> bool:
        """Bring all tables up to date with the raw rows of batch ``name``; False if it had been applied before."""
        done = self.applied()
        if name in done:
            return False
        batch = len(done)
        _all([partial(self._write, _reduced(table, raw[table]), f"state/{table}", batch) for table in RAW_SCHEMAS])
        touched = self._stored_once(self._touched(batch), "order_ids")

        rows = {table: self.state(table, batch + 1) for table in RAW_SCHEMAS if table != "geolocation"}
        for table in ("market_orders", "order_items", "order_payments", "order_reviews"):
            rows[table] = rows[table].join(touched, "order_id", "left_semi")
        rows["customers"] = rows["customers"].join(rows["market_orders"].select("customer_id").distinct(), "customer_id", "left_semi")
        silver = {table: _cleaned(table, df) for table, df in rows.items()}
        orders = self._stored_once(marts.orders_with_known_customers(silver["market_orders"], silver["customers"]), "orders")
        _all([partial(self._replace_orders, mart, built, touched, batch)
              for mart, built in (("items_base", self._items(silver, orders)),
                                  ("mart_payments", marts.payments_with_orders(silver["order_payments"], orders)))])
        # Read back, so that the joins of the item rows run once.
        items = self._stored_mart("items_base", batch + 1).where(F.col("_built") == batch)
        self._replace_orders("mart_delivery", marts.mart_delivery(items, silver["order_reviews"]), touched, batch)

        current = {"sales": self.mart("mart_sales", batch + 1), "delivery": self.mart("mart_delivery", batch + 1),
                   "payments": self.mart("mart_payments", batch + 1)}
        _all([partial(self.lake.write, indicators.kpi(kpi, current), "gold", kpi) for kpi in indicators.KPI_INPUTS])
        self._write(self.spark.createDataFrame([(name,)], "name string").coalesce(1), "applied", batch)
        return True

    def silver_tables(self) -> dict[str, DataFrame]:
        """All silver tables under their silver names."""
        return {SILVER_NAMES[name]: self.silver(name) for name in RAW_SCHEMAS}
