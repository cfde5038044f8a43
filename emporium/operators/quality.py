"""Data-quality checks. They report and never drop rows or stop a job.

Each table is measured by one aggregate: every per-column count of a table
is computed in the same pass over it, and the wide one-row result is turned
into one row per (check, column) with ``inline``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import lenient_int, percent
from emporium.tables import LOGICAL_KEYS


@dataclass(frozen=True)
class Check:
    """One measured count of a table: ``violations`` counted by ``expr``.

    ``always``: emit the row even when nothing violates the check.
    """

    check_name: str
    column_name: str
    expr: Column
    always: bool = True


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def null_checks(df: DataFrame) -> list[Check]:
    """A 'nulls' check per column, reported only when the column holds a null."""
    return [Check("nulls", c, F.count_if(_quoted(c).isNull()), always=False) for c in df.columns]


def distinct_with_null(columns: Sequence[str]) -> Column:
    """Number of distinct values of ``columns``, a null part being a value of its own."""
    if len(columns) == 1:
        c = _quoted(columns[0])
        return F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))
    # count_distinct skips a tuple with any null part, so count the tuples as
    # structs, which are never null themselves.
    return F.count_distinct(F.struct(*[_quoted(c) for c in columns]))


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Rows (table_name, check_name, column_name, violations, total_rows) from one pass."""
    measured = df.agg(F.count(F.lit(1)).alias("_total"),
                      *[c.expr.cast("long").alias(f"_m{i}") for i, c in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(c.check_name).alias("check_name"),
                 F.lit(c.column_name).alias("column_name"),
                 F.col(f"_m{i}").alias("violations"),
                 F.lit(c.always).alias("_always"))
        for i, c in enumerate(checks)])
    return (measured.select(F.col("_total").alias("total_rows"), F.inline(rows))
            .where(F.col("_always") | (F.col("violations") > 0))
            .select(F.lit(table_name).alias("table_name"), "check_name", "column_name",
                    "violations", "total_rows"))


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def dq_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count and percentage (1 decimal) of every column holding a null, per table.

    NaN and empty text are values, not nulls.
    """
    frames = [run_checks(df, name, null_checks(df)) for name, df in tables.items()]
    return _union(frames).select(
        "table_name", "column_name", F.col("violations").alias("null_count"),
        percent(F.col("violations"), F.col("total_rows"), 1).alias("null_pct"), "total_rows")


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type, non-null count and null count of every column of every table."""
    frames = []
    for name, df in tables.items():
        checks = [Check("nulls", c, F.count_if(_quoted(c).isNull())) for c in df.columns]
        types = F.create_map(*[x for f in df.schema.fields
                               for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
        frames.append(run_checks(df, name, checks).select(
            "table_name", "column_name", types[F.col("column_name")].alias("data_type"),
            (F.col("total_rows") - F.col("violations")).alias("non_null_count"),
            F.col("violations").alias("null_count")))
    return _union(frames)


def table_preview(tables: Mapping[str, DataFrame], rows: int = 5) -> DataFrame:
    """Up to ``rows`` rows of every table as JSON text, nulls included, for a first look."""
    return _union([
        df.limit(rows).select(F.lit(name).alias("table_name"),
                              F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
        for name, df in tables.items()])


def table_rows(tables: Mapping[str, DataFrame], rows: int = 5) -> DataFrame:
    """Up to ``rows`` rows of every table, one row per value: table_name, row_number, column_name, value as text."""
    frames = []
    for name, df in tables.items():
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), _quoted(c).cast("string").alias("value"))
                           for c in df.columns])
        number = F.row_number().over(Window.orderBy("_id"))
        frames.append(df.limit(rows).select(values.alias("values"), F.monotonically_increasing_id().alias("_id"))
                      .select(F.lit(name).alias("table_name"), number.alias("row_number"), F.explode("values").alias("v"))
                      .select("table_name", "row_number", "v.*"))
    return _union(frames)


def dq_duplicate_keys(tables: Mapping[str, DataFrame],
                      keys: Mapping[str, Sequence[str]] = LOGICAL_KEYS) -> DataFrame:
    """Rows minus distinct logical-key values per table; null counts as a value."""
    frames = []
    for name, key in keys.items():
        if name not in tables:
            continue
        frames.append(tables[name].agg(
            F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
            F.count(F.lit(1)).alias("total_rows"),
            distinct_with_null(key).alias("_distinct"),
        ).select("table_name", "key_columns",
                 (F.col("total_rows") - F.col("_distinct")).alias("violations"), "total_rows"))
    return _union(frames)


def dq_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows minus distinct rows per table (null equals null, NaN equals NaN)."""
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*[_quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).alias("total_rows"),
            F.count(F.lit(1)).alias("_distinct"),
        ).select("table_name", (F.col("total_rows") - F.col("_distinct")).alias("duplicate_rows"),
                 "total_rows"))
    return _union(frames)


def dq_negative_values(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Count of amounts below zero: item price and freight, payment value."""
    return _union([
        run_checks(items, "order_items", [
            Check("negative_values", "price", F.count_if(F.col("price") < 0)),
            Check("negative_values", "freight_value", F.count_if(F.col("freight_value") < 0))]),
        run_checks(payments, "order_payments", [
            Check("negative_values", "payment_value", F.count_if(F.col("payment_value") < 0))]),
    ]).select("table_name", "column_name", "violations", "total_rows")


def _delivered_before_purchase() -> Column:
    return F.count_if(F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"))


def dq_date_order(orders: DataFrame) -> DataFrame:
    """Orders delivered strictly before purchase; a missing date never counts."""
    return orders.agg(_delivered_before_purchase().alias("violations"),
                      F.count(F.lit(1)).alias("total_rows"))


def dq_score_range(reviews: DataFrame) -> DataFrame:
    """Scores that read as integers outside 1-5 (text that is no integer never counts)."""
    score = lenient_int("review_score")
    return reviews.agg(F.count_if((score < 1) | (score > 5)).alias("violations"),
                       F.count(F.lit(1)).alias("total_rows"))


def dq_value_domain(reviews: DataFrame, column: str = "review_score") -> DataFrame:
    """Distinct texts of a column with their frequency; null is one value."""
    return reviews.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


# Silver tables the silver report checks.
CHECKED_TABLES = ("orders", "customers", "order_items", "payments", "reviews", "products")

# Key columns whose repeats the silver report counts.
SILVER_KEYS = {"orders": "order_id", "customers": "customer_id", "products": "product_id"}


def quality_report(silver: Mapping[str, DataFrame]) -> DataFrame:
    """The silver-layer report: nulls, duplicate keys, negative amounts, date order, score range.

    ``silver`` holds the tables orders, customers, order_items, payments,
    reviews and products. Each table is read once.
    """
    extra: dict[str, list[Check]] = {
        "orders": [Check("date_order", "order_delivered_customer_date",
                         _delivered_before_purchase())],
        "order_items": [Check("negative_values", "price", F.count_if(F.col("price") < 0)),
                        Check("negative_values", "freight_value",
                              F.count_if(F.col("freight_value") < 0))],
        "payments": [Check("negative_values", "payment_value",
                           F.count_if(F.col("payment_value") < 0))],
        "reviews": [Check("score_range", "review_score",
                          F.count_if((F.col("review_score") < 1) | (F.col("review_score") > 5)))],
    }
    frames = []
    for name in CHECKED_TABLES:
        df = silver[name]
        checks = null_checks(df) + extra.get(name, [])
        if name in SILVER_KEYS:
            key = SILVER_KEYS[name]
            checks.append(Check("duplicate_keys", key,
                                F.count(F.lit(1)) - distinct_with_null([key])))
        frames.append(run_checks(df, name, checks))
    return _union(frames)


def join_fanout(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Item lines that would repeat if items and payments shared one table.

    Pairing every item row with every payment row of its order gives, for an
    (order_id, order_item_id), item rows x payment rows pairs. Both counts are
    aggregated first, so no pair is ever materialised.
    """
    item_rows = items.groupBy("order_id", "order_item_id").agg(F.count(F.lit(1)).alias("_items"))
    payment_rows = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_payments"))
    return (item_rows.join(payment_rows, "order_id", "inner")
            .select("order_id", "order_item_id",
                    (F.col("_items") * F.col("_payments")).alias("joined_rows"))
            .where(F.col("joined_rows") > 1))


# Reference checks: (check name, child table, reference column, parent table, parent key).
ORPHAN_CHECKS = (
    ("items_without_order", "items", "order_id", "orders", "order_id"),
    ("payments_without_order", "payments", "order_id", "orders", "order_id"),
    ("reviews_without_order", "reviews", "order_id", "orders", "order_id"),
    ("items_without_product", "items", "product_id", "products", "product_id"),
    ("items_without_seller", "items", "seller_id", "sellers", "seller_id"),
    ("orders_without_customer", "orders", "customer_id", "customers", "customer_id"),
)


def orphan_rows_report(orders: DataFrame, customers: DataFrame, items: DataFrame,
                       payments: DataFrame, reviews: DataFrame, products: DataFrame,
                       sellers: DataFrame) -> DataFrame:
    """Silver rows whose reference finds no parent: the rows the marts' inner joins lose.

    Each child table is read once: a row yields one (check, reference) pair
    per check on that table, and the pairs are counted per reference value
    before any join (combined on the map side, so a value held by a large
    share of the rows costs one row per task). All checks then meet the
    parents' distinct keys in one join.
    """
    tables = {"orders": orders, "customers": customers, "items": items, "payments": payments,
              "reviews": reviews, "products": products, "sellers": sellers}
    pairs = []
    for child in dict.fromkeys(c[1] for c in ORPHAN_CHECKS):
        checks = [c for c in ORPHAN_CHECKS if c[1] == child]
        pairs.append(tables[child].select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("check_name"), F.lit(parent).alias("_parent"),
                     F.col(reference).alias("_ref"))
            for name, _, reference, parent, _ in checks]))))
    per_value = (_union(pairs).groupBy("check_name", "_parent", "_ref")
                 .agg(F.count(F.lit(1)).alias("_rows")))
    parents = _union([
        tables[parent].select(F.lit(parent).alias("_parent"), F.col(key).alias("_ref")).distinct()
        for parent, key in dict.fromkeys((c[3], c[4]) for c in ORPHAN_CHECKS)
    ]).withColumn("_found", F.lit(True))
    measured = (per_value.join(parents, ["_parent", "_ref"], "left")
                .select("check_name",
                        F.when(F.col("_found").isNull(), F.col("_rows")).otherwise(0)
                        .alias("violations"),
                        F.col("_rows").alias("total_rows")))
    # One zero row per check, so a check on an empty table still reports.
    zeros = orders.sparkSession.createDataFrame(
        [(c[0], 0, 0) for c in ORPHAN_CHECKS], "check_name string, violations long, total_rows long")
    return (_union([measured, zeros]).groupBy("check_name")
            .agg(F.sum("violations").cast("long").alias("violations"),
                 F.sum("total_rows").cast("long").alias("total_rows")))


def zip_spelling_conflicts(geolocation: DataFrame) -> DataFrame:
    """Zips of the cleaned geolocation read under more than one (city, state) group."""
    return (geolocation.groupBy("geolocation_zip_code_prefix")
            .agg(F.count(F.lit(1)).alias("group_count"),
                 F.sort_array(F.collect_set("geolocation_city")).alias("cities"))
            .where(F.col("group_count") > 1))


def multiset_mismatch(left: DataFrame, right: DataFrame) -> DataFrame:
    """``mismatched_rows`` in the multiset difference of two tables, both ways, and ``left_rows``.

    Each side's rows are counted per distinct row (+1 left, -1 right) in a
    single aggregation, so each table is read once; the mismatch is the sum of
    the absolute balances.
    """
    columns = [_quoted(c) for c in left.columns]
    tagged = (left.select(*columns, F.lit(1).alias("_side"))
              .unionByName(right.select(*columns, F.lit(-1).alias("_side"))))
    balance = tagged.groupBy(*columns).agg(
        F.sum("_side").alias("_balance"), F.count_if(F.col("_side") == 1).alias("_left"))
    return balance.agg(F.coalesce(F.sum(F.abs("_balance")), F.lit(0)).alias("mismatched_rows"),
                       F.coalesce(F.sum("_left"), F.lit(0)).alias("left_rows"))
