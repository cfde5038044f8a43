"""Streaming jobs over raw rows landing as Parquet files.

Each job runs as a Structured Streaming query with its progress and state
in ``checkpoint``. Started again with the same checkpoint after a stop, it
resumes from the last committed micro-batch; a batch cut short is replayed
and its output replaced, so no row is lost or counted twice. By default a
job processes everything that has landed and stops (``availableNow``), which
suits scheduled runs; pass ``available_now=False`` to keep it running.

Whole-row deduplication across batches needs every row seen, as exact cleaning
requires. The rows are stored as Parquet in the checkpoint folder, and each
micro-batch is compared with the earlier rows of its own orders; executors keep
no state between batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from emporium.functions.measures import exact_sum, half_up, month_text
from emporium.operators import cleaning
from emporium.streaming.upsert import RunBatches, read_stream_folder, read_table, read_upserted, start_upsert
from emporium.tables import RAW_SCHEMAS, raw_schema

ORDER_KEYS = ["order_id"]
REVIEW_KEYS = ["review_id", "order_id"]
# Stored results.
PAYMENT_MIX = "payment_type string, nb_commandes bigint, value_exact decimal(30,8)"
ITEM_REVENUE = "month string, revenue_exact decimal(30,8)"


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _upsert(spark: SparkSession, name: str, keys: list[str], landing: str, table: str, checkpoint: str,
            files_per_batch: int | None, available_now: bool, merge_every: int | None) -> StreamingQuery:
    stream = read_stream_folder(spark, landing, RAW_SCHEMAS[name], files_per_batch)
    batches = RunBatches(table, keys, stream.schema, merge_every)
    query = _finish(start_upsert(stream, batches, checkpoint, available_now), available_now)
    if merge_every and available_now:
        batches.merge(spark)
    return query


def start_orders_upsert(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        files_per_batch: int | None = None,
                        available_now: bool = True, merge_every: int | None = None) -> StreamingQuery:
    """Keep the survivor of each order id from raw order rows landing in ``landing``.

    With ``merge_every``, so many stored batches at a time are replaced by their
    survivors, and again when a run with ``available_now`` ends.
    """
    return _upsert(spark, "market_orders", ORDER_KEYS, landing, table, checkpoint, files_per_batch, available_now, merge_every)


def read_orders(spark: SparkSession, table: str) -> DataFrame:
    """Current silver orders of an order upsert table."""
    return read_upserted(spark, table, ORDER_KEYS, raw_schema("market_orders"),
                         cleaning.order_rules)


def start_reviews_upsert(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None,
                         available_now: bool = True, merge_every: int | None = None) -> StreamingQuery:
    """Keep the survivor of each (review id, order id) from raw review rows.

    With ``merge_every``, so many stored batches at a time are replaced by their
    survivors, and again when a run with ``available_now`` ends.
    """
    return _upsert(spark, "order_reviews", REVIEW_KEYS, landing, table, checkpoint, files_per_batch, available_now, merge_every)


def read_reviews(spark: SparkSession, table: str) -> DataFrame:
    """Current silver reviews of a review upsert table."""
    return read_upserted(spark, table, REVIEW_KEYS, raw_schema("order_reviews"),
                         cleaning.review_rules)


def _latest_version(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The last complete result stored in ``table``, or the last of a batch earlier than ``before``."""
    versions = read_table(spark, table, StructType.fromDDL(f"{schema}, version bigint"))
    if before is not None:
        versions = versions.where(F.col("version") < before)
    return versions.join(versions.agg(F.max("version").alias("version")), "version").drop("version")


def _new_rows(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """The different rows stored in ``folder`` by a micro-batch that no earlier one had stored."""
    stored = read_table(spark, folder, StructType.fromDDL(f"{schema}, batch bigint"))
    batch = stored.where(F.col("batch") == batch_id)
    earlier = stored.where(F.col("batch") < batch_id).join(batch.select("order_id").distinct(), "order_id", "left_semi")
    return (batch.unionByName(earlier)
            .groupBy(*[c for c in stored.columns if c != "batch"]).agg(F.min("batch").alias("batch"))
            .where(F.col("batch") == batch_id).drop("batch"))


def _start_totals(spark: SparkSession, name: str, landing: str, table: str, checkpoint: str, schema: str,
                  totals: Callable[[DataFrame], DataFrame], files_per_batch: int | None, available_now: bool) -> StreamingQuery:
    """Keep ``totals`` of the different rows of raw table ``name``: a key column, then columns that add up.

    Each complete result is stored beside the earlier ones, as one file, which appears
    whole or not at all. A batch that is replayed starts from the result before it.
    """
    rows, result = f"{checkpoint.rstrip('/')}/rows", StructType.fromDDL(schema)
    key, *sums = result.fields

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{rows}/batch={batch_id}")
        added = totals(_new_rows(spark, rows, RAW_SCHEMAS[name], batch_id))
        (_latest_version(spark, table, schema, before=batch_id).unionByName(added)
         .groupBy(key.name).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in sums])
         .coalesce(1).write.mode("overwrite").parquet(f"{table}/version={batch_id}"))

    # Cleaning drops rows without an order.
    stream = read_stream_folder(spark, landing, RAW_SCHEMAS[name], files_per_batch).where("order_id is not null")
    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 second")
    return _finish(query.start(), available_now)


def start_payment_mix(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the payment mix current from raw payment rows.

    Rows are deduplicated across batches and cleaned as the silver payments
    are. Orders and customers are not read: the payments mart joins them with
    left joins on unique keys, which keep every payment row once, and the mix
    uses only payment columns.
    """
    def mix(rows: DataFrame) -> DataFrame:
        return (cleaning.payment_rules(rows)
                .groupBy("payment_type")
                .agg(F.count(F.lit(1)).alias("nb_commandes"),
                     exact_sum("payment_value").alias("value_exact")))
    return _start_totals(spark, "order_payments", landing, table, checkpoint, PAYMENT_MIX, mix, files_per_batch, available_now)


def read_payment_mix(spark: SparkSession, table: str) -> DataFrame:
    """The payment mix kept by :func:`start_payment_mix`, values rounded to 2 decimals."""
    kept = _latest_version(spark, table, PAYMENT_MIX)
    return (kept
            .select("payment_type", "nb_commandes",
                    half_up(F.col("value_exact"), 2).alias("montant_total"))
            .orderBy(F.col("nb_commandes").desc(), F.col("payment_type").asc_nulls_last()))


def start_item_revenue_monthly(spark: SparkSession, landing: str, orders: DataFrame, table: str,
                               checkpoint: str, files_per_batch: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Keep item revenue per purchase month current from raw item rows.

    ``orders`` are the silver orders, read whole; pass a stored table so that
    it is not recomputed for every micro-batch. Items without an order count
    in the null month.
    """
    purchases = orders.select("order_id", "order_purchase_timestamp")

    def monthly(rows: DataFrame) -> DataFrame:
        return (cleaning.item_rules(rows)
                .join(purchases, "order_id", "left")
                .groupBy(month_text().alias("month"))
                .agg(exact_sum("price").alias("revenue_exact")))
    return _start_totals(spark, "order_items", landing, table, checkpoint, ITEM_REVENUE, monthly, files_per_batch, available_now)


def read_item_revenue_monthly(spark: SparkSession, table: str) -> DataFrame:
    """Monthly item revenue kept by :func:`start_item_revenue_monthly`, unrounded."""
    kept = _latest_version(spark, table, ITEM_REVENUE)
    return (kept
            .select("month", F.col("revenue_exact").cast("double").alias("CA_mensuel"))
            .orderBy(F.col("month").asc_nulls_first()))
