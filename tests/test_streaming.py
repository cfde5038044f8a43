"""Streaming jobs end with the batch answer, whatever the batches and restarts."""

from __future__ import annotations

import time
from collections import Counter

from pyspark.sql import functions as F

from emporium.operators import cleaning, indicators
from emporium.plans.inputs import Marketplace
from emporium.streaming import jobs
from tests.conftest import data_dir, rows_of_spark


def land(df, landing, parts, repeats=0):
    """Write ``df`` as ``parts`` files, one job each, so that they land in order.

    With ``repeats``, a last file repeats that many rows of the earlier ones,
    so that copies of a row arrive in different batches.
    """
    chunked = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        (chunked.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.parquet(f"{landing}/part={i:03d}"))
    if repeats:
        df.limit(repeats).coalesce(1).write.parquet(f"{landing}/part={parts:03d}")


def test_orders_upsert_survives_a_restart(spark, tmp_path):
    m = Marketplace(spark, data_dir("odd"))
    raw = m.raw("market_orders")
    land(raw, f"{tmp_path}/landing", 5, repeats=50)
    table, checkpoint = f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    query = jobs.start_orders_upsert(spark, f"{tmp_path}/landing", table, checkpoint,
                                     files_per_batch=1, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and len(query.recentProgress) < 2:
        time.sleep(0.5)
    query.stop()
    jobs.start_orders_upsert(spark, f"{tmp_path}/landing", table, checkpoint, files_per_batch=2)
    assert Counter(rows_of_spark(jobs.read_orders(spark, table))) == \
        Counter(rows_of_spark(cleaning.clean_orders(raw)))


def test_reviews_upsert(spark, tmp_path):
    m = Marketplace(spark, data_dir("odd"))
    raw = m.raw("order_reviews")
    land(raw, f"{tmp_path}/landing", 3, repeats=50)
    jobs.start_reviews_upsert(spark, f"{tmp_path}/landing", f"{tmp_path}/table",
                              f"{tmp_path}/checkpoint", files_per_batch=1)
    assert Counter(rows_of_spark(jobs.read_reviews(spark, f"{tmp_path}/table"))) == \
        Counter(rows_of_spark(cleaning.clean_reviews(raw)))


def test_merged_batches_keep_one_row_per_key_and_change_no_reader(spark, tmp_path):
    m = Marketplace(spark, data_dir("odd"))
    for name, keys, start, read, clean in (
            ("market_orders", jobs.ORDER_KEYS, jobs.start_orders_upsert, jobs.read_orders, cleaning.clean_orders),
            ("order_reviews", jobs.REVIEW_KEYS, jobs.start_reviews_upsert, jobs.read_reviews, cleaning.clean_reviews)):
        raw, root = m.raw(name), f"{tmp_path}/{name}"
        land(raw, f"{root}/landing", 4, repeats=50)
        start(spark, f"{root}/landing", f"{root}/table", f"{root}/checkpoint", files_per_batch=1, merge_every=2)
        stored = spark.read.parquet(f"{root}/table")
        assert stored.select("batch").distinct().count() == 1
        assert stored.count() == stored.select(*keys).distinct().count() > 0
        assert Counter(rows_of_spark(read(spark, f"{root}/table"))) == Counter(rows_of_spark(clean(raw)))


def test_a_merged_survivor_that_fails_a_rule_still_hides_weaker_copies(spark, tmp_path):
    landing, table, checkpoint = (f"{tmp_path}/{part}" for part in ("landing", "table", "checkpoint"))
    # Made-up copies of one order: the first in order was delivered before it was bought.
    raw = Marketplace(spark, data_dir("odd")).raw("market_orders")
    row = raw.where("order_id is not null and order_purchase_timestamp is not null").limit(1).withColumn(
        "order_id", F.lit("twice")).withColumn("order_approved_at", F.lit("2018-01-01").cast("timestamp_ntz"))
    early, late = (row.withColumn("customer_id", F.lit("c"))
                   .withColumn("order_purchase_timestamp", F.lit("2018-01-01").cast("timestamp_ntz"))
                   .withColumn("order_delivered_carrier_date", F.lit("2018-01-02").cast("timestamp_ntz"))
                   .withColumn("order_estimated_delivery_date", F.lit("2018-01-09").cast("timestamp_ntz"))
                   .withColumn("order_delivered_customer_date", F.lit(day).cast("timestamp_ntz"))
                   for day in ("2017-01-01", "2018-01-05"))
    other = early.withColumn("order_id", F.lit("once"))
    assert cleaning.clean_orders(late).count() == 1
    for i, part in enumerate((early, other)):
        part.coalesce(1).write.parquet(f"{landing}/part={i}")
    jobs.start_orders_upsert(spark, landing, table, checkpoint, files_per_batch=1, merge_every=1)
    before = rows_of_spark(jobs.read_orders(spark, table))
    late.coalesce(1).write.parquet(f"{landing}/part=2")
    jobs.start_orders_upsert(spark, landing, table, checkpoint, files_per_batch=1, merge_every=1)
    whole = early.union(other).union(late)
    assert rows_of_spark(jobs.read_orders(spark, table)) == rows_of_spark(cleaning.clean_orders(whole)) == before == []


def test_payment_mix_counts_repeats_across_batches_once(spark, tmp_path):
    m = Marketplace(spark, data_dir("odd"))
    raw = m.raw("order_payments")
    land(raw, f"{tmp_path}/landing", 3, repeats=50)
    jobs.start_payment_mix(spark, f"{tmp_path}/landing", f"{tmp_path}/table",
                           f"{tmp_path}/checkpoint", files_per_batch=1)
    assert rows_of_spark(jobs.read_payment_mix(spark, f"{tmp_path}/table")) == \
        rows_of_spark(indicators.payment_mix(m.payments_mart))


def test_rows_seen_are_stored_and_not_held_by_executors(spark, tmp_path):
    m = Marketplace(spark, data_dir("odd"))
    orders = m.orders.localCheckpoint()
    for name, start in (("order_payments", jobs.start_payment_mix),
                        ("order_items", lambda s, landing, *rest, **kw: jobs.start_item_revenue_monthly(
                            s, landing, orders, *rest, **kw))):
        root = f"{tmp_path}/{name}"
        land(m.raw(name), f"{root}/landing", 2)
        query = start(spark, f"{root}/landing", f"{root}/table", f"{root}/checkpoint", files_per_batch=1)
        assert len(query.recentProgress) >= 2
        assert all(not progress["stateOperators"] for progress in query.recentProgress)


def test_tables_read_empty_before_any_batch(spark, tmp_path):
    assert jobs.read_orders(spark, f"{tmp_path}/nothing").count() == 0
    assert jobs.read_payment_mix(spark, f"{tmp_path}/nothing").count() == 0
    assert jobs.read_item_revenue_monthly(spark, f"{tmp_path}/nothing").columns == [
        "month", "CA_mensuel"]


def test_payment_mix_survives_a_restart(spark, tmp_path):
    m = Marketplace(spark, data_dir("odd"))
    land(m.raw("order_payments"), f"{tmp_path}/landing", 4, repeats=50)
    table, checkpoint = f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    query = jobs.start_payment_mix(spark, f"{tmp_path}/landing", table, checkpoint,
                                   files_per_batch=1, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and len(query.recentProgress) < 2:
        time.sleep(0.5)
    query.stop()
    jobs.start_payment_mix(spark, f"{tmp_path}/landing", table, checkpoint, files_per_batch=1)
    assert rows_of_spark(jobs.read_payment_mix(spark, table)) == \
        rows_of_spark(indicators.payment_mix(m.payments_mart))
