"""Reports on inputs that are rare: empty tables, signed zeros, near ties, clock changes."""

from __future__ import annotations

from datetime import datetime

from emporium.operators.indicators import freight_share_by_category, payment_share
from emporium.operators.quality import dq_duplicate_keys
from emporium.operators.reviews import review_answer_delay
from emporium.session import run_folder
from emporium.sources.raw import raw_schema
from emporium.streaming import jobs
from emporium.tables import RAW_TABLES
from tests.test_skew import settings


def test_empty_tables_have_no_repeated_keys(spark):
    tables = {name: spark.createDataFrame([], raw_schema(name)) for name in RAW_TABLES}
    assert {r.violations for r in dq_duplicate_keys(tables).collect()} == {0}


def test_shares_are_rounded_once(spark):
    mix = spark.createDataFrame([("a", 1, 499.99), ("b", 1, 1_000_000.0 - 499.99)],
                                "payment_type string, nb_commandes long, montant_total double")
    # 499.99 of 1,000,000 is 0.049999 %.
    assert {r.payment_type: r.value_pct for r in payment_share(mix).collect()} == {"a": 0.0, "b": 100.0}
    exact = spark.createDataFrame([("a", 1, 0.05), ("b", 1, 99.95)], mix.schema)
    assert {r.payment_type: r.value_pct for r in payment_share(exact).collect()} == {"a": 0.1, "b": 100.0}
    tiny = spark.createDataFrame([("a", 1, 4_999_996.0), ("b", 1, 9_995_000_004.0)], mix.schema)
    assert {r.payment_type: r.value_pct for r in payment_share(tiny).collect()}["a"] == 0.0
    sales = spark.createDataFrame([("c", 0.4999996, 10_000.0), ("d", 1.0, 0.0), ("e", -0.5, 10_000.0)],
                                  "product_category_name_english string, freight_value double, price double")
    found = {r[0]: r.freight_pct for r in freight_share_by_category(sales).collect()}
    assert found == {"c": 0.0, "d": None, "e": -0.01}


def test_answer_delay_ignores_clock_changes(spark):
    # 02:30 did not exist in New York that night.
    reviews = spark.createDataFrame([(5, datetime(2022, 3, 13, 2, 30), datetime(2022, 3, 13, 3, 0))],
                                    "review_score int, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz")
    with settings(spark, **{"spark.sql.session.timeZone": "America/New_York"}):
        row = review_answer_delay(reviews).first()
    assert row.answered_before_creation == 0 and row.mean_answer_days == 1800 / 86400


def test_streamed_copies_that_differ_in_the_sign_of_zero_count_once(spark):
    root = run_folder(spark, "signed-zero")
    rows = [("o1", 1, "voucher", 1, 0.0), ("o1", 1, "voucher", 1, -0.0)]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], raw_schema("order_payments")).write.parquet(f"{root}/landing/part={i}")
    jobs.start_payment_mix(spark, f"{root}/landing", f"{root}/table", f"{root}/checkpoint", files_per_batch=1)
    assert [r.nb_commandes for r in jobs.read_payment_mix(spark, f"{root}/table").collect()] == [1]
