"""Buyers, baskets, payments and sellers on small tables worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from emporium.operators import baskets, buyers, concentration, reviews


def orders(spark, rows):
    return spark.createDataFrame([(o, c, datetime.fromisoformat(t) if t else None) for o, c, t in rows],
                                 "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")


def customers(spark, pairs):
    return spark.createDataFrame(pairs, "customer_id string, customer_unique_id string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_retention_counts_persons_once_a_month(spark):
    bought = orders(spark, [("1", "a1", "2022-01-31"), ("2", "a2", "2022-02-01"), ("3", "a3", "2022-02-20"),
                            ("4", "b", "2022-01-05"), ("5", "c", "2022-02-10"), ("6", "b", None), ("7", "gone", "2021-01-01")])
    people = customers(spark, [("a1", "A"), ("a2", "A"), ("a3", "A"), ("b", "B"), ("c", "C")])
    assert rows(buyers.cohort_retention(bought, people)) == [
        (date(2022, 1, 1), 0, 2, 100.0), (date(2022, 1, 1), 1, 1, 50.0), (date(2022, 2, 1), 0, 1, 100.0)]


def test_scores_are_fifths_of_all_persons(spark):
    bought = orders(spark, [(str(i), str(i), f"2022-01-{i:02d}T10:00") for i in range(1, 11)] + [("11", "10", "2022-01-02")])
    people = customers(spark, [(str(i), f"P{i}") for i in range(1, 11)])
    items = spark.createDataFrame([("1", 5.0), ("1", 5.01), ("2", 3.0)], "order_id string, price double")
    found = {r.customer_unique_id: r for r in buyers.rfm_scores(bought, people, items).collect()}
    assert [found[f"P{i}"].recency_score for i in range(1, 11)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert [found[f"P{i}"].frequency_score for i in (1, 9, 10)] == [1, 1, 5]
    assert (found["P1"].spent, found["P1"].value_score) == (10.01, 5) and found["P2"].value_score == 5
    assert (found["P3"].spent, found["P3"].value_score) == (0.0, 1)
    assert (found["P10"].orders, found["P10"].last_purchase) == (2, date(2022, 1, 10))


def test_categories_of_an_order_count_once(spark):
    items = spark.createDataFrame([("1", "p"), ("1", "p"), ("1", "q"), ("1", "r"), ("2", "p"), ("2", "r"), ("3", "q"),
                                   ("4", "lost"), ("5", "u")], "order_id string, product_id string")
    products = spark.createDataFrame([("p", "bed"), ("q", "toys"), ("r", "bath"), ("u", "unknown")],
                                     "product_id string, product_category_name string")
    assert rows(baskets.categories_together(items, products)) == [
        ("bath", "bed", 2, 2 * 3 / 4), ("bath", "toys", 1, 3 / 4), ("bed", "toys", 1, 3 / 4)]


def test_payments_are_compared_after_summing(spark):
    items = spark.createDataFrame([("1", 10.0, 1.1), ("1", 5.0, 0.0), ("2", 3.0, 0.0), ("3", 7.0, 0.01), ("5", 0.0, 0.0)],
                                  "order_id string, price double, freight_value double")
    payments = spark.createDataFrame([("1", 16.0), ("1", 0.1), ("3", 7.0), ("4", 2.5), ("6", 0.0)],
                                     "order_id string, payment_value double")
    assert rows(baskets.payment_differences(items, payments)) == [
        ("2", 3.0, None, -3.0), ("3", 7.01, 7.0, -0.01), ("4", None, 2.5, 2.5)]


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_running_totals_cross_ranges(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    values = spark.range(1000).select("id", (F.col("id") % 10).alias("v"))
    found = concentration.with_running_totals(values, [F.desc("v"), F.asc("id")], "v").collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    total = 0
    for at, row in enumerate(sorted(found, key=lambda r: (-r.v, r.id)), 1):
        total += row.v
        assert (row.position, row.running) == (at, total)


def test_sellers_by_revenue(spark):
    sales = spark.createDataFrame([("b", 50.0), ("a", 25.0), ("a", 25.0), ("c", 100.0), ("d", 0.0)],
                                  "seller_id string, price double")
    assert rows(concentration.seller_concentration(sales)) == [
        (1, "c", 100.0, 50.0), (2, "a", 50.0, 75.0), (3, "b", 50.0, 100.0), (4, "d", 0.0, 100.0)]
    free = concentration.seller_concentration(sales.where("price = 0"))
    assert rows(free) == [(1, "d", 0.0, None)] and concentration.seller_concentration(sales.limit(0)).count() == 0


def test_comments_recur_on_other_orders(spark):
    written = spark.createDataFrame([("1", "Muito  BOM\n"), ("2", " muito bom"), ("2", "muito\tbom"), ("3", "só uma vez"),
                                     ("3", "SÓ uma vez"), ("4", ""), ("5", " ")], "order_id string, review_comment_message string")
    assert rows(reviews.repeated_comments(written)) == [("muito bom", 3, 2)]
