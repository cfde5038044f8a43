"""Indicator rules on small made-up marts: lateness, lead days, review choice, weighting, empties."""

from __future__ import annotations

from datetime import datetime as dt

from emporium.operators import indicators as ind
from emporium.operators import marts
from emporium.operators.marts import DELIVERY_TUPLE

DELIVERY = ("order_id string, seller_id string, customer_state string, "
            "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
            "order_estimated_delivery_date timestamp_ntz, order_status string, review_score int, "
            "review_comment_message string")
SALES = ("order_id string, order_item_id int, product_id string, seller_id string, "
         "seller_state string, price double, freight_value double, order_status string, "
         "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
         "order_estimated_delivery_date timestamp_ntz, product_category_name_english string, "
         "customer_id string, customer_state string")
PAYMENTS = ("order_id string, payment_type string, payment_value double, "
            "payment_installments int, payment_sequential int, order_status string, "
            "order_purchase_timestamp timestamp_ntz, customer_state string")


def delivery_row(order, bought, delivered, promised, score=None, state="SP"):
    return (order, "s", state, bought, delivered, promised, "delivered", score, "")


def test_lateness_compares_timestamps_and_missing_promise_is_on_time(spark):
    rows = [delivery_row("late", dt(2022, 1, 1), dt(2022, 1, 10, 9), dt(2022, 1, 10), 1),
            delivery_row("no_promise", dt(2022, 1, 1), dt(2022, 1, 20), None, 5),
            delivery_row("early", dt(2022, 1, 1), dt(2022, 1, 5), dt(2022, 1, 10), 5)]
    delivery = spark.createDataFrame(rows, DELIVERY)
    assert ind.late_rate(delivery).collect()[0][0] == 33.33
    assert sorted(tuple(r) for r in ind.score_by_lateness(delivery).collect()) == [
        ("a_temps", 5.0), ("retard", 1.0)]


def test_lead_time_counts_calendar_days(spark):
    rows = [delivery_row("a", dt(2022, 1, 1, 23, 59), dt(2022, 1, 2, 0, 1), dt(2022, 1, 9)),
            delivery_row("b", None, dt(2022, 1, 2), dt(2022, 1, 9))]
    assert ind.lead_time_mean(spark.createDataFrame(rows, DELIVERY)).collect()[0][0] == 1.0


def test_latest_answered_review_is_chosen(spark):
    base = spark.createDataFrame(
        [("o1", "s1", "SP", dt(2022, 1, 1), dt(2022, 1, 5), dt(2022, 1, 9), "delivered")],
        ", ".join(f"{c} {t}" for c, t in zip(DELIVERY_TUPLE, [
            "string", "string", "string", "timestamp_ntz", "timestamp_ntz", "timestamp_ntz",
            "string"])))
    reviews = spark.createDataFrame(
        [("r1", "o1", 1, "", "first", dt(2022, 1, 6), dt(2022, 1, 7)),
         ("r2", "o1", 5, "", "later", dt(2022, 1, 8), dt(2022, 1, 9)),
         ("r0", "o1", 2, "", "unanswered", dt(2022, 1, 8), None)],
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz")
    out = marts.mart_delivery(base, reviews).collect()
    assert [(r.review_score, r.review_comment_message) for r in out] == [(5, "later")]


def test_two_vouchers_count_twice(spark):
    rows = [("o1", "voucher", 10.0, 1, 1, "delivered", None, "SP"),
            ("o1", "voucher", 15.0, 1, 2, "delivered", None, "SP")]
    assert [tuple(r) for r in ind.payment_mix(spark.createDataFrame(rows, PAYMENTS)).collect()] == [
        ("voucher", 2, 25.0)]


def sale(order, item, category):
    return (order, item, "p", "s", "SP", 10.0, 1.0, "delivered", dt(2022, 1, 1), None, None,
            category, "c", "SP")


def test_category_score_weighting(spark):
    sales = spark.createDataFrame([sale("o1", 1, "books"), sale("o1", 2, "books"),
                                   sale("o2", 1, "books")], SALES)
    delivery = spark.createDataFrame(
        [delivery_row("o1", dt(2022, 1, 1), None, None, 5),
         delivery_row("o2", dt(2022, 1, 1), None, None, 2)], DELIVERY)
    assert [tuple(r) for r in ind.score_by_category(delivery, sales).collect()] == [("books", 3.5)]
    assert [tuple(r) for r in ind.score_by_category(delivery, sales, weight_by_item=True)
            .collect()] == [("books", 4.0)]


def test_empty_marts(spark):
    sales = spark.createDataFrame([], SALES)
    delivery = spark.createDataFrame([], DELIVERY)
    payments = spark.createDataFrame([], PAYMENTS)
    assert [tuple(r) for r in ind.revenue_total(sales).collect()] == [(None,)]
    assert [tuple(r) for r in ind.average_basket(sales).collect()] == [(None,)]
    assert [tuple(r) for r in ind.late_rate(delivery).collect()] == [(None,)]
    assert [tuple(r) for r in ind.lead_time_mean(delivery).collect()] == [(None,)]
    assert [tuple(r) for r in ind.review_score_mean(delivery).collect()] == [(None,)]
    assert ind.revenue_monthly(sales).count() == 0
    assert ind.top_categories(sales).count() == 0
    assert ind.payment_mix(payments).count() == 0
    assert ind.payment_share(ind.payment_mix(payments)).count() == 0
    assert ind.state_scorecard(sales, delivery).count() == 0
