"""Approximate aggregates against exact answers, word counts against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from emporium.functions.measures import lead_days
from emporium.operators import approximate, reviews, sentiment
from emporium.plans.inputs import Marketplace
from emporium.sources.lake import Lake
from tests.conftest import data_dir


def test_distinct_buyers_within_five_percent(spark):
    m = Marketplace(spark, data_dir("sf0.01"))
    approx = {r.mois: (r.orders, r.buyers_approx) for r in
              approximate.approx_distinct_buyers_monthly(m.orders, m.customers).collect()}
    exact = (m.orders.join(m.customers, "customer_id")
             .groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("mois"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_unique_id").alias("d")))
    for row in exact.collect():
        orders, buyers = approx[row.mois]
        assert orders == row.n
        assert abs(buyers - row.d) <= 0.05 * row.d


def _within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_lead_time_quantiles_within_rank_error(spark):
    m = Marketplace(spark, data_dir("sf0.01"))
    result = approximate.approx_lead_time_quantiles(m.delivery).collect()
    leads = defaultdict(list)
    for r in (m.delivery.where(F.col("order_delivered_customer_date").isNotNull()
                               & F.col("order_purchase_timestamp").isNotNull())
              .select("customer_state", lead_days().alias("d")).collect()):
        leads[r.customer_state].append(r.d)
    assert {r.customer_state for r in result} == set(leads)
    for r in result:
        assert r.delivered_rows == len(leads[r.customer_state])
        assert _within_rank(leads[r.customer_state], 0.5, r.p50_days)
        assert _within_rank(leads[r.customer_state], 0.9, r.p90_days)


def test_basket_quantiles_within_rank_error(spark):
    m = Marketplace(spark, data_dir("odd"))
    result = approximate.approx_basket_quantiles(m.sales).collect()
    baskets = defaultdict(list)
    per_order = (m.sales.groupBy("order_id", F.trunc(F.to_date("order_purchase_timestamp"),
                                                     "month").alias("mois"))
                 .agg(F.sum(F.col("price").cast("decimal(20,8)")).cast("double").alias("b")))
    for r in per_order.collect():
        baskets[r.mois].append(r.b)
    for r in result:
        assert r.orders == len(baskets[r.mois])
        assert _within_rank(baskets[r.mois], 0.5, r.p50_basket)
        assert _within_rank(baskets[r.mois], 0.9, r.p90_basket)


def test_term_counts_match_python(spark):
    # Made-up comments with accents, emoji, digits and line breaks.
    rows = [("r1", "o1", 5, "Ótimo produto!! ótimo 👍 chegou\r\nrápido"),
            ("r2", "o2", 5, "não gostei... nao"), ("r3", "o3", 1, ""),
            ("r4", "o4", 1, "Atrasou 10 dias; atrasou-muito"), ("r5", "o5", 5, "ótimo")]
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_score int, "
                                     "review_comment_message string")
    expected_occ, expected_rev = Counter(), Counter()
    for _, _, score, text in rows:
        found = [w.lower() for w in re.findall(r"[^\W\d_]+", text)]
        expected_occ.update((score, w) for w in found)
        expected_rev.update((score, w) for w in set(found))
    got = {(r.review_score, r.word): (r.occurrences, r.reviews)
           for r in reviews.review_term_counts(df).collect()}
    assert got == {k: (expected_occ[k], expected_rev[k]) for k in expected_occ}
    assert got[(5, "ótimo")] == (3, 2)


def test_sentiment_held_out_accuracy(spark, tmp_path):
    m = Marketplace(spark, data_dir("sf0.01"))
    splits = {r.split: r for r in sentiment.evaluate(m.reviews, f"{tmp_path}/model").collect()}
    assert set(splits) == {"train", "held_out"}
    held = splits["held_out"]
    assert held.rows > 100
    assert held.accuracy >= 0.9
    assert held.negative_recall >= 0.75


def test_scores_rank_flagged_reviews_higher(spark, tmp_path):
    m = Marketplace(spark, data_dir("sf0.01"))
    # A write with observed metrics first, as the layered job does in a session.
    Lake(spark, str(tmp_path)).write(m.raw("sellers"), "bronze", "sellers")
    scored = sentiment.score(sentiment.train_stored(m.reviews, f"{tmp_path}/model"), m.reviews)
    stats = scored.groupBy("predicted_negative").agg(F.min("p_negative").alias("lo"),
                                                     F.max("p_negative").alias("hi")).collect()
    by_flag = {r.predicted_negative: r for r in stats}
    assert by_flag[True].lo >= by_flag[False].hi
