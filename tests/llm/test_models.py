"""Language identification and text quality on held-out rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emporium.llm.language_id import drop_unreadable, fit_language_model, language_of
from emporium.llm.quality import BITS, ORDER, TAIL, ShardTables, classify_quality, fit_entries, with_perplexity
from tests.conftest import data_dir
from tests.llm.helpers import documents, odd_rows, prose


@pytest.fixture(scope="module")
def given(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")


def test_languages_of_held_out_texts(spark, given):
    part = F.pmod(F.xxhash64("text"), F.lit(3))
    model = fit_language_model(given.where(part != 0))
    found = given.where(part == 0).select("lang", language_of(F.col("text"), model).alias("p")).select("lang", "p.*").collect()
    assert np.mean([r.lang == r.language for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    odd = documents(spark, odd_rows())
    undetermined = odd.where(language_of(F.col("text"), model)["language"] == "und").collect()
    assert {r.doc_id for r in undetermined} == {1, 2, 3}
    kept = drop_unreadable(odd, model)
    assert kept.columns == odd.columns and kept.count() == odd.count() - 3


def test_one_language_and_none(spark):
    docs = documents(spark, [(1, "some text", "en"), (2, None, "de"), (3, "more", None)])
    model = fit_language_model(docs)
    assert [r[0] for r in docs.select(language_of(F.col("text"), model)["language"]).collect()] == ["en", "und", "en"]
    with pytest.raises(ValueError):
        fit_language_model(docs.limit(0))
    assert {tuple(r[0]) for r in docs.select(language_of(F.col("text"), None)).collect()} == {("und", 0.0)}


def test_languages_of_mostly_copies_are_learned(spark):
    texts = [("en", "the thing with the other thing"), ("de", "der Weg und das Haus"), ("fr", "les rues de la ville")]
    rows = spark.createDataFrame(texts, "lang string, text string")
    model = fit_language_model(rows.crossJoin(spark.range(20_000)).select("text", "lang"))
    found = rows.select("lang", language_of(F.col("text"), model)["language"].alias("found")).collect()
    assert all(r.lang == r.found for r in found)


def test_probabilities_sum_to_one(spark):
    entries = fit_entries(spark.createDataFrame([(prose(i, 60),) for i in range(20)], "text string")).toPandas()
    tables = {}
    for length, group in entries.groupby("length"):
        group = group.sort_values("code")
        tables[int(length)] = group["code"].to_numpy(np.uint64), group["value"].to_numpy()
    model = ShardTables(frozenset(range(64)), tables)
    for context in ("", "th", "ing ", "zzzz"):
        code = 0
        for c in context.rjust(ORDER - 1, "\0"):
            code = code << BITS | ord(c)
        every = (np.uint64(code) << np.uint64(BITS)) | np.arange(1 << BITS, dtype=np.uint64)
        assert math.isclose(np.exp(model.log_probabilities(every)).sum(), 1, rel_tol=1e-6)


def test_passes_over_shards_add_up(spark, given):
    entries = fit_entries(given.where("doc_id < 100").select("text"))
    few, many = (with_perplexity(given.where("doc_id < 60"), entries, limit).select("doc.doc_id", "perplexity").toPandas()
                 .set_index("doc_id").sort_index().perplexity for limit in (10**7, 40_000))
    assert np.allclose(few, many)


def test_junk_goes_and_clean_text_stays(spark):
    trusted = documents(spark, [(i, prose(i, 200), "en") for i in range(2000)])
    # Made-up junk: symbols between shouted letters.
    docs = documents(spark, [*odd_rows()[:3], *[(10_000 + i, prose(5000 + i, 200), "en") for i in range(400)],
                             *[(20_000 + i, "QX!!## ZK%% " * (20 + i), None) for i in range(5)]])
    good = {r.doc_id: r.good for r in classify_quality(docs, trusted).select("doc.doc_id", "good").collect()}
    assert [good[i] for i in (1, 2, 3)] == [False, False, False]
    assert not any(good[20_000 + i] for i in range(5))
    # The threshold is a quantile, so a share of clean text lies beyond it. Four deviations of that share are allowed.
    lost = 400 - sum(good[10_000 + i] for i in range(400))
    assert lost <= 400 * TAIL + 4 * math.sqrt(400 * TAIL)
    assert classify_quality(docs, trusted.limit(0)).where("good").count() == 406


def test_text_labelled_bad_goes_and_held_out_good_text_stays(spark):
    source = data_dir("sf0.1")
    labels = spark.read.parquet(f"{source}/labels.parquet").where("quality = 0 or toxic = 0")
    docs = spark.read.parquet(f"{source}/documents.parquet").join(labels.select("doc_id", "quality"), "doc_id")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 10 == 1
    bad = F.col("quality") == 0
    judged = classify_quality(docs.where(bad | unseen), docs.where(~bad & ~unseen))
    kept = {r.quality: r.kept for r in judged.groupBy("doc.quality").agg(F.avg(F.col("good").cast("int")).alias("kept"))
            .collect()}
    assert kept[0] < 0.2 and kept[1] > 0.97
