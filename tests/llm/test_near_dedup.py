"""Components of near copies match a comparison of all pairs."""

from __future__ import annotations

import math
import random
import re

import pytest

from emporium.llm.components import component_labels
from emporium.llm.near_dedup import HASHES, _may_be_similar, drop_near_copies, near_copies
from tests.llm.helpers import SCHEMA, documents, odd_rows, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows, percent):
    """Smallest id reachable, by comparing all pairs."""
    sets = [shingles(text) for _, text, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = [[rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None] for g in group]
    return [min(members, default=None) for members in ids], [len(s) for s in sets]


def edited(text, changes, seed):
    draw, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_components_match_all_pairs(spark):
    base = prose(3, 200)
    rows = [*odd_rows(), *[(100 + i, edited(base, i % 9, i), "en") for i in range(60)]]
    chain = prose(4, 200)
    for i in range(12):  # each is near the one before, the last is far from the first
        rows.append((300 - i, chain, "en"))
        chain = edited(chain, 2, 1000 + i)
    expected, sizes = components(rows, 85)
    found = near_copies(documents(spark, rows), 0.85).collect()
    assert sorted(((r.doc_id, r.component_id, r.n_shingles) for r in found), key=str) == sorted(
        ((row[0], c, n) for row, c, n in zip(rows, expected, sizes)), key=str)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_dropping_leaves_one_of_each_component(spark):
    base = prose(5, 300)
    rows = [(1, None, "en"), (2, "", "en"), (3, base, "en"), (4, edited(base, 1, 1), "en"), (5, base.upper(), "en"),
            (6, prose(6, 300), "en")]
    docs = documents(spark, rows)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 6]


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_component_labels_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    labels = {r.node: r.label for r in component_labels(links).collect()}
    assert labels == {**{i: 0 for i in range(1, 41)}, 101: 100}


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_packed_bits_hardly_ever_rule_out_similar_sets(spark, similarity):
    rows = [(n, [0] * 4, [(1 << min(n, 60)) - 1, (1 << max(n - 60, 0)) - 1, 0, 0]) for n in range(HASHES - 5)]
    pairs = spark.createDataFrame(rows, "differing int, a array<long>, b array<long>")
    allowed = pairs.where(_may_be_similar("a", "b", similarity)).agg({"differing": "max"}).first()[0]
    # Two bits of a minimum differ in three of four cases where the minima do.
    differ = (1 - similarity) * 3 / 4
    missed = sum(math.comb(HASHES, n) * differ**n * (1 - differ)**(HASHES - n) for n in range(allowed + 1, HASHES + 1))
    assert missed < 1e-7


def test_shuffled_texts_give_the_same_groups_and_leave_the_settings(spark):
    rows = [(i, edited(prose(i % 12, 120), i // 12, i), "en") for i in range(48)]
    threshold, filters = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.optimizer.runtime.bloomFilter.numBits"
    before = spark.conf.get(threshold), spark.conf.get(filters)
    try:
        spark.conf.set(threshold, "-1")
        found = {r.doc_id: r.component_id for r in near_copies(documents(spark, rows), 0.8).collect()}
        assert spark.conf.get(filters) == before[1]
    finally:
        spark.conf.set(threshold, before[0])
    assert [found[i] for i in range(48)] == components(rows, 80)[0]
