"""Benchmark passages are found in any layout, and nothing else is."""

from __future__ import annotations

import random
from collections import Counter

from emporium.llm.decontamination import drop_leaks, find_leaks
from tests.llm.helpers import documents, odd_rows, prose


def benchmark(spark):
    rows = [(i, prose(100 + i, 14 + i)) for i in range(20)] + [(50, None), (51, ""), (52, "Only three words")]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_planted_passages(spark):
    item = prose(103, 17)
    words = prose(119, 33).split()
    rows = [*odd_rows(),
            (20, prose(7, 50) + " " + item + " " + prose(8, 50), "en"),
            (21, item, "en"),
            (22, prose(9, 400) + ". " + item.upper().replace(" ", ",\n"), "en"),
            (23, prose(7, 50) + " " + " ".join(["Changed", *words[1:]]), "en"),  # one of 33 words
            (24, prose(7, 50) + " " + " ".join(words[:12]) + " " + prose(8, 50), "en"),  # too short a part
            (25, "only THREE words", "en"), (26, item + " " + " ".join(words), "en")]
    docs = documents(spark, rows)
    found = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(docs, benchmark(spark)).collect()}
    assert set(found) == {(20, 3), (21, 3), (22, 3), (23, 19), (25, 52), (26, 3), (26, 19)}
    assert found[20, 3] == 1.0 and 0.8 <= found[23, 19] < 1.0
    clean = drop_leaks(docs, benchmark(spark))
    assert clean.columns == docs.columns
    leaking = {doc_id for doc_id, _ in found}
    assert sorted(map(str, (r.doc_id for r in clean.collect()))) == sorted(
        str(i) for i, _, _ in rows if i not in leaking)


def test_empty_tables(spark):
    docs = documents(spark, odd_rows())
    assert find_leaks(docs.limit(0), benchmark(spark)).count() == 0
    assert find_leaks(docs, benchmark(spark).limit(0)).count() == 0


def shingles(words):
    return Counter(" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def test_all_windows_compared_one_by_one(spark):
    draw = random.Random(5)
    # Made-up items with a shared beginning, and repeated words in one of them.
    items = [(i, "of the and to in that " + prose(300 + i, draw.randint(5, 60))) for i in range(12)] + [(12, "to be " * 12)]
    rows = []
    for doc_id in range(60):
        words = draw.choice(items)[1].split()
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(words))
            words[at:at + draw.randint(0, 1)] = ["changed"] * draw.randint(0, 1)
        rows.append((doc_id, f"{prose(doc_id, draw.randint(0, 40))} {' '.join(words)} {prose(900 + doc_id, draw.randint(0, 40))}", "en"))
    expected = {}
    for doc_id, text, _ in rows:
        words = text.split()
        for item_id, item in items:
            size = len(item.split())
            best = 0.0
            for start in range(max(1, len(words) - size + 1)):
                a, b = shingles(words[start:start + size]), shingles(item.split())
                best = max(best, (a & b).total() / (a | b).total())
            if best >= 0.8 and len(words) >= size:
                expected[doc_id, item_id] = best
    found = find_leaks(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found.collect()} == {
        k: round(v, 9) for k, v in expected.items()}
    assert 20 < len(expected) < 60
