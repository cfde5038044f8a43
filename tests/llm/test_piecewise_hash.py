"""Fingerprints: equal texts, edits, unrelated texts, odd rows; document order against a plain loop."""

import hashlib

import pytest

from emporium.llm import piecewise_hash
from emporium.llm.piecewise_hash import edit_tolerance, fingerprint, fingerprint_of, likeness, likeness_of
from tests.llm.helpers import documents, odd_rows, prose


@pytest.mark.parametrize("words", [8, 60, 700, 9000])
def test_edited_texts_are_told_from_others(words):
    text, other = prose(1, words), prose(2, words)
    edited = text[:len(text) // 2] + "EDIT" + text[len(text) // 2:]
    assert likeness_of(fingerprint_of(text), fingerprint_of(edited)) > 0.8
    assert likeness_of(fingerprint_of(text), fingerprint_of(other)) < 0.5
    assert likeness_of(fingerprint_of(text), fingerprint_of(text)) == 1.0


def test_lengths_may_differ_by_a_chunk_size():
    text = prose(3, 2000)
    assert 0.5 < likeness_of(fingerprint_of(text), fingerprint_of(text[:len(text) * 55 // 100])) < 0.85
    assert likeness_of(fingerprint_of(text), fingerprint_of(text[:len(text) // 9])) == 0.0
    assert fingerprint_of(None) == fingerprint_of("") == "0::" and likeness_of("0::", fingerprint_of("a")) == 0.0


@pytest.mark.parametrize("line", ["one short line ", "x", "a longer line that says the same again and again, "])
def test_texts_that_repeat_a_line(line):
    text = line * 3000
    own = fingerprint_of(text)
    assert len(own) < 2000
    assert likeness_of(own, fingerprint_of(text[:len(text) * 2 // 3] + prose(5, len(text) // 30))) > 0.1
    assert likeness_of(own, fingerprint_of(prose(6, len(text) // 6))) < 0.1


def test_edit_distance_equals_the_plain_table():
    for seed in range(30):
        a, b = prose(seed, 30).split(), prose(seed + 100, 25 + seed).split()
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert piecewise_hash._common_symbols(a, b) == table[-1][-1]


def test_long_texts_are_hashed_in_slices(monkeypatch):
    text = prose(4, 5000)
    whole = fingerprint_of(text)
    monkeypatch.setattr(piecewise_hash, "SLICE_BYTES", 1000)
    assert fingerprint_of(text) == whole


def test_columns(spark):
    docs = documents(spark, odd_rows())
    made = docs.select("text", fingerprint(docs["text"]).alias("own")).select("*", likeness("own", "own").alias("same"))
    assert all(row.own == fingerprint_of(row.text) and row.same == 1.0 for row in made.collect())


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_every_row_is_compared_with_the_next(spark, partitions):
    rows = [*odd_rows(), *[(100 + i, prose(i, 30 + i), "en") for i in range(40)]]
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    found = edit_tolerance(documents(spark, rows)).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    order = sorted(((i, text or "") for i, text, _ in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1].encode()))
    wanted = []
    for at, (doc_id, text) in enumerate(order):
        following = order[(at + 1) % len(order)][1]
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        own, edited_own = fingerprint_of(text), fingerprint_of(edited)
        wanted.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, edited_own,
                       likeness_of(own, edited_own), likeness_of(own, fingerprint_of(following))))
    assert sorted(map(tuple, found), key=repr) == sorted(wanted, key=repr)


def test_single_and_no_rows(spark):
    only = documents(spark, [(1, "a text that follows itself", "en")])
    assert [row.near_next for row in edit_tolerance(only).collect()] == [1.0]
    assert edit_tolerance(only.limit(0)).count() == 0
