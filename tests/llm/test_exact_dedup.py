"""Equal texts are grouped exactly, whatever their length."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from emporium.llm.exact_dedup import drop_exact_copies, exact_copies, text_identities
from tests.llm.helpers import SCHEMA, documents, odd_rows


@pytest.mark.parametrize("block", [3, 64, 8192])
def test_groups_equal_grouping_by_text(spark, block):
    rows = odd_rows()
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    found = exact_copies(documents(spark, rows), block).select("doc.*", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(found) == len(rows)
    for r in found:
        members = groups[r.text or ""]
        assert r.group_size == len(members)
        assert r.keep_id == max((m for m in members if m is not None), default=None)
        assert r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_names_tell_apart_texts_that_share_blocks(spark):
    texts = ["ab", "abab", "ababab", "abba", "abababab", "ababa", "abab", ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    names = {r.row: (r.round, r.name) for r in text_identities(frame, 2).collect()}
    assert len(names) == len(texts)
    for i, a in enumerate(texts):
        assert all((names[i] == names[j]) == (a == b) for j, b in enumerate(texts))


def test_dropping_keeps_columns_and_one_row_of_each_text(spark):
    docs = documents(spark, odd_rows())
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({text or "" for _, text, _ in odd_rows()})


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
