"""Ranked search and source divergence against SQL over the given tables and over odd rows."""

import os

import duckdb
import pytest

from emporium.llm import reference_sql
from emporium.llm.byte_words import LETTERS, LETTERS_AND_DIGITS, word_lists
from emporium.llm.divergence import source_divergence
from emporium.llm.ranked_search import best_documents
from tests.conftest import assert_same_rows, data_dir
from tests.llm.helpers import documents, odd_rows, prose

FOLDERS = [name for name in ("sf0.01", "odd") if os.path.isdir(data_dir(name))]


def expected(sql, **tables):
    con = duckdb.connect()
    for name, table in tables.items():
        if isinstance(table, str):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table}')")
        else:
            con.register(name, table)
    return con.execute(sql).fetchall()


def rows(frame):
    return [tuple(row) for row in frame.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_equals_sql(spark, folder):
    paths = {name: f"{data_dir(folder)}/{name}.parquet" for name in ("documents", "benchmark")}
    found = best_documents(*(spark.read.parquet(path) for path in paths.values()))
    assert_same_rows(rows(found), expected(reference_sql.RANKED_DOCUMENTS, **paths))


def test_search_of_odd_rows_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("emporium.llm.ranked_search.BLOCK_PAIRS", 20)
    docs = documents(spark, [row for row in odd_rows() if row[0] not in (None, 4, 5)]
                     + [(100 + i, prose(i % 7, 40 + i % 3), "en") for i in range(60)])
    items = spark.createDataFrame([(i, prose(i % 7, 12)) for i in range(6)]
                                  + [(7, None), (8, ""), (9, "é日本"), (10, "nowhere 42"), (11, "x" * 5000)],
                                  "item_id long, text string")
    found = rows(best_documents(docs, items))
    assert_same_rows(found, expected(reference_sql.RANKED_DOCUMENTS, documents=docs.toPandas(), benchmark=items.toPandas()))
    assert {row[0] for row in found} == {*range(6), 9, 11}


def test_search_ranks_copies_by_id_and_accepts_empty_tables(spark):
    docs = documents(spark, [(i, "Alpha beta", "en") for i in range(40, 0, -1)] + [(99, "gamma", "en")])
    items = spark.createDataFrame([(1, "ALPHA alpha"), (2, "gamma")], "item_id long, text string")
    found = rows(best_documents(docs, items).orderBy("item_id", "rank"))
    assert [row[:3] for row in found] == [*((1, i, i) for i in range(1, 11)), (2, 1, 99)]
    assert best_documents(docs.limit(0), items).count() == 0 == best_documents(docs, items.limit(0)).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_divergence_equals_sql(spark, folder):
    path = f"{data_dir(folder)}/documents.parquet"
    found = source_divergence(spark.read.parquet(path))
    assert_same_rows(rows(found), expected(reference_sql.SOURCE_DIVERGENCE, documents=path))


def test_divergence_of_odd_rows(spark):
    schema = "doc_id long, text string, lang string, source string, term string, part int"
    texts = [(i, prose(i, 20) + " Ünï", "en", f"s{i % 3}", "x", 1) for i in range(90)]
    odd = [(200, None, None, None, "x", 1), (201, "", "en", "empty", "x", 1), (202, "Rare words", "en", None, "x", 1),
           (203, "1 2 3", "xx", "a", "x", 1), (204, None, "xx", "b", "x", 1)]
    docs = spark.createDataFrame(texts + odd, schema)
    found = rows(source_divergence(docs))
    assert_same_rows(found, expected(reference_sql.SOURCE_DIVERGENCE, documents=docs.toPandas()))
    assert ("xx", "a", "pair", "b", 0, 1) in found and ("en", "empty") in {row[:2] for row in found}
    assert source_divergence(docs.limit(0)).count() == 0


def test_words_of_long_texts_are_whole():
    text = ("Ab1-ÇD é\x00" * 50).encode()
    for table, wanted in ((LETTERS, ["ab", "Çd", "é"]), (LETTERS_AND_DIGITS, ["ab1", "Çd", "é"])):
        assert [word.decode() for some in word_lists(text, table, 7) for word in some] == wanted * 50
