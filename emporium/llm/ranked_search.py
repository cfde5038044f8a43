"""Ranked search: the best documents of a table for each of many short texts.

Documents are cut down to the words that the searched items hold. What decides a
score is then a list of word counts and a length class, and documents equal in both
form one class: Spark groups them by hash and compares them in full. Each class is
scored once against all items, and only the classes that win are expanded to their
documents.

Items are taken in blocks, so that what every worker holds has a fixed size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.byte_words import LETTERS_AND_DIGITS, word_lists
from emporium.llm.storage import stored

RESULTS = 10
# (item, word) pairs that one pass over the documents looks for, on average.
BLOCK_PAIRS = 200_000
# Scores held at once by a worker, as 8-byte numbers.
SCORES = 1 << 20

# Of a document's length class, so many parts in 100 follow its length.
LENGTH_PARTS = 90


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [list({word: None for some in word_lists(text or b"", LETTERS_AND_DIGITS) for word in some})
                 for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_pydict({"item": batch.column("item"), "item_id": batch.column("item_id"),
                                          "words": pa.array(words, pa.list_(pa.binary()))})


def _count_vectors(vocabulary: dict[bytes, int]):
    """(doc_id, text) -> (doc_id, n_terms, terms, counts): all words counted, those of the vocabulary listed by number."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text").to_pylist():
                found, length = Counter(), 0
                for words in word_lists(text or b"", LETTERS_AND_DIGITS):
                    found.update(map(vocabulary.get, words))
                    length += len(words)
                found.pop(None, None)
                lengths.append(length)
                terms.append(sorted(found))
                counts.append([found[term] for term in terms[-1]])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_terms": pa.array(lengths, pa.int64()),
                "terms": pa.array(terms, pa.list_(pa.int32())), "counts": pa.array(counts, pa.list_(pa.int64()))})

    return vectors


def _best_classes(postings: list[np.ndarray], weights: np.ndarray, items: np.ndarray, results: int):
    """(class, first, m, terms, counts) -> (item, class, score): the classes that can hold an item's best documents.

    ``postings`` has the places in ``items`` that hold each word. Of classes with
    equal scores, those with the smallest first document go ahead.
    """

    def keep(item: np.ndarray, score: np.ndarray, first: np.ndarray) -> np.ndarray:
        order = np.lexsort((first, -score, item))
        item = item[order]
        new = np.concatenate(([True], item[1:] != item[:-1])) if len(item) else np.zeros(0, bool)
        starts = np.flatnonzero(new)
        return order[np.arange(len(item)) - np.repeat(starts, np.diff(np.append(starts, len(item)))) < results]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(places) for places in postings], np.int64)
        starts, places = np.cumsum(sizes) - sizes, np.concatenate([*postings, np.zeros(0, np.int64)])
        step = max(1, SCORES // len(items))
        held = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                number, first, m = (part.column(name).to_numpy() for name in ("class", "first", "m"))
                lists = part.column("terms")
                of = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                terms = lists.flatten().to_numpy()
                tf = part.column("counts").flatten().to_numpy()
                points = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * m[of]))
                # One entry per class, word and item that holds the word.
                n = sizes[terms]
                entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - starts[terms], n)
                scores = np.zeros(part.num_rows * len(items), np.int64)
                np.add.at(scores, np.repeat(of, n) * len(items) + places[entry], np.repeat(points, n))
                found = np.flatnonzero(scores)
                row, item = np.divmod(found, len(items))
                held = [np.concatenate(pair) for pair in zip(held, (item, scores[found], first[row], number[row]))]
                chosen = keep(*held[:3])
                held = [column[chosen] for column in held]
        yield pa.RecordBatch.from_pydict({"item": pa.array(items[held[0]]), "class": pa.array(held[3]),
                                          "first": pa.array(held[2]), "score": pa.array(held[1])})

    return best


def _ranked(partition: str, order: list[Column], results: int, df: DataFrame) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(partition).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= results)


def _search_block(docs: DataFrame, items: DataFrame, results: int) -> DataFrame:
    """(item, rank, doc_id, score) for a block of items that fits into every worker."""
    listed = items.select("item", "words").toArrow()
    numbers = np.array(listed.column("item").to_numpy(), np.int64)
    holders: dict[bytes, list[int]] = {}
    for place, words in enumerate(listed.column("words").to_pylist()):
        for word in words:
            holders.setdefault(word, []).append(place)
    vocabulary = {word: number for number, word in enumerate(holders)}

    vectors = stored(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        _count_vectors(vocabulary), "doc_id long, n_terms long, terms array<int>, counts array<long>"), "word-vectors")
    with_terms, length = vectors.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    if not with_terms or not vocabulary:
        return docs.sparkSession.createDataFrame([], "item long, rank int, doc_id long, score long")
    in_docs = F.count("*")
    weight = F.floor(1000 * F.log((F.lit(2.0 * with_terms) + 2) / (2 * in_docs + 1)))
    weights = np.zeros(len(vocabulary), np.int64)
    for term, value in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(weight).collect():
        weights[term] = value

    m = F.lit(100 - LENGTH_PARTS) + F.call_function("div", F.col("n_terms") * LENGTH_PARTS * with_terms, F.lit(length))
    vectors = vectors.where(F.size("terms") > 0).withColumn("m", m)
    key = ["m", "terms", "counts"]
    classes = stored(vectors.groupBy(*key).agg(F.min("doc_id").alias("first"))
                     .withColumn("class", F.monotonically_increasing_id()), "word-classes")
    postings = [np.array(places, np.int64) for places in holders.values()]
    best = classes.select("class", "first", "m", "terms", "counts").mapInArrow(
        _best_classes(postings, weights, numbers, results), "item long, class long, first long, score long")
    best = stored(_ranked("item", [F.desc("score"), F.col("first")], results, best).drop("rank", "first"), "best-classes")

    # No item needs more documents of a class than it has results.
    winners = stored(classes.join(best.select("class").distinct(), "class", "left_semi").select("class", *key), "winners")
    members = _ranked("class", [F.col("doc_id")], results, vectors.join(winners, key).select("class", "doc_id")).drop("rank")
    return (_ranked("item", [F.desc("score"), F.col("doc_id")], results, best.join(members, "class"))
            .select("item", "rank", "doc_id", "score"))


def best_documents(docs: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """(item_id, rank, doc_id, score): for each row of ``items`` the ``results`` best rows of ``docs``.

    ``docs`` needs doc_id and text, ``items`` item_id and text. Words are runs of
    letters and digits, with A-Z in lower case. A word counts more the fewer
    documents hold it and the oftener it occurs in the document, less so in long
    ones; an item's repeated words count once. Scores are whole numbers above 0, equal
    ones in ascending order of doc_id. Null and empty texts match nothing, on either
    side; repeated rows are each ranked; empty tables give no row.
    """
    numbered = items.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("long").alias("item_id"),
                            F.col("text").cast("binary"))
    numbered = stored(numbered.mapInArrow(_item_words, "item long, item_id long, words array<binary>"), "item-words")
    pairs = numbered.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    blocks = 1 + pairs // BLOCK_PAIRS
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    found = [_search_block(docs, numbered.where(block == number), results) for number in range(blocks)]
    return (reduce(DataFrame.union, found).join(numbered.select("item", "item_id"), "item")
            .select("item_id", "rank", "doc_id", "score"))
