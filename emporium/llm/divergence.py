"""How the vocabulary of each source differs from the others of its language.

Words are counted per document inside Python workers and summed there per source,
so that Spark shuffles one row per task, source and word. From then on everything
is a join or an aggregate of these counts.

A share is a whole number: 1 + floor(10**9 * (count + 5) / (total + 5 * words)).
It is the same for every word that a source never uses, which is why the distance
of two sources needs only the words that they do use.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.byte_words import LETTERS, word_lists
from emporium.llm.storage import stored

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
# Words that a worker sums before it hands them on: about 100 MB.
HELD_TERMS = 400_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, text) -> (lang, source, term, occurrences, documents), summed over many documents."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in held.items():
            terms = pa.array(occurrences.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_pydict({
                "lang": pa.repeat(lang, len(terms)), "source": pa.repeat(source, len(terms)), "term": terms,
                "occurrences": pa.array(occurrences.values(), pa.int64()),
                "documents": pa.array([documents[term] for term in occurrences], pa.int64())})
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = Counter()
            for some in word_lists(text, LETTERS):
                words.update(some)
            occurrences, documents = held.setdefault((lang, source), (Counter(), Counter()))
            occurrences.update(words)
            documents.update(words.keys())
        if sum(len(occurrences) for occurrences, _ in held.values()) > HELD_TERMS:
            yield from handed_on()
    yield from handed_on()


def kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, source, term, n): occurrences of the words that enough documents of the language hold."""
    counted = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        _count_words, "lang string, source string, term string, occurrences long, documents long")
    summed = (counted.repartition("lang", "term").groupBy("lang", "source", "term")
              .agg(F.sum("occurrences").alias("n"), F.sum("documents").alias("documents")))
    in_language = F.sum("documents").over(Window.partitionBy("lang", "term"))
    return (summed.withColumn("in_language", in_language).where(F.col("in_language") >= min_documents)
            .select("lang", "source", "term", "n"))


def _share(count: Column | str, total: Column | str, words: Column | str) -> Column:
    """The share of a word, exact at any size; null where there is no word at all."""
    parts = (F.lit(10**9).cast("decimal(10,0)") * (F.col(count) + SMOOTHING).cast("decimal(22,0)"))
    return 1 + F.call_function("div", parts, F.nullif(F.col(total) + SMOOTHING * F.col(words), F.lit(0))
                               .cast("decimal(22,0)"))


def _distances(groups: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, item, value): summed difference of all shares, for each two sources of a language.

    Words of one source alone are compared with the other's share of an unused word,
    once per distinct count; words of both are then corrected by a join on the word.
    """
    other = groups.select("lang", *[F.col(c).alias(f"other_{c}") for c in ("source", "used", "unused")])
    pairs = groups.join(other, "lang").where("source <> other_source")
    rest = (F.coalesce("words", F.lit(0)) - F.col("used") - F.col("other_used")) * F.abs(F.col("unused") - F.col("other_unused"))
    apart = pairs.select("lang", "source", F.col("other_source").alias("item"), F.coalesce(rest, F.lit(0)).alias("part"))
    shares = kept.groupBy("lang", "source", "share").agg(F.count("*").alias("terms"))
    alone = (shares.join(pairs.select("lang", "source", "other_source", "other_unused"), ["lang", "source"])
             .groupBy("lang", "source", "other_source")
             .agg(F.sum(F.col("terms") * F.abs(F.col("share") - F.col("other_unused"))).alias("part")))
    mine = kept.select("lang", "term", "source", "share", "unused")
    theirs = kept.select("lang", "term", *[F.col(c).alias(f"other_{c}") for c in ("source", "share", "unused")])
    correction = (F.abs(F.col("share") - F.col("other_share")) - F.abs(F.col("share") - F.col("other_unused"))
                  - F.abs(F.col("unused") - F.col("other_share")) + F.abs(F.col("unused") - F.col("other_unused")))
    both = (mine.join(theirs, ["lang", "term"]).where("source <> other_source")
            .groupBy("lang", "source", "other_source").agg(F.sum(correction).alias("part")))
    return (apart.union(alone).union(alone.select("lang", "other_source", "source", "part")).union(both)
            .groupBy("lang", "source", "item").agg(F.sum("part").alias("value")))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per source of a language, its distance to each other source and the words it favours.

    ``docs`` needs text, lang and source; nulls count as empty. Words are runs of
    letters, with A-Z in lower case. Only words that at least ``min_documents``
    documents of the language hold are compared. Returns (lang, source, part, item,
    value, rank): part ``pair`` has every other source and the sum of differences
    over all words; part ``term`` the ``top_terms`` words whose share in the source
    most exceeds that in the language. Rank 1 is the largest value, equal ones by item.
    A source without words is compared like one that never uses them; where a language
    has no word to compare, distances are 0. An empty table gives no row.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(kept_terms(docs, min_documents), "source-terms")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    languages = terms.groupBy("lang").agg(F.count("*").alias("words"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.count("*").alias("used"), F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["used", "total"])
              .join(languages, "lang", "left").withColumn("none", F.lit(0)))
    groups = stored(groups.withColumn("unused", _share("none", "total", "words")).drop("none"), "source-totals")
    kept = stored(counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "words"))
                  .select("lang", "source", "term", "n", "share", "unused", "words", "lang_total"), "source-shares")

    favoured = (kept.join(terms, ["lang", "term"]).withColumn("value", F.col("share") - _share("lang_n", "lang_total", "words"))
                .where("value > 0").select("lang", "source", F.col("term").alias("item"), "value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (_distances(groups, kept).select("*", F.lit("pair").alias("part"), rank.alias("rank")).select(*columns)
            .union(favoured.withColumn("rank", rank).where(F.col("rank") <= top_terms)
                   .withColumn("part", F.lit("term")).select(*columns)))
