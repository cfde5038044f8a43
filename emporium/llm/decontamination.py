"""Benchmark passages inside documents.

A passage counts as a leak when its similarity with a benchmark item is at least
0.8: the weighted Jaccard index of their five-word shingles, each weighing as many
times as it occurs. Words are runs of letters and digits in lower case, so changes
of case, punctuation or layout hide nothing.

Windows as long as an item are compared by 64-bit SimHash fingerprints. Cutting
fingerprints into radius + 1 blocks makes any two within the radius agree on a
whole block, so an equality join on blocks finds all of them; the exact similarity
then decides. A window that shares no shingle with an item has similarity 0 to it, so
windows are cut around shared shingles, and blocks are joined only within the pairs
of window and item that share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Expected distance at similarity 0.8 is about 10 bits, with a deviation of 3.
RADIUS = 20
BITS = 64


def normalised_words(text: Column) -> Column:
    """Lower-case runs of letters and digits, in order; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _placed_shingles(frame: DataFrame, *keys: str) -> DataFrame:
    """(keys, words) -> one row per shingle: keys, ``at`` (first word), ``total`` words, ``shingle`` hash.

    Fewer than five words form one shingle together; no words form none.
    """
    width = range(SHINGLE_WORDS)
    slices = [F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{i}") for i in width]
    shingles = frame.select(*keys, F.size("words").alias("total"), *slices).select(
        *keys, "total", F.posexplode(F.arrays_zip(*[f"w{i}" for i in width])).alias("at", "of"))
    complete = F.col(f"of.w{SHINGLE_WORDS - 1}").isNotNull() | (F.col("at") == 0)
    return shingles.where(complete).select(
        *keys, "at", "total", F.xxhash64(*[f"of.w{i}" for i in width]).alias("shingle"))


def _fingerprints(passages: DataFrame, key: str) -> DataFrame:
    """(key, words) -> (key, fingerprint): bit b is set if most shingles, by occurrence, have it set."""
    ones = [F.sum(F.shiftright("shingle", bit).bitwiseAND(F.lit(1))).alias(f"b{bit}") for bit in range(BITS)]
    counted = _placed_shingles(passages, key).groupBy(key).agg(F.count("*").alias("n"), *ones)
    fingerprint = F.lit(0).cast("long")
    for bit in range(BITS):
        fingerprint = fingerprint.bitwiseOR(
            F.when(F.col(f"b{bit}") * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(F.lit(0)))
    return counted.select(key, fingerprint.alias("fingerprint"))


def _blocks(radius: int) -> Column:
    """The fingerprint's radius + 1 blocks of nearly equal width, as (number, value)."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[
        F.struct(F.lit(i).alias("no"),
                 F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))])


def _weighted_shingles(words: Column) -> Column:
    """Shingles as text, the k-th occurrence of one marked k, so that set sizes are summed weights."""
    shingles = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))),
                           lambda i: F.concat_ws(" ", F.slice(words, i, SHINGLE_WORDS)))
    return F.transform(shingles, lambda s, i: F.concat_ws(
        "#", s, F.size(F.filter(F.slice(shingles, 1, i + 1), lambda t: t == s)).cast("string")))


def _sharing_a_shingle(passages: DataFrame, items: DataFrame) -> DataFrame:
    """(passage, item): pairs of equal length with a common shingle."""
    mine, theirs = (_placed_shingles(frame, key, "length").select(key, "length", "shingle").distinct()
                    for frame, key in ((passages, "passage"), (items, "item")))
    return mine.join(theirs, ["length", "shingle"]).select("passage", "item").distinct()


def _similar_items(passages: DataFrame, items: DataFrame, min_similarity: float, radius: int) -> DataFrame:
    """(passage, length, words) x (item, length, words) -> (passage, item, similarity) of the similar ones."""
    cut = F.explode(_blocks(radius)).alias("block")
    left = _sharing_a_shingle(passages, items).join(_fingerprints(passages, "passage"), "passage")
    right = _fingerprints(items, "item").select("item", F.col("fingerprint").alias("other"), cut)
    near = (left.select("passage", "item", "fingerprint", cut).join(right, ["item", "block"])
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= radius)
            .select("passage", "item").distinct())
    shared, union = F.array_intersect("mine", "theirs"), F.array_union("mine", "theirs")
    return (near.join(passages.select("passage", _weighted_shingles(F.col("words")).alias("mine")), "passage")
            .join(items.select("item", _weighted_shingles(F.col("words")).alias("theirs")), "item")
            .select("passage", "item", (F.size(shared) / F.size(union)).alias("similarity"))
            .where(F.col("similarity") >= min_similarity))


def _text_key(text: Column) -> list[Column]:
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("hash"), F.octet_length(text).alias("bytes")]


def leaking_texts(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY,
                  radius: int = RADIUS) -> DataFrame:
    """Benchmark items found in the texts of ``docs``: (hash, bytes, item_id, start, similarity).

    ``docs`` needs a column text, ``benchmark`` item_id and text. ``hash`` and
    ``bytes`` name the text, so equal texts are searched and reported together;
    ``start`` is the first word of the best window. Null or empty texts and items
    match nothing; repeated items are each reported. An item of under five words
    only matches a document that consists of these words.
    """
    items = stored(benchmark.select("item_id", normalised_words(F.col("text")).alias("words"))
                   .where(F.size("words") > 0)
                   .select(F.monotonically_increasing_id().alias("item"), "item_id", "words",
                           F.size("words").alias("length")), "benchmark-items")
    seeds = stored(_placed_shingles(items, "length").select("length", F.col("at").alias("offset"), "shingle")
                   .distinct(), "benchmark-shingles")
    texts = docs.select(*_text_key(F.col("text")), normalised_words(F.col("text")).alias("words"))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("total") - F.col("length")))
    places = (_placed_shingles(texts, "hash", "bytes").join(seeds, "shingle")
              .select("hash", "bytes", "length", start.alias("start")).distinct()
              .groupBy("hash", "bytes").agg(F.collect_list(F.struct("start", "length")).alias("places")))
    windows = stored(
        texts.join(stored(places, "window-places"), ["hash", "bytes"])
        .select("hash", "bytes", "words", F.explode("places").alias("place"))
        .select("hash", "bytes", "place.start", "place.length",
                F.array_join(F.slice("words", F.col("place.start") + 1, F.col("place.length")), " ").alias("passage"))
        .distinct(), "windows")
    # A passage that many documents share is fingerprinted and compared once.
    passages = stored(windows.select("passage", "length").distinct()
                      .select(F.monotonically_increasing_id().alias("id"), "passage", "length"), "passages")
    found = _similar_items(passages.select(F.col("id").alias("passage"), "length", F.split("passage", " ").alias("words")),
                           items, min_similarity, radius)
    return (windows.join(passages, ["passage", "length"])
            .join(found.withColumnRenamed("passage", "id"), "id").join(items.select("item", "item_id"), "item")
            .groupBy("hash", "bytes", "item", "item_id")
            .agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
            .select("hash", "bytes", "item_id", (-F.col("best.col2")).alias("start"), "best.similarity"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY,
               radius: int = RADIUS) -> DataFrame:
    """(doc_id, item_id, start, similarity) for every benchmark item found in a row of ``docs``."""
    leaks = stored(leaking_texts(docs, benchmark, min_similarity, radius), "leaks")
    return (docs.select("doc_id", *_text_key(F.col("text"))).join(leaks, ["hash", "bytes"])
            .select("doc_id", "item_id", "start", "similarity"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY,
               radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, columns unchanged."""
    leaks = stored(leaking_texts(docs, benchmark, min_similarity, radius).select("hash", "bytes").distinct(),
                   "leaking-texts")
    packed = docs.select(F.struct("*").alias("doc"), *_text_key(F.col("text")))
    return packed.join(leaks, ["hash", "bytes"], "left_anti").select("doc.*")
