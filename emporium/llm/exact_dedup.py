"""Exact duplicates, found by naming text blocks with integers.

Texts are cut into blocks of a fixed size. Sorting the distinct blocks gives each
an integer name; then adjacent names are paired and the distinct pairs are named
in turn, until one name is left for a whole text. Two texts get the same name in
the same round only if they are equal, so no hash decides about equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import stored

BLOCK_CHARS = 8192


def _blocks(text: Column, block_chars: int) -> Column:
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return F.when(F.length(text) <= block_chars, F.array(text)).otherwise(cut)


def _names(parts: DataFrame, *keys: str) -> DataFrame:
    """One integer per distinct combination of ``keys``, in sorted order within a partition."""
    distinct = parts.select(*keys).distinct().sortWithinPartitions(*keys)
    return stored(distinct.withColumn("name", F.monotonically_increasing_id()), "block-names")


def text_identities(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(row, text) -> (row, round, name): equal texts, and only those, share round and name.

    ``row`` must be unique and ``text`` must not be null. A text of n blocks is done
    after log2(n) rounds, rounded up; finished texts take no part in later rounds.
    """
    blocks = texts.select("row", F.posexplode(_blocks(F.col("text"), block_chars)).alias("i", "block"))
    named = blocks.join(_names(blocks, "block"), "block").select("row", "i", "name")
    finished: list[DataFrame] = []
    level = 0
    while True:
        named = stored(named, "block-ranks")
        last = named.groupBy("row").agg(F.max("i").alias("last"))
        single = last.where("last = 0").select("row")
        finished.append(named.join(single, "row", "left_semi")
                        .select("row", F.lit(level).alias("round"), "name"))
        if last.where("last > 0").isEmpty():
            break
        # An odd name at the end is paired with -1, which names nothing.
        pairs = (named.join(single, "row", "left_anti")
                 .groupBy("row", F.floor(F.col("i") / 2).cast("int").alias("i"))
                 .agg(F.max(F.when(F.col("i") % 2 == 0, F.col("name"))).alias("first"),
                      F.coalesce(F.max(F.when(F.col("i") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second")))
        pairs = stored(pairs, "block-pairs")
        named = pairs.join(_names(pairs, "first", "second"), ["first", "second"]).select("row", "i", "name")
        level += 1
    result = finished[0]
    for frame in finished[1:]:
        result = result.union(frame)
    return result


def exact_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text, any others) by equal text.

    Returns one row per input row: ``doc`` (a struct of all input columns, so no
    name can clash), ``keep_id`` (doc_id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256``. The row with the largest doc_id stays; among rows
    that repeat that doc_id exactly one does. A null text counts as empty, a null
    doc_id as smaller than any other. An empty table gives an empty result.

    A text whose length and 64-bit hash no other row has is alone without further
    work; only the others are stored and named block by block.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.xxhash64(text).alias("hash"), F.octet_length(text).alias("bytes"))
    shared = stored(rows.groupBy("hash", "bytes").count().where("count > 1").drop("count"), "shared-hashes")
    digest = F.sha2(text.cast("binary"), 256).alias("text_sha256")
    alone = rows.join(shared, ["hash", "bytes"], "left_anti").select(
        "doc", F.col("doc.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), digest)

    several = stored(rows.join(shared, ["hash", "bytes"], "left_semi")
                     .select("doc", F.monotonically_increasing_id().alias("row")), "repeated-texts")
    identities = stored(text_identities(several.select("row", text.alias("text")), block_chars)
                        .join(several.select("row", F.col("doc.doc_id").alias("doc_id")), "row"), "identities")
    groups = identities.groupBy("round", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    choice = identities.join(groups, ["round", "name"]).select(
        "row", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"))
    return alone.union(several.join(choice, "row").select("doc", "keep_id", "group_size", "kept", digest))


def drop_exact_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    return exact_copies(docs, block_chars).where("kept").select("doc.*")
