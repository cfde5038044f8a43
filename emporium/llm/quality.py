"""Text quality by perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over character sequences of
up to five, counted over every trusted text. Each probability already contains the
shares of the shorter sequences; a context's back-off weight covers what was never
seen behind it. Scoring a text needs, for each character, the longest known sequence
that ends there and the back-off weights of the contexts skipped.

All entries needed for one character share the character before it. The table is cut
into shards by a hash of that character; a pass over the documents takes one group
of shards, whose size is bounded, and adds its part to every text's total. A small
model takes one pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.arrow_text import in_slices
from emporium.llm.storage import stored

ORDER = 5
# Characters are numbered 1 to 4095 by a hash of their code point; 0 stands before every text.
BITS = 12
SHARDS = 64
# Entries of the table that one pass over the documents may hold in memory.
MAX_ENTRIES = 4_000_000
# Share of a language's trusted texts that sets its threshold instead of being counted.
HELD_OUT = 0.2
# Share of these texts that lies beyond the threshold.
TAIL = 0.01
STRIDE = 1 << 19


def _symbols(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return np.where(points < 2048, points, 2048 + points * np.uint64(0x9E3779B97F4A7C15) % np.uint64(2047)) % (1 << BITS)


def _sequences(text: pa.Array):
    """(row, symbol sequences of length ORDER ending at each character), in strides of bounded length."""
    for row, value in enumerate(text.to_pylist()):
        before = np.zeros(ORDER - 1, np.uint64)
        for at in range(0, len(value or ""), STRIDE):
            symbols = np.concatenate((before, _symbols(value[at:at + STRIDE])))
            before = symbols[-(ORDER - 1):]
            size = len(symbols) - ORDER + 1
            code = np.zeros(size, np.uint64)
            for i in range(ORDER):
                code = (code << np.uint64(BITS)) | symbols[i:i + size]
            yield row, code


def _shard(code: np.ndarray) -> np.ndarray:
    """Shard of each sequence, by the symbol before its last."""
    before = code >> np.uint64(BITS) & np.uint64((1 << BITS) - 1)
    return (before * np.uint64(0x9E3779B1) >> np.uint64(7)) % np.uint64(SHARDS)


def _counts(batches):
    for batch in batches:
        for part in in_slices(batch.column(0)):
            codes = [code for _, code in _sequences(part)]
            if codes:
                distinct, n = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.RecordBatch.from_pydict({"code": pa.array(distinct.view(np.int64)), "n": pa.array(n)})


def _mask(length: int) -> int:
    return (1 << BITS * length) - 1


def fit_entries(trusted: DataFrame) -> DataFrame:
    """(text) -> (length, code, log_p, log_backoff): the model's table, from every row.

    ``code`` holds the symbols of a sequence, the last one lowest. Below the highest
    order a sequence counts as often as different symbols stand before it.
    """
    counted = stored(trusted.select("text").where("text is not null").mapInArrow(_counts, "code long, n long")
                     .groupBy("code").agg(F.sum("n").alias("n")), "sequence-counts")
    orders = {ORDER: counted}
    for length in range(ORDER - 1, 0, -1):
        orders[length] = (orders[length + 1].groupBy(F.col("code").bitwiseAND(F.lit(_mask(length))).alias("code"))
                          .agg(F.count("*").alias("n")))
    shorter = None
    entries = []
    for length in range(1, ORDER + 1):
        counts = orders[length]
        tally = counts.agg(*[F.count(F.when(F.col("n") == k, 1)).alias(f"n{k}") for k in range(1, 5)]).first()
        n = [max(tally[f"n{k}"], 1) for k in range(1, 5)]
        share = n[0] / (n[0] + 2 * n[1])
        discounts = [min(max(k - (k + 1) * share * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]
        discount = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
        context = F.shiftright("code", BITS).alias("context")
        totals = counts.groupBy(context).agg(F.sum("n").alias("total"), F.sum(discount).alias("held"))
        placed = counts.select("code", "n", context).join(totals, "context")
        direct, rest = (F.col("n") - discount) / F.col("total"), F.col("held") / F.col("total")
        if shorter is None:
            # What is held back at first is spread evenly over all symbols.
            level = placed.select("code", (direct + rest / (1 << BITS)).alias("p"))
        else:
            level = (placed.withColumn("end", F.col("code").bitwiseAND(F.lit(_mask(length - 1))))
                     .join(shorter.select(F.col("code").alias("end"), F.col("p").alias("short_p")), "end")
                     .select("code", (direct + rest * F.col("short_p")).alias("p")))
        shorter = stored(level, f"probabilities-{length}")
        entries.append(shorter.select(F.lit(length).alias("length"), "code", F.log("p").alias("value")))
        # The weight of a context is kept under a length of its own, below zero.
        entries.append(totals.select(F.lit(-length).alias("length"), F.col("context").alias("code"),
                                     F.log(F.col("held") / F.col("total")).alias("value")))
    return stored(reduce(DataFrame.union, entries), "language-model")


@dataclass(frozen=True)
class ShardTables:
    """Sorted codes and values per length, of some shards of the model."""

    shards: frozenset[int]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    def _look_up(self, length: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, values = self.tables.get(length, (np.zeros(0, np.uint64), np.zeros(0)))
        if not len(keys):
            return np.zeros(len(codes), bool), np.zeros(len(codes))
        at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
        return keys[at] == codes, values[at]

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Natural logarithm of each last symbol's probability, given the four before it."""
        result, left = np.zeros(len(codes)), np.arange(len(codes))
        for length in range(ORDER, 0, -1):
            own = codes[left] & np.uint64(_mask(length))
            found, value = self._look_up(length, own)
            result[left[found]] += value[found]
            left, own = left[~found], own[~found]
            if not len(left):
                return result
            known, weight = self._look_up(-length, own >> np.uint64(BITS))
            result[left[known]] += weight[known]
        result[left] -= BITS * np.log(2)
        return result

    def sums(self, texts: pa.Array) -> pa.Array:
        """Per text, the summed logarithm over the characters that belong to these shards."""
        totals = np.zeros(len(texts))
        mine = np.isin(np.arange(SHARDS), list(self.shards))
        for row, codes in _sequences(texts):
            own = codes if mine.all() else codes[mine[_shard(codes)]]
            distinct, n = np.unique(own, return_counts=True)
            totals[row] += self.log_probabilities(distinct) @ n
        return pa.array(totals)


def _passes(entries: DataFrame, max_entries: int) -> list[frozenset[int]]:
    """Groups of shards of at most ``max_entries`` entries, or of one shard."""
    sizes = {r["shard"]: r["count"] for r in _sharded(entries).groupBy("shard").count().where("shard >= 0").collect()}
    groups: list[list[int]] = [[]]
    held = 0
    for shard in range(SHARDS):
        if groups[-1] and held + sizes.get(shard, 0) > max_entries:
            groups.append([])
            held = 0
        groups[-1].append(shard)
        held += sizes.get(shard, 0)
    return [frozenset(g) for g in groups]


def _sharded(entries: DataFrame) -> DataFrame:
    """Entries with their shard; single symbols and the empty context belong to all, as -1."""
    before = F.when(F.col("length") > 0, F.shiftright("code", BITS)).otherwise(F.col("code")).bitwiseAND(
        F.lit((1 << BITS) - 1))
    shard = F.shiftright(before * 0x9E3779B1, 7) % SHARDS
    return entries.withColumn("shard", F.when(F.abs("length") == 1, -1).otherwise(shard).cast("int"))


def _load(spark: SparkSession, entries: DataFrame, shards: frozenset[int]):
    rows = _sharded(entries).where(F.col("shard").isin(-1, *shards)).select("length", "code", "value").toArrow()
    length, code, value = (rows[c].to_numpy() for c in ("length", "code", "value"))
    tables = {}
    for k in np.unique(length):
        own = length == k
        order = np.argsort(code[own].view(np.uint64))
        tables[int(k)] = (code[own].view(np.uint64)[order], value[own][order])
    return spark.sparkContext.broadcast(ShardTables(shards, tables))


def with_perplexity(docs: DataFrame, entries: DataFrame, max_entries: int = MAX_ENTRIES) -> DataFrame:
    """``doc`` (a struct of all columns of ``docs``) and ``perplexity`` per character; null without text."""
    text = F.col("doc.text")
    total = F.lit(0.0)
    for shards in _passes(entries, max_entries):
        tables = _load(docs.sparkSession, entries, shards)
        total = total + F.arrow_udf(lambda t, tables=tables: tables.value.sums(t), "double")(text)
    return docs.select(F.struct("*").alias("doc")).select(
        "doc", F.when(F.length(text) > 0, F.exp(-total / F.length(text))).alias("perplexity"))


def classify_quality(docs: DataFrame, trusted: DataFrame, tail: float = TAIL, max_entries: int = MAX_ENTRIES) -> DataFrame:
    """``doc``, ``perplexity``, ``threshold`` and ``good`` for every row of ``docs`` (text, lang).

    ``trusted`` (text, lang) is what the model learns from. A fifth of its texts, chosen
    by a hash, is held out: a language's threshold is the quantile 1 - ``tail`` of their
    perplexities, as text that was counted looks better than it is. A language without
    such texts, or a null one, takes the threshold of all. A null or empty text isn't
    good. Without held-out text every other text is.
    """
    trusted = trusted.select("text", "lang").where("length(text) > 0")
    held_out = F.pmod(F.xxhash64("text"), F.lit(1000)) < 1000 * HELD_OUT
    entries = fit_entries(trusted.where(~held_out))
    known = stored(with_perplexity(trusted.where(held_out), entries, max_entries)
                   .select("doc.lang", "perplexity"), "trusted-perplexities")
    limit = F.percentile_approx("perplexity", 1 - tail, 10_000)
    limits = known.where("lang is not null").groupBy("lang").agg(limit.alias("own_limit"))
    overall = known.agg(limit.alias("limit"))
    scored = with_perplexity(docs, entries, max_entries).withColumn("lang", F.col("doc.lang"))
    threshold = F.coalesce("own_limit", "limit")
    good = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= threshold, F.lit(True))
    return (scored.join(limits, "lang", "left").join(F.broadcast(overall))
            .select("doc", "perplexity", threshold.alias("threshold"), good.alias("good")))
