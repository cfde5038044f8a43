"""Near duplicates by b-bit MinHash.

Texts are compared as sets of five-word shingles. Of 125 minima per set, groups of
five make 25 band keys; sets that share a key are candidates. Besides, the lowest
two bits of each minimum are kept in four packed integers: counting equal ones,
less those equal by chance, estimates the similarity of candidates and rules most
of them out. What remains is confirmed on the full sets.

Candidates are compared in two passes. The first compares each set of a band's
group only with one member, which joins groups of many alike texts at once. The
second compares members that are still in different components, so no link
between components is lost, and pairs within a component are never made.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow_text import SLICE_BYTES, in_slices
from emporium.llm.byte_words import word_table
from emporium.llm.components import component_labels
from emporium.llm.storage import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# A pair of similarity 0.8 shares no band key with probability 0.00005.
BANDS, ROWS = 25, 5
HASHES = BANDS * ROWS
# The estimate may lie so many deviations below the wanted similarity; less than
# one in ten million pairs of that similarity lies further below.
DEVIATIONS = 6.0

# How Spark filters texts before it shuffles them for a join: by 8 MB of bits, however many
# texts there are, unless the keys wanted take more than 256 MB and would set most bits.
TEXT_FILTER = {f"spark.sql.optimizer.runtime.bloomFilter.{name}": value for name, value in (
    ("applicationSideScanSizeThreshold", "0"), ("creationSideThreshold", "256m"),
    ("expectedNumItems", "4000000"), ("numBits", str(1 << 26)))}

_seeds = np.random.default_rng(20_240_501)
_FACTORS = _seeds.integers(0, 1 << 32, HASHES, np.uint64).astype(np.uint32) | np.uint32(1)
_TERMS = _seeds.integers(0, 1 << 32, HASHES, np.uint64).astype(np.uint32)
_PLACES = _seeds.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_BAND_FACTORS = _seeds.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)
_LETTERS = _seeds.integers(0, 1 << 63, 256, np.uint64) | np.uint64(1)
_STEP = np.uint64(0xD6E8FEB86659FD93)
# Words are what white space separates, with A-Z in lower case.
_WORDS = word_table(lambda byte: byte != 0x20 and not 0x09 <= byte <= 0x0D)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(28))


def _word_hashes(text: bytes, size: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word and where it starts; made from about ``size`` bytes at a time."""
    hashes, places, start = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        data = np.frombuffer(text, np.uint8, end - start, start)
        inside = data != 0x20
        first = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        if len(first):
            data, lengths = data[first[0]:], np.diff(np.append(first, len(data)))
            place = np.arange(len(data), dtype=np.int32) - np.repeat((first - first[0]).astype(np.int32), lengths)
            powers = np.cumprod(np.full(lengths.max(), _STEP))
            values = _LETTERS[data] * powers[place]
            values[data == 0x20] = 0
            hashes.append(_mixed(np.add.reduceat(values, first - first[0])))
            places.append(first + start)
        start = end
    return np.concatenate(hashes), np.concatenate(places)


def shingle_sets(texts: pa.Array):
    """Per text, the sorted distinct hashes of its five-word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Fewer than five words are one shingle; without words the set is empty.
    """
    for part in in_slices(texts.fill_null(""), SLICE_BYTES):
        rows = part.cast(pa.binary()).to_pylist()
        hashes, places = _word_hashes(b" ".join(rows).translate(_WORDS))
        starts = np.searchsorted(places, np.cumsum([0, *(len(row) + 1 for row in rows)]))
        padded = np.concatenate((hashes, np.zeros(SHINGLE_WORDS, np.uint64)))
        joined = np.zeros(len(hashes), np.uint64)
        for i, factor in enumerate(_PLACES):
            joined += padded[i:i + len(hashes)] * factor
        joined = _mixed(joined)
        for low, high in zip(starts, starts[1:]):
            if high - low >= SHINGLE_WORDS:
                yield np.unique(joined[low:high - SHINGLE_WORDS + 1])
            else:
                own = (hashes[low:high] * _PLACES[:high - low]).sum(dtype=np.uint64, keepdims=True)
                yield _mixed(own + np.uint64(high - low)) if high > low else np.zeros(0, np.uint64)


def _minima(values: np.ndarray) -> np.ndarray:
    minima = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    low = (values >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(low), 512):
        part = low[at:at + 512] * _FACTORS[:, None] + _TERMS[:, None]
        np.minimum(minima, part.min(axis=1), out=minima)
    return minima


def _sketches(texts: pa.Array) -> pa.Array:
    sizes, names, minima = [], [], []
    for values in shingle_sets(texts):
        sizes.append(len(values))
        names.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None)
        minima.append(_minima(values))
    rows = np.array(minima, np.uint32).reshape(len(sizes), HASHES)
    keys = (rows.reshape(-1, BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)
    keys = _mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
    planes = [np.packbits(np.pad((rows >> bit & 1).astype(np.uint8), ((0, 0), (0, 128 - HASHES))), axis=1)
              for bit in (0, 1)]
    bits = np.ascontiguousarray(np.hstack(planes)).view(np.int64)

    def lists(values: np.ndarray) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.int64()))

    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), lists(keys), lists(bits)],
        names=["size", "node", "keys", "bits"])


def _sets(texts: pa.Array) -> pa.Array:
    sets = list(shingle_sets(texts))
    ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    names = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))],
        names=["node", "shingles"])


def _may_be_similar(a: str, b: str, min_similarity: float) -> Column:
    """Whether the packed bits ``a`` and ``b`` allow the similarity, chance agreement of one in four included."""
    differing = F.lit(0)
    for low, high in ((0, 2), (1, 3)):
        differing = differing + F.bit_count(
            F.col(a)[low].bitwiseXOR(F.col(b)[low]).bitwiseOR(F.col(a)[high].bitwiseXOR(F.col(b)[high])))
    agree = min_similarity + (1 - min_similarity) / 4
    allowed = HASHES * (1 - agree) + DEVIATIONS * math.sqrt(HASHES * agree * (1 - agree))
    return differing <= int(allowed)


def _are_similar(a: str, b: str, min_similarity: float) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared * 100 >= (F.size(a) + F.size(b) - shared) * round(100 * min_similarity)


def _text_key(text: Column) -> list[Column]:
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("hash"), F.octet_length(text).alias("bytes")]


def _full_sets(docs: DataFrame, sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) of ``nodes``, made again from one text each.

    Where too many texts are wanted for a broadcast, a Bloom filter drops most others
    before texts are shuffled.
    """
    wanted = stored(sketches.join(nodes, "node", "left_semi").groupBy("node")
                    .agg(F.min(F.struct("hash", "bytes")).alias("text")).select("text.*").distinct(), "wanted-texts")
    # Spark makes such a filter only from a side that has a condition of its own.
    wanted = wanted.where("bytes > 0")
    texts = docs.select("text", *_text_key(F.col("text"))).join(wanted, ["hash", "bytes"], "left_semi")
    made = F.arrow_udf(_sets, "node binary, shingles array<long>")(F.col("text"))
    sets = texts.select(made.alias("made")).select("made.*").groupBy("node").agg(F.first("shingles").alias("shingles"))
    conf = docs.sparkSession.conf
    before = {name: conf.get(name) for name in TEXT_FILTER}
    try:
        for name, value in TEXT_FILTER.items():
            conf.set(name, value)
        return stored(sets, "shingle-sets")
    finally:
        for name, value in before.items():
            conf.set(name, value)


def _first_links(docs: DataFrame, sketches: DataFrame, nodes: DataFrame, groups: DataFrame,
                 min_similarity: float) -> DataFrame:
    """Confirmed links between each band group's chosen member and the others."""
    pairs = groups.where("node <> chosen").select("node", "chosen").distinct()
    bits = nodes.select("node", "bits")
    pairs = stored(pairs.join(bits, "node")
                   .join(bits.select(F.col("node").alias("chosen"), F.col("bits").alias("others")), "chosen")
                   .where(_may_be_similar("bits", "others", min_similarity)).select("node", "chosen"), "candidates")
    sets = _full_sets(docs, sketches, pairs.select("node").union(pairs.select("chosen")).distinct())
    return (pairs.join(sets, "node")
            .join(sets.select(F.col("node").alias("chosen"), F.col("shingles").alias("others")), "chosen")
            .where(_are_similar("shingles", "others", min_similarity))
            .select(F.col("node").alias("a"), F.col("chosen").alias("b")))


def _further_links(docs: DataFrame, sketches: DataFrame, nodes: DataFrame, groups: DataFrame, labels: DataFrame,
                   min_similarity: float) -> DataFrame:
    """Confirmed links between members of a band group that ``labels`` has in different components."""
    members = (groups.select("key", "node").join(labels, "node", "left")
               .withColumn("label", F.coalesce("label", "node")))
    mixed = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    members = stored(members.join(mixed.select("key"), "key", "left_semi")
                     .join(nodes.select("node", "bits", "keys"), "node"), "mixed-groups")
    other = members.select(F.col("key").alias("other_key"), F.col("label").alias("other_label"), F.col("bits").alias("others"),
                           F.col("keys").alias("other_keys"))
    # Members that share several keys are compared under the first of them alone.
    first_shared = F.get(F.array_intersect("keys", "other_keys"), F.lit(0))
    # A semi-join gives each member once, however many partners are possible.
    open_ = stored(members.join(other, (F.col("key") == F.col("other_key")) & (F.col("label") != F.col("other_label"))
                                & _may_be_similar("bits", "others", min_similarity)
                                & (F.col("key") == first_shared), "left_semi"), "open-members")
    sets = _full_sets(docs, sketches, open_.select("node").distinct())
    full = stored(open_.join(sets, "node"), "open-sets")
    right = full.select(*[F.col(c).alias(f"other_{c}") for c in full.columns])
    return (full.join(right, (F.col("key") == F.col("other_key")) & (F.col("label") < F.col("other_label"))
                      & _may_be_similar("bits", "other_bits", min_similarity)
                      & (F.col("key") == first_shared)
                      & _are_similar("shingles", "other_shingles", min_similarity))
            .select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct())


def near_copies(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, hash, bytes, n_shingles, component_id, kept.

    Documents are linked when the Jaccard index of their shingle sets is at least
    ``min_similarity``. ``component_id`` is the smallest doc_id reachable over
    links, the document's own included. ``hash`` and ``bytes`` name the text. A
    text that is null or has no words is linked with nothing. A null doc_id is
    never a component's id, unless a component has no other.
    """
    sketch = F.arrow_udf(_sketches, "size long, node binary, keys array<long>, bits array<long>")
    sketches = stored(docs.select("doc_id", *_text_key(F.col("text")), sketch(F.col("text")).alias("s"))
                      .select("doc_id", "hash", "bytes", "s.*"), "sketches")
    # Texts with equal sets are one node, so exact copies cost nothing further on.
    nodes = stored(sketches.where("node is not null").groupBy("node")
                   .agg(F.first("keys").alias("keys"), F.first("bits").alias("bits")), "distinct-sets")
    members = nodes.select("node", F.explode("keys").alias("key"))
    shared = (members.groupBy("key").agg(F.count("*").alias("n"), F.min_by("node", F.xxhash64("node", "key")).alias("chosen"))
              .where("n > 1").select("key", "chosen"))
    groups = stored(members.join(shared, "key"), "band-groups")
    links = stored(_first_links(docs, sketches, nodes, groups, min_similarity), "links")
    more = _further_links(docs, sketches, nodes, groups, component_labels(links), min_similarity)
    labels = component_labels(links.union(more))

    labelled = sketches.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "label", "left").select(
        "doc_id", "hash", "bytes", F.col("size").alias("n_shingles"),
        F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near copies, columns unchanged.

    Rows that repeat both doc_id and text count as one document and stay together.
    """
    found = stored(near_copies(docs, min_similarity), "near-copies")
    # Where a doc_id is repeated with different texts, one of them stays.
    staying = (found.where("n_shingles > 0 and kept").groupBy("component_id")
               .agg(F.min(F.struct("hash", "bytes")).alias("text")))
    key = ["doc_id", "hash", "bytes"]
    gone = found.where("n_shingles > 0").join(staying, found["component_id"].eqNullSafe(staying["component_id"])).where(
        ~F.col("kept") | (F.struct("hash", "bytes") != F.col("text"))).select(*key).distinct()
    gone = stored(gone, "near-copies-gone").select(*[F.col(c).alias(f"gone_{c}") for c in key])
    packed = docs.select(F.struct("*").alias("doc"), "doc_id", *_text_key(F.col("text")))
    same = packed["doc_id"].eqNullSafe(gone["gone_doc_id"])
    for c in key[1:]:
        same = same & (packed[c] == gone[f"gone_{c}"])
    return packed.join(gone, same, "left_anti").select("doc.*")
