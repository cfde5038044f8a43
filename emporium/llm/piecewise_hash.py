"""Document fingerprints by context-triggered piecewise hashing.

A text is cut wherever the hash of its last seven bytes ends in enough zero bits, so
an edit moves only the cuts beside it. Each chunk becomes one symbol, and the
symbols in order are the signature. The number of zero bits, which sets the mean size
of chunks, follows the length of the text; a fingerprint has the signature for it and
that for chunks twice as long, so texts of up to twice the length can be compared:
by the edit distance of the signatures that have the same chunk size.

Texts that repeat one line for pages may have no cut in it, or the same few chunks all
over. So a chunk ends at a greatest size, and a symbol is listed a few times at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import stored

WINDOW = 7
# Chunks that a signature has on average, at least; up to twice as many.
CHUNKS = 48
# The size of a chunk in mean sizes, and how often a symbol is listed.
LARGEST_CHUNK = 6
REPEATS = 16
SLICE_BYTES = 1 << 21

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_PAIRS = np.array([a + b for a in SYMBOLS for b in SYMBOLS])
_FACTORS = np.random.default_rng(20_240_907).integers(0, 1 << 32, WINDOW, np.uint64).astype(np.uint32) | np.uint32(1)


def _window_hashes(data: np.ndarray) -> np.ndarray:
    """A mixed hash of each seven bytes in a row; there are six fewer than bytes."""
    values = data.astype(np.uint32) + np.uint32(1)
    count = len(data) - WINDOW + 1
    hashes = np.zeros(count, np.uint32)
    for place, factor in enumerate(_FACTORS):
        hashes += values[place:place + count] * factor
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x2C1B3C6D)
    hashes ^= hashes >> np.uint32(13)
    return hashes


def _chunk_bits(size: int) -> int:
    """Zero bits that a cut needs, for a text of so many bytes."""
    return max(0, (size // CHUNKS).bit_length() - 1)


def _with_longest(cuts: np.ndarray, last: int, size: int, longest: int) -> np.ndarray:
    """``cuts`` and further ones, so that none of the chunks from ``last`` to ``size`` is longer than ``longest``."""
    before = np.concatenate(([last], cuts))
    more = (np.diff(np.append(before, size)) - 1) // longest
    nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    return np.sort(np.concatenate((cuts, np.repeat(before, more) + nth * longest)))


def _chunk_sums(text: bytes, bits: int) -> list[np.ndarray]:
    """The sum of hashes up to each cut and the end, for chunks of ``bits`` and of one bit more."""
    # Bytes before the text count as zeros, so that the first window ends at its first byte.
    data = np.frombuffer(bytes(WINDOW - 1) + text, np.uint8)
    sizes, last, before = (bits, bits + 1), [-1, -1], np.uint64(0)
    sums: list[list[np.ndarray]] = [[], []]
    for start in range(0, len(text), SLICE_BYTES):
        part = _window_hashes(data[start:start + SLICE_BYTES + WINDOW - 1])
        total = np.cumsum(part, dtype=np.uint64) + before
        for i, size in enumerate(sizes):
            cuts = np.flatnonzero((part & np.uint32((1 << size) - 1)) == 0)
            cuts = _with_longest(cuts, last[i], len(part), LARGEST_CHUNK << size)
            sums[i].append(total[cuts])
            last[i] = (cuts[-1] if len(cuts) else last[i]) - len(part)
        before = total[-1]
    return [np.concatenate([*some, np.array([before], np.uint64)]) for some in sums]


def _signature(sums: np.ndarray) -> str:
    """Two characters per chunk, from the sum of the hashes in it."""
    chunks = np.diff(sums, prepend=np.uint64(0))
    chunks = chunks[chunks != 0] * np.uint64(0x9E3779B97F4A7C15)
    symbols = (chunks >> np.uint64(52)).astype(np.int64)
    order = np.argsort(symbols, kind="stable")
    grouped = symbols[order]
    earlier = np.arange(len(order)) - np.searchsorted(grouped, grouped)
    return "".join(_PAIRS[symbols[np.sort(order[earlier < REPEATS])]])


def fingerprint_of(text: str | None) -> str:
    """``bits:signature:signature``; null counts as empty, and an empty text has ``0::``."""
    data = (text or "").encode()
    bits = _chunk_bits(len(data))
    return ":".join([str(bits), *map(_signature, _chunk_sums(data, bits))])


def _common_symbols(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, one bit per symbol of ``a``."""
    places: dict[str, int] = {}
    for at, symbol in enumerate(a):
        places[symbol] = places.get(symbol, 0) | 1 << at
    free = (1 << len(a)) - 1
    for symbol in b:
        taken = free & places.get(symbol, 0)
        free = (free + taken) | (free - taken)
    return len(a) - (free & ((1 << len(a)) - 1)).bit_count()


def likeness_of(a: str, b: str) -> float:
    """1 less the share of symbols to delete and insert between two fingerprints; 0 if no chunk size is common."""
    if a == b:
        return 1.0
    (bits, *mine), (other_bits, *theirs) = (f.split(":") for f in (a, b))
    apart = int(other_bits) - int(bits)
    if abs(apart) > 1:
        return 0.0
    one, other = mine[max(apart, 0)], theirs[max(-apart, 0)]
    left, right = ([s[i:i + 2] for i in range(0, len(s), 2)] for s in (one, other))
    return 2 * _common_symbols(left, right) / max(1, len(left) + len(right))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; null counts as empty."""
    return F.arrow_udf(lambda texts: pa.array([fingerprint_of(t) for t in texts.to_pylist()], pa.string()),
                       "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two columns of fingerprints are, from 0 to 1; null if one is null."""
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else likeness_of(x, y)
                         for x, y in zip(left.to_pylist(), right.to_pylist())], pa.float64())

    return F.arrow_udf(compare, "double")(a, b)


_COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def _compared(doc_id: int | None, text: str, own: str, following: str, following_own: str) -> dict:
    """The row of a document, its last third replaced by the start of the following text."""
    moved = len(text) // 3
    edited = text[:len(text) - moved] + following[:moved]
    edited_own = fingerprint_of(edited)
    return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": own, "edited_fingerprint": edited_own, "near_edited": likeness_of(own, edited_own),
            "near_next": likeness_of(own, following_own)}


def _compare_in_order(schema: pa.Schema):
    """Compares each text with the one after it; of a partition's first and last row, the text is passed on."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rows = None, []
        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                own = fingerprint_of(text)
                if last is None:
                    rows.append({"first_text": text, "fingerprint": own})
                else:
                    rows.append(_compared(*last, text, own))
                last = doc_id, text, own
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows = []
        if last is not None:
            yield pa.RecordBatch.from_pylist([{"doc_id": last[0], "last_text": last[1], "fingerprint": last[2]}], schema)

    return compared


def _compare_pairs(schema: pa.Schema):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([_compared(*row.values())], schema)

    return compared


def edit_tolerance(docs: DataFrame) -> DataFrame:
    """How well fingerprints recognise a document with a third of it replaced, and tell it from another.

    Per row of ``docs`` (doc_id, text): n_chars, its fingerprint, that of the edited
    text, and the likeness of its own to the edited text's and to the next document's.
    The edited text has its last third replaced by as many characters from the start of
    the next document in descending order of doc_id; the first follows the last. A null
    text counts as empty, a null doc_id comes last, rows that repeat a doc_id are in
    order of their text, and an only document follows itself.

    Texts are shuffled once, into ranges of doc_id. Only the edges of ranges are left
    for a second step, one pair for each.
    """
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
             .repartitionByRange(F.desc_nulls_last("doc_id")).sortWithinPartitions(F.desc_nulls_last("doc_id"), "text"))
    columns = [pa.field(name, {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[kind])
               for name, kind in (column.split(" ") for column in _COMPARED.split(", "))]
    edges = [pa.field("first_text", pa.string()), pa.field("last_text", pa.string())]
    compared = stored(texts.mapInArrow(_compare_in_order(pa.schema(columns + edges)),
                                       f"{_COMPARED}, first_text string, last_text string")
                      .withColumn("part", F.spark_partition_id()), "compared-texts")
    # One row per range of doc_id, so a single task may order them.
    in_order = Window.orderBy("part")
    first = compared.where("first_text is not null").select(
        "part", F.col("first_text").alias("text"), F.col("fingerprint").alias("own"))
    start = first.agg(F.min_by(F.struct("text", "own"), "part").alias("start"))
    following = (first.select("part", F.lead(F.struct("text", "own")).over(in_order).alias("following")).crossJoin(start)
                 .select("part", F.coalesce("following", "start").alias("following")))
    last = (compared.where("last_text is not null").join(following, "part")
            .select("doc_id", "last_text", "fingerprint", "following.text", "following.own"))
    return (compared.where("first_text is null and last_text is null").drop("first_text", "last_text", "part")
            .union(last.mapInArrow(_compare_pairs(pa.schema(columns)), _COMPARED)))
