"""Token ids as files of directly addressable codes.

Ids are split into chunks of eight bits, lowest first. Level 0 holds the first
chunk of every id; an id that needs more has its bit set in the level's
continuation bitmap, and its next chunk lies in the next level, at the number of
bits set before it. A directory with the bits set before every 64th position makes
that number one lookup and one count, so any id can be read without decoding others.

A file is a Parquet table of segments in ascending order of their first token,
each with the codes of some whole documents and the number of ids before them in
the same part. The start of any document so needs only one total for each part.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporium.llm.arrow_text import WordCodes, in_slices, per_text, white_space_words

END_ID = 2
RANK_EVERY = 64
SEGMENT_BYTES = 1 << 22

# Punctuation that ends a word is encoded apart from the letters before it.
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[]^_{|}~"

_codes: dict[str, WordCodes] = {}


class LetterUnits(dict):
    """Code point of a letter -> the characters that a tokenizer's merges work on, for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        plain = self.tokenizer.normalizer.normalize_str(chr(letter))
        self[letter] = "".join(unit for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))
        return self[letter]


class WordEncoder:
    """Ids of single words, for a tokenizer that splits letters from punctuation and works on bytes.

    A word of Latin letters is one unit to such a tokenizer, so its merges are applied
    directly; splitting every word first takes most of the time otherwise. Any other
    word goes through the whole tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.units = LetterUnits(self.tokenizer)
        self.letters = lru_cache(1 << 18)(self._letters)
        self.ending = lru_cache(1 << 12)(lambda text: self._whole([text])[0])

    def _whole(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _letters(self, word: str) -> list[int]:
        return [token.id for token in self.merges.tokenize(word.translate(self.units))]

    def __call__(self, words: list[str]) -> list[list[int]]:
        ids: list[list[int] | None] = []
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            # The one Latin letter whose lower case is two characters is left to the tokenizer.
            if stem.isalpha() and (stem.isascii() or max(stem) < "\u0250" and "\u0130" not in stem):
                known = self.letters(stem)
                ids.append(known if len(stem) == len(word) else known + self.ending(word[len(stem):]))
            else:
                ids.append(None)
        others = iter(self._whole([word for word, known in zip(words, ids) if known is None]))
        return [next(others) if known is None else known for known in ids]


def word_codes(tokenizer: str) -> WordCodes:
    """Encoder of single words, kept by each Python worker, for a tokenizer that drops white space."""
    if tokenizer not in _codes:
        _codes[tokenizer] = WordCodes(WordEncoder(tokenizer))
    return _codes[tokenizer]


def coded_words(texts: pa.Array, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column without nulls, and where each text's ids start in them, with the end last.

    The tokenizer lower-cases text itself; doing so first leaves fewer distinct words.
    Only the names of its special tokens, which hold ``<|``, are sensitive to case.
    """
    named = pc.any(pc.match_substring(texts, "<|")).as_py()
    words, word_starts = white_space_words(texts if named else pc.ascii_lower(texts))
    ids, counts = word_codes(tokenizer)(words)
    return ids, per_text(counts, word_starts)


def pack(ids: np.ndarray) -> bytes:
    """Encode ids below 2**32: per level its length, codes, bitmap and rank directory."""
    levels, rest = [], np.asarray(ids, np.uint32)
    while len(rest):
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        ranks = np.concatenate(([0], np.cumsum(more)))[:-1][::RANK_EVERY].astype("<u4")
        levels += [np.uint32(len(rest)).tobytes(), (rest & 0xFF).astype(np.uint8).tobytes(), bitmap.tobytes(),
                   ranks.tobytes()]
        rest = rest[more] >> 8
    return b"".join(levels)


class PackedIds:
    """Random access to the ids of one segment."""

    def __init__(self, data: bytes):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        at = 0
        while at < len(data):
            size = int(np.frombuffer(data, "<u4", 1, at)[0])
            at += 4
            parts = []
            for kind, count in ((np.uint8, size), (np.uint8, -(-size // 8)), ("<u4", -(-size // RANK_EVERY))):
                parts.append(np.frombuffer(data, kind, count, at))
                at += parts[-1].nbytes
            self.levels.append(tuple(parts))

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, at: int) -> int:
        """The id at a position; reads one code per level and at most eight bytes of a bitmap."""
        if not 0 <= at < len(self):
            raise IndexError(at)
        value = 0
        for level, (codes, bitmap, ranks) in enumerate(self.levels):
            value |= int(codes[at]) << (8 * level)
            if not bitmap[at >> 3] >> (at & 7) & 1:
                break
            block = at // RANK_EVERY
            before = int.from_bytes(bitmap[block * RANK_EVERY // 8:(at >> 3) + 1].tobytes(), "little")
            at = int(ranks[block]) + (before & ((1 << (at - block * RANK_EVERY)) - 1)).bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id, in order."""
        values = np.zeros(0, np.uint32)
        for codes, bitmap, _ in reversed(self.levels):
            more = np.unpackbits(bitmap, count=len(codes), bitorder="little").astype(bool)
            level = codes.astype(np.uint32)
            level[more] |= values << 8
            values = level
        return values


def write_token_ids(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> None:
    """Write the ids of (doc_id, text), each document closed by ``end_id``, in ascending doc_id order.

    A null text counts as empty, a null doc_id comes first, and rows that repeat a
    doc_id follow each other by text. Segments hold about 4 MB of text; a longer
    document has a segment of its own.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            ids_of, first = batch.column("doc_id"), 0
            for texts in in_slices(batch.column("text"), SEGMENT_BYTES):
                ids, starts = coded_words(texts, tokenizer)
                closed = np.insert(ids, starts[1:], end_id)
                lengths = np.diff(starts) + 1
                yield pa.RecordBatch.from_pydict({
                    "before": pa.array([before], pa.int64()),
                    "doc_ids": pa.array([ids_of.slice(first, len(texts)).to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([lengths], pa.list_(pa.int64())),
                    "codes": pa.array([pack(closed)], pa.binary())})
                first += len(texts)
                before += len(closed)

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(segments, "before long, doc_ids array<long>, lengths array<long>, codes binary")
     .withColumn("part", F.spark_partition_id())
     .write.option("compression", "zstd").option("parquet.block.size", 1 << 25).parquet(folder))


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files in ``folder``: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it. The checksum is the
    unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lengths = np.array(batch.column("lengths")[row].values, np.int64)
                ends = np.cumsum(lengths)
                ids = PackedIds(batch.column("codes")[row].as_py()).all().astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(np.full(len(ends), batch.column("part")[row].as_py()), pa.int32()),
                    "doc_id": batch.column("doc_ids")[row].values,
                    "before": pa.array(ends - lengths + batch.column("before")[row].as_py()),
                    "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array([zlib.crc32(ids[e - n:e]) for e, n in zip(ends, lengths)], pa.int64())})

    files = spark.read.parquet(folder)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = files.groupBy("part").agg(F.max(F.col("before") + size).alias("n"))
    starts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    # One row for each part of the files, so every task can hold them.
    return (files.mapInArrow(documents, "part int, doc_id long, before long, n_tokens long, ids_crc32 long")
            .join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
