"""SentencePiece ids of texts, giant ones included, and texts of ids.

A giant text is cut into chunks of a fixed size, wherever that falls. The piece that
crosses a boundary isn't known to the chunks beside it, so the state of a boundary is
where the first piece at or after it starts: at the boundary, or up to a piece's length
behind it. Every chunk yields a max-plus matrix from its left states to its right
states, with weight 0 where pieces fit and minus infinity where they don't. The
product of all matrices leaves one path. With its states known, each chunk is
encoded for itself.

Pieces fit if the model encodes two neighbours put together as just these two. A
sequence of pieces is the encoding of a text exactly if all its neighbours fit, which
makes the ids equal to those of the model applied to the whole text.
"""

from __future__ import annotations

import re
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from emporium.llm.arrow_text import SLICE_BYTES, in_slices
from emporium.llm.storage import stored

CHUNK_CHARS = 1 << 16
SPACE = "▁"
# A character that is part of no piece: what follows it is encoded as if it stood alone.
APART = "\n"

# For a chunk: (left state, right state) -> first piece, last piece, states in between.
Matrix = dict[tuple[int, int], tuple[str, str, tuple[int, ...]]]


def _lists(ids: list[list[int]]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])))


class Pieces:
    """A SentencePiece model applied to parts of normalised text."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.special = [self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i)
                        for i in range(len(names))]
        self.names = names
        self.vocabulary = {n for n, special in zip(names, self.special) if not special}
        self.longest = max(map(len, self.vocabulary))
        if any(APART in n for n in self.vocabulary) or any(SPACE in n.lstrip(SPACE) for n in self.vocabulary):
            raise ValueError("pieces that contain line breaks or cross spaces are not supported")
        self.apart = len(self.model.encode(APART))
        self.fits = lru_cache(1 << 16)(self._fits)

    def parts(self, texts: list[str]) -> list[list[int]]:
        """Ids of normalised text from anywhere within a text."""
        return [ids[self.apart:] for ids in self.model.encode([APART + t for t in texts], num_threads=1)]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of whole texts."""
        parts = [_lists(self.model.encode(part.to_pylist(), num_threads=1)) for part in in_slices(texts.fill_null(""), SLICE_BYTES)]
        return pa.concat_arrays(parts) if parts else _lists([])

    def states(self, before: str, after: str) -> list[int]:
        """Where the first piece behind a boundary can start: right there, or where a piece over it ends."""
        over = {end for end in range(1, min(self.longest, len(after) + 1)) for start in range(1, self.longest - end + 1)
                if start <= len(before) and before[-start:] + after[:end] in self.vocabulary}
        return [0, *sorted(over)]

    def _ends(self, text: str) -> tuple[str, str]:
        ids = self.parts([text])[0]
        if not ids:
            return "", ""
        return (text[0] if self.special[ids[0]] else self.names[ids[0]],
                text[-1] if self.special[ids[-1]] else self.names[ids[-1]])

    def matrix(self, before: str, body: str, after: str) -> Matrix:
        """Transfer matrix of a chunk between the last characters before it and the first behind it."""
        lefts = self.states(before, body[:self.longest]) if before else [0]
        rights = self.states(body[-self.longest:], after) if after else [0]
        # Every path has a cut before each space that follows a word.
        first = re.compile(f"(?<!{SPACE}){SPACE}").search(body, self.longest)
        if first is None:
            return {(i, j): (*self._ends(body[i:] + after[:j]), ()) for i in lefts for j in rights}
        low, high = first.start(), body.rindex(SPACE)
        while high > low and body[high - 1] == SPACE:
            high -= 1
        heads = {i: self._ends(body[i:low])[0] for i in lefts}
        tails = {j: self._ends(body[high:] + after[:j])[1] for j in rights}
        return {(i, j): (heads[i], tails[j], ()) for i in lefts for j in rights}

    def _fits(self, a: str, b: str) -> bool:
        both, first, second = self.parts([a + b, a, b])
        return both == first + second

    def product(self, a: Matrix, b: Matrix) -> Matrix:
        """The matrix of two neighbouring chunks together; entries of minus infinity are left out."""
        return {(i, k): (first, last, (*left, j, *right))
                for (i, j), (first, end, left) in a.items()
                for (start_state, k), (start, last, right) in b.items()
                if start_state == j and self.fits(end, start)}

    def path(self, matrices: list[Matrix]) -> tuple[int, ...]:
        """The states of all inner boundaries; neighbours are multiplied until one matrix is left."""
        while len(matrices) > 1:
            matrices = [self.product(*matrices[i:i + 2]) if i + 1 < len(matrices) else matrices[i]
                        for i in range(0, len(matrices), 2)]
        return matrices[0][0, 0][2]

    @cached_property
    def piece_bytes(self) -> pa.Array:
        def of(i: int) -> bytes:
            if self.model.is_byte(i):
                return bytes([int(self.names[i][3:-1], 16)])
            return self.model.decode([i]).encode() if self.special[i] else self.names[i].replace(SPACE, " ").encode()
        return pa.array([of(i) for i in range(len(self.names))], pa.binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of ids; bytes that are no UTF-8 become replacement characters."""
        texts = []
        for row in ids:
            if row.is_valid:
                pieces = self.piece_bytes.take(row.values)
                text = b"" if not len(pieces) else pieces.buffers()[2].to_pybytes()[:pc.sum(pc.binary_length(pieces)).as_py()]
                text = text.decode("utf-8", "replace")
                texts.append(text.removeprefix(" "))
            else:
                texts.append(None)
        return pa.array(texts, pa.string())


@lru_cache(2)
def load(path: str) -> Pieces:
    """The model at ``path``, read once by each Python worker."""
    return Pieces(path)


def _chunks(pieces: Pieces, texts: pa.Array, size: int) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        text = pieces.model.normalize(text)
        edges = [*range(0, max(1, len(text) // size) * size, size), len(text)]
        rows.append([{"no": i, "before": text[max(0, low - pieces.longest):low], "body": text[low:high],
                      "after": text[high:high + pieces.longest]} for i, (low, high) in enumerate(zip(edges, edges[1:]))])
    return pa.array(rows, pa.list_(pa.struct([("no", pa.int32()), *((c, pa.string()) for c in ("before", "body", "after"))])))


def _giant_ids(texts: DataFrame, path: str, size: int) -> DataFrame:
    """(row, text) -> (row, token_ids), chunk by chunk."""
    cut = F.arrow_udf(lambda t: _chunks(load(path), t, size),
                      "array<struct<no:int,before:string,body:string,after:string>>")
    chunks = stored(texts.select("row", F.explode(cut("text")).alias("c")).select("row", "c.*")
                    .repartition("row", "no"), "text-chunks")

    def matrices(before: pa.Array, body: pa.Array, after: pa.Array) -> pa.Array:
        found = [load(path).matrix(*x) for x in zip(before.to_pylist(), body.to_pylist(), after.to_pylist())]
        return pa.array([[{"left": i, "right": j, "first": first, "last": last} for (i, j), (first, last, _) in m.items()]
                         for m in found], entry)

    def paths(group: pa.Table) -> pa.Table:
        group = group.sort_by("no")
        found = load(path).path([{(e["left"], e["right"]): (e["first"], e["last"], ()) for e in m}
                                 for m in group["matrix"].to_pylist()])
        return pa.table({"row": group["row"], "no": group["no"], "start": pa.array([0, *found], pa.int32()),
                         "end": pa.array([*found, 0], pa.int32())})

    entry = pa.list_(pa.struct([("left", pa.int32()), ("right", pa.int32()), ("first", pa.string()), ("last", pa.string())]))
    matrix = F.arrow_udf(matrices, "array<struct<left:int,right:int,first:string,last:string>>")
    states = (chunks.select("row", "no", matrix("before", "body", "after").alias("matrix"))
              .groupBy("row").applyInArrow(paths, "row long, no int, start int, end int"))
    encode = F.arrow_udf(lambda t: _lists(load(path).parts(t.to_pylist())), "array<int>")
    exact = F.concat(F.expr("substring(body, start + 1)"), F.expr("substring(after, 1, end)"))
    return (chunks.join(states, ["row", "no"]).select("row", "no", encode(exact).alias("ids"))
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("no", "ids"))).alias("parts"))
            .select("row", F.flatten("parts.ids").alias("token_ids")))


def encode_documents(docs: DataFrame, model: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc`` (a struct of all columns of ``docs``) and ``token_ids``, for every row.

    The ids are those of the SentencePiece model file ``model`` for the whole text; a
    null text has none, as an empty one. Texts of more than ``chunk_chars``
    characters are encoded in chunks that different tasks can take.
    """
    packed = docs.select(F.struct("*").alias("doc"))
    long = F.coalesce(F.length("doc.text") > chunk_chars, F.lit(False))
    # Called nondeterministic so that the planner never encodes a text again for another column.
    encode = F.arrow_udf(lambda t: load(model).encode(t), "array<int>").asNondeterministic()
    short = packed.where(~long).select("doc", encode(F.col("doc.text")).alias("token_ids"))
    giant = stored(packed.where(long).withColumn("row", F.monotonically_increasing_id()), "giant-texts")
    if giant.isEmpty():
        return short
    ids = _giant_ids(giant.select("row", "doc.text"), model, chunk_chars)
    return short.union(giant.join(ids, "row").select("doc", "token_ids"))


def decode_ids(ids: Column, model: str) -> Column:
    """The text of each list of ids; null stays null."""
    return F.arrow_udf(lambda column: load(model).decode(column), "string")(ids)
