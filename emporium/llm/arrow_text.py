"""Text columns as byte arrays, and encodings that treat each distinct word once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


# What one step over a column works on at once, where more at a time gains nothing.
SLICE_BYTES = 1 << 19


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column without nulls, and where each text starts in them, with the end last."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), starts


def in_slices(texts: pa.Array, max_bytes: int = 1 << 22):
    """Slices of a column without nulls, of about ``max_bytes`` each; a longer text is alone in its slice."""
    _, starts = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(starts, starts[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield texts.slice(first, last - first)
        first = last


class WordCodes:
    """Encodes words, each distinct one once as long as it is remembered.

    ``encode`` maps a list of words to a list of sequences of 32-bit integers. At most
    ``limit`` words are remembered; then all but those in use are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], limit: int = 600_000):
        self.encode, self.limit = encode, limit
        self.known: dict[str, bytes] = {}

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All codes of ``words`` one after another, and how many each word has."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > self.limit:
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        self.known.update(zip(new, [array("i", ids).tobytes() for ids in self.encode(new)]))
        codes = [self.known[w] for w in distinct]
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        flat, starts = np.frombuffer(b"".join(codes), np.int32), np.concatenate(([0], np.cumsum(sizes)))
        at = coded.indices.to_numpy()
        counts = sizes[at]
        ends = np.cumsum(counts)
        # Position of every code: its word's start, plus its place within the word.
        total = int(ends[-1]) if len(ends) else 0
        return flat[np.repeat(starts[at] - (ends - counts), counts) + np.arange(total)], counts


def per_text(counts: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Where each text's codes start, given codes per word and the first word of each text (and the end)."""
    return np.concatenate(([0], np.cumsum(counts)))[word_starts]


def white_space_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs of anything but ASCII white space, and where each text's words start in them, with the end last.

    Empty words can appear at the ends of a text.
    """
    lists = pc.ascii_split_whitespace(texts)
    starts = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), starts - starts[0]
