"""Ids equal those of the SentencePiece library, however a text is cut."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from emporium.llm.pieces import Pieces, decode_ids, encode_documents
from tests.llm.helpers import SCHEMA, documents, odd_rows, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("size", [40, 97])
def test_matrix_product_gives_the_encoding_of_the_whole(size):
    pieces, draw = Pieces(MODEL), random.Random(size)
    texts = [prose(1, 80), "a" * 300, "nospaceatall" * 40, *["".join(draw.choice("thein aosr▁\né") for _ in range(400)) for _ in range(40)]]
    for text in map(pieces.model.normalize, texts):
        edges = [*range(0, len(text) // size * size, size), len(text)]
        chunks = [(text[max(0, a - 16):a], text[a:b], text[b:b + 16]) for a, b in zip(edges, edges[1:])]
        states = pieces.path([pieces.matrix(*c) for c in chunks])
        ids = [i for (_, body, after), a, b in zip(chunks, (0, *states), (*states, 0)) for i in pieces.parts([body[a:] + after[:b]])[0]]
        assert ids == pieces.parts([text])[0]


def test_documents_round_trip(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    found = encode_documents(documents(spark, odd_rows()), MODEL, chunk_chars=1000).select(
        "doc.text", "token_ids", decode_ids(F.col("token_ids"), MODEL).alias("back")).collect()
    assert len(found) == len(odd_rows())
    for r in found:
        assert r.token_ids == library.encode(r.text or "")
        assert r.back == (r.text or "")


def test_decoding_stray_bytes_and_nulls():
    pieces = Pieces(MODEL)
    stray = next(i for i in range(300) if pieces.names[i] == "<0xC3>")
    assert pieces.decode(pa.array([[stray], None, []], pa.list_(pa.int32()))).to_pylist() == ["�", None, ""]


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], SCHEMA), MODEL).count() == 0
