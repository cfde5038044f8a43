"""Token id files read back exactly; histogram answers match direct counts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emporium.llm.token_counts import length_report, token_count, truncated_total
from emporium.llm.token_ids import PackedIds, WordEncoder, pack, read_token_ids, write_token_ids
from emporium.session import run_folder
from tests.llm.helpers import documents, odd_rows

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=300))
def test_any_id_can_be_read_alone(ids):
    packed = PackedIds(pack(np.array(ids, np.uint32)))
    assert packed.all().tolist() == ids and [packed[i] for i in range(len(packed))] == ids


def expected_ids():
    model = Tokenizer.from_file(TOKENIZER)
    return [(doc_id, model.encode(text or "", add_special_tokens=False).ids) for doc_id, text, _ in odd_rows()]


def test_files_hold_all_documents_in_order(spark):
    folder = run_folder(spark, "test-ids")
    write_token_ids(documents(spark, odd_rows()).repartition(3), TOKENIZER, folder)
    found = sorted(read_token_ids(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in expected_ids()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    sums = sorted((str(i), len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes())) for i, ids in expected_ids())
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in found) == sums


def test_report_answers_any_limit(spark):
    lengths = [len(ids) for _, ids in expected_ids()]
    docs = documents(spark, odd_rows())
    report = length_report(docs.select(token_count(docs["text"], TOKENIZER).alias("n_tokens"))).cache()
    for r in report.collect():
        fitting = [n for n in lengths if n <= r.context_limit]
        assert (r.documents, r.fitting_documents, r.fitting_tokens, r.longer_documents) == (
            lengths.count(r.context_limit), len(fitting), sum(fitting), len(lengths) - len(fitting))
        assert r.truncated_tokens == sum(min(n, r.context_limit) for n in lengths)
    for limit in (0, 1, 5, 1000, 10**6):
        assert truncated_total(report, limit) == sum(min(n, limit) for n in lengths)


def test_words_get_the_ids_of_the_whole_tokenizer():
    letters = "abzABZ'sdtmlrevéÉßÆĳŉİıſµªº.,!?-_#\"$<|>~`^1²½ΣσЖ中́´’Ǆ̸"
    chosen = random.Random(3)
    # Words made up for the test, with letters whose case or composition is unusual.
    words = ["".join(chosen.choices(letters, k=chosen.randint(1, 7))) for _ in range(20_000)]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert WordEncoder(TOKENIZER)(words) == [e.ids for e in tokenizer.encode_batch(words, add_special_tokens=False)]
