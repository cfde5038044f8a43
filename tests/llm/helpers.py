"""Small document tables with awkward rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, hash string, row int, doc string"

WORDS = "the of and to in that is was for with as on be at by this had not are but from or have an they which".split()


def prose(seed: int, words: int) -> str:
    """Invented text of so many words."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(("", "s", "ing", "er")) for _ in range(words))


def documents(spark, rows):
    """Rows of (doc_id, text, lang); the other columns clash with names that operators could use."""
    return spark.createDataFrame([(i, text, lang, None, "h", 1, "d") for i, text, lang in rows], SCHEMA)


def odd_rows():
    """Null and empty texts, white space, repeated rows and ids, a null id, a long text."""
    return [(1, None, "en"), (2, "", None), (3, " \n\t", "en"), (4, "one two", "en"), (4, "one two", "en"),
            (5, "ONE two", "de"), (None, "one two", "en"), (5, prose(1, 30), "en"), (6, prose(2, 9000), "en"),
            (7, "x" * 5000, None), (8, "é日本 \x00 ?!", "fr")]
