"""Words of UTF-8 text by a byte table: one pass lowers A-Z and blanks all separators."""

from __future__ import annotations

from collections.abc import Iterator


def word_table(is_word_byte) -> bytes:
    """A table for ``bytes.translate``; bytes from 0x80 on, which make up other letters, always belong to words."""
    return bytes(byte + 32 if 0x41 <= byte <= 0x5A else byte if byte >= 0x80 or is_word_byte(byte) else 0x20
                 for byte in range(256))


LETTERS = word_table(lambda byte: 0x61 <= byte <= 0x7A)
LETTERS_AND_DIGITS = word_table(lambda byte: 0x61 <= byte <= 0x7A or 0x30 <= byte <= 0x39)


def word_lists(text: bytes, table: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, in lists from about ``size`` bytes each, so that long texts take little memory."""
    text, start = text.translate(table), 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end
