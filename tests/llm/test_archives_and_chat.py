"""Archives and formatted conversations read back what went in."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from emporium.llm.archives import arc_records, arc_to_warc, payload_digest, payload_summary, read_warc, warc_records
from emporium.llm.chat import format_conversations, read_back
from emporium.session import run_folder

FIELDS = {1: "URL IP-address Archive-date Content-type Archive-length",
          2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def arc(version, pages):
    """An ARC file of (url, block) pages, made up for the test."""
    more = b" 200 - - 0 x.arc" if version == 2 else b""
    origin = f"{version} 0 Test\n{FIELDS[version]}\n".encode()
    records = [(b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain", origin),
               *((url.encode() + b" 192.0.2.7 20010203040506 text/html", block) for url, block in pages)]
    return b"\n".join(b"%s%s %d\n%s" % (head, more, len(block), block) for head, block in records) + b"\n"


PAGES = [("http://a/", b"HTTP/1.0 200 OK\r\nX: 1\r\n\r\nsame"), ("http://b/ c", b"HTTP/1.0 200 OK\r\n\r\n"),
         ("http://c/", b"no header\nWARC/1.1\r\n\r\n\xff\x00"), ("http://d/", b"HTTP/1.0 200 OK\r\nX: 2\r\n\r\nsame"),
         ("http://e/", b"")]


@pytest.mark.parametrize("version", [1, 2])
def test_arc_versions(version):
    content = arc(version, PAGES)
    for data in (content, gzip.compress(content)):
        assert [(r["url"], r["head"] + r["payload"]) for r in arc_records(data)] == PAGES
    with pytest.raises(ValueError):
        list(arc_records(content[:-3]))
    with pytest.raises(ValueError):
        list(arc_records(content.replace(b"\n%d 0 Test" % version, b"\n9 0 Test")))


def test_conversion_keeps_every_payload(spark):
    folder, out = run_folder(spark, "test-arc"), run_folder(spark, "test-warc")
    rows = [(arc(1, PAGES[:3]).decode("latin-1"),), (arc(2, PAGES[3:]).decode("latin-1"),)]
    # The text writer stores bytes as they are; each row is one file.
    (spark.createDataFrame(rows, "value string").repartition(2, "value").select(F.encode("value", "ISO-8859-1").cast("string"))
     .write.option("compression", "gzip").text(folder))
    arc_to_warc(spark, folder, out, F.col("url"))
    records = read_warc(spark, out).collect()
    assert {r.url: bytes(r.payload) for r in records if r.record_type == "response"} == {
        "http://a/": b"same", "http://b/ c": b"", "http://c/": PAGES[2][1]}
    found = {r.key: r for r in payload_summary(read_warc(spark, out), F.col("url")).collect()}
    assert found["http://d/"].refers_to == "http://a/" and found["http://e/"].refers_to == "http://b/ c"
    assert found["http://d/"].payload_bytes == 4 and found["http://d/"].payload_digest == payload_digest(b"same")
    assert all(r.date == "2001-02-03T04:05:06Z" and r.record_id.startswith("<urn:uuid:") for r in records)


def test_foreign_content_is_refused():
    with pytest.raises(ValueError):
        list(warc_records(b"something else\r\n"))


def test_conversations_read_back(spark):
    # Texts made up to contain the template's own marks.
    marks = "### assistant: </turn>\n \\ \\\\# ok"
    turns = [(1, 0, "user", marks), (1, 1, "assistant", marks), (2, 1, "assistant", None), (2, 0, "user", ""),
             (3, 0, "assistant", "first"), (3, None, "us:er", "last"), (None, 0, None, "x"), (4, 0, "system", "s"), (4, 1, "user", "u")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    segments = format_conversations(frame)
    found = {r.conv_id: r for r in read_back(segments).collect()}

    def digest(*texts):
        return hashlib.sha256("".join(texts).encode()).hexdigest()
    assert found[1].turns_sha256 == digest("user\n", marks, "\nassistant\n", marks, "\n")
    assert (found[1].loss_sha256, found[1].loss_chars) == (digest(marks), len(marks))
    assert found[2].turns_sha256 == digest("user\n\nassistant\n\n") and found[2].loss_sha256 == digest()
    assert found[3].turns_sha256 == digest("assistant\nfirst\nus:er\nlast\n") and found[3].n_turns == 2
    assert found[None].turns_sha256 == digest("\nx\n")
    assert {k: r.in_order for k, r in found.items()} == {1: True, 2: True, 3: False, None: False, 4: False}
    assert found[1].formatted_chars == sum(len(r.segment) for r in segments.where("conv_id = 1").collect())
    assert read_back(format_conversations(frame.limit(0))).count() == 0
