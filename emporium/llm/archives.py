"""Legacy ARC web archives converted to WARC, and WARC archives read back.

An ARC file opens with a block that names its version; the version fixes the fields
of the line before each record, the last of which is the record's length. A WARC record
needs what ARC lacks: an identifier, made from where the record lay, a timestamp in
ISO 8601, a type and digests. Of records with equal payloads one is written as
``response``; the others are ``revisit`` records without a payload that refer to it.

Archives are read and written by Spark, so they can be in any store it reaches. Each
file is parsed as a stream by one task.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.storage import stored

# Fields of a record's header line by ARC version.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
RECORD = "file string, at long, url string, ip string, date string, content_type string, head binary, payload binary"
BATCH_BYTES = 1 << 23


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its empty line, and payload; anything else is all payload."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (b"", block) if end < 0 else (block[:end + 4], block[end + 4:])


def arc_records(content: bytes) -> Iterator[dict]:
    """The documents of one ARC file, compressed or not. Raises ValueError on an unknown version or cut record."""
    stream, fields, at = _opened(content), None, 0
    while line := stream.readline():
        if not line.strip():
            continue
        names = fields or ARC_FIELDS["1"]
        if fields is None and not line.startswith(b"filedesc:"):
            raise ValueError("not an ARC file")
        if fields is None and len(line.split()) > len(names):
            names = ARC_FIELDS["2"]
        record = dict(zip(names, line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)))
        block = stream.read(int(record["length"]))
        if len(block) < int(record["length"]):
            raise ValueError(f"record {at} ends early")
        if fields is None:
            version = block.split(b" ", 1)[0].decode()
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
            continue
        head, payload = _http_parts(block)
        yield {"at": at, **{c: record[c] for c in ("url", "ip", "date", "content_type")}, "head": head, "payload": payload}
        at += 1


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + sum(len(v) for v in row.values() if isinstance(v, (bytes, str)))
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


# Files are read back whole, one to a task, so their size is kept in bounds.
RECORDS_PER_FILE = 5000


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the ARC files in ``folder``, with its place (file, at).

    A task holds one whole file as stored, so files must be under 2 GB.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                name = batch.column("path")[row].as_py().rsplit("/", 1)[-1]
                records = arc_records(batch.column("content")[row].as_py())
                yield from _batched(({"file": name, **r} for r in records), _schema(RECORD))

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(parse, RECORD)


def warc_record(kind: str, identifier: str, date: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """A WARC record without the two line ends that close it."""
    day = date.ljust(14, "0")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{identifier}>",
             f"WARC-Date: {day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z",
             *(f"{name}: {value}" for name, value in fields.items() if value), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def record_identifier(file: str, at: int) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{file}#{at}"))


def arc_to_warc(spark: SparkSession, arc_folder: str, warc_folder: str, order: Column) -> None:
    """Write the documents of ``arc_folder`` as compressed WARC files to ``warc_folder``.

    Of documents with equal payloads, empty ones included, the one smallest in
    ``order``, a column over the columns of ``read_arc``, becomes the response;
    nulls come last and ties go by place. Each file begins with a ``warcinfo`` record and
    has at most ``RECORDS_PER_FILE`` records. An empty folder gives no records.
    """
    digest = F.arrow_udf(lambda p: pa.array([payload_digest(x.as_py()) for x in p], pa.string()), "string")
    places = stored(read_arc(spark, arc_folder).select(
        "file", "at", order.alias("rank"), digest("payload").alias("digest"), F.octet_length("payload").alias("bytes")),
        "arc-places")
    first = places.groupBy("digest", "bytes").agg(
        F.min(F.struct(F.col("rank").isNull().alias("last"), "rank", "file", "at")).alias("first"), F.count("*").alias("n"))
    revisits = (places.join(first.where("n > 1"), ["digest", "bytes"])
                .where((F.col("file") != F.col("first.file")) | (F.col("at") != F.col("first.at")))
                .select("file", "at", F.col("first.file").alias("of_file"), F.col("first.at").alias("of_at")))
    revisits = stored(revisits, "revisits")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            written = 0
            for batch in batches:
                for r in batch.to_pylist():
                    if written % RECORDS_PER_FILE == 0:
                        info = b"software: emporium\r\nformat: WARC File Format 1.1\r\n"
                        yield {"value": warc_record("warcinfo", record_identifier(r["file"], -1 - r["at"]), r["date"],
                                                    {"Content-Type": "application/warc-fields"}, info)}
                        written += 1
                    again = r["of_file"] is not None
                    block = r["head"] if again else r["head"] + r["payload"]
                    fields = {
                        "WARC-Target-URI": r["url"], "WARC-IP-Address": r["ip"],
                        "WARC-Payload-Digest": f"sha1:{payload_digest(r['payload'])}",
                        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if again else None,
                        "WARC-Refers-To": f"<urn:uuid:{record_identifier(r['of_file'], r['of_at'])}>" if again else None,
                        "Content-Type": "application/http; msgtype=response" if r["head"] else r["content_type"]}
                    yield {"value": warc_record("revisit" if again else "response", record_identifier(r["file"], r["at"]),
                                                r["date"], fields, block)}
                    written += 1
        yield from _batched(rows(), _schema("value binary"))

    (read_arc(spark, arc_folder).join(revisits, ["file", "at"], "left").mapInArrow(records, "value binary")
     .select(as_text(F.col("value")).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(warc_folder))


def as_text(value: Column) -> Column:
    """Bytes as a string column of the same bytes, which the text writer stores unchanged."""
    return value.cast("string")


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of one WARC file but for ``warcinfo``. Raises ValueError on a cut or foreign record."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("record ends early")
        if fields["warc-type"] == "warcinfo":
            continue
        head, payload = _http_parts(block)
        yield {"record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
               "url": fields.get("warc-target-uri"), "date": fields["warc-date"],
               "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
               "refers_to": fields.get("warc-refers-to"), "head": head, "payload": payload}


WARC_RECORD = ("record_id string, record_type string, url string, date string, digest string, refers_to string, "
               "head binary, payload binary")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response or revisit record of the WARC files in ``folder``; a revisit's payload is empty."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _batched(warc_records(content.as_py()), _schema(WARC_RECORD))

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, WARC_RECORD)


def payload_summary(records: DataFrame, key: Column) -> DataFrame:
    """key, payload_bytes, payload_digest, record_type and refers_to (a key) of ``read_warc`` rows.

    Length and digest of a response are taken from its payload, those of a revisit
    from the response it refers to.
    """
    digest = F.arrow_udf(lambda p: pa.array([payload_digest(x.as_py()) for x in p], pa.string()), "string")
    rows = stored(records.select("record_id", "record_type", "refers_to", key.alias("key"), digest("payload").alias("own_digest"),
                                 F.octet_length("payload").cast("long").alias("own_bytes")), "warc-records")
    full = rows.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("key").alias("of"), F.col("own_digest").alias("full_digest"),
        F.col("own_bytes").alias("full_bytes"))
    # Responses refer to nothing, so only revisits are joined.
    revisits = rows.where("record_type = 'revisit'").join(full, "refers_to", "left").select(
        "key", "full_bytes", "full_digest", "record_type", "of")
    responses = rows.where("record_type != 'revisit'").select(
        "key", "own_bytes", "own_digest", "record_type", F.lit(None).cast(records.select(key).schema[0].dataType))
    return responses.union(revisits).toDF("key", "payload_bytes", "payload_digest", "record_type", "refers_to")
