"""Web pages to WARC archives and back to one row per capture.

Each page is archived as a transaction of three records: the request, the
response (or, for content already archived, a revisit) and metadata. The
request and the metadata name the response in ``WARC-Concurrent-To``. Reading
joins the records of a transaction through that identifier into one nested
row.

Archives are WARC/1.1 files in which each record is compressed on its own, as
readers expect that start in the middle of a file. A file holds whole
transactions up to a number of bytes. Spark's text writer commits the files, so
a lost task leaves none behind. It names them ``.txt``; rename them to ``.warc.gz``
for tools that go by the name.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
# Compressed bytes of one file, unless a single page is larger.
FILE_BYTES = 32 << 20
RECORD_SCHEMA = (
    "type string, record_id string, concurrent_to string, fields map<string,string>, "
    "block_fields map<string,string>, payload binary"
)


def base32_sha1(payload: str | Column) -> Column:
    """The SHA-1 of a payload in upper-case base 32, as WARC digests are written."""
    digest = F.sha1(payload)
    # Ten hexadecimal digits are eight digits of base 32.
    fives = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, fields: dict[str, Column], content_type: str, block: Column) -> Column:
    lines = [F.lit(f"WARC/1.1{CRLF}WARC-Type: {kind}{CRLF}WARC-Record-ID: "), record_id]
    for name, value in fields.items():
        # A field whose value is NULL is left out.
        lines.append(F.coalesce(F.concat(F.lit(f"{CRLF}{name}: "), value), F.lit("")))
    length = F.octet_length(block).cast("string")
    lines += [F.lit(f"{CRLF}Content-Type: {content_type}{CRLF}Content-Length: "), length, F.lit(CRLF * 2), block]
    return F.concat(*lines)


def write_pages(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) at ``path``.

    ``date`` is the capture time, such as ``2024-05-01T00:00:00Z``. Of pages
    with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id is archived in full and the others refer to it; smaller ones
    are all archived in full. A NULL ``html`` is an empty payload and a NULL
    ``url`` an empty address. Rows that repeat an id, address and payload are
    captures of their own: a row's number is part of its record ids. Other
    columns are not read. ``pages`` must give the same rows in the same order each time
    it is read, as tables in files do.
    """
    html = F.coalesce("html", F.lit(""))
    known = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
        html.alias("html"),
        base32_sha1(html).alias("digest"),
        F.monotonically_increasing_id().cast("string").alias("number"),
    )
    firsts = known.groupBy("digest").agg(F.max(F.struct("page_id", "number", "url")).alias("first"))
    repeats = ~F.col("page_id").eqNullSafe(F.col("first.page_id")) & (F.octet_length("html") >= least_bytes)
    captured = known.join(firsts, "digest").withColumn("repeats", repeats)

    def record_id(role: str, row: str = "") -> Column:
        page = F.coalesce(F.col(f"{row}page_id").cast("string"), F.lit(""))
        name = F.md5(F.concat_ws(" ", page, "digest", f"{row}url", f"{row}number"))
        return F.concat(F.lit("<urn:capture:"), name, F.lit(f":{role}>"))

    named = {role: record_id(role) for role in ("request", "response", "metadata")}
    shared = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    linked = shared | {"WARC-Concurrent-To": named["response"]}
    payload = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest")}
    original = {
        "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To": record_id("response", "first."),
        "WARC-Refers-To-Target-URI": F.col("first.url"),
        "WARC-Refers-To-Date": F.lit(date),
    }
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(CRLF * 2),
    )
    get = F.concat(F.lit("GET "), "url", F.lit(f" HTTP/1.1{CRLF * 2}"))
    notes = F.concat(
        F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(CRLF)), F.lit("")),
        F.coalesce(F.when(F.col("repeats"), F.concat(F.lit("repeats-page: "), F.col("first.page_id").cast("string"), F.lit(CRLF))), F.lit("")),
    )
    answer = "application/http; msgtype=response"
    records = F.array(
        F.when(F.col("repeats"), _record("revisit", named["response"], shared | payload | original, answer, http)).otherwise(
            _record("response", named["response"], shared | payload, answer, F.concat(http, "html"))
        ),
        _record("request", named["request"], linked, "application/http; msgtype=request", get),
        _record("metadata", named["metadata"], linked, "application/warc-fields", notes),
    )
    archives = captured.select(records.alias("records")).mapInArrow(_compressed, "archive binary")
    # The writer ends each file with a separator, which gives back the byte that an archive lacks.
    writer = archives.select(F.col("archive").cast("string").alias("value")).write
    writer.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Archives of up to ``FILE_BYTES``, each without its last byte.

    A compressed record ends with the four bytes of its length, the highest
    last. That one is zero for the short metadata record that ends every transaction.
    """
    members, size = [], 0

    def archive() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"archive": pa.array([b"".join(members)[:-1]], pa.binary())})

    for batch in batches:
        for records in batch.column(0):
            for record in records.as_py():
                members.append(gzip.compress(f"{record}{CRLF * 2}".encode(), 6, mtime=0))
                size += len(members[-1])
            if size >= FILE_BYTES:
                yield archive()
                members, size = [], 0
    if members:
        yield archive()


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """The named fields up to the next empty line."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        fields[name.decode("utf-8", "replace").lower()] = value.strip().decode("utf-8", "replace")
    return fields


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of an archive one by one: WARC fields, the block's own fields and the payload."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = _fields(stream)
        block = io.BytesIO(stream.read(int(fields["content-length"])))
        if fields.get("content-type", "").startswith("application/http"):
            block.readline()
        elif fields.get("content-type") != "application/warc-fields":
            yield _row(fields, {}, block.read())
            continue
        yield _row(fields, _fields(block), block.read())


def _row(fields: dict[str, str], block_fields: dict[str, str], payload: bytes) -> dict:
    return {
        "type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "concurrent_to": fields.get("warc-concurrent-to"),
        "fields": list(fields.items()),
        "block_fields": list(block_fields.items()),
        "payload": payload,
    }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed archives at ``path``; field names are in lower case.

    A file is one value, which Spark limits to 2 GB; those written here are far smaller.
    """
    texts = pa.map_(pa.string(), pa.string())
    schema = pa.schema(
        [("type", pa.string()), ("record_id", pa.string()), ("concurrent_to", pa.string())]
        + [("fields", texts), ("block_fields", texts), ("payload", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                    rows.append(row)
                    size += len(row["payload"]) + 1000
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD_SCHEMA)


def captures(records: DataFrame, payload: bool = True) -> DataFrame:
    """One row per capture, joined from its request, response and metadata records.

    ``response`` is a struct of ``type`` (``response`` or ``revisit``),
    ``fields``, ``http`` (the answer's header fields), ``payload``,
    ``payload_bytes`` and ``payload_digest``. For a revisit, whose payload is
    not stored, length and digest come from its fields. ``request`` holds the
    request's header fields and ``metadata`` the notes; both are NULL where
    the archive has no such record. A record stored twice counts once. Without
    ``payload`` the contents are measured where they are read and not sent on.
    """
    known = records.withColumns({
        "payload_bytes": F.when(F.col("type") == "revisit", F.try_element_at("block_fields", F.lit("content-length")).cast("bigint"))
        .otherwise(F.octet_length("payload").cast("bigint")),
        "payload_digest": F.when(
            F.col("type") == "revisit", F.regexp_replace(F.try_element_at("fields", F.lit("warc-payload-digest")), "^sha1:", "")
        ).otherwise(base32_sha1("payload")),
    })
    columns = ["type", "fields", F.col("block_fields").alias("http"), *["payload"][:payload], "payload_bytes", "payload_digest"]
    responses = known.where(F.col("type").isin("response", "revisit")).dropDuplicates(["record_id"])
    responses = responses.select("record_id", F.struct(*columns).alias("response"))

    def attached(kind: str) -> DataFrame:
        of_kind = records.where((F.col("type") == kind) & F.col("concurrent_to").isNotNull())
        notes = of_kind.select(F.col("concurrent_to").alias("record_id"), F.col("block_fields").alias(kind))
        return notes.dropDuplicates(["record_id"])

    return responses.join(attached("request"), "record_id", "left").join(attached("metadata"), "record_id", "left")
