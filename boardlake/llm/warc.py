"""Write web pages to WARC archives and read them back, segmented records included.

A page is a response record whose HTTP body is framed in chunks; a page with the
same payload as another is a short revisit record that refers to it.  A record
longer than a segment continues in records of its own, which may lie in other
files: reading groups them by the record they continue, orders them by segment
number, checks the total length, and only then decodes the chunks.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlake.session import materialize

# Payloads shorter than this are stored again rather than referred to.
LEAST_REVISITED = 1000
CHUNK_CHARS = 16_384
SEGMENT_CHARS = 65_536
# Keeps an archive to some 100 MB, as readers take whole files.
RECORDS_PER_FILE = 4096
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _pieces(text: Column, size: int) -> Column:
    """text cut every `size` characters; one empty piece if it is empty."""
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(F.char_length(text) / size) - 1, F.lit(0)))
    return F.transform(starts, lambda i: F.substring(text, (i * size + 1).cast("int"), F.lit(size)))


def _chunked(payload: Column) -> Column:
    framed = F.transform(
        F.filter(_pieces(payload, CHUNK_CHARS), lambda p: p != ""),
        lambda p: F.concat(F.hex(F.octet_length(p).cast("bigint")), F.lit("\r\n"), p, F.lit("\r\n")),
    )
    return F.concat(F.array_join(framed, ""), F.lit("0\r\n\r\n"))


def _header(name: str, value: Column) -> Column:
    """A header line; nothing if value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _numbered(pages: DataFrame) -> DataFrame:
    """pages with a number `copy` that tells rows of the same page_id apart.

    Rows are numbered as they come, which may differ when they are read again, so
    numbered rows are stored before their numbers are used.
    """
    if pages.groupBy("page_id").count().where("count > 1").isEmpty():
        return pages.withColumn("copy", F.lit(0).cast("bigint"))
    return materialize(pages.withColumn("copy", F.monotonically_increasing_id()), "numbered-pages")


def write_archives(pages: DataFrame, path: str, fetched_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page (page_id, url, html) to compressed archives in a new folder.

    Of pages with equal payloads of at least LEAST_REVISITED bytes, the one with
    the largest page_id is stored and the others refer to it.  A null html is an
    empty payload.  Rows with the same page_id, or none, get a record each.
    """
    rows = _numbered(pages.select("page_id", "url", "html")).select("page_id", "copy", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "same": F.sha2("payload", 256)}
    )
    shared = (
        rows.where(F.octet_length("payload") >= LEAST_REVISITED)
        .groupBy("same").agg(F.max("page_id").alias("original"), F.max_by("copy", "page_id").alias("original_copy"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    rows = rows.join(shared, "same", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("original"), F.lit(False))

    def name(page: str, copy: str) -> Column:
        return F.concat(
            F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("none")), F.lit(":"), F.col("digest"), F.lit(":"), F.col(copy), F.lit(">")
        )

    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(_HTTP), _chunked(F.col("payload"))))
    records = rows.select(
        name("page_id", "copy").alias("id"), F.when(revisit, name("original", "original_copy")).alias("refers_to"), "digest",
        F.regexp_replace("url", r"[\x00-\x20\x7F]", "").alias("uri"), block.alias("whole"),
    ).select("*", F.octet_length("whole").alias("total"), F.posexplode(_pieces(F.col("whole"), SEGMENT_CHARS)).alias("nth", "block"))
    number, first = F.col("nth") + 1, F.col("nth") == 0
    segmented = F.char_length("whole") > SEGMENT_CHARS
    text = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(~first, "continuation").when(F.isnotnull("refers_to"), "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.when(first, F.col("id")).otherwise(F.concat(F.rtrim("id", F.lit(">")), F.lit(":"), number, F.lit(">")))),
        _header("WARC-Segment-Origin-ID", F.when(~first, F.col("id"))),
        _header("WARC-Segment-Number", F.when(segmented, number.cast("string"))),
        _header("WARC-Segment-Total-Length", F.when(~first, F.col("total").cast("string"))),
        _header("WARC-Target-URI", F.col("uri")),
        _header("WARC-Date", F.lit(fetched_at)),
        _header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        _header("WARC-Profile", F.when(F.isnotnull("refers_to"), F.lit(_PROFILE))),
        _header("WARC-Refers-To", F.col("refers_to")),
        _header("Content-Type", F.when(first, F.lit("application/http;msgtype=response"))),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), F.col("block"),
    )
    # Two line breaks end a record, so they are this text file's line separator.
    writer = records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record of an uncompressed archive."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        headers = {}
        while (line := archive.readline()).strip():
            key, _, value = line.decode().partition(":")
            headers[key.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        block = archive.read(size)
        if len(block) != size:
            raise ValueError(f"{headers.get('warc-record-id')} ends after {len(block)} of {size} bytes")
        yield headers, block


def http_payload(message: bytes) -> bytes:
    """The body of an HTTP response, with its chunks joined if it is framed in chunks."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2


_RECORD = "record_id string, type string, uri string, refers_to string, digest string, number int, total bigint, block binary"


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _RECORD.split(", ")]
    types = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    for batch in batches:
        for content in batch.column("content"):
            rows, held = [], 0
            for headers, block in parse_records(gzip.open(io.BytesIO(content.as_py()))):
                get = headers.get
                total = get("warc-segment-total-length")
                rows.append((
                    get("warc-segment-origin-id") or get("warc-record-id"), get("warc-type"), get("warc-target-uri"), get("warc-refers-to"),
                    get("warc-payload-digest"), int(get("warc-segment-number", "1")), total and int(total), block,
                ))
                held += len(block)
                if held > 1 << 24:
                    yield packed(rows)
                    rows, held = [], 0
            if rows:
                yield packed(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: record_id, type, uri, refers_to, digest, complete and payload.

    complete is false, and payload null, if segments are missing or their length
    is not the stated total.  The payload of a revisit is that of the record it
    refers to, and is null here.  A record stored twice under one id counts once.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    segment = F.struct("number", "total", "type", "uri", "refers_to", "digest", "block")
    pages = files.mapInArrow(_records, _RECORD).groupBy("record_id").agg(F.array_sort(F.collect_set(segment)).alias("s"))
    first, last = F.col("s")[0], F.element_at("s", -1)
    whole = F.aggregate("s", F.lit(b""), lambda joined, s: F.concat(joined, s["block"]))
    pages = pages.select(
        "record_id", *[first[c].alias(c) for c in ("type", "uri", "refers_to")], F.regexp_replace(first["digest"], "^sha1:", "").alias("digest"),
        ((first["number"] == 1) & (last["number"] == F.size("s"))
         & (F.octet_length(whole) == F.coalesce(last["total"], F.octet_length(whole)))).alias("complete"),
        whole.alias("message"),
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, complete, messages = (batch.column(c) for c in ("type", "complete", "message"))
            payload = [
                http_payload(m.as_py()) if ok.as_py() and kind.as_py() == "response" else None
                for kind, ok, m in zip(kinds, complete, messages, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(payload, pa.binary())], names=[*batch.schema.names[:-1], "payload"])

    return pages.mapInArrow(decode, "record_id string, type string, uri string, refers_to string, digest string, complete boolean, payload binary")


def archive_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Size and digest are those of the full payload, for a revisit too, as read
    from the archives; refers_to is the page_id that a revisit refers to.
    """

    def page(record: str) -> Column:
        return F.expr(f"try_cast(regexp_extract({record}, '^<urn:page:([^:]*):', 1) as bigint)")

    read = read_archives(spark, path).select(
        "record_id", "type", "refers_to", F.octet_length("payload").cast("bigint").alias("size"), F.sha1("payload").alias("sha1")
    )
    stored = read.where("type = 'response'")
    found = read.where("type = 'revisit'").join(
        stored.select(F.col("record_id").alias("refers_to"), F.col("size").alias("full"), F.col("sha1").alias("of")), "refers_to", "left"
    ).select("record_id", "type", "refers_to", F.col("full").alias("size"), F.col("of").alias("sha1"))
    return stored.unionByName(found).select(
        page("record_id").alias("page_id"), F.col("size").alias("payload_bytes"), F.col("sha1").alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"),
    )
