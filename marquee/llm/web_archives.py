"""Web archives (WARC): writing pages as captures, and reading captures back whole.

A capture is made of several records: the request, the response and metadata
about it. Records name others of their capture in ``WARC-Concurrent-To``; reading
follows these names and gathers the records into one nested row per capture. A page
whose payload another page has already is written as a revisit of that page's
response and holds no payload of its own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.sources.tables import materialize

#: A file is read by one task from start to end, so its captures are limited; more files hold the rest.
CAPTURES_PER_FILE = 10000
BATCH_BYTES = 16 << 20
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD_FIELDS = {
    "concurrent_to": "string", "kind": "string", "record_id": "string", "uri": "string", "date": "string", "refers_to": "string",
    "digest": "string", "http_header": "string", "payload": "binary", "payload_bytes": "long", "payload_digest": "string",
}


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a binary column in bare upper-case base32."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(data), start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _record(kind: Column | str, record_id: Column, headers: list[Column], content_type: str, block: Column) -> Column:
    """One record; a null header is left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id), *headers,
        F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return F.concat(lines, F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write each row of ``pages`` (``page_id, url, html``) as a capture into gzipped archives at ``path``.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest page id is a response and the others revisit it. A null html is an
    empty payload; rows that repeat an id are captures of their own; a null id
    comes after all others. ``pages`` must give the same rows in the same order
    when read twice, as files do.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    uri = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("about:blank")), r"[\s\p{Cntrl}]", "%20")
    number = F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0")
    rows = pages.select("page_id", uri.alias("uri"), html.alias("html"), number.alias("number")).withColumn("digest", base32_sha1(F.encode("html", "UTF-8")))
    own = F.struct(F.col("page_id").isNull().alias("none"), "page_id", "number")
    first = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(F.min(own)["number"].alias("first"))
    rows = rows.join(first, "digest", "left").withColumn("revisit", F.coalesce(F.col("first") != F.col("number"), F.lit(False)))

    def name(number: str, kind: str) -> Column:
        parts = [F.substring(number, a, n) for a, n in ((1, 8), (9, 4), (13, 4))]
        return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts, F.lit("8000"), F.lit(f"{kind:0>12}")), F.lit(">"))

    response = name("number", "1")
    target = F.concat(F.lit("WARC-Target-URI: "), F.col("uri"))
    date = F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    with_response = F.concat(F.lit("WARC-Concurrent-To: "), response)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    answer = [
        target, date, F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: "), name("first", "1"))),
        F.when(F.col("revisit"), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
    ]
    capture = F.concat_ws(
        "\r\n\r\n",
        _record("request", name("number", "2"), [target, date, with_response], "application/http;msgtype=request", F.concat(F.lit("GET "), F.col("uri"), F.lit(" HTTP/1.1\r\n\r\n"))),
        _record(F.when(F.col("revisit"), "revisit").otherwise("response"), response, answer, "application/http;msgtype=response", F.when(F.col("revisit"), http).otherwise(F.concat(http, F.col("html")))),
        _record("metadata", name("number", "3"), [target, date, with_response], "application/warc-fields", F.concat(F.lit("page_id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
    )
    options = {"compression": "gzip", "lineSep": "\r\n\r\n", "maxRecordsPerFile": CAPTURES_PER_FILE}
    rows.select(capture.alias("value")).write.options(**options).text(path)


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an unpacked archive."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        header: dict[str, str] = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            field, _, value = line.decode("utf-8", "replace").partition(":")
            field, value = field.strip().lower(), value.strip()
            # this field may occur several times, and its identifiers hold no spaces
            header[field] = f"{header[field]} {value}" if field == "warc-concurrent-to" and field in header else value
        yield header, archive.read(int(header.get("content-length") or 0))


def _record_row(header: dict[str, str], block: bytes) -> tuple:
    kind, record_id = header.get("warc-type"), header.get("warc-record-id")
    head, payload = "", block
    if header.get("content-type", "").startswith("application/http"):
        raw, _, payload = block.partition(b"\r\n\r\n")
        head = raw.decode("utf-8", "replace")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    declared = header.get("warc-payload-digest", "").removeprefix("sha1:")
    return (
        header.get("warc-concurrent-to"), kind, record_id, header.get("warc-target-uri"), header.get("warc-date"), header.get("warc-refers-to"),
        declared or None, head, payload, len(payload), digest,
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record in the archives at ``path``, with the fields ``RECORD_FIELDS``.

    ``concurrent_to`` lists the records that it names, with spaces between them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[t]) for n, t in RECORD_FIELDS.items()])
        rows, held = [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

        for batch in batches:
            for content in batch.column(0):
                raw = io.BytesIO(content.as_py())
                packed = raw.getvalue()[:2] == b"\x1f\x8b"
                for header, block in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16) if packed else raw):
                    rows.append(_record_row(header, block))
                    held += len(block)
                    if held >= BATCH_BYTES or len(rows) >= 10000:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, ", ".join(f"{n} {t}" for n, t in RECORD_FIELDS.items()))


def capture_names(records: DataFrame) -> DataFrame:
    """``record_id, capture`` for records that name others: the name of their common capture.

    Mostly all records of a capture name one that names none, and that is the
    capture's name. Only where names form chains are the linked records searched.
    """
    links = records.select("record_id", F.explode(F.split("concurrent_to", " ")).alias("other")).where("record_id <> other").distinct()
    naming = links.groupBy("record_id").agg(F.count("*").alias("n"))
    chained = links.join(naming.withColumnRenamed("record_id", "other").withColumnRenamed("n", "others_links"), "other", "left").join(naming, "record_id")
    named = links.select(F.col("other").alias("record_id"), F.lit(True).alias("named")).distinct()
    long = (F.col("n") > 1) | F.col("others_links").isNotNull() | F.col("named").isNotNull()
    chained = materialize(chained.join(named, "record_id", "left").select("record_id", "other", long.alias("chained")))
    simple = chained.where("not chained").select("record_id", F.col("other").alias("capture"))
    long = chained.where("chained").select(F.col("record_id").alias("a"), F.col("other").alias("b"))
    if long.isEmpty():
        return simple
    found = materialize(connected_components(long))
    capture = found.select(F.col("node").alias("capture"), "component")
    simple = simple.join(capture, "capture", "left").select("record_id", F.coalesce("component", "capture").alias("capture"))
    return found.select(F.col("node").alias("record_id"), F.col("component").alias("capture")).unionByName(simple.join(found, simple["record_id"] == found["node"], "left_anti"))


def gather_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture of some ``records``: ``capture, request, response, metadata``.

    ``request`` and ``response`` are whole records (the first by name, should
    there be several), and ``metadata`` lists all metadata records by name.
    ``response.kind`` tells responses from revisits; a revisit has no payload and
    names the response that holds it. A record without companions is a capture of
    its own.
    """
    parts = {"request": ["request"], "response": ["response", "revisit", "resource"], "metadata": ["metadata"]}
    fields = F.struct("record_id", *[c for c in records.columns if c not in ("record_id", "concurrent_to")])
    of = {part: F.when(F.col("kind").isin(kinds), fields) for part, kinds in parts.items()}
    named = records.join(capture_names(records.select("record_id", "concurrent_to")), "record_id", "left").withColumn("capture", F.coalesce("capture", "record_id"))
    return named.groupBy("capture").agg(
        F.min(of["request"]).alias("request"), F.min(of["response"]).alias("response"), F.array_sort(F.collect_list(of["metadata"])).alias("metadata")
    )


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives at ``path``, as ``gather_captures`` gives them."""
    return gather_captures(read_records(spark, path))


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` as archives at ``path`` and report each capture read back.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``: for a
    revisit, size and digest are those of the response that it refers to.
    """
    write_archives(pages, path)
    response = F.col("response")
    # the report needs no payload but that of the metadata
    records = materialize(read_records(pages.sparkSession, path).select(
        "record_id", "concurrent_to", "kind", "refers_to", "payload_bytes", "payload_digest", F.when(F.col("kind") == "metadata", F.col("payload")).alias("payload")
    ))
    kind = pages.schema["page_id"].dataType
    page_id = F.nullif(F.regexp_extract(F.decode(F.get("metadata", F.lit(0))["payload"], "UTF-8"), r"page_id: (.*)", 1), F.lit("")).cast(kind)
    captures = gather_captures(records).select(
        page_id.alias("page_id"), response["record_id"].alias("record_id"), response["kind"].alias("record_type"),
        response["refers_to"].alias("target"), response["payload_bytes"].alias("payload_bytes"), response["payload_digest"].alias("payload_digest"),
    )
    found = captures.where("record_type = 'response'").select(
        F.col("record_id").alias("target"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest")
    )
    joined = captures.join(found, "target", "left")
    return joined.select(
        "page_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"), F.coalesce("full_digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to"
    )
