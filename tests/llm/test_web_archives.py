import base64
import hashlib

from marquee.llm.web_archives import archived_pages, read_captures
from marquee.sources.tables import new_workspace


def test_pages_come_back_byte_for_byte(spark):
    # made-up pages, some of which look like parts of an archive
    html = ["<p>a</p>", "", None, "<p>a</p>", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\ny", "é漢🎬\n", "é漢🎬\n", "\r\n\r\n", "z" * 200000, "<p>a</p>"]
    rows = [(i * 3, None if i == 2 else f"http://x.example/{i} \r\nq", h) for i, h in enumerate(html)] + [(30, "u", "<p>a</p>"), (30, "u", "<p>a</p>"), (None, "u", "<p>a</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    pages = spark.createDataFrame(pages.collect(), pages.schema)
    path = new_workspace(spark, "archives")
    got = archived_pages(pages, path).collect()
    assert len(got) == len(rows)
    by_payload = {}
    for page_id, _, h in rows:
        if page_id is not None:
            by_payload[h or ""] = min(page_id, by_payload.get(h or "", page_id))
    text = {page_id: (h or "").encode() for page_id, _, h in rows}
    for r in got:
        data = text[r.page_id]
        first = by_payload[data.decode()]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if r.page_id == first else ("revisit", first))
    captures = read_captures(spark, path).collect()
    payloads = sorted(bytes(c.response.payload) for c in captures if c.response.kind == "response")
    assert payloads == sorted({h.encode() for h in by_payload})
    assert all(c.request.kind == "request" and [m.kind for m in c.metadata] == ["metadata"] for c in captures)


def test_archives_of_other_tools(spark, tmp_path):
    """Made-up captures whose records name each other in other ways."""

    def record(kind, name, *others, body=b"x"):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{name}>", *[f"WARC-Concurrent-To: <urn:{o}>" for o in others], f"Content-Length: {len(body)}"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"

    chain = [record("response", "b1", "b2"), record("request", "b2"), record("metadata", "b3", "b1", body=b"one"), record("metadata", "b0", "b1", body=b"two")]
    several = [record("request", "c1"), record("response", "c2"), record("metadata", "c3", "c1", "c2")]
    alone = [record("warcinfo", "d1"), record("response", "e1")]
    (tmp_path / "x.warc").write_bytes(b"".join([*chain, *several, *alone]))
    found = sorted(
        ((c.request and c.request.record_id), (c.response and c.response.record_id), [(m.record_id, bytes(m.payload)) for m in c.metadata])
        for c in read_captures(spark, str(tmp_path)).collect() if c.capture != "<urn:d1>" and c.request
    )
    assert found == [("<urn:b2>", "<urn:b1>", [("<urn:b0>", b"two"), ("<urn:b3>", b"one")]), ("<urn:c1>", "<urn:c2>", [("<urn:c3>", b"x")])]
    assert {c.capture for c in read_captures(spark, str(tmp_path)).collect() if not c.request} == {"<urn:d1>", "<urn:e1>"}


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archived_pages(pages, new_workspace(spark, "archives")).count() == 0
