"""HTML anchors, HTML responses and the streaming WARC reader."""

from __future__ import annotations

import gzip
import os

import pytest

from linkloom.operators import extract
from linkloom.operators.labels import SuffixRules
from linkloom.sources import warc
from tests.test_labels import RULE_LINES, rules_frame

# Made-up HTML for the test: anchors in comments and scripts, odd quoting, entities.
HTML = """<html><head><script>var s = '<a href="http://script.com">';</script>
<style>a[href] {}</style></head><body>
<!-- <a href="http://comment.com">hidden</a> -->
<A HREF="http://upper.com/">U</A>
<a href='http://single.com/?a=1&amp;b=2'>S</a>
<a href=http://unquoted.com/x>Q</a>
<a href="">empty</a>
<a href="http://first.com" href="http://second.com">R</a>
<a name="no-href">N</a>
<a href=" http://space.com">L</a>
<a href="http://dup.com">1</a><a href="http://dup.com">2</a>
<a href="http://cut.com"""


def test_anchor_tokenizer_cases():
    assert warc.anchors_of(HTML) == [
        "http://upper.com/",
        "http://single.com/?a=1&b=2",
        "http://unquoted.com/x",
        "",
        "http://second.com",
        " http://space.com",
        "http://dup.com",
        "http://dup.com",
    ]


def test_anchors_after_unknown_sections():
    html = '<a href="a"><![foo]><a href="b"><![if IE]><a href="c"><![endif]><a href="d"><![CDATA[<a href="e">]]>'
    assert warc.anchors_of(html)[:4] == ["a", "b", "c", "d"]


def test_external_links_need_only_two_labels(spark):
    """A link whose host has a stray bracket is kept, as long as it has a label of its own."""
    anchors = spark.createDataFrame(
        [("f", 0, 0, "https://site.com/", "http://[bad/x"), ("f", 0, 1, "https://site.com/", "https://other.org/"), ("f", 0, 2, "https://site.com/", "https://www.site.com/")],
        "file string, record_seq long, anchor_pos int, source_url string, href string",
    )
    kept = extract.warc_external_links(anchors, SuffixRules(rules_frame(spark, RULE_LINES))).collect()
    assert sorted(r["target_url"] for r in kept) == ["http://[bad/x", "https://other.org/"]


def test_html_responses_filter_and_decode(spark):
    rows = [
        ("f", 0, "response", "https://a.com/", "text/html; charset=utf-8", b"<a href='x'>ok</a>"),
        ("f", 1, "response", "https://a.com/", "TEXT/HTML", b"<a href='x'>"),
        ("f", 2, "response", "https://a.com/", None, b"<a href='x'>"),
        ("f", 3, "revisit", "https://a.com/", "text/html", b""),
        ("f", 4, "response", "https://a.com/", "text/html", b"caf\xc3\xa9 \xff\xfe bad \xef\xbf\xbd"),
        ("f", 5, "response", "https://a.com/", "application/pdf", b"%PDF"),
    ]
    df = spark.createDataFrame(rows, "file string, record_seq long, rec_type string, target_uri string, content_type string, body binary")
    df = df.withColumn("warc_date", df.record_seq.cast("timestamp"))
    got = {r["record_seq"]: r["html"] for r in warc.html_responses(df).collect()}
    assert set(got) == {0, 4}
    assert got[4] == "café  bad \ufffd"
    anchors = warc.html_anchors(warc.html_responses(df)).collect()
    assert [(a["record_seq"], a["anchor_pos"], a["href"]) for a in anchors] == [(0, 0, "x")]


def test_records_per_segment_counts_html_responses_only(spark):
    rows = [("f", i, "t", None, f"<p>{i}</p>") for i in range(6)] + [("g", 3, "t", None, "<p/>")]
    df = spark.createDataFrame(rows, "file string, record_seq long, target_uri string, warc_date timestamp, html string")
    got = sorted((r["file"], r["record_seq"]) for r in warc.records_per_segment(df, 2).collect())
    assert got == [("f", 0), ("f", 1), ("g", 3)]
    assert warc.records_per_segment(df, 0).count() == 7


def _record(rec_type: str, uri: str | None, block: bytes, wct: str) -> bytes:
    headers = [f"WARC-Type: {rec_type}", "WARC-Date: 2026-06-01T00:00:01Z", f"Content-Type: {wct}"]
    if uri:
        headers.append(f"WARC-Target-URI: {uri}")
    headers.append(f"Content-Length: {len(block)}")
    return ("WARC/1.0\r\n" + "\r\n".join(headers) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_warc_reader_round_trip_with_truncation_and_cap(spark, scratch):
    body = b"<html><a href='https://test.com'>t</a> WARC/1.0 inside</html>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + body
    records = [
        _record("warcinfo", None, b"software: x\r\n", "application/warc-fields"),
        _record("request", "https://example.com", b"GET / HTTP/1.1\r\n\r\n", "application/http; msgtype=request"),
        _record("response", "https://example.com", http, "application/http; msgtype=response"),
        _record("response", "https://example.com/doc.pdf",
                b"HTTP/1.1 200 OK\r\nContent-Type: application/pdf\r\n\r\n%PDF", "application/http; msgtype=response"),
    ]
    members = [gzip.compress(r) for r in records]
    path = os.path.join(scratch, "a.warc.gz")
    last = gzip.compress(_record("response", "https://cut.com", http, "application/http; msgtype=response"))
    with open(path, "wb") as fh:
        fh.write(b"".join(members) + last[: len(last) // 2])
    with pytest.raises(Exception, match="ends inside a record"):
        warc.read_warc_files(spark, [path]).collect()
    got = warc.read_warc_files(spark, [path], names={path: "a"}, skip_damaged=True).orderBy("record_seq").collect()
    assert [(r["record_seq"], r["rec_type"], r["content_type"]) for r in got] == [
        (0, "warcinfo", None), (1, "request", None), (2, "response", "text/html; charset=utf-8"),
        (3, "response", "application/pdf")]
    assert got[2]["body"] == body and got[0]["file"] == "a"
    html_only = warc.read_warc_files(spark, [path], html_only=True, skip_damaged=True).collect()
    assert [r["record_seq"] for r in html_only] == [2]
    for cap, whole in ((5, [0, 1]), (0, [0, 1]), (-1, [0])):  # a record counts once its checksum is inside
        capped = warc.read_warc_files(spark, [path], max_bytes=len(members[0]) + len(members[1]) + cap).collect()
        assert [r["record_seq"] for r in capped] == whole


def test_damaged_archives_are_told_apart(spark, scratch):
    """Small and large records, so that damage shows both before and after a record's content was read."""
    blocks = [os.urandom(size) for size in (10, 90_000, 30, 200_000, 20, 40)]
    members = [gzip.compress(_record("metadata", None, b, "application/octet-stream")) for b in blocks]
    files = {"whole/a.warc.gz": (b"".join(members), "intact", 6), "whole/b.warc.gz": (gzip.compress(b"".join(map(gzip.decompress, members))), "intact", 6)}
    for k, member in enumerate(members):
        before, after = b"".join(members[:k]), b"".join(members[k + 1 :])
        files[f"cut/{k}.warc.gz"] = (before + member[:-20], "cut", k)
        files[f"bad/{k}.warc.gz"] = (before + member[:-8] + bytes(8) + after, "corrupt", k)
    files["plain.warc"] = (gzip.decompress(members[0]) + gzip.decompress(members[1])[:-50], "cut", 1)
    for name, (data, _, _) in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(data)
    got = {r["path"]: (r["state"], r["records"]) for r in warc.check_warc_files(spark, scratch).collect()}
    assert got == {name: (state, n) for name, (_, state, n) in files.items()}
