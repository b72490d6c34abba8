"""WAT parsing: hand-written lines for every case, with the links and counts they give."""

from __future__ import annotations

import gzip
import json
import os

from linkloom.operators import extract
from linkloom.operators.labels import SuffixRules
from linkloom.sources import wat
from tests.test_labels import RULE_LINES, rules_frame

FILE = "crawl-data/X/segments/1/wat/f.warc.wat.gz"


def record(uri, links=None, **extra):
    env = {"WARC-Header-Metadata": {"WARC-Target-URI": uri} if uri is not None else {}}
    if links is not None:
        env["Payload-Metadata"] = {"HTTP-Response-Metadata": {"HTML-Metadata": {"Links": links}}}
    env.update(extra)
    return json.dumps({"Envelope": env})


# Lines made up for the test: one for each way a WAT line can be handled.
LINES = [
    "WARC/1.0",
    "WARC-Target-URI: https://a.com/",
    "",
    "   ",
    record("https://www.site.com/p", [
        {"path": "A@/href", "href": "https://other.org/x"},
        {"path": "A@/href", "href": "https://site.net/"},
        {"path": "A@/href", "href": "/relative"},
        {"path": "A@/href", "href": "HTTP://upper.com/"},
        {"path": "A@/href", "href": " https://space.com/"},
        {"path": "A@/href", "url": "https://urlonly.com/"},
        "plain string entry",
        {"path": "A@/href", "href": 41},
        {"path": "A@/href", "href": None},
        {"path": "A@/href", "href": ""},
        {"path": "A@/href", "href": "http://[bad/x"},
        {"path": "LINK@/href", "href": "https://cdn.other.de/style.css"},
        {"path": "A@/href", "href": "mailto:x@y.com"},
    ]),
    record("https://co.uk/", [{"href": "https://x.com/"}]),
    record(None, [{"href": "https://x.com/"}]),
    '{"Envelope": null}',
    json.dumps({"Envelope": {"WARC-Header-Metadata": {"WARC-Target-URI": "https://n.com/"},
                             "Payload-Metadata": {"HTTP-Response-Metadata": {"HTML-Metadata": {"Links": None}}}}}),
    json.dumps({"Envelope": {"WARC-Header-Metadata": {"WARC-Target-URI": "https://q.com/"},
                             "Payload-Metadata": {"HTTP-Response-Metadata": None}}}),
    record("https://nolinks.com/"),
    "[1, 2, 3]",
    "42",
    "null",
    '{"Envelope": {"WARC-Header-Metadata": {"WARC-Target-URI": "https://t.com/"}',
    record("https://www.site.com/p", [{"href": "https://other.org/x"}]),
    '{"Envelope": null, "Envelope": {"WARC-Header-Metadata": {"WARC-Target-URI": "https://dup.com/"}, '
    '"Payload-Metadata": {"HTTP-Response-Metadata": {"HTML-Metadata": {"Links": [{"href": "https://far.net/"}]}}}}}',
    '{"Envelope": {}} {"Envelope": {}}',
    '{"Envelope": {}}\r',
    '\t{"Envelope": {}}',
    '{"Envelope": {"WARC-Header-Metadata": null}}',
    record("https://empty.com/", {}),
    record(5, [{"href": "https://x.com/"}]),
    record(1, [{"href": "https://x.com/"}]),
]

#: The external links of LINES: line, position, source, target and both labels.
LINKS = [
    (4, 0, "https://www.site.com/p", "https://other.org/x", "site", "other"),
    (4, 11, "https://www.site.com/p", "https://cdn.other.de/style.css", "site", "other"),
    (15, 0, "https://www.site.com/p", "https://other.org/x", "site", "other"),
    (16, 0, "https://dup.com/", "https://far.net/", "dup", "far"),
]

#: What LINES count as: two header lines, a cut record and trailing text are no JSON; three values are no
#: objects and three records break off at a null; one host is a bare suffix.
COUNTS = {
    "records_processed": len(LINES), "records_with_links": 3, "links": 4,
    "json_errors": 4, "domain_errors": 1, "link_errors": 3, "other_errors": 6,
}


def lines_frame(spark):
    return spark.createDataFrame([(FILE, i, line) for i, line in enumerate(LINES)], "file string, line_no long, line string")


def test_statuses(spark):
    got = {r["line_no"]: r["status"] for r in wat.wat_scan(lines_frame(spark)).collect()}
    assert got[0] == "not_json" and got[2] == "blank" and got[3] == "blank"
    assert got[4] == "object" and got[11] == "not_object" and got[12] == "not_object" and got[13] == "not_object"
    assert got[14] == "not_json" and got[7] == "object"


def test_every_kind_of_json_value_is_told_from_other_text(spark):
    values = ['"text"', "-1.5", "0", "true", "false", "null", " \t[1]", "[]", "{}"]
    others = ["truth", "nul", "-", "True", "NaN", "+1", ".5", "'text'", "]", ",1", "1,2", "\ufeff{}", "// note"]
    rows = [("f", i, line) for i, line in enumerate(values + others)]
    got = wat.wat_scan(spark.createDataFrame(rows, "file string, line_no long, line string")).orderBy("line_no").collect()
    assert [r["status"] for r in got] == ["not_object"] * 8 + ["object"] + ["not_json"] * len(others)


def test_external_links_and_stats(spark):
    suffix = SuffixRules(rules_frame(spark, RULE_LINES))
    columns = ["line_no", "link_pos", "source_url", "target_url", "source_domain", "target_domain"]
    got = extract.wat_external_links(lines_frame(spark), suffix).orderBy("line_no", "link_pos").select(columns)
    assert [tuple(r) for r in got.collect()] == LINKS
    stats = extract.wat_parse_stats(lines_frame(spark), suffix).first().asDict()
    assert {k: stats[k] for k in COUNTS} == COUNTS


def test_pages_and_segment_counts(spark):
    suffix = SuffixRules(rules_frame(spark, RULE_LINES))
    pages = {r["line_no"]: r["link_count"] for r in wat.wat_pages(lines_frame(spark), suffix).collect()}
    assert pages == {4: 13, 10: 0, 15: 1, 16: 1}
    listed = spark.createDataFrame([(FILE,), ("not landed",)], "file string")
    counts = extract.segment_link_counts(listed, extract.wat_external_links(lines_frame(spark), suffix))
    assert {r["file"]: r["links"] for r in counts.collect()} == {FILE: 4, "not landed": 0, None: 4}


def test_landed_files_are_named_as_listed(spark, scratch):
    path = f"{scratch}/{FILE}"
    os.makedirs(os.path.dirname(path))
    with gzip.open(path, "wt") as f:
        f.write("\n".join(LINES[:5]))
    assert {r["file"] for r in wat.read_wat_files(spark, path).collect()} == {FILE}


def test_wat_links_keep_only_string_hrefs(spark):
    suffix = SuffixRules(rules_frame(spark, RULE_LINES))
    got = wat.wat_links(lines_frame(spark), suffix).filter("line_no = 4").orderBy("link_pos").collect()
    assert [r["link_pos"] for r in got] == [0, 1, 2, 3, 4, 10, 11, 12]
