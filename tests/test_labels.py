"""Public-suffix labels: hand-written hosts and a brute-force comparison on the test tables."""

from __future__ import annotations

from linkloom.operators.labels import SuffixRules
from linkloom.sources import lookups
from linkloom.tables import read_table
from tests import psl_model

# A small rule file made up for the test, with sections, wildcard and exception rules.
RULE_LINES = [
    "// comment",
    "// ===BEGIN ICANN DOMAINS===",
    "com", "net", "org", "edu", "gov", "de", "fr", "uk", "co.uk", "*.ck", "!www.ck",
    "",
    "// ===END ICANN DOMAINS===",
    "// ===BEGIN PRIVATE DOMAINS===",
    "blogspot.com",
    "// ===END PRIVATE DOMAINS===",
]

HOSTS = [
    ("example.com", "example", "example.com"),
    ("user@www.shop.co.uk:8443", "shop", "shop.co.uk"),
    ("x.blogspot.com", "blogspot", "blogspot.com"),
    ("WWW.Example.COM.", "Example", "example.com"),
    ("a.b.ck", "a", "a.b.ck"),
    ("www.ck", "www", "www.ck"),
    ("192.0.2.1", "192.0.2.1", "192.0.2.1"),
    ("host.unknowntld", "unknowntld", "unknowntld"),
    ("co.uk", "", None),
]


def rules_frame(spark, lines):
    rows = [(i + 1, line) for i, line in enumerate(lines)]
    return lookups.suffix_rules_scan(spark.createDataFrame(rows, "line_no long, line string"))


def test_rule_scan_sections_and_kinds(spark):
    got = {(r["rule"], r["section"], r["kind"], r["labels"]) for r in rules_frame(spark, RULE_LINES).collect()}
    assert ("ck", "icann", "wildcard", 2) not in got
    assert ("*.ck", "icann", "wildcard", 2) in got
    assert ("www.ck", "icann", "exception", 2) in got
    assert ("blogspot.com", "private", "normal", 2) in got
    assert ("co.uk", "icann", "normal", 2) in got


def test_hand_written_hosts(spark):
    suffix = SuffixRules(rules_frame(spark, RULE_LINES))
    df = spark.createDataFrame([("https://" + h + "/p",) for h, _, _ in HOSTS], "url string")
    got = suffix.add_url_labels(df, "url").select("label", "registered_domain").collect()
    assert [tuple(r) for r in got] == [(lab, reg) for _, lab, reg in HOSTS]


def test_labels_match_brute_force_on_stored_links(spark, sf001):
    lines = [r["line"] for r in read_table(spark, sf001, "suffix_list_lines").orderBy("line_no").collect()]
    model = psl_model.parse_rules(lines)
    suffix = SuffixRules(lookups.suffix_rules_scan(read_table(spark, sf001, "suffix_list_lines")))
    links = read_table(spark, sf001, "stored_links").select("link_id", "target_url", "target_domain")
    got = suffix.add_url_labels(links, "target_url").select("link_id", "target_url", "label", "registered_domain").collect()
    for r in got:
        assert (r["label"], r["registered_domain"]) == psl_model.label_of(psl_model.host_of(r["target_url"]), model)
