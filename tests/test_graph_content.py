"""Ranks, backlinks, rerun copies and page categories on small made-up tables and against direct solutions."""

from __future__ import annotations

import json

import numpy as np
import pytest

from linkloom.operators import anchors, content, graph, maintenance
from linkloom.operators.labels import SuffixRules
from linkloom.plans import jobs
from linkloom.session import materialize
from linkloom.sources import warc
from tests.test_labels import RULE_LINES, rules_frame


def test_ranks_solve_the_equations(spark):
    rng = np.random.default_rng(8)
    names = [f"s{i}" for i in range(40)] + ["Hub", "hub", "idle", "alone"]
    pairs = {(names[a], names[b]) for a, b in rng.integers(0, 40, (150, 2))} | {(n, "Hub") for n in names[:30]} | {("Hub", "idle"), ("s1", "hub"), ("alone", "alone")}
    df = spark.createDataFrame(sorted(pairs) * 2, "source_domain string, target_domain string").repartition(4)
    got = {r["domain"]: r["rank"] for r in graph.domain_rank(df).collect()}
    labels = sorted({x for p in pairs for x in p})
    n, place = len(labels), {x: i for i, x in enumerate(labels)}
    move = np.zeros((n, n))
    for a, b in pairs:
        move[place[b], place[a]] = a != b
    out = move.sum(0)
    move = np.where(out > 0, move / np.maximum(out, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    assert sorted(got) == labels and all(abs(got[x] / want[i] - 1) < 1e-3 for x, i in place.items())
    assert graph.domain_rank(df.limit(0)).count() == 0
    with pytest.raises(RuntimeError):
        graph.domain_rank(df, most_rounds=1)


def test_top_source_of_each_target(spark):
    rows = [("b", "t")] * 3 + [("a", "t")] * 3 + [("c", "t")] + [("z", "u")]
    got = graph.domain_link_share(spark.createDataFrame(rows, "source_domain string, target_domain string")).collect()
    assert sorted(map(tuple, got)) == [("t", 7, "a", 3, 3 / 7), ("u", 1, "z", 1, 1.0)]


def test_backlinks_change_only_among_crawled_sources(spark):
    rows = [
        ("a", "x", "2026-01-31"), ("a", "y", "2026-01-02"), ("a", "y", "2026-02-01"), ("a", "z", "2026-02-28"), ("a", "z", "2026-02-03"),
        ("b", "x", "2026-01-05"), ("b", "x", "2026-03-05"), ("c", "x", "2026-03-01"), ("a", "y", "2026-03-09"),
    ]
    df = spark.createDataFrame(rows, "source_domain string, target_domain string, day string").selectExpr("*", "to_date(day) as crawl_date")
    got = sorted((str(r["month"]), r["source_domain"], r["target_domain"], r["change"]) for r in graph.backlink_changes(df).collect())
    assert got == [("2026-02-01", "a", "x", "lost"), ("2026-02-01", "a", "z", "gained"), ("2026-03-01", "a", "z", "lost")]


def test_cleaning_twice_removes_nothing_more(spark):
    rows = [(1, "t", 1), (2, "t", 1), (3, "t", 2), (4, "t", 3), (5, "u", 2), (6, "u", 2)]
    df = spark.createDataFrame(rows, "link_id long, target_domain string, day int").selectExpr(
        "link_id", "'s' as source_domain", "target_domain", "'p' as source_url", "'q' as target_url", "date'2026-01-01' as crawl_date",
        "make_timestamp(2026, 1, day, 23, 59, 59) as created_at",
    )
    marked = maintenance.mark_rerun_copies(df)
    assert sorted((r["link_id"], r["outcome"]) for r in marked.collect()) == [(1, "kept"), (2, "kept"), (3, "removed"), (4, "removed"), (5, "kept"), (6, "kept")]
    again = maintenance.mark_rerun_copies(marked.where("outcome = 'kept'").drop("outcome"))
    assert again.where("outcome = 'removed'").count() == 0


def test_contents_stored_once_are_not_held(spark, scratch, monkeypatch):
    held = []
    monkeypatch.setattr(maintenance, "materialize", lambda df: held.append(materialize(df)) or held[-1])
    df = spark.range(100).selectExpr(
        "id as link_id", "'s' as source_domain", "'t' as target_domain", "'p' as source_url", "string(id % 99) as target_url",
        "date'2026-01-01' as crawl_date", "timestamp'2026-01-01 12:00:00' + make_interval(0, 0, 0, int(id)) as created_at",
    )
    back = jobs.rerun_cleanup_job(spark, df, f"{scratch}/links")
    assert [r["link_id"] for r in back.where("outcome = 'removed'").collect()] == [99] and back.count() == 100
    assert [(h.columns[0], h.count()) for h in held] == [("_hash", 1), ("source_domain", 1)]


# A made-up page: text in scripts, comments, a cut tag, references and a word split by a tag.
PAGE = """<title>Bookshop</title><script>shop shop</script><style>news</style><!-- news --><p>BOOKSHOPS &amp; n&#101;ws
sh<b>op</b> aaaa < b</p>A&B news <a title="shop"""


def test_texts_between_tags():
    assert warc.texts_of(PAGE) == ["Bookshop", "BOOKSHOPS & news\nsh", "op", " aaaa < b", "A&B news "]
    assert warc.texts_of(None) == warc.texts_of("") == [] and warc.texts_of("last AT&T") == ["last AT&T "]


def test_sites_by_their_words(spark):
    rules = [(1, "news", "press"), (2, "book", "retail"), (3, "shop", "retail"), (4, "bookshop", "books"), (5, "", "none"), (6, "aa", "letters"), (7, "ops", "press")]
    patterns = spark.createDataFrame(rules, "priority int, pattern string, category string")
    pages = [("https://a.com/1", PAGE), ("https://a.com/2", "<p>nothing"), ("https://b.com/", "<p>x</p>"), ("https://c.com/", "<i>news shop</i>"), ("https://co.uk/", "news"), ("https://d.com/", None)]
    df = spark.createDataFrame(pages, "target_uri string, html string")
    got = {r["domain"]: tuple(r)[1:] for r in content.content_category(df, patterns, SuffixRules(rules_frame(spark, RULE_LINES))).collect()}
    # a.com: retail has book and shop twice each, press news twice and ops once, letters three overlapping matches.
    assert got == {"a": (2, "retail", 4), "b": (1, None, 0), "c": (1, "press", 1), "d": (1, None, 0)}
    none = content.content_category(df, patterns.limit(0), SuffixRules(rules_frame(spark, RULE_LINES))).collect()
    assert {r["category"] for r in none} == {None}


def test_spellings_of_a_page_count_together(spark):
    spellings = {
        "http://me@Shop.de.:80?a=B#c": "shop.de/?a=B", "https://shop.de:443/?a=B": "shop.de/?a=B", "http://a@b@SHOP.de:/?a=B#": "shop.de/?a=B",
        "http://shop.de:8080/?a=B": "shop.de:8080/?a=B", "http://shop.de/?a=b": "shop.de/?a=b", "http://ÄB.de#x/y": "Äb.de/", "https://x.de/a//B/": "x.de/a//B/",
        "HTTP://x.de#a": "HTTP://x.de#a", "ftp://x.de": "ftp://x.de", "": "", "http://": "/", "http://[::1]:80/x": "[::1]/x",
    }
    rows = [(f"p{i % 2}", "s", url, f"2026-01-{i + 1:02}") for i, url in enumerate(spellings)] * 2
    df = spark.createDataFrame(rows, "source_url string, source_domain string, target_url string, day string").selectExpr("*", "to_date(day) as crawl_date")
    got = {r["page"]: tuple(r)[1:] for r in graph.page_backlinks(df).collect()}
    assert set(got) == set(spellings.values()) and sum(r[0] for r in got.values()) == len(rows)
    assert tuple(map(str, got["shop.de/?a=B"])) == ("6", "2", "1", "2026-01-01", "2026-01-03")


def test_links_to_a_page_are_moved_once_a_step(spark):
    rows = [("p", "a", "x"), ("p", "b", "x"), ("q", "a", "x"), ("q", "a", "x"), (None, "c", "x"), ("r", None, "x"), ("p", None, "y")]
    df = spark.createDataFrame(rows, "source_url string, source_domain string, target_url string").selectExpr("*", "date'2026-01-01' as crawl_date")
    found = graph.page_backlinks(df)
    assert sorted(tuple(r)[:4] for r in found.collect()) == [("x", 6, 3, 3), ("y", 1, 1, 0)]
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()


def test_hosts_are_numbered_in_order(spark, scratch):
    pairs = [
        ("http://www.Shop.de/a", "https://1.2.3.4:80/"), ("http://WWW.shop.de", "https://1.2.3.4"), ("http://a.de", "http://a.de/x"),
        ("http://b.de", "HTTP://c.de"), ("http://b.de", "http://"), ("https://x@é.de.", "http://a.de"),
    ]
    df = spark.createDataFrame(pairs, "source_url string, target_url string")
    edges = jobs.host_graph_job(spark, df, f"{scratch}/graph").collect()
    assert sorted(map(tuple, edges)) == [(2, 0, "de.shop.www", "1.2.3.4", 2), (3, 1, "de.é", "de.a", 1)]
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/graph/hosts").collect())) == [(0, "1.2.3.4"), (1, "de.a"), (2, "de.shop.www"), (3, "de.é")]
    assert jobs.host_graph_job(spark, df.limit(0), f"{scratch}/none").count() == 0


def test_numbers_have_no_gaps(spark):
    names = spark.range(5000).selectExpr("md5(string(id)) as name").repartition(7)
    got = sorted(map(tuple, graph.numbered(names, "name", "n").collect()))
    assert [n for n, _ in got] == list(range(5000)) and [name for _, name in got] == sorted(name for _, name in got)


def test_words_that_link_to_a_target(spark):
    def record(page, *links):  # a WAT record made up for the test
        html = {"Payload-Metadata": {"HTTP-Response-Metadata": {"HTML-Metadata": {"Links": list(links)}}}}
        return json.dumps({"Envelope": {"WARC-Header-Metadata": {"WARC-Target-URI": page}, **html}})

    to = "https://shop.org/"
    lines = [
        record("https://a.com/1", {"href": to, "text": " Best\u00a0\n SHOP "}, {"href": to, "text": "best shop"}, {"href": to}, {"href": "/x", "text": "best shop"}),
        record("https://a.com/2", {"href": to, "text": 5}, {"href": to, "text": "best shop"}, {"href": "https://a.com/", "text": "home"}),
        record("https://b.com/", {"href": to, "text": "\t"}, {"url": to, "text": "other"}, "text"),
        "not a record",
    ]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no long, line string")
    got = anchors.anchor_index(anchors.link_texts(df, SuffixRules(rules_frame(spark, RULE_LINES)))).collect()
    assert sorted(map(tuple, got)) == [("shop", "", 3, 3, 2), ("shop", "best shop", 3, 2, 1)]
