"""Enrichment lookups and metrics documents on small rows built here, checked against plain Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from linkloom.operators import enrich, extract, metrics
from linkloom.sinks import report

LINK_SCHEMA = "link_id long, source_domain string, target_domain string, source_url string, target_url string, crawl_date date"


def test_domain_country_picks_narrowest_block(spark):
    domains = spark.createDataFrame([("a.com",), ("b.com",), ("c.com",), ("10.0.0.70",), ("z.com",)], "registered_domain string")
    dns = spark.createDataFrame([("a.com", "10.0.0.5"), ("b.com", "10.0.0.70"), ("c.com", "0.0.0.0")], "domain string, ip string")
    blocks = spark.createDataFrame(
        [(10 << 24, (11 << 24) - 1, "AA"), ((10 << 24), (10 << 24) + 65535, "BB"),
         ((10 << 24) + 64, (10 << 24) + 127, None)],
        "ip_start long, ip_end long, country string",
    )
    got = {r["registered_domain"]: (r["ip"], r["country"]) for r in enrich.domain_country(domains, dns, blocks).collect()}
    assert got == {
        "a.com": ("10.0.0.5", "BB"),
        "b.com": ("10.0.0.70", None),
        "c.com": ("0.0.0.0", None),
        "10.0.0.70": ("10.0.0.70", None),
        "z.com": (None, None),
    }


def test_category_sources_and_priority(spark):
    domains = spark.createDataFrame(
        [("kalobookshop.de",), ("myshop.com",), ("news1.com",), ("uni.edu",), ("plain.de",), ("dir.com",)], "registered_domain string"
    )
    directory = spark.createDataFrame([("dir.com", "Travel"), ("dir.com", "Travel"), ("news1.com", "")], "domain string, category string")
    patterns = spark.createDataFrame([(1, "bookshop", "Books"), (2, "shop", "Retail")], "priority int, pattern string, category string")
    got = {r["registered_domain"]: (r["category"], r["source"]) for r in enrich.domain_category(domains, directory, patterns).collect()}
    assert got == {
        "kalobookshop.de": ("Books", "pattern"),
        "myshop.com": ("Retail", "pattern"),
        "news1.com": ("News", "rule"),
        "uni.edu": ("Education", "rule"),
        "plain.de": (None, None),
        "dir.com": ("Travel", "directory"),
    }


def test_pattern_lists_of_any_length(spark):
    domains = spark.createDataFrame([("x-word5999-word17.com",), ("none.com",), (None,)], "registered_domain string")
    patterns = spark.range(6000).selectExpr("cast(id AS int) AS priority", "concat('word', id) AS pattern", "concat('c', id) AS category")
    got = {r["registered_domain"]: r["category"] for r in enrich.pattern_category(domains, patterns).collect()}
    assert got == {"x-word5999-word17.com": "c1", "none.com": None, None: None}


def test_ad_flag_is_exact(spark):
    df = spark.createDataFrame([("pixelharbor.net",), ("adzenra.com",), (None,)], "registered_domain string")
    ads = spark.createDataFrame([(" Pixelharbor.net",), ("adzenra.com",), ("adzenra",)], "domain string")
    got = {r["registered_domain"]: r["is_ad_based"] for r in enrich.ad_flag(df, ads).collect()}
    assert got == {"pixelharbor.net": False, "adzenra.com": True, None: False}


def sample_links(spark):
    d = dt.date(2026, 6, 1)
    rows = [
        (1, "s", "t1", "https://s.com/", "https://t1.com/", d),
        (2, "s", "t1", "https://s.com/", "https://t1.com/blog/x", d),
        (3, "s", "t2", "https://s.com/", "https://t2.com/a", d),
        (4, "s", "T1", "https://s.com/", "https://T1.com/index.html", d),
        (5, "u", "t2", "https://u.com/", "https://t2.com/a", d + dt.timedelta(days=1)),
        (5, "u", "t2", "https://u.com/", "https://t2.com/a", d + dt.timedelta(days=1)),
    ]
    return spark.createDataFrame(rows, LINK_SCHEMA)


def test_metrics_summary_matches_python(spark):
    links = extract.link_features(sample_links(spark), "strict").withColumns(
        {"country": F.when(F.col("target_domain") == "t2", "DE"), "category": F.lit(None).cast("string"),
         "is_ad_based": F.col("target_domain") == "t1"}
    )
    doc = metrics.metrics_summary(links).first()
    assert doc["total_unique_domains"] == 3
    assert abs(doc["homepage_ratio"] - 2 / 6) < 1e-12
    assert abs(doc["avg_subsections_per_domain"] - (1 + 1 + 1) / 3) < 1e-12
    assert [(x["key"], x["link_count"]) for x in doc["top_domains"]] == [("t2", 3), ("t1", 2), ("T1", 1)]
    assert doc["top_categories"] == []
    assert [(x["key"], x["link_count"]) for x in doc["geographic_distribution"]] == [("DE", 3)]
    assert abs(doc["ad_based_ratio"] - 2 / 6) < 1e-12


def test_crawl_metrics_zeros_on_empty_input(spark):
    empty = extract.link_features(spark.createDataFrame([], LINK_SCHEMA), "strict")
    doc = metrics.crawl_metrics(empty).first()
    assert (doc["total_unique_domains"], doc["homepage_ratio"], doc["avg_subsections_per_domain"]) == (0, 0.0, 0.0)
    assert doc["top_categories"] == [] and doc["geographic_distribution"] == []


def test_degree_laws(spark):
    links = sample_links(spark)
    deg = metrics.domain_degree(links).collect()
    assert sum(r["outbound"] for r in deg) == sum(r["inbound"] for r in deg) == links.count()
    assert all(r["outbound"] + r["inbound"] > 0 for r in deg)


def test_report_lines(spark):
    links = extract.link_features(sample_links(spark), "strict").withColumns(
        {"country": F.lit(None).cast("string"), "category": F.lit("News"), "is_ad_based": F.lit(None).cast("boolean")}
    )
    lines = [r["line"] for r in report.metrics_report(metrics.metrics_summary(links)).orderBy("line_no").collect()]
    assert lines[:8] == [
        "Crawl Metrics Report", "=" * 25, "", "Basic Metrics:", "- Total unique domains: 3",
        "- Homepage ratio: 33.33%", "- Average subsections per domain: 1.00", "",
    ]
    assert "Top Categories:" in lines and "- News: 6 links" in lines
    assert "Geographic Distribution:" not in lines
    assert not any(line.startswith("Ad-based") for line in lines)


def test_label_matching_uses_the_bare_label(spark, sf001):
    from linkloom.tables import Lookups, read_table
    lk = Lookups.from_tables(spark, sf001)
    links = read_table(spark, sf001, "stored_links")
    ads = {r["domain"] for r in lk.ad_domains.collect()}
    by_label = enrich.domain_dimension(links, lk, match_on="label").collect()
    assert {r["target_domain"] for r in by_label if r["is_ad_based"]} == {r["target_domain"] for r in by_label} & ads
    by_domain = enrich.domain_dimension(links, lk)
    assert by_domain.filter(F.col("is_ad_based")).count() > sum(1 for r in by_label if r["is_ad_based"])
    assert by_domain.count() == len(by_label)
