"""End-to-end jobs write every output they promise and compute metrics over exactly their links."""

from __future__ import annotations

import gzip
import json
import os
from pathlib import Path

import pytest

from linkloom.operators import extract, maintenance, metrics
from linkloom.plans import catalog, jobs
from linkloom.sinks import files as sinks
from linkloom.tables import Lookups, read_table


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_wat_enriched_links_job_outputs(spark, small, scratch):
    lk = Lookups.from_tables(spark, small)
    links = jobs.wat_enriched_links_job(
        spark, read_table(spark, small, "wat_lines"), read_table(spark, small, "crawl_manifest"), lk, scratch
    )
    n = links.count()
    assert n > 0
    stats = spark.read.parquet(f"{scratch}/stats").collect()
    assert sum(r["links"] for r in stats) == n
    log = spark.read.parquet(f"{scratch}/metrics_log").collect()
    assert len(log) == 1 and log[0]["metric_name"] == "crawl_metrics"
    doc = json.loads(log[0]["metric_value"])
    expected = metrics.metrics_summary(spark.read.parquet(f"{scratch}/links")).first()
    assert doc["total_unique_domains"] == expected["total_unique_domains"]
    assert [d["key"] for d in doc["top_domains"]] == [d["key"] for d in expected["top_domains"]]
    assert "ad_based_ratio" in doc
    report = [r["value"] for r in spark.read.text(f"{scratch}/report").collect()]
    assert report[0] == "Crawl Metrics Report" and "Top Domains:" in report
    snapshot = sinks.read_metrics_snapshot(spark, f"{scratch}/snapshot").first()
    assert snapshot["total_unique_domains"] == expected["total_unique_domains"]


def test_named_file_without_lines_fails(spark, small, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.wat_enriched_links_job(
            spark, read_table(spark, small, "wat_lines"), read_table(spark, small, "crawl_manifest"),
            Lookups.from_tables(spark, small), scratch, files=["crawl-data/none/wat/missing.warc.wat.gz"],
        )


def test_crawl_metrics_job_skips_unreadable_files(spark, small, scratch):
    landed = read_table(spark, small, "wat_lines").select("file").distinct().first()["file"]
    links, status = jobs.wat_crawl_metrics_job(
        spark, read_table(spark, small, "wat_lines"), Lookups.from_tables(spark, small),
        [landed, "crawl-data/none/wat/missing.warc.wat.gz"], scratch,
    )
    assert {r["status"] for r in status.collect()} == {"read", "skipped"}
    assert spark.read.parquet(f"{scratch}/links_by_target").count() == links.count()
    doc = json.loads(spark.read.parquet(f"{scratch}/metrics_log").first()["metric_value"])
    assert 0 <= doc["homepage_ratio"] <= 100


def test_warc_job_buckets(spark, small, scratch):
    links = jobs.warc_links_job(spark, read_table(spark, small, "warc_records"), Lookups.from_tables(spark, small), scratch)
    back = spark.read.parquet(f"{scratch}/links_bucketed")
    assert back.count() == links.count()
    assert {r["domain_bucket"] for r in back.select("domain_bucket").distinct().collect()} <= set(range(100))


def test_report_over_an_empty_range(spark, small, scratch):
    lines = jobs.analytics_report_job(
        read_table(spark, small, "stored_links"), Lookups.from_tables(spark, small), f"{scratch}/r",
        first_date="1990-01-01", last_date="1990-01-02",
    )
    text = [r["line"] for r in lines.orderBy("line_no").collect()]
    assert "- Total unique domains: 0" in text and "- Homepage ratio: 0.00%" in text
    assert "Top Categories:" not in text and "Geographic Distribution:" not in text
    assert not any(t.startswith("Ad-based") for t in text)


def test_refresh_of_late_dates_keeps_the_others(spark, sf001):
    """Only the dates touched since are rewritten; the session overwrites whole tables by default."""
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    before = read_table(spark, sf001, "domain_metrics").select("crawl_date").distinct().count()
    assert catalog.late_dates_refresh(spark, sf001).select("crawl_date").distinct().count() >= before


def test_registry_keeps_ids_and_times(spark, sf001, scratch):
    old = read_table(spark, sf001, "site_registry")
    old.write.parquet(f"{scratch}/registry")
    lookups = Lookups.from_tables(spark, sf001)
    links = read_table(spark, sf001, "stored_links").limit(500)
    first = {r["domain"]: r for r in jobs.refresh_site_registry(spark, links, lookups, f"{scratch}/registry").collect()}
    again = {r["domain"]: r for r in jobs.refresh_site_registry(spark, links, lookups, f"{scratch}/registry").collect()}
    assert first == again and len({r["site_id"] for r in first.values()}) == len(first)
    for r in old.collect():
        assert (first[r["domain"]]["site_id"], first[r["domain"]]["created_at"]) == (r["site_id"], r["created_at"])


def _counted(df):
    """``df`` and an accumulator that counts its rows whenever they are read."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), seen


def test_jobs_parse_each_archive_once(spark, small, scratch):
    lines, seen = _counted(read_table(spark, small, "wat_lines"))
    manifest, lookups, n = read_table(spark, small, "crawl_manifest"), Lookups.from_tables(spark, small), lines.count()
    files = [r[0] for r in read_table(spark, small, "wat_lines").select("file").distinct().collect()]
    runs = [
        lambda out: jobs.wat_enriched_links_job(spark, lines, manifest, lookups, out),
        lambda out: jobs.wat_enriched_links_job(spark, lines, manifest, lookups, out, files=files),
        lambda out: jobs.wat_crawl_metrics_job(spark, lines, lookups, files, out)[0],
        lambda out: jobs.segment_metrics_job(spark, lines, manifest, lookups, out),
    ]
    for i, run in enumerate(runs):
        before = seen.value
        assert run(f"{scratch}/{i}").count() > 0
        assert seen.value - before == n


def test_segment_metrics_follow_each_file_alone(spark, small, scratch):
    lines, manifest, lookups = read_table(spark, small, "wat_lines"), read_table(spark, small, "crawl_manifest"), Lookups.from_tables(spark, small)
    rows = jobs.segment_metrics_job(spark, lines, manifest, lookups, scratch).collect()
    links = extract.link_features(extract.wat_external_links(lines, lookups.suffix), "lenient")
    for r in rows:
        own = [x for x in links.where(links["file"] == r["file"]).collect()]
        domains = {x["target_domain"] for x in own}
        assert (r["links"], r["total_unique_domains"]) == (len(own), len(domains))
        if own:
            assert r["homepage_ratio"] == pytest.approx(100 * sum(x["is_homepage"] for x in own) / len(own))
            assert r["avg_subsections_per_domain"] == pytest.approx(len({(x["target_domain"], x["subsection"]) for x in own}) / len(domains))


def test_metrics_recomputed_from_a_stored_dataset(spark, small, scratch):
    links, lookups = read_table(spark, small, "stored_links"), Lookups.from_tables(spark, small)
    sinks.append_links_partitioned(links, f"{scratch}/links")
    doc = jobs.recompute_metrics_job(spark, f"{scratch}/links", lookups, f"{scratch}/log").first()
    assert doc["total_unique_domains"] == links.select("target_domain").distinct().count()
    saved = json.loads(spark.read.parquet(f"{scratch}/log").first()["metric_value"])
    assert [d["key"] for d in saved["top_domains"]] == [r["target_domain"] for r in metrics.top_domains(links).orderBy("rank").collect()]


def test_metrics_are_recomputed_from_few_folders(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(catalog, "run_folder", lambda spark, name: f"{scratch}/{name}")
    assert catalog.recompute_metrics_job(spark, small).first()["total_unique_domains"] > 90
    dates = {str(r[0]) for r in read_table(spark, small, "stored_links").select("crawl_date").distinct().collect()}
    assert {p.name for p in Path(f"{scratch}/stored_links").glob("*=*")} == {f"crawl_date={d}" for d in dates}


def test_refresh_of_late_dates_reads_links_twice(spark, small):
    links, seen = _counted(read_table(spark, small, "stored_links"))
    old, n = read_table(spark, small, "domain_metrics"), links.count()
    before = seen.value
    got = maintenance.late_dates_refresh(old, links, "2026-08-01 00:00:00")
    assert got.count() > 0 and got.select("domain").distinct().count() > 0
    assert seen.value - before <= 2 * n


def test_union_of_both_archive_kinds(spark, small):
    both = catalog.union_segments(spark, small)
    counts = {r["format"]: r["count"] for r in both.groupBy("format").count().collect()}
    assert counts == {"wat": catalog.external_links(spark, small).count(), "warc": catalog.warc_external_links(spark, small).count()}


def test_empty_labels_survive_partition_folders(spark, scratch):
    rows = [(1, "a", t, "https://a.com/", f"https://{t}.com/") for t in ("", "007", "b")]
    df = spark.createDataFrame(rows, "link_id long, source_domain string, target_domain string, source_url string, target_url string")
    df = df.selectExpr("*", "date'2026-06-01' as crawl_date", "timestamp'2026-06-01 00:00:00' as created_at")
    sinks.append_links_partitioned(df, f"{scratch}/links")
    assert sorted(r["target_domain"] for r in sinks.read_links(spark, f"{scratch}/links").collect()) == ["", "007", "b"]


def _wat_lines(uri: str, links: list) -> list[str]:
    html = {"HTML-Metadata": {"Links": links}}
    envelope = {"WARC-Header-Metadata": {"WARC-Target-URI": uri}, "Payload-Metadata": {"HTTP-Response-Metadata": html}}
    return ["WARC/1.0", "", json.dumps({"Envelope": envelope}), ""]


def test_raw_archives_are_read_by_the_listing(spark, small, scratch):
    links = [{"href": "", "url": "https://other.org/a/b"}, {"href": 5, "url": "http://third.com"}, {"href": "https://two.org/", "url": "https://never.org/"}, {"url": "/local"}, "x"]
    content = "\n".join(_wat_lines("https://site.com/", links)).encode()
    paths = [f"crawl/wat/{n}.wat.gz" for n in ("one", "two", "missing", "unlisted")]
    os.makedirs(f"{scratch}/store/crawl/wat")
    for path in (paths[0], paths[1], paths[3]):
        with open(f"{scratch}/store/{path}", "wb") as f:
            f.write(gzip.compress(content.replace(b"\n", b"\r\n") if "two" in path else content))
    listed = [("x/wat.paths.gz", i, f"{p} ") for i, p in enumerate([*paths[:3], paths[0], ""])]
    manifest = spark.createDataFrame(listed, "listing string, line_no long, line string")
    suffix = Lookups.from_tables(spark, small).suffix

    def run(out, **options):
        rows = jobs.raw_archives_job(spark, f"{scratch}/store", manifest, suffix, f"{scratch}/{out}", **options)
        return sorted((r["file"], r["line_no"], r["link_pos"], r["target_url"], r["is_homepage"], r["subsection"]) for r in rows.collect())

    each = [(2, 0, "https://other.org/a/b", False, "a"), (2, 1, "http://third.com", True, None), (2, 2, "https://two.org/", True, None)]
    assert run("a") == run("b") == [(p, *x) for p in paths[:2] for x in each]
    stats = {r["file"]: (r["records_processed"], r["links"]) for r in spark.read.parquet(f"{scratch}/a/stats").collect()}
    assert stats == {p: (3 + 1 * p.endswith("none"), 3) for p in paths[:2]}
    with open(f"{scratch}/store/{paths[1]}", "r+b") as f:
        f.truncate(60)
    with pytest.raises(Exception):
        run("c")
    assert [r for r in run("d", skip_corrupt=True) if r[0] == paths[0]] == [(paths[0], *x) for x in each]
    assert jobs.raw_archives_job(spark, f"{scratch}/store", manifest.limit(0), suffix, f"{scratch}/e").count() == 0
