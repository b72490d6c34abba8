"""Incremental ingestion and streaming counts survive reruns and late files."""

from __future__ import annotations

import gzip
import json
import os

from pyspark.sql import functions as F

from linkloom.operators.labels import SuffixRules
from linkloom.operators.metrics import daily_domain_metrics
from linkloom.sinks.files import LINKS_SCHEMA
from linkloom.streaming import backlinks, counts, ingest
from tests.test_labels import RULE_LINES, rules_frame
from tests.test_maintenance_sinks import LINKS


def wat_file(folder, name, target):
    # A one-record WAT file made up for the test.
    path = os.path.join(folder, "crawl-data/X/segments/1/wat", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    rec = {"Envelope": {"WARC-Header-Metadata": {"WARC-Target-URI": "https://src.com/"},
                        "Payload-Metadata": {"HTTP-Response-Metadata": {"HTML-Metadata": {"Links": [{"href": target}]}}}}}
    with gzip.open(path, "wt") as fh:
        fh.write("WARC/1.0\n\n" + json.dumps(rec) + "\n\n")


def test_ingest_processes_each_file_once(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    manifest = spark.createDataFrame(
        [("wat.paths.gz", 0, "crawl-data/X/segments/1/wat/a.wat.gz\r"), ("wat.paths.gz", 1, "crawl-data/X/segments/1/wat/b.wat.gz")],
        "listing string, line_no long, line string")
    suffix = SuffixRules(rules_frame(spark, RULE_LINES))
    wat_file(landing, "a.wat.gz", "https://one.org/")
    wat_file(landing, "unlisted.wat.gz", "https://nope.org/")
    ingest.ingest_available(spark, landing, manifest, suffix, out, ckpt)
    ingest.ingest_available(spark, landing, manifest, suffix, out, ckpt)
    assert [r["target_domain"] for r in ingest.ingested_links(spark, out).collect()] == ["one"]
    wat_file(landing, "b.wat.gz", "https://two.org/")
    ingest.ingest_available(spark, landing, manifest, suffix, out, ckpt)
    got = sorted((r["file"], r["line_no"], r["target_domain"]) for r in ingest.ingested_links(spark, out).collect())
    assert got == [("crawl-data/X/segments/1/wat/a.wat.gz", 2, "one"), ("crawl-data/X/segments/1/wat/b.wat.gz", 2, "two")]


def test_streaming_counts_equal_batch_counts(spark, scratch):
    from tests.test_maintenance_sinks import links
    data = links(spark)
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    data.filter(F.col("link_id") <= 1).coalesce(1).write.parquet(f"{landing}/c0")
    counts.keep_counts_current(spark, landing, table, ckpt)
    data.filter(F.col("link_id") > 1).coalesce(1).write.parquet(f"{landing}/c1")
    counts.keep_counts_current(spark, landing, table, ckpt)
    counts.keep_counts_current(spark, landing, table, ckpt)
    got = sorted(tuple(r) for r in counts.current_counts(spark, table).collect())
    expected = sorted(
        (r["metric_name"], r["domain"], r["crawl_date"], r["metric_value"])
        for r in daily_domain_metrics(spark.createDataFrame(data.collect(), LINKS)).collect()
    )
    assert got == expected


def test_new_backlinks_are_reported_once(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    waves = [[(3, "a", "x"), (2, "a", "x"), (4, "A", "x")], [(1, "a", "x"), (6, "a", "y"), (5, "a", "y")], [(7, "a", "y"), (8, "b", "x")]]
    seen = []
    assert backlinks.reported_backlinks(spark, out).count() == 0
    for i, wave in enumerate(waves):
        rows = spark.createDataFrame(wave, "link_id long, source_domain string, target_domain string").selectExpr(
            "*", "'p' as source_url", "'q' as target_url", f"date'2026-03-01' - {i} as crawl_date", "timestamp'2026-04-01 00:00:00' as created_at"
        )
        rows.select(*LINKS_SCHEMA.names).repartition(2).write.parquet(f"{landing}/{i}")
        backlinks.report_new_backlinks(spark, landing, out, ckpt)
        backlinks.report_new_backlinks(spark, landing, out, ckpt)
        seen.append(sorted(r["link_id"] for r in backlinks.reported_backlinks(spark, out).collect()))
    assert seen == [[2, 4], [2, 4, 5], [2, 4, 5, 8]]
    last = backlinks.reported_backlinks(spark, out).where("link_id = 8").first()
    assert (last["source_domain"], last["target_url"], str(last["crawl_date"])) == ("b", "q", "2026-02-27")
