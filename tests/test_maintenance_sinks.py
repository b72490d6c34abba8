"""Upserts, registry merges, staged replacement and Parquet round trips."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linkloom.operators import maintenance
from linkloom.plans import jobs
from linkloom.sinks import files as sinks

D = dt.date(2026, 6, 1)
LINKS = "link_id long, source_domain string, target_domain string, source_url string, target_url string, crawl_date date, created_at timestamp"


def links(spark):
    t = dt.datetime(2026, 6, 2)
    rows = [
        (1, "a", "b", "u1", "v1", D, t),
        (2, "a", "b", "u1", "v1", D, t + dt.timedelta(days=1)),
        (3, "007", "c", "u2", "v2", D + dt.timedelta(days=31), t + dt.timedelta(days=40)),
    ]
    return spark.createDataFrame(rows, LINKS)


def old_metrics(spark):
    rows = [
        ("outbound_links_count", 9, "a", D),
        ("outbound_links_count", 8, "a", D),
        ("inbound_links_count", 5, "zz", D),
        ("inbound_links_count", 4, "zz", D),
    ]
    return spark.createDataFrame(rows, "metric_name string, metric_value long, domain string, crawl_date date")


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_new_value_wins_and_is_idempotent(spark):
    once = maintenance.upsert_domain_metrics(old_metrics(spark), links(spark))
    got = as_set(once)
    assert ("outbound_links_count", 2, "a", D) in got
    assert ("outbound_links_count", 9, "a", D) not in got
    assert [r for r in got if r[2] == "zz"] == [("inbound_links_count", 4, "zz", D), ("inbound_links_count", 5, "zz", D)]
    assert as_set(maintenance.upsert_domain_metrics(once, links(spark))) == got


def test_refresh_job_stages_and_reruns_cleanly(spark, scratch):
    path = f"{scratch}/metrics"
    old_metrics(spark).write.partitionBy("crawl_date").parquet(path)
    first = as_set(jobs.refresh_domain_metrics(spark, links(spark), path))
    second = as_set(jobs.refresh_domain_metrics(spark, links(spark), path))
    assert first == second == as_set(maintenance.upsert_domain_metrics(old_metrics(spark), links(spark)))
    late = as_set(jobs.refresh_domain_metrics(spark, links(spark), path, since=dt.datetime(2026, 7, 1)))
    assert late == first


def test_registry_merge(spark):
    registry = spark.createDataFrame([("a", 0.1, 1.0, None, "DE"), ("old", 0.5, 2.0, 0.0, None)],
                                     "domain string, homepage_ratio double, avg_subsections double, ad_based_ratio double, country_code string")
    profiles = spark.createDataFrame([("a", None, 3.0, 0.5, None), ("new", 1.0, 1.0, 0.0, "FR")],
                                     "domain string, homepage_ratio double, avg_subsections double, ad_based_ratio double, country_code string")
    got = as_set(maintenance.merge_registry(registry, profiles))
    assert got == [("a", None, 3.0, 0.5, None), ("new", 1.0, 1.0, 0.0, "FR"), ("old", 0.5, 2.0, 0.0, None)]


def test_partitioned_round_trip_keeps_labels_as_text(spark, scratch):
    path = f"{scratch}/links"
    sinks.append_links_partitioned(links(spark), path, ["source_domain"])
    back = sinks.read_links(spark, path)
    assert as_set(back.select(*links(spark).columns)) == as_set(links(spark))
    sinks.append_links_partitioned(links(spark), path, ["source_domain"])
    assert sinks.read_links(spark, path).count() == 6


def test_monthly_and_bucketed_layouts(spark, scratch):
    sinks.write_links_monthly(links(spark), f"{scratch}/monthly")
    back = spark.read.parquet(f"{scratch}/monthly")
    assert sorted(r["month"] for r in back.select("month").distinct().collect()) == ["2026_06", "2026_07"]
    sinks.write_links_bucketed(links(spark).limit(0), f"{scratch}/empty")
    assert not sinks.path_exists(spark, f"{scratch}/empty")
    sinks.write_links_bucketed(links(spark), f"{scratch}/buckets")
    assert spark.read.parquet(f"{scratch}/buckets").count() == 3


def test_snapshot_round_trip_both_formats(spark, scratch):
    from linkloom.operators import extract, metrics
    featured = extract.link_features(links(spark), "strict")
    doc = metrics.metrics_summary(featured)
    expected = doc.first()
    for fmt in ("parquet", "csv"):
        sinks.save_metrics_snapshot(doc, f"{scratch}/snap_{fmt}", fmt)
        got = sinks.read_metrics_snapshot(spark, f"{scratch}/snap_{fmt}", fmt).first()
        assert got["top_domains"] == expected["top_domains"]
        assert got["top_categories"] is None and got["geographic_distribution"] is None
        assert got["total_unique_domains"] == expected["total_unique_domains"]
        assert got["ad_based_ratio"] is None


def label_folders(path):
    return {str(p.parent.relative_to(path)) for p in Path(path).rglob("*.parquet")}


def test_label_folders_are_those_of_spark(spark, scratch):
    labels = ["007", "A", "a", "", None, "ä.de", "a b", "x=y/z", "50%", "q?*[1]^{2}", "tab\there", 'say "hi"', "back\\slash", "it's:#", "\x7f"]
    rows = [(i, s, D, f"u{i}") for i, s in enumerate(labels * 3)]
    df = spark.createDataFrame(rows, "link_id long, target_domain string, crawl_date date, source_url string")
    for cols in (["target_domain"], ["crawl_date", "target_domain"]):
        ours, plain = f"{scratch}/ours-{len(cols)}", f"{scratch}/plain-{len(cols)}"
        sinks.append_links_partitioned(df, ours, cols)
        df.write.partitionBy(*cols).parquet(plain)
        assert label_folders(ours) == label_folders(plain)
        read = [spark.read.schema(df.schema).parquet(p) for p in (ours, plain)]
        assert sorted(map(repr, read[0].collect())) == sorted(map(repr, read[1].collect()))
        assert [p.name for p in Path(ours).iterdir() if "=" not in p.name] == ["_SUCCESS"]


def many_labels(spark, n):
    return spark.range(2 * n).selectExpr(
        "id link_id", "'s' source_domain", f"concat('t', id % {n}) target_domain", "'u' source_url", "'v' target_url",
        "date'2026-06-01' crawl_date", "timestamp'2026-06-02 03:04:05.678901' created_at",
    )


def test_a_label_takes_one_file(spark, scratch):
    df = many_labels(spark, 50)
    sinks.append_links_partitioned(df, f"{scratch}/links")
    # Hadoop would start processes for each further file, such as one with checksums.
    assert sum(len(files) for _, _, files in os.walk(f"{scratch}/links")) == 50 + 1
    assert as_set(sinks.read_links(spark, f"{scratch}/links").select(df.columns)) == as_set(df)


def test_label_folders_are_listed_in_few_tasks(spark, scratch):
    n = 40 * spark.sparkContext.defaultParallelism
    sinks.append_links_partitioned(many_labels(spark, n), f"{scratch}/links")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("listing", "list the label folders")
    back = sinks.read_links(spark, f"{scratch}/links")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert 0 < sum(tracker.getStageInfo(s).numTasks for s in stages) < n / 4
    assert back.count() == 2 * n


def test_failed_append_leaves_the_dataset_as_it_was(spark, scratch):
    sinks.append_links_partitioned(links(spark), f"{scratch}/links")
    before = as_set(sinks.read_links(spark, f"{scratch}/links"))
    failing = links(spark).withColumn("source_url", F.when(F.col("link_id") < 3, "u").otherwise(F.raise_error(F.lit("no link"))))
    with pytest.raises(Exception, match="no link"):
        sinks.append_links_partitioned(failing, f"{scratch}/links")
    assert as_set(sinks.read_links(spark, f"{scratch}/links")) == before
    assert not list(Path(f"{scratch}/links").glob("_temporary*"))


def test_damaged_link_file_is_an_error(spark, scratch):
    text = "https://a.example/some/page"
    df = links(spark).limit(1).withColumn("source_url", F.lit(text))
    sinks.append_links_partitioned(df, f"{scratch}/links")
    (file,) = Path(f"{scratch}/links").rglob("*.parquet")
    # Damage made up for the test: one letter of the stored address changes.
    content = file.read_bytes()
    assert text.encode() in content
    file.write_bytes(content.replace(text.encode(), text.replace("page", "pags").encode()))
    with pytest.raises(Exception, match="(?i)checksum|crc"):
        sinks.read_links(spark, f"{scratch}/links").collect()
