"""Ready-made queries over a tables folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder with one Parquet dataset per table (see ``linkloom.tables``).
The functions wire readers, operators and sinks together with their default
parameters; the operators themselves live in ``linkloom.operators`` and
``linkloom.sources`` and accept any DataFrame with the right columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import urls
from linkloom.operators import enrich, extract, graph, maintenance, metrics
from linkloom.plans import jobs
from linkloom.session import materialize, run_folder
from linkloom.sinks import files as sinks
from linkloom.sinks import report as reports
from linkloom.sources import lookups as lookup_files
from linkloom.sources import manifest as listing
from linkloom.sources import warc, wat
from linkloom.tables import Lookups, read_table, suffix_from_tables


def _links(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_links")


# ---------------------------------------------------------------- URL features


def is_homepage_strict(spark: SparkSession, root: str) -> DataFrame:
    """Strict homepage flag and URL path of every stored link's target."""
    links = _links(spark, root)
    return links.select(
        "link_id",
        urls.url_path(F.col("target_url")).alias("path"),
        urls.is_homepage_strict(F.col("target_url")).alias("is_homepage"),
    )


def is_homepage_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Lenient homepage flag of every stored link's target."""
    return _links(spark, root).select("link_id", urls.is_homepage_lenient(F.col("target_url")).alias("is_homepage"))


def subsection_strict(spark: SparkSession, root: str) -> DataFrame:
    """First target path segment of every stored link, NULL when none."""
    return _links(spark, root).select("link_id", urls.subsection_strict(F.col("target_url")).alias("subsection"))


def subsection_lenient(spark: SparkSession, root: str) -> DataFrame:
    """First target path segment of every stored link, '' when none."""
    return _links(spark, root).select("link_id", urls.subsection_lenient(F.col("target_url")).alias("subsection"))


def domain_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Stable output bucket (0 to 99) of each distinct source label."""
    d = _links(spark, root).select("source_domain").distinct()
    return d.select("source_domain", urls.domain_bucket(F.col("source_domain")).alias("domain_bucket"))


# ---------------------------------------------------------------- listings


def manifest_scan(spark: SparkSession, root: str) -> DataFrame:
    return listing.manifest_scan(read_table(spark, root, "crawl_manifest"))


def first_segments(spark: SparkSession, root: str) -> DataFrame:
    return listing.first_segments(read_table(spark, root, "crawl_manifest"))


def segment_batch(spark: SparkSession, root: str, collected_at: str = "2026-09-01 00:00:00") -> DataFrame:
    return listing.segment_batch(listing.first_segments(read_table(spark, root, "crawl_manifest")), collected_at)


def segment_path_parts(spark: SparkSession, root: str) -> DataFrame:
    return listing.segment_path_parts(read_table(spark, root, "crawl_manifest"))


def pending_segments(spark: SparkSession, root: str) -> DataFrame:
    landed = read_table(spark, root, "wat_lines").select("file").unionByName(
        read_table(spark, root, "warc_records").select("file")
    )
    return listing.pending_segments(read_table(spark, root, "crawl_manifest"), landed)


# ---------------------------------------------------------------- lookup files


def suffix_rules_scan(spark: SparkSession, root: str) -> DataFrame:
    return lookup_files.suffix_rules_scan(read_table(spark, root, "suffix_list_lines"))


def ad_domains_scan(spark: SparkSession, root: str) -> DataFrame:
    return lookup_files.ad_domains_scan(read_table(spark, root, "ad_list_file"))


def category_patterns_scan(spark: SparkSession, root: str) -> DataFrame:
    return lookup_files.category_patterns_scan(read_table(spark, root, "category_rules_file"))


# ---------------------------------------------------------------- WAT extraction


def wat_scan(spark: SparkSession, root: str) -> DataFrame:
    return wat.wat_scan(read_table(spark, root, "wat_lines"))


def wat_pages(spark: SparkSession, root: str) -> DataFrame:
    return wat.wat_pages(read_table(spark, root, "wat_lines"), suffix_from_tables(spark, root))


def wat_links(spark: SparkSession, root: str) -> DataFrame:
    return wat.wat_links(read_table(spark, root, "wat_lines"), suffix_from_tables(spark, root))


def absolute_links(spark: SparkSession, root: str) -> DataFrame:
    return extract.absolute_links(wat_links(spark, root))


def external_links(spark: SparkSession, root: str) -> DataFrame:
    return extract.wat_external_links(read_table(spark, root, "wat_lines"), suffix_from_tables(spark, root))


def link_features(spark: SparkSession, root: str, mode: str = "strict") -> DataFrame:
    return extract.link_features(external_links(spark, root), mode)


def wat_parse_stats(spark: SparkSession, root: str) -> DataFrame:
    return extract.wat_parse_stats(read_table(spark, root, "wat_lines"), suffix_from_tables(spark, root))


def segment_link_counts(spark: SparkSession, root: str) -> DataFrame:
    listed = listing.listed_paths(read_table(spark, root, "crawl_manifest"), listing.WAT_LISTING).select(
        F.col("path").alias("file")
    )
    return extract.segment_link_counts(listed, external_links(spark, root))


# ---------------------------------------------------------------- enrichment


def _target_registered(spark: SparkSession, root: str) -> DataFrame:
    return enrich.registered_domains(_links(spark, root), suffix_from_tables(spark, root))


def domain_samples(spark: SparkSession, root: str) -> DataFrame:
    return enrich.domain_samples(_links(spark, root))


def ad_flag(spark: SparkSession, root: str) -> DataFrame:
    lk = Lookups.from_tables(spark, root)
    labelled = lk.suffix.add_url_labels(_links(spark, root).select("link_id", "target_url"), "target_url", "_t_")
    flagged = enrich.ad_flag(labelled.withColumnRenamed("_t_registered_domain", "registered_domain"), lk.ad_domains)
    return flagged.select("link_id", "registered_domain", "is_ad_based")


def pattern_category(spark: SparkSession, root: str) -> DataFrame:
    patterns = Lookups.from_tables(spark, root).category_patterns
    return enrich.pattern_category(_target_registered(spark, root), patterns)


def rule_category(spark: SparkSession, root: str) -> DataFrame:
    return enrich.rule_category(_target_registered(spark, root))


def domain_category(spark: SparkSession, root: str) -> DataFrame:
    lk = Lookups.from_tables(spark, root)
    return enrich.domain_category(_target_registered(spark, root), lk.company_directory, lk.category_patterns)


def domain_country(spark: SparkSession, root: str) -> DataFrame:
    lk = Lookups.from_tables(spark, root)
    return enrich.domain_country(_target_registered(spark, root), lk.dns_answers, lk.ip_blocks)


def domain_dimension(spark: SparkSession, root: str) -> DataFrame:
    return enrich.domain_dimension(_links(spark, root), Lookups.from_tables(spark, root))


def enriched_stored_links(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_links(_links(spark, root), domain_dimension(spark, root))


def enrich_links(spark: SparkSession, root: str) -> DataFrame:
    return enriched_stored_links(spark, root)


def conform_links(spark: SparkSession, root: str) -> DataFrame:
    return enrich.conform_links(_links(spark, root))


def _featured_links(spark: SparkSession, root: str, mode: str = "strict") -> DataFrame:
    return extract.link_features(_links(spark, root), mode)


def featured_enriched_links(spark: SparkSession, root: str, mode: str = "strict") -> DataFrame:
    return extract.link_features(enriched_stored_links(spark, root), mode)


# ---------------------------------------------------------------- metrics


def unique_domains(spark: SparkSession, root: str) -> DataFrame:
    return metrics.unique_domains(_links(spark, root))


def homepage_ratio(spark: SparkSession, root: str) -> DataFrame:
    return metrics.homepage_ratio(extract.link_features(_links(spark, root), "strict"))


def avg_subsections(spark: SparkSession, root: str) -> DataFrame:
    links = _links(spark, root).select(
        "target_domain", urls.subsection_lenient(F.col("target_url")).alias("subsection")
    )
    # The strict count differs from the lenient one only by the empty segment.
    pairs = links.distinct()
    counts = pairs.groupBy("target_domain").agg(
        F.count(F.lit(1)).alias("lenient"), F.count_if(F.col("subsection") != "").alias("strict")
    )
    return counts.agg(
        F.avg(F.col("strict").cast("double")).alias("avg_subsections_strict"),
        F.avg(F.col("lenient").cast("double")).alias("avg_subsections_lenient"),
    )


def geo_distribution(spark: SparkSession, root: str) -> DataFrame:
    return metrics.geo_distribution(_links(spark, root), dimension=domain_dimension(spark, root))


def ad_ratio(spark: SparkSession, root: str) -> DataFrame:
    return metrics.ad_ratio(_links(spark, root), dimension=domain_dimension(spark, root))


def metrics_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics_summary(_featured_links(spark, root), dimension=domain_dimension(spark, root))


def crawl_metrics(spark: SparkSession, root: str, mode: str = "strict") -> DataFrame:
    return metrics.crawl_metrics(_featured_links(spark, root, mode), dimension=domain_dimension(spark, root))


def outbound_link_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.outbound_link_counts(_links(spark, root))


def inbound_link_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.inbound_link_counts(_links(spark, root))


def domain_degree(spark: SparkSession, root: str) -> DataFrame:
    return metrics.domain_degree(_links(spark, root))


def domain_profile(spark: SparkSession, root: str) -> DataFrame:
    return metrics.domain_profile(_featured_links(spark, root), domain_dimension(spark, root))


def top_domains(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_domains(_links(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_categories(_links(spark, root), dimension=domain_dimension(spark, root))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_countries(_links(spark, root), dimension=domain_dimension(spark, root))


def duplicate_link_audit(spark: SparkSession, root: str) -> DataFrame:
    return metrics.duplicate_link_audit(_links(spark, root))


# ---------------------------------------------------------------- link graph


def domain_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every label ranked by the links that reach it."""
    return graph.domain_rank(_links(spark, root).select("source_domain", "target_domain"))


def domain_link_share(spark: SparkSession, root: str) -> DataFrame:
    """The source label behind most links to each target label."""
    return graph.domain_link_share(_links(spark, root))


def backlink_changes(spark: SparkSession, root: str) -> DataFrame:
    """Backlinks gained and lost from one crawl month to the next."""
    return graph.backlink_changes(_links(spark, root))


# ---------------------------------------------------------------- WARC


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "warc_records")


def html_responses(spark: SparkSession, root: str) -> DataFrame:
    return warc.html_responses(_records(spark, root))


def records_per_segment(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    return warc.records_per_segment(warc.html_responses(_records(spark, root)), n)


def html_anchors(spark: SparkSession, root: str) -> DataFrame:
    return warc.html_anchors(warc.html_responses(_records(spark, root)))


def domain_label(spark: SparkSession, root: str) -> DataFrame:
    anchors = extract.absolute_links(html_anchors(spark, root))
    labelled = suffix_from_tables(spark, root).add_url_labels(anchors, "href", prefix="_h_")
    return labelled.select(
        "file",
        "record_seq",
        "anchor_pos",
        F.col("_h_host").alias("host"),
        F.col("_h_label").alias("label"),
        F.col("_h_registered_domain").alias("registered_domain"),
    )


def warc_external_links(spark: SparkSession, root: str) -> DataFrame:
    return extract.warc_external_links(html_anchors(spark, root), suffix_from_tables(spark, root))


def union_segments(spark: SparkSession, root: str) -> DataFrame:
    return extract.union_segments(external_links(spark, root), warc_external_links(spark, root))


def page_backlinks(spark: SparkSession, root: str) -> DataFrame:
    """The links to each single page, to find the most linked pages rather than sites."""
    return graph.page_backlinks(_links(spark, root))


# ---------------------------------------------------------------- sinks


def links_parquet(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "links_parquet")
    rows = featured_enriched_links(spark, root, "strict").drop("created_at")
    sinks.write_links_parquet(rows, out)
    return spark.read.parquet(out).select(
        "link_id", "source_domain", "target_domain", "source_url", "target_url", "crawl_date",
        "is_homepage", "subsection", "country", "category", "is_ad_based",
    )


def links_partitioned(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "links_partitioned")
    sinks.append_links_partitioned(_links(spark, root), out, ["target_domain"])
    return sinks.read_links(spark, out).select(*[f.name for f in sinks.LINKS_SCHEMA])


def links_read(spark: SparkSession, root: str) -> DataFrame:
    return links_partitioned(spark, root)


def links_bucketed(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "links_bucketed")
    sinks.write_links_bucketed(_links(spark, root), out)
    return spark.read.parquet(out).select("source_url", "target_url", "source_domain", "target_domain", "domain_bucket")


def links_monthly(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "links_monthly")
    sinks.write_links_monthly(_links(spark, root), out)
    back = spark.read.schema(
        "source_domain string, target_domain string, source_url string, target_url string, crawl_date date, month string"
    ).parquet(out)
    return back.select("month", "source_domain", "target_domain", "source_url", "target_url", "crawl_date")


def metrics_log(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "metrics_log")
    sinks.append_metrics_log(metrics_summary(spark, root), out)
    return spark.read.parquet(out)


def metrics_snapshot(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    out = run_folder(spark, "metrics_snapshot")
    sinks.save_metrics_snapshot(metrics_summary(spark, root), out, fmt)
    return sinks.read_metrics_snapshot(spark, out, fmt)


def metrics_read(spark: SparkSession, root: str) -> DataFrame:
    """The metrics document saved as Parquet and as CSV and read back; one row, since both hold the same values."""
    doc, out = materialize(metrics_summary(spark, root)), run_folder(spark, "metrics_read")
    saved = []
    for fmt in ("parquet", "csv"):
        sinks.save_metrics_snapshot(doc, f"{out}/{fmt}", fmt)
        saved.append(sinks.read_metrics_snapshot(spark, f"{out}/{fmt}", fmt))
    return saved[0].union(saved[1]).distinct()


def metrics_report(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "metrics_report")
    lines = reports.metrics_report(metrics_summary(spark, root))
    reports.write_report(lines, out)
    return lines


# ---------------------------------------------------------------- maintenance


def _metrics_table(spark: SparkSession, root: str) -> str:
    path = run_folder(spark, "domain_metrics")
    read_table(spark, root, "domain_metrics").select(*maintenance.METRIC_COLUMNS).write.partitionBy(
        "crawl_date"
    ).parquet(path)
    return path


def upsert_domain_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metrics table after the fresh counts were merged in and written."""
    return domain_metrics_refresh_job(spark, root)


def domain_metrics_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    path = _metrics_table(spark, root)
    return jobs.refresh_domain_metrics(spark, _links(spark, root), path)


def late_dates_refresh(spark: SparkSession, root: str, since: str = "2026-08-01 00:00:00") -> DataFrame:
    path = _metrics_table(spark, root)
    return jobs.refresh_domain_metrics(spark, _links(spark, root), path, since=since)


def orphan_links(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.orphan_links(_links(spark, root), read_table(spark, root, "site_registry")).select(
        "link_id", "source_domain"
    )


def checked_links_load(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "checked_links_load")
    return jobs.checked_links_load(spark, _links(spark, root), read_table(spark, root, "site_registry"), out)


def rerun_cleanup_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored links, told apart into those that stay and copies that later runs appended."""
    cleaned = jobs.rerun_cleanup_job(spark, _links(spark, root), run_folder(spark, "rerun_cleanup"))
    return cleaned.select("link_id", "outcome", *maintenance.DATED_LINK_COLUMNS, "created_at")


def site_registry_refresh(spark: SparkSession, root: str) -> DataFrame:
    path = run_folder(spark, "site_registry")
    read_table(spark, root, "site_registry").write.parquet(path)
    links = _links(spark, root)
    lk = Lookups.from_tables(spark, root)
    return jobs.refresh_site_registry(spark, links, lk, path).select(*maintenance.PROFILE_COLUMNS)


# ---------------------------------------------------------------- jobs


def _landed_wat_files(spark: SparkSession, root: str) -> list[str]:
    listed = jobs.listed_wat_files(read_table(spark, root, "crawl_manifest"))
    landed = listed.join(read_table(spark, root, "wat_lines").select("file").distinct(), "file", "left_semi")
    return [r["file"] for r in landed.orderBy("file_pos").collect()]


def wat_enriched_links_job(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "wat_enriched_links_job")
    return jobs.wat_enriched_links_job(
        spark, read_table(spark, root, "wat_lines"), read_table(spark, root, "crawl_manifest"),
        Lookups.from_tables(spark, root), out,
    )


def wat_crawl_metrics_job(spark: SparkSession, root: str, files: list[str] | None = None) -> DataFrame:
    out = run_folder(spark, "wat_crawl_metrics_job")
    chosen = files if files is not None else _landed_wat_files(spark, root)
    links, _ = jobs.wat_crawl_metrics_job(
        spark, read_table(spark, root, "wat_lines"), Lookups.from_tables(spark, root), chosen, out
    )
    return links


def segment_metrics_job(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    out = run_folder(spark, "segment_metrics_job")
    return jobs.segment_metrics_job(
        spark, read_table(spark, root, "wat_lines"), read_table(spark, root, "crawl_manifest"),
        Lookups.from_tables(spark, root), out, n,
    )


def warc_links_job(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "warc_links_job")
    return jobs.warc_links_job(spark, _records(spark, root), Lookups.from_tables(spark, root), out)


def content_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Each crawled site's category by the text of its pages."""
    return jobs.content_category_job(spark, _records(spark, root), Lookups.from_tables(spark, root), run_folder(spark, "content_category"))


def host_graph_job(spark: SparkSession, root: str) -> DataFrame:
    """The edges of the web graph of hosts."""
    return jobs.host_graph_job(spark, _links(spark, root), run_folder(spark, "host_graph"))


def anchor_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The anchor text index of the WAT files."""
    return jobs.anchor_text_job(spark, read_table(spark, root, "wat_lines"), suffix_from_tables(spark, root), run_folder(spark, "anchor_text"))


def recompute_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    links_path = run_folder(spark, "stored_links")
    # Stored by date: a folder per target label costs more than all the metrics once there are many labels.
    sinks.append_links_partitioned(_links(spark, root), links_path, ["crawl_date"])
    log = run_folder(spark, "metrics_log")
    return jobs.recompute_metrics_job(spark, links_path, Lookups.from_tables(spark, root), log)


def segment_collection_job(spark: SparkSession, root: str, collected_at: str = "2026-09-01 00:00:00") -> DataFrame:
    out = run_folder(spark, "segment_batch")
    jobs.segment_collection_job(read_table(spark, root, "crawl_manifest"), out, collected_at)
    return spark.read.schema("segments array<string>, total_segments int, collected_at timestamp").json(out)


def analytics_report_job(spark: SparkSession, root: str, first_date=None, last_date=None) -> DataFrame:
    out = run_folder(spark, "analytics_report")
    return jobs.analytics_report_job(_links(spark, root), Lookups.from_tables(spark, root), out, first_date, last_date)
