"""End-to-end jobs: WAT and WARC extraction to stored links, metrics documents and reports.

Each job writes its links first and computes its metrics from the written copy:
the metrics row is the completion marker, and reading the links back cuts the
lineage, so a lost executor re-reads finished files instead of re-parsing
archives. Output locations are arguments; the relational sink runs only when a
JDBC URL is given.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import urls
from linkloom.operators import anchors, content, enrich, extract, graph, maintenance, metrics
from linkloom.operators.labels import SuffixRules
from linkloom.session import materialize
from linkloom.sinks import files as sinks
from linkloom.sinks import jdbc as jdbc_sinks
from linkloom.sinks import report as reports
from linkloom.sources import manifest as listing
from linkloom.sources import warc, wat
from linkloom.tables import Lookups

ENRICHED_WAT_COLUMNS = [
    "file",
    "line_no",
    "link_pos",
    "source_url",
    "target_url",
    "source_domain",
    "target_domain",
    "is_homepage",
    "subsection",
    "country",
    "category",
    "is_ad_based",
]


@dataclass
class JdbcTarget:
    """Where relational sinks write; ``None`` in a job skips them."""

    url: str
    links_table: str = "external_links"
    metrics_table: str = "website_metrics"
    properties: dict = field(default_factory=dict)


def listed_wat_files(manifest: DataFrame) -> DataFrame:
    """Each WAT path of the listing once, with its first position: ``file, file_pos``."""
    kept = listing.kept_lines(manifest.filter(F.col("listing").endswith(listing.WAT_LISTING)))
    return kept.groupBy(F.col("path").alias("file")).agg(F.min("line_no").alias("file_pos"))


def choose_files(wat_lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """WAT lines of the chosen files (``chosen`` has ``file``), with each file's ``file_pos``."""
    return wat_lines.join(enrich.broadcast_checked(chosen), "file")


def parse_once(lines: DataFrame, suffix: SuffixRules, out: str, keys: tuple[str, ...] = ("href",)) -> DataFrame:
    """Parse WAT lines once into ``out``/entries, write the counts derived from it to ``out``/stats, and return the entries."""
    extract.wat_entries(lines, suffix, keys).write.mode("overwrite").parquet(f"{out}/entries")
    entries = lines.sparkSession.read.parquet(f"{out}/entries")
    extract.parse_stats(entries).write.mode("overwrite").parquet(f"{out}/stats")
    return entries


def raw_archives_job(
    spark: SparkSession,
    archives: str,
    manifest: DataFrame,
    suffix: SuffixRules,
    out: str,
    keys: tuple[str, ...] = ("href", "url"),
    skip_corrupt: bool = False,
) -> DataFrame:
    """Gzipped WAT files below the folder ``archives`` to external links with strict features.

    Takes the landed files that the WAT listing names; ``file`` is the path as listed.
    Link addresses stand under ``href`` or, as in recent crawls, ``url``. Writes
    ``out``/links and, with parse counts and error classes per file, ``out``/stats. A
    corrupt file fails the job; with ``skip_corrupt`` its lines before the damage are read.
    """
    below = F.substring_index("path", f"{urlparse(archives).path.rstrip('/')}/", -1)
    landed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(archives).select(below.alias("file"))
    files = [r["file"] for r in listed_wat_files(manifest).join(landed, "file").select("file").collect()]  # names, which Spark's driver lists anyway
    if files:
        reader = spark.read.option("ignoreCorruptFiles", str(skip_corrupt).lower())
        lines = wat.number_lines(wat.scan_lines(reader, [f"{archives.rstrip('/')}/{f}" for f in files], archives))
    else:
        lines = spark.createDataFrame([], "file string, line_no long, line string")
    links = extract.external_entries(parse_once(lines, suffix, out, keys))
    sinks.write_links_parquet(extract.link_features(links, "strict"), f"{out}/links")
    return spark.read.parquet(f"{out}/links")


def enrich_wat_links(links: DataFrame, lookups: Lookups) -> DataFrame:
    """Label each target label from its first link in (file_pos, line_no, link_pos) order and copy the labels."""
    order = F.struct(F.col("file_pos"), F.col("line_no"), F.col("link_pos"))
    dim = enrich.domain_dimension(links, lookups, order)
    return enrich.enrich_links(links, dim)


def wat_enriched_links_job(
    spark: SparkSession,
    wat_lines: DataFrame,
    manifest: DataFrame,
    lookups: Lookups,
    out: str,
    files: list[str] | None = None,
    jdbc: JdbcTarget | None = None,
) -> DataFrame:
    """WAT lines to enriched, strictly featured external links, the metrics document and every sink.

    Writes ``out``/stats, ``out``/links (replaced), ``out``/metrics_log (appended),
    ``out``/snapshot and ``out``/report, the metrics after the links. Returns the
    written links. A file named in ``files`` that has no lines fails the job.
    """
    if files is None:
        chosen = listed_wat_files(manifest)
    else:
        chosen = spark.createDataFrame([(f, i) for i, f in enumerate(files)], "file string, file_pos long")
    entries = parse_once(choose_files(wat_lines, chosen), lookups.suffix, out)
    if files is not None:
        missing = [r["file"] for r in chosen.join(entries, "file", "left_anti").collect()]
        if missing:
            raise FileNotFoundError(f"no lines for {missing}")
    links = extract.external_entries(entries).join(enrich.broadcast_checked(chosen), "file")
    featured = extract.link_features(links, "strict")
    enriched = enrich_wat_links(featured, lookups).select(*ENRICHED_WAT_COLUMNS)
    sinks.write_links_parquet(enriched, f"{out}/links")
    written = spark.read.parquet(f"{out}/links")
    if jdbc:
        jdbc_sinks.append_links_jdbc(written, jdbc.url, jdbc.links_table, "wide", jdbc.properties)
    doc = metrics.metrics_summary(written)
    sinks.save_metrics_snapshot(doc, f"{out}/snapshot")
    saved = sinks.read_metrics_snapshot(spark, f"{out}/snapshot")
    full = saved.select(
        *[F.coalesce(F.col(c), F.array().cast(metrics.RANKING)).alias(c) if c in sinks.RANKING_COLUMNS else F.col(c) for c in saved.columns]
    )
    reports.write_report(reports.metrics_report(full), f"{out}/report")
    row = sinks.append_metrics_log(full, f"{out}/metrics_log")
    if jdbc:
        jdbc_sinks.append_metrics_jdbc(row, jdbc.url, jdbc.metrics_table, jdbc.properties)
    return written


def wat_crawl_metrics_job(
    spark: SparkSession,
    wat_lines: DataFrame,
    lookups: Lookups,
    files: list[str],
    out: str,
    jdbc: JdbcTarget | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Given WAT files to enriched links appended to a target-partitioned dataset, plus ``crawl_metrics``.

    Files without readable lines are skipped and reported. Returns the links of the
    readable files and a ``(file, status)`` report.
    """
    chosen = spark.createDataFrame([(f, i) for i, f in enumerate(files)], "file string, file_pos long")
    entries = parse_once(choose_files(wat_lines, chosen), lookups.suffix, out)
    landed = entries.select("file").distinct()
    status = chosen.join(landed.withColumn("_ok", F.lit(True)), "file", "left").select(
        "file", F.when(F.col("_ok"), F.lit("read")).otherwise(F.lit("skipped")).alias("status")
    )
    status.write.mode("overwrite").parquet(f"{out}/file_status")
    links = extract.external_entries(entries).join(enrich.broadcast_checked(chosen), "file")
    enriched = enrich_wat_links(extract.link_features(links, "strict"), lookups).select(*ENRICHED_WAT_COLUMNS)
    run = f"{out}/run_links"
    sinks.write_links_parquet(enriched, run)
    written = spark.read.parquet(run)
    sinks.append_links_partitioned(written, f"{out}/links_by_target", ["target_domain"])
    if jdbc:
        jdbc_sinks.append_links_jdbc(written, jdbc.url, jdbc.links_table, "wide", jdbc.properties)
    row = sinks.append_metrics_log(metrics.crawl_metrics(written), f"{out}/metrics_log")
    if jdbc:
        jdbc_sinks.append_metrics_jdbc(row, jdbc.url, jdbc.metrics_table, jdbc.properties)
    return written, status


def segment_metrics_job(
    spark: SparkSession,
    wat_lines: DataFrame,
    manifest: DataFrame,
    lookups: Lookups,
    out: str,
    n: int | None = None,
    jdbc: JdbcTarget | None = None,
) -> DataFrame:
    """Each listed WAT segment to unlabelled lenient links and its own metrics row.

    Segments are processed independently in one pass: the per-segment metrics are
    one grouped aggregation by ``file``. A listed segment that has not landed gives
    no row and does not stop the others.
    """
    chosen = listed_wat_files(manifest)
    if n is not None:
        chosen = chosen.join(
            listing.first_segments(manifest, n).select(F.col("path").alias("file")).distinct(), "file", "left_semi"
        )
    entries = parse_once(choose_files(wat_lines, chosen), lookups.suffix, out)
    links = enrich.conform_links(extract.link_features(extract.external_entries(entries), "lenient"))
    run = f"{out}/run_links"
    sinks.write_links_parquet(links, run)
    written = spark.read.parquet(run)
    sinks.append_links_partitioned(written, f"{out}/links_by_target", ["target_domain"])
    if jdbc:
        jdbc_sinks.append_links_jdbc(written, jdbc.url, jdbc.links_table, "wide", jdbc.properties)
    landed = entries.select("file").distinct()
    per_file = metrics.crawl_metrics_by(written, "file")
    result = landed.join(per_file, "file", "left").select(
        "file",
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        F.coalesce("total_unique_domains", F.lit(0)).cast("long").alias("total_unique_domains"),
        F.coalesce("homepage_ratio", F.lit(0.0)).alias("homepage_ratio"),
        F.coalesce("avg_subsections_per_domain", F.lit(0.0)).alias("avg_subsections_per_domain"),
        F.coalesce("top_categories", F.array().cast(metrics.RANKING)).alias("top_categories"),
        F.coalesce("geographic_distribution", F.array().cast(metrics.RANKING)).alias("geographic_distribution"),
    )
    result.write.mode("overwrite").parquet(f"{out}/segment_metrics")
    saved = spark.read.parquet(f"{out}/segment_metrics")
    log = saved.select(
        F.lit("crawl_metrics").alias("metric_name"),
        F.to_json(F.struct(*[F.col(c) for c in saved.columns]), {"ignoreNullFields": "false"}).alias("metric_value"),
        F.current_timestamp().alias("created_at"),
    )
    log.write.mode("append").parquet(f"{out}/metrics_log")
    return saved


def warc_links_job(
    spark: SparkSession,
    records: DataFrame,
    lookups: Lookups,
    out: str,
    files: list[str] | None = None,
    n: int | None = None,
    jdbc: JdbcTarget | None = None,
) -> DataFrame:
    """HTML responses to four-column external links, stored in 100 source-label buckets (and over JDBC)."""
    if files is not None:
        records = records.filter(F.col("file").isin(files))
    responses = warc.records_per_segment(warc.html_responses(records), n)
    anchors = warc.html_anchors(responses)
    links = extract.warc_external_links(anchors, lookups.suffix).withColumn(
        "domain_bucket", urls.domain_bucket(F.col("source_domain"))
    )
    run = f"{out}/run_links"
    sinks.write_links_parquet(links, run)
    written = spark.read.parquet(run)
    sinks.write_links_bucketed(written, f"{out}/links_bucketed")
    if jdbc:
        jdbc_sinks.append_links_jdbc(written, jdbc.url, jdbc.links_table, "narrow", jdbc.properties)
    return written


def recompute_metrics_job(spark: SparkSession, links_path: str, lookups: Lookups, log_path: str) -> DataFrame:
    """Recompute the metrics document from a stored link dataset and append it to the metrics log."""
    links = sinks.read_links(spark, links_path)
    doc = metrics.metrics_summary(extract.link_features(links, "strict"), dimension=enrich.domain_dimension(links, lookups))
    sinks.save_metrics_snapshot(doc, f"{log_path}_snapshot")
    saved = sinks.read_metrics_snapshot(spark, f"{log_path}_snapshot")
    full = saved.select(
        *[F.coalesce(F.col(c), F.array().cast(metrics.RANKING)).alias(c) if c in sinks.RANKING_COLUMNS else F.col(c) for c in saved.columns]
    )
    sinks.append_metrics_log(full, log_path)
    return full


def refresh_domain_metrics(
    spark: SparkSession, links: DataFrame, metrics_path: str, since=None
) -> DataFrame:
    """Upsert daily link counts into the metrics table at ``metrics_path`` (partitioned by ``crawl_date``).

    With ``since`` only the dates touched by links stored since then are
    recomputed; only those date partitions are rewritten. The merged rows are
    staged before the table is replaced.
    """
    current = spark.read.parquet(metrics_path).select(*maintenance.METRIC_COLUMNS)
    if since is None:
        merged = maintenance.upsert_domain_metrics(current, links)
        sinks.replace_table(merged, spark, metrics_path, ["crawl_date"])
    else:
        dates = materialize(maintenance.touched_dates(links, since))
        affected = current.join(enrich.broadcast_checked(dates), "crawl_date", "left_semi")
        merged = maintenance.refresh_dates(affected, links, dates)
        sinks.replace_table(merged, spark, metrics_path, ["crawl_date"])
    return spark.read.parquet(metrics_path).select(*maintenance.METRIC_COLUMNS)


def checked_links_load(spark: SparkSession, links: DataFrame, registry: DataFrame, out: str) -> DataFrame:
    """Load links whose source label is registered into the dated links table; quarantine the rest with a reason."""
    checked = maintenance.checked_links(links, registry)
    sinks.write_links_parquet(checked, f"{out}/checked")
    saved = spark.read.parquet(f"{out}/checked")
    sinks.write_links_monthly(saved.filter(F.col("outcome") == "loaded"), f"{out}/links_monthly")
    saved.filter(F.col("outcome") == "quarantined").withColumn(
        "reason", F.lit("source label not in registry")
    ).write.mode("append").parquet(f"{out}/quarantine")
    return saved.select("link_id", "outcome", *maintenance.DATED_LINK_COLUMNS)


def rerun_cleanup_job(spark: SparkSession, links: DataFrame, out: str) -> DataFrame:
    """Write the stored links without the copies of later runs to ``out``/outcome=kept, and those copies to ``out``/outcome=removed.

    Each outcome is written on its own: one write of both would sort every task's rows by outcome in memory.
    """
    marked = maintenance.mark_rerun_copies(links)
    for outcome in ("kept", "removed"):
        marked.where(F.col("outcome") == outcome).drop("outcome").write.parquet(f"{out}/outcome={outcome}")
    return spark.read.parquet(out)


def content_category_job(spark: SparkSession, records: DataFrame, lookups: Lookups, out: str) -> DataFrame:
    """Categorise each crawled site by the text of its pages and write the result."""
    content.content_category(warc.html_responses(records), lookups.category_patterns, lookups.suffix).write.parquet(out)
    return spark.read.parquet(out)


def host_graph_job(spark: SparkSession, links: DataFrame, out: str) -> DataFrame:
    """Publish the links as a web graph of hosts: numbered hosts in ``out``/hosts, links among them in ``out``/edges."""
    pairs = materialize(graph.host_links(links))
    graph.host_nodes(pairs).write.parquet(f"{out}/hosts")
    graph.host_edges(pairs, spark.read.parquet(f"{out}/hosts")).write.parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def anchor_text_job(spark: SparkSession, wat_lines: DataFrame, suffix: SuffixRules, out: str) -> DataFrame:
    """Write the index of the words with which other sites link to each target."""
    anchors.anchor_index(anchors.link_texts(wat_lines, suffix)).write.parquet(out)
    return spark.read.parquet(out)


def refresh_site_registry(spark: SparkSession, links: DataFrame, lookups: Lookups, registry_path: str) -> DataFrame:
    """Upsert per-label profiles of the enriched, strictly featured links into the registry at ``registry_path``.

    Other columns of the registry (ids and times) stay with their domain.
    """
    registry = spark.read.parquet(registry_path)
    profiles = metrics.domain_profile(extract.link_features(links, "strict"), enrich.domain_dimension(links, lookups))
    merged = maintenance.merge_registry(registry, profiles)
    sinks.replace_table(maintenance.with_registry_keys(merged, registry), spark, registry_path)
    return spark.read.parquet(registry_path)


def segment_collection_job(manifest: DataFrame, out: str, collected_at, n: int = 3, base_url: str = listing.DEFAULT_BASE_URL) -> DataFrame:
    """Publish the day's batch of WAT segments as one JSON record where the processing job reads it."""
    batch = listing.segment_batch(listing.first_segments(manifest, n, listing.WAT_LISTING, base_url), collected_at)
    batch.coalesce(1).write.mode("overwrite").json(out)
    return batch


def analytics_report_job(
    links: DataFrame, lookups: Lookups, out: str, first_date=None, last_date=None
) -> DataFrame:
    """The metrics report over the stored links of a crawl-date range, written as a text file."""
    chosen = links
    if first_date is not None:
        chosen = chosen.filter(F.col("crawl_date") >= F.lit(first_date).cast("date"))
    if last_date is not None:
        chosen = chosen.filter(F.col("crawl_date") <= F.lit(last_date).cast("date"))
    doc = metrics.metrics_summary(extract.link_features(chosen, "strict"), dimension=enrich.domain_dimension(chosen, lookups))
    lines = reports.metrics_report(doc)
    reports.write_report(lines, out)
    return lines
