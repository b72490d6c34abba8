"""Link extraction: absolute and external links, link features, WAT parse statistics.

An *external* link is an absolute ``http(s)`` link whose target label is non-empty
and differs (case-sensitively) from the source label; ``a.com`` to ``a.org`` is
internal. The cheap scheme test runs before any suffix lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions import urls
from linkloom.operators.labels import SuffixRules
from linkloom.sources import wat

LINK_COLUMNS = ["file", "line_no", "link_pos", "source_url", "target_url", "source_domain", "target_domain"]


def absolute_links(links: DataFrame, href: str = "href") -> DataFrame:
    """Keep rows whose ``href`` starts with exactly ``http://`` or ``https://``; nothing is trimmed."""
    return links.filter(urls.is_absolute_http(F.col(href)))


def with_target_labels(links: DataFrame, suffix: SuffixRules, url: str = "target_url") -> DataFrame:
    """Add ``target_domain`` (the label of ``url``) and ``target_registered_domain``."""
    labelled = suffix.add_url_labels(links, url, prefix="_t_")
    return labelled.withColumnRenamed("_t_label", "target_domain").withColumnRenamed(
        "_t_registered_domain", "target_registered_domain"
    ).drop("_t_host", "_t_suffix")


def external_only(links: DataFrame) -> DataFrame:
    """Keep links whose target label is non-empty and not equal to the source label."""
    return links.filter(
        (F.col("target_domain") != "")
        & (F.col("target_domain") != F.coalesce(F.col("source_domain"), F.lit("")))
        & ~urls.has_unbalanced_brackets(F.col("target_url"))
    )


def external_links(wat_links: DataFrame, suffix: SuffixRules) -> DataFrame:
    """External links of WAT link rows: ``file, line_no, link_pos, source_url, target_url, source_domain, target_domain``."""
    absolute = absolute_links(wat_links).withColumnRenamed("href", "target_url")
    labelled = with_target_labels(absolute, suffix)
    return external_only(labelled).select(*LINK_COLUMNS)


def link_features(links: DataFrame, mode: str = "strict", url: str = "target_url") -> DataFrame:
    """Add ``is_homepage`` and ``subsection`` of ``url``, in the strict or lenient form."""
    return links.withColumns(
        {"is_homepage": urls.homepage_flag(F.col(url), mode), "subsection": urls.subsection(F.col(url), mode)}
    )


def wat_external_links(wat_lines: DataFrame, suffix: SuffixRules) -> DataFrame:
    """WAT lines straight to external links."""
    return external_links(wat.wat_links(wat_lines, suffix), suffix)


def wat_entries(wat_lines: DataFrame, suffix: SuffixRules, keys: tuple[str, ...] = ("href",)) -> DataFrame:
    """Every link entry of every line, and one row for a line without any.

    Columns: ``file, line_no, outcome, link_pos, source_url, target_url, source_domain,
    target_domain, link_error``. Links and parse counts both follow from these rows, so
    an archive needs to be parsed only once. ``target_url`` is set for absolute links; it
    is the first of an entry's members ``keys`` that is a non-empty string.
    """
    records = wat.classify_records(wat_lines, suffix)
    entries = records.select(
        "file", "line_no", "outcome", "source_url", "source_domain", F.posexplode_outer("links").alias("link_pos", "entry")
    ).withColumn("href", wat.address_of(F.col("entry"), keys))  # a column, so that it is read from the entry once
    href = F.col("href")
    absolute = href.isNotNull() & urls.is_absolute_http(href)
    link_error = F.col("entry").isNotNull() & (
        wat.link_entry_error(F.col("entry")) | (absolute & urls.has_unbalanced_brackets(href))
    )
    staged = entries.select(
        "file",
        "line_no",
        "outcome",
        F.col("link_pos").cast("int").alias("link_pos"),
        "source_url",
        "source_domain",
        F.when(absolute & ~urls.has_unbalanced_brackets(href), href).alias("target_url"),
        link_error.alias("link_error"),
    )
    return with_target_labels(staged, suffix).select("outcome", *LINK_COLUMNS, "link_error")


def _is_external() -> Column:
    return (
        F.col("target_url").isNotNull()
        & (F.col("target_domain") != "")
        & (F.col("target_domain") != F.coalesce(F.col("source_domain"), F.lit("")))
    )


def external_entries(entries: DataFrame) -> DataFrame:
    """The external links among ``wat_entries`` rows."""
    return entries.filter(_is_external()).select(*LINK_COLUMNS)


def parse_stats(entries: DataFrame) -> DataFrame:
    """Per-file counts of ``wat_entries`` rows; see ``wat_parse_stats``."""
    per_line = entries.groupBy("file", "line_no").agg(
        F.first("outcome").alias("outcome"),
        F.count_if(_is_external()).alias("links"),
        F.count_if(F.col("link_error")).alias("link_errors"),
    )
    return per_line.groupBy("file").agg(
        F.count(F.lit(1)).alias("records_processed"),
        F.count_if(F.col("links") > 0).alias("records_with_links"),
        F.sum("links").alias("links"),
        F.count_if(F.col("outcome") == "json_error").alias("json_errors"),
        F.count_if(F.col("outcome") == "domain_error").alias("domain_errors"),
        F.sum("link_errors").alias("link_errors"),
        F.count_if(F.col("outcome") == "other_error").alias("other_errors"),
    )


def wat_parse_stats(wat_lines: DataFrame, suffix: SuffixRules) -> DataFrame:
    """Per-file counts of lines, linked records, links and the four error classes.

    ``records_processed`` counts every line; ``json_errors`` lines that are not JSON;
    ``other_errors`` records with a broken structure or a null ``Links``;
    ``domain_errors`` records whose source label is empty; ``link_errors`` link
    entries that cannot be read (not an object, an ``href`` that is neither a string
    nor falsy, or an absolute ``href`` whose host has an unbalanced bracket).
    """
    return parse_stats(wat_entries(wat_lines, suffix))


def segment_link_counts(listed_files: DataFrame, links: DataFrame) -> DataFrame:
    """External links per listed file (0 when none) plus a total row whose ``file`` is NULL.

    ``listed_files`` has one column ``file``; landed files that are not listed are left out.
    """
    per_file = links.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    counted = listed_files.distinct().join(per_file, "file", "left").select(
        "file", F.coalesce(F.col("n"), F.lit(0)).alias("links")
    )
    return counted.rollup("file").agg(F.sum("links").cast("long").alias("links")).select("file", "links")


def warc_external_links(anchors: DataFrame, suffix: SuffixRules) -> DataFrame:
    """External links of HTML anchors; pages whose own label is empty are kept.

    ``anchors`` has ``file, record_seq, anchor_pos, source_url, href``. Returns
    ``file, record_seq, anchor_pos, source_url, target_url, source_domain, target_domain``.
    """
    absolute = absolute_links(anchors).withColumnRenamed("href", "target_url")
    labelled = with_target_labels(absolute, suffix)
    with_source = suffix.add_url_labels(labelled, "source_url", prefix="_s_").withColumn(
        "source_domain", F.col("_s_label")
    )
    kept = with_source.filter(
        (F.col("target_domain") != "")
        & (F.col("target_domain") != F.coalesce(F.col("source_domain"), F.lit("")))
    )
    return kept.select(
        "file", "record_seq", "anchor_pos", "source_url", "target_url", "source_domain", "target_domain"
    )


def union_segments(wat_links: DataFrame, warc_links: DataFrame) -> DataFrame:
    """UNION ALL of WAT and WARC external links with a ``format`` column and a common record key."""
    w = wat_links.select(
        F.lit("wat").alias("format"),
        "file",
        F.col("line_no").alias("rec"),
        F.col("link_pos").cast("int").alias("link_pos"),
        "source_url",
        "target_url",
        "source_domain",
        "target_domain",
    )
    h = warc_links.select(
        F.lit("warc").alias("format"),
        "file",
        F.col("record_seq").alias("rec"),
        F.col("anchor_pos").cast("int").alias("link_pos"),
        "source_url",
        "target_url",
        "source_domain",
        "target_domain",
    )
    return w.unionByName(h)
