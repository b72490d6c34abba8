"""The metrics report as ordered text lines, and its text file.

The lines are built from the one-row metrics document with array expressions and
exploded once, so the report never passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _line(section: str, text: Column) -> Column:
    return F.struct(F.lit(section).alias("section"), text.alias("line"))


def _fixed(section: str, *texts: str) -> Column:
    return F.array(*[_line(section, F.lit(t)) for t in texts])


def _ranking_lines(section: str, ranking: str) -> Column:
    return F.transform(
        F.coalesce(F.col(ranking), F.array()),
        lambda x: _line(section, F.format_string("- %s: %d links", x["key"], x["link_count"])),
    )


def _optional(cond: Column, lines: Column) -> Column:
    return F.when(cond, lines).otherwise(F.array().cast(lines_type()))


def lines_type() -> str:
    return "array<struct<section:string,line:string>>"


def metrics_report(doc: DataFrame) -> DataFrame:
    """Report lines ``section, line_no, line`` for a metrics document row.

    Basics, top domains, then categories and countries when present, then the ad
    ratio when known. Counts are link counts; missing numbers print as 0 or 0.00.
    """
    has_categories = F.coalesce(F.size(F.col("top_categories")), F.lit(0)) > 0
    has_countries = F.coalesce(F.size(F.col("geographic_distribution")), F.lit(0)) > 0
    ratio = F.format_string("%.2f%%", F.coalesce(F.col("homepage_ratio"), F.lit(0.0)) * 100)
    avg = F.format_string("%.2f", F.coalesce(F.col("avg_subsections_per_domain"), F.lit(0.0)))
    lines = F.concat(
        _fixed("header", "Crawl Metrics Report", "=" * 25, ""),
        F.array(
            _line("basic", F.lit("Basic Metrics:")),
            _line("basic", F.format_string("- Total unique domains: %d", F.coalesce(F.col("total_unique_domains"), F.lit(0)))),
            _line("basic", F.concat(F.lit("- Homepage ratio: "), ratio)),
            _line("basic", F.concat(F.lit("- Average subsections per domain: "), avg)),
            _line("basic", F.lit("")),
        ),
        _fixed("top_domains", "Top Domains:"),
        _ranking_lines("top_domains", "top_domains"),
        _fixed("top_domains", ""),
        _optional(
            has_categories,
            F.concat(
                _fixed("top_categories", "Top Categories:"),
                _ranking_lines("top_categories", "top_categories"),
                _fixed("top_categories", ""),
            ),
        ),
        _optional(
            has_countries,
            F.concat(
                _fixed("geographic_distribution", "Geographic Distribution:"),
                _ranking_lines("geographic_distribution", "geographic_distribution"),
                _fixed("geographic_distribution", ""),
            ),
        ),
        _optional(
            F.col("ad_based_ratio").isNotNull(),
            F.array(
                _line("ad_ratio", F.concat(F.lit("Ad-based domains ratio: "), F.format_string("%.2f%%", F.col("ad_based_ratio") * 100)))
            ),
        ),
    )
    return doc.select(F.posexplode(lines).alias("pos", "l")).select(
        F.col("l.section").alias("section"), (F.col("pos") + 1).cast("int").alias("line_no"), F.col("l.line").alias("line")
    )


def write_report(lines: DataFrame, path: str) -> None:
    """Write the report lines as one text file in line order (a report is a few dozen lines)."""
    lines.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(path)
