"""Relational sinks: links in the wide or narrow layout, and the metrics log row.

Spark's JDBC writer creates the table when it is absent and appends in batches of
``batchsize`` rows per partition. Each partition commits on its own, so jobs
write the metrics row last, as a completion marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkloom.operators.enrich import conform_links

NARROW = ["source_url", "target_url", "source_domain", "target_domain"]
WIDE = ["source_url", "target_url", "target_domain", "is_homepage", "subsection", "country", "category", "is_ad_based"]


def links_layout(links: DataFrame, layout: str = "narrow") -> DataFrame:
    """The columns of one table layout; the wide one fills absent labels with NULL, NULL and false."""
    if layout == "narrow":
        return links.select(*NARROW)
    if layout == "wide":
        return conform_links(links).select(*WIDE)
    raise ValueError(f"layout must be 'narrow' or 'wide', not {layout!r}")


def append_links_jdbc(
    links: DataFrame,
    url: str,
    table: str,
    layout: str = "narrow",
    properties: dict | None = None,
    batchsize: int = 10_000,
    partitions: int | None = None,
) -> None:
    """Append links to ``table`` over JDBC, creating it when absent.

    ``partitions`` caps the number of concurrent connections.
    """
    out = links_layout(links, layout)
    if partitions:
        out = out.coalesce(partitions)
    props = {"batchsize": str(batchsize), **(properties or {})}
    out.write.mode("append").jdbc(url, table, properties=props)


def append_metrics_jdbc(row: DataFrame, url: str, table: str = "website_metrics", properties: dict | None = None) -> None:
    """Append the metrics log row (``metric_name, metric_value, created_at``) over JDBC."""
    row.coalesce(1).write.mode("append").jdbc(url, table, properties=properties or {})
