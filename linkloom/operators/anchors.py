"""The words with which other sites link to each target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators import extract
from linkloom.operators.labels import SuffixRules
from linkloom.sources import wat


def plain_text(text: Column) -> Column:
    """Link text in lower case, each run of white space (no-break spaces too) as one space, none at either end."""
    return F.lower(F.trim(F.regexp_replace(text, "[ \\t\\r\\n\u00a0]+", " ")))


def link_texts(wat_lines: DataFrame, suffix: SuffixRules) -> DataFrame:
    """External links of WAT lines with ``anchor_text``; it is empty for a link whose ``text`` is absent or no string."""
    text = F.coalesce(wat.href_of(F.col("entry"), "text"), F.lit(""))
    entries = wat.wat_link_entries(wat_lines, suffix).select(
        "source_url", "source_domain", wat.href_of(F.col("entry")).alias("target_url"), plain_text(text).alias("anchor_text")
    )
    absolute = extract.absolute_links(entries, "target_url")
    return extract.external_only(extract.with_target_labels(absolute, suffix)).drop("target_registered_domain")


def anchor_index(links: DataFrame) -> DataFrame:
    """Per target label and text: the links, and the distinct pages and labels they come from.

    Distinct sources are found before they are counted per text, so that links without
    text to a popular target are spread over tasks.
    """
    return links.groupBy("target_domain", "anchor_text").agg(
        F.count("*").alias("links"),
        F.count_distinct("source_url").alias("source_pages"),
        F.count_distinct("source_domain").alias("source_domains"),
    )
