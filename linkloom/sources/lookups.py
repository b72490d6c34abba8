"""Lookup files: public-suffix rules, the ad-serving list, category patterns.

Each lookup arrives as a DataFrame of ``(line_no, line)``: the lines of a small
configuration file. ``lines_from_text_file`` builds that frame from a file on any
Hadoop-compatible store. The files are fixed-size configuration, so joining their
lines into one document is a bounded, one-row aggregation.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ad-serving registered domains used when no readable ad list is supplied.
DEFAULT_AD_DOMAINS = [
    "doubleclick.net",
    "googleadservices.com",
    "adnxs.com",
    "advertising.com",
    "adsrvr.org",
    "adroll.com",
    "adform.net",
    "adtechus.com",
    "adcolony.com",
]

# Marker comments that open and close the two sections of a public-suffix file.
ICANN_BEGIN = "===BEGIN ICANN DOMAINS==="
ICANN_END = "===END ICANN DOMAINS==="
PRIVATE_BEGIN = "===BEGIN PRIVATE DOMAINS==="
PRIVATE_END = "===END PRIVATE DOMAINS==="


def lines_from_text_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a small text file into ``(line_no, line)`` rows, ``line_no`` counting from 1."""
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def document_text(lines: DataFrame) -> Column:
    """Aggregate expression: the lines joined with newlines in ``line_no`` order."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col("line_no"), F.col("line"))))
    return F.array_join(F.transform(ordered, lambda x: x["line"]), "\n")


def suffix_rules_scan(lines: DataFrame) -> DataFrame:
    """Typed public-suffix rules: ``line_no, section, kind, rule, labels``.

    Lines are trimmed; blank lines and ``//`` comments give no rule. ``section`` is
    ``icann`` or ``private`` from the marker comments around the rule; ``kind`` is
    ``exception`` (leading '!'), ``wildcard`` (leading '*.') or ``normal``; ``rule``
    is lower-cased without the '!'; ``labels`` counts its dot-separated labels.
    """
    t = lines.select("line_no", F.trim(F.col("line")).alias("t"))
    markers = t.filter(F.col("t").startswith("//")).select(
        "line_no",
        F.when(F.col("t").contains(ICANN_BEGIN), "icann_begin")
        .when(F.col("t").contains(ICANN_END), "icann_end")
        .when(F.col("t").contains(PRIVATE_BEGIN), "private_begin")
        .when(F.col("t").contains(PRIVATE_END), "private_end")
        .alias("marker"),
    ).filter(F.col("marker").isNotNull())
    # One row per section with its marker line numbers: at most two rows.
    sections = markers.groupBy(F.split_part(F.col("marker"), F.lit("_"), F.lit(1)).alias("section")).agg(
        F.min(F.when(F.col("marker").endswith("_begin"), F.col("line_no"))).alias("begin_no"),
        F.max(F.when(F.col("marker").endswith("_end"), F.col("line_no"))).alias("end_no"),
    )
    rules = t.filter((F.col("t") != "") & ~F.col("t").startswith("//"))
    joined = rules.join(
        F.broadcast(sections),
        (rules["line_no"] > sections["begin_no"])
        & (rules["line_no"] < F.coalesce(sections["end_no"], F.lit(2**62))),
        "left",
    )
    rule = F.lower(F.regexp_replace(F.col("t"), r"^!", ""))
    return joined.select(
        rules["line_no"],
        F.col("section"),
        F.when(F.col("t").startswith("!"), "exception")
        .when(F.col("t").startswith("*."), "wildcard")
        .otherwise("normal")
        .alias("kind"),
        rule.alias("rule"),
        F.size(F.split(rule, r"\.")).alias("labels"),
    )


def ad_domains_scan(lines: DataFrame, default: list[str] | None = None) -> DataFrame:
    """Distinct string elements of the JSON array in the file, exactly as written.

    When the text is not a JSON array the built-in default list is used instead.
    """
    default = DEFAULT_AD_DOMAINS if default is None else default
    doc = lines.agg(document_text(lines).alias("doc"))
    parsed = F.try_variant_get(F.try_parse_json(F.col("doc")), "$", "array<variant>")
    fallback = F.try_variant_get(F.parse_json(F.lit(json.dumps(default))), "$", "array<variant>")
    elements = doc.select(F.explode(F.coalesce(parsed, fallback)).alias("e"))
    strings = elements.filter(F.schema_of_variant(F.col("e")) == "STRING").select(
        F.variant_get(F.col("e"), "$", "string").alias("domain")
    )
    return strings.distinct()


def category_patterns_scan(lines: DataFrame) -> DataFrame:
    """Ordered pattern rules ``priority, pattern, category``; priority is the 1-based member position.

    An unreadable or non-object document gives no rows.
    """
    doc = lines.agg(document_text(lines).alias("doc"))
    members = F.from_json(F.col("doc"), "map<string,string>")
    return doc.select(F.posexplode(members).alias("pos", "pattern", "category")).select(
        (F.col("pos") + 1).cast("int").alias("priority"), "pattern", "category"
    )
