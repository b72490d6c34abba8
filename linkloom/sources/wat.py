"""WAT metadata lines: parse status, usable records and their link entries.

Input is a DataFrame ``(file, line_no, line)`` of decompressed WAT lines, as
``read_wat_files`` produces from gzipped WAT files or as stored in a table. Lines
are parsed once with ``try_parse_json`` into Spark's ``VARIANT`` type, so a bad
entry inside ``Links`` never hides its neighbours and the whole parse stays in
the JVM.

Line status:

* ``blank``: empty or white space only;
* ``not_json``: not one complete JSON value (WARC header lines, truncated records);
  a key repeated within an object keeps its last value;
* ``not_object``: JSON, but not an object;
* ``object``: a JSON object.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.operators.labels import SuffixRules

ENVELOPE = "$.Envelope"
PAYLOAD = "$.Envelope['Payload-Metadata']"
RESPONSE = "$.Envelope['Payload-Metadata']['HTTP-Response-Metadata']"
HTML_META = "$.Envelope['Payload-Metadata']['HTTP-Response-Metadata']['HTML-Metadata']"
LINKS = "$.Envelope['Payload-Metadata']['HTTP-Response-Metadata']['HTML-Metadata'].Links"
TARGET_URI = "$.Envelope['WARC-Header-Metadata']['WARC-Target-URI']"

# Put behind a line to see that nothing but one value stands before it.
_LINE_END = "end of the line"
# How any JSON value begins.
_JSON_START = r'^\s*(["{\[0-9-]|true|false|null)'


def read_wat_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read gzipped (or plain) WAT files into ``(file, line_no, line)``; see ``number_lines``."""
    return number_lines(scan_lines(spark.read, paths))


def listed_path(file: Column) -> Column:
    """The path that a listing gives a landed file: from ``crawl-data/`` on, or all of it where that is absent."""
    return F.regexp_replace(file, r"^.*/(?=crawl-data/)", "")


def scan_lines(reader, paths, root: str | None = None) -> DataFrame:
    """Text lines with the columns ``number_lines`` needs: ``file, _block, _id, line``.

    ``file`` is the path below ``root`` if given, else the path as a listing names it.
    """
    path = F.col("_metadata.file_path")
    return reader.text(paths).select(
        (F.substring_index(path, f"{urlparse(root).path.rstrip('/')}/", -1) if root else listed_path(path)).alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Give ``(file, _block, _id, line)`` rows their 0-based ``line_no`` within the file.

    ``_id`` comes from ``monotonically_increasing_id`` right after the scan, so it
    increases through each file split (``_block`` is the split's start offset).
    A small aggregate per split gives its first id and line count; the lines of
    the earlier splits of the same file give its offset. Splits of one file may
    land in any partition order, so this is exact for gzipped files (one split)
    and for plain files cut into many splits alike.
    """
    chunks = raw.groupBy("file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return raw.join(F.broadcast(offsets), ["file", "_block"]).select(
        "file", (F.col("_offset") + F.col("_id") - F.col("_first")).alias("line_no"), "line"
    )


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_variant_object(v: Column) -> Column:
    """True when a variant value is a JSON object."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def _absent_or_object(v: Column) -> Column:
    return v.isNull() | is_variant_object(v)


def line_status(line: Column, parsed: Column, complete: Column) -> Column:
    """Status of one line given its value and whether it is one complete JSON value."""
    return (
        F.when(line.rlike(r"^\s*$"), F.lit("blank"))
        .when(~F.coalesce(complete, F.lit(False)), F.lit("not_json"))
        .when(~is_variant_object(parsed), F.lit("not_object"))
        .otherwise(F.lit("object"))
    )


def _parsed(wat_lines: DataFrame) -> DataFrame:
    """Lines with their JSON value ``v`` and ``status``.

    A line is parsed as the first of two array elements; only if it is exactly one
    JSON value does the mark put after it come second and last. Most lines of a WAT file
    are WARC headers; the parser takes longer to refuse one than to parse a record, so
    lines that do not begin like JSON stay away from it.
    """
    # A key repeated in one object keeps its last value, as JSON readers commonly do.
    wat_lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    both = F.when(F.col("line").rlike(_JSON_START), F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit(f',"{_LINE_END}"]'))))
    p = wat_lines.select("file", "line_no", "line", F.try_variant_get(both, "$", "array<variant>").alias("_both"))
    complete = (F.size("_both") == 2) & (F.try_variant_get(F.get("_both", F.lit(1)), "$", "string") == _LINE_END)
    v = F.get("_both", F.lit(0))
    return p.select("file", "line_no", "line", v.alias("v"), line_status(F.col("line"), v, complete).alias("status"))


def wat_scan(wat_lines: DataFrame) -> DataFrame:
    """One row per line: ``file, line_no, status, target_uri`` (target URI of objects only)."""
    p = _parsed(wat_lines)
    uri = F.try_variant_get(F.col("v"), TARGET_URI, "variant")
    target = F.when(
        (F.col("status") == "object") & (_variant_type(uri) == "STRING"),
        F.variant_get(uri, "$", "string"),
    )
    return p.select("file", "line_no", "status", target.alias("target_uri"))


def classify_records(wat_lines: DataFrame, suffix: SuffixRules) -> DataFrame:
    """Every line with its parse outcome, the way link extraction walks a record.

    Columns: ``file, line_no, status, outcome, source_url, source_domain, links, odd_links``
    where ``outcome`` is one of ``blank``, ``json_error``, ``other_error``,
    ``no_uri`` (skipped silently), ``domain_error`` or ``ok``, and ``links`` is the
    ``Links`` array (NULL when absent) for ``ok`` records; ``odd_links`` marks a
    ``Links`` that is something else than an array.
    """
    p = _parsed(wat_lines)
    v = F.col("v")
    env = F.try_variant_get(v, ENVELOPE, "variant")
    payload = F.try_variant_get(v, PAYLOAD, "variant")
    response = F.try_variant_get(v, RESPONSE, "variant")
    html = F.try_variant_get(v, HTML_META, "variant")
    uri = F.try_variant_get(v, TARGET_URI, "variant")
    links = F.try_variant_get(v, LINKS, "variant")
    # Where the innermost part is an object, so are those around it, and no part needs to be copied to see that.
    structure_ok = F.try_variant_get(v, HTML_META, "struct<>").isNotNull() | (
        _absent_or_object(env)
        & _absent_or_object(payload)
        & _absent_or_object(response)
        & _absent_or_object(html)
    )
    uri_text = F.when(_variant_type(uri) == "STRING", F.variant_get(uri, "$", "string"))
    staged = p.select(
        "file",
        "line_no",
        "status",
        F.when(F.col("status") == "object", structure_ok).alias("_structure_ok"),
        F.when(F.col("status") == "object", uri_text).alias("source_url"),
        F.when(F.col("status") == "object", links).alias("_links"),
    )
    has_uri = F.coalesce(F.col("source_url"), F.lit("")) != ""
    labelled = suffix.add_url_labels(
        staged.withColumn("_label_url", F.when(F.col("_structure_ok") & has_uri, F.col("source_url"))),
        "_label_url",
        prefix="_src_",
    )
    links_array = F.try_variant_get(F.col("_links"), "$", "array<variant>")
    outcome = (
        F.when(F.col("status") == "blank", F.lit("blank"))
        .when(F.col("status") == "not_json", F.lit("json_error"))
        .when(F.col("status") == "not_object", F.lit("other_error"))
        .when(~F.col("_structure_ok"), F.lit("other_error"))
        .when(~has_uri, F.lit("no_uri"))
        .when(F.coalesce(F.col("_src_label"), F.lit("")) == "", F.lit("domain_error"))
        .when(_variant_type(F.col("_links")) == "VOID", F.lit("other_error"))
        .otherwise(F.lit("ok"))
    )
    return labelled.select(
        "file",
        "line_no",
        "status",
        outcome.alias("outcome"),
        "source_url",
        F.col("_src_label").alias("source_domain"),
        F.when(outcome == "ok", links_array).alias("links"),
        (F.col("_links").isNotNull() & links_array.isNull()).alias("odd_links"),
    )


def _usable(wat_lines: DataFrame, suffix: SuffixRules) -> DataFrame:
    # Only lines that open with '{' can be objects; filtering first keeps the
    # JSON parse off the header and blank lines.
    candidates = wat_lines.filter(F.col("line").rlike(r"^\s*\{"))
    return classify_records(candidates, suffix).filter(F.col("outcome") == "ok")


def wat_pages(wat_lines: DataFrame, suffix: SuffixRules) -> DataFrame:
    """Usable metadata records whose ``Links`` is absent or an array: ``file, line_no, source_url, source_domain, link_count``."""
    return _usable(wat_lines, suffix).filter(~F.col("odd_links")).select(
        "file",
        "line_no",
        "source_url",
        "source_domain",
        F.coalesce(F.size(F.col("links")), F.lit(0)).cast("int").alias("link_count"),
    )


def href_of(entry: Column, key: str = "href") -> Column:
    """The ``href`` member (or another) of a link entry when it is a string, else NULL."""
    h = F.try_variant_get(entry, f"$.{key}", "variant")
    return F.when(is_variant_object(entry) & (_variant_type(h) == "STRING"), F.variant_get(h, "$", "string"))


def address_of(entry: Column, keys: tuple[str, ...]) -> Column:
    """The first of the members ``keys`` of a link entry that is a non-empty string, else NULL."""
    return F.coalesce(*(F.nullif(href_of(entry, k), F.lit("")) for k in keys))


def link_entry_error(entry: Column) -> Column:
    """True for an entry that link extraction cannot read.

    That is an entry that is not an object, or whose ``href`` is neither a string
    nor a falsy value (null, false, 0, empty array or object).
    """
    h = F.try_variant_get(entry, "$.href", "variant")
    t = _variant_type(h)
    falsy = (
        h.isNull()
        | (t == "VOID")
        | ((t == "BOOLEAN") & ~F.try_variant_get(h, "$", "boolean"))
        | (t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL")) & (F.try_variant_get(h, "$", "double") == 0)
        | ((t.startswith("ARRAY")) & (F.size(F.try_variant_get(h, "$", "array<variant>")) == 0))
        | ((t == "OBJECT<>"))
    )
    return ~is_variant_object(entry) | ((t != "STRING") & ~falsy)


def wat_link_entries(wat_lines: DataFrame, suffix: SuffixRules) -> DataFrame:
    """Every ``Links`` element of usable records: ``file, line_no, link_pos, source_url, source_domain, entry``."""
    return _usable(wat_lines, suffix).select(
        "file", "line_no", "source_url", "source_domain", F.posexplode("links").alias("link_pos", "entry")
    )


def wat_links(wat_lines: DataFrame, suffix: SuffixRules) -> DataFrame:
    """One row per link entry that is an object with a non-empty string ``href``.

    Columns: ``file, line_no, link_pos, source_url, source_domain, href``.
    """
    entries = wat_link_entries(wat_lines, suffix).withColumn("href", href_of(F.col("entry")))
    return entries.filter(F.col("href").isNotNull() & (F.col("href") != "")).select(
        "file", "line_no", F.col("link_pos").cast("int").alias("link_pos"), "source_url", "source_domain", "href"
    )
