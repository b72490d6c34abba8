"""Domain enrichment: ad flag, category, country, the label dimension and its join onto links.

Every target label is labelled once, from its first URL, and the labels are
copied onto all its links with one equi-join. Lookups run on distinct domains,
never per link. Lookup tables that are fixed-size configuration are broadcast
after a row-count check; larger ones are joined the way Spark plans them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions import urls
from linkloom.operators.labels import SuffixRules
from linkloom.session import materialize

# Row limit under which a lookup or dimension side is broadcast explicitly.
BROADCAST_MAX_ROWS = 1_000_000

ENRICH_COLUMNS = ["country", "category", "is_ad_based"]


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    Beyond the limit the join is left to Spark's planner, which uses a shuffle join
    (and adaptive execution still broadcasts when runtime sizes allow).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def domain_samples(links: DataFrame, order: Column | None = None) -> DataFrame:
    """One row per ``target_domain``: the ``target_url`` first in ``order`` (default ``link_id``) and the link count.

    Partial aggregation on each side of the shuffle keeps a hot label cheap.
    """
    order = F.col("link_id") if order is None else order
    return links.groupBy("target_domain").agg(
        F.min_by(F.col("target_url"), order).alias("sample_url"), F.count(F.lit(1)).alias("link_count")
    )


def registered_domains(links: DataFrame, suffix: SuffixRules, url: str = "target_url") -> DataFrame:
    """Distinct non-NULL registered domains of the hosts of ``url``."""
    labelled = suffix.add_url_labels(links.select(url), url, prefix="_r_")
    return (
        labelled.select(F.col("_r_registered_domain").alias("registered_domain"))
        .filter(F.col("registered_domain").isNotNull())
        .distinct()
    )


def ad_flag(df: DataFrame, ad_domains: DataFrame, domain: str = "registered_domain") -> DataFrame:
    """Add ``is_ad_based``: ``domain`` equals an entry of the ad list (exact, case-sensitive); never NULL."""
    ads = broadcast_checked(ad_domains.select(F.col("domain").alias("_ad")).distinct())
    joined = df.join(ads, df[domain] == ads["_ad"], "left")
    return joined.withColumn("is_ad_based", F.col("_ad").isNotNull()).drop("_ad")


def pattern_category(domains: DataFrame, patterns: DataFrame, domain: str = "registered_domain", into: str = "category") -> DataFrame:
    """Add ``into``: the category of the first pattern, in file order, that is a substring of ``domain``.

    The ordered pattern list, of any length, is one value that is computed once.
    """
    rows = patterns.filter(F.col("pattern").isNotNull()).agg(F.sort_array(F.collect_list(F.struct("priority", "pattern", "category"))))
    listed = domains.withColumn("_patterns", rows.scalar())
    first = F.get(F.filter("_patterns", lambda p: F.instr(F.col(domain), p["pattern"]) > 0), F.lit(0))["category"]
    return listed.withColumn(into, first).drop("_patterns")


def rule_category(domains: DataFrame, domain: str = "registered_domain") -> DataFrame:
    """Add ``category`` from the fixed ending and keyword rules."""
    return domains.withColumn("category", urls.rule_category(F.col(domain)))


def directory_answers(directory: DataFrame) -> DataFrame:
    """Directory rows reduced to one non-empty answer per domain."""
    return directory.groupBy("domain").agg(F.max(F.nullif(F.col("category"), F.lit(""))).alias("dir_category"))


def domain_category(domains: DataFrame, directory: DataFrame, patterns, domain: str = "registered_domain") -> DataFrame:
    """Add ``category`` and ``source``: the directory answer, else the first pattern, else the fixed rules."""
    answers = directory_answers(directory)
    joined = domains.join(answers, domains[domain] == answers["domain"], "left").drop(answers["domain"])
    joined = pattern_category(joined, patterns, domain, "_pattern_category")
    pattern = F.col("_pattern_category")
    rule = urls.rule_category(F.col(domain))
    return joined.select(
        *domains.columns,
        F.coalesce(F.col("dir_category"), pattern, rule).alias("category"),
        F.when(F.col("dir_category").isNotNull(), F.lit("directory"))
        .when(pattern.isNotNull(), F.lit("pattern"))
        .when(rule.isNotNull(), F.lit("rule"))
        .alias("source"),
    )


def ip_block_bins(ip_blocks: DataFrame, bin_bits: int = 16) -> DataFrame:
    """Address blocks exploded to the ``/(32 - bin_bits)`` bins they touch, for an equi-join on the bin."""
    return ip_blocks.select(
        "ip_start",
        "ip_end",
        "country",
        F.explode(
            F.sequence(F.shiftright(F.col("ip_start"), bin_bits), F.shiftright(F.col("ip_end"), bin_bits))
        ).alias("bin"),
    )


def domain_country(
    domains: DataFrame, dns_answers: DataFrame, ip_blocks: DataFrame, domain: str = "registered_domain"
) -> DataFrame:
    """Add ``ip`` and ``country``: the narrowest address block that holds the domain's IPv4 address.

    An IPv4 literal is its own address; other domains use the DNS answer. Ties go to
    the smallest ``ip_start``, then the smallest country. The range join is an
    equi-join on the /16 bin plus a ``between`` filter, so it never compares every
    domain with every block.
    """
    dns = dns_answers.select(F.col("domain").alias("_dns_domain"), F.col("ip").alias("_dns_ip"))
    with_ip = domains.join(dns, domains[domain] == dns["_dns_domain"], "left").select(
        *domains.columns,
        F.when(urls.is_ipv4(F.col(domain)), F.col(domain)).otherwise(F.col("_dns_ip")).alias("ip"),
    )
    addressed = with_ip.withColumn("_ipv", urls.ipv4_to_long(F.col("ip")))
    bins = ip_block_bins(ip_blocks)
    cand = addressed.filter(F.col("_ipv").isNotNull()).select(
        F.col(domain).alias("_d"), "_ipv", F.shiftright(F.col("_ipv"), 16).alias("bin")
    )
    hits = cand.join(bins, "bin").filter(F.col("_ipv").between(F.col("ip_start"), F.col("ip_end")))
    best = hits.groupBy("_d").agg(
        F.min_by(
            F.col("country"),
            F.struct((F.col("ip_end") - F.col("ip_start")).alias("w"), F.col("ip_start"), F.col("country")),
        ).alias("country")
    )
    out = addressed.join(best, addressed[domain] == best["_d"], "left")
    return out.select(*domains.columns, "ip", "country")


def label_registered_domains(
    domains: DataFrame, lookups, domain: str = "registered_domain"
) -> DataFrame:
    """Country, category and ad flag of each registered domain in ``domains`` (one column)."""
    d = domains.select(domain).filter(F.col(domain).isNotNull()).distinct()
    with_country = domain_country(d, lookups.dns_answers, lookups.ip_blocks, domain).drop("ip")
    with_category = domain_category(with_country, lookups.company_directory, lookups.category_patterns, domain)
    return ad_flag(with_category.drop("source"), lookups.ad_domains, domain)


def domain_dimension(
    links: DataFrame, lookups, order: Column | None = None, match_on: str = "registered"
) -> DataFrame:
    """One row per target label: ``target_domain, sample_url, registered_domain, country, category, is_ad_based``.

    The labels of a target label come from its first URL (``order``, default ``link_id``).
    Lookups match on the lower-case registered domain of that URL; with
    ``match_on='label'`` they match on the bare target label instead, so lists of
    registered domains, the ending rules and DNS answers find nothing for it.
    """
    if match_on not in ("registered", "label"):
        raise ValueError(f"match_on must be 'registered' or 'label', not {match_on!r}")
    samples = domain_samples(links, order).drop("link_count")
    # One row per target label, read by both sides of the final join: computed once.
    with_reg = materialize(
        lookups.suffix.add_url_labels(samples, "sample_url", prefix="_s_").select(
            "target_domain", "sample_url", F.col("_s_registered_domain").alias("registered_domain")
        )
    )
    key = "registered_domain" if match_on == "registered" else "target_domain"
    labels = label_registered_domains(with_reg.select(F.col(key).alias("_key")), lookups, "_key")
    dim = with_reg.join(labels, with_reg[key] == labels["_key"], "left").drop("_key")
    return dim.select(
        "target_domain",
        "sample_url",
        "registered_domain",
        "country",
        "category",
        F.coalesce(F.col("is_ad_based"), F.lit(False)).alias("is_ad_based"),
    )


def enrich_links(links: DataFrame, dimension: DataFrame) -> DataFrame:
    """Copy ``country, category, is_ad_based`` of each target label onto all its links.

    Broadcasts the dimension when its row count is small; otherwise a shuffle join
    whose hot labels adaptive execution splits (skew join).
    """
    dim = broadcast_checked(materialize(dimension.select("target_domain", *ENRICH_COLUMNS)))
    base = links.drop(*[c for c in ENRICH_COLUMNS if c in links.columns])
    out = base.join(dim, "target_domain", "left")
    return out.select(
        *base.columns, "country", "category", F.coalesce(F.col("is_ad_based"), F.lit(False)).alias("is_ad_based")
    )


def conform_links(df: DataFrame, metric_placeholders: bool = False) -> DataFrame:
    """Add the enrichment columns a link frame lacks: NULL country and category, false ad flag.

    With ``metric_placeholders`` also fill absent ``target_domain``, ``is_homepage``
    and ``subsection`` with 'example.org', true and 'main'.
    """
    fills: dict[str, Column] = {}
    if "country" not in df.columns:
        fills["country"] = F.lit(None).cast("string")
    if "category" not in df.columns:
        fills["category"] = F.lit(None).cast("string")
    if "is_ad_based" not in df.columns:
        fills["is_ad_based"] = F.lit(False)
    if metric_placeholders:
        if "target_domain" not in df.columns:
            fills["target_domain"] = F.lit("example.org")
        if "is_homepage" not in df.columns:
            fills["is_homepage"] = F.lit(True)
        if "subsection" not in df.columns:
            fills["subsection"] = F.lit("main")
    return df.withColumns(fills) if fills else df
