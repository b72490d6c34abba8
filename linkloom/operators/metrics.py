"""Link metrics: counts, ratios, rankings, per-domain profiles and daily degree counts.

The metrics documents read the link table once: ``link_rollup`` aggregates links
to one row per (target label, country, category, subsection) with partial
aggregation before the shuffle, and every figure of the document is derived from
that much smaller frame. Where a ``dimension`` (one row per target label, with its
country, category and ad flag) is given, links are counted per target label first
and only the counts are labelled, so the link table itself is never joined. The parts are combined by a union and one global
aggregate, so no join between one-row frames is needed.

Rankings are arrays of ``struct<key string, link_count bigint>`` ordered by count
descending, then key ascending; the cut at ``k`` follows that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.session import materialize

RANKING = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("link_count", T.LongType())])
)

SUMMARY_COLUMNS = [
    "total_unique_domains",
    "homepage_ratio",
    "avg_subsections_per_domain",
    "top_domains",
    "top_categories",
    "geographic_distribution",
    "ad_based_ratio",
]
CRAWL_COLUMNS = [
    "total_unique_domains",
    "homepage_ratio",
    "avg_subsections_per_domain",
    "top_categories",
    "geographic_distribution",
]


def _rate(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def unique_domains(links: DataFrame) -> DataFrame:
    """``total_unique_domains``: exact count of distinct ``target_domain`` values."""
    return links.agg(F.count_distinct("target_domain").alias("total_unique_domains"))


def homepage_ratio(links: DataFrame, flag: str = "is_homepage") -> DataFrame:
    """``homepage_links, links, homepage_ratio`` (0 to 1) and ``homepage_pct`` (0 to 100); NULL ratios on empty input."""
    return links.agg(
        F.count_if(F.col(flag)).alias("homepage_links"), F.count(F.lit(1)).alias("links")
    ).select(
        "homepage_links",
        "links",
        _rate(F.col("homepage_links"), F.col("links")).alias("homepage_ratio"),
        (_rate(F.col("homepage_links"), F.col("links")) * 100).alias("homepage_pct"),
    )


def subsections_per_domain(links: DataFrame, subsection: str = "subsection") -> DataFrame:
    """Distinct non-NULL subsection count per ``target_domain``; de-duplicates before the per-domain count."""
    pairs = links.select("target_domain", subsection).distinct()
    return pairs.groupBy("target_domain").agg(F.count(subsection).alias("subsections"))


def avg_subsections(links: DataFrame, subsection: str = "subsection") -> DataFrame:
    """Mean over target labels of their distinct subsection count; a label with only NULLs counts 0."""
    return subsections_per_domain(links, subsection).agg(
        F.avg(F.col("subsections").cast("double")).alias("avg_subsections")
    )


def with_labels(counts: DataFrame, dimension: DataFrame) -> DataFrame:
    """``counts`` per ``target_domain`` with ``country, category, is_ad_based`` of the label; the flag is false where unknown."""
    labels = dimension.select("target_domain", "country", "category", "is_ad_based")
    return counts.join(labels, "target_domain", "left").withColumn("is_ad_based", F.coalesce("is_ad_based", F.lit(False)))


def counts_by(links: DataFrame, key: str, dimension: DataFrame | None = None) -> DataFrame:
    """Link count per non-NULL ``key`` value, as ``(key, link_count)``; with ``dimension``, ``key`` is one of its columns."""
    counted = F.count(F.lit(1)).alias("link_count")
    if dimension is None:
        return links.filter(F.col(key).isNotNull()).groupBy(key).agg(counted)
    labelled = with_labels(links.groupBy("target_domain").agg(counted), dimension)
    return labelled.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum("link_count").alias("link_count"))


def top_k(counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """First ``k`` rows by ``link_count`` descending then ``key`` ascending, with a 1-based ``rank``.

    The limit runs as a distributed top-k; the rank is numbered over those ``k`` rows only.
    """
    top = counts.orderBy(F.col("link_count").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("link_count").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "link_count")


def top_domains(links: DataFrame, k: int = 10) -> DataFrame:
    return top_k(counts_by(links, "target_domain"), "target_domain", k)


def top_categories(links: DataFrame, k: int = 10, dimension: DataFrame | None = None) -> DataFrame:
    return top_k(counts_by(links, "category", dimension), "category", k)


def top_countries(links: DataFrame, k: int = 10, dimension: DataFrame | None = None) -> DataFrame:
    return top_k(counts_by(links, "country", dimension), "country", k)


def geo_distribution(links: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """Link count for every non-NULL country."""
    return counts_by(links, "country", dimension)


def ad_ratio(links: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """``ad_links, flagged_links, ad_based_ratio`` over rows whose ad flag is not NULL."""
    counts = counts_by(links, "is_ad_based", dimension)
    return counts.agg(
        F.coalesce(F.sum(F.when(F.col("is_ad_based"), F.col("link_count"))), F.lit(0)).alias("ad_links"),
        F.coalesce(F.sum("link_count"), F.lit(0)).alias("flagged_links"),
    ).withColumn("ad_based_ratio", _rate(F.col("ad_links"), F.col("flagged_links")))


def link_rollup(links: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """Links aggregated per (target_domain, country, category, subsection) with the counts the documents need."""
    if dimension is not None:
        counts = links.groupBy("target_domain", "subsection").agg(
            F.count(F.lit(1)).alias("links"), F.count_if(F.col("is_homepage")).alias("homepage_links")
        )
        ads = F.when(F.col("is_ad_based"), F.col("links")).otherwise(F.lit(0))
        return with_labels(counts, dimension).select(
            "target_domain", "country", "category", "subsection", "links", "homepage_links", ads.alias("ad_links"), F.col("links").alias("flagged_links")
        )
    cols = {c: (F.col(c) if c in links.columns else F.lit(None).cast(t)) for c, t in
            [("country", "string"), ("category", "string"), ("subsection", "string"),
             ("is_ad_based", "boolean"), ("is_homepage", "boolean")]}
    return (
        links.select("target_domain", *[v.alias(k) for k, v in cols.items()])
        .groupBy("target_domain", "country", "category", "subsection")
        .agg(
            F.count(F.lit(1)).alias("links"),
            F.count_if(F.col("is_homepage")).alias("homepage_links"),
            F.count_if(F.col("is_ad_based")).alias("ad_links"),
            F.count("is_ad_based").alias("flagged_links"),
        )
    )


def _ranking(rollup: DataFrame, key: str, k: int | None) -> DataFrame:
    counts = rollup.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum("links").alias("link_count"))
    if k is not None:
        counts = counts.orderBy(F.col("link_count").desc(), F.col(key).asc()).limit(k)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("link_count")).alias("n"), F.col(key).alias("key"))))
    return counts.agg(
        F.transform(ordered, lambda x: F.struct(x["key"].alias("key"), (-x["n"]).alias("link_count"))).alias(key)
    )


def _combine(parts: dict[str, tuple[DataFrame, str]], columns: list[str], types: dict[str, T.DataType]) -> DataFrame:
    """Union one-row parts, each carrying some fields, and keep each field's single non-NULL value."""
    frames = []
    for df, fields in parts.values():
        names = fields.split(",")
        frames.append(
            df.select(
                *[
                    (F.col(c) if c in names else F.lit(None)).cast(types[c]).alias(c)
                    for c in columns
                ]
            )
        )
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f)
    return u.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def metrics_summary(links: DataFrame, k: int = 10, dimension: DataFrame | None = None) -> DataFrame:
    """The one-row metrics document of the batch job.

    ``total_unique_domains``, ``homepage_ratio`` (0 to 1), ``avg_subsections_per_domain``,
    ``top_domains`` (top ``k``), ``top_categories`` (top ``k``, empty when none),
    ``geographic_distribution`` (every country, empty when none) and
    ``ad_based_ratio`` (NULL when every flag is NULL).
    """
    r = materialize(link_rollup(links, dimension))
    basics = r.agg(
        F.count_distinct("target_domain").alias("total_unique_domains"),
        _rate(F.sum("homepage_links"), F.sum("links")).alias("homepage_ratio"),
        _rate(F.sum("ad_links"), F.sum("flagged_links")).alias("ad_based_ratio"),
    )
    subs = avg_subsections(r).select(F.col("avg_subsections").alias("avg_subsections_per_domain"))
    doms = _ranking(r, "target_domain", k).select(F.col("target_domain").alias("top_domains"))
    cats = _ranking(r, "category", k).select(F.col("category").alias("top_categories"))
    geo = _ranking(r, "country", None).select(F.col("country").alias("geographic_distribution"))
    types = {
        "total_unique_domains": T.LongType(),
        "homepage_ratio": T.DoubleType(),
        "avg_subsections_per_domain": T.DoubleType(),
        "top_domains": RANKING,
        "top_categories": RANKING,
        "geographic_distribution": RANKING,
        "ad_based_ratio": T.DoubleType(),
    }
    doc = _combine(
        {
            "basics": (basics, "total_unique_domains,homepage_ratio,ad_based_ratio"),
            "subs": (subs, "avg_subsections_per_domain"),
            "doms": (doms, "top_domains"),
            "cats": (cats, "top_categories"),
            "geo": (geo, "geographic_distribution"),
        },
        SUMMARY_COLUMNS,
        types,
    )
    empty = F.array().cast(RANKING)
    return doc.select(
        "total_unique_domains",
        "homepage_ratio",
        "avg_subsections_per_domain",
        F.coalesce("top_domains", empty).alias("top_domains"),
        F.coalesce("top_categories", empty).alias("top_categories"),
        F.coalesce("geographic_distribution", empty).alias("geographic_distribution"),
        "ad_based_ratio",
    )


def crawl_metrics(links: DataFrame, k: int = 10, dimension: DataFrame | None = None) -> DataFrame:
    """The per-load metrics form: homepage share in percent, top-``k`` categories and countries, zeros on empty input."""
    r = materialize(link_rollup(links, dimension))
    basics = r.agg(
        F.count_distinct("target_domain").alias("total_unique_domains"),
        (_rate(F.sum("homepage_links"), F.sum("links")) * 100).alias("homepage_ratio"),
    )
    subs = avg_subsections(r).select(F.col("avg_subsections").alias("avg_subsections_per_domain"))
    cats = _ranking(r, "category", k).select(F.col("category").alias("top_categories"))
    geo = _ranking(r, "country", k).select(F.col("country").alias("geographic_distribution"))
    types = {
        "total_unique_domains": T.LongType(),
        "homepage_ratio": T.DoubleType(),
        "avg_subsections_per_domain": T.DoubleType(),
        "top_categories": RANKING,
        "geographic_distribution": RANKING,
    }
    doc = _combine(
        {
            "basics": (basics, "total_unique_domains,homepage_ratio"),
            "subs": (subs, "avg_subsections_per_domain"),
            "cats": (cats, "top_categories"),
            "geo": (geo, "geographic_distribution"),
        },
        CRAWL_COLUMNS,
        types,
    )
    empty = F.array().cast(RANKING)
    return doc.select(
        F.coalesce("total_unique_domains", F.lit(0)).cast("long").alias("total_unique_domains"),
        F.coalesce("homepage_ratio", F.lit(0.0)).alias("homepage_ratio"),
        F.coalesce("avg_subsections_per_domain", F.lit(0.0)).alias("avg_subsections_per_domain"),
        F.coalesce("top_categories", empty).alias("top_categories"),
        F.coalesce("geographic_distribution", empty).alias("geographic_distribution"),
    )


def crawl_metrics_by(links: DataFrame, key: str, k: int = 10) -> DataFrame:
    """``crawl_metrics`` computed separately for each value of ``key`` (for example each archive file)."""
    r = materialize(link_rollup_by(links, key))
    per_domain = r.groupBy(key, "target_domain").agg(
        F.count("subsection").alias("subsections"), F.sum("links").alias("links")
    )
    basics = r.groupBy(key).agg(
        F.sum("links").alias("links"),
        (_rate(F.sum("homepage_links"), F.sum("links")) * 100).alias("homepage_ratio"),
    )
    doms = per_domain.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_unique_domains"),
        F.avg(F.col("subsections").cast("double")).alias("avg_subsections_per_domain"),
    )

    def ranked(col: str) -> DataFrame:
        c = r.filter(F.col(col).isNotNull()).groupBy(key, col).agg(F.sum("links").alias("link_count"))
        w = Window.partitionBy(key).orderBy(F.col("link_count").desc(), F.col(col).asc())
        c = c.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= k)
        ordered = F.array_sort(F.collect_list(F.struct(F.col("_rk"), F.col(col).alias("key"), F.col("link_count"))))
        return c.groupBy(key).agg(
            F.transform(ordered, lambda x: F.struct(x["key"].alias("key"), x["link_count"].alias("link_count"))).alias(col)
        )

    empty = F.array().cast(RANKING)
    out = basics.join(doms, key, "left").join(ranked("category"), key, "left").join(ranked("country"), key, "left")
    return out.select(
        key,
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        F.coalesce("total_unique_domains", F.lit(0)).cast("long").alias("total_unique_domains"),
        F.coalesce("homepage_ratio", F.lit(0.0)).alias("homepage_ratio"),
        F.coalesce("avg_subsections_per_domain", F.lit(0.0)).alias("avg_subsections_per_domain"),
        F.coalesce(F.col("category"), empty).alias("top_categories"),
        F.coalesce(F.col("country"), empty).alias("geographic_distribution"),
    )


def link_rollup_by(links: DataFrame, key: str) -> DataFrame:
    """``link_rollup`` with an extra leading grouping column ``key``."""
    cols = {c: (F.col(c) if c in links.columns else F.lit(None).cast(t)) for c, t in
            [("country", "string"), ("category", "string"), ("subsection", "string"), ("is_homepage", "boolean")]}
    return (
        links.select(key, "target_domain", *[v.alias(n) for n, v in cols.items()])
        .groupBy(key, "target_domain", "country", "category", "subsection")
        .agg(F.count(F.lit(1)).alias("links"), F.count_if(F.col("is_homepage")).alias("homepage_links"))
    )


def outbound_link_counts(links: DataFrame) -> DataFrame:
    """``outbound_links_count`` per (source_domain, crawl_date)."""
    return links.groupBy("source_domain", "crawl_date").agg(F.count(F.lit(1)).alias("outbound_links_count"))


def inbound_link_counts(links: DataFrame) -> DataFrame:
    """``inbound_links_count`` per (target_domain, crawl_date)."""
    return links.groupBy("target_domain", "crawl_date").agg(F.count(F.lit(1)).alias("inbound_links_count"))


def metric_events(links: DataFrame) -> DataFrame:
    """Two rows per link: its outbound count for the source label and its inbound count for the target label."""
    ends = F.array(
        F.struct(F.lit("outbound_links_count").alias("metric_name"), F.col("source_domain").alias("domain")),
        F.struct(F.lit("inbound_links_count").alias("metric_name"), F.col("target_domain").alias("domain")),
    )
    return links.select("crawl_date", F.inline(ends))


def daily_domain_metrics(links: DataFrame) -> DataFrame:
    """Both daily counts in the long metrics layout: ``metric_name, metric_value, domain, crawl_date``.

    Every link counts once for each of its two labels, so one scan gives both.
    """
    counts = metric_events(links).groupBy("metric_name", "domain", "crawl_date").agg(F.count(F.lit(1)).alias("metric_value"))
    return counts.select("metric_name", "metric_value", "domain", "crawl_date")


def domain_degree(links: DataFrame) -> DataFrame:
    """Total ``outbound`` and ``inbound`` links per label over all dates; each side pre-aggregated."""
    out = links.groupBy(F.col("source_domain").alias("domain")).agg(F.count(F.lit(1)).alias("outbound"))
    inn = links.groupBy(F.col("target_domain").alias("domain")).agg(F.count(F.lit(1)).alias("inbound"))
    both = out.withColumn("inbound", F.lit(0).cast("long")).unionByName(
        inn.withColumn("outbound", F.lit(0).cast("long"))
    )
    return both.groupBy("domain").agg(
        F.sum("outbound").cast("long").alias("outbound"), F.sum("inbound").cast("long").alias("inbound")
    )


def domain_profile(links: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """Per target label: link count, homepage share, distinct subsections, ad share and country."""
    per_section = link_rollup(links, dimension).groupBy("target_domain", "subsection").agg(
        F.sum("links").alias("links"),
        F.sum("homepage_links").alias("homepage_links"),
        F.sum("ad_links").alias("ad_links"),
        F.max("country").alias("country"),
    )
    return per_section.groupBy(F.col("target_domain").alias("domain")).agg(
        F.sum("links").cast("long").alias("link_count"),
        _rate(F.sum("homepage_links"), F.sum("links")).alias("homepage_ratio"),
        F.count("subsection").cast("double").alias("avg_subsections"),
        _rate(F.sum("ad_links"), F.sum("links")).alias("ad_based_ratio"),
        F.max("country").alias("country_code"),
    )


def duplicate_link_audit(links: DataFrame) -> DataFrame:
    """Groups of identical stored links (same labels, URLs and date) that occur more than once."""
    keys = ["source_domain", "target_domain", "source_url", "target_url", "crawl_date"]
    return (
        links.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("link_id").alias("first_link_id"),
            F.max("link_id").alias("last_link_id"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .filter(F.col("copies") > 1)
    )
