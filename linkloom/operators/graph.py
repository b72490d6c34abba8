"""The link graph: ranks of labels, the sources behind each target, how backlinks change, linked pages and hosts.

An edge is a distinct pair of different labels or hosts; among labels, repeated links change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions import urls
from linkloom.session import materialize


def edges(links: DataFrame) -> DataFrame:
    """Distinct ``(source_domain, target_domain)`` pairs of different labels."""
    return links.where("source_domain != target_domain").select("source_domain", "target_domain").distinct()


def domain_rank(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3, most_rounds: int = 200) -> DataFrame:
    """``domain, rank`` for every label: links from well-linked labels weigh more, and all ranks add up to 1.

    A label hands ``damping`` of its rank to the labels it links to, in equal parts; one
    without outgoing edges hands it to all labels. The rest is dealt out evenly. Ranks are
    computed in rounds until no label's rank changes by more than a tenth of
    ``tolerance``; as later changes shrink by ``damping`` or faster, ranks are then within
    ``tolerance``. Every round is kept in the shared checkpoint folder, so a lost executor
    costs one round. A round reads the edges once and sums shares before they are moved.
    """
    labels = links.select(F.explode(F.array("source_domain", "target_domain")).alias("domain")).distinct()
    pairs = materialize(edges(links))
    out = pairs.groupBy(F.col("source_domain").alias("domain")).agg(F.count("*").alias("out"))
    nodes = materialize(labels.join(out, "domain", "left").select("domain", F.coalesce("out", F.lit(0)).alias("out")))
    n = nodes.count()
    if not n:
        return nodes.select("domain", F.lit(0.0).alias("rank"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    idle = F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("rank"))), F.lit(0.0))  # rank of labels without outgoing edges
    idle_rank = ranks.agg(idle).first()[0]
    for _ in range(most_rounds):
        shares = ranks.where("out > 0").select(F.col("domain").alias("source_domain"), (F.col("rank") / F.col("out")).alias("share"))
        received = pairs.join(shares, "source_domain").groupBy(F.col("target_domain").alias("domain")).agg(F.sum("share").alias("received"))
        rank = F.lit((1 - damping) / n + damping * idle_rank / n) + damping * F.coalesce("received", F.lit(0.0))
        changed = ranks.withColumnRenamed("rank", "before").join(received, "domain", "left").select("domain", "out", "before", rank.alias("rank"))
        ranks = materialize(changed)
        change, idle_rank = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank")), idle).first()
        ranks = ranks.drop("before")
        if change <= tolerance / 10:
            return ranks.select("domain", "rank")
    raise RuntimeError(f"ranks still change by {change:.2g} after {most_rounds} rounds")


def domain_link_share(links: DataFrame) -> DataFrame:
    """Per target label its links, and the source label with most of them (the first by code points on a tie).

    Links are counted per pair first, so a target with very many links is spread over tasks.
    """
    pairs = links.groupBy("target_domain", "source_domain").agg(F.count("*").alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("less"), "source_domain"))
    found = pairs.groupBy("target_domain").agg(F.sum("n").alias("inbound_links"), top.alias("top"))
    return found.select(
        "target_domain",
        "inbound_links",
        F.col("top.source_domain").alias("top_source_domain"),
        (-F.col("top.less")).alias("top_source_links"),
        (-F.col("top.less") / F.col("inbound_links")).alias("top_source_share"),
    )


def backlink_changes(links: DataFrame) -> DataFrame:
    """``month, source_domain, target_domain, change``: pairs with links in just one of two neighbouring months.

    Only sources with links in both months count: a site that was not crawled has lost
    nothing. ``month`` is the first day of the later month, ``change`` 'gained' or 'lost'.
    """
    month = F.trunc("crawl_date", "month").alias("month")
    pairs = links.select(month, "source_domain", "target_domain").distinct()

    def in_months(rows: DataFrame, *keys: str) -> DataFrame:
        """Whether each key has rows ``now``, in ``month``, and ``before``, in the month before it."""
        months = F.array(
            F.struct(F.col("month"), F.lit(True).alias("now")), F.struct(F.add_months("month", 1).alias("month"), F.lit(False).alias("now"))
        )
        return rows.select(*keys, F.inline(months)).groupBy("month", *keys).agg(F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before"))

    crawled = in_months(pairs.select("month", "source_domain").distinct(), "source_domain").where("now and before").select("month", "source_domain")
    changed = in_months(pairs, "source_domain", "target_domain").where("now != before")
    return changed.join(crawled, ["month", "source_domain"], "left_semi").select(
        "month", "source_domain", "target_domain", F.when(F.col("now"), "gained").otherwise("lost").alias("change")
    )


def page_backlinks(links: DataFrame) -> DataFrame:
    """Links to each page, however its address is written, with their sources and first and last crawl dates.

    Links are counted per page and source page, then per page and source label, then per
    page. So a page with very many links is spread over tasks, and each link is moved
    about once per step. A source page nearly always has one label; others count once.
    """
    dates = F.min("first_crawl_date").alias("first_crawl_date"), F.max("last_crawl_date").alias("last_crawl_date")
    by_source_page = links.groupBy(urls.page_address("target_url").alias("page"), "source_url").agg(
        F.count("*").alias("links"),
        F.collect_set("source_domain").alias("labels"),
        F.min("crawl_date").alias("first_crawl_date"),
        F.max("crawl_date").alias("last_crawl_date"),
    )
    labelled = by_source_page.select("*", F.posexplode_outer("labels").alias("nth", "source_domain"))
    first = F.coalesce("nth", F.lit(0)) == 0
    by_label = labelled.groupBy("page", "source_domain").agg(
        F.sum(F.when(first, F.col("links")).otherwise(0)).alias("links"), F.count(F.when(first, F.col("source_url"))).alias("source_pages"), *dates
    )
    return by_label.groupBy("page").agg(
        F.sum("links").alias("links"), F.sum("source_pages").alias("source_pages"), F.count("source_domain").alias("source_domains"), *dates
    )


def numbered(rows: DataFrame, key: str, number: str) -> DataFrame:
    """``rows`` with ``number``: their place in ascending order of the unique column ``key``, from 0 without gaps.

    Rows are sorted in ranges and numbered within each; only one row per range is
    gathered to find where each range starts.
    """
    within = (1 << 33) - 1  # monotonically_increasing_id holds the partition above its lower 33 bits
    ranged = rows.repartitionByRange(key).sortWithinPartitions(key).withColumn("__place", F.monotonically_increasing_id())
    placed = materialize(ranged).withColumn("__range", F.shiftright("__place", 33))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("__range").count().select("__range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    return placed.join(starts, "__range").select((F.col("__start") + F.col("__place").bitwiseAND(within)).alias(number), *rows.columns)


def host_links(links: DataFrame) -> DataFrame:
    """``source_host, target_host, links`` for links between absolute http(s) URLs with a host, hosts in reverse order."""
    absolute = links.where(urls.is_absolute_http("source_url") & urls.is_absolute_http("target_url"))
    named = absolute.select(urls.reversed_host("source_url").alias("source_host"), urls.reversed_host("target_url").alias("target_host"))
    return named.where("source_host != '' and target_host != ''").groupBy("source_host", "target_host").agg(F.count("*").alias("links"))


def host_nodes(pairs: DataFrame) -> DataFrame:
    """``host_id, host`` for every host of ``host_links`` rows, numbered in ascending order of names."""
    return numbered(pairs.select(F.explode(F.array("source_host", "target_host")).alias("host")).distinct(), "host", "host_id")


def host_edges(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``host_links`` rows between different hosts, with the numbers of both."""
    sources = nodes.select(F.col("host_id").alias("source_id"), F.col("host").alias("source_host"))
    targets = nodes.select(F.col("host_id").alias("target_id"), F.col("host").alias("target_host"))
    found = pairs.where("source_host != target_host").join(sources, "source_host").join(targets, "target_host")
    return found.select("source_id", "target_id", "source_host", "target_host", "links")
