"""Laws that hold over the whole test tables, whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkloom.plans import catalog
from linkloom.tables import read_table


def test_enrichment_keeps_every_link_and_labels_per_label(spark, sf001):
    links = read_table(spark, sf001, "stored_links")
    enriched = catalog.enrich_links(spark, sf001)
    assert enriched.count() == links.count()
    per_label = enriched.groupBy("target_domain").agg(
        F.count_distinct(F.coalesce("country", F.lit("-"))).alias("c"),
        F.count_distinct(F.coalesce("category", F.lit("-"))).alias("k"),
        F.count_distinct("is_ad_based").alias("a"),
    )
    assert per_label.filter((F.col("c") > 1) | (F.col("k") > 1) | (F.col("a") > 1)).count() == 0
    assert enriched.filter(F.col("is_ad_based").isNull()).count() == 0


def test_degree_sums_equal_row_count(spark, sf001):
    n = read_table(spark, sf001, "stored_links").count()
    sums = catalog.domain_degree(spark, sf001).agg(F.sum("outbound"), F.sum("inbound")).first()
    assert sums[0] == sums[1] == n
    inbound = catalog.inbound_link_counts(spark, sf001).agg(F.sum("inbound_links_count")).first()[0]
    outbound = catalog.outbound_link_counts(spark, sf001).agg(F.sum("outbound_links_count")).first()[0]
    assert inbound == outbound == n


def test_top_countries_are_the_head_of_the_distribution(spark, sf001):
    geo = sorted(((r["link_count"], r["country"]) for r in catalog.geo_distribution(spark, sf001).collect()),
                 key=lambda x: (-x[0], x[1]))
    top = [(r["link_count"], r["country"]) for r in catalog.top_countries(spark, sf001).orderBy("rank").collect()]
    assert top == geo[:10]


def test_profiles_average_to_the_strict_subsection_mean(spark, sf001):
    profiles = catalog.domain_profile(spark, sf001).agg(F.avg("avg_subsections")).first()[0]
    mean = catalog.avg_subsections(spark, sf001).first()["avg_subsections_strict"]
    assert abs(profiles - mean) < 1e-9


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from linkloom.operators import metrics
    links = read_table(spark, sf001, "stored_links")
    a = metrics.domain_degree(links.repartition(1)).orderBy("domain").collect()
    b = metrics.domain_degree(links.repartition(13, "link_id")).orderBy("domain").collect()
    assert a == b
