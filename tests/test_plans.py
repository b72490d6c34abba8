"""Physical plans: no Python in the WAT path, no pairwise joins, pruning and partition filters reach the scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkloom.operators import enrich, extract, metrics
from linkloom.sinks import files as sinks
from linkloom.sources import wat
from linkloom.tables import Lookups, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wat_path_stays_in_the_jvm(spark, sf001):
    lk = Lookups.from_tables(spark, sf001)
    plan = plan_of(extract.link_features(extract.wat_external_links(read_table(spark, sf001, "wat_lines"), lk.suffix)))
    assert "Python" not in plan and "MapInPandas" not in plan
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_wat_lines_and_link_addresses_are_parsed_once_and_only_if_needed(spark, sf001):
    lines = read_table(spark, sf001, "wat_lines")
    before_parsing = plan_of(wat.wat_scan(lines)).partition("parseJson")[0]
    assert before_parsing.endswith("THEN static_invoke(VariantExpressionEvalUtils.")
    entries = plan_of(extract.wat_entries(lines, Lookups.from_tables(spark, sf001).suffix))
    assert entries.count("variant_get(try_variant_get(entry") - entries.count("try_variant_get(try_variant_get(entry") == 1


def test_country_lookup_has_no_pairwise_join(spark, sf001):
    lk = Lookups.from_tables(spark, sf001)
    domains = enrich.registered_domains(read_table(spark, sf001, "stored_links"), lk.suffix)
    plan = plan_of(enrich.domain_country(domains, lk.dns_answers, lk.ip_blocks))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = read_table(spark, sf001, "stored_links").groupBy("target_domain").count()
    plan = plan_of(df)
    assert "ReadSchema: struct<target_domain:string>" in plan


def test_monthly_reads_prune_partitions(spark, sf001, scratch):
    sinks.write_links_monthly(read_table(spark, sf001, "stored_links"), f"{scratch}/m")
    back = spark.read.parquet(f"{scratch}/m").filter(F.col("month") == "2026_07")
    plan = plan_of(back)
    assert "PartitionFilters: [isnotnull(month" in plan and "2026_07" in plan


def _above_scans(plan: str, table_column: str) -> set[str]:
    """The first join or aggregate above each scan that reads ``table_column``, from an optimized plan."""
    found, above = set(), []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, node) for d, node in above if d < depth]
        node = line.strip(" :+-").split(" ")[0]
        if node == "Relation" and table_column in line:
            found.add(next((n for _, n in reversed(above) if n in ("Join", "Aggregate")), "none"))
        above.append((depth, node))
    return found


def test_labels_join_counts_and_never_the_link_table(spark, sf001):
    links = extract.link_features(read_table(spark, sf001, "stored_links"), "strict")
    dimension = enrich.domain_dimension(links, Lookups.from_tables(spark, sf001))
    labelled = [
        metrics.link_rollup(links, dimension), metrics.domain_profile(links, dimension), metrics.geo_distribution(links, dimension),
        metrics.ad_ratio(links, dimension), metrics.top_categories(links, 10, dimension), metrics.top_countries(links, 10, dimension),
    ]
    for df in labelled:
        assert _above_scans(df._jdf.queryExecution().optimizedPlan().toString(), "link_id") == {"Aggregate"}
    joined = enrich.enrich_links(links, dimension)
    assert "Join" in _above_scans(joined._jdf.queryExecution().optimizedPlan().toString(), "link_id")
    rollups = [sorted(map(tuple, metrics.link_rollup(*x).select("target_domain", "subsection", "country", "category", "links", "homepage_links", "ad_links", "flagged_links").collect()), key=repr) for x in ((links, dimension), (joined,))]
    assert rollups[0] == rollups[1]
