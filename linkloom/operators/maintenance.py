"""Stored-table maintenance: metric upserts, registry merges, referential checks.

Upserts are expressed as ``new UNION ALL (old LEFT ANTI JOIN new ON key)``: the
new value wins for every recomputed key and all other old rows, repeated keys
included, stay as they are. No full outer join is needed, and rerunning the same
upsert gives the same table. The new rows are computed once and kept in the shared
checkpoint folder, since both sides of the union read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.enrich import broadcast_checked
from linkloom.operators.metrics import daily_domain_metrics
from linkloom.session import materialize

METRIC_KEY = ["domain", "metric_name", "crawl_date"]
METRIC_COLUMNS = ["metric_name", "metric_value", "domain", "crawl_date"]
PROFILE_COLUMNS = ["domain", "homepage_ratio", "avg_subsections", "ad_based_ratio", "country_code"]
DATED_LINK_COLUMNS = ["source_domain", "target_domain", "source_url", "target_url", "crawl_date"]


def upsert(old: DataFrame, new: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Rows of ``new`` plus the rows of ``old`` whose key has no row in ``new``."""
    new = materialize(new.select(*columns))
    keys = new.select(*key).distinct()
    kept = old.join(keys, key, "left_anti")
    return new.unionByName(kept.select(*columns))


def upsert_domain_metrics(
    old_metrics: DataFrame,
    links: DataFrame,
    domains: Column | None = None,
    dates: Column | None = None,
) -> DataFrame:
    """Recompute daily inbound and outbound counts and upsert them into the metrics rows.

    ``domains`` and ``dates`` are optional filters (on ``domain`` and ``crawl_date``)
    restricting which keys are recomputed.
    """
    new = daily_domain_metrics(links)
    if domains is not None:
        new = new.filter(domains)
    if dates is not None:
        new = new.filter(dates)
    return upsert(old_metrics.select(*METRIC_COLUMNS), new, METRIC_KEY, METRIC_COLUMNS)


def touched_dates(links: DataFrame, since) -> DataFrame:
    """Distinct crawl dates of links stored at or after ``since`` (late rows included)."""
    return links.filter(F.col("created_at") >= F.lit(since).cast("timestamp")).select("crawl_date").distinct()


def late_dates_refresh(old_metrics: DataFrame, links: DataFrame, since) -> DataFrame:
    """Recompute the daily counts of the dates touched since ``since``, over all links of those dates, and upsert."""
    return refresh_dates(old_metrics, links, materialize(touched_dates(links, since)))


def refresh_dates(old_metrics: DataFrame, links: DataFrame, dates: DataFrame) -> DataFrame:
    """Recompute the daily counts of ``dates`` (``crawl_date``) and upsert them into the metrics rows."""
    affected = links.join(broadcast_checked(dates), "crawl_date", "left_semi")
    return upsert(old_metrics.select(*METRIC_COLUMNS), daily_domain_metrics(affected), METRIC_KEY, METRIC_COLUMNS)


def mark_rerun_copies(links: DataFrame) -> DataFrame:
    """Every link with ``outcome``: 'removed' if an earlier daily run stored the same content, else 'kept'.

    A run is the UTC date of ``created_at``. Links stored twice by one run both stay.
    Only contents that several runs stored are joined back to the links. They are first
    sought by a short hash, since nearly all contents are stored once and tasks would hold
    them all; the links found so are then compared by their whole content.
    """
    run = F.to_date(F.to_utc_timestamp("created_at", F.current_timezone()))
    runs = F.min(run).alias("_first_run"), F.max(run).alias("_last_run")
    hashed = links.withColumn("_hash", F.xxhash64(*DATED_LINK_COLUMNS))
    suspects = materialize(hashed.groupBy("_hash").agg(*runs).where("_first_run < _last_run").select("_hash"))
    again = hashed.join(broadcast_checked(suspects), "_hash", "left_semi").groupBy(*DATED_LINK_COLUMNS).agg(*runs).where("_first_run < _last_run")
    marked = links.join(broadcast_checked(materialize(again.drop("_last_run"))), DATED_LINK_COLUMNS, "left")
    outcome = F.when(run > F.col("_first_run"), F.lit("removed")).otherwise(F.lit("kept"))
    return marked.select(*links.columns, outcome.alias("outcome"))


def registered_sources(registry: DataFrame) -> DataFrame:
    return broadcast_checked(registry.select(F.col("domain").alias("_reg")).distinct())


def orphan_links(links: DataFrame, registry: DataFrame) -> DataFrame:
    """Links whose source label has no registry row (exact, case-sensitive)."""
    reg = registered_sources(registry)
    return links.join(reg, links["source_domain"] == reg["_reg"], "left_anti")


def checked_links(links: DataFrame, registry: DataFrame) -> DataFrame:
    """Every link with ``outcome`` 'loaded' (source label registered) or 'quarantined'."""
    reg = registered_sources(registry)
    joined = links.join(reg, links["source_domain"] == reg["_reg"], "left")
    return joined.select(
        *links.columns,
        F.when(F.col("_reg").isNotNull(), F.lit("loaded")).otherwise(F.lit("quarantined")).alias("outcome"),
    )


def merge_registry(registry: DataFrame, profiles: DataFrame) -> DataFrame:
    """Upsert fresh profiles into the registry by domain; profile values win, NULLs included."""
    return upsert(registry.select(*PROFILE_COLUMNS), profiles.select(*PROFILE_COLUMNS), ["domain"], PROFILE_COLUMNS)


def with_registry_keys(merged: DataFrame, registry: DataFrame) -> DataFrame:
    """``merged`` profiles with the registry's other columns, in its column order.

    Known domains keep their ``site_id`` and ``created_at``; new ones get ids above the
    largest and the current time. ``updated_at`` is the current time where the profile changed.
    """
    others = [c for c in registry.columns if c not in PROFILE_COLUMNS]
    if not others:
        return merged.select(*registry.columns)
    old = registry.select("domain", *others, F.struct(*PROFILE_COLUMNS).alias("_old"))
    now = F.current_timestamp()
    values = {c: F.col(c) for c in others}
    if "site_id" in others:
        next_id = registry.agg(F.coalesce(F.max("site_id"), F.lit(0)) + 1).scalar()
        values["site_id"] = F.coalesce("site_id", next_id + F.monotonically_increasing_id())
    if "created_at" in others:
        values["created_at"] = F.coalesce("created_at", now.cast(registry.schema["created_at"].dataType))
    if "updated_at" in others:
        same = F.col("_old").eqNullSafe(F.struct(*PROFILE_COLUMNS))
        values["updated_at"] = F.when(same, F.col("updated_at")).otherwise(now.cast(registry.schema["updated_at"].dataType))
    joined = merged.join(old, "domain", "left")
    return joined.select(*[values.get(c, F.col(c)).alias(c) for c in registry.columns])
