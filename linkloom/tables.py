"""Named input tables of a crawl-analytics deployment and the lookup bundle built from them.

A *tables folder* holds one Parquet dataset per table, ``<root>/<name>.parquet``:
the raw inputs (``crawl_manifest``, ``wat_lines``, ``warc_records``), stored data
(``stored_links``, ``domain_metrics``, ``site_registry``) and lookup files
(``suffix_list_lines``, ``ad_list_file``, ``category_rules_file``,
``company_directory``, ``dns_answers``, ``ip_blocks``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.labels import SuffixRules
from linkloom.session import materialize
from linkloom.sources import lookups

# Prepared lookups per (Spark context, tables folder): lookup files are
# configuration, read and prepared once per session.
_PREPARED: dict[tuple[int, str], "Lookups"] = {}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the tables folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Lookups:
    """Lookup data used to label target domains; every member is a DataFrame."""

    suffix_rules: DataFrame
    ad_domains: DataFrame
    category_patterns: DataFrame
    company_directory: DataFrame
    dns_answers: DataFrame
    ip_blocks: DataFrame
    _suffix: SuffixRules | None = field(default=None, repr=False)

    @property
    def suffix(self) -> SuffixRules:
        if self._suffix is None:
            self._suffix = SuffixRules(self.suffix_rules)
        return self._suffix

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> "Lookups":
        """Lookups of a tables folder, prepared once per Spark context and folder."""
        key = (id(spark.sparkContext), root.rstrip("/"))
        cached = _PREPARED.get(key)
        if cached is not None:
            return cached
        prepared = cls(
            suffix_rules=lookups.suffix_rules_scan(read_table(spark, root, "suffix_list_lines")),
            ad_domains=materialize(lookups.ad_domains_scan(read_table(spark, root, "ad_list_file"))),
            category_patterns=lookups.category_patterns_scan(read_table(spark, root, "category_rules_file")),
            company_directory=read_table(spark, root, "company_directory"),
            dns_answers=read_table(spark, root, "dns_answers"),
            ip_blocks=read_table(spark, root, "ip_blocks"),
        )
        _PREPARED[key] = prepared
        return prepared


def suffix_from_tables(spark: SparkSession, root: str) -> SuffixRules:
    """Suffix rules read from ``suffix_list_lines`` of a tables folder (prepared once per session)."""
    return Lookups.from_tables(spark, root).suffix
