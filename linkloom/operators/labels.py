"""Host labels from public-suffix rules, computed with broadcast equi-joins.

The label of a host is the host label just left of its public suffix
(``www.shop.co.uk`` -> ``shop``); the registered domain is that label plus the
suffix, lower-cased (``shop.co.uk``).

The rule table is fixed-size configuration (a public-suffix file holds about ten
thousand rules), so every join against it is a broadcast hash join: the large
side is never shuffled. One left join per suffix depth looks up the host's
trailing ``k`` labels; the longest matching rule wins, a wildcard ``*.x`` makes
any one label before ``x`` part of the suffix, and an exception ``!r`` overrides
wildcards and leaves the suffix ``r`` minus its first label. Matching ignores
case; results keep the host's case. A dotted IPv4 host is its own label.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions import urls
from linkloom.session import materialize

# Largest rule table that is broadcast; beyond it Spark plans the joins itself.
MAX_BROADCAST_RULES = 2_000_000


class SuffixRules:
    """ICANN public-suffix rules prepared for lookups by suffix depth.

    ``rules`` is the output of ``suffix_rules_scan``. Private-section rules are
    ignored, as registrable-domain extraction does by default.
    """

    def __init__(self, rules: DataFrame, include_private: bool = False):
        sections = ["icann", "private"] if include_private else ["icann"]
        chosen = rules.filter(F.col("section").isin(sections))
        key = F.when(F.col("kind") == "wildcard", F.regexp_replace(F.col("rule"), r"^\*\.", "")).otherwise(
            F.col("rule")
        )
        self.keys = (
            chosen.select(key.alias("key"), "kind")
            .groupBy("key")
            .agg(
                F.max(F.col("kind") == "normal").alias("is_rule"),
                F.max(F.col("kind") == "wildcard").alias("is_wild"),
                F.max(F.col("kind") == "exception").alias("is_exc"),
            )
            .withColumn("depth", F.size(F.split(F.col("key"), r"\.")))
        )
        self._stats = None

    def _depth_and_size(self) -> tuple[int, int]:
        if self._stats is None:
            self.keys = materialize(self.keys)
            row = self.keys.agg(F.max("depth").alias("d"), F.count(F.lit(1)).alias("n")).first()
            self._stats = (int(row["d"] or 0), int(row["n"] or 0))
        return self._stats

    def add_labels(self, df: DataFrame, host: Column, prefix: str = "") -> DataFrame:
        """Add ``{prefix}label``, ``{prefix}suffix`` and ``{prefix}registered_domain`` for ``host``."""
        depth, size = self._depth_and_size()
        tag = "_sfx" + uuid.uuid4().hex[:8]
        h = f"{tag}_h"
        out = df.withColumn(h, host)
        parts = F.split(F.col(h), r"\.")
        n = F.size(parts)
        lower_h = F.lower(F.col(h))
        for k in range(1, depth + 1):
            side = self.keys.filter(F.col("depth") == k).select(
                F.col("key").alias(f"{tag}_k{k}"),
                F.col("is_rule").alias(f"{tag}_r{k}"),
                F.col("is_wild").alias(f"{tag}_w{k}"),
                F.col("is_exc").alias(f"{tag}_e{k}"),
            )
            if size <= MAX_BROADCAST_RULES:
                side = F.broadcast(side)
            candidate = F.when(n >= k, F.substring_index(lower_h, ".", -k))
            out = out.join(side, candidate == side[f"{tag}_k{k}"], "left")

        def best(values: list[Column]) -> Column:
            if not values:
                return F.lit(None).cast("int")
            return values[0] if len(values) == 1 else F.greatest(*values)

        exc = best([F.when(F.col(f"{tag}_e{k}"), F.lit(k - 1)) for k in range(1, depth + 1)])
        rule = best(
            [F.when(F.col(f"{tag}_r{k}"), F.lit(k)) for k in range(1, depth + 1)]
            + [F.when(F.col(f"{tag}_w{k}") & (n >= k + 1), F.lit(k + 1)) for k in range(1, depth + 1)]
        )
        s = F.coalesce(exc, rule, F.lit(0))
        ip = urls.is_ipv4(F.col(h))
        label = (
            F.when(F.col(h).isNull(), F.lit(None))
            .when(ip, F.col(h))
            .when(s >= n, F.lit(""))
            .otherwise(F.element_at(parts, n - s))
        )
        suffix = F.when(F.col(h).isNotNull() & ~ip & (s > 0) & (s < n), F.array_join(F.slice(parts, n - s + 1, s), "."))
        out = out.withColumn(f"{prefix}label", label).withColumn(f"{prefix}suffix", suffix)
        registered = F.when(
            F.col(f"{prefix}label") != "",
            F.when(
                F.col(f"{prefix}suffix").isNotNull(),
                F.concat(F.lower(F.col(f"{prefix}label")), F.lit("."), F.lower(F.col(f"{prefix}suffix"))),
            ).otherwise(F.lower(F.col(f"{prefix}label"))),
        )
        out = out.withColumn(f"{prefix}registered_domain", registered)
        return out.drop(*[c for c in out.columns if c.startswith(tag)])

    def add_url_labels(self, df: DataFrame, url: str, prefix: str = "") -> DataFrame:
        """``add_labels`` for the host of URL column ``url``; also adds ``{prefix}host``."""
        out = df.withColumn(f"{prefix}host", urls.url_host(F.col(url)))
        return self.add_labels(out, F.col(f"{prefix}host"), prefix)
