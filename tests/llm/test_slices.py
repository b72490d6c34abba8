"""Joins to group values and connected components, with a group that holds most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkloom.llm.components import components
from linkloom.llm.slices import SLICES, join_groups, slice_of, slices_held


def test_join_equals_a_plain_join(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 > 0, F.lit(0)).when(F.col("id") % 7 > 0, F.col("id") % 500).alias("key"))
    groups = rows.groupBy("key").agg(F.count("*").alias("n"), slices_held("id")).where("n > 5")
    for how in ("inner", "left"):
        plain = {tuple(r) for r in rows.join(groups.drop("slices"), "key", how).select("id", "key", "n").collect()}
        found = [tuple(r) for r in join_groups(rows, groups, ["key"], ["id"], how).select("id", "key", "n").collect()]
        assert len(found) == len(plain) and set(found) == plain
    sizes = [r["count"] for r in rows.where("key = 0").groupBy(slice_of("id")).count().collect()]
    assert len(sizes) == SLICES and max(sizes) < 2 * sum(sizes) / SLICES


def test_components_of_a_star_a_chain_and_a_loop(spark):
    star = [(500, i) for i in range(1000, 1800)]
    chain = [(i + 1, i) for i in range(100, 160)]
    links = spark.createDataFrame([*star, *chain, (7, 7), (3, 2), (2, 3)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {500: 500} | {i: 500 for _, i in star} | {i: 100 for i in range(100, 161)} | {2: 2, 3: 2}
