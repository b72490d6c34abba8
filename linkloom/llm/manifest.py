"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves, ordered within groups. Every ``FAN`` consecutive digests become the
digest of their text, level by level, until each group has one left; the groups'
digests become the root in the same way. A row's proof holds the digests beside it on
the way up, so anyone with the root can check a single row.

Each level is one equi-join of the nodes with themselves: a node that isn't first in its
run computes the position of the one that is from its own offset, and the first one
emits the parent. Positions are spread evenly over tasks, so a group may hold most rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.session import materialize

#: Digests that become one on the next level.
FAN = 8


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts one after another, in UTF-8."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: ``-`` for each null, else the value's length in bytes, a colon and the value as text."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its way up; it equals the manifest's root if the row is unchanged."""
    return F.aggregate(path, leaf, lambda own, beside: digest(beside["left"], own, beside["right"]))


def proof_digest(path: Column) -> Column:
    """The digest of all digests beside a leaf's way up, from the lowest level to the root."""
    return digest(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""))


def positions(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with their ``position`` in the group, from 0, and the group's ``size``.

    Rows are sorted in ranges that may split a group; a count per range and group then
    tells where each range starts.
    """
    placed = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    placed = materialize(placed.withColumn("at", F.monotonically_increasing_id())).withColumn("range", F.shiftright("at", 33))
    every = Window.partitionBy(group)  # one row per range and group
    before = every.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(group, "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
        .select(group, "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(every).alias("size"))
    )
    return placed.join(starts, [group, "range"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _runs(nodes: DataFrame) -> DataFrame:
    """(group, position, size, members, digest): the runs of ``nodes`` as nodes of the next level, with their members in order.

    A group's only node moves up as it is.
    """
    offset = F.col("position") % FAN
    member = F.struct(offset.alias("offset"), "digest", "row").alias("member")
    first = nodes.where(offset == 0).select("group", "position", "size", member)
    others = nodes.where(offset > 0).select(F.col("group").alias("its_group"), (F.col("position") - offset).alias("first"), member.alias("other"))
    joined = first.join(others, (first["group"] == others["its_group"]) & (first["position"] == others["first"]), "left")
    runs = joined.groupBy("group", "position").agg(
        F.first("size").alias("size"), F.first("member").alias("member"), F.array_sort(F.collect_list("other")).alias("others")
    )
    members = F.concat(F.array("member"), "others")
    return runs.select(
        "group",
        (F.col("position") / FAN).cast("long").alias("position"),
        F.ceil(F.col("size") / FAN).alias("size"),
        members.alias("members"),
        F.when(F.col("size") > 1, digest(F.array_join(F.transform(members, lambda m: m["digest"]), ""))).otherwise(F.col("member")["digest"]).alias("digest"),
        (F.col("size") > 1).alias("hashed"),
    )


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The runs of every level, from the leaves to the one that leaves a single node per group."""
    levels, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while not levels or largest > 1:
        levels.append(materialize(_runs(nodes)))
        nodes = levels[-1].select("group", "position", "size", "digest", F.lit(None).alias("row"))
        largest = -(-largest // FAN)
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves' rows and digests with ``top`` and ``path``, from ``tops`` (group, top, path above the group)."""
    above = tops.withColumn("position", F.lit(0).cast("long"))
    for runs in reversed(levels):
        beside = F.struct(
            F.array_join(F.transform(F.slice("members", 1, F.col("at")), lambda m: m["digest"]), "").alias("left"),
            F.array_join(F.transform(F.slice("members", F.col("at") + 2, FAN), lambda m: m["digest"]), "").alias("right"),
        )
        above = (
            runs.drop("digest", "size").join(above, ["group", "position"])
            .select("*", F.posexplode("members").alias("at", "member"))
            .select(
                "group", "top", (F.col("position") * FAN + F.col("at")).alias("position"), "member",
                F.when(F.col("hashed"), F.concat(F.array(beside), "path")).otherwise(F.col("path")).alias("path"),
            )
        )
        leaves, above = above, above.drop("member")
    return leaves.select("group", "top", "path", "member.digest", "member.row")


def add_proofs(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``rows`` with ``subroot`` (their group's digest), ``root`` (that of all rows) and ``path`` (the digests beside the way up).

    ``leaf`` names the column of row digests. Leaves ascend by ``order``, nulls first
    and equal ones by digest; groups ascend by the bytes of their text, null first.
    Columns named as the new ones are replaced. An empty table gives no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # keeps the order, and null apart from empty
    leaves = materialize(rows.select(key.alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row")))
    levels = _climb(positions(leaves, "group", [F.col("order"), F.col("digest")]))
    subroots = levels[-1].select(F.lit("").alias("group"), F.struct("group", F.col("digest").alias("subroot")).alias("row"), "digest")
    upper = _climb(positions(subroots, "group", [F.col("row.group")]))
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    tops = _descend(upper, upper[-1].select("group", F.col("digest").alias("top"), no_path.alias("path")))
    found = _descend(levels, tops.select("row.group", F.struct("row.subroot", F.col("top").alias("root")).alias("top"), "path"))
    return found.select(*(F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "path")), "top.subroot", "top.root", "path")
