"""Mixing sources of documents to target weights by dependent rounding.

Each source gets a target size; a document of the source should then be taken
``target / source size`` times on average. Rounding these fractions one by one would
let a source drift from its target, so documents are paired: random amounts of
*size* move between the two fractional copies until one of them is whole, which
keeps both each document's expected copies and the source's total. Pairing runs
in small groups of documents; the one document that a group leaves fractional goes
on to the next level with a few others, until each source has a single group.
There the last document is rounded, and others are swapped in or out to make up for
it, so a source's mix misses its target by little even if that document is long.

All random numbers come from document hashes, and groups from counts and hashes,
so reruns agree whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.columns import sorted_groups
from linkloom.session import materialize

#: Documents per group, on average, at each level of the tree, and how many of all sizes each leaves open.
GROUP, OPEN = 128, 4


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float = 1.0, most: float = 3.0) -> DataFrame:
    """Target size per source, from ``sizes`` (source, source_size, documents): one row per source.

    Sources take ``weights`` in order of their code points, null last, starting over
    when they run out. ``share`` of all sizes is dealt out by weight; a source stops at
    ``most`` times its own size and the excess goes to the others by weight.
    """
    # With levels sorted by where each source fills up, the common level is the largest
    # that any split into full and open sources gives. This is one row per source.
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    by_fill = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    every = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full, left = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    levels = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(ordered) - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * float(most))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(every) * share - F.coalesce(F.sum("most").over(full), F.lit(0.0))) / F.sum("weight").over(left))
    )
    return levels.withColumn("target", F.least("most", F.col("weight") * F.max("level").over(every))).select(*sizes.columns, "target")


def round_pairs(rows: list[tuple], last: bool) -> list[tuple[float, bool]]:
    """Copies of each (part, size, random) and whether they are settled; larger documents meet first.

    ``part`` is the fractional number of copies, 0 to 1. ``OPEN`` rows of all sizes and
    at most one more stay unsettled; with ``last`` all are settled, and rows make up for the last rounding.
    """
    out: list = [(0.0, True)] * len(rows)
    held = None  # index, part
    order = sorted(range(len(rows)), key=lambda i: (-rows[i][1], rows[i][2]))
    if not last:
        fractional = [i for i in order if 0 < rows[i][0] < 1]
        for i in fractional[:: -max(1, len(fractional) // OPEN)][:OPEN]:
            out[i] = (rows[i][0], False)
            order.remove(i)
    for i in order:
        part, size, chance = rows[i]
        if part <= 0 or part >= 1 or held is None:
            if 0 < part < 1:
                held = (i, part)
            else:
                out[i] = (part, True)
            continue
        j, other = held
        ratio = size / rows[j][1]  # what one copy of i is worth in copies of j
        up, down = min(1 - part, other / ratio), min(part, (1 - other) / ratio)
        move = up if chance * (up + down) < down else -down
        part, other = part + move, other - move * ratio
        held = None
        for k, value in ((j, other), (i, part)):
            if value < 1e-9 or value > 1 - 1e-9:
                out[k] = (float(round(value)), True)
            else:
                held = (k, value)
    if held and not last:
        out[held[0]] = (held[1], False)
    elif held:
        i, part = held
        out[i] = (float(part >= 0.5), True)
        off = (out[i][0] - part) * rows[i][1]  # what rounding added to the source
        for k in order:
            change = rows[k][1] * (1 - 2 * out[k][0])
            if k != i and 0 < rows[k][0] < 1 and abs(off + change) < abs(off):
                out[k], off = (1 - out[k][0], True), off + change
    return out


def _settle(df: DataFrame) -> DataFrame:
    """One level of pairing within each (source, group)."""
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, ["source_no", "group"]):
            part, settled = zip(*round_pairs(list(zip(*(rows[c].to_pylist() for c in ("part", "size", "chance")), strict=True)), rows["last"][0].as_py()), strict=True)
            new = {"part": pa.array(part, pa.float64()), "settled": pa.array(settled, pa.bool_())}
            yield from pa.table({c: new.get(c, rows[c]) for c in names}).combine_chunks().to_batches()

    placed = df.repartition("source_no", "group").sortWithinPartitions("source_no", "group", "key")
    return placed.mapInArrow(run, df.schema)


def mix(docs: DataFrame, weights: tuple[float, ...], share: float = 1.0, most: float = 3.0, key: str = "doc_id", seed: int = 1) -> DataFrame:
    """How often each document of ``docs`` is taken: (key, size, source_size, target, copies).

    ``docs`` has the columns ``key``, ``source`` and ``text``; sizes are words. Null
    texts and texts without words have size 0 and no copies. Rows that repeat a key
    count as documents of their own; a null key is a key like any other.
    """
    sized = materialize(docs.select(F.col(key).alias("key"), "source", word_count(F.col("text")).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    plan = materialize(targets(sources, weights, share, most).withColumn("source_no", F.xxhash64(F.coalesce("source", F.lit("\0null")))))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    hashed = F.xxhash64("key", F.lit(seed))
    rows = (
        sized.join(plan, sized["source"].eqNullSafe(plan["source"]))
        .withColumn("rate", rate)
        .select(
            "key", "size", "source_size", "target", "source_no", "documents",
            F.floor(F.col("rate") + 1e-12).alias("whole"),
            F.when(F.col("size") > 0, F.greatest(F.col("rate") - F.floor(F.col("rate") + 1e-12), F.lit(0.0))).otherwise(F.lit(0.0)).alias("part"),
            ((hashed.bitwiseAND(F.lit((1 << 53) - 1))) / float(1 << 53)).alias("chance"),
            F.lit(False).alias("settled"),
        )
    )
    most_documents = plan.agg(F.max("documents")).first()[0] or 0
    done, group = [], float(GROUP)  # documents that one group of this level stands for
    while True:
        groups = F.ceil(F.col("documents") / group)
        dealt = rows.withColumn("group", F.pmod(F.xxhash64("key", F.lit(seed), F.lit(group)), F.greatest(groups, F.lit(1)))).withColumn("last", groups <= 1)
        rows = materialize(_settle(dealt).drop("group", "last"))
        done.append(rows.where("settled"))
        rows = rows.where("not settled")
        if most_documents <= group:
            break
        group *= GROUP / (OPEN + 1)
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("part")).otherwise(0).cast("long")
    return out.select(F.col("key").alias(key), "size", "source_size", "target", copies.alias("copies"))
