"""Approximate nearest neighbours by cross-polytope hashing, with exact scores.

Vectors are turned by random signs and fast Hadamard transforms, several times over;
the signed axis nearest to the turned vector is its bucket. Each of ``TABLES``
tables has its own turns. A query looks into the ``PROBES`` buckets whose axes are
nearest to it, and is compared exactly with every vector there, so the hashing only
decides what is compared.

Equal vectors are searched once: their smallest ids stand for them, as many as any
answer can hold. Buckets are cut into blocks of bounded size, and a block sends on
only its best candidates per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.llm.columns import sorted_groups
from linkloom.session import materialize

TABLES, PROBES = 10, 14

#: Rows of one bucket that one block holds, on average.
BLOCK_ROWS = 2048


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.concatenate((pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]), axis=2).reshape(n, width)
        half *= 2
    return rows


def turned(vectors: np.ndarray, table: int) -> np.ndarray:
    """``vectors`` after the pseudo-random rotation of ``table``: signs and transform, three times."""
    width = 1 << max(0, (vectors.shape[1] - 1).bit_length())
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, width))
    out = np.zeros((len(vectors), width))
    out[:, : vectors.shape[1]] = vectors
    for row in signs:
        out = hadamard(out * row) / np.sqrt(width)
    return out


def buckets(vectors: np.ndarray, table: int, probes: int = 1) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector, nearest first: axis i is 2i, its opposite 2i + 1."""
    axes = turned(vectors, table)
    both = np.stack((axes, -axes), 2).reshape(len(axes), -1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _place(tables: int, probes: int, blocks: int):
    """Each vector's bucket in every table as ``role`` 0, and each query's probes as ``role`` 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                widths = rows["vector"].value_lengths().to_numpy()
                for width in np.unique(widths):
                    part = rows.filter(pa.array(widths == width))
                    vectors = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)
                    asks = np.flatnonzero(part["asks"].to_numpy(zero_copy_only=False))
                    block = part["rep"].to_numpy() // 20 % blocks
                    for table in range(tables):
                        found = buckets(vectors, table, probes)
                        places = [(np.arange(len(vectors)), found[:, 0], block, 0)]
                        places += [(asks, found[asks, p], np.full(len(asks), b), 1) for p in range(min(probes, found.shape[1])) for b in range(blocks)]
                        for which, bucket, b, role in places:
                            n, some = len(which), part.take(pa.array(which))
                            key = ((int(width) * tables + table) * 2 * (1 << 20) + bucket) * blocks + b
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(key, pa.int64()), pa.array(np.full(n, role), pa.int32()), some["rep"], some["ids"], some["vector"]], ["place", "role", "rep", "ids", "vector"]
                            )

    return run


def _search(k: int):
    """The ``k`` best ids in each place for each query there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["place"]):
            role = group["role"].to_numpy()
            if role.min() or not role.max():
                continue
            width = len(group["vector"][0])
            vectors = group["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)
            asks, have, ids = np.flatnonzero(role), np.flatnonzero(role == 0), group["ids"].to_pylist()
            reps, found = group["rep"].to_numpy(), []
            for at in range(0, len(asks), 256):
                some = asks[at : at + 256]
                near = vectors[some] @ vectors[have].T
                last = max(len(have) - k - 1, 0)
                least = np.partition(near, last, axis=1)[:, last] - 1e-12 * np.abs(near).max(axis=1)  # all that tie for the last place stay
                for q, enough in zip(some, near >= least[:, None], strict=True):
                    order = have[enough]
                    scores = (vectors[order] * vectors[q]).sum(1).tolist()  # the same for a pair wherever it meets
                    hits = sorted((-s, i) for s, o in zip(scores, order, strict=True) for i in ids[o])[: k + 1]
                    found.append((int(reps[q]), [{"away": s, "id": i} for s, i in hits]))
            hit = pa.list_(pa.struct([("away", pa.float64()), ("id", pa.int64())]))
            yield pa.RecordBatch.from_arrays([pa.array([r for r, _ in found], pa.int64()), pa.array([h for _, h in found], hit)], ["rep", "hits"])

    return run


def nearest(vectors: DataFrame, queries, k: int = 20, key: str = "vec_id", vector: str = "embedding", tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, key, score): for each row that meets the condition ``queries``, its ``k`` nearest others.

    Nearness is the inner product in double precision; ties go to the smaller key.
    The index is exact for unit vectors; vectors of other lengths are found by direction.
    Vectors that are null, zero or hold null or non-finite components, and rows
    without a key, take no part. Rows that repeat a key and vector count once.
    """
    ok = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    kind = "array<float>" if isinstance(vectors.schema[vector].dataType.elementType, T.FloatType) else "array<double>"  # single precision moves half the bytes
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast(kind).alias("vector"), queries.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & ok).withColumn("same", F.xxhash64("vector")).dropDuplicates(["id", "same"])
    first = rows.withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("n") <= k + 1)
    copies = first.groupBy("vector").agg(F.min("id").alias("rep"), F.sort_array(F.collect_list("id")).alias("ids"))
    asking = rows.where("asks").groupBy("vector").agg(F.lit(True).alias("asks"))
    distinct = materialize(copies.join(asking, "vector", "left").withColumn("asks", F.coalesce("asks", F.lit(False))))
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = max(1, round(distinct.count() / (2 * width * BLOCK_ROWS)))

    def search(rows: DataFrame, tables: int, probes: int) -> DataFrame:
        placed = rows.select("rep", "ids", "vector", "asks").mapInArrow(_place(tables, probes, blocks), f"place long, role int, rep long, ids array<long>, vector {kind}")
        hits = placed.repartition("place").sortWithinPartitions("place").mapInArrow(_search(k), "rep long, hits array<struct<away: double, id: long>>")
        best = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, tables * (k + 1))  # a vector is met once a table at most
        return hits.groupBy("rep").agg(F.slice(F.array_distinct(best), 1, k + 1).alias("hits"))

    best = materialize(search(distinct, tables, probes))
    # Where the buckets held too few, as in a small table, a query looks into every bucket.
    enough = best.where(F.size("hits") > k)
    short = distinct.where("asks").join(enough, "rep", "left_anti").select("rep", F.lit(True).alias("asks"))
    if not short.isEmpty():
        again = distinct.drop("asks").join(short, "rep", "left").withColumn("asks", F.coalesce("asks", F.lit(False)))
        best = enough.union(search(again, 1, 4 * width))
    queries_of = rows.where("asks").select("id", "vector").join(distinct.select("vector", "rep"), "vector").select("id", "rep")
    answered = queries_of.join(best, "rep").withColumn("hits", F.slice(F.filter("hits", lambda h: h["id"] != F.col("id")), 1, k))
    return answered.select(F.col("id").alias("query_id"), F.posexplode("hits").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias(key), (-F.col("hit.away")).alias("score")
    )
