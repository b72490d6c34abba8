"""Near-duplicate documents by HyperMinHash, confirmed on whole shingle sets.

A document's set holds its distinct runs of five words, as 64-bit hashes. One hash
per shingle is enough for the sketch: its upper bits choose one of 256 registers,
and each register keeps only the leading-zero count and the first mantissa bits of
its smallest hash. Registers are cut into bands; documents that share a band may
be alike.

1. Documents with equal sets become one (large groups of copies end here).
2. Band matches join documents into clusters, by ids only.
3. Each cluster's sets meet in tasks of bounded size. There the registers give an
   estimate of the likeness, corrected for registers that agree by chance; pairs
   that may reach the threshold and are not connected yet are compared set by set.
   Small sets are compared without an estimate, which a few shingles make too rough.
4. Confirmed links form the components.

At a likeness of 0.75 two documents share none of the 51 bands with a probability
of about one in a million. With a few shingles it is more, since two that fall into
one register hide each other; small sets therefore have the bands of two sketches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.llm.columns import add_columns, sorted_groups
from linkloom.llm.components import components
from linkloom.llm.slices import join_groups, slices_held
from linkloom.llm.words import mix, runs, word_hashes
from linkloom.session import materialize

SHINGLE = 5
REGISTERS, MANTISSA, BAND = 256, 10, 5

#: Shingles that one task compares at once; larger clusters are cut into blocks that meet in pairs.
BLOCK_SHINGLES = 500_000

#: Estimates may be off by so much (five standard errors at the threshold).
MARGIN = 0.135

#: Sets with fewer shingles are compared without an estimate.
FEW_SHINGLES = 100

#: Sets with fewer shingles get a second sketch. All that a set of few can be like at a threshold of 0.75 are among them.
MANY_SHINGLES = FEW_SHINGLES * 4 // 3

#: Chance that two different minima leave the same register.
CHANCE = 0.7 / (1 << MANTISSA)

_FLOORS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(56)

#: For each register, the order in which it looks for another to copy if it got no shingle.
_TURNS = np.argsort(mix(np.arange(REGISTERS * REGISTERS, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1).argsort(axis=1)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    words, counts = word_hashes(texts, lower=True)
    shingles, at = runs(words, SHINGLE), 0
    for n in counts.tolist():
        yield np.unique(shingles[at : at + n - SHINGLE + 1] if n >= SHINGLE else runs(words[at : at + n], n))
        at += n


def registers(shingles: np.ndarray) -> np.ndarray:
    """The compressed registers of a sorted, non-empty set."""
    first = np.searchsorted(shingles, _FLOORS)
    filled = np.diff(first, append=len(shingles)) > 0
    least = shingles[first[filled]] & np.uint64((1 << 56) - 1)
    # A float's exponent is the leading-zero count; its upper mantissa bits follow.
    packed = (least.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)).astype(np.uint32)
    out = np.zeros(REGISTERS, np.uint32)
    out[filled] = packed
    if len(packed) < REGISTERS:
        out[~filled] = packed[_TURNS[np.ix_(~filled, filled)].argmin(1)]
    return out


def bands(found: np.ndarray) -> np.ndarray:
    """One key per band of registers."""
    n = REGISTERS // BAND
    values = found[: n * BAND].astype(np.uint64).reshape(n, BAND)
    keys = np.arange(1, n + 1, dtype=np.uint64)
    for i in range(BAND):
        keys = mix(keys + values[:, i])
    return keys.view(np.int64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The bands of a set; a small one has those of a second sketch too, from its hashes mixed anew."""
    first = bands(registers(shingles))
    return first if len(shingles) >= MANY_SHINGLES else np.concatenate([first, ~bands(registers(np.sort(mix(shingles))))])


def _sketch(texts: list[str | None]) -> tuple:
    sizes, first, second, keys = [], [], [], []
    for s in shingle_sets(texts):
        sizes.append(len(s))
        first.append(int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0)
        second.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
        keys.append(band_keys(s) if len(s) else None)
    return sizes, first, second, keys


def _sets(texts: list[str | None]) -> tuple:
    return ([s.tobytes() for s in shingle_sets(texts)],)


def linked(sets: list[np.ndarray], threshold: int) -> list[int]:
    """For each set the smallest index it is connected to, by pairs with ``100 * common >= threshold * all``."""
    n, root = len(sets), np.arange(len(sets))
    found = np.stack([registers(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    present = np.zeros(numbers.max() + 1, bool)
    for i in range(n - 1):
        open_ = np.flatnonzero(root[i + 1 :] != root[i]) + i + 1
        # Sets that differ too much in size can't reach the threshold, whatever they hold.
        open_ = open_[100 * np.minimum(sizes[open_], sizes[i]) >= threshold * np.maximum(sizes[open_], sizes[i])]
        few = np.minimum(sizes[open_], sizes[i]) < FEW_SHINGLES
        agree = (found[open_[~few]] == found[i]).mean(1)
        few[~few] = (agree - CHANCE) / (1 - CHANCE) >= threshold / 100 - MARGIN
        near = open_[few]
        if not len(near):
            continue
        own = numbers[starts[i] : starts[i] + sizes[i]]
        present[own] = True
        spans = sizes[near]
        at = np.repeat(starts[near] - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
        common = np.add.reduceat(present[numbers[at]], np.cumsum(spans) - spans, dtype=np.int64)
        present[own] = False
        for other in np.unique(root[near[100 * common >= threshold * (sizes[i] + spans - common)]]):
            low, high = sorted((root[i], other))
            root[root == high] = low
    return root.tolist()


def _compare(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["cluster", "low", "high"]):
            ids = group["key"].to_pylist()
            roots = linked([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], threshold)
            pairs = [(ids[r], ids[i]) for i, r in enumerate(roots) if r != i]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*pairs, strict=True) if pairs else ([], []))], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: int = 75) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every document.

    Documents are linked when ``100 * common shingles >= threshold * all shingles``;
    ``component_id`` is the smallest key reachable over links, and ``kept`` marks the
    one document of each component that has it. Words compare without regard to the
    case of A-Z. Documents without words link with nothing. ``key`` is a long and
    should be unique: rows that repeat one count as one document in links, and each
    is returned. A row with a null key is kept and links with nothing.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sketch = {"n": T.LongType(), "set_a": T.LongType(), "set_b": T.LongType(), "bands": T.ArrayType(T.LongType())}
    sketched = materialize(add_columns(source, ["text"], sketch, lambda: _sketch).drop("text"))
    same = ["n", "set_a", "set_b"]
    usable = sketched.where("n > 0 AND key IS NOT NULL")
    distinct = materialize(usable.groupBy(same).agg(F.min("key").alias("key"), slices_held("key")))
    banded = usable.select("key", "bands").join(distinct, "key", "left_semi").select("key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    clusters = components(banded.join(shared, "band").where("key > first").select(F.col("first").alias("a"), F.col("key").alias("b")))
    clusters = materialize(clusters.select(F.col("node").alias("key"), F.col("component").alias("cluster")).join(distinct.select("key", "n"), "key"))

    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"), slices_held("key"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    placed = join_groups(clusters, blocks, ["cluster"], ["key"]).withColumn("own", own).select("key", "cluster", "own", others.alias("others"))
    sets = add_columns(source.join(placed, "key"), ["text"], {"shingles": T.BinaryType()}, lambda: _sets).drop("text")
    met = sets.select("key", "cluster", "own", F.explode("others").alias("other"), "shingles")
    met = met.select("key", "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "shingles")
    links = met.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high", "key").mapInArrow(_compare(threshold), "a long, b long")

    found = components(links).withColumnRenamed("node", "key")
    named = distinct.join(found, "key", "left").select(*same, F.coalesce("component", "key").alias("component"), "slices")
    out = join_groups(sketched.drop("bands"), named, same, ["key"], "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component", "key"))
    return out.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))
    )
