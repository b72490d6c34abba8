"""Ranked search: the documents that match each of many short texts best, by exact whole-number scores.

A term is a run of letters and digits: ASCII ones, in lower case, and all other
characters outside ASCII. Rare terms weigh more, repeated ones saturate, and long
documents count for less. Every score is a sum of whole numbers, so results do not
depend on how the documents are dealt out.

Items are scored in blocks against tiles of documents, as matrix products: impacts of
the tile's terms times their weights in the items. Products run in double precision,
which is exact while sums stay below 2**53; ``TILE_TERMS`` keeps them there.
Each task hands on only its best documents per item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes as they count in terms: A-Z in lower case, other ASCII but digits and a-z as gaps.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

#: Items and bytes of their texts that one pass over the documents serves; more items take more passes.
BLOCK_ITEMS, BLOCK_BYTES = 512, 1 << 20

#: Documents and terms per matrix product. A weight is below 2**16 and an impact at most 10**6,
#: so a sum over this many terms stays below 2**47.
TILE_DOCUMENTS, TILE_TERMS = 256, 2048

#: Stands for a null document id, so that such documents come last among equal scores.
_NO_ID = np.iinfo(np.int64).max


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats; null has none."""
    return (text or b"").translate(_FOLD).split()


class Block:
    """The terms of some items: ``numbers`` gives each term's place, ``items[starts[t]:starts[t + 1]]`` the items that hold it."""

    def __init__(self, texts: list[bytes | None]) -> None:
        held: dict[bytes, list[int]] = {}
        for i, text in enumerate(texts):
            for term in set(terms(text)):
                held.setdefault(term, []).append(i)
        self.size = len(texts)
        self.numbers = {t: n for n, t in enumerate(sorted(held))}
        lists = [held[t] for t in self.numbers]
        self.starts = np.cumsum([0, *map(len, lists)])
        self.items = np.array([i for x in lists for i in x], np.int64)

    def counts(self, text: bytes | None) -> tuple[int, dict[int, int]]:
        """The number of all terms of a document, and how often it holds each of the block's."""
        found = terms(text)
        often = Counter(found)
        return len(found), {self.numbers[t]: often[t] for t in often.keys() & self.numbers.keys()}


def _document_counts(docs: DataFrame, block) -> tuple[int, int, dict[int, int]]:
    """Documents with terms, all their terms, and the number of documents that hold each term of the block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, totals = block.value, Counter()
        for batch in batches:
            for text in batch.column(1):
                n, found = own.counts(text.as_py())
                totals.update(found.keys())
                totals.update({-1: n > 0, -2: n})
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int64()), pa.array(totals.values(), pa.int64())], ["term", "n"])

    sums = dict(docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())  # one row per term of the block
    return sums.pop(-1, 0), sums.pop(-2, 0), sums


class Best:
    """The best documents met so far for each item: higher scores first, then smaller ids."""

    def __init__(self, items: int, top: int) -> None:
        self.top, self.room = top, 4 * top * items
        self.least = np.ones(items, np.int64)  # the score that a document needs
        self.rows = np.zeros((3, 0), np.int64)  # item, score, id

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer a tile of documents; ``scores`` has a row per document and a column per item."""
        document, item = np.nonzero(scores >= self.least)
        self.rows = np.concatenate((self.rows, [item, scores[document, item], ids[document]]), axis=1)
        if self.rows.shape[1] > self.room:
            self.prune()

    def prune(self) -> None:
        item, score, ids = self.rows
        self.rows = self.rows[:, np.lexsort((ids, -score, item))]
        item = self.rows[0]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = self.rows[:, place == self.top - 1]
        self.least[last[0]] = last[1]
        self.rows = self.rows[:, place < self.top]


def tile_scores(block: Block, weights: np.ndarray, found: list[dict[int, int]], damping: list[int]) -> np.ndarray:
    """Scores of a tile of documents (rows) for the block's items (columns)."""
    sizes = [len(x) for x in found]
    row = np.repeat(np.arange(len(found)), sizes)
    often = np.fromiter((n for x in found for n in x.values()), np.int64, len(row))
    impact = 1_000_000_000 * often // (1000 * often + 8 * np.repeat(np.array(damping, np.int64), sizes))
    used, place = np.unique(np.fromiter((t for x in found for t in x), np.int64, len(row)), return_inverse=True)
    scores = np.zeros((len(found), block.size), np.int64)
    for at in range(0, len(used), TILE_TERMS):
        own, here = used[at : at + TILE_TERMS], (place >= at) & (place < at + TILE_TERMS)
        impacts = np.zeros((len(found), len(own)))
        impacts[row[here], place[here] - at] = impact[here]
        holders = np.zeros((len(own), block.size))
        for i, (start, end) in enumerate(zip(block.starts[own], block.starts[own + 1], strict=True)):
            holders[i, block.items[start:end]] = weights[own[i]]
        scores += (impacts @ holders).astype(np.int64)
    return scores


def _best_of_tasks(docs: DataFrame, block, top: int) -> DataFrame:
    """(item, doc_id, score): each task's best documents for every item of the block."""
    n_documents, n_terms, holding = _document_counts(docs, block)
    weights = np.zeros(len(block.value.numbers))
    for term, n in holding.items():
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = block.value
        best = Best(own.size, top)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCUMENTS):
                ids, texts = batch.slice(at, TILE_DOCUMENTS).columns
                lengths, found = zip(*(own.counts(text.as_py()) for text in texts), strict=True)
                damping = [10 + 90 * n * n_documents // max(n_terms, 1) for n in lengths]
                best.add(ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False), tile_scores(own, weights, list(found), damping))
        best.prune()
        item, points, ids = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=ids == _NO_ID), pa.array(points)], ["item", "doc_id", "score"])

    return docs.mapInArrow(score, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best documents for every item: (item_id, rank, doc_id, score), ranks from 1.

    ``docs`` has a whole-number ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are not read. Only scores above 0 count, and equal scores go
    by ascending id, null last. Null and empty texts match nothing. Documents that repeat
    an id are ranked as documents of their own; items equal in id and text count once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    items = items.select("item_id", "text").distinct()
    n, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(n / BLOCK_ITEMS), math.ceil(size / BLOCK_BYTES))
    found = []
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).select("item_id", F.col("text").cast("binary")).collect()
        block = spark.sparkContext.broadcast(Block([r.text for r in rows]))
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = _best_of_tasks(docs, block, top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found.append(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
