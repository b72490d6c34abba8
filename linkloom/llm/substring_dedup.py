"""Removal of passages that occur more than once in a corpus.

A word goes if a window of ``WINDOW`` consecutive words around it starts anywhere
else too, in the same document or another. The corpus is its own reference here, so
an automaton over all of it could be neither broadcast nor kept in one task; equal
windows are found by counting their hashes instead, in three steps that keep the
counted rows few:

1. Every window names the run of ``ANCHOR`` words in it with the smallest hash.
   Equal windows name equal anchors, and a text has few distinct ones, so counting
   anchors rules out most windows.
2. Windows whose anchor occurs again are hashed whole and counted.
3. Each document's repeated windows are joined to its text, and their words dropped.

Documents with equal texts count as one text that occurs twice. Texts travel
compressed; sorted counts of a common passage are added up before they are shuffled.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.llm.columns import add_columns
from linkloom.llm.words import mix, runs, word_hashes
from linkloom.session import materialize

WINDOW, ANCHOR = 35, 8
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the anchor runs of a text's words, and for each window the position of its anchor."""
    shingles, span = runs(words, ANCHOR), window - ANCHOR + 1
    n = len(words) - window + 1
    # The smallest of each span of hashes, by doubling; ties go to the first.
    place = np.arange(len(shingles))
    width = 1
    while width < span:
        step = min(width, span - width)
        left, right = place[:-step], place[step:]
        place = np.where(shingles[right] < shingles[left], right, left)
        width += step
    return shingles, place[:n]


def _pack(text: Column) -> Column:
    """A text's UTF-8 bytes, compressed for the shuffle; null counts as empty."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: zstandard.compress((t or "").encode("utf-8", "surrogatepass"), 3))

    return pack(text)


def _unpack(data: bytes) -> str:
    return zstandard.decompress(data).decode("utf-8", "surrogatepass")


def _scan(window: int):
    def scan(texts: list[str | None]) -> tuple:
        words, counts = word_hashes(texts)
        sizes, first, second, found, at = counts.tolist(), [], [], [], 0
        for n in sizes:
            own = words[at : at + n]
            at += n
            placed = mix(own + np.arange(n, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
            first.append(int(np.bitwise_xor.reduce(placed).view(np.int64)) if n else 0)
            second.append(int(placed.sum(dtype=np.uint64).view(np.int64)))
            if n >= window:
                shingles, place = anchors(own, window)
                found.append(shingles[np.unique(place)].view(np.int64))
            else:
                found.append(None)
        return sizes, first, second, found

    return scan


def _windows(window: int):
    def hashes(packed: list[bytes], again: list[list[int]]) -> tuple:
        starts, keys = [], []
        for data, repeated in zip(packed, again, strict=True):
            words, _ = word_hashes([_unpack(data)])
            shingles, place = anchors(words, window)
            open_ = np.flatnonzero(np.isin(shingles, np.array(repeated, np.int64).view(np.uint64))[place])
            starts.append(open_.astype(np.int32))
            keys.append(runs(words, window)[open_].view(np.int64))
        return starts, keys

    return hashes


def _without(text: str, gone: np.ndarray) -> str:
    """``text`` less the words marked in ``gone``; white space between the others stays."""
    out, end = [], 0
    for word, out_of in zip(WORD.finditer(text), gone.tolist(), strict=True):
        if not out_of:
            out.append(text[end : word.end()])
        end = word.end()
    return "".join([*out, text[end:]]) if not gone.all() else ""


def _drop(window: int, spacing: bool):
    def drop(packed: list[bytes], starts: list[list[int] | None], copied: list[bool]) -> tuple:
        sizes, removed, kept = [], [], []
        for data, repeated, all_ in zip(packed, starts, copied, strict=True):
            text = _unpack(data)
            words = text.encode("utf-8", "surrogatepass").split()
            gone = np.full(len(words), all_ and len(words) >= window)
            if repeated and not gone.any():
                ends = np.bincount(np.array(repeated) + window, minlength=len(words) + 1)
                gone = np.cumsum(np.bincount(repeated, minlength=len(words) + 1) - ends)[:-1] > 0
            sizes.append(len(words))
            removed.append(int(gone.sum()))
            if spacing:
                kept.append(_without(text, gone) if removed[-1] else text)
            else:
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]).decode("utf-8", "surrogatepass"))
        return kept, sizes, removed

    return drop


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, spacing: bool = True) -> DataFrame:
    """``docs`` with ``text`` less its repeated words, and the new columns n_words and n_removed.

    Words are parted by ASCII white space. With ``spacing`` the white space between the
    words left stays as it was, and texts without repeats are unchanged; otherwise one
    space joins the words. A null text becomes an empty one. Rows are told apart by key
    and text together, so rows that repeat a key, or have none, each get their own result.
    """
    others = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]
    source = docs.select(F.xxhash64(key, text).alias("__id"), *others, F.col(text).alias("__text"))
    ids = source.select(F.col("__id").alias("id"), F.col("__text").alias("text"))
    scanned = {"n_words": T.LongType(), "text_a": T.LongType(), "text_b": T.LongType(), "anchors": T.ArrayType(T.LongType())}
    scanned = materialize(add_columns(ids, ["text"], scanned, lambda: _scan(window)).drop("text").where("anchors IS NOT NULL"))

    same = ["n_words", "text_a", "text_b"]
    texts = scanned.groupBy(same).agg(F.min("id").alias("leader"), F.count("*").alias("copies"))
    marks = scanned.join(texts.select("leader"), F.col("id") == F.col("leader"), "left_semi").select("id", F.explode("anchors").alias("anchor"))
    again = marks.groupBy("anchor").count().where("count > 1").select("anchor")
    again = marks.join(again, "anchor").groupBy("id").agg(F.collect_list("anchor").alias("again"))

    packed = ids.select("id", _pack(F.col("text")).alias("packed"))
    hashes = {"starts": T.ArrayType(T.IntegerType()), "hashes": T.ArrayType(T.LongType())}
    found = materialize(add_columns(packed.join(again, "id"), ["packed", "again"], hashes, lambda: _windows(window)).select("id", "starts", "hashes"))
    found = found.select("id", F.explode(F.arrays_zip("starts", "hashes")).alias("w")).select("id", "w.starts", "w.hashes")
    repeated = found.groupBy("hashes").count().where("count > 1").select("hashes")
    repeated = found.join(repeated, "hashes").groupBy("id").agg(F.collect_list("starts").alias("starts"))

    copied = scanned.join(texts.where("copies > 1"), same).select("id").distinct().withColumn("copied", F.lit(True))
    marked = copied.join(repeated, "id", "full").select(F.col("id").alias("__id"), F.col("starts").alias("__starts"), F.coalesce("copied", F.lit(False)).alias("__copied"))
    out = source.select("__id", *others, _pack(F.col("__text")).alias("__packed")).join(marked, "__id", "left").withColumn("__copied", F.coalesce("__copied", F.lit(False)))
    results = {text: T.StringType(), "n_words": T.LongType(), "n_removed": T.LongType()}
    out = add_columns(out, ["__packed", "__starts", "__copied"], results, lambda: _drop(window, spacing))
    return out.select(*[c for c in docs.columns if c in others or c == text], "n_words", "n_removed")
