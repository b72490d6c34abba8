"""Toxicity scores from character n-grams.

A word's vector is the mean of learned vectors of its character n-grams (and of
the word itself), so misspelt and inflected forms share most of their vector with
words seen in training. Word vectors are averaged over short passages and go
through a linear softmax with two classes; vectors and softmax are learned
together with numpy. A text counts as toxic as its worst passage does, which keeps
a few insults in a long text from being averaged away: every passage of every
text is scored, and training follows the worst passage of each text.

Since everything before the softmax is linear, scoring a word takes one number per
n-gram; these numbers are all that the executors get.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.llm.caches import Recent
from linkloom.llm.columns import add_columns

WORD = re.compile(r"\w+")
GRAMS = (3, 4, 5)
BUCKETS = 1 << 18

#: Words per passage; passages start every half of that.
PASSAGE = 16

#: Training reads at most so many toxic and clean texts, none longer than TRAINING_CHARS.
TOXIC_TEXTS, CLEAN_TEXTS, TRAINING_CHARS = 1500, 5000, 50_000

#: Different words that training works on at once, which keeps its memory low.
BLOCK_WORDS = 20_000

#: Words whose score a Python worker keeps, and as many older ones.
CACHE_WORDS = 100_000

#: Characters scored at once.
BATCH_CHARS = 1 << 21


def gram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of the n-grams of all words, word by word, and where each word's begin."""
    marked = [f"<{w}>" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    first = np.cumsum(sizes) - sizes
    rest = np.repeat(first + sizes, sizes) - np.arange(len(codes))  # characters left in the word
    owner = np.repeat(np.arange(len(words)), sizes)
    factor, hashes, owners = np.uint64(0x100000001B3), [], []
    rolled = np.zeros(len(codes), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        rolled[: len(codes) - n + 1] = rolled[: len(codes) - n + 1] * factor + codes[n - 1 :]
        if n in GRAMS:
            fits = rest >= n
            hashes.append(rolled[fits] + np.uint64(n))
            owners.append(owner[fits])
    whole = np.add.reduceat(codes * (np.uint64(0x9E3779B97F4A7C15) ** (np.arange(len(codes)) - np.repeat(first, sizes) + 1).astype(np.uint64)), first)
    hashes.append(whole)
    owners.append(np.arange(len(words)))
    h, o = np.concatenate(hashes), np.concatenate(owners)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    order = np.argsort(o, kind="stable")
    counts = np.bincount(o, minlength=len(words))
    return (h >> np.uint64(46)).astype(np.int64)[order], np.cumsum(counts) - counts


def passages(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every passage over joined texts of ``sizes`` words, and the number of each text's first passage."""
    half = PASSAGE // 2
    counts = np.maximum(1, -(-(sizes - half) // half))
    first = np.cumsum(counts) - counts
    text_start = np.cumsum(sizes) - sizes
    step = np.arange(counts.sum()) - np.repeat(first, counts)
    start = np.repeat(text_start, counts) + step * half
    return start, np.minimum(start + PASSAGE, np.repeat(text_start + sizes, counts)), first


def worst(word_scores: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The highest passage mean of each text, with that passage's start and end; 0 for texts without words."""
    start, end, first = passages(sizes)
    total = np.concatenate(([0.0], np.cumsum(word_scores, dtype=np.float64)))
    means = (total[end] - total[start]) / np.maximum(end - start, 1)
    best = np.maximum.reduceat(means, first) if len(first) else means
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(means))))
    hits = np.flatnonzero(means == best[owner])
    chosen = hits[np.unique(owner[hits], return_index=True)[1]]
    return best, start[chosen], end[chosen]


@dataclass(frozen=True)
class ToxicityModel:
    """One number per n-gram bucket and the bias: what a word adds to the log-odds of its passage."""

    grams: bytes
    bias: float

    def score(self, df: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """``df`` with the probability (0 to 1) that each text is toxic.

        Null and empty texts get the probability of a text without evidence.
        """
        model = self

        def make():
            scorer = _scorer(model)
            return lambda texts: (scorer.score([t or "" for t in texts]),)

        return add_columns(df, [text], {score: T.DoubleType()}, make)


class Scorer:
    """Scores texts with a model, keeping the scores of words met before."""

    def __init__(self, model: ToxicityModel) -> None:
        self.grams, self.bias = np.frombuffer(model.grams, np.float32), model.bias
        self.known = Recent(CACHE_WORDS)

    def word_scores(self, words: list[str]) -> np.ndarray:
        self.known.make_room()
        older, absent = self.known.older, set(words).difference(self.known)
        self.known.update((w, older[w]) for w in absent if w in older)
        if new := [w for w in absent if w not in older]:
            buckets, first = gram_buckets(new)
            sums = np.add.reduceat(self.grams[buckets], first)
            self.known.update(zip(new, (sums / np.diff(np.append(first, len(buckets)))).tolist(), strict=True))
        return np.fromiter(map(self.known.__getitem__, words), np.float64, len(words))

    def score(self, texts: list[str]) -> np.ndarray:
        out, at = [np.zeros(0)], 0
        while at < len(texts):
            words: list[str] = []
            sizes, chars = [], 0
            while at < len(texts) and (not sizes or chars + len(texts[at]) <= BATCH_CHARS):
                found = WORD.findall(texts[at].lower())
                words += found
                sizes.append(len(found))
                chars += len(texts[at])
                at += 1
            out.append(worst(self.word_scores(words), np.array(sizes))[0] + self.bias)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -40, 40)))


@lru_cache(maxsize=1)  # a worker outlives its task, and so does what it keeps
def _scorer(model: ToxicityModel) -> Scorer:
    return Scorer(model)


def train(texts: list[str], toxic: np.ndarray, size: int = 8, steps: int = 80, rate: float = 0.3, least: int = 10, seed: int = 1) -> ToxicityModel:
    """Learn n-gram vectors and softmax weights together, by gradient steps over all texts at once.

    The first steps average whole texts, later ones follow each text's worst passage.
    Both classes weigh the same in the loss.
    """
    numbers: dict[str, int] = {}
    found = [np.array([numbers.setdefault(w, len(numbers)) for w in WORD.findall(t.lower())], np.int32) for t in texts]
    tokens, sizes = np.concatenate(found), np.array([len(x) for x in found])
    del found
    words, parts = list(numbers), []
    n, seen = len(words), np.bincount(tokens, minlength=len(words))
    del numbers
    blocks = [(i, min(i + BLOCK_WORDS, n)) for i in range(0, n, BLOCK_WORDS)]
    often = np.zeros(BUCKETS)
    for a, b in blocks:
        grams, first = gram_buckets(words[a:b])
        sizes_of = np.diff(np.append(first, len(grams)))
        often += np.bincount(grams, np.repeat(seen[a:b], sizes_of), BUCKETS)
        parts.append((grams.astype(np.int32), sizes_of))
    del words
    # N-grams met a few times only would let the model learn single texts by heart.
    used = np.flatnonzero(often >= least)
    place = np.full(BUCKETS, -1, np.int32)
    place[used] = np.arange(len(used))
    counts = np.concatenate([sizes_of for _, sizes_of in parts])
    some_of = np.concatenate([np.add.reduceat(place[grams] >= 0, np.cumsum(sizes_of) - sizes_of, dtype=np.int64) for grams, sizes_of in parts])
    buckets = np.concatenate([places[places >= 0] for places in (place[grams] for grams, _ in parts)])
    del parts
    ends = np.concatenate(([0], np.cumsum(some_of)))
    rng = np.random.default_rng(seed)
    y = np.asarray(toxic, float)
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    values = [rng.normal(0, 0.1, (len(used), size)), rng.normal(0, 0.5, (size, 2)), np.zeros(2)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    text_end = np.cumsum(sizes)
    for step in range(1, steps + 1):
        vectors, out, bias = values
        direction = out[:, 1] - out[:, 0]
        gram_scores, word_scores = vectors @ direction, np.zeros(n)
        for a, b in blocks:
            total = np.concatenate(([0.0], np.cumsum(gram_scores[buckets[ends[a] : ends[b]]])))
            word_scores[a:b] = np.diff(total[ends[a : b + 1] - ends[a]]) / counts[a:b]
        scores, start, end = worst(word_scores[tokens], sizes)
        if step <= steps // 6:
            start, end = text_end - sizes, text_end
            total = np.concatenate(([0.0], np.cumsum(word_scores[tokens])))
            scores = (total[end] - total[start]) / np.maximum(sizes, 1)
        error = (1 / (1 + np.exp(-np.clip(scores + bias[1] - bias[0], -40, 40))) - y) * weight
        spans = end - start
        at = np.repeat(start - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
        by_word = np.bincount(tokens[at], np.repeat(error / np.maximum(spans, 1), spans), n) / counts
        by_gram = np.zeros(len(used))
        for a, b in blocks:
            errors = np.repeat(by_word[a:b], some_of[a:b])
            hit = np.flatnonzero(errors)
            by_gram += np.bincount(buckets[ends[a] : ends[b]][hit], errors[hit], len(used))
        toward = vectors.T @ by_gram
        slopes = [np.outer(by_gram, direction), np.stack([-toward, toward], 1), np.array([-error.sum(), error.sum()])]
        for value, slope, (mean, size_of) in zip(values, slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            np.maximum(0.95 * size_of, np.abs(slope), out=size_of)
            # Between one step size for all and one for each: n-grams that many texts agree on move first.
            value -= rate * (1 - (step - 1) / steps) * mean / np.sqrt((size_of + 1e-12) * (size_of.max() + 1e-12))
    grams = np.zeros(BUCKETS, np.float32)
    grams[used] = values[0] @ (values[1][:, 1] - values[1][:, 0])
    return ToxicityModel(grams.tobytes(), float(values[2][1] - values[2][0]))


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Train on the texts of ``labelled``, which must be a bounded sample (see ``sample_ids``).

    Rows without a label, and texts longer than ``TRAINING_CHARS``, are left out. If
    a label is missing altogether, nothing can be learned and every text scores near 0.
    """
    rows = labelled.where(F.col(label).isNotNull() & (F.length(text) <= TRAINING_CHARS)).select(text, F.col(label).cast("int").alias(label)).toPandas()
    if rows[label].nunique() < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32).tobytes(), -40.0)
    return train(rows.pop(text).tolist(), rows[label].to_numpy())


def sample_ids(labels: DataFrame, key: str = "doc_id", label: str = "toxic", toxic: int = TOXIC_TEXTS, clean: int = CLEAN_TEXTS) -> DataFrame:
    """At most ``toxic`` and ``clean`` keys of either label, picked by hash, so reruns pick the same."""
    picked = [labels.where(F.col(label) == value).select(key, label).orderBy(F.xxhash64(key), key).limit(n) for value, n in ((1, toxic), (0, clean))]
    return picked[0].union(picked[1])
