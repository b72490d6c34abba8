"""Near-duplicates and repeated passages against brute force over small made-up corpora."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

from linkloom.llm.near_dedup import band_keys, linked, near_duplicates
from linkloom.llm.substring_dedup import remove_repeats


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: copies, edited copies, shared passages and odd rows."""
    rng = random.Random(3)

    def words(n):
        return [f"w{rng.randrange(4000)}" for _ in range(n)]

    texts: list = [None, "", " \n ", "one", "One", "two words", "a b c d e"]
    for size in (8, 40, 200, 900):
        for _ in range(6):
            base = words(size)
            texts += [" ".join(base)] * rng.randint(1, 3)
            for part in (0.005, 0.02, 0.05):
                texts.append("\n".join(w if rng.random() > part else "edit" + w for w in base))
    shared = words(60)
    texts += [" ".join(words(rng.randrange(50)) + shared[rng.randrange(20) :] + words(9)) for _ in range(30)]
    texts.append(" ".join(shared[:34]))
    texts.append(" ".join(["same"] * 80))
    return list(enumerate(texts))


def lowered(text):
    return [w.lower() for w in (text or "").encode().split()]


def test_near_duplicates_equal_brute_force(spark, corpus):
    sets = {}
    for i, text in corpus:
        w = lowered(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    expected = {(i, len(sets[i]), top(i), top(i) == i) for i in sets}
    df = spark.createDataFrame(corpus, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(df).collect()} == expected


@pytest.mark.parametrize("spacing", [True, False])
def test_repeated_passages_equal_brute_force(spark, corpus, spacing):
    found = {i: (t or "").encode().split() for i, t in corpus}
    count = Counter(tuple(w[k : k + 35]) for w in found.values() for k in range(len(w) - 34))
    df = spark.createDataFrame([(i, t, "kept") for i, t in corpus], "doc_id long, text string, n_words string").withColumnRenamed("n_words", "source")
    rows = {r.doc_id: r for r in remove_repeats(df, spacing=spacing).collect()}
    assert len(rows) == len(corpus)
    for i, w in found.items():
        gone = {p for k in range(len(w) - 34) if count[tuple(w[k : k + 35])] > 1 for p in range(k, k + 35)}
        left = [x.decode() for p, x in enumerate(w) if p not in gone]
        assert (rows[i].n_words, rows[i].n_removed, rows[i].source) == (len(w), len(gone), "kept")
        assert (rows[i].text.split() == left) if spacing else (rows[i].text == " ".join(left))
        if spacing and not gone:
            assert rows[i].text == (dict(corpus)[i] or "")


def test_odd_rows(spark):
    long_text = " ".join(f"a{i}" for i in range(60))
    df = spark.createDataFrame([(None, long_text), (5, long_text), (5, long_text), (7, "x"), (7, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(df).collect()) == [0, 0, 60, 60, 60]
    assert sorted((r.doc_id or 0, r.kept) for r in near_duplicates(df).collect()) == [(0, True), (5, True), (5, True), (7, True), (7, True)]
    assert near_duplicates(df.limit(0)).count() == remove_repeats(df.limit(0)).count() == 0


def test_one_row_of_equal_documents_stays_whole(spark):
    """Ids that repeat or are null must not let a text through twice, or the passages stage cuts it from both."""
    text, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(5, text), (5, text), (None, text), (5, other), (None, "alone"), (None, "by itself")]
    df = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    left = corpus_pipeline.drop_repeated_passages(spark, corpus_pipeline.drop_near_duplicates(spark, df, ""), "")
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "alone"), (0, "by itself"), (5, text), (5, other)]


def test_small_sets_are_found_and_linked():
    """Three of four shingles in common, where two fall into one register and so look less alike than they are."""
    sets = [
        [3174996270019361235, 15184696909217023712, 15202973677404994545, 15298573421952652292],
        [2344401395244547282, 2372175311619051864, 9293426179856139816, 14171660406554724840],
    ]
    for whole, part in ((sets[0], sets[0][1:]), (sets[1], sets[1][:3])):
        a, b = np.array(whole, np.uint64), np.array(part, np.uint64)
        assert linked([a, b], 75) == [0, 0]
        assert set(band_keys(a).tolist()) & set(band_keys(b).tolist())
