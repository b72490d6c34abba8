"""Neighbours against brute force; fingerprints, mixing and toxicity on small made-up rows."""

from __future__ import annotations

import gc
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.llm import fingerprints, mixing, neighbours, toxicity


def test_neighbours(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 24))
    vectors = centres[rng.integers(0, 20, 900)] + 0.7 * rng.normal(size=(900, 24))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[300:420] = vectors[0]  # a large group of equal vectors
    odd = [(1000, None), (1020, [0.0] * 24), (1040, [None] + [1.0] * 23), (1060, [float("nan")] * 24), (None, vectors[3].tolist())]
    df = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")
    got: dict = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, 900, 20))
    hits = 0
    for q, found in got.items():
        scores = np.round(vectors @ vectors[q], 12)
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:20]
        assert sorted(found) == list(range(1, 21)) and q not in [v for v, _ in found.values()]
        assert all(abs(s - scores[v]) < 1e-9 for v, s in found.values())
        hits += len({v for v, _ in found.values()} & set(best))
    assert hits >= 0.9 * 20 * len(got)
    assert [v for _, (v, _) in sorted(got[0].items())] == list(range(300, 320))  # ties go to smaller ids
    single = neighbours.nearest(df.selectExpr("vec_id", "cast(embedding as array<float>) as embedding"), F.col("vec_id") == 20).collect()
    near = vectors.astype(np.float32).astype(float)
    assert all(abs(r.score - near[20] @ near[r.vec_id]) < 1e-14 for r in single) and len(single) == 20  # scores stay in double precision
    few = neighbours.nearest(df.where("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4]
    assert neighbours.nearest(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_hadamard_equals_the_matrix():
    m = np.array([[1.0]])
    while len(m) < 8:
        m = np.block([[m, m], [m, -m]])
    x = np.random.default_rng(2).normal(size=(5, 8))
    assert np.allclose(neighbours.hadamard(x), x @ m)


def test_fingerprints(spark):
    rng = np.random.default_rng(5)
    long = "".join(rng.choice(list("abcdefgh "), 40_000))
    edited, part = long[:30_000] + "".join(rng.choice(list("ijklmn "), 10_000)), long[5_000:15_000]
    likeness, _ = fingerprints.shares(fingerprints.fingerprint(long), fingerprints.fingerprint(edited))
    _, held = fingerprints.shares(fingerprints.fingerprint(part), fingerprints.fingerprint(long))
    assert abs(likeness - 0.6) < 0.08 and held > 0.95
    both = fingerprints.merge(fingerprints.fingerprint(long), fingerprints.fingerprint(edited))
    assert fingerprints.shares(fingerprints.fingerprint(edited), both)[1] == 1.0
    df = spark.createDataFrame([(None, "x"), ("", "y"), ("ab", "z")], "text string, fingerprint string")
    rows = fingerprints.add_likeness(fingerprints.add_fingerprints(df).withColumn("none", F.lit(None).cast("string")), "fingerprint", "none").collect()
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint and rows[0].likeness is None


def test_mixing_meets_targets_and_is_repeatable(spark):
    rng = np.random.default_rng(4)
    sources = [None, "a", "b", "c", "d"]
    rows = [(i, sources[int(i**0.5) % 5], "w " * int(rng.pareto(1.6) * 20 + 1)) for i in range(3000)]
    rows += [(3000, "a", None), (3001, "b", " \n"), (None, "c", "x y"), (3002, "e", "tiny source"), (3003, "f", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    first = {(r.doc_id, r["size"]): r for r in mixing.mix(df, (5, 2, 1)).collect()}
    again = {(r.doc_id, r["size"]): r for r in mixing.mix(df.repartition(7), (5, 2, 1)).collect()}
    assert first == again and len(first) == len(rows)
    names = {i: s for i, s, _ in rows}
    total = sum(r["size"] for r in first.values())
    target, taken, own, longest = {}, {}, {}, {}
    for (i, _), r in first.items():
        assert 0 <= r.copies <= 3
        s = names[i]
        target[s], own[s] = r.target, r.source_size
        taken[s] = taken.get(s, 0) + r.copies * r["size"]
        longest[s] = max(longest.get(s, 0), r["size"])
    assert sum(target.values()) == pytest.approx(total) and all(target[s] <= 3 * own[s] + 1e-6 for s in own)
    assert target["e"] == 6 and all(abs(taken[s] - target[s]) <= max(0.01 * target[s], longest[s] / 2) for s in own)
    assert mixing.mix(df.limit(0), (5, 2, 1)).count() == 0


def test_toxicity_on_held_out_and_misspelt_words(spark):
    """Invented words stand for insults; the test texts end them in ways that training never saw."""
    rng = np.random.default_rng(6)
    plain = ["".join(rng.choice(list("abcdeilnorst"), rng.integers(2, 9))) for _ in range(600)]

    def text(toxic, ends):
        words = list(rng.choice(plain, rng.integers(5, 200)))
        if toxic:
            for _ in range(3):
                words.insert(rng.integers(0, len(words)), str(rng.choice(["grumvox", "plizzak"])) + str(rng.choice(ends)))
        return " ".join(words)

    labelled = [(text(i % 3 == 0, ["", "er", "en"]), int(i % 3 == 0)) for i in range(900)] + [(None, 1), ("unlabelled", None)]
    model = toxicity.fit(spark.createDataFrame(labelled, "text string, toxic int"))
    tests = [(text(i % 2 == 0, ["ish", "o"]), i % 2, "old") for i in range(200)] + [(None, 2, "old"), ("", 2, "old")]
    rows = model.score(spark.createDataFrame(tests, "text string, clean int, score string")).collect()
    assert np.mean([(r.score >= 0.5) == (r.clean == 0) for r in rows if r.clean < 2]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows) and rows[-1].score == rows[-2].score
    empty = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    assert max(r.score for r in empty.score(spark.createDataFrame(tests, "text string, clean int, s string")).collect()) < 0.01


def test_a_worker_keeps_the_words_of_one_model():
    """Workers live on between tasks; the words of every model they ever used would fill an executor's memory."""
    rng = np.random.default_rng(4)
    models = [toxicity.ToxicityModel(rng.normal(size=toxicity.BUCKETS).astype(np.float32).tobytes(), 0.0) for _ in range(2)]
    first = weakref.ref(toxicity._scorer(models[0]))
    second = toxicity._scorer(models[1])
    gc.collect()
    assert first() is None
    second.known.size = 20
    for i in range(60):
        text = " ".join(f"word{n}" for n in range(i, i + 15))
        assert second.score([text]) == toxicity.Scorer(models[1]).score([text])
        assert len(second.known) < 20 + 15 and len(second.known.older) < 20 + 15


def test_many_tied_neighbours_go_by_id(spark):
    """More different vectors tie for the last place than a search returns."""
    rng = np.random.default_rng(9)
    rows = [(0, [1.0, 0.0, 0.0, 0.0])]
    for i in range(1, 127):
        side = rng.normal(size=2)
        rows.append((i, [0.5, 0.5, *(side / np.linalg.norm(side) * 0.5**0.5).tolist()]))
    df = spark.createDataFrame(rows[:1] + rows[:0:-1], "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in got] == list(range(1, 21)) and {r.score for r in got} == {0.5}
