"""Ranked search, manifests and packing against plain models on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.llm import manifest, packing, ranking


def test_best_documents_equal_a_plain_model(spark):
    rng = np.random.default_rng(3)
    vocabulary = ["Sol", "mar", "rio", "éte", "x9", "ab", "c", "zz", "luna", "Ünn"]
    texts = [" ".join(rng.choice(vocabulary, n)) + "." for n in rng.integers(1, 40, 300)]
    docs = [*enumerate(texts), (300, None), (301, ""), (302, "-- !"), (303, texts[5]), (303, texts[5]), (None, texts[5]), (304, "mar " * 5000)]
    items = [(1, "SOL mar"), (2, "éte,x9 éte unseen"), (3, None), (4, "...")]

    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    want = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            damping = 10 + 90 * sum(c.values()) * n // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in o for _, o in counts) + 1))) for t in set(terms(text))}
            scored.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * damping)) for t, w in weight.items() if c[t]), doc is None, doc))
        want += [(item, k, doc, -s) for k, (s, _, doc) in enumerate(sorted(x for x in scored if x[0] < 0)[:10], 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(5)
    items = spark.createDataFrame(items, "item_id int, text string").withColumn("item", F.lit(0))
    assert sorted(map(tuple, ranking.best_documents(docs, items).collect())) == want
    assert ranking.best_documents(docs.limit(0), items).count() == ranking.best_documents(docs, items.limit(0)).count() == 0


def test_search_in_blocks_and_tiles_gives_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(i % 50))) for i in range(400)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"w{i} w{2 * i} w3") for i in range(20)], "item_id long, text string")
    whole = sorted(map(tuple, ranking.best_documents(docs, items).collect()))
    monkeypatch.setattr(ranking, "BLOCK_ITEMS", 7)
    assert sorted(map(tuple, ranking.best_documents(docs, items).collect())) == whole
    block = ranking.Block([b"a b c", b"c d"])
    found, damping = [{0: 1, 2: 3}, {}, {3: 2}], [10, 20, 30]
    expected = ranking.tile_scores(block, np.arange(1.0, 5.0), found, damping)
    monkeypatch.setattr(ranking, "TILE_TERMS", 1)
    assert (ranking.tile_scores(block, np.arange(1.0, 5.0), found, damping) == expected).all()


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _top(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_manifest_proves_every_row(spark):
    rows = [(i, "en" if i % 3 else None) for i in range(130)] + [(500, "lone"), (7, "en"), (7, "en"), (None, "en"), (501, "")]
    df = spark.createDataFrame(rows, "id long, lang string").withColumn("root", F.lit(0)).withColumn("group", F.lit(1)).repartition(4)
    df = df.withColumn("leaf", manifest.row_digest(F.col("id"), F.col("lang")))
    proven = manifest.add_proofs(df, "leaf", group="lang", order="id").withColumn("folded", manifest.fold(F.col("leaf"), F.col("path")))
    found = proven.withColumn("other", manifest.fold(F.sha2("leaf", 256), F.col("path"))).collect()

    def leaf(i, lang):
        return _hash(*("-" if v is None else f"{len(str(v))}:{v}" for v in (i, lang)))

    subroots = {}
    for lang in (None, "", "en", "lone"):
        own = sorted((i is not None, i or 0, leaf(i, group)) for i, group in rows if group == lang)
        subroots[lang] = _top([x for _, _, x in own])
    root = _top(list(subroots.values()))
    assert len(found) == len(rows) and all(r.root == root == r.folded != r.other and r.subroot == subroots[r.lang] for r in found)
    assert found[0].group == 1 and manifest.add_proofs(df.limit(0), "leaf", group="lang", order="id").count() == 0
    one = manifest.add_proofs(df.where("id = 500"), "leaf", group="lang", order="id").first()
    assert one.root == one.subroot == one.leaf and one.path == []


@pytest.mark.parametrize("cut", [True, False])
def test_packing_keeps_every_token_within_the_limits(spark, cut):
    rng = np.random.default_rng(4)
    sizes = [*rng.integers(1, 90, 500).tolist(), 1000, *[3] * 60]
    rows = [(i, np.arange(n, dtype="<u4").tobytes(), int(rng.integers(0, n + 1))) for i, n in enumerate(sizes)] + [(9000, None, 1), (9001, b"", None)]
    df = spark.createDataFrame(rows, "start long, ids binary, plain long").withColumn("key", F.col("start")).repartition(3)
    limits = packing.Limits(tokens=128, segments=6, loss_tokens=90)
    pieces = packing.pack(df, limits, loss_from="plain", cut=cut).collect()
    plain, examples, sequences = {i: p for i, _, p in rows}, {}, {}
    for r in pieces:
        assert np.frombuffer(r.ids, "<u4").tolist() == list(range(r.start, r.start + r.length)) and r.example_tokens == sizes[r.key]
        examples.setdefault(r.key, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append(r)
    assert sorted(examples) == list(range(len(sizes)))
    for i, found in examples.items():
        ends = np.cumsum([0, *(n for _, n in sorted(found))])
        assert [s for s, _ in sorted(found)] == ends[:-1].tolist() and ends[-1] == sizes[i] and (cut or len(found) == 1 or sizes[i] > 90)
    for found in sequences.values():
        found.sort(key=lambda r: r.offset)
        ends = np.cumsum([0, *(r.length for r in found)])
        loss = sum(max(0, r.start + r.length - max(r.start, plain[r.key])) for r in found)
        assert [r.offset for r in found] == ends[:-1].tolist() and ends[-1] <= 128 and len(found) <= 6 and loss <= 90
    assert packing.pack(df.limit(0), limits).count() == 0


def test_packing_long_texts_leaves_little_padding(spark):
    sizes = np.random.default_rng(6).integers(1, 3000, 800)
    df = spark.createDataFrame([(bytes(4 * int(n)),) for n in sizes], "ids binary").repartition(2)
    totals = [r[0] for r in packing.pack(df).groupBy("sequence_id").agg(F.sum("length")).collect()]
    assert sum(4096 - n for n in totals if n & (n - 1)) < 0.005 * sizes.sum()


def test_plain_words_skip_the_steps_that_part_texts(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a folder of vocabulary files")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, "rb") as f:
        words = packing.Words(f.read())
    monkeypatch.setattr(words, "_ids", None)
    letters = "".join(c for c in map(chr, range(256)) if c.isalpha())
    text = f"Grüße an alle Élèves ªº µ {letters} " + " ".join(letters)
    assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizers.Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids


def test_word_ids_equal_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a folder of vocabulary files")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = tokenizers.Tokenizer.from_file(file)
    whole.encode_special_tokens = True
    # Made-up texts with marks, capitals, accents that compose, and strings of special tokens.
    texts = ["It's DON'T. a|b || \n|x ½. İx. Σας. é. 12. '.. x'. <|endoftext|> J̌. ß. ́b", "", "  . , ", None, "ÀÉ. µ, ª;x  y", "ab " * 3000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    for r in packing.add_word_ids(df, file, end=2).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == [*whole.encode(texts[r.i] or "", add_special_tokens=False).ids, 2]
