"""The ready-made queries and the corpus pipeline on whole tables, against plain models of what they return."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

import corpus_pipeline

from linkloom.llm import queries
from linkloom.tables import read_table

DOCUMENT = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.fixture(scope="module")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def test_nearest_embeddings(spark, small):
    rows = [r for r in read_table(spark, small, "embeddings").select("vec_id", "embedding").collect()]
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = defaultdict(list)
    for r in sorted(queries.nearest_embeddings(spark, small).collect(), key=lambda r: (r.query_id, r["rank"])):
        found[r.query_id].append((r.vec_id, r.score))
    asked = np.flatnonzero(ids % 20 == 0)
    assert set(found) == set(ids[asked].tolist())
    hits = 0
    for q in asked:
        scores = vectors @ vectors[q]
        best = [int(ids[i]) for i in np.lexsort((ids, -scores)) if i != q][:20]
        got = found[int(ids[q])]
        assert len(got) == len(best) and got == sorted(got, key=lambda x: (-x[1], x[0]))
        hits += len(set(best) & {i for i, _ in got})
    assert hits >= 0.9 * 20 * len(asked)


def test_page_captures(spark, small):
    pages = {r.page_id: (r.html or "").encode() for r in read_table(spark, small, "pages").collect()}
    last = {data: i for i, data in sorted((i, d) for i, d in pages.items())}
    expected = {
        (i, len(d), base64.b32encode(hashlib.sha1(d).digest()).decode(), "response" if last[d] == i else "revisit", None if last[d] == i else last[d])
        for i, d in pages.items()
    }
    rows = queries.page_captures(spark, small).collect()
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected
    order = [(r.url_key, r.captured) for r in rows]
    assert len(rows) == len(pages) and order == sorted(order)


def test_source_mix(spark, small):
    rows = queries.source_mix(spark, small).collect()
    sizes = {r.doc_id: len((r.text or "").encode().split()) for r in read_table(spark, small, "documents").collect()}
    assert {r.doc_id: r.size for r in rows} == sizes
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.taken <= 3 * r.size
        taken[r.source_size, r.target] += r.taken
        target[r.source_size, r.target] = r.target
    largest = max(sizes.values())
    assert all(abs(taken[s] - target[s]) <= 3 * largest for s in target)
    assert rows and {tuple(r) for r in rows} == {tuple(r) for r in queries.source_mix(spark, small).collect()}


def test_held_out_documents(spark):
    rows = spark.range(-5, 200).select("id", queries.held_out(F.col("id")).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in rows)


def test_pipeline_keeps_documents_and_their_tokens(spark, small):
    rows = corpus_pipeline.run(spark, small).collect()
    known = {r.doc_id for r in read_table(spark, small, "documents").select("doc_id").collect()}
    assert rows and {r.doc_id for r in rows} <= known
    assert all(len(r.ids) == 4 * r.n_tokens > 0 for r in rows)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables_and_odd_rows(spark, small, stage):
    odd = [(1, None, None, None, None), (1, "a", "en", 0, ""), (None, "a", None, 11, "two words x"), (3, "b", "en", 11, "a clean one")]
    df = spark.createDataFrame(odd, DOCUMENT)
    assert stage(spark, df.limit(0), small).count() == 0
    left = stage(spark, df, small)
    assert (3, "b") in {(r.doc_id, r.source) for r in left.collect()}
    assert stage is corpus_pipeline.tokenise or left.columns == df.columns
