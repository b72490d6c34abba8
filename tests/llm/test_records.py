"""WARC captures, licences and quotation links on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import heapq
import io
import random
from datetime import datetime

import pytest

from linkloom.llm import captures, licences, quotes


def test_captures_round_trip(spark, scratch):
    pages = [(1, "http://b.example/x", "same"), (2, "https://www.a.example/", "same"), (3, None, None), (4, "http://a.example/\r\nq", ""), (5, "http://a.example/", "WARC/1.1\r\n\r\n\r\né")]
    df = spark.createDataFrame([(i, u, datetime(2026, 1, 1, 0, 0, i), t) for i, u, t in pages], "id long, url string, captured timestamp, payload string")
    captures.write_captures(df, f"{scratch}/all")
    rows = {r.record_id: r for r in captures.read_captures(spark, f"{scratch}/all").collect()}
    for i, _, text in pages:
        data, row = (text or "").encode(), rows[f"<urn:capture:{i}>"]
        assert row.payload_bytes == len(data) and row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.payload is None if i in (1, 3) else bytes(row.payload) == data
    assert rows["<urn:capture:1>"].refers_to == "<urn:capture:2>" and rows["<urn:capture:3>"].refers_to == "<urn:capture:4>"
    history = [(r.url_key, r.captured) for r in captures.capture_history(captures.read_captures(spark, f"{scratch}/all")).collect()]
    assert history == sorted(history) and len(history) == 5
    captures.write_captures(df, f"{scratch}/large", least=5)
    assert captures.read_captures(spark, f"{scratch}/large").where("record_type = 'revisit'").count() == 0


def test_cut_archive_is_an_error(spark, scratch):
    with gzip.open(f"{scratch}/cut.warc.gz", "wb") as f:
        f.write(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 50\r\n\r\nshort")
    with pytest.raises(Exception, match="ends within a record"):
        captures.read_captures(spark, scratch).collect()
    assert list(captures.records(io.BytesIO(b""))) == []


def test_loser_tree_merges_like_a_heap():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted((rng.randrange(20), i, j) for j in range(rng.randrange(12))) for i in range(k)]
        assert list(captures.merged(runs)) == list(heapq.merge(*runs))


def test_licences(spark):
    bsd = [licences.SENTENCES[x][0] for x in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    texts = {
        "Some words\nLicensed under CC BY-NC 4.0.\nmore": ["CC-BY-NC-4.0"],
        "\n\n".join(licences.SENTENCES[x][0] for x in ("mit-grant", "mit-notice", "as-is-software")): ["MIT"],
        " ".join(bsd[:3]): ["BSD-2-Clause"],
        " ".join(bsd): ["BSD-3-Clause"],
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
        "Our licence to print money.": [],
        "": [],
    }
    df = spark.createDataFrame([*((t, e) for t, e in texts.items()), (None, [])], "text string, expected array<string>")
    for r in licences.add_licences(df).collect():
        assert r.licences == r.expected, r.text
    every = [s for forms in licences.SENTENCES.values() for s in forms]
    found = licences.add_licences(spark.createDataFrame([(s,) for s in every], "text string")).collect()
    assert all(r.licence_sentences for r in found), [r.text for r in found if not r.licence_sentences]


def test_conversations(spark):
    """Messages are made up for the test."""
    messages = [
        (1, "Shall we meet?\nI am free on Monday."),
        (2, "On Sunday, Ann wrote:\n> Shall we meet?\n> I am free on Monday.\n\nMonday is fine."),
        (3, "> > Shall we meet?\n> > I am free on Monday.\n> Monday is fine.\n\nGood."),
        (4, ">I am free on Monday.\nSo am I."),
        (5, "> never said by anyone\nWhat?"),
        (6, None),
        (None, "no key"),
    ]
    rows = {r.message_id: r for r in quotes.conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.parent_id, r.depth) for i, r in rows.items() if i} == {1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, None, 0), 6: (6, None, 0)}
    assert rows[2].text == "Monday is fine." and rows[3].text == "Good." and rows[6].text == "" and len(rows) == 7


def test_equal_texts_in_several_conversations(spark):
    """Messages are made up for the test; each conversation thanks and answers in the same words."""
    messages = [
        (1, "Where is the file?", None),
        (2, "When do we meet?", None),
        (3, "> Where is the file?\n\nThanks", 1),
        (4, "> When do we meet?\n\nThanks", 2),
        (5, "> > Where is the file?\n> Thanks\n\nWelcome", 3),
        (6, "> Thanks\n\nAll right", 4),
        (7, "> > When do we meet?\n> Thanks\n\nWelcome", 4),
        (8, "> > Thanks\n> Welcome\n\nBye", 7),
    ]
    df = spark.createDataFrame([m[:2] for m in messages], "message_id long, text string")
    assert {r.message_id: r.parent_id for r in quotes.conversations(df).collect()} == {i: parent for i, _, parent in messages}


def test_licence_texts_as_files_hold_them(spark):
    bsd = [licences.SENTENCES[x][0] for x in ("bsd-grant", "bsd-source", "bsd-binary")]
    google = """   * Neither the name of Google Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""
    agpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU Affero General Public License as
 * published by the Free Software Foundation, either version 3 of the
 * License, or (at your option) any later version.
"""
    lgpl = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
"""
    three = "\n".join([*bsd, google])
    texts = {
        three: ["BSD-3-Clause"],
        three.replace("Google Inc.", "the\nUniversity of California"): ["BSD-3-Clause"],
        three + "\n\n" + "\n".join(bsd): ["BSD-3-Clause", "BSD-2-Clause"],
        agpl: ["AGPL-3-or-later"],
        lgpl: ["LGPL-2.1-or-later"],
        lgpl.replace("library", "program").replace("Lesser ", "").replace("2.1", "2"): ["GPL-2-or-later"],
    }
    for r in licences.add_licences(spark.createDataFrame(list(texts.items()), "text string, expected array<string>")).collect():
        assert r.licences == r.expected, r.text


def test_every_member_of_a_gzipped_archive_is_read(spark, scratch):
    """Archives usually hold one gzip member per record; a cut one is an error."""
    block = b"HTTP/1.1 200 OK\r\n\r\nmade-up page"
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: %d\r\n\r\n" + block + b"\r\n\r\n"
    members = [gzip.compress(record % (i, len(block))) for i in range(3)]
    with open(f"{scratch}/a.warc.gz", "wb") as f:
        f.write(b"".join(members))
    rows = captures.read_captures(spark, scratch).collect()
    assert [r.record_id for r in rows] == ["<urn:x:0>", "<urn:x:1>", "<urn:x:2>"] and {r.payload for r in rows} == {b"made-up page"}
    with open(f"{scratch}/a.warc.gz", "wb") as f:
        f.write(b"".join(members)[:-20])
    with pytest.raises(Exception):
        captures.read_captures(spark, scratch).collect()


def test_long_runs_of_numbers_do_not_exhaust_the_matcher(spark):
    text = "software table " + "1 " * 100_000
    assert licences.add_licences(spark.createDataFrame([(text,)], "text string")).first().licences == []
