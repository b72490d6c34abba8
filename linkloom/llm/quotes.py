"""Conversations rebuilt from messages that quote each other.

Each message is cut into what its writer added and what it quotes, by the ``>`` marks
before its lines. Its own text and each own line are hashed in normalised form, alone
and together with the quotes below them, level by level. What a message quotes
directly has the same forms, one mark removed, so equal hashes lead from a quote to
the messages that hold it, even where the quote leaves out the deepest levels. The
longest match decides, then the one that agrees with more of the deeper quotes, then
the latest message before the reply. Messages then follow their links up to the first
message, which names the conversation.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.llm.columns import add_columns
from linkloom.session import materialize

MARKS = re.compile(r"[ \t]*((?:>[ \t]?)+)")

#: The line that mail programs put before a quote.
INTRODUCTION = re.compile(r"(?i)^(on|am|le|el) .{5,200}(wrote|schrieb|écrit|escribió) ?:$")


def levels(text: str) -> list[tuple[int, str]]:
    """Quote depth and content of each line; lines that introduce a quote and blank ones are left out."""
    out = []
    for line in text.splitlines():
        found = MARKS.match(line)
        content = " ".join(line[found.end() if found else 0 :].split())
        if content and not INTRODUCTION.match(content):
            out.append((found[1].count(">") if found else 0, content))
    return out


def passages(lines: list[tuple[int, str]]) -> list[dict]:
    """Hashes of the own text with none, one, ... all of the levels quoted below it, and of each own line with none or one."""
    by_depth: dict[int, list[str]] = {}
    for depth, content in lines:
        by_depth.setdefault(depth, []).append(content)
    own = by_depth.pop(0, [])
    below = [f"\n{depth} " + "\n".join(by_depth[depth]) for depth in sorted(by_depth)]
    out = {}
    for all_, start, context in [(True, "\n".join(own), below), *((False, line, below[:1]) for line in own)] if own else []:
        digest, length = blake2b(f"{all_}\n{start}".encode(), digest_size=8), 0
        for part in ["", *context]:
            digest.update(part.encode())
            length += len(part)
            key = int.from_bytes(digest.digest(), "little", signed=True)
            out[key] = {"hash": key, "length": len(start), "context": length, "all": all_}
    return list(out.values())


def _parse(texts: list[str | None]) -> tuple:
    clean, said, quoted = [], [], []
    for text in texts:
        lines = levels(text or "")
        clean.append("\n".join(line for line in (text or "").splitlines() if not MARKS.match(line) and not INTRODUCTION.match(" ".join(line.split()))).strip())
        said.append([p["hash"] for p in passages(lines)])
        quoted.append(passages([(depth - 1, content) for depth, content in lines if depth]))
    return clean, said, quoted


def quoted_from(messages: DataFrame) -> DataFrame:
    """(id, parent) for messages (id, said, quoted) that quote an earlier one.

    For each passage the latest message before the quote is looked up. Common passages
    are held by very many messages, so ids are cut into ranges: a quote looks within
    its own range first, then takes the last holder in the ranges before.
    """
    n = max(2, int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    starts = np.unique(messages.agg(F.percentile_approx("id", [i / n for i in range(1, n)], 10_000)).first()[0] or []).astype("int64")

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids, side="right"))

    placed = messages.where("id IS NOT NULL").withColumn("range", range_of("id"))
    asked = placed.select("id", "range", F.explode("quoted").alias("quote")).select("quote.hash", "range", "id", "quote")
    said = placed.select(F.explode("said").alias("hash"), "range", "id", F.lit(None).cast(asked.schema["quote"].dataType).alias("quote"))
    both = said.union(asked).withColumn("holder", F.when(F.col("quote").isNull(), F.col("id")))

    # A message doesn't answer itself: at the same id quotes come before what is said.
    within = Window.partitionBy("hash", "range").orderBy("id", F.col("quote").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = both.groupBy("hash", "range").agg(F.max("holder").alias("last")).select("hash", "range", F.max("last").over(before).alias("earlier"))
    found = both.withColumn("near", F.max("holder").over(within)).where("quote IS NOT NULL").join(earlier.where("earlier IS NOT NULL"), ["hash", "range"], "left")
    found = found.withColumn("origin", F.coalesce("near", "earlier")).where("origin IS NOT NULL")
    return found.groupBy("id").agg(F.max(F.struct("quote.length", "quote.context", "quote.all", "origin"))["origin"].alias("parent"))


def conversations(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """(key, conversation_id, parent_id, depth, text) for every message, its text without quotes.

    Keys are longs in order of sending; a message only answers earlier ones. If several
    messages hold a quoted passage equally well, the latest is taken. ``conversation_id`` is the
    key of the first message, and ``depth`` counts the replies up to it, so sorting by
    depth and key gives reply order. Messages that quote nothing known start a
    conversation. Null texts count as empty; rows without a key are left alone.
    """
    quote = T.StructType([T.StructField("hash", T.LongType()), T.StructField("length", T.LongType()), T.StructField("context", T.LongType()), T.StructField("all", T.BooleanType())])
    hashes = {"clean": T.StringType(), "said": T.ArrayType(T.LongType()), "quoted": T.ArrayType(quote)}
    source = messages.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    parsed = materialize(add_columns(source, ["text"], hashes, lambda: _parse).drop("text"))
    parents = materialize(quoted_from(parsed.select("id", "said", "quoted")))

    # Every message knows an ancestor and how far it is; knowing that one's ancestor doubles the distance.
    # Messages that have reached the first one stay out of further rounds.
    known = materialize(parents.select("id", F.col("parent").alias("above"), F.lit(1).cast("long").alias("depth"), F.lit(True).alias("open")))
    while not known.where("open").isEmpty():
        further = known.select(F.col("id").alias("above"), F.col("above").alias("next"), F.col("depth").alias("more"), F.col("open").alias("goes_on"))
        moved = known.where("open").join(further, "above", "left").select(
            "id",
            F.coalesce("next", "above").alias("above"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("goes_on", F.lit(False)).alias("open"),
        )
        known = materialize(known.where("NOT open").union(moved))
    out = parsed.join(known.join(parents, "id"), "id", "left")
    return out.select(
        F.col("id").alias(key), F.coalesce("above", "id").alias("conversation_id"), F.col("parent").alias("parent_id"), F.coalesce("depth", F.lit(0)).alias("depth"), F.col("clean").alias(text)
    )
