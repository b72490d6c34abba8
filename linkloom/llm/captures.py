"""Web captures in WARC files: writing them, reading them back and ordering their history.

``write_captures`` stores each distinct payload once, as a response record; other
captures of the same payload become revisit records that refer to it. Records are
sorted within each file, so every file is a sorted run of the index. ``read_captures``
reads the files, and ``capture_history`` merges their runs into one global order by
URL key and time: ranges of the key go to one task each, which merges the pieces of
all runs with a loser tree.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.session import materialize

#: Records per file at most; a file is read by one task as a whole.
FILE_RECORDS = 2000

#: Index entries that one task merges at a time, on average.
RANGE_ENTRIES = 100_000

#: Standard base-32 digits, and those that Spark's ``conv`` writes.
BASE32, CONV32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"

RECORD = "run string, position long, record_id string, record_type string, url string, captured timestamp, payload_digest string, payload_bytes long, refers_to string, payload binary"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 digest as WARC files write it: 20 bits, five hex digits, make four base-32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), CONV32, BASE32)


def url_key(url: Column) -> Column:
    """A sort key that keeps a site's captures together: host labels from the top, then port and path, in lower case.

    Scheme, user, a leading ``www`` and the fragment are left out. Null counts as empty.
    """
    shape = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)([^#]*)"
    host, rest = (F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), shape, i) for i in (1, 2))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def write_captures(pages: DataFrame, folder: str, least: int = 0) -> None:
    """Write ``pages`` (id, url, captured, payload) as gzipped WARC files to the new folder ``folder``.

    Of captures with equal payloads of at least ``least`` bytes, the one with the
    largest id is the response and the others revisit it; smaller payloads are always
    written out. A null payload counts as empty; a null url leaves its header out.
    Spark's text writer does the writing, so a retried task leaves no half file.
    """
    data = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    pages = pages.withColumn("payload", data).withColumn("digest", sha1_base32(F.col("payload"))).withColumn("size", F.octet_length("payload"))
    kept = pages.where(F.col("size") >= least).groupBy("digest").agg(F.max("id").alias("original"))
    pages = pages.join(kept, "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("id"), F.lit(False))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:capture:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        header("WARC-Date", F.date_format(F.to_utc_timestamp("captured", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:capture:"), F.col("original"), F.lit(">")))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        header("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")),
        F.lit("\r\n"), http, body,
    )
    runs = pages.withColumn("key", url_key(F.col("url"))).sortWithinPartitions("key", "captured", "id")
    runs.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record; a file that ends within a record is an error."""
    while True:
        line = stream.readline()
        while line in (b"\r\n", b"\n"):
            line = stream.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record was expected, not {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(size := int(headers.get("content-length", 0)))
        if not line or len(block) < size:
            raise ValueError("the file ends within a record")
        yield headers, block


def _read(with_payload: bool):
    names = [x.split()[0] for x in RECORD.split(", ")]

    def row(path: str, position: int, headers: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        kind, size = headers.get("warc-type"), None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind == "response":
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        elif found := re.search(rb"(?i)^content-length:\s*(\d+)", http, re.M):
            size = int(found[1])
        at = headers.get("warc-date")
        time = datetime.strptime(at, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc) if at else None
        body = payload if with_payload and kind == "response" else None
        return path, position, headers.get("warc-record-id"), kind, headers.get("warc-target-uri"), time, digest, size, headers.get("warc-refers-to"), body

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.timestamp("us", "UTC"), pa.string(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                data = content.as_buffer()
                raw = io.BytesIO(data)
                if data[:2].to_pybytes() == b"\x1f\x8b":
                    raw = gzip.GzipFile(fileobj=raw)  # reads member after member; a cut one is an error
                rows = []
                for i, (headers, block) in enumerate(records(raw)):
                    rows.append(row(path.as_py(), i, headers, block))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return read


def read_captures(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of all WARC files in ``folder``; digests and sizes of responses are taken from their payloads.

    Each file is held by one task, so files should be of moderate size, as ``write_captures`` makes them.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_read(payload), RECORD)


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """All items of sorted ``runs`` in order, by a tree that keeps the loser of every match.

    When the winner's run moves on, only the matches on its way up are played again.
    """
    k, ends = len(runs), [0] * len(runs)
    heads = [run[0] if run else None for run in runs]

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and (heads[a], a) < (heads[b], b)

    losers = [-1] * max(k, 1)  # losers[0] is the winner; the leaf of run i is node k + i
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    losers[0] = winners[1] if k > 1 else 0
    while k and heads[best := losers[0]] is not None:
        yield heads[best]
        ends[best] += 1
        heads[best] = runs[best][ends[best]] if ends[best] < len(runs[best]) else None
        node = (k + best) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2
        losers[0] = best


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    values = [table[c].to_pylist() for c in ("run", "url_key", "captured")]
    runs: dict[str, list[tuple]] = {}
    none = datetime.min.replace(tzinfo=timezone.utc)
    for i, (run, key, at) in enumerate(zip(*values, strict=True)):
        runs.setdefault(run, []).append((key, at is not None, at.replace(tzinfo=timezone.utc) if at else none, i))
    order = [x[-1] for x in merged(list(runs.values()))]
    for at in range(0, len(order), 4096):
        yield from table.take(order[at : at + 4096]).combine_chunks().to_batches()


def capture_history(captures: DataFrame) -> DataFrame:
    """The index entries of ``captures`` (no payloads) in global order of URL key and time.

    Entries are dealt out by ranges of key, time and record, so a URL with very many
    captures spreads over tasks. The number of ranges grows with the entries, so what a
    task holds stays the same. The index is written out first: finding the ranges'
    bounds takes a pass of its own, which would read every archive again.
    """
    entries = materialize(captures.drop("payload").withColumn("url_key", url_key(F.col("url"))))
    ranges = max(entries.count() // RANGE_ENTRIES + 1, captures.sparkSession.sparkContext.defaultParallelism)
    ranged = entries.repartitionByRange(ranges, "url_key", "captured", "record_id").sortWithinPartitions("run", "position")
    return ranged.mapInArrow(_merge, ranged.schema)
