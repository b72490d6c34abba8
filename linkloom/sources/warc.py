"""WARC records: a streaming file reader, HTML responses and their anchors.

``read_warc_files`` streams gzipped WARC files on the executors, one task per
file, through ``mapInPandas``: records are framed by their ``Content-Length``
(never by searching for a delimiter a body could contain), gzip members are read
one after another, and a file that ends inside a record or fails its checksum is an
error unless damaged files are to be skipped. ``check_warc_files`` reports on every
file beforehand. Files are opened through ``pyarrow.fs`` so local, HDFS and object-store
paths all work.

``html_anchors`` tokenizes HTML with the standard library's ``HTMLParser`` (the
same tokenizer a browser-like parser uses for tags, attributes, character
references, comments and script/style text), batch by batch through Arrow.
Everything else here is a native Spark expression.
"""

from __future__ import annotations

import io
import sys
import zlib
from collections.abc import Iterator
from datetime import datetime
from html.parser import HTMLParser
from itertools import islice
from urllib.parse import urlparse

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The executor-side functions below travel with the task, so Python workers need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WARC_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("record_seq", T.LongType()),
        T.StructField("rec_type", T.StringType()),
        T.StructField("target_uri", T.StringType()),
        T.StructField("warc_date", T.TimestampType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)

ANCHOR_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("record_seq", T.LongType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("anchor_pos", T.IntegerType()),
        T.StructField("href", T.StringType()),
    ]
)


# ---------------------------------------------------------------- HTML responses


def is_html_response(rec_type: Column, content_type: Column) -> Column:
    """A ``response`` record whose HTTP content type starts with ``text/html`` (case-sensitive)."""
    return (rec_type == "response") & F.coalesce(content_type.startswith("text/html"), F.lit(False))


def utf8_ignoring_errors(body: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid byte sequences rather than replacing them."""
    text, genuine = body.cast("string"), F.lit("\x01genuine replacement character\x01")
    mended = F.make_valid_utf8(F.replace(text, F.lit("\ufffd"), genuine))
    return F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.replace(mended, F.lit("\ufffd"), F.lit("")), genuine, F.lit("\ufffd")))


def html_responses(records: DataFrame) -> DataFrame:
    """HTML responses with decoded text: ``file, record_seq, target_uri, warc_date, html``."""
    return records.filter(is_html_response(F.col("rec_type"), F.col("content_type"))).select(
        "file", "record_seq", "target_uri", "warc_date", utf8_ignoring_errors(F.col("body")).alias("html")
    )


def records_per_segment(responses: DataFrame, n: int | None) -> DataFrame:
    """Keep the first ``n`` HTML responses of each file by ``record_seq``; ``None`` or 0 keeps all.

    Runs as a window group limit, so each file keeps only ``n`` rows per sort buffer.
    """
    if not n:
        return responses
    w = Window.partitionBy("file").orderBy("record_seq")
    return responses.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


# ---------------------------------------------------------------- anchors


class _AnchorCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def parse_marked_section(self, i, report=1):
        """Sections such as ``<![if IE]>`` are comments, known or not."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        href = None
        found = False
        for name, value in attrs:
            if name == "href":
                found = True
                href = "" if value is None else value
        if found:
            self.hrefs.append(href)


def anchors_of(html: str | None) -> list[str]:
    """``href`` values of the ``<a>`` start tags of one document, in order."""
    if not html:
        return []
    parser = _AnchorCollector()
    parser.feed(html)
    return parser.hrefs


class _TextCollector(_AnchorCollector):
    """Collects the pieces of text between tags and comments, without scripts and styles."""

    def __init__(self) -> None:
        super().__init__()
        self.pieces: list[str] = [""]

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.pieces[-1] += data

    def _end_piece(self, *_) -> None:
        if self.pieces[-1]:
            self.pieces.append("")

    handle_starttag = handle_endtag = handle_comment = handle_decl = handle_pi = unknown_decl = _end_piece


def texts_of(html: str | None) -> list[str]:
    """The pieces of text of one document, character references decoded; a tag or comment cut off at the end is none."""
    parser = _TextCollector()
    parser.feed((html or "") + " ")  # the space shows that no character reference goes on
    return [p for p in parser.pieces if p.strip()]


def _anchor_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        files, seqs, urls, poss, hrefs = [], [], [], [], []
        for f, s, u, h in zip(pdf["file"], pdf["record_seq"], pdf["target_uri"], pdf["html"]):
            for i, href in enumerate(anchors_of(h)):
                files.append(f)
                seqs.append(s)
                urls.append(u)
                poss.append(i)
                hrefs.append(href)
        yield pd.DataFrame(
            {
                "file": pd.Series(files, dtype="object"),
                "record_seq": pd.Series(seqs, dtype="int64"),
                "source_url": pd.Series(urls, dtype="object"),
                "anchor_pos": pd.Series(poss, dtype="int32"),
                "href": pd.Series(hrefs, dtype="object"),
            }
        )


def html_anchors(responses: DataFrame) -> DataFrame:
    """One row per ``<a>`` start tag with an ``href``: ``file, record_seq, source_url, anchor_pos, href``."""
    chosen = responses.select("file", "record_seq", "target_uri", "html")
    return chosen.mapInPandas(_anchor_batches, ANCHOR_SCHEMA)


# ---------------------------------------------------------------- WARC file reader


def _parse_headers(block: bytes) -> dict[str, str]:
    headers: dict[str, str] = {}
    for raw in block.split(b"\r\n"):
        if b":" not in raw:
            continue
        k, v = raw.split(b":", 1)
        key = k.decode("latin-1").strip().lower()
        if key not in headers:
            headers[key] = v.decode("utf-8", "replace").strip()
    return headers


def _dechunk(data: bytes) -> bytes:
    out = io.BytesIO()
    pos = 0
    while pos < len(data):
        end = data.find(b"\r\n", pos)
        if end < 0:
            break
        size = int(data[pos:end].split(b";")[0].strip() or b"0", 16)
        if size == 0:
            break
        out.write(data[end + 2 : end + 2 + size])
        pos = end + 2 + size + 2
    return out.getvalue()


def _split_http(block: bytes) -> tuple[str | None, bytes]:
    head, sep, body = block.partition(b"\r\n\r\n")
    if not sep:
        return None, b""
    headers = _parse_headers(head.split(b"\r\n", 1)[1] if b"\r\n" in head else b"")
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _dechunk(body)
    return headers.get("content-type"), body


def _parse_date(text: str | None):
    if not text:
        return None
    t = text.strip().replace("Z", "+00:00")
    try:
        return datetime.fromisoformat(t)
    except ValueError:
        return None


class DamagedArchive(ValueError):
    """An archive that ends inside a record (``state`` 'cut') or fails its checksum ('corrupt')."""

    def __init__(self, state: str) -> None:
        super().__init__("the archive ends inside a record" if state == "cut" else "the archive does not match its checksum")
        self.state = state


def iter_warc_records(stream: "ArchiveStream"):
    """Yield ``(rec_type, target_uri, warc_date, content_type, body)`` for each whole record.

    Damage raises ``DamagedArchive`` after the whole records before it. A record is held
    until the next one begins or the archive ends, since its checksum comes after it.
    """
    held, end = None, 0
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        if held:
            yield held
            held = None
        head = io.BytesIO()
        while (h := stream.readline()) not in (b"\r\n", b"\n", b""):
            head.write(h)
        if not h:
            break
        headers = _parse_headers(head.getvalue().replace(b"\r\n", b"\n").replace(b"\n", b"\r\n"))
        length = int(headers.get("content-length", "0") or 0)
        block = stream.read(length)
        if len(block) < length:
            break
        rec_type, content_type, body = headers.get("warc-type"), None, block
        if headers.get("content-type", "").startswith("application/http") and rec_type in ("response", "revisit"):
            content_type, body = _split_http(block)
        held, end = (rec_type, headers.get("warc-target-uri"), _parse_date(headers.get("warc-date")), content_type, body), stream.position
    else:
        if held and end <= stream.checked:
            yield held
            held = None
        if not held and not stream.damage:
            return
    if not stream.capped:
        raise DamagedArchive(stream.damage or "cut")


class _CappedReader(io.RawIOBase):
    """A raw stream that reports end of data after ``limit`` bytes."""

    def __init__(self, raw, limit: int | None):
        self.raw, self.left = raw, limit

    def readable(self):
        return True

    def readinto(self, b):
        n = len(b) if self.left is None else min(len(b), self.left)
        if n <= 0:
            return 0
        data = self.raw.read(n)
        b[: len(data)] = data
        if self.left is not None:
            self.left -= len(data)
        return len(data)


class _Members(io.RawIOBase):
    """The content of gzip members one after another; damage ends the stream and is remembered.

    ``checked`` is the length of the content whose members ended with a right checksum.
    """

    def __init__(self, raw) -> None:
        self.raw, self.pending, self.given, self.checked = raw, b"", 0, 0
        self.damage: str | None = None
        self.member = None  # the decoder of a member that has begun

    def readable(self) -> bool:
        return True

    def _fill(self) -> bool:
        data = self.raw.read(1 << 16)
        if not data:
            self.damage = "cut" if self.member else None
            return False
        while data := data if self.member else data.lstrip(b"\0"):  # zeros may fill the end of a file
            self.member = self.member or zlib.decompressobj(16 + zlib.MAX_WBITS)
            try:
                out = self.member.decompress(data)
            except zlib.error:
                self.damage = "corrupt"
                break
            self.pending += out
            self.given += len(out)
            data = b""
            if self.member.eof:
                data, self.member, self.checked = self.member.unused_data, None, self.given
        return bool(self.pending) or not self.damage

    def readinto(self, b) -> int:
        while not self.pending and not self.damage and self._fill():
            pass
        n = min(len(b), len(self.pending))
        b[:n] = self.pending[:n]
        self.pending = self.pending[n:]
        return n


class ArchiveStream:
    """Buffered content of a (gzipped) archive on any ``pyarrow.fs`` store, with what is known about its end.

    ``max_bytes`` reads only that many bytes of the file, as a range request would.
    """

    def __init__(self, path: str, max_bytes: int | None = None) -> None:
        from pyarrow import fs as pafs

        filesystem, inner = pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)
        self._file = _CappedReader(filesystem.open_input_stream(inner, compression=None), max_bytes)
        self._members = _Members(self._file) if path.endswith(".gz") else None
        self._buffer = io.BufferedReader(self._members or self._file, 1 << 20)
        self.position = 0

    def readline(self) -> bytes:
        line = self._buffer.readline()
        self.position += len(line)
        return line

    def read(self, n: int) -> bytes:
        data = self._buffer.read(n)
        self.position += len(data)
        return data

    @property
    def checked(self) -> int:
        return self._members.checked if self._members else self.position

    @property
    def damage(self) -> str | None:
        return self._members.damage if self._members else None

    @property
    def capped(self) -> bool:
        """Whether reading ended at the given number of bytes."""
        return self._file.left == 0 and self.damage != "corrupt"

    def __enter__(self) -> "ArchiveStream":
        return self

    def __exit__(self, *_) -> None:
        self._buffer.close()
        self._file.raw.close()


def _scan_files(html_only: bool, max_bytes: int | None, names: dict[str, str], skip_damaged: bool):
    def records(path: str):
        with ArchiveStream(path, max_bytes) as stream:
            try:
                for seq, (rec_type, uri, date, ctype, body) in enumerate(iter_warc_records(stream)):
                    if not html_only or rec_type == "response" and (ctype or "").startswith("text/html"):
                        yield names.get(path, path), seq, rec_type, uri, date, ctype, body
            except DamagedArchive as e:
                if not skip_damaged:
                    raise ValueError(f"{path}: {e}") from e

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path in pdf["path"]:
                found = records(path)
                while rows := list(islice(found, 512)):
                    yield _records_frame(rows)

    return run


def _records_frame(rows) -> pd.DataFrame:
    cols = list(zip(*rows))
    return pd.DataFrame(
        {
            "file": pd.Series(cols[0], dtype="object"),
            "record_seq": pd.Series(cols[1], dtype="int64"),
            "rec_type": pd.Series(cols[2], dtype="object"),
            "target_uri": pd.Series(cols[3], dtype="object"),
            "warc_date": pd.to_datetime(pd.Series(cols[4], dtype="object"), utc=True),
            "content_type": pd.Series(cols[5], dtype="object"),
            "body": pd.Series(cols[6], dtype="object"),
        }
    )


def read_warc_files(
    spark: SparkSession,
    paths: list[str] | DataFrame,
    html_only: bool = False,
    max_bytes: int | None = None,
    names: dict[str, str] | None = None,
    skip_damaged: bool = False,
) -> DataFrame:
    """Stream WARC files into records ``file, record_seq, rec_type, target_uri, warc_date, content_type, body``.

    ``paths`` is a list of file paths or a DataFrame with a ``path`` column. Each
    file is read by its own task. ``names`` maps a path to the ``file`` value to
    report (default: the path). ``html_only`` keeps HTML responses only;
    ``max_bytes`` reads only that many bytes of each file, as a range request
    would, and returns the records that lie wholly inside. ``record_seq`` counts every
    record of the file, kept or not. A file that ends inside a record or fails its
    checksum is an error; with ``skip_damaged`` its whole records before the damage are read.
    """
    if isinstance(paths, DataFrame):
        frame = paths.select("path")
        n = frame.count()
    else:
        frame = spark.createDataFrame([(p,) for p in paths], "path string")
        n = len(paths)
    frame = frame.repartition(max(1, n))
    return frame.mapInPandas(_scan_files(html_only, max_bytes, names or {}, skip_damaged), WARC_SCHEMA)


def check_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every WARC file below ``folder`` with its ``state`` and the number of whole ``records`` before any damage.

    Columns: ``path`` (below the folder), ``state`` ('intact', 'cut' or 'corrupt'), ``records``.
    Each file is examined by one task, which holds one record at a time. Files without a byte hold nothing and are not listed.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    top = urlparse(folder).path.rstrip("/") + "/"

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path in pdf["path"]:
                n, state = 0, "intact"
                with ArchiveStream(path) as stream:
                    try:
                        for _ in iter_warc_records(stream):
                            n += 1
                    except DamagedArchive as e:
                        state = e.state
                yield pd.DataFrame({"path": [path.partition(top)[2]], "state": [state], "records": [n]})

    return files.mapInPandas(check, "path string, state string, records long")


def archive_check_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Check all WARC files below ``folder`` and write the report to ``out``, damaged files apart from intact ones.

    The report is partitioned by ``state``, so later jobs take their files from
    ``out``/state=intact; the archives themselves stay where they are.
    """
    check_warc_files(spark, folder).write.partitionBy("state").parquet(out)
    return spark.read.schema("path string, state string, records long").parquet(out).select("path", "state", "records")
