"""Byte-level BPE encoding and decoding of text columns.

Texts are cut into pieces the way the usual byte-level split pattern cuts them::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but no regular expression reads the text. Every code point becomes one of nine symbols
by table lookup (the table holds the Unicode classes), each symbol is a transition function of a small automaton, and
because composing such functions is associative, all positions get their state
from a blocked prefix scan over numpy arrays. A piece starts where the automaton
says so. Pieces are then merged by rank; merged pieces are kept in a cache, since
the same words come back all the time. Where each piece's ids end is kept too: decoding
looks whole pieces up again, and a part of a text can be decoded alone.

Token ids travel as a binary column of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import heapq
import sys
from array import array
from functools import lru_cache
from itertools import repeat

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.llm.caches import Recent
from linkloom.llm.columns import add_columns

# Symbols. LONE_SPACE and LONE_WHITE are white space right before other text, WHITE any other.
LETTER, NUMBER, OTHER, WHITE, LONE_SPACE, LONE_WHITE, SHORT_CONTRACTION, LONG_CONTRACTION, TEXT_END = range(9)

# States: what the piece so far can still take in.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_WHITE, AFTER_SPACE, ONE_LEFT, TWO_LEFT = range(8)

#: Pieces kept per Python worker, and as many older ones, so memory stays bounded.
CACHE_PIECES = 100_000

#: Pieces kept for decoding, where a miss costs little; this cache starts anew when full.
DECODED_PIECES = 50_000

#: Characters scanned at once; bounds the numpy arrays of a batch of long texts.
SCAN_CHARS = 1 << 20


def _step(symbol: int, state: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts at this symbol."""
    if symbol == TEXT_END:
        return CLOSED, True
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (CLOSED, ONE_LEFT)[state == TWO_LEFT], False
    if symbol in (LETTER, NUMBER, OTHER):
        own = (IN_LETTERS, IN_NUMBERS, IN_OTHERS)[symbol]
        return own, state not in (own, AFTER_SPACE)
    if symbol == WHITE:
        return IN_WHITE, state != IN_WHITE
    if symbol == LONE_SPACE:
        return AFTER_SPACE, True
    if symbol == LONE_WHITE:
        return CLOSED, True
    if state in (IN_OTHERS, AFTER_SPACE):  # an apostrophe inside other signs begins no contraction
        return IN_OTHERS, False
    return (ONE_LEFT if symbol == SHORT_CONTRACTION else TWO_LEFT), True


def _code_points(name: str) -> np.ndarray:
    """Code points of a Unicode class, by the Unicode version that the public tokenizer library knows.

    That library keeps only what its pattern matches, so a vocabulary of single
    bytes gives back the members of the class.
    """
    single = tiktoken.Encoding("class", pat_str=name, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
    every = "".join(chr(i) for i in range(sys.maxunicode + 1) if not 0xD800 <= i < 0xE000)
    return np.frombuffer(single.decode(single.encode_ordinary(every)).encode("utf-32-le"), np.uint32)


class Splitter:
    """Finds where pieces start, for many texts at once."""

    def __init__(self) -> None:
        self.kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
        for kind, name in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")):
            self.kinds[_code_points(name)] = kind
        steps = [[_step(symbol, state) for state in range(8)] for symbol in range(9)]
        self.starts = np.array([[s for _, s in row] for row in steps])
        # All functions that compositions of transitions can give, numbered; the table composes two of them.
        functions = [tuple(range(8)), *dict.fromkeys(tuple(n for n, _ in row) for row in steps)]
        known = {f: i for i, f in enumerate(functions)}
        for f in functions:  # grows while it is read
            for g in functions[1:10]:
                h = tuple(g[x] for x in f)
                if h not in known:
                    known[h] = len(functions)
                    functions.append(h)
        self.of_symbol = np.array([known[tuple(n for n, _ in row)] for row in steps], np.uint8)
        self.compose = np.array([[known[tuple(g[x] for x in f)] for g in functions] for f in functions], np.uint8)
        self.from_closed = np.array([f[CLOSED] for f in functions], np.uint8)

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """One symbol per code point; ``codes`` ends with the mark that closes a text."""
        symbols = self.kinds[np.minimum(codes, sys.maxunicode)]
        symbols[codes > sys.maxunicode] = TEXT_END
        white = np.flatnonzero(symbols == WHITE)
        follows = symbols[white + 1]
        lone = white[(follows != WHITE) & (follows != TEXT_END)]
        symbols[lone] = np.where(codes[lone] == 0x20, LONE_SPACE, LONE_WHITE)
        quotes = np.flatnonzero(codes[:-1] == ord("'"))
        first, second = codes[quotes + 1], codes[np.minimum(quotes + 2, len(codes) - 1)]
        symbols[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT_CONTRACTION
        pairs = ((first == ord("r")) | (first == ord("v"))) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
        symbols[quotes[pairs]] = LONG_CONTRACTION
        return symbols

    def scan(self, functions: np.ndarray) -> np.ndarray:
        """Every prefix composition of ``functions``, by blocks: within all blocks at once, then over their totals."""
        n = len(functions)
        if n <= 64:
            out = functions.copy()
            for i in range(1, n):
                out[i] = self.compose[out[i - 1], out[i]]
            return out
        width = 64
        rows = -(-n // width)
        table = np.zeros(rows * width, np.uint8)  # function 0 changes nothing
        table[:n] = functions
        columns = np.ascontiguousarray(table.reshape(rows, width).T)
        for i in range(1, width):
            columns[i] = self.compose[columns[i - 1], columns[i]]
        before = np.zeros(rows, np.uint8)
        before[1:] = self.scan(columns[-1])[:-1]
        return self.compose[before[None, :], columns].T.reshape(-1)[:n]

    def piece_starts(self, codes: np.ndarray) -> np.ndarray:
        """Positions where a piece or a closing mark stands."""
        symbols = self.symbols(codes)
        states = np.empty(len(codes), np.uint8)
        states[0] = CLOSED
        states[1:] = self.from_closed[self.scan(self.of_symbol[symbols])[:-1]]
        return np.flatnonzero(self.starts[symbols, states])

    def split(self, texts: list[str]) -> list[list[str]]:
        """The pieces of each text; joined, they give the text."""
        mark = np.array([0xFFFFFFFF], np.uint32)
        codes = np.concatenate([x for t in texts for x in (np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32), mark)])
        starts, out, at, base = self.piece_starts(codes), [], 0, 0
        ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]) - 1)
        for text, end in zip(texts, ends.tolist(), strict=True):
            cuts = (starts[at : end + 1] - base).tolist()
            out.append([text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)])
            at, base = end + 1, base + len(text) + 1
        return out


class Tokens(Recent):
    """Packed ids by piece, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__(CACHE_PIECES)
        self.whole = ranks
        self.single = [ranks[bytes([i])] for i in range(256)]
        # A merged token's id is its rank; pairs of ids are looked up as one integer.
        self.pairs = {ranks[t[:i]] << 32 | ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}

    def __missing__(self, piece: str) -> bytes:
        if packed := self.older.get(piece):
            self.make_room()
            self[piece] = packed
            return packed
        data = piece.encode("utf-8", "surrogatepass")
        ids = [self.whole[data]] if data in self.whole else self.merge(data) if len(data) < 50 else self.merge_long(data)
        packed = array("I", ids).tobytes()
        if len(data) < 50:
            self.make_room()
            self[piece] = packed
        return packed

    def merge(self, data: bytes) -> list[int]:
        """Ids of a piece: the adjacent pair of lowest rank merges first, the leftmost of equals."""
        none, get = sys.maxsize, self.pairs.get
        ids = [self.single[x] for x in data]
        ranks = [get(a << 32 | b, none) for a, b in zip(ids, ids[1:], strict=False)]
        while ranks and (least := min(ranks)) != none:
            i = ranks.index(least)
            ids[i] = least
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get(ids[i - 1] << 32 | least, none)
            if i < len(ranks):
                ranks[i] = get(least << 32 | ids[i + 1], none)
        return ids

    def merge_long(self, data: bytes) -> list[int]:
        """The same for long pieces: a heap of pairs over a linked list keeps the time near linear."""
        ids: list[int | None] = [self.single[x] for x in data]
        n, get = len(ids), self.pairs.get
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i) for i in range(n - 1) if (r := get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] is None or (j := right[i]) >= n or get(ids[i] << 32 | ids[j]) != rank:
                continue
            ids[i], ids[j], right[i] = rank, None, right[j]
            if right[i] < n:
                left[right[i]] = i
            for a, b in ((left[i], i), (i, right[i])):
                if a >= 0 and b < n and (r := get(ids[a] << 32 | ids[b])) is not None:
                    heapq.heappush(heap, (r, a))
        return [x for x in ids if x is not None]


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line.strip())}


class Pieces(dict):
    """Bytes of a piece by its packed ids, joined when first asked for."""

    def __init__(self, bytes_of: dict[int, bytes]) -> None:
        self.bytes_of = bytes_of

    def __missing__(self, packed: bytes) -> bytes:
        data = b"".join(map(self.bytes_of.__getitem__, np.frombuffer(packed, "<u4").tolist()))
        if len(data) < 50:
            if len(self) >= DECODED_PIECES:
                self.clear()
            self[packed] = data
        return data


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, data: bytes) -> None:
        ranks = read_ranks(data)
        self.splitter, self.tokens = Splitter(), Tokens(ranks)
        self.bytes_of = {i: t for t, i in ranks.items()}
        self.pieces = Pieces(self.bytes_of)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        return [ids for ids, _ in self.encode_pieces(texts)]

    def encode_pieces(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """For each text its packed ids and, packed alike, the number of ids up to the end of each piece."""
        out: list[tuple[bytes, bytes]] = []
        at = 0
        while at < len(texts):
            end, chars = at, 0
            while end < len(texts) and (end == at or chars + len(texts[end]) <= SCAN_CHARS):
                chars += len(texts[end])
                end += 1
            for pieces in self.splitter.split(texts[at:end]):
                ids = list(map(self.tokens.__getitem__, pieces))
                ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // 4
                out.append((b"".join(ids), ends.astype("<u4").tobytes()))
            at = end
        return out

    def decode(self, packed: bytes, ends: bytes | None = None) -> bytes:
        """The bytes that packed ids stand for; with the ``ends`` of pieces, piece by piece from a cache."""
        if ends is None:
            return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(packed, "<u4").tolist()))
        cuts = (np.frombuffer(ends, "<u4").astype(np.int64) * 4).tolist()
        return b"".join([self.pieces[packed[a:b]] for a, b in zip([0, *cuts], cuts, strict=False)])


@lru_cache(maxsize=1)  # a worker outlives its task, and so does what it keeps
def _codec(data: bytes) -> Codec:
    return Codec(data)


def _vocabulary(spark: SparkSession, rank_file: str):
    """The rank file's bytes on every executor; a vocabulary file is below a few MB whatever the corpus."""
    with open(rank_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_documents(df: DataFrame, rank_file: str, text: str = "text", ids: str = "ids", decoded: str | None = None, ends: str | None = None) -> DataFrame:
    """``df`` with the token ids of its column ``text``, packed as little-endian unsigned 32-bit integers.

    No special tokens are recognised: their strings are ordinary text. A null text
    counts as empty and gives zero bytes. With ``decoded``, the ids are decoded
    again in the same pass, into a column of that name. With ``ends``, a column of that
    name holds the number of ids up to the end of each piece, packed like the ids.
    ``rank_file`` is read where the plan is built.
    """
    data = _vocabulary(df.sparkSession, rank_file)

    def make():
        codec = _codec(data.value)

        def encode(texts: list[str | None]) -> tuple:
            found = codec.encode_pieces([t or "" for t in texts])
            out = {ids: [x for x, _ in found]}
            if decoded:
                out[decoded] = [codec.decode(*x) for x in found]
            if ends:
                out[ends] = [x for _, x in found]
            return tuple(out.values())

        return encode

    return add_columns(df, [text], {c: T.BinaryType() for c in (ids, decoded, ends) if c}, make)


def decode_documents(df: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded", ends: str | None = None) -> DataFrame:
    """``df`` with the UTF-8 bytes that packed token ids stand for; null ids count as none.

    ``ends`` names the column of piece ends that ``encode_documents`` made, if there is one.
    """
    data = _vocabulary(df.sparkSession, rank_file)

    def make():
        codec = _codec(data.value)
        return lambda packed, cuts=None: ([codec.decode(x or b"", e) for x, e in zip(packed, cuts or repeat(None), strict=False)],)

    return add_columns(df, [c for c in (ids, ends) if c], {decoded: T.BinaryType()}, make)


def token_count(ids: Column) -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(ids) / 4).cast("long")
