"""Packing tokenised examples into training sequences under several limits at once.

A sequence holds limited numbers of tokens, segments and loss-bearing tokens. It is
filled by a dot-product heuristic: of the waiting examples that fit, the one whose needs
match what the sequence has left, limit by limit, goes in next. So sequences mix long
and short examples, and loss-bearing and plain ones, instead of running out of one thing
early. An example longer than a sequence is cut into pieces; with ``cut``, others are cut
too where a gap would stay otherwise.

Each task packs its own rows as they come and holds a bounded number of waiting pieces,
so nothing is shuffled and no group of rows can grow too large for a task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from linkloom.llm.columns import add_columns

#: Pieces that wait in a task before sequences are filled from them.
WAITING = 2048

#: Words whose ids a task remembers; beyond it the memory starts afresh.
WORDS_KEPT = 500_000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. ``tokens`` is a power of two."""

    tokens: int = 4096
    segments: int = 1024
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if self.tokens < 1 or self.tokens & (self.tokens - 1) or min(self.segments, self.loss_tokens) < 1:
            raise ValueError("limits must be positive, and tokens a power of two")


#: A mark right after a letter or digit; no token holds both.
_SEAM = re.compile(r"[.,;:!?](?<=[^\W_].)")


class Words:
    """Token ids of texts by a lower-case vocabulary that drops white space, packed as little-endian unsigned 32-bit integers.

    White space parts words for good there, so each word is encoded once and remembered.
    """

    def __init__(self, data: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(data)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known: dict[str, bytes] = {}
        (self.mark,) = self._ids("|")
        # Lower-case letters as the model knows them, to encode plain words without the steps that part texts.
        letters = [c for c in map(chr, range(256)) if c.isalpha() and c == c.lower()]
        self.letters = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})
        self.packed = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
            text, simple = text.lower(), True  # beyond these characters, lower case could change how others compose
        except UnicodeEncodeError:
            simple = False
        words = _SEAM.sub(r" \g<0>", text).split(" ")
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > WORDS_KEPT:
                self.known = {}
            gaps = [i for i, ids in enumerate(found) if ids is None]
            self._learn({words[i] for i in gaps}, simple)
            for i in gaps:
                found[i] = self.known[words[i]]
        return b"".join(found)

    def _learn(self, words: set[str], simple: bool) -> None:
        """Encode ``simple`` words of letters by the model alone, and the others at once, with a mark after each; words that hold the mark go one by one."""
        letters = [w for w in words if w.isalpha()] if simple else []
        tokenize, packed = self.tokenizer.model.tokenize, self.packed
        for word, piece in zip(letters, " ".join(letters).translate(self.letters).split(" "), strict=False):
            self.known[word] = b"".join([packed[token.id] for token in tokenize(piece)])
        words.difference_update(letters)
        for word in [w for w in words if "|" in w]:
            self.known[word] = np.array(self._ids(word), "<u4").tobytes()
            words.remove(word)
        if not words:
            return
        ids = np.array(self._ids(" | ".join([*words, ""])), "<u4")
        data, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * np.flatnonzero(ids == self.mark)).tolist(), strict=True):
            self.known[word] = data[start:end]
            start = end + 4


@lru_cache(maxsize=2)
def _words(data: bytes) -> Words:
    return Words(data)


def add_word_ids(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids", end: int | None = None) -> DataFrame:
    """``df`` with the packed token ids of each text, and the id ``end`` after them if given; null counts as empty.

    ``tokenizer_file`` must drop white space between words; it is read where the plan is built.
    """
    with open(tokenizer_file, "rb") as f:
        data = df.sparkSession.sparkContext.broadcast(f.read())  # a few MB whatever the corpus
    last = b"" if end is None else np.array([end], "<u4").tobytes()

    def make():
        words = _words(data.value)
        return lambda texts: ([words.encode(t or "") + last for t in texts],)

    return add_columns(df, [text], {ids: T.BinaryType()}, make)


class Packer:
    """Fills sequences from waiting pieces, each (example, start, tokens, number of the example's tokens without loss)."""

    def __init__(self, limits: Limits, cut: bool, least: int) -> None:
        self.limits, self.cut, self.least = limits, cut, least
        self.pieces: list[tuple[int, int, int, int]] = []
        self.sequence = 0

    def add(self, example: int, tokens: int, plain: int) -> None:
        """Let an example wait, in pieces that fit an empty sequence."""
        at = 0
        while at < tokens:
            n = min(tokens - at, self.limits.tokens, max(plain - at, 0) + self.limits.loss_tokens)
            self.pieces.append((example, at, n, plain))
            at += n

    def take(self, everything: bool) -> list[tuple[int, int, int, int, int]]:
        """Fill sequences while enough tokens wait for one, or until nothing waits: (example, start, tokens, sequence, offset)."""
        done: list[tuple[int, int, int, int, int]] = []
        most, pieces = self.limits, self.pieces
        tokens = np.array([n for _, _, n, _ in pieces], np.int64)
        loss = np.array([_loss(*p) for p in pieces], np.int64)
        left, gone = int(tokens.sum()), most.tokens + 1  # a piece that no longer waits fits nowhere
        while left >= most.tokens or everything and left:
            # What is left in the end fills shorter sequences, each a power of two, which need no padding.
            size = min(most.tokens, 1 << left.bit_length() - 1) if self.cut else most.tokens
            room, segments, losses = size, most.segments, most.loss_tokens
            while room and segments and left:
                match = tokens * (room / most.tokens**2) + loss * (losses / most.loss_tokens**2) + segments / most.segments**2
                match[(tokens > room) | (loss > losses)] = -1
                i = int(match.argmax())
                if match[i] < 0:
                    if not self.cut or room < min(self.least, size):
                        break
                    i = int(np.where(tokens < gone, tokens, -1).argmax())
                example, start, n, plain = pieces[i]
                part = min(n, room, max(plain - start, 0) + losses)
                if not part:
                    break
                done.append((example, start, part, self.sequence, size - room))
                room, segments, losses, left = room - part, segments - 1, losses - _loss(example, start, part, plain), left - part
                if part < n:
                    pieces[i] = (example, start + part, n - part, plain)
                    tokens[i], loss[i] = n - part, _loss(*pieces[i])
                else:
                    tokens[i] = gone
            self.sequence += 1
        self.pieces = [p for p, n in zip(pieces, tokens.tolist(), strict=True) if n < gone]
        return done


def _loss(example: int, start: int, tokens: int, plain: int) -> int:
    """Loss-bearing tokens of a piece."""
    return max(0, start + tokens - max(start, plain))


PIECE = {"start": T.LongType(), "length": T.LongType(), "ids": T.BinaryType(), "example_tokens": T.LongType(), "sequence_id": T.LongType(), "offset": T.LongType()}


def pack(examples: DataFrame, limits: Limits = Limits(), ids: str = "ids", loss_from: str | None = None, cut: bool = True, least: int = 16) -> DataFrame:
    """One row per piece of each example, with its place in a sequence.

    ``ids`` names the packed token ids. ``loss_from`` names a column with the number of
    tokens before the first that bears loss, as prompts have; without it, or where it is
    null, all do. The other columns are kept; ``start`` counts the example's tokens before
    the piece, ``offset`` those before it in the sequence. With ``cut``, gaps of at least
    ``least`` tokens are filled by cutting an example, and a task's last sequences have
    lengths that are powers of two; otherwise only examples that fit no sequence are cut.
    An example without tokens or with null ids has no piece. Rows that repeat are packed
    as rows of their own. Columns named as the new ones are replaced.
    """
    kept = [f for f in examples.schema.fields if f.name not in PIECE]
    source = examples.select(*(examples[f.name] for f in kept), examples[ids].alias("__ids"), *([examples[loss_from].cast("long").alias("__loss")] if loss_from else []))
    schema = T.StructType([*kept, *(T.StructField(c, t) for c, t in PIECE.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first_sequence = Packer(limits, cut, least), TaskContext.get().partitionId() << 32
        rows: dict[int, tuple[pa.RecordBatch, bytes]] = {}  # waiting examples: their other columns and ids
        number = 0

        def placed(last: bool) -> Iterator[pa.RecordBatch]:
            done = packer.take(last)
            for at in range(0, len(done), 512):
                example, start, length, sequence, offset = (list(c) for c in zip(*done[at : at + 512], strict=True))
                data = [rows[e][1] for e in example]
                new = [
                    pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                    pa.array([d[4 * s : 4 * (s + n)] for d, s, n in zip(data, start, length, strict=True)], pa.binary()),
                    pa.array([len(d) // 4 for d in data], pa.int64()),
                    pa.array([first_sequence + s for s in sequence], pa.int64()), pa.array(offset, pa.int64()),
                ]
                own = pa.Table.from_batches([rows[e][0] for e in example]).combine_chunks().to_batches()[0] if kept else None
                yield pa.RecordBatch.from_arrays([*(own.columns if own else []), *new], schema.names)
            still = {p[0] for p in packer.pieces}
            for e in [e for e in rows if e not in still]:
                del rows[e]

        for batch in batches:
            data = batch.column(len(kept))
            losses = batch.column(len(kept) + 1).to_pylist() if loss_from else [0] * batch.num_rows
            others = batch.select(range(len(kept)))
            for i, loss in enumerate(losses):
                if packed := data[i].as_py():
                    rows[number] = (others.slice(i, 1), packed)
                    packer.add(number, len(packed) // 4, max(loss or 0, 0))
                    number += 1
                if len(packer.pieces) >= WAITING:
                    yield from placed(False)
        yield from placed(True)

    return source.mapInArrow(run, schema)

