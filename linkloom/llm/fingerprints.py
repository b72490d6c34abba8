"""Document fingerprints that compare texts of very unequal length.

A text's shingles are its runs of ``WIDTH`` code points. Each is hashed to 32 bits,
and the fingerprint keeps every hash below a fixed fraction of the hash space, so
it grows with the text. Two fingerprints therefore sample the same shingles, which
lets them be merged and gives likeness as well as containment. For a text with few
shingles the fraction is raised until ``LEAST`` hashes (or all) are kept; a
comparison uses the lower of the two fractions.

A fingerprint is a string: the cutoff in hex, a colon, and the sorted hashes in
base64. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import base64

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from linkloom.llm.columns import add_columns

WIDTH = 16

#: One in so many hashes is kept.
ONE_IN = 32

#: Hashes kept at least, as far as the text has so many.
LEAST = 64

SPACE = 1 << 32


def shingle_hashes(text: str) -> np.ndarray:
    """One 32-bit hash per shingle, as wide as the text allows; a shorter text is one shingle."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    if not len(codes):
        return np.zeros(0, np.uint32)
    codes = np.concatenate((codes, np.zeros(max(0, WIDTH - len(codes)), np.uint64)))
    factor, width = np.uint64(0x9E3779B97F4A7C15), 1
    while width < WIDTH:  # doubles the run that each hash covers
        codes = codes[:-width] * factor + codes[width:]
        factor, width = factor * factor, 2 * width
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0xD6E8FEB86659FD93)
    return (codes >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str | None) -> str:
    """The fingerprint of one text; null counts as empty."""
    hashes, cutoff = shingle_hashes(text or ""), SPACE // ONE_IN
    kept = np.unique(hashes[hashes < cutoff])
    if len(kept) < LEAST:
        every = np.unique(hashes)
        kept = every[:LEAST]
        cutoff = SPACE if len(every) <= LEAST else int(every[LEAST])
    return f"{cutoff:x}:{base64.b64encode(kept.astype('<u4').tobytes()).decode()}"


def _read(value: str) -> tuple[int, np.ndarray]:
    cutoff, _, hashes = value.partition(":")
    return int(cutoff, 16), np.frombuffer(base64.b64decode(hashes), "<u4")


def merge(a: str, b: str) -> str:
    """The fingerprint of both texts' shingles together."""
    (x, left), (y, right) = _read(a), _read(b)
    both = np.union1d(left, right)
    return f"{min(x, y):x}:{base64.b64encode(both[both < min(x, y)].astype('<u4').tobytes()).decode()}"


def shares(a: str | None, b: str | None) -> tuple[float | None, float | None]:
    """Likeness (shared part of all shingles) and containment (shared part of the first's); null if either is null.

    Two texts without shingles are alike; one without is not like one with some.
    """
    if a is None or b is None:
        return None, None
    if a == b:
        return 1.0, 1.0
    (x, left), (y, right) = _read(a), _read(b)
    cutoff = min(x, y)
    left, right = left[: np.searchsorted(left, cutoff)], right[: np.searchsorted(right, cutoff)]
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common / max(len(left) + len(right) - common, 1), common / max(len(left), 1)


def add_fingerprints(df: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of each text."""
    return add_columns(df, [text], {into: T.StringType()}, lambda: lambda texts: ([fingerprint(t) for t in texts],))


def add_likeness(df: DataFrame, a: str, b: str, likeness: str = "likeness", containment: str | None = None) -> DataFrame:
    """``df`` with the likeness of two fingerprint columns and, if named, how much of the first the second holds."""

    def compare(left: list, right: list) -> tuple:
        both = [shares(x, y) for x, y in zip(left, right, strict=True)]
        return ([x for x, _ in both], [y for _, y in both])[: 1 + bool(containment)]

    return add_columns(df, [a, b], {c: T.DoubleType() for c in (likeness, containment) if c}, lambda: compare)
