"""Words of many texts as arrays of 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are read as one UTF-8 buffer, so no word becomes a
Python object; equal words get equal hashes in every process.
"""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(FACTOR, -1, 1 << 64))

#: Bytes of a UTF-8 text that part words.
_GAP = np.zeros(256, bool)
_GAP[list(b" \t\n\v\f\r")] = True


def mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each value."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, text by text, and the number of words per text; null counts as empty.

    With ``lower``, A-Z count as a-z.
    """
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    joined = b"\n".join([*data, b""])
    if lower:
        joined = joined.lower()
    codes = np.frombuffer(joined, np.uint8)
    gap = _GAP[codes]
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    start, end = edges[::2], edges[1::2]
    ends = np.cumsum([len(d) + 1 for d in data])
    counts = np.diff(np.searchsorted(start, ends), prepend=0)
    if not len(start):
        return np.zeros(0, np.uint64), counts
    # A word's hash is its part of one running polynomial, moved back to position 0.
    running = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers(np.uint64(FACTOR), len(codes)), out=running[1:])
    return mix((running[end] - running[start]) * _powers(_INVERSE, len(codes))[start]), counts


def runs(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words."""
    n = len(words) - width + 1
    if n <= 0 or width < 1:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(FACTOR) + words[i : i + n]
    return mix(out)
