"""Fingerprints of texts from prefix hashes.

A text's characters are the coefficients of a polynomial, and the hashes of all its
prefixes lie in one array. The hash of any span is the difference of two entries, moved
to position 0, so two spans are compared in constant time, wherever they stand, and a
binary search over span lengths finds how far two texts run alike.

A fingerprint summarises the set of a text's spans: for two span lengths, all spans are
dealt to buckets by their hash and each bucket keeps its smallest. The share of buckets
in which two fingerprints agree estimates how many spans their texts share. It takes the
same few hundred bytes for a text of any length.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType

#: Hashes are remainders by the prime 2^31 - 1; two bases together make up 62 bits.
PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_664_525_017)
#: Characters in a span, for short and for longer texts, and from which length a text is long.
SHORT_SPAN, LONG_SPAN, LONG_TEXT = 5, 20, 200
BUCKETS = 64
_BUCKET_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKETS.bit_length() + 1)
_EMPTY = 0xFFFF
_HEAD = np.dtype([("chars", "<u4"), ("hash", "<u4")])


def _reduced(x: np.ndarray) -> np.ndarray:
    """Remainders by PRIME of numbers from 0 to 2^63, in place."""
    for _ in range(2):
        high = x >> np.uint64(31)
        x &= np.uint64(PRIME)
        x += high
    # Below PRIME the difference wraps round to a large number.
    return np.minimum(x, x - np.uint64(PRIME), out=x)


class _Powers:
    """Powers of a base, as many as the longest text so far needs."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, np.uint64)

    def first(self, n: int) -> np.ndarray:
        while len(self.known) < n:
            step = np.uint64(pow(self.base, len(self.known), PRIME))
            self.known = np.concatenate([self.known, _reduced(self.known * step)])
        return self.known[:n]


_UP = [_Powers(b) for b in BASES]
_DOWN = [_Powers(pow(b, -1, PRIME)) for b in BASES]


class PrefixHashes:
    """The prefix hashes of one text."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self.chars = len(self.codes)
        self._sums: dict[int, np.ndarray] = {}

    def sums(self, which: int = 0) -> np.ndarray:
        """Hash of every prefix, from the empty one to the whole text."""
        if which not in self._sums:
            terms = self.codes.astype(np.uint64)
            terms += np.uint64(1)
            terms *= _UP[which].first(self.chars)
            self._sums[which] = np.zeros(self.chars + 1, np.uint64)
            np.cumsum(_reduced(terms), out=self._sums[which][1:])
            _reduced(self._sums[which])
        return self._sums[which]

    def spans(self, start: np.ndarray | slice, stop: np.ndarray | slice, which: int = 0) -> np.ndarray:
        """Hashes of the spans from ``start`` to ``stop``; equal spans have equal hashes in every text."""
        sums = self.sums(which)
        found = sums[stop] + np.uint64(PRIME)
        found -= sums[start]
        # The difference may reach twice PRIME, times a number under PRIME: still under 2^63.
        found *= _DOWN[which].first(self.chars + 1)[start]
        return _reduced(found)


def common_extension(a: PrefixHashes, b: PrefixHashes, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For every pair of positions, how many characters from ``i`` in ``a`` and ``j`` in ``b`` are the same."""
    low, high = np.zeros(len(i), np.int64), np.minimum(a.chars - i, b.chars - j)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = np.ones(len(i), bool)
        for which in range(len(BASES)):
            same &= a.spans(i, i + middle, which) == b.spans(j, j + middle, which)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _smallest(hashes: PrefixHashes, span: int) -> np.ndarray:
    """16 bits of the smallest span hash in every bucket; a text shorter than a span is one span."""
    span = min(span, hashes.chars)
    last = hashes.chars - span + 1
    found = hashes.spans(slice(0, last), slice(span, span + last))
    found *= np.uint64(0x9E3779B97F4A7C15)
    found.sort()
    # The top bits name the bucket, so each bucket's smallest hash comes first.
    first = np.searchsorted(found, _BUCKET_STARTS)
    least = found[np.minimum(first, len(found) - 1)]
    empty = first == np.append(first[1:], len(found))
    return np.where(empty, _EMPTY, (least >> np.uint64(16)) % np.uint64(_EMPTY)).astype("<u2")


def fingerprint_of(text: str | None) -> bytes:
    hashes = PrefixHashes(text or "")
    head = struct.pack("<II", hashes.chars, int(hashes.sums()[-1]))
    return head + _smallest(hashes, SHORT_SPAN).tobytes() + _smallest(hashes, LONG_SPAN).tobytes()


def likeness_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Likeness of two arrays of fingerprints, row by row."""

    def parts(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.frombuffer(b"".join(prints), np.uint8).reshape(len(prints), -1)
        head = np.ascontiguousarray(rows[:, : _HEAD.itemsize]).view(_HEAD)[:, 0]
        return head, np.ascontiguousarray(rows[:, _HEAD.itemsize :]).view("<u2").reshape(len(prints), 2, BUCKETS)

    (head_a, spans_a), (head_b, spans_b) = parts(a), parts(b)
    scale = (np.minimum(head_a["chars"], head_b["chars"]) >= LONG_TEXT).astype(int)
    rows = np.arange(len(a))
    x, y = spans_a[rows, scale], spans_b[rows, scale]
    used = (x != _EMPTY) | (y != _EMPTY)
    shared = ((x == y) & used).sum(axis=1) / used.sum(axis=1)
    same = (head_a == head_b) & (spans_a == spans_b).all(axis=(1, 2))
    return np.where(same, 1.0, 2 * shared / (1 + shared))


@F.pandas_udf(BinaryType())
def text_fingerprint(text: pd.Series) -> pd.Series:
    """Fingerprint of a text column.

    Equal texts have equal fingerprints. Null counts as the empty text, which has a
    fingerprint like any other. Very long texts are read whole; a task holds the prefix
    hashes of one text at a time, some 60 bytes a character.
    """
    return text.map(fingerprint_of, na_action=None).astype(object)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated share, from 0 to 1, of the spans of two texts that both have, from their fingerprints.

    1 for equal texts; null where a fingerprint is missing. The estimate's standard error is
    about 0.06. Spans have 20 characters, or 5 if either text has fewer than 200.
    """
    known = (a.notna() & b.notna()).to_numpy()
    out = np.full(len(a), np.nan)
    if known.any():
        out[known] = likeness_of(a[known].to_numpy(), b[known].to_numpy())
    return pd.Series(out).astype(object).where(known, None)


@F.pandas_udf(LongType())
def common_start(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many characters two texts have in common before they first differ; null counts as empty."""
    start = np.zeros(1, np.int64)
    return pd.Series(
        [int(common_extension(PrefixHashes(x or ""), PrefixHashes(y or ""), start, start)[0]) for x, y in zip(a, b)], dtype="int64"
    )
