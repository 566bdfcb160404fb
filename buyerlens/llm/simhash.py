"""Near-duplicate documents by SimHash fingerprints and bit-sliced distances.

A text's fingerprint keeps, for each of 64 bits, the majority among the hashes of
its word shingles, so texts that share most shingles differ in few bits. Equal
fingerprints are folded first. Two fingerprints within the radius agree exactly
on some of the blocks that the 64 bits are cut into, so only fingerprints that
meet in such a block combination are compared. The comparison is bit-sliced: the
fingerprints of a sorted run are stored as vertical bit planes, one machine word
holds one bit of 64 of them, and carry-save counters update 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.storage import stored
from buyerlens.llm.words import chunks
from buyerlens.operators.components import connected_components

BITS = 64
ALL_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Meeting places with more fingerprints than this are cut finer before they are dealt out.
CROWDED = 4096
#: Rows compared in one go; bounds memory, not the result.
RUN_ROWS = 1 << 17


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text: the bits set in over half of its shingles' XXH64 values (seed 42).

    A-Z are lower-cased and words end at ASCII white space. Fewer words than a
    shingle give one shingle of them all; no word gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    spans = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in spans), ">u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8)).reshape(-1, BITS)
        ones += block.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Rows (key, fingerprint): one per document, the fingerprint as a signed 64-bit number."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            found = [text_fingerprint(t, shingle_words) for t in part.column("text").to_pylist()]
            values = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(values)], ["key", "fingerprint"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(fingerprints, "key long, fingerprint long")


def _blocks(mask: int, count: int) -> list[int]:
    """The set bits of ``mask`` cut into ``count`` masks of nearly equal size."""
    bits = [b for b in range(BITS) if mask >> b & 1]
    cuts = [len(bits) * i // count for i in range(count + 1)]
    return [sum(1 << b for b in bits[lo:hi]) for lo, hi in zip(cuts, cuts[1:])]


def meeting_masks(radius: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``radius`` bits agree on all of one mask.

    The bits are cut into three more blocks than may differ at most, and each
    mask joins three of them.
    """
    blocks = _blocks((1 << BITS) - 1, radius + 3)
    return [sum(three) for three in combinations(blocks, 3)]


def finer_masks(mask: int, radius: int) -> list[int]:
    """The mask with each of ``radius + 1`` parts of its free bits, one of which close fingerprints share too."""
    return [mask | part for part in _blocks(~mask & ((1 << BITS) - 1), radius + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _meetings(masks: Iterable[int]) -> Column:
    return F.array(*[F.lit(_signed(m)).cast("long") for m in masks])


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions (i, j), i < j < ends[i], whose fingerprints differ in at most ``radius`` bits.

    Word ``w`` of plane ``b`` holds bit ``b`` of fingerprints ``64 w`` to ``64 w + 63``.
    Each row meets the words that its group reaches into, one word a turn.
    """
    n = len(prints)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    levels = (radius + 1).bit_length()
    bias = (1 << levels) - (radius + 1)  # a counter overflows at distance radius + 1
    rows = np.flatnonzero(ends > np.arange(n) + 1)
    turn = 0
    while len(rows):
        word = rows // 64 + turn
        first = np.where(turn == 0, rows % 64 + 1, 0).astype(np.uint64)
        stop = np.minimum(ends[rows] - word * 64, 64)
        wanted = np.where(first < 64, ALL_ONES << np.minimum(first, np.uint64(63)), np.uint64(0))
        wanted &= ALL_ONES >> (64 - stop).astype(np.uint64)
        at, left = rows, wanted
        counters = [np.full(len(at), ALL_ONES if bias >> k & 1 else 0, np.uint64) for k in range(levels)]
        for b in range(BITS):
            carry = planes[b, word] ^ (np.uint64(0) - (prints[at] >> np.uint64(b) & np.uint64(1)))
            for counter in counters:
                carry, counter[:] = counter & carry, counter ^ carry
            left = left & ~carry
            if b % 8 == 7:  # abandon the blocks in which every distance is beyond the radius
                live = left != 0
                if not live.all():
                    at, word, left = at[live], word[live], left[live]
                    counters = [c[live] for c in counters]
        for start in range(0, len(at), 4096):
            some = left[start : start + 4096]
            flags = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            i, j = np.nonzero(flags)
            yield at[start + i], word[start + i] * 64 + j
        turn += 1
        rows = rows[ends[rows] > (rows // 64 + turn) * 64]


def smallest_reachable(size: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` positions, the smallest position that links of ``pairs`` reach."""
    root = np.arange(size)
    for i, j in pairs:
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := root[root], root):
                root = up
    return root


def _links(radius: int):
    """Task function: close fingerprints of sorted (mask, meeting, fingerprint) rows, as links to one of their group."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = np.zeros((3, 0), np.int64)

        def compared(rows: np.ndarray) -> pa.RecordBatch:
            new = np.concatenate([[True], (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])])
            heads = np.flatnonzero(new)
            ends = np.append(heads[1:], rows.shape[1])[np.cumsum(new) - 1]
            root = smallest_reachable(rows.shape[1], close_pairs(rows[2].view(np.uint64), ends, radius))
            linked = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(rows[2][linked]), pa.array(rows[2][root[linked]])], ["a", "b"])

        for batch in batches:
            columns = np.stack([np.asarray(c) for c in batch.columns]) if batch.num_rows else waiting[:, :0]
            waiting = np.concatenate([waiting, columns], axis=1)
            if waiting.shape[1] >= RUN_ROWS:  # keep the last group whole
                same = (waiting[0] == waiting[0, -1]) & (waiting[1] == waiting[1, -1])
                cut = int(np.argmax(same))
                if cut:
                    yield compared(np.ascontiguousarray(waiting[:, :cut]))
                    waiting = waiting[:, cut:]
        if waiting.shape[1]:
            yield compared(np.ascontiguousarray(waiting))

    return link


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints exactly as all pairs within ``radius`` bits would.

    ``prints`` has one row per distinct ``fingerprint``. Within a meeting place,
    each connected set is returned as links to one of its members, not as all
    pairs. Crowded meeting places are cut by parts of their free bits, which
    keeps every close pair together in one of the parts and bounds what one task
    compares, whatever share of the fingerprints are alike.
    """
    masks = meeting_masks(radius)
    met = stored(
        prints.select("fingerprint", F.explode(_meetings(masks)).alias("mask")).select(
            "mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("meeting"), "fingerprint"
        ),
        "simhash-meetings",
    )
    sizes = met.groupBy("mask", "meeting").agg(F.count(F.lit(1)).alias("n"))
    shared = met.join(sizes.where("n > 1"), ["mask", "meeting"])
    finer = F.create_map(*[x for m in masks for x in (F.lit(_signed(m)).cast("long"), _meetings(finer_masks(m, radius)))])
    dealt = shared.select(
        F.explode(F.when(F.col("n") > CROWDED, finer[F.col("mask")]).otherwise(F.array("mask"))).alias("mask"),
        "fingerprint",
    ).select("mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("meeting"), "fingerprint")
    dealt = dealt.repartition("mask", "meeting").sortWithinPartitions("mask", "meeting")
    return dealt.mapInArrow(_links(radius), "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """One row per document: its key, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest key that links reach, the document itself
    included. Null and empty texts have fingerprint zero and are linked like any
    other; repeated rows fall together and keep their number; rows with a null key
    count as linked but never name a component unless all of it is null. An empty
    table gives no rows. Other columns are ignored.
    """
    rows = stored(with_fingerprints(docs, key, text, shingle_words), "simhash-fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("key").alias("lowest")), "simhash-distinct")
    reached = connected_components(fingerprint_links(prints.select("fingerprint"), radius))
    grouped = prints.join(reached, prints.fingerprint == reached.node, "left").select(
        "fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component")
    )
    grouped = stored(grouped, "simhash-grouped")
    lowest = stored(grouped.groupBy("component").agg(F.min("lowest").alias("component_id")), "simhash-lowest")
    named = stored(grouped.join(lowest, "component").select("fingerprint", "component_id"), "simhash-components")
    return rows.join(named, "fingerprint").select(
        F.col("key").alias(key),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
