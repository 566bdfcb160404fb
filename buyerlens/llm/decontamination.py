"""Benchmark passages in documents, by a prefix-filtered join of word shingles.

An item occurs where one of its windows of consecutive words does. A document that
contains a window contains every shingle of it, so it is enough to look for the
window's rarest one. Shingles of the benchmark are counted in the documents, each
window is filed under its rarest shingle, and places where a document has such a
shingle are joined with the windows filed there. The shingle's place in the window
and the window's length bound where the window could lie, and its words are then
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.storage import stored
from buyerlens.llm.words import ALPHANUMERIC, Words, chunks, split_words

SHINGLE_WORDS = 3
#: Size of the bitmap that tasks use to pass over other shingles; a fixed 1 MiB.
FILTER_BITS = 1 << 23
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shingle_hashes(words: Words, length: int) -> np.ndarray:
    """For each word, the hash of the shingle of ``length`` words that starts there, if the text has as many; else 0."""
    own = np.fromiter((xxhash.xxh64_intdigest(w, length) for w in words.vocabulary.to_pylist()), np.uint64, len(words.vocabulary))
    hashed = own[words.codes]
    total = np.zeros(len(hashed), np.uint64)
    if len(hashed) < length:
        return total.view(np.int64)
    inside = len(hashed) - length + 1
    for k in range(length):
        total[:inside] = (total[:inside] ^ hashed[k : k + inside]) * _MIX[k % 3]
    total ^= total >> np.uint64(29)
    room = np.repeat(words.starts[1:], np.diff(words.starts)) - np.arange(len(hashed))
    return np.where(room >= length, total, np.uint64(0)).view(np.int64)


def windows_of(items: DataFrame, key: str, text: str, window_words: int) -> DataFrame:
    """Rows (item, words, length, shingles): the windows of each item and the hashes of their shingles in order.

    An item with fewer words than a window is one window; one without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            found = split_words(part.column("text"), ALPHANUMERIC)
            text_words = np.array(found.vocabulary.to_pylist() or [""], object)[found.codes]
            hashes = {k: shingle_hashes(found, k) for k in range(1, SHINGLE_WORDS + 1)}
            rows = []
            for item, start, stop in zip(part.column("item").to_pylist(), found.starts, found.starts[1:]):
                length = int(min(window_words, stop - start))
                size = min(length, SHINGLE_WORDS)
                for at in range(start, stop - length + 1) if length else ():
                    shingles = hashes[size][at : at + length - size + 1].tolist()
                    rows.append({"item": item, "words": list(text_words[at : at + length]), "size": size, "shingles": shingles})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("item", pa.string()), ("words", pa.list_(pa.string())), ("size", pa.int32()), ("shingles", pa.list_(pa.int64()))]
    )
    rows = items.select(F.col(key).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(cut, "item string, words array<string>, size int, shingles array<bigint>")


def _bitmap(shingles: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Bitmap of the shingles' hashes, at most ``FILTER_BITS`` numbers whatever their count, and their lengths."""
    places = shingles.select(F.pmod("shingle", F.lit(FILTER_BITS)).cast("int").alias("place")).distinct().toArrow()
    flags = np.zeros(FILTER_BITS, np.uint8)
    flags[np.asarray(places.column(0))] = 1
    return np.packbits(flags, bitorder="little"), sorted(r[0] for r in shingles.select("size").distinct().collect())


def _met(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Positions whose hash may be in the bitmap."""
    place = hashes & (FILTER_BITS - 1)
    return np.flatnonzero((bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 & (hashes != 0))


def shingle_counts(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Rows (shingle, n): how often documents have the shingles of the benchmark, and others that share their bit."""
    bitmap, sizes = _bitmap(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words = split_words(part.column("text"), ALPHANUMERIC)
            for size in sizes:
                hashes = shingle_hashes(words, size)
                distinct, n = np.unique(hashes[_met(hashes, bitmap)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(n)], ["shingle", "n"])

    return docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


PLACES = "array<struct<shingle:bigint,at:bigint,before:int,around:array<string>>>"


def _places(docs: DataFrame, rare: DataFrame, window_words: int) -> DataFrame:
    """One row per document: its number of words and the places of rare shingles, with the words that a window could span."""
    bitmap, sizes = _bitmap(rare)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words = split_words(part.column("text"), ALPHANUMERIC)
            places: list[list[dict]] = [[] for _ in range(part.num_rows)]
            owner = words.text_of_word()
            for size in sizes:
                hashes = shingle_hashes(words, size)
                for at in _met(hashes, bitmap).tolist():
                    doc = owner[at]
                    lo, hi = max(words.starts[doc], at - window_words + size), min(words.starts[doc + 1], at + window_words)
                    around = words.vocabulary.take(pa.array(words.codes[lo:hi])).to_pylist()
                    place = {"shingle": int(hashes[at]), "at": int(at - words.starts[doc]), "before": int(at - lo), "around": around}
                    places[doc].append(place)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), part.column("row"), pa.array(np.diff(words.starts)), pa.array(places, place_type)],
                ["doc", "row", "n_words", "places"],
            )

    place_type = pa.list_(
        pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("around", pa.list_(pa.string()))])
    )
    return docs.mapInArrow(look, f"doc long, row long, n_words long, places {PLACES}")


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window_words: int = 10,
) -> DataFrame:
    """One row per document: key, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``contaminated``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
    ``n_hit`` counts the document's words that lie in an occurrence of a window,
    ``n_items`` the items with an occurring window; ``items_sha256`` is the SHA-256 of
    their keys, sorted as text and joined by commas. Null and empty texts have no
    words and no hits, and as items no windows. Repeated documents each get a row,
    repeated items count once by their key, and an item with a null key marks words
    but isn't listed. Empty tables give no rows, or documents without hits. Other
    columns are ignored.
    """
    texts = docs.select(
        F.col(key).cast("long").alias("doc"), F.monotonically_increasing_id().alias("row"), F.col(text).cast("string").alias("text")
    )
    windows = stored(windows_of(items, item_key, item_text, window_words), "benchmark-windows")
    shingles = windows.select("size", F.explode("shingles").alias("shingle")).distinct()
    counts = stored(shingle_counts(texts, shingles), "benchmark-shingles")
    filed = windows.select("*", F.posexplode("shingles").alias("offset", "shingle")).join(counts, "shingle", "left")
    # A window whose rarest shingle no document has can't occur.
    order = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")
    rarest = filed.groupBy("item", "words", "size").agg(F.min(order).alias("r")).where("r.n > 0")
    rarest = stored(rarest.select("item", "words", "size", "r.shingle", "r.offset"), "benchmark-rarest")
    placed = stored(_places(texts, rarest, window_words), "benchmark-places")
    met = placed.select("row", F.explode("places").alias("p")).select("row", "p.*").join(rarest, "shingle")
    start = F.col("before") - F.col("offset")
    fits = (start >= 0) & (start + F.size("words") <= F.size("around"))
    found = met.where(fits).where(F.slice("around", start + 1, F.size("words")) == F.col("words"))
    first = F.col("at") - F.col("offset")
    found = stored(found.select("row", "item", first.alias("first"), (first + F.size("words") - 1).alias("last")), "benchmark-found")
    hit = found.select("row", "first", "last").distinct().select("row", F.explode(F.sequence("first", "last")).alias("word"))
    hits = hit.distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    listed = found.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    none = F.array().cast("array<string>")
    return (
        placed.select("row", F.col("doc").alias(key), "n_words")
        .join(hits, "row", "left")
        .join(listed, "row", "left")
        .select(
            key,
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
            F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )
