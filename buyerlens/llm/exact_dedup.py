"""Exact duplicate texts found by exchanging compressed fingerprints.

Texts stay where they are until they are suspects. Each task sends its distinct
fingerprints, sorted and Golomb-coded, to the owners of their value ranges; an
owner answers every list with a bitmap of the fingerprints that occur again
elsewhere. Only texts whose fingerprint was marked are shuffled and compared
byte by byte. A text copied into any number of rows sends one fingerprint per
task, and its copies are folded before they leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.storage import stored

#: Short fingerprints travel cheaply; the bytes decide, so a clash costs one comparison.
FINGERPRINT_BITS = 48
#: Fingerprints that a task gathers before it sends them.
LIST_SIZE = 1 << 20
#: Fingerprints that one owner gets at most on average; it holds them all in memory.
OWNED = 1 << 22


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted distinct non-negative numbers as (remainder bits, quotients, remainders).

    Gaps are split by a power of two near their mean: quotients in unary, remainders
    in a fixed number of bits.
    """
    gaps = np.diff(values, prepend=0).astype(np.uint64)
    width = max(0, int(np.log2(max(1.0, float(values[-1]) / len(values))))) if len(values) else 0
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    low = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return width, np.packbits(unary).tobytes(), np.packbits(low.astype(np.uint8).ravel()).tobytes()


def golomb_decode(count: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The numbers that ``golomb_encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:count]
    high = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8))[: count * width].reshape(count, width)
    low = bits.astype(np.int64) @ (1 << np.arange(width, dtype=np.int64))
    return np.cumsum((high.astype(np.int64) << width) + low)


LIST_SCHEMA = "owner int, list string, size int, width int, quotients binary, remainders binary, repeated binary"


def _send(owners: int):
    """Task function: coded lists of this task's distinct fingerprints, one per owner, with a mark for local repeats."""
    share = -(-(1 << FINGERPRINT_BITS) // owners)

    def lists(values: np.ndarray, name: str) -> Iterator[dict]:
        distinct, counts = np.unique(values, return_counts=True)
        owner = distinct // share
        for part in np.split(np.arange(len(distinct)), np.flatnonzero(np.diff(owner)) + 1):
            width, quotients, remainders = golomb_encode(distinct[part] - owner[part[0]] * share)
            yield {
                "owner": int(owner[part[0]]),
                "list": name,
                "size": len(part),
                "width": width,
                "quotients": quotients,
                "remainders": remainders,
                "repeated": np.packbits(counts[part] > 1).tobytes(),
            }

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, sent, waiting, size = TaskContext.get().partitionId(), 0, [], 0
        schema = pa.schema(
            [("owner", pa.int32()), ("list", pa.string()), ("size", pa.int32()), ("width", pa.int32())]
            + [(c, pa.binary()) for c in ("quotients", "remainders", "repeated")]
        )
        for batch in batches:
            waiting.append(np.asarray(batch.column(0)))
            size += len(waiting[-1])
            if size >= LIST_SIZE:
                yield pa.RecordBatch.from_pylist(list(lists(np.concatenate(waiting), f"{task}-{sent}")), schema)
                sent, waiting, size = sent + 1, [], 0
        if size:
            yield pa.RecordBatch.from_pylist(list(lists(np.concatenate(waiting), f"{task}-{sent}")), schema)

    return send


def _answer(received: pa.Table) -> pa.Table:
    """One owner's reply: for each list a bitmap of the fingerprints that occur in another list or twice in this one."""
    rows = received.to_pylist()
    values = [golomb_decode(r["size"], r["width"], r["quotients"], r["remainders"]) for r in rows]
    distinct, places, counts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    again = (counts > 1)[places]
    bitmaps, start = [], 0
    for r, v in zip(rows, values):
        own = np.unpackbits(np.frombuffer(r["repeated"], np.uint8))[: len(v)].astype(bool)
        bitmaps.append(np.packbits(again[start : start + len(v)] | own).tobytes())
        start += len(v)
    return pa.table({"owner": received.column("owner"), "list": received.column("list"), "bitmap": pa.array(bitmaps, pa.binary())})


def _suspects(owners: int):
    """Task function: the fingerprints that the bitmaps mark."""
    share = -(-(1 << FINGERPRINT_BITS) // owners)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                values = golomb_decode(r["size"], r["width"], r["quotients"], r["remainders"])
                flags = np.unpackbits(np.frombuffer(r["bitmap"], np.uint8))[: len(values)].astype(bool)
                yield pa.RecordBatch.from_arrays([pa.array(values[flags] + r["owner"] * share)], ["fingerprint"])

    return marked


def repeated_fingerprints(prints: DataFrame, owners: int) -> DataFrame:
    """Distinct values of the long column ``fingerprint`` that occur in more than one row."""
    lists = stored(prints.select("fingerprint").mapInArrow(_send(owners), LIST_SCHEMA), "dedup-lists")
    bitmaps = lists.groupBy("owner").applyInArrow(_answer, "owner int, list string, bitmap binary")
    answered = lists.join(bitmaps, ["owner", "list"])
    return answered.mapInArrow(_suspects(owners), "fingerprint long").distinct()


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", owners: int | None = None) -> DataFrame:
    """One row per document: key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their bytes are; a null text counts as empty. Of equal
    texts the row with the largest key stays. Rows that repeat a key as well all
    count, and each is marked as kept if it carries the largest key; a group whose
    keys are all null has a null ``keep_id`` and keeps its rows. An empty table
    gives no rows. Other columns are ignored. ``owners`` is the number of value
    ranges that fingerprints are dealt into; it defaults to the session's number of
    shuffle partitions, or more where an owner would get too many.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    fingerprint = F.shiftrightunsigned(F.xxhash64("text"), 64 - FINGERPRINT_BITS)
    rows = stored(texts.select("key", F.sha2("text", 256).alias("text_sha256"), fingerprint.alias("fingerprint")), "dedup-rows")
    owners = owners or max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // OWNED))
    suspects = stored(repeated_fingerprints(rows, owners), "dedup-suspects")
    moved = texts.withColumn("fingerprint", fingerprint).join(suspects, "fingerprint", "left_semi")
    equal = moved.groupBy("text").agg(F.max("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(
        equal.where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "dedup-groups"
    )
    single = F.col("group_size").isNull()
    keep = F.when(single, F.col("key")).otherwise(F.col("keep_id"))
    return rows.join(groups, "text_sha256", "left").select(
        F.col("key").alias(key),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("key").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
