"""Token ids of a corpus in training order, as binary shards of fixed-size records.

Texts are tokenised where they are read, joined with an end mark and cut into
sequences of one length. A keyed Feistel permutation gives every sequence its place
in the training order without a sort over the corpus or a table of random numbers;
places beyond the numbered range are walked on until they fall inside. Each shard
is one range of places, written in order, so training reads files front to back and
resumes at any slot by arithmetic: shard, then record size times the rest.

Beside the records of a shard lies its index, a JSON line for each record in the same
order, which lists all documents in the sequence and where they begin.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies of this kind split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space so long that the pattern's look-ahead overflows its stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
#: Sequences are numbered task by task: room for a million tasks with a billion sequences each.
PER_TASK = 10**9
NUMBERS = 10**15
ROUNDS = 6
#: Written where a document has no key.
NO_KEY = -(1 << 63)
#: Text that a shard holds the tokens of at most, on average.
SHARD_TEXT_BYTES = 512 << 20
#: Folders of the records and of their index.
RECORDS, INDEX = "index=false", "index=true"
DOCUMENTS = "array<struct<doc_id:bigint,first_token:int,document_token:bigint>>"


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1 applied to ``numbers``.

    A Feistel network permutes the next power of four; a result outside the range is
    permuted again until it is inside, which keeps the mapping one to one.
    """
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.frombuffer(hashlib.sha512(str(key).encode()).digest(), np.uint64)[:ROUNDS]
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def record_type(sequence_tokens: int) -> np.dtype:
    """Layout of a record: token ids, the document that its first token is from, how many tokens aren't padding.

    ``end`` closes the record; its last byte is the line feed that Spark's writer adds.
    """
    return np.dtype([("tokens", "<u2", sequence_tokens), ("doc_id", "<i8"), ("n_tokens", "<u2"), ("end", "<u2")])


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def encoded(encoding, text: str) -> np.ndarray:
    """Token ids of ``text``. White space by the hundred thousand, on which the split pattern fails, is encoded apart."""
    parts, at = [], 0
    for run in LONG_SPACE.finditer(text):
        # The pattern leaves a run's last character to the word behind it.
        stop = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[at : run.start()], disallowed_special=()), encoding._encode_single_piece(text[run.start() : stop])]
        at = stop
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], disallowed_special=())]).astype("<u2")


def _sequences(ranks: bytes, sequence_tokens: int, shards: int, key: int):
    """Task function: this task's documents as records with their shard and place."""
    layout = record_type(sequence_tokens)
    share = -(-NUMBERS // shards)

    def records(tokens: np.ndarray, docs: list[tuple], first: int, task: int) -> pa.RecordBatch:
        """Records and index lines of ``tokens``, which ``docs`` (key, tokens, tokens written before) make up."""
        count = -(-len(tokens) // sequence_tokens)
        made = np.zeros(count, layout)
        flat = np.full(count * sequence_tokens, tokens[-1], "<u2")
        flat[: len(tokens)] = tokens
        made["tokens"] = flat.reshape(count, sequence_tokens)
        made["n_tokens"] = np.minimum(len(tokens) - np.arange(count) * sequence_tokens, sequence_tokens)
        inside: list[list] = [[] for _ in range(count)]
        at = 0
        for doc, size, before in docs:
            start, stop = at, at + size
            while at < stop:
                inside[at // sequence_tokens].append([doc, at % sequence_tokens, before + at - start])
                at = min(stop, (at // sequence_tokens + 1) * sequence_tokens)
        made["doc_id"] = [NO_KEY if found[0][0] is None else found[0][0] for found in inside]
        place = permuted(task * PER_TASK + first + np.arange(count), NUMBERS, key)
        width = layout.itemsize
        data = made.tobytes()
        cut = [data[i * width : (i + 1) * width - 1] for i in range(count)]
        lines = [
            json.dumps({"n_tokens": n, "documents": found}, separators=(",", ":")).encode()
            for n, found in zip(made["n_tokens"].tolist(), inside)
        ]
        return pa.RecordBatch.from_pydict(
            {
                "index": pa.array(np.repeat([False, True], count)),
                "shard": pa.array(np.tile(place // share, 2).astype(np.int32)),
                "place": pa.array(np.tile(place, 2)),
                "record": pa.array(cut + lines, pa.binary()),
            }
        )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoding, task, done = _encoding(ranks), TaskContext.get().partitionId(), 0
        end = np.array([encoding.n_vocab], "<u2")  # the first free id
        tokens, docs, waiting = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not text:
                    continue
                ids = encoded(encoding, text)
                size = len(ids) + 1
                tokens += [ids, end]
                waiting += size
                if waiting < 256 * sequence_tokens:
                    docs.append((doc, size, 0))
                    continue
                joined, rest = np.concatenate(tokens), waiting % sequence_tokens
                docs.append((doc, size - rest, 0))  # no earlier document reaches past the whole sequences
                yield records(joined[: waiting - rest], docs, done, task)
                done += waiting // sequence_tokens
                tokens, docs, waiting = [joined[waiting - rest :]], [(doc, rest, size - rest)], rest
        if waiting:
            yield records(np.concatenate(tokens), docs, done, task)

    return write


def write_training_order(
    docs: DataFrame,
    path: str,
    ranks_file: str,
    key: str = "doc_id",
    text: str = "text",
    sequence_tokens: int = 2048,
    shards: int | None = None,
    seed: int = 0,
) -> None:
    """Tokenise ``docs`` and write the shards to the new folder ``path``.

    ``ranks_file`` is a byte-level BPE vocabulary of at most 65,535 tokens, one base64
    token and its rank a line; it is read once, by the caller. Each text is followed by
    the first id after the vocabulary; the last sequence of a task is padded with it.
    Null and empty texts give no tokens, a null key reads back as null, repeated rows are
    written as often as they come, and other columns are ignored. An empty table gives
    no shards. ``shards`` defaults to the session's number of shuffle partitions, or
    more where a shard, which is read back whole, would hold the tokens of too much text. The order depends on ``seed`` and on how the input is split into tasks.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    rows = docs.select(F.col(key).cast("long"), F.col(text).cast("string"))
    if not shards:
        size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
        shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_TEXT_BYTES))
    made = rows.mapInArrow(_sequences(ranks, sequence_tokens, shards, seed), "index boolean, shard int, place long, record binary")
    ordered = made.repartitionById(shards, F.col("shard")).sortWithinPartitions("index", "place")
    ordered.select("index", F.col("record").cast("string")).write.partitionBy("index").option("lineSep", "\n").text(path)


def _shard(name: str) -> int:
    return int(re.search(r"part-(\d+)", name.rpartition("/")[2])[1])


def _shards(spark: SparkSession, path: str, record_bytes: int, start_slot: int) -> dict[int, tuple[int, str]]:
    """First slot and records file of each shard that has slots from ``start_slot`` on."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "length")
    found, first = {}, 0
    for name, size in sorted(files.where(F.col("path").contains(f"/{RECORDS}/")).collect()):  # one row a shard
        if first + size // record_bytes > start_slot:
            found[_shard(name)] = first, unquote(name)
        first += size // record_bytes
    return found


def read_sequences(spark: SparkSession, path: str, sequence_tokens: int = 2048, start_slot: int = 0) -> DataFrame:
    """Sequences of written shards from ``start_slot`` on: rows (slot, shard, byte_offset, doc_id, n_tokens, tokens).

    ``slot`` is the sequence's number in the training order and ``tokens`` its ids without
    padding; ``doc_id`` names the document of the first token, and ``read_index`` all of
    them. Shards before the start aren't read.
    """
    layout = record_type(sequence_tokens)
    shards = _shards(spark, path, layout.itemsize, start_slot)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = np.frombuffer(content.as_buffer(), layout)
                first = shards[_shard(name)][0]
                for lo in range(max(0, start_slot - first), len(rows), 4096):
                    part = rows[lo : lo + 4096]
                    at = np.arange(lo, lo + len(part))
                    yield pa.RecordBatch.from_pydict(
                        {
                            "slot": pa.array(first + at),
                            "shard": pa.array(np.full(len(part), _shard(name), np.int32)),
                            "byte_offset": pa.array(at * layout.itemsize),
                            "doc_id": pa.array(part["doc_id"], mask=part["doc_id"] == NO_KEY),
                            "n_tokens": pa.array(part["n_tokens"].astype(np.int32)),
                            "tokens": pa.array([r["tokens"][: r["n_tokens"]].astype(np.int32) for r in part], pa.list_(pa.int32())),
                        }
                    )

    schema = "slot long, shard int, byte_offset long, doc_id long, n_tokens int, tokens array<int>"
    if not shards:
        return spark.createDataFrame([], schema)
    chosen = spark.read.format("binaryFile").load([name for _, name in shards.values()])
    return chosen.select("path", "content").mapInArrow(read, schema)


def read_index(spark: SparkSession, path: str, sequence_tokens: int = 2048, start_slot: int = 0) -> DataFrame:
    """The documents in each sequence from ``start_slot`` on: rows (slot, shard, byte_offset, doc_id, n_tokens, documents).

    ``documents`` lists every document with tokens in the sequence, in order: its
    ``doc_id``, the place of its ``first_token`` in the sequence, and as ``document_token``
    how many of its tokens earlier sequences hold. A document's end mark counts as its
    last token. The other columns are those of ``read_sequences``; no record is read.
    """
    record_bytes = record_type(sequence_tokens).itemsize
    shards = _shards(spark, path, record_bytes, start_slot)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                if _shard(name) not in shards:
                    continue
                lines = content.as_py().splitlines()
                first = shards[_shard(name)][0]
                for lo in range(max(0, start_slot - first), len(lines), 4096):
                    part = [json.loads(line) for line in lines[lo : lo + 4096]]
                    at = np.arange(lo, lo + len(part))
                    ids, firsts, befores = zip(*(found for r in part for found in r["documents"]))
                    columns = [pa.array(ids, pa.int64()), pa.array(firsts, pa.int32()), pa.array(befores, pa.int64())]
                    documents = pa.StructArray.from_arrays(columns, ["doc_id", "first_token", "document_token"])
                    ends = np.cumsum([0, *(len(r["documents"]) for r in part)])
                    yield pa.RecordBatch.from_pydict(
                        {
                            "slot": pa.array(first + at),
                            "shard": pa.array(np.full(len(part), _shard(name), np.int32)),
                            "byte_offset": pa.array(at * record_bytes),
                            "doc_id": pa.array([r["documents"][0][0] for r in part], pa.int64()),
                            "n_tokens": pa.array([r["n_tokens"] for r in part], pa.int32()),
                            "documents": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), documents),
                        }
                    )

    schema = f"slot long, shard int, byte_offset long, doc_id long, n_tokens int, documents {DOCUMENTS}"
    if not shards:
        return spark.createDataFrame([], schema)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/{INDEX}")
    return files.select("path", "content").mapInArrow(read, schema)
