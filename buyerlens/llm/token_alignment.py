"""Which tokens of two tokenizers stand for the same stretch of text, over a whole corpus.

Wherever both tokenizers end a token at the same byte, the text is cut. The tokens between
two cuts form a group, and all tokens of one tokenizer in a group are linked to all of the
other. Cuts are found in lockstep: a state vector holds, for every text of a batch, a
pointer into each token sequence, and each step moves all pointers whose token ends first.
Groups that close in a step are emitted, and texts that are through leave the vector. Long
texts enter it in several pieces, cut where a new word starts, so that none is left alone.

Texts are encoded by their different words, once a batch. That gives the same tokens,
because neither vocabulary has an entry that runs from one word into the next; where one
does, whole texts are encoded.

Counting in how many documents two token ids are linked takes one row for each id pair and
batch, not for each document. The counts go back to the batches and are summed there.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.llm.storage import stored

BATCH_BYTES = 3 << 20
#: Words whose tokens a worker remembers from earlier batches.
KNOWN_WORDS = 300_000
#: A long text enters the state vector in pieces of about this many bytes.
PIECE_BYTES = 2048
#: Token pairs of a larger group are counted by distinct ids.
LARGE_GROUP = 4096


def _byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelEncoder:
    """A byte-level vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        alphabet = _byte_alphabet()
        self.entries = [b""] * self._tokenizer.get_vocab_size()
        for token, i in self._tokenizer.get_vocab().items():
            self.entries[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class PieceEncoder:
    """A ``sentencepiece`` model. It adds the leading space itself, so texts must start with one, which is left out."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        self.entries = []
        for i in range(self._model.get_piece_size()):
            piece = self._model.id_to_piece(i)
            self.entries.append(bytes([int(piece[1:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([t[1:] for t in texts], num_threads=1)


@lru_cache(maxsize=4)
def _encoder(path: str) -> ByteLevelEncoder | PieceEncoder:
    return ByteLevelEncoder(path) if path.endswith(".json") else PieceEncoder(path)


def _joins_words(entries: list[bytes]) -> bool:
    """Whether an entry holds a space behind a character that is no white space."""
    return any(re.search(r"\S ", entry.decode(errors="replace")) for entry in entries)


@dataclass
class Tokens:
    """Token ids of consecutive texts and the byte at which each token ends."""

    ids: np.ndarray
    ends: np.ndarray


def word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Bytes at which a text starts or a space follows a character that is no white space.

    After a character from a range that has white space as well, no word starts. Nor does
    one at a space that ends its text: a ``sentencepiece`` model has no tokens for it alone.
    """
    space = np.flatnonzero(data == 32)
    space = np.setdiff1d(space[space > 2], np.append(text_starts, len(data)) - 1, assume_unique=True)
    last, second, third = data[space - 1], data[space - 2], data[space - 3]
    spaced_ranges = (second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3))
    after_word = ((last > 32) & (last < 127)) | ((last > 127) & ~spaced_ranges)
    return np.union1d(text_starts, space[after_word])


class WordTokens:
    """The tokens of words, each encoded once; at most KNOWN_WORDS words stay in memory beside a batch's own."""

    def __init__(self, encoder: ByteLevelEncoder | PieceEncoder):
        self.encoder = encoder
        self.entries = pa.array(encoder.entries, pa.large_binary())
        self.sizes = np.array([len(e) for e in encoder.entries])
        self.joins_words = _joins_words(encoder.entries)
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_binary())
        #: Where each word's tokens start, their ids, their ends within the word, and whether their bytes make up the word.
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)
        self.ends, self.right = np.zeros(0, np.int64), np.zeros(0, bool)

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each of these different words stands among the known ones, after encoding the new ones."""
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        place = pc.index_in(words, value_set=self.words)
        self._learn(words.filter(place.is_null()))
        new = np.asarray(place.is_null())
        place = np.asarray(place.fill_null(0)).astype(np.int64)
        place[new] = len(self.words) - new.sum() + np.arange(new.sum())
        return place

    def _learn(self, words: pa.Array) -> None:
        found = self.encoder.encode(words.cast(pa.large_string()).to_pylist())
        starts = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
        ids = np.fromiter(chain.from_iterable(found), np.int32, starts[-1])
        total = np.concatenate([[0], np.cumsum(self.sizes[ids])])
        right = np.diff(total[starts]) == np.asarray(pc.binary_length(words))
        spelt = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(words), [None, pa.py_buffer(total[starts].astype(np.int64)), self.entries.take(pa.array(ids)).buffers()[2]]
        )
        right &= np.asarray(pc.equal(spelt, words))
        self.words = pa.concat_arrays([self.words, words])
        self.starts = np.concatenate([self.starts, self.starts[-1] + starts[1:]])
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, total[1:] - np.repeat(total[starts[:-1]], np.diff(starts))])
        self.right = np.concatenate([self.right, right])


@lru_cache(maxsize=4)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(_encoder(path))


def lockstep_groups(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Groups of tokens between two cuts: rows of first A token, end of A tokens, first B token, end of B tokens.

    ``starts`` holds the first A and B token of every text or piece, and the numbers of all
    tokens in its last row. Both sequences of a piece end at the same byte.
    """
    begin, stop = starts[:-1], starts[1:, 0]
    live = begin[:, 0] < stop
    a, b, stop = begin[live, 0], begin[live, 1], stop[live]
    first_a, first_b = a, b
    closed = [np.zeros((0, 4), a.dtype)]
    while len(a):
        end_a, end_b = a_ends[a], b_ends[b]
        cut = end_a == end_b
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        closed.append(np.column_stack([first_a[cut], a[cut], first_b[cut], b[cut]]))
        first_a, first_b = np.where(cut, a, first_a), np.where(cut, b, first_b)
        live = a < stop
        if not live.all():
            a, b, stop, first_a, first_b = a[live], b[live], stop[live], first_a[live], first_b[live]
    groups = np.concatenate(closed)
    return groups[np.argsort(groups[:, 0], kind="stable")]


def _links(groups: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group, A id, B id and number of all links; a pair may come more than once."""
    a0, a1, b0, b1 = groups.T
    n_a, n_b = a1 - a0, b1 - b0
    large = n_a * n_b > LARGE_GROUP
    size = np.where(large, 0, n_a * n_b)
    group = np.repeat(np.arange(len(groups)), size)
    place = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size)
    parts = [(group, a_ids[a0[group] + place // n_b[group]], b_ids[b0[group] + place % n_b[group]], np.ones(len(group), np.int64))]
    for g in np.flatnonzero(large):
        ids_a, times_a = np.unique(a_ids[a0[g] : a1[g]], return_counts=True)
        ids_b, times_b = np.unique(b_ids[b0[g] : b1[g]], return_counts=True)
        times = np.outer(times_a, times_b).ravel()
        parts.append((np.full(len(times), g), np.repeat(ids_a, len(ids_b)), np.tile(ids_b, len(ids_a)), times))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers with the bytes of equal weight together; small numbers then leave runs of zeros to compress."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4")[:, 0].astype(np.int64)


class AlignedBatch:
    """Both tokenizers' tokens of a batch of texts, aligned."""

    def __init__(self, texts: pa.Array, a: WordTokens, b: WordTokens):
        self.a_ids, self.b_ids = len(a.entries), len(b.entries)
        empty = np.asarray(pc.fill_null(pc.binary_length(texts), 0)) == 0
        start, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        spaced = pc.binary_join_element_wise(start, pc.fill_null(texts, "").cast(pa.large_string()), space)
        offsets = np.frombuffer(spaced.buffers()[1], np.int64)[: len(texts) + 1]
        data = np.frombuffer(spaced.buffers()[2], np.uint8)[: offsets[-1]]
        whole = a.joins_words or b.joins_words
        starts = offsets[:-1] if whole else word_starts(data, offsets[:-1])
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, offsets[-1]).astype(np.int64)), pa.py_buffer(data)]
        ).dictionary_encode()
        code = np.asarray(words.indices)
        text = np.searchsorted(offsets, starts, side="right") - 1
        places = [known.places(words.dictionary) for known in (a, b)]
        bad = np.bincount(text, ~(a.right[places[0]] & b.right[places[1]])[code], len(texts)) > 0
        kept = ~(bad | empty)[text]
        code, starts, text = code[kept], starts[kept], text[kept]
        tokens, counts = [], []
        for known, place in zip((a, b), places):
            word = place[code]
            n = np.diff(known.starts)[word]
            at = np.repeat(known.starts[word] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            tokens.append(Tokens(known.ids[at], known.ends[at] + np.repeat(starts, n)))
            counts.append(np.concatenate([[0], np.cumsum(n)]))
        self.a, self.b = tokens
        before = np.column_stack(counts)
        # A text's first word opens a piece, and so does the first one past every PIECE_BYTES.
        piece = text * (1 << 32) + (starts - offsets[text]) // PIECE_BYTES
        opens = np.flatnonzero(np.diff(piece, prepend=-1))
        self.groups = lockstep_groups(self.a.ends, self.b.ends, before[np.append(opens, len(starts))])
        #: First A and B token of every text, and the numbers of all tokens.
        self.text_starts = before[np.searchsorted(text, np.arange(len(texts) + 1))]
        self.group_starts = np.searchsorted(self.groups[:, 0], self.text_starts[:, 0])

    @cached_property
    def n_links(self) -> np.ndarray:
        """Links of each text."""
        pairs = (self.groups[:, 1] - self.groups[:, 0]) * (self.groups[:, 3] - self.groups[:, 2])
        return np.diff(np.concatenate([[0], np.cumsum(pairs)])[self.group_starts])

    def written_groups(self) -> Iterator[bytes]:
        """Each text's groups as decimal ids: ``a1,a2|b1;a3|b2``."""
        a0, a1, b0, b1 = self.groups.T
        words = np.empty(len(self.a.ids) + len(self.b.ids), np.int32)
        last_a, last_b = np.zeros(len(self.a.ids), np.int32), np.zeros(len(self.b.ids), np.int32)
        last_a[a1 - 1], last_b[b1 - 1] = 1, 1
        words[np.arange(len(last_a)) + np.repeat(b0, a1 - a0)] = 2 * self.a.ids + last_a
        words[np.arange(len(last_b)) + np.repeat(a1, b1 - b0)] = 2 * (self.a_ids + self.b.ids) + last_b
        texts = _decimal_words(self.a_ids, self.b_ids)
        for low, high in zip(self.text_starts[:-1].sum(axis=1), self.text_starts[1:].sum(axis=1)):
            part = texts.take(pa.array(words[low:high]))
            yield bytes(part.buffers()[2] or b"")[:-1]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, list[bytes], list[bytes]]:
        """Linked id pairs of the batch, the number of texts with each, and per text its pairs and their links.

        A text's pairs are ascending places in the batch's list, written as differences.
        """
        group, a, b, times = _links(self.groups, self.a.ids, self.b.ids)
        text = np.searchsorted(self.group_starts, group, side="right") - 1
        code = text * self.pair_codes + a.astype(np.int64) * self.b_ids + b
        order = np.argsort(code) if (times > 1).any() else None
        code = np.sort(code) if order is None else code[order]
        first = np.flatnonzero(np.diff(code, prepend=-1))
        times = np.diff(np.append(first, len(code))) if order is None else np.add.reduceat(times[order], first)
        text, code = np.divmod(code[first], self.pair_codes)
        known, texts = np.unique(code, return_counts=True)
        place = np.searchsorted(known, code)
        starts = np.searchsorted(text, np.arange(len(self.text_starts)))
        step = np.diff(place, prepend=0)
        step[starts[:-1][np.diff(starts) > 0]] = place[starts[:-1][np.diff(starts) > 0]]
        slices = [slice(low, high) for low, high in zip(starts[:-1], starts[1:])]
        return known, texts, [_packed(step[s]) for s in slices], [_packed(times[s]) for s in slices]

    @property
    def pair_codes(self) -> int:
        return self.a_ids * self.b_ids


@lru_cache(maxsize=2)
def _decimal_words(a: int, b: int) -> pa.Array:
    """Every id of both vocabularies in decimal, followed by the mark within a group and the one at its end."""
    return pa.array([f"{i}{mark}" for n, marks in ((a, ",|"), (b, ",;")) for i in range(n) for mark in marks], pa.string())


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until their texts hold BATCH_BYTES; a longer text comes with those before it."""
    waiting, size = [], 0
    for batch in batches:
        lengths = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0), np.int64))
        start = 0
        while start < batch.num_rows:
            before = lengths[start - 1] if start else 0
            stop = min(batch.num_rows, int(np.searchsorted(lengths, before + BATCH_BYTES - size)) + 1)
            waiting.append(batch.slice(start, stop - start))
            size += int(lengths[stop - 1] - before)
            start = stop
            if size >= BATCH_BYTES:
                yield pa.Table.from_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def _aligned(a_file: str, b_file: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        a, b = _word_tokens(a_file), _word_tokens(b_file)
        for table in _gathered(batches):
            batch = AlignedBatch(table["text"].combine_chunks(), a, b)
            known, texts, places, times = batch.pairs()
            tokens = np.diff(batch.text_starts, axis=0)
            n, lone = table.num_rows, [0, *[len(known)] * table.num_rows]
            yield from pa.table(
                {
                    "batch": pa.array(np.full(n, (task << 32) + made), pa.int64()),
                    "key": table["key"],
                    "n_a": tokens[:, 0],
                    "n_b": tokens[:, 1],
                    "n_groups": np.diff(batch.group_starts),
                    "n_links": batch.n_links,
                    "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in batch.written_groups()],
                    "places": pa.array(places, pa.binary()),
                    "times": pa.array(times, pa.binary()),
                    # The batch's list of pairs stands in its first row.
                    "pairs": pa.ListArray.from_arrays(pa.array(lone, pa.int32()), pa.array(known, pa.int64())),
                    "texts": pa.ListArray.from_arrays(pa.array(lone, pa.int32()), pa.array(texts, pa.int32())),
                }
            ).combine_chunks().to_batches()
            made += 1

    return align


def _sum_counts(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Per text of a batch: links whose pair has its A id's highest count, and the sum of all links' counts."""
    order = np.argsort(counts["place"].to_numpy())
    count, best = counts["count"].to_numpy()[order], np.asarray(counts["best"])[order].astype(np.int64)
    n_best, count_sum = [], []
    for places, times in zip(texts["places"].to_pylist(), texts["times"].to_pylist()):
        place, links = np.cumsum(_unpacked(places)), _unpacked(times)
        n_best.append(int(links @ best[place]))
        count_sum.append(int(links @ count[place]))
    kept = texts.drop_columns(["batch", "places", "times"])
    return kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))


def align_tokens(docs: DataFrame, a_file: str, b_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how usual its links are.

    Columns: the key; ``n_a`` and ``n_b``, the tokens; ``n_groups``; ``n_links``;
    ``groups_sha256``, the digest of all groups' ids; ``n_best``, the links whose id pair is
    linked in at least as many documents as any other pair with that A id; ``count_sum``, the
    number of documents with the same pair, summed over the links.

    ``a_file`` and ``b_file`` name a byte-level vocabulary (``.json``) or a sentencepiece model,
    at a path that all executors have. Texts are encoded with a space in front. A null or empty
    text, and one that a tokenizer doesn't reproduce byte by byte, has no tokens: zeros and an
    empty digest. Repeated rows are documents of their own. Very long texts are encoded whole,
    in a task's memory. Other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    digest = f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    aligned = stored(
        docs.mapInArrow(
            _aligned(a_file, b_file), f"batch long, {digest}, places binary, times binary, pairs array<long>, texts array<int>"
        ),
        "aligned-tokens",
    )
    b_ids = len(_encoder(b_file).entries)
    pairs = aligned.where(F.size("pairs") > 0).select("batch", F.posexplode(F.arrays_zip("pairs", "texts")).alias("place", "pair"))
    pairs = pairs.select("batch", "place", "pair.pairs", "pair.texts")
    counts = pairs.groupBy("pairs").agg(F.sum("texts").alias("count"))
    same_a = Window.partitionBy(F.floor(F.col("pairs") / b_ids))
    counts = stored(counts.withColumn("best", F.col("count") == F.max("count").over(same_a)), "token-pair-counts")
    known = pairs.join(counts, "pairs").select(F.col("batch").alias("of"), "place", "count", "best")
    texts = aligned.drop("pairs", "texts")
    summed = texts.groupBy("batch").cogroup(known.groupBy("of")).applyInArrow(_sum_counts, f"{digest}, n_best long, count_sum long")
    return summed.withColumnRenamed("key", key)
