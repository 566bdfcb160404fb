"""Toxicity scores from a gapped string kernel and a linear support vector machine.

Words are compared by the character triples they share, where the characters of a
triple may have gaps between them, each gap lowering its weight. A word written with
inserted or missing characters therefore stays close to the word it disguises. The
kernel is approximated by its values at a bounded number of landmarks (Nyström's
method): words that tell toxic from harmless training texts. A text is described by how
often it has words like each landmark, and a support vector machine weighs that.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from buyerlens.llm.words import SPACED, chunks, split_words

#: Places of a triple's second and third character, and what one more character of span costs.
OFFSETS = [(a, b) for b in range(2, 5) for a in range(1, b)]
DECAY = 0.6
#: Similarity from which a word counts as like a landmark.
ALIKE = 0.5
#: Longer words, and texts without spaces, are compared in pieces of PIECE characters, one every STEP.
LONGEST, PIECE, STEP = 40, 12, 4
#: Different characters of landmarks that are told apart; rarer ones count as unknown.
_CODES = 128
_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def bare_words(vocabulary: pa.Array) -> tuple[list[str], np.ndarray]:
    """The words without ASCII digits and punctuation, also inside, long ones in overlapping pieces; and each one's word."""
    found, owner = [], []
    for i, word in enumerate(vocabulary.to_pylist()):
        bare = word.encode().translate(None, _NO_LETTERS).decode().lower()
        parts = [bare] if len(bare) <= LONGEST else [bare[at : at + PIECE] for at in range(0, len(bare) - PIECE + STEP, STEP)]
        found += parts
        owner += [i] * len(parts)
    return found, np.array(owner, np.int64)


def _code_points(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of the words, each word's start and end marked, and where words start."""
    text = "".join(f"_{w}_" for w in words)
    sizes = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)])


def _merged(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word index, characters (21 bits each) and weight of each word's gapped triples.

    A word's repeats of a triple are added up, and its weights scaled to length one.
    """
    points, starts = _code_points(words)
    word = np.repeat(np.arange(len(words)), np.diff(starts))
    owners, codes, weights = [word[:0]], [points[:0]], [np.zeros(0)]
    for a, b in OFFSETS:
        inside = np.flatnonzero(word[:-b] == word[b:]) if len(word) > b else np.zeros(0, np.int64)
        owners.append(word[inside])
        codes.append(points[inside] << 42 | points[inside + a] << 21 | points[inside + b])
        weights.append(np.full(len(inside), DECAY ** (b - 2)))
    known, code = np.unique(np.concatenate(codes), return_inverse=True)
    keys, place = np.unique(np.concatenate(owners) * max(1, len(known)) + code, return_inverse=True)
    total = np.bincount(place, np.concatenate(weights), len(keys))
    owner, code = keys // max(1, len(known)), keys % max(1, len(known))
    norm = np.sqrt(np.bincount(owner, total**2, len(words)))
    return owner, known[code], total / norm[owner]


class Landmarks:
    """Kernel values of words at fixed landmark words."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        owner, code, weight = _merged(self.words)
        self.triples, place = np.unique(code, return_inverse=True)
        self.weights = np.zeros((len(self.triples), len(self.words)), np.float32)
        self.weights[place, owner] = weight
        letters, times = np.unique(_code_points(self.words)[0], return_counts=True)
        letters = letters[np.argsort(-times, kind="stable")][: _CODES - 2]
        #: Short codes of the landmarks' characters, for a quick look; 0 is a character that no landmark has.
        self.letter = np.zeros(0x110000, np.uint8)
        self.letter[np.unique(_code_points(self.words)[0])] = _CODES - 1
        self.letter[letters] = np.arange(1, len(letters) + 1)
        self.highest = np.zeros(_CODES**3, np.float32)
        short = [self.letter[self.triples >> shift & 0x1FFFFF].astype(np.int64) for shift in (42, 21, 0)]
        np.maximum.at(self.highest, (short[0] * _CODES + short[1]) * _CODES + short[2], self.weights.max(axis=1, initial=0))
        self.normaliser = self._normaliser()

    def _normaliser(self) -> np.ndarray:
        """The inverse square root of the landmarks' own kernel matrix.

        Kernel values at the landmarks, multiplied by it, have the kernel as their inner product.
        """
        values, vectors = np.linalg.eigh(self.weights.astype(np.float64).T @ self.weights)
        return vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T

    def _near(self, words: Sequence[str]) -> np.ndarray:
        """Indices of words that may be like a landmark: each triple is taken at its highest weight in any of them."""
        points, starts = _code_points(words)
        points = self.letter[points].astype(np.int32)
        room = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(points))
        most = np.zeros(len(points), np.float32)
        squares = np.zeros(len(points), np.float32)
        for a, b in OFFSETS:
            if len(points) > b:
                weight = np.where(room[:-b] > b, np.float32(DECAY ** (b - 2)), np.float32(0))
                code = (points[:-b] * _CODES + points[a : len(points) - b + a]) * _CODES + points[b:]
                most[:-b] += self.highest[code] * weight
                squares[:-b] += weight**2
        if not len(words):
            return np.zeros(0, np.int64)
        most, squares = np.add.reduceat(most, starts[:-1]), np.add.reduceat(squares, starts[:-1])
        return np.flatnonzero((most > 0) & (most >= 0.999 * ALIKE * np.sqrt(squares)))

    def similar(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the words that are like some landmark, and their similarity to each, 0 where below ``ALIKE``."""
        near = self._near(words)
        found, values = [near[:0]], [np.zeros((0, len(self.words)), np.float32)]
        for start in range(0, len(near), 1 << 15):
            some = near[start : start + (1 << 15)]
            owner, code, weight = _merged([words[i] for i in some])
            place = np.minimum(np.searchsorted(self.triples, code), len(self.triples) - 1)
            hit = self.triples[place] == code
            owner, place, weight = owner[hit], place[hit], weight[hit]
            if not len(owner):
                continue
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            sums = np.add.reduceat(self.weights[place] * weight[:, None].astype(np.float32), heads)
            alike = sums.max(axis=1) >= ALIKE
            found.append(some[owner[heads[alike]]])
            values.append(np.where(sums[alike] >= ALIKE, sums[alike], 0))
        return np.concatenate(found), np.concatenate(values)


def _features(landmarks: Landmarks):
    """Task function: (key, features) of each text, features being log rates of words like each landmark."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words = split_words(part.column("text"), SPACED)
            bare, word = bare_words(words.vocabulary)
            like, values = landmarks.similar(bare)
            # A long word counts by all its pieces.
            like, row_of_piece = np.unique(word[like], return_inverse=True)
            values, pieces = np.zeros((len(like), len(landmarks.words)), np.float32), values
            np.add.at(values, row_of_piece, pieces)
            row = np.full(len(words.vocabulary), -1)
            row[like] = np.arange(len(like))
            tokens = np.flatnonzero(row[words.codes] >= 0)
            sums = np.zeros((part.num_rows, len(landmarks.words)), np.float32)
            for start in range(0, len(tokens), 1 << 16):
                some = tokens[start : start + (1 << 16)]
                owner = np.searchsorted(words.starts, some, side="right") - 1
                heads = np.flatnonzero(np.diff(owner, prepend=-1))
                sums[owner[heads]] += np.add.reduceat(values[row[words.codes[some]]], heads)
            size = np.diff(words.starts)[:, None]
            every = np.concatenate([x @ landmarks.normaliser for x in (np.log1p(sums), np.log1p(1000 * sums / (size + 50)))], axis=1)
            flat = pa.array(every.astype(np.float64).ravel())
            offsets = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * every.shape[1])
            others = [part.column(c) for c in part.schema.names if c != "text"]
            names = [c for c in part.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*others, pa.ListArray.from_arrays(offsets, flat)], [*names, "features"])

    return describe


def _document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and harmless texts of this task that have each word."""
    for part in chunks(batches):
        words = split_words(part.column("text"), SPACED)
        found, word = bare_words(words.vocabulary)
        bare = pa.array(found, pa.string()).dictionary_encode()
        # Landmarks are whole words, so the pieces of long ones are left out.
        alone = np.bincount(word, minlength=len(words.vocabulary)) == 1
        codes = np.asarray(bare.indices, np.int64)[np.searchsorted(word, np.arange(len(words.vocabulary)))]
        kept = alone[words.codes]
        pairs = np.unique(words.text_of_word()[kept] * max(1, len(found)) + codes[words.codes[kept]])
        toxic = np.asarray(part.column("toxic"), np.int64)[pairs // max(1, len(found))]
        word = pairs % max(1, len(found))
        counts = [np.bincount(word, toxic == k, len(bare.dictionary)).astype(np.int64) for k in (1, 0)]
        yield pa.RecordBatch.from_arrays([bare.dictionary, *map(pa.array, counts)], ["word", "toxic", "harmless"])


def choose_landmarks(labelled: DataFrame, most: int) -> Landmarks:
    """The words whose share among toxic texts stands out most, leaving out near copies of chosen ones."""
    counts = labelled.mapInArrow(_document_words, "word string, toxic long, harmless long").groupBy("word")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")).where("toxic > 2 and length(word) > 2")
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    share = F.lit(sizes.get(1, 0) / max(1, sum(sizes.values())))
    n = F.col("toxic") + F.col("harmless")
    stands_out = (F.col("toxic") - n * share) / F.sqrt(n * share * (1 - share) + 1)
    words = [r.word for r in counts.orderBy(F.desc(stands_out), "word").limit(8 * most).collect()]
    if not words:
        return Landmarks(["_"])
    candidates = Landmarks(words).weights
    alike = candidates.T @ candidates
    chosen: list[int] = []
    for i in range(len(words)):
        if len(chosen) < most and alike[i, chosen].max(initial=0) < 0.7:
            chosen.append(i)
    return Landmarks([words[i] for i in chosen])


@dataclass
class ToxicityModel:
    landmarks: Landmarks
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    texts_per_label: int = 6000,
    most_landmarks: int = 64,
    seed: int = 0,
) -> ToxicityModel | None:
    """Fit on the texts of about ``texts_per_label`` random rows of ``labels`` (key, toxic) of each label, 0 or 1.

    The sample is drawn before texts are looked up, so it is small enough to send to
    them. The machine's margin is turned into a probability by a logistic curve fitted to
    the same texts. Rows without key, label or text are left out; None if either label
    is missing.
    """
    rows = labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)").dropna()
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not {0, 1} <= set(sizes):
        return None
    shares = {k: min(1.0, texts_per_label / sizes[k]) for k in (0, 1)}
    drawn = F.broadcast(rows.sampleBy("toxic", shares, seed))
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).dropna()
    sample = texts.join(drawn, "key").select("text", "toxic").persist()
    if sample.select("toxic").distinct().count() < 2:
        return None
    landmarks = choose_landmarks(sample, most_landmarks)
    described = sample.mapInArrow(_features(landmarks), "toxic int, features array<double>").select(
        F.col("toxic").cast("double").alias("label"), array_to_vector("features").alias("features")
    )
    described = described.coalesce(8).persist()
    machine = LinearSVC(regParam=0.003, maxIter=60).fit(described)
    margins = machine.transform(described).select(
        "label",
        array_to_vector(F.slice(vector_to_array("rawPrediction"), 2, 1)).alias("features"),
        # Undo the sampling, so that probabilities fit the labels' real shares.
        F.when(F.col("label") == 1, 1 / shares[1]).otherwise(1 / shares[0]).alias("weight"),
    )
    curve = LogisticRegression(weightCol="weight", maxIter=50).fit(margins)
    described.unpersist()
    sample.unpersist()
    slope = float(curve.coefficients[0])
    return ToxicityModel(landmarks, machine.coefficients.toArray() * slope, machine.intercept * slope + curve.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key and ``score``, the probability (0 to 1) that the text is toxic.

    Null and empty texts are scored as texts without words; without a model every score
    is 0. Repeated rows and null keys each get a row, and other columns are ignored. An
    empty table gives no rows.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    if model is None:
        return rows.select(F.col("key").alias(key), F.lit(0.0).alias("score"))
    describe = _features(model.landmarks)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in describe(batches):
            features = np.asarray(part.column("features").flatten()).reshape(part.num_rows, -1)
            margin = features @ model.weights + model.intercept
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(1 / (1 + np.exp(-np.clip(margin, -500, 500))))], ["key", "score"])

    schema = StructType([rows.schema["key"], StructField("score", DoubleType())])
    return rows.mapInArrow(score, schema).withColumnRenamed("key", key)
