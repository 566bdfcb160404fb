"""Language identification by known words first, then ever shorter character n-grams.

A word seen in training scores by its log frequency in each language. An unseen word
is covered from left to right by the longest character n-grams that training knows,
down to single characters. The language with the highest sum over the whole text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from buyerlens.llm.words import LETTERS, chunks, split_words

UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Log frequencies per language: ``table[words[w]]`` and ``table[grams[g]]`` have one column per language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray
    longest: int


def _lettered(word: str) -> bool:
    """Whether a word has a letter; non-ASCII punctuation and digits stay in words until here."""
    return word.isascii() or any(map(str.isalpha, word))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        words = split_words(part.column("text"), LETTERS)
        languages = part.column("lang").dictionary_encode()
        pairs = np.asarray(languages.indices, np.int64)[words.text_of_word()] << 32 | words.codes
        distinct, n = np.unique(pairs, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [
                languages.dictionary.take(pa.array(distinct >> 32)),
                words.vocabulary.take(pa.array(distinct & 0xFFFFFFFF)).cast(pa.string()),
                pa.array(n),
            ],
            ["lang", "word", "n"],
        )


def _gram_counts(longest: int):
    """Task function: n-grams of each (lang, word), each word counted once, ``_`` marking its ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, grams = [], []
            for language, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                marked = f"_{word.lower()}_"
                found = [marked[i : i + n] for n in range(1, longest + 1) for i in range(len(marked) - n + 1)]
                grams += found
                languages += [language] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(grams, pa.string())], ["lang", "gram"])

    return count


def _log_frequencies(counts: DataFrame, token: str, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The tokens and their smoothed log frequency in every language."""
    by_language = [F.sum(F.when(F.col("lang") == name, F.col("n"))).alias(f"n{i}") for i, name in enumerate(languages)]
    wide = counts.groupBy(token).agg(*by_language).toArrow()
    n = np.stack([np.asarray(wide.column(f"n{i}").fill_null(0), np.float64) for i in range(len(languages))], axis=1)
    return wide.column(token).to_pylist(), np.log((n + 0.5) / (n.sum(axis=0) + 0.5 * (len(n) + 1)))


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = 4000,
    characters_per_language: int = 50_000_000,
    longest: int = 5,
    seed: int = 0,
) -> LanguageModel:
    """Fit on about ``texts_per_language`` random texts of each language with a label.

    Where these would have more than about ``characters_per_language`` characters, fewer are
    taken. The model knows every word of the sample, whose bounds thus also bound the model,
    so that it can be sent to every task. Rows without text or label are left out; without
    any labelled row the model knows no language.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("characters")).collect()
    shares = {r.lang: min(1.0, texts_per_language / r.n, characters_per_language / max(1, r.characters)) for r in sizes}
    languages = sorted(shares)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)), longest)
    sample = rows.sampleBy("lang", shares, seed)
    counts = sample.mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", F.lower("word").alias("word"))
    counts = counts.agg(F.sum("n").alias("n")).persist()
    words, word_rows = _log_frequencies(counts, "word", languages)
    grams = counts.select("lang", "word").mapInArrow(_gram_counts(longest), "lang string, gram string")
    grams = grams.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n")).persist()
    gram_names, gram_rows = _log_frequencies(grams, "gram", languages)
    grams.unpersist()
    counts.unpersist()
    places = {g: len(words) + i for i, g in enumerate(gram_names)}
    return LanguageModel(languages, {w: i for i, w in enumerate(words)}, places, np.concatenate([word_rows, gram_rows]), longest)


def score_words(model: LanguageModel, words: list[str]) -> np.ndarray:
    """One row of log scores, a column per language, for each word; words without a letter score 0."""
    places, owners = [], []
    known, grams, longest = model.words.get, model.grams.get, model.longest
    for i, word in enumerate(words):
        word = word.lower()
        place = known(word)
        if place is not None:
            places.append(place)
            owners.append(i)
        elif _lettered(word):
            marked, at = f"_{word}_", 0
            while at < len(marked):
                for size in range(min(longest, len(marked) - at), 0, -1):
                    place = grams(marked[at : at + size])
                    if place is not None:
                        places.append(place)
                        owners.append(i)
                        break
                at += size
    scores = np.zeros((len(words), len(model.languages)))
    taken = model.table[places] if places else np.zeros((0, len(model.languages)))
    for column in range(len(model.languages)):
        scores[:, column] = np.bincount(owners, taken[:, column], len(words))
    return scores


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``lang_pred`` and ``score``, the winner's posterior probability (0 to 1).

    ``lang_pred`` is ``und`` with score 0 for null and empty texts, texts without a
    letter, and every text if the model knows no language. A tie goes to the first
    language by name. Repeated rows and null keys each get a row; other columns are
    ignored. An empty table gives no rows. The key may be a struct that carries more.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for part in chunks(batches):
            words = split_words(part.column("text"), LETTERS)
            vocabulary = words.vocabulary.to_pylist()
            lettered = np.fromiter(map(_lettered, vocabulary), np.int64, len(vocabulary))
            some = words.sums(lettered[words.codes]) > 0
            best, score = np.full(part.num_rows, len(model.languages)), np.zeros(part.num_rows)
            if model.languages:
                sums = words.sums(score_words(model, vocabulary)[words.codes])
                top = sums.argmax(axis=1)
                share = np.exp(sums - sums.max(axis=1, keepdims=True))
                best = np.where(some, top, best)
                score = np.where(some, 1 / share.sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(names[best], pa.string()), pa.array(score)], ["key", "lang_pred", "score"]
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = StructType([rows.schema["key"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(identify, schema).withColumnRenamed("key", key)
