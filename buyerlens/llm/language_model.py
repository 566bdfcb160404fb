"""Log probability of documents under an open-vocabulary unigram model with a subword lattice.

A word's probability sums over all its segmentations: the word whole, with its
frequency in the training documents, and every way to spell it in pieces of an existing
subword vocabulary. The share of spelt words is the share of words seen once, and the
pieces' weights are fitted to those words, which are most like unseen ones.

Word counts are exact and grow with the corpus, so they stay in a table. Each document
is scored where it is read with the most frequent words, a bounded number; its other
words, a few in a hundred, are joined with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.lattice import WORD_START, Lattice, read_pieces
from buyerlens.llm.storage import stored
from buyerlens.llm.words import chunks, split_words

#: Words fitted or scored side by side.
BATCH = 1 << 16


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        words = split_words(part.column("text"))
        training = np.asarray(part.column("training").cast(pa.int8()), np.int64)
        counts = np.bincount(words.codes, training[words.text_of_word()], len(words.vocabulary))
        yield pa.RecordBatch.from_arrays([words.vocabulary.cast(pa.string()), pa.array(counts.astype(np.int64))], ["word", "c"])


def _marked(words: pa.Array) -> list[str]:
    return [WORD_START + w for w in words.to_pylist()]


def fit_lattice(words: DataFrame, lattice: Lattice, rounds: int = 3) -> Lattice:
    """Weights of the lattice's outcomes fitted to the distinct ``word`` rows by expectation maximisation.

    Every round reads all words, however many there are. Each task sums over its words;
    one number per outcome reaches the driver.
    """

    def round_of(current: Lattice) -> Lattice:
        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(current.log_p))
            for batch in batches:
                for start in range(0, batch.num_rows, BATCH):
                    some = _marked(batch.column(0).slice(start, BATCH))
                    total += current.expected_counts(some, np.ones(len(some)))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["outcome", "n"])

        found = words.select("word").mapInArrow(expect, "outcome long, n double").groupBy("outcome").agg(F.sum("n").alias("n")).toArrow()
        n = np.zeros(len(current.log_p))
        n[np.asarray(found.column("outcome"))] = np.asarray(found.column("n"))
        return Lattice(current.pieces, np.log(n + 0.1))

    for _ in range(rounds):
        lattice = round_of(lattice)
    return lattice


def _word_scores(lattice: Lattice, tokens: int, distinct: int, spelt: float):
    """Task function: for each word its count, baseline and model log10 probabilities."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                c = np.asarray(part.column("c"), np.float64)
                spelling = lattice.log_probability(_marked(part.column("word"))) + np.log(spelt)
                with np.errstate(divide="ignore"):
                    whole = np.log((1 - spelt) * c / max(tokens, 1))
                base = np.log10((c + 0.5) / (tokens + 0.5 * (distinct + 1)))
                columns = [part.column("word"), part.column("c"), pa.array(base), pa.array(np.logaddexp(whole, spelling) / np.log(10))]
                yield pa.RecordBatch.from_arrays(columns, ["word", "c", "base", "score"])

    return score


def _score_texts(common: pa.Table):
    """Task function: sums over each text's common words, and a list of its other words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.column("word").combine_chunks()
        values = np.stack([np.ones(len(known)), np.asarray(common.column("c")) > 0, *(np.asarray(common.column(x)) for x in ("base", "score"))], axis=1)
        values = np.concatenate([values, np.zeros((1, 4))])
        for part in chunks(batches):
            words = split_words(part.column("text"))
            place = pc.index_in(words.vocabulary.cast(pa.string()), value_set=known).fill_null(len(known))
            place = np.asarray(place)[words.codes]
            sums = words.sums(values[place])
            rare = place == len(known)
            starts = np.concatenate([[0], np.cumsum(rare)])[words.starts].astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(starts), words.vocabulary.take(pa.array(words.codes[rare])).cast(pa.string()))
            columns = [part.column("row"), part.column("key"), part.column("training"), pa.array(np.diff(words.starts))]
            columns += [pa.array(sums[:, 1].astype(np.int64)), pa.array(sums[:, 2]), pa.array(sums[:, 3]), others]
            yield pa.RecordBatch.from_arrays(columns, ["row", "key", "training", "words", "known", "base", "score", "others"])

    return score


def _count_above(words: DataFrame, most: int) -> int:
    """A count that at most ``most`` words exceed, from a histogram with 16 buckets per doubling."""
    bucket = F.floor(F.log2(F.greatest("c", F.lit(1))) * 16).alias("bucket")
    above = words.groupBy(bucket).agg(F.count(F.lit(1)).alias("n"), F.max("c").alias("largest")).orderBy(F.desc("bucket"))
    for r in above.collect():  # at most 1,024 rows
        most -= r.n
        if most < 0:
            return r.largest
    return -1


def score_documents(
    docs: DataFrame, training: str, pieces_file: str, key: str = "doc_id", text: str = "text", common_words: int = 200_000
) -> DataFrame:
    """One row per document: key, ``training``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Documents whose boolean column ``training`` is true are learnt from; all are scored.
    Tokens are the words between ASCII white space, A-Z lower-cased, and one end per text.
    ``score`` is the model's log10 probability of the text, ``base_score`` that of word
    frequencies alone with half a count added, where all unseen words share one outcome.
    ``pieces_file`` is a sentencepiece vocabulary. Null and empty texts consist of their
    end; repeated rows and null keys each get a row; a null in ``training`` counts as
    false; without training documents only the vocabulary's own weights are left. An empty
    table gives no rows. Other columns are ignored.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).cast("long").alias("key"),
        F.coalesce(F.col(training), F.lit(False)).alias("training"),
        F.col(text).cast("string").alias("text"),
    )
    counted = texts.select("training", "text").mapInArrow(_count_words, "word string, c long")
    words = stored(counted.groupBy("word").agg(F.sum("c").alias("c")), "lm-words")
    ends = texts.where("training").count()
    total, distinct, once = words.agg(F.sum("c"), F.count_if(F.col("c") > 0), F.count_if(F.col("c") == 1)).first()
    tokens, distinct = (total or 0) + ends, distinct + (ends > 0)
    spelt = min(0.5, max(1e-6, once / tokens)) if tokens else 0.5
    lattice = Lattice(*read_pieces(pieces_file))
    if once:
        lattice = fit_lattice(words.where("c = 1"), lattice)
    scored = words.mapInArrow(_word_scores(lattice, tokens, distinct, spelt), "word string, c long, base double, score double")
    scored = stored(scored, "lm-word-scores")
    common = scored.where(F.col("c") > _count_above(words, common_words)).toArrow()
    schema = "row long, key long, training boolean, words long, known long, base double, score double, others array<string>"
    parts = stored(texts.mapInArrow(_score_texts(common), schema), "lm-documents")
    rare = parts.select("row", F.explode("others").alias("word")).join(scored, "word").groupBy("row")
    rare = rare.agg(F.count_if(F.col("c") > 0).alias("k"), F.sum("base").alias("b"), F.sum("score").alias("s"))
    end_base = np.log10((ends + 0.5) / (tokens + 0.5 * (distinct + 1)))
    end_score = np.log10((1 - spelt) * (ends or 1) / max(tokens, 1))

    def plus(column: str, more: str) -> Column:
        return F.col(column) + F.coalesce(more, F.lit(0))

    return parts.join(rare, "row", "left").select(
        F.col("key").alias(key),
        "training",
        (F.col("words") + 1).alias("n_tokens"),
        (plus("known", "k") + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (plus("base", "b") + F.lit(float(end_base))).alias("base_score"),
        (plus("score", "s") + F.lit(float(end_score))).alias("score"),
    )
