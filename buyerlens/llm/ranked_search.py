"""The best documents for each of many search items, by weighted term overlap, exactly.

Both sides are arranged as trees. A node of the item tree holds, for every term, the
largest weight among the items below it; a node of the document tree holds the largest
share that any document below it gives the term. The product of two nodes bounds the
score of every pair below them. If it stays under the weakest k-th best score that those
items have so far, the whole batch of pairs is passed over. Both trees are walked level
by level, so the bounds of a level are one matrix product.

Spark deals out the documents. Each task walks the tree of every batch of its documents
and hands on at most k documents an item; one window ranks them. A first search of a
small sample sets the scores to beat, so later tasks hand on few documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.llm.storage import stored
from buyerlens.llm.words import ALPHANUMERIC, chunks, split_words

#: A term is a run of ASCII letters, digits and all characters beyond ASCII.
TERM = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"
#: Items are searched for in blocks of about this many terms; every block reads the documents once.
BLOCK_TERMS = 1_000_000
#: Within a task, items share a tree while they have at most this many different terms.
TREE_TERMS = 4096
#: Cells of a batch's matrix of documents and terms.
BATCH_CELLS = 4_000_000
FANOUT = 8
SAMPLE = 1 / 32


@dataclass
class ItemTree:
    """Items with terms in common. ``levels`` runs from the items to the root; ``numbers`` are the items' own."""

    numbers: np.ndarray
    terms: np.ndarray
    levels: list[np.ndarray]


def _levels(leaves: np.ndarray) -> list[np.ndarray]:
    """Coordinate maxima of ever larger groups of rows, up to a single row."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT), axis=0))
    return levels


def plant_item_trees(items: list[np.ndarray], weights: np.ndarray) -> list[ItemTree]:
    """Trees of the items, given by the numbers of their terms; items with the same heaviest terms stand together."""
    ranked = sorted(range(len(items)), key=lambda i: tuple(items[i][np.argsort(-weights[items[i]], kind="stable")][:3]))
    groups: list[tuple[list[int], set[int]]] = []
    for i in ranked:
        terms = set(items[i][weights[items[i]] > 0].tolist())
        if not terms:
            continue
        if not groups or len(groups[-1][1] | terms) > TREE_TERMS:
            groups.append(([], set()))
        groups[-1][0].append(i)
        groups[-1][1].update(terms)
    trees = []
    for numbers, found in groups:
        terms = np.array(sorted(found))
        # Sums of whole numbers are exact in doubles up to 2^53; every share is under a million.
        exact = float(weights[terms].sum()) * 1e6 < 2**53
        leaves = np.zeros((len(numbers), len(terms)), np.float64 if exact else np.int64)
        for row, i in enumerate(numbers):
            own = items[i][weights[items[i]] > 0]
            leaves[row, np.searchsorted(terms, own)] = weights[own]
        trees.append(ItemTree(np.array(numbers), terms, _levels(leaves)))
    return trees


def matching_pairs(documents: np.ndarray, tree: ItemTree, to_beat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, items and scores of all pairs that score at least what their item has to beat.

    ``documents`` holds each document's share of every term of the tree, and ``to_beat`` a
    score above 0 for every item of the tree.
    """
    top = tree.levels[min(1, len(tree.levels) - 1)]
    fit = documents @ top.T
    order = np.lexsort([fit.max(axis=1), fit.argmax(axis=1)])
    below = _levels(documents[order])
    weakest = [to_beat]
    while len(weakest[-1]) > 1:
        weakest.append(np.minimum.reduceat(weakest[-1], np.arange(0, len(weakest[-1]), FANOUT)))
    at, of = len(below) - 1, len(tree.levels) - 1
    alive = np.ones((1, 1), bool)
    while True:
        rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        bound = below[at][rows] @ tree.levels[of][columns].T
        inside = alive[np.ix_(rows, columns)] & (bound >= weakest[of][columns])
        if not at and not of:
            row, column = np.nonzero(inside)
            return order[rows[row]], tree.numbers[columns[column]], bound[row, column].astype(np.int64)
        alive = np.zeros(alive.shape, bool)
        alive[np.ix_(rows, columns)] = inside
        if at:
            at -= 1
            alive = np.repeat(alive, FANOUT, axis=0)[: len(below[at])]
        if of:
            of -= 1
            alive = np.repeat(alive, FANOUT, axis=1)[:, : len(tree.levels[of])]


class _Best:
    """The k best documents of every item so far, and the scores to beat."""

    def __init__(self, to_beat: np.ndarray, k: int):
        self.k, self.to_beat = k, to_beat.copy()
        self.rows: pa.Table | None = None

    def add(self, items: np.ndarray, scores: np.ndarray, keys: pa.Array) -> None:
        new = pa.table({"item": items, "score": scores, "key": keys})
        rows = new if self.rows is None else pa.concat_tables([self.rows, new])
        rows = rows.sort_by([("item", "ascending"), ("score", "descending"), ("key", "ascending")])
        item = rows["item"].to_numpy()
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.k - 1
        self.to_beat[item[last]] = np.maximum(self.to_beat[item[last]], rows["score"].to_numpy()[last])
        self.rows = rows.filter(pa.array(rank < self.k)).combine_chunks()


def _count_terms(terms: pa.Array):
    """For each document, how many terms it has and which of ``terms`` it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            number = pc.fill_null(pc.index_in(words.vocabulary.cast(pa.large_string()), value_set=terms), -1)
            number = np.asarray(number).astype(np.int64)[words.codes]
            held = number >= 0
            pairs, times = np.unique(words.text_of_word()[held] * len(terms) + number[held], return_counts=True)
            starts = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(terms)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array(np.diff(words.starts), pa.int64()),
                    pa.ListArray.from_arrays(starts, pa.array(pairs % max(1, len(terms)), pa.int32())),
                    pa.ListArray.from_arrays(starts, pa.array(times, pa.int32())),
                ],
                ["key", "n_terms", "terms", "times"],
            )

    return count


def _search(trees: list[ItemTree], to_beat: np.ndarray, documents: int, all_terms: int, k: int):
    """The k best documents of a task for each item, as far as they reach the scores to beat."""

    def shares(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.asarray(batch.column("terms").offsets).astype(np.int64)
        row = np.repeat(np.arange(batch.num_rows), np.diff(starts))
        terms = np.asarray(batch.column("terms").values)[starts[0] : starts[-1]]
        times = np.asarray(batch.column("times").values)[starts[0] : starts[-1]].astype(np.int64)
        length = 10 + 90 * np.asarray(batch.column("n_terms")) * documents // all_terms
        return row, terms, 1_000_000_000 * times // (1000 * times + 8 * length[row])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(to_beat, k)
        for batch in batches:
            if not batch.num_rows:
                continue
            row, term, share = shares(batch)
            for tree in trees:
                column = np.searchsorted(tree.terms, term)
                column[column == len(tree.terms)] = 0
                known = tree.terms[column] == term
                at, column, value = row[known], column[known], share[known]
                step = max(1, BATCH_CELLS // len(tree.terms))
                for start in range(0, batch.num_rows, step):
                    rows = min(step, batch.num_rows - start)
                    matrix = np.zeros((rows, len(tree.terms)), tree.levels[0].dtype)
                    low, high = np.searchsorted(at, [start, start + rows])
                    matrix[at[low:high] - start, column[low:high]] = value[low:high]
                    found, item, score = matching_pairs(matrix, tree, best.to_beat[tree.numbers])
                    if len(found):
                        best.add(item, score, batch.column("key").take(pa.array(found + start)))
        if best.rows is not None:
            yield from best.rows.to_batches()

    return search


def _blocks(items: DataFrame, text: str) -> Iterator[list]:
    """Items with their terms, about BLOCK_TERMS at a time."""
    letters = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = items.select("item", F.explode(F.regexp_extract_all(letters, F.lit(TERM), F.lit(1))).alias("term")).distinct()
    terms = stored(terms.groupBy("item").agg(F.collect_list("term").alias("terms")), "search-items")
    blocks = math.ceil((terms.agg(F.sum(F.size("terms"))).first()[0] or 0) / BLOCK_TERMS)
    for block in range(blocks):
        yield terms.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item.

    Columns: the item's key, ``rank`` from 1, the document's key and ``score``. Equal scores
    rank by ascending document key. A score adds up, over the item's different terms, the term's
    weight (higher for terms in few documents) times the document's share, which grows with the
    term's occurrences and shrinks with the document's length against the average.

    A null or empty text has no terms: such an item has no row, such a document is never found.
    Items that share a key count as one item with the terms of all. Each row of ``docs`` is a
    document of its own, also where keys or texts repeat; a null key ranks last. Very long texts
    are counted whole. Other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind, item_kind = _kind(docs, "key"), _kind(items, item_key)
    found = docs.sparkSession.createDataFrame([], f"`{item_key}` {item_kind}, rank int, `{key}` {kind}, score long")
    for rows in _blocks(items.select(F.col(item_key).alias("item"), F.col(text).alias("text")), "text"):
        terms = pa.array(sorted({t for row in rows for t in row["terms"]}), pa.large_string())
        number = {t: i for i, t in enumerate(terms.to_pylist())}
        index = stored(
            docs.mapInArrow(_count_terms(terms), f"key {kind}, n_terms long, terms array<int>, times array<int>"), "search-terms"
        )
        documents, all_terms = index.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
        holders = np.zeros(len(terms), np.int64)
        for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        weights = np.floor(1000 * np.log((2 * (documents or 0) + 2) / (2 * holders + 1))).astype(np.int64)
        trees = plant_item_trees([np.array([number[t] for t in row["terms"]]) for row in rows], weights)

        def search(index: DataFrame, to_beat: np.ndarray) -> DataFrame:
            task = _search(trees, to_beat, documents, all_terms or 1, k)
            return index.where("n_terms > 0").select("key", "n_terms", "terms", "times").mapInArrow(task, f"item long, score long, key {kind}")

        to_beat = np.ones(len(rows), np.int64)
        sampled = _ranked(search(index.sample(SAMPLE, seed=1), to_beat), k)
        for item, score in sampled.where(F.col("rank") == k).select("item", "score").collect():
            to_beat[item] = score
        best = _ranked(search(index, to_beat), k)
        names = docs.sparkSession.createDataFrame([(i, row["item"]) for i, row in enumerate(rows)], f"item long, name {item_kind}")
        found = found.union(best.join(F.broadcast(names), "item").select("name", "rank", "key", "score"))
    return found


def _kind(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order: list[Column] = [F.desc("score"), F.asc_nulls_last("key")]
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
