"""Licence notices in documents, by the Dice coefficient over word bigrams.

Texts and templates are normalised to words of letters and digits. A passage matches a
template when twice their shared bigrams, over the bigrams of both, reaches the
threshold. That bounds a matching passage's size from below and above, so templates
that are too long for a text, or of which it has too few bigrams, are passed over.
Where passages overlap, the template that explains most of the text stays, so a whole
licence wins over the notices inside it, and a licence over its close relatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from buyerlens.llm.decontamination import shingle_hashes
from buyerlens.llm.licence_texts import LICENCE_NOTICES
from buyerlens.llm.words import ALPHANUMERIC, chunks, split_words

PASSAGES = "array<struct<licence:string,dice:double,first_word:bigint,last_word:bigint>>"


@dataclass
class Template:
    licence: str
    bigrams: np.ndarray


def templates_of(notices: Sequence[tuple[str, str]]) -> list[Template]:
    """Templates of (licence, text); texts of fewer than two words have no bigram and are left out."""
    words = split_words(pa.array([text for _, text in notices], pa.string()), ALPHANUMERIC)
    hashes = shingle_hashes(words, 2)
    found = [np.setdiff1d(hashes[a:b], [0]) for a, b in zip(words.starts, words.starts[1:])]
    return [Template(name, bigrams) for (name, _), bigrams in zip(notices, found) if len(bigrams)]


def matches(bigrams: np.ndarray, before: np.ndarray, template: Template, least: float) -> Iterator[tuple[int, float, int, int]]:
    """Passages (gain, Dice, first bigram, last bigram) that match, best end for each start, from a text's bigrams in order.

    ``before`` has the last place of the same bigram before each, or -1. The gain is the
    number of shared bigrams less those that only the passage or only the template has. A
    best passage begins and ends with a bigram of the template.
    """
    size = len(template.bigrams)
    most = (2 - least) / least * size
    inside = np.isin(bigrams, template.bigrams)
    for start in np.flatnonzero(inside):
        reach = int(most) + 1
        while True:
            new = before[start : start + reach] < start
            own = np.cumsum(new)
            if own[-1] > most or start + reach >= len(bigrams):
                break
            reach *= 2
        there = inside[start : start + reach]
        shared = np.cumsum(new & there)
        dice = np.where(there & (own <= most), 2 * shared / (own + size), 0)
        end = int(dice.argmax())
        if dice[end] >= least:
            yield int(3 * shared[end] - own[end] - size), float(dice[end]), int(start), int(start) + end


def licences_in(bigrams: np.ndarray, templates: Sequence[Template], least: float) -> list[dict]:
    """The matching passages of a text that don't overlap, higher gain and Dice first, in text order."""
    order = np.argsort(bigrams, kind="stable")
    before = np.full(len(bigrams), -1)
    same = bigrams[order[1:]] == bigrams[order[:-1]]
    before[order[1:][same]] = order[:-1][same]
    found = [(gain, dice, t.licence, start, stop) for t in templates for gain, dice, start, stop in matches(bigrams, before, t, least)]
    taken: list[tuple] = []
    covered = np.zeros(len(bigrams) + 1, bool)
    for match in sorted(found, key=lambda m: (-m[0], -m[1], m[3], m[2])):
        if not covered[match[3] : match[4] + 1].any():
            covered[match[3] : match[4] + 1] = True
            taken.append(match)
    return [
        {"licence": name, "dice": dice, "first_word": start, "last_word": stop + 1}
        for _, dice, name, start, stop in sorted(taken, key=lambda m: m[3])
    ]


class Candidates:
    """Tells which templates share enough distinct bigrams with a text to match any passage of it."""

    def __init__(self, templates: Sequence[Template], least: float):
        sizes = np.array([len(t.bigrams) for t in templates], np.int64)
        self.fewest = least / (2 - least) * sizes - 1e-9
        every = np.concatenate([t.bigrams for t in templates]) if templates else np.zeros(0, np.int64)
        order = np.argsort(every, kind="stable")
        self.owners = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.bigrams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)

    def of(self, texts: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
        """Whether each of ``rows`` texts (rows) may match each template (columns), from the bigrams and their texts."""
        if not len(self.bigrams):
            return np.zeros((rows, 0), bool)
        place = np.minimum(np.searchsorted(self.bigrams, hashes), len(self.bigrams) - 1)
        known = self.bigrams[place] == hashes
        text, place = np.divmod(np.unique(texts[known] * len(self.bigrams) + place[known]), len(self.bigrams))
        n = self.count[place]
        at = np.arange(n.sum()) + np.repeat(self.first[place] - np.cumsum(n) + n, n)
        width = len(self.fewest)
        shared = np.bincount(np.repeat(text, n) * width + self.owners[at], minlength=rows * width)
        return shared.reshape(rows, width) >= self.fewest


def scan_licences(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    notices: Sequence[tuple[str, str]] = LICENCE_NOTICES,
    least: float = 0.8,
) -> DataFrame:
    """One row per document: key, ``licence``, ``dice`` and ``passages``.

    ``passages`` lists every notice found, with its licence, Dice coefficient and the
    places of its first and last word; ``licence`` and ``dice`` are those of the best,
    the first in the text on a tie, and null without any. Null and empty texts have
    none. Repeated rows and null keys each get a row, and other columns are ignored. An
    empty table gives no rows.
    """
    templates = templates_of(notices)
    candidates = Candidates(templates, least)
    kinds = [("licence", pa.string()), ("dice", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words = split_words(part.column("text"), ALPHANUMERIC)
            hashes = shingle_hashes(words, 2)
            may = candidates.of(words.text_of_word(), hashes, part.num_rows)
            passages: list[list[dict]] = [[] for _ in range(part.num_rows)]
            for i in np.flatnonzero(may.any(axis=1)):
                chosen = [templates[t] for t in np.flatnonzero(may[i])]
                passages[i] = licences_in(hashes[words.starts[i] : words.starts[i + 1]], chosen, least)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(passages, pa.list_(pa.struct(kinds)))], ["key", "passages"]
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = StructType([rows.schema["key"]]).add("passages", DataType.fromDDL(PASSAGES))
    found = rows.mapInArrow(scan, schema)
    best = F.array_max(F.transform("passages", lambda p: F.struct(p.dice, (-p.first_word).alias("early"), p.licence)))
    return found.select(F.col("key").alias(key), best.licence.alias("licence"), best.dice.alias("dice"), "passages")
