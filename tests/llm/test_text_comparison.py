"""Token alignment, text fingerprints and ranked search against plain re-computations.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.sql import functions as F

from buyerlens.llm import ranked_search
from buyerlens.llm.ranked_search import matching_pairs, plant_item_trees, search_documents
from buyerlens.llm.text_fingerprints import PrefixHashes, common_extension, common_start, fingerprint_of, likeness, text_fingerprint
from buyerlens.llm.token_alignment import ByteLevelEncoder, PieceEncoder, align_tokens, lockstep_groups
from test_corpus_operators import DOCS, odd_docs

#: White space of all kinds, special tokens as plain text, characters that a vocabulary changes or lacks.
ODD_TEXTS = [
    " a  b", "word ▁ word", "▁", "  ", "a b　 c   d é  f’ g", "<s> <|endoftext|> </s> <0x41>", "\n\n  \t x \x1c y\x85 z  ",
    "字字 字。 😀 😀😀 ́a", None, "", "a\x00b c", "don't  'll we'll 12 345 6,7", "ａｂ ﬁ ① ½", " " * 300 + "a", "\r\n \r\n", "the the  the",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = odd_docs()[:-1]
    rows += [(len(rows) + i, t, "a", None, "k") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([(i, *row[1:]) for i, row in enumerate(rows)], DOCS).repartition(5).persist()


def aligned_one_by_one(rows: list[tuple], a, b) -> dict:
    """The expected alignment, from whole texts and all pairs of each group."""
    groups, holders = {}, Counter()
    for key, text in rows:
        spaced = " " + (text or "")
        ids = [e.encode([spaced])[0] if text else [] for e in (a, b)]
        ends = [np.cumsum([len(e.entries[i]) for i in x]).tolist() for e, x in zip((a, b), ids)]
        if not text or any(b"".join(e.entries[i] for i in x) != spaced.encode() for e, x in zip((a, b), ids)):
            ids, ends = [[], []], [[], []]
        groups[key], i, j = [], 0, 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            i2, j2 = ends[0].index(cut, i) + 1, ends[1].index(cut, j) + 1
            groups[key].append((ids[0][i:i2], ids[1][j:j2]))
            i, j = i2, j2
        holders.update({(x, y) for p, q in groups[key] for x in p for y in q})
    highest = Counter()
    for (x, _), n in holders.items():
        highest[x] = max(highest[x], n)
    expected = {}
    for key, found in groups.items():
        links = [(x, y) for p, q in found for x in p for y in q]
        written = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in found)
        expected[key] = (
            sum(len(p) for p, _ in found), sum(len(q) for _, q in found), len(found), len(links),
            hashlib.sha256(written.encode()).hexdigest() if found else "",
            sum(holders[link] == highest[link[0]] for link in links), sum(holders[link] for link in links),
        )
    return expected


def test_token_alignment_equals_one_document_at_a_time(docs):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    expected = aligned_one_by_one(rows, ByteLevelEncoder(files[0]), PieceEncoder(files[1]))
    assert {r[0]: tuple(r)[1:] for r in align_tokens(docs, *files).collect()} == expected
    assert align_tokens(docs.limit(0), *files).count() == 0


def test_token_alignment_keeps_texts_that_end_in_one_space(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = list(enumerate(["two words ", "two words", "字字 ", "one two three ", " ", "a ", "ends in two  ", "", None, "two words "]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r[0]: tuple(r)[1:] for r in align_tokens(docs, *files).collect()}
    assert found == aligned_one_by_one(rows, ByteLevelEncoder(files[0]), PieceEncoder(files[1]))
    assert found[0][0] == found[1][0] + 1


def test_lockstep_groups_of_random_cuts():
    rng = np.random.default_rng(5)
    ends, starts = ([], []), [(0, 0)]
    expected = []
    for _ in range(200):
        length = int(rng.integers(1, 60))
        sides = [np.union1d(rng.integers(1, length + 1, rng.integers(0, 30)), [length]) for _ in range(2)]
        a, b = starts[-1]
        for cut in np.intersect1d(*sides):
            a2, b2 = (starts[-1][s] + int(np.searchsorted(sides[s], cut)) + 1 for s in range(2))
            expected.append([a, a2, b, b2])
            a, b = a2, b2
        for side, own in zip(ends, sides):
            side.extend(own)
        starts.append((a, b))
    assert lockstep_groups(*map(np.array, ends), np.array(starts)).tolist() == expected


def test_prefix_hashes_find_common_extensions():
    a, b = "xxabcabcabd" * 40 + "É", "yabcabcabcab" * 40 + "É"
    i, j = (x.ravel() for x in np.meshgrid(np.arange(0, len(a) + 1, 7), np.arange(0, len(b) + 1, 5)))
    found = common_extension(PrefixHashes(a), PrefixHashes(b), i, j)
    assert found.tolist() == [len(commonprefix([a[x:], b[y:]])) for x, y in zip(i, j)]


def test_fingerprints_tell_equal_edited_and_other_texts(spark, docs):
    pairs = [
        ("", ""), (None, ""), ("a", "b"), ("same text", "same text"),
        ("".join(chr(97 + i * i % 23) + str(i) for i in range(2000)), "".join(chr(97 + i * i % 23) + str(i) for i in range(1000, 3000))),
        ("one " * 5, "zwei " * 5),
    ]
    df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    df = df.select("a", "b", likeness(text_fingerprint("a"), text_fingerprint("b")).alias("near"), common_start("a", "b").alias("start"))
    near = [r.near for r in df.collect()]
    assert [near[0], near[1], near[2], near[3], near[5]] == [1, 1, 0, 1, 0]
    spans = [{t[i : i + 20] for i in range(len(t) - 19)} for t in pairs[4]]
    assert abs(near[4] - 2 * len(spans[0] & spans[1]) / (len(spans[0]) + len(spans[1]))) < 0.2
    assert [r.start for r in df.collect()] == [len(commonprefix([x or "", y or ""])) for x, y in pairs]
    texts = {r.text or "" for r in docs.collect()}
    assert len({fingerprint_of(t) for t in texts}) == len(texts)
    assert spark.createDataFrame([(None,)], "f binary").select(likeness("f", "f")).first()[0] is None


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked_by_scoring_all(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    def terms(text):
        return TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))

    held = {key: Counter(terms(text)) for key, text in docs}
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    n, total = sum(bool(c) for c in held.values()), sum(c.total() for c in held.values())
    holders = Counter(t for c in held.values() for t in c)
    expected = set()
    for item, own in wanted.items():
        scored = []
        for key, c in held.items():
            length = 10 + 90 * c.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in own if t in c
            )
            scored += [(-score, key)] if score > 0 else []
        expected |= {(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k])}
    return expected


@pytest.mark.parametrize("tree_terms,cells", [(4096, 4_000_000), (12, 200)])
def test_search_equals_scoring_all_documents(spark, docs, monkeypatch, tree_terms, cells):
    monkeypatch.setattr(ranked_search, "TREE_TERMS", tree_terms)
    monkeypatch.setattr(ranked_search, "BATCH_CELLS", cells)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    texts = [t for _, t in rows[:40]] + [None, "", "never-seen", "KATA kata loro", "字字"]
    items = [(i, t) for i, t in enumerate(texts)] + [(3, "mita"), (3, texts[3]), (None, "kata")]
    item_rows = spark.createDataFrame([(*item, "clash") for item in items], "item_id long, text string, doc_id string")
    found = search_documents(docs, item_rows, k=4)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == ranked_by_scoring_all(rows, items, 4)
    assert search_documents(docs.limit(0), item_rows).count() == search_documents(docs, item_rows.limit(0)).count() == 0


def test_tree_walk_passes_over_weak_batches_only():
    rng = np.random.default_rng(3)
    weights = rng.integers(1, 9000, 300)
    items = [np.unique(rng.integers(0, 300, 12)) for _ in range(70)]
    (tree,) = plant_item_trees(items, weights)
    shares = np.where(rng.random((500, len(tree.terms))) < 0.05, rng.integers(1, 10**6, (500, len(tree.terms))), 0).astype(float)
    scores = shares @ tree.levels[0].T
    to_beat = np.sort(scores, axis=0)[-5]
    row, item, score = matching_pairs(shares, tree, to_beat)
    expected = {(r, tree.numbers[c], int(scores[r, c])) for r, c in zip(*np.nonzero(scores >= to_beat))}
    assert set(zip(row, item, score)) == expected
