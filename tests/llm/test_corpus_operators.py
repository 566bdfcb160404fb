"""Text operators against plain re-computations, on small tables with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from buyerlens.llm.decontamination import benchmark_overlap
from buyerlens.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode
from buyerlens.llm.language_id import identify_languages, train_language_model
from buyerlens.llm.language_model import fit_lattice, score_documents
from buyerlens.llm.lattice import Lattice
from buyerlens.llm.licences import scan_licences
from buyerlens.llm.mixing import mix_sources, mixed_documents
from buyerlens.llm.simhash import close_pairs, near_duplicates, text_fingerprint
from buyerlens.llm.token_shards import permuted, read_index, read_sequences, write_training_order
from buyerlens.llm.toxicity import Landmarks, bare_words, score_toxicity, train_toxicity_model
from buyerlens.llm.web_archives import ARC_FIELDS, arc_records, convert_archives, read_warc

DOCS = "doc_id long, text string, source string, score double, key string"


def odd_docs(seed: int = 1, n: int = 120) -> list[tuple]:
    """Random texts with copies, near copies, repeated rows, nulls, empty texts and one long text; ``key`` and ``score`` clash."""
    rng = random.Random(seed)
    words = [a + b for a in ("ka", "lo", "mi", "ne", "su") for b in ("ta", "ro", "x1", "É", "-q")]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(n)]
    texts += [t + " end" for t in texts[:10]] + texts[:20] * 2 + ["", "", " \n", None, None, "!!! ???", " ".join(rng.choices(words, k=30_000))]
    rows = [(i, t, rng.choice(["a", "a", "a", "b", "c", None]), None, "k") for i, t in enumerate(texts)]
    return rows + rows[:3] + [(None, texts[0], "a", 1.0, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_docs(), DOCS).repartition(5).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def lower(text: str | None) -> str:
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def test_simhash_components_equal_all_pairs(docs, empty):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    prints = {t: text_fingerprint(t, 3) for _, t in rows}
    reach = {p: {p} for p in prints.values()}
    for a in list(reach):
        for b in list(reach):
            if (a ^ b).bit_count() <= 2 and reach[a] is not reach[b]:
                reach[a] |= reach[b]
                for p in reach[a]:
                    reach[p] = reach[a]
    want = Counter()
    for i, t in rows:
        same = [j for j, u in rows if j is not None and prints[u] in reach[prints[t]]]
        want[(i, f"{prints[t]:016x}", min(same, default=None))] += 1
    assert Counter(map(tuple, near_duplicates(docs).collect())) == want
    assert near_duplicates(empty).count() == 0


def test_bit_sliced_distances_equal_popcounts():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    prints = np.concatenate([b ^ (np.uint64(1) << rng.integers(0, 64, 70, dtype=np.uint64)) for b in base])
    ends = np.repeat([100, 101, 420], [100, 1, 319])
    got = {(i, j) for a, b in close_pairs(prints, ends, 2) for i, j in zip(a.tolist(), b.tolist())}
    want = {(i, j) for i in range(420) for j in range(i + 1, ends[i]) if int(prints[i] ^ prints[j]).bit_count() <= 2}
    assert got == want


def test_exact_duplicates_keep_the_largest_key(docs, empty):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = max(i for i in ids if i is not None)
        want.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter(map(tuple, exact_duplicates(docs, owners=3).collect())) == want
    assert exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("n", [1, 2, 77, 5000])
def test_golomb_codes_round_trip(n):
    values = np.unique(np.random.default_rng(n).integers(0, 1 << 44, n))
    assert np.array_equal(golomb_decode(len(values), *golomb_encode(values)), values)


def test_benchmark_windows_equal_a_plain_scan(spark, docs, empty):
    texts = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    words = split(lower(texts[5]))
    items = [(1, " ".join(split(lower(texts[3]))[:14])), (2, "kata"), (3, " ".join(words[:4])), (4, None), (5, ""), (6, "not there at all"), (2, "KATA!")]
    windows = defaultdict(set)
    for item, text in items:
        own = split(lower(text))
        for k in range(len(own) - min(10, len(own)) + 1) if own else ():
            windows[tuple(own[k : k + 10])].add(item)
    want = Counter()
    for r in docs.collect():
        own, hit, found = split(lower(r.text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if match := windows.get(tuple(own[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= match
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        want[(r.doc_id, len(own), len(hit), len(found), digest, bool(hit))] += 1
    table = spark.createDataFrame(items, "item_id int, text string")
    assert Counter(map(tuple, benchmark_overlap(docs, table).collect())) == want
    assert benchmark_overlap(empty, table).count() == 0
    assert benchmark_overlap(docs, table.limit(0)).where("contaminated").count() == 0


def test_mix_meets_targets_and_repeats(spark, empty):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 9), rng.choice("aaaaaabcd"), None, None) for i in range(4000)] + [(9999, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").persist()
    sources = mixed.groupBy("source").agg(F.sum("size").alias("n"), F.first("target").alias("t"), F.sum("taken").alias("k")).collect()
    by_name = {r.source: r for r in sources}
    assert abs(sum(r.t for r in sources) - sum(r.n for r in sources)) < 1e-6
    assert all(abs(r.k - r.t) <= 9 and r.t <= 3 * r.n + 1e-9 for r in sources)
    assert by_name["b"].t == pytest.approx(min(3 * by_name["b"].n, 2 * by_name["c"].t), rel=1e-9) or by_name["c"].t == 3 * by_name["c"].n
    assert mixed.where("taken > 3 * size").count() == 0
    again = mixed_documents(docs)
    assert again.columns == docs.columns
    assert again.count() == mixed.agg(F.sum("times")).first()[0]
    assert mix_sources(empty).count() == 0 and mixed_documents(empty).count() == 0


def test_permutation_is_one_to_one():
    for size in (1, 2, 5, 1000, 4097):
        assert sorted(permuted(np.arange(size), size, 3)) == list(range(size))
    assert not np.array_equal(permuted(np.arange(1000), 1000, 3), permuted(np.arange(1000), 1000, 4))


def test_token_shards_round_trip(spark, docs, empty, tmp_path):
    import tiktoken

    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    write_training_order(docs, str(tmp_path / "out"), ranks, sequence_tokens=64, shards=3)
    rows = read_sequences(spark, str(tmp_path / "out"), 64).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    assert read_sequences(spark, str(tmp_path / "out"), 64, start_slot=50).orderBy("slot").collect() == rows[50:]
    from buyerlens.llm.token_shards import _encoding

    with open(ranks, "rb") as file:
        encoding = _encoding(file.read())
    assert isinstance(encoding, tiktoken.Encoding)
    want = Counter()
    for r in docs.collect():
        if r.text:
            want.update([*encoding.encode_ordinary(r.text), encoding.n_vocab])
    assert Counter(t for r in rows for t in r.tokens) == want
    write_training_order(empty, str(tmp_path / "none"), ranks, shards=2)
    assert read_sequences(spark, str(tmp_path / "none")).count() == 0
    assert read_index(spark, str(tmp_path / "none")).count() == 0


def test_white_space_by_the_million_is_encoded_like_any_other(spark):
    from buyerlens.llm import token_shards

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = token_shards._encoding(file.read())
    for text in ("a" + " " * 150_000 + "b", "\n" * 120_000, " \t" * 60_000 + "字 " + " " * 100_000, "a  b"):
        assert token_shards.encoded(encoding, text).tolist() == encoding.encode_ordinary(text)
    million = token_shards.encoded(encoding, " " * 1_000_000 + "b")
    assert encoding.decode(million.tolist()) == " " * 1_000_000 + "b"


def test_every_document_is_found_in_the_shards(spark, docs, tmp_path):
    from buyerlens.llm.token_shards import _encoding

    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    write_training_order(docs, str(tmp_path / "out"), ranks, sequence_tokens=64, shards=3)
    rows = read_sequences(spark, str(tmp_path / "out"), 64).orderBy("slot").collect()
    index = read_index(spark, str(tmp_path / "out"), 64).orderBy("slot").collect()
    assert [r[:5] for r in index] == [r[:5] for r in rows]
    assert read_index(spark, str(tmp_path / "out"), 64, start_slot=50).orderBy("slot").collect() == index[50:]
    pieces = defaultdict(list)
    for row, found in zip(rows, index):
        stops = [d.first_token for d in found.documents[1:]] + [row.n_tokens]
        for d, stop in zip(found.documents, stops):
            pieces[d.doc_id].append((d.document_token, row.tokens[d.first_token : stop]))
    with open(ranks, "rb") as file:
        encoding = _encoding(file.read())
    want = defaultdict(list)
    for r in docs.collect():
        if r.text:
            want[r.doc_id].append([*encoding.encode_ordinary(r.text), encoding.n_vocab])
    assert set(pieces) == set(want)
    for doc, copies in want.items():
        assert Counter(t for _, part in pieces[doc] for t in part) == Counter(t for c in copies for t in c)
        if len(copies) == 1:
            assert [t for _, part in sorted(pieces[doc]) for t in part] == copies[0]


def test_languages_of_held_out_texts(spark, docs, empty):
    rng = random.Random(5)
    parts = {"xx": ["sha", "ble", "ing", "the"], "yy": ["ción", "ñe", "los", "que"]}

    def text(language):
        return " ".join("".join(rng.choices(parts[language], k=rng.randint(1, 4))) for _ in range(20))

    train = spark.createDataFrame([(text(k), k) for k in ("xx", "yy") for _ in range(60)] + [(None, "xx"), ("a", None)], "text string, lang string")
    model = train_language_model(train)
    test = spark.createDataFrame([(i, text("xy"[i % 2] * 2)) for i in range(100)] + [(100, None), (101, "12 ½ —"), (102, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in identify_languages(test, model).collect()}
    assert sum(found[i].lang_pred == "xy"[i % 2] * 2 for i in range(100)) >= 98
    assert [found[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    assert identify_languages(docs, model).count() == docs.count() and identify_languages(empty, model).count() == 0
    unknown = train_language_model(train.limit(0))
    assert identify_languages(test, unknown).where("lang_pred <> 'und'").count() == 0


def test_every_word_of_the_sample_is_known(spark):
    many = [f"w{''.join(chr(97 + i // 26**k % 26) for k in range(4))}" for i in range(60_000)]
    model = train_language_model(spark.createDataFrame([(" ".join(many), "xx"), ("tiny ones", "yy")], "text string, lang string"), longest=2)
    assert {*many, "tiny", "ones"} == set(model.words)


def test_language_scores_equal_a_plain_count(spark):
    rows = [("aba aba cab", "xx"), ("bac bac aba", "yy")]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"), longest=2)
    grams = {k: Counter(g for w in set(t.split()) for n in (1, 2) for g in (f"_{w}_"[i : i + n] for i in range(len(w) + 3 - n))) for t, k in rows}
    words = {k: Counter(t.split()) for t, k in rows}

    def log_p(counts, token, language):
        distinct = len(set().union(*counts.values()))
        return np.log((counts[language][token] + 0.5) / (counts[language].total() + 0.5 * (distinct + 1)))

    # "aba" is known. "abac" is not: its n-grams from the left are _a, ba, c_ where known, else single letters.
    def total(language):
        score, marked, at = log_p(words, "aba", language), "_abac_", 0
        known = set().union(*grams.values())
        while at < len(marked):
            size = 2 if marked[at : at + 2] in known and at + 2 <= len(marked) else 1
            score += log_p(grams, marked[at : at + size], language)
            at += size
        return score

    xx, yy = total("xx"), total("yy")
    got = identify_languages(spark.createDataFrame([(1, "Aba abac")], "doc_id long, text string"), model).first()
    assert got.lang_pred == ("xx" if xx >= yy else "yy")
    assert got.score == pytest.approx(1 / (1 + np.exp(-abs(xx - yy))))


def test_lattice_sums_over_all_segmentations():
    lattice = Lattice(["▁", "a", "b", "ab", "▁a", "ba", "bab"], -np.arange(1.0, 8))
    p = dict(zip(lattice.pieces, np.exp(lattice.log_p)))

    def total(word):
        return 1.0 if not word else sum(p[word[:k]] * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in p)

    words = ["▁abab", "▁ba", "▁"]
    assert np.allclose(lattice.log_probability(words), [np.log(total(w)) + lattice.log_p[-1] for w in words])
    assert lattice.expected_counts(["▁aZ"], np.array([2.0]))[-2] == pytest.approx(2)


def test_document_baseline_is_exact(docs, empty):
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumn("training", F.col("doc_id") % 3 > 0)
    texts = {r.doc_id: lower(r.text).encode().split() + ["end"] for r in rows.collect()}
    counts = Counter(w for i, t in texts.items() if i % 3 for w in t)
    n, v = counts.total(), len(counts)
    for r in score_documents(rows, "training", pieces, common_words=5).collect():
        own = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))
        assert r.score < 0
    assert score_documents(empty.withColumn("training", F.lit(True)), "training", pieces).count() == 0


def test_every_round_of_the_word_model_reads_all_words(spark):
    start = Lattice(["\u2581", "\u2581a", "a", "b", "ab", "ba"], np.log(np.arange(6) + 10.0))
    words = ["ab" * (i % 5 + 1) + "ba" * (i % 3) + "éa" * (i % 2) for i in range(200)]
    expected = start
    for _ in range(3):
        n = expected.expected_counts(["\u2581" + w for w in words], np.ones(len(words)))
        expected = Lattice(start.pieces, np.log(n + 0.1))
    fitted = fit_lattice(spark.createDataFrame([(w,) for w in words], "word string").repartition(4), start)
    assert np.allclose(fitted.log_p, expected.log_p, atol=1e-9)


def test_toxic_words_are_found_in_disguise(spark, docs, empty):
    rng = random.Random(6)
    plain = ["shore", "thing", "entire", "under", "reading", "mountain", "water"]
    bad = ["glorkish", "snazzbat"]  # stand-ins for insults

    def text(toxic):
        return " ".join(rng.choices(plain, k=rng.randint(5, 50)) + (rng.choices(bad, k=3) if toxic else []))

    rows = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (7000, None)], "doc_id long, toxic int")
    model = train_toxicity_model(rows, labels)
    test = spark.createDataFrame([(1, "under water glorkish snazzbat glorkish thing"), (2, "under gl.ork-ish water snaz1zbat glorxkish"), (3, "under water thing"), (4, None)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_toxicity(test, model).collect()}
    assert score[1] > 0.5 and score[2] > 0.5 and score[3] < 0.5 and score[4] < 0.5
    assert score_toxicity(docs, model).count() == docs.count() and score_toxicity(empty, model).count() == 0
    assert score_toxicity(test, train_toxicity_model(rows, labels.where("toxic = 0"))).agg(F.max("score")).first()[0] == 0


def test_kernel_equals_counting_subsequences():
    """A kernel value adds up the shared triples, each occurrence at 0.6 for every character of span beyond three."""

    def triples(word):
        marked, found = f"_{word}_", Counter()
        for i, j, k in combinations(range(len(marked)), 3):
            if k - i < 5:
                found[marked[i] + marked[j] + marked[k]] += 0.6 ** (k - i - 2)
        return found

    landmarks = ["glorkish", "glörkish", "banana", "ok"]
    words = ["glorxkish", "glörkish", "bananana", "ok", "glorkish"]
    found, values = Landmarks(landmarks).similar(words)
    expected = np.zeros((len(words), len(landmarks)))
    for row, word in enumerate(words):
        for column, landmark in enumerate(landmarks):
            a, b = triples(word), triples(landmark)
            expected[row, column] = sum(a[t] * b[t] for t in a) / np.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values()))
    assert found.tolist() == list(range(len(words)))
    assert np.allclose(values, np.where(expected >= 0.5, expected, 0), atol=1e-5)
    own = Landmarks(landmarks)
    assert np.allclose(own.normaliser @ (own.weights.T @ own.weights) @ own.normaliser, np.eye(len(landmarks)), atol=1e-3)


def test_insults_are_found_anywhere_in_a_long_word():
    landmarks = Landmarks(["glorkish"])
    long = "".join(random.Random(4).choices("aeinst", k=10_000))
    for at in (0, 17, 5000, 9990):
        pieces, owner = bare_words(pa.array(["short", long[:at] + "glorkish" + long[at:], long]))
        assert set(owner[landmarks.similar(pieces)[0]]) == {1}


def test_landmark_similarity_tolerates_gaps():
    words, values = Landmarks(["glorkish"]).similar(["glorkish", "glorxkish", "mountain", "", "g"])
    assert words.tolist() == [0, 1] and values[0, 0] == pytest.approx(1) and 0.5 < values[1, 0] < 1


def test_licence_notices(spark, docs, empty):
    header = "Licensed under the Apache License Version 2.0"
    rows = [(1, f"some prose {header} more. Released under the MIT license"), (2, "licensed under nothing"), (3, None), (4, header.replace("the ", "an "))]
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [p.licence for p in found[1].passages] == ["Apache-2.0", "MIT"] and found[1].licence == "Apache-2.0"
    assert (found[1].passages[0].first_word, found[1].passages[0].last_word) == (2, 9)
    assert found[2].licence is None and found[3].passages == []
    assert scan_licences(docs).count() == docs.count() and scan_licences(empty).count() == 0


def test_related_licences_are_told_apart(spark):
    from buyerlens.llm.licence_texts import HEADERS, LICENCE_NOTICES

    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    texts = [
        ("LGPL-2.1", f"This library is free software; {gnu.format('Lesser General Public License')}; either version 2.1 of the License, or (at your option) any later version."),
        ("AGPL-3.0", f"This program is free software: {gnu.format('Affero General Public License')}, either version 3 of the License, or (at your option) any later version."),
        ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
        ("GPL", "licensed under the GNU General Public License"),
        ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
        *((name, text.replace("COPYRIGHT HOLDERS", "REGENTS")) for name, text in HEADERS),
        *LICENCE_NOTICES,
    ]
    assert {"CC0-1.0", "Unlicense", "EPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "AGPL-3.0"} <= {name for name, _ in texts}
    rows = [(i, f"copyright somebody {text} int main") for i, (_, text) in enumerate(texts)]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string").repartition(16)).collect()
    wrong = {(texts[r.doc_id][0], tuple(p.licence for p in r.passages), texts[r.doc_id][1][:60]) for r in found if {p.licence for p in r.passages} != {texts[r.doc_id][0]}}
    assert not wrong


@pytest.mark.parametrize("version", ["1", "2"])
def test_archives_convert_and_read_back(spark, tmp_path, version):
    big, pages = "x" * 1500, {}
    about = f"{version} 0 test\n{' '.join(ARC_FIELDS[version])}\n"
    content = f"filedesc://a.arc 0.0.0.0 20200101000000 text/plain {len(about)}\n{about}".encode()
    for i, html in enumerate([big, "small", big, "small", "", big + "é\r\n\r\nWARC/1.0\r\n"]):
        block = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n" + html.encode()
        more = "" if version == "1" else " 200 - - 0 a"
        content += f"\nhttp://h/{i} 192.0.2.1 2020010100000{i} text/html{more} {len(block)}\n".encode() + block
        pages[f"http://h/{i}"] = html.encode()
    archives = spark.createDataFrame([("a.arc", bytearray(content)), ("b.arc", None), ("c.arc", bytearray())], "path string, content binary")
    convert_archives(archives, str(tmp_path / "warc"))
    found = {r.uri: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert set(found) == set(pages)
    for uri, r in found.items():
        assert (r.payload_bytes, r.payload_sha1) == (len(pages[uri]), hashlib.sha1(pages[uri]).hexdigest())
    assert {u[-1]: r.record_type for u, r in found.items()} == {"0": "revisit"} | dict.fromkeys("12345", "response")
    assert found["http://h/0"].refers_to == found["http://h/2"].record_id
    assert found["http://h/0"].refers_to_date == "2020-01-01T00:00:02Z"


@pytest.mark.parametrize("version", ["1", "2"])
def test_archives_are_read_past_odd_header_lines(version, caplog):
    about = f"{version} 0 test\n{' '.join(ARC_FIELDS[version])}\n"
    content = f"filedesc://a.arc 0.0.0.0 20200101000000 text/plain {len(about)}\n{about}"
    more = "" if version == "1" else " 200 - http://h/to here 0 a"
    for url in ["http://h/0", "", "http://h/a b  c", "http://h/3"]:
        content += f"\n{url} 192.0.2.1 20200101000000 text/html; charset=utf-8{more} 5\n<{url[-1:]:>3}>"
    # A header without a date, and one with a wrong length, both made up for the test.
    content += f"\nhttp://h/4 192.0.2.1 text/html{more} 5\nlost\n\nhttp://h/5 192.0.2.1 20200101000000 text/html{more} 2\nwhole\n"
    content += f"\nhttp://h/6 192.0.2.1 20200101000000 text/html{more} 4\nlast"
    found = [(r["uri"], r["ip"], r["content_type"], r["payload"]) for r in arc_records("a.arc", content.encode())]
    kind = "text/html; charset=utf-8"
    assert found == [
        ("http://h/0", "192.0.2.1", kind, b"<  0>"),
        ("", "192.0.2.1", kind, b"<   >"),
        ("http://h/a b  c", "192.0.2.1", kind, b"<  c>"),
        ("http://h/3", "192.0.2.1", kind, b"<  3>"),
        ("http://h/5", "192.0.2.1", "text/html", b"wh"),
        ("http://h/6", "192.0.2.1", "text/html", b"last"),
    ]
    assert len(caplog.records) == 2


def test_words_split_as_bytes_do():
    from buyerlens.llm.words import split_words

    texts = [" The  a\tb\x0b ", None, "", "é É x-1\n"]
    words = split_words(pa.array(texts))
    listed = np.array(words.vocabulary.to_pylist(), object)[words.codes].tolist()
    assert listed == [w.decode() for t in texts for w in lower(t).encode().split()]
