"""Equal texts, similar texts and repeated strings against brute force."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

import corpus_pipeline
from tests.llm.conftest import prose
from tradedocs.llm import exact_dedup, overlap_join, repeated_spans
from tradedocs.llm.links import connected

SPACE = r"[\x20\x09-\x0D]+"


def texts_of(docs) -> dict:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_equal_texts_keep_the_longest(odd_docs, some_docs, no_docs):
    for docs in (odd_docs, some_docs, no_docs):
        texts, groups = texts_of(docs), defaultdict(list)
        for i, t in texts.items():
            groups[re.sub(SPACE, "", t)].append((-len(t), i))
        expected = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
        found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_groups(docs).collect()}
        assert found == expected


def test_a_full_table_compares_texts_not_hashes():
    table = exact_dedup.TextTable()
    for _ in range(2):
        assert [table.owner(b"%d" % i, i) for i in range(5000)] == [*range(5000)]


def brute_groups(texts: dict, words: int = 3, percent: int = 90) -> dict:
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}
    changed = True
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_similar_texts_are_grouped_by_their_links(odd_docs, some_docs, no_docs):
    for docs in (odd_docs, some_docs, no_docs):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_join.similar_groups(docs).collect()}
        assert found == brute_groups(texts_of(docs))


def test_shingle_length_and_similarity_are_the_callers(odd_docs, some_docs):
    for docs in (odd_docs, some_docs):
        groups = overlap_join.similar_groups(docs, shingle_words=5, similar=(4, 5))
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in groups.collect()} == brute_groups(texts_of(docs), 5, 80)


def test_only_similar_sets_share_a_first_pair_when_all_shingles_seem_equally_rare():
    draw, order = np.random.default_rng(3), np.zeros(overlap_join.COUNTERS, np.uint8)

    def shared(a, b, similar) -> int:
        return len(np.intersect1d(*(overlap_join.first_pairs(np.unique(x), order, similar) for x in (a, b))))

    for similar in ((9, 10), (4, 5), (3, 4), (1, 2)):
        num, den = similar
        for _ in range(2000):
            union = int(draw.integers(2, 80))
            common = -(-union * num // den)  # just similar
            left = int(draw.integers(0, union - common + 1))
            every = draw.integers(0, 1 << 64, union, np.uint64)
            a, b = every[: common + left], np.append(every[:common], every[common + left :])
            assert common == union or shared(a, b, similar)
    unrelated = draw.integers(0, 1 << 64, (40, 500), np.uint64)
    unrelated[:, :5] = unrelated[0, :5]  # a few common phrases
    meet = sum(shared(a, b, (4, 5)) > 0 for i, a in enumerate(unrelated) for b in unrelated[:i])
    assert meet < 40  # of 780


def test_word_hashes_tell_words_apart():
    words = [b"ab", b"ba", b"a", b"aa", b"aaa", "é".encode(), "\x1c".encode(), b"x" * 70_000, b"x" * 69_999 + b"y"]
    found = overlap_join.word_hashes(b"\t".join(words) + b" \n\x0b" + b" ".join(words))
    assert len(found) == 2 * len(words) and len(set(found.tolist())) == len(words)
    assert found[: len(words)].tolist() == found[len(words) :].tolist()
    assert len(overlap_join.word_hashes(b"")) == len(overlap_join.word_hashes(b" \r ")) == 0


def test_the_corpus_keeps_one_of_a_text_and_its_longer_copy(spark):
    text = prose(11, 200)
    rows = [(1, text), (2, text + " " + prose(12, 30)), (3, prose(13, 200)), (4, text + " " + prose(14, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_similar(spark, docs, "").collect()} == {1, 3, 4}


def test_a_large_group_of_near_copies_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(overlap_join, "BLOCK_SHINGLES", 2000)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for n in range(90):  # each changes a few words at its own places; some only link through others
        words = list(base)
        for k in range(n % 5):
            words[(n * 13 + k * 29) % 120] = f"n{n // 2}"
        rows.append((n + 5, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_join.similar_groups(docs).collect()}
    assert found == brute_groups(texts_of(docs))


def test_few_other_texts_stay_beside_those_with_a_candidate(spark):
    docs = spark.range(-2000, 40_000).selectExpr("id AS doc_id", "'text' AS text").unionByName(
        spark.createDataFrame([(None, "x")], "doc_id long, text string")
    )
    wanted = set(range(-1995, 40_000, 9))
    ids = docs.where("pmod(doc_id + 1995, 9) = 0 AND doc_id >= -1995").select("doc_id")
    left = overlap_join.with_ids(docs, ids)
    found = {r.doc_id for r in left.collect()}
    assert wanted <= found and len(found) < len(wanted) + 50
    assert left.columns == ["doc_id", "text"]
    assert overlap_join.with_ids(docs, ids.limit(0)).count() == 0


def test_connected_follows_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7)]
    found = {r.id: r.root for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 90, 95: 90, 90: 90}


def brute_repeats(texts: dict, size: int) -> dict:
    seen = defaultdict(int)
    raw = {i: t.encode() for i, t in texts.items()}
    for t in raw.values():
        for p in range(len(t) - size + 1):
            seen[hash(t[p : p + size])] += 1
    out = {}
    for i, t in raw.items():
        gone = bytearray(len(t))
        for p in range(len(t) - size + 1):
            if seen[hash(t[p : p + size])] > 1:
                gone[p : p + size] = b"\1" * size
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g))
    return out


def test_repeated_strings_go_wherever_they_occur(odd_docs, some_docs, no_docs):
    for docs in (odd_docs, some_docs, no_docs):
        found = {
            r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes))
            for r in repeated_spans.remove_repeats(docs).collect()
        }
        expected = brute_repeats(texts_of(docs), repeated_spans.WINDOW)
        assert {i for i in expected if expected[i] != found.get(i)} == set()
        assert len(found) == len(expected)


def test_a_passage_in_many_surroundings_is_compared_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "CROWD", 4)
    refined = []
    lending = repeated_spans._lending
    monkeypatch.setattr(repeated_spans, "_lending", lambda docs, lent: refined.append(lent) or lending(docs, lent))
    passage, texts = prose(20, 200), []
    for size in (120, 250, 390, 399, 400, 700):
        for n in range(9):  # some also share a few bytes next to the passage
            texts.append(prose(100 + size + n, 70) + "abc"[n % 3] * (n % 4) + passage[:size] + "xy"[n % 2] + prose(size + n, 70))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {
        r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes))
        for r in repeated_spans.remove_repeats(docs).collect()
    }
    assert found == brute_repeats(dict(enumerate(texts)), repeated_spans.WINDOW)
    compared = [lent.groupBy("anchor").count().agg({"count": "max"}).first()[0] or 0 for lent in refined]
    assert max(compared[::2]) <= 4 < compared[1]


def test_the_driver_gets_one_byte_of_each_counter():
    counts = np.arange(overlap_join.CHUNK, dtype=np.uint32)
    batch = pa.RecordBatch.from_pydict({"chunk": [3, 3], "width": [4, 4], "counts": [counts.tobytes()] * 2})
    (row,) = [row for added in overlap_join._added(iter([batch])) for row in added.to_pylist()]
    assert row["chunk"] == 3 and len(row["steps"]) == overlap_join.CHUNK
    assert list(row["steps"][:4]) == [int(7.9 * np.log2(1 + 2 * n)) for n in range(4)]
