"""Sharding, resampling towards a target and ranked search, against brute force."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import duckdb
from tests.llm.conftest import prose
from tradedocs.llm import importance_sampling, jump_sharding, ranked_search


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_shards_have_gapless_places_and_grow_by_their_share(spark, odd_docs, some_docs, no_docs):
    many = spark.range(6000).selectExpr("id AS doc_id", "cast(id AS string) AS text", "1 AS shard", "2 AS slot")
    lost = spark.createDataFrame([(None, "a"), (None, None), (None, "a"), (3, "é")], "doc_id long, text string")
    for docs in (odd_docs, some_docs, no_docs, many, lost):
        rows, places = jump_sharding.assign_shards(docs, 40).collect(), defaultdict(list)
        texts = [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]
        assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((i, len(t) + 16, crc32(t)) for i, t in texts)
        for r in rows:
            places[r.shard].append(r.slot)
            assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        assert all(sorted(p) == [*range(len(p))] for p in places.values())
        more = {(r.doc_id, r.shard) for r in jump_sharding.assign_shards(docs, 41).collect()}
        assert more == {(r.doc_id, r.grown_shard) for r in rows}
        if len(rows) == 6000:
            assert max(map(len, places.values())) < 220 and min(map(len, places.values())) > 90
            assert 90 < sum(r.grown_shard == 40 for r in rows) < 220


def test_shards_are_stored_with_whole_rows(spark, odd_docs, scratch_dir):
    jump_sharding.write_shards(odd_docs, 3, scratch_dir + "/shards")
    stored = spark.read.parquet(scratch_dir + "/shards")
    assert Counter(stored.drop("shard").collect()) == Counter(odd_docs.select(stored.drop("shard").columns).collect())
    expected = {(r.doc_id, r.shard) for r in jump_sharding.assign_shards(odd_docs, 3).collect()}
    assert {(r.doc_id, r.shard) for r in stored.collect()} == expected


def brute_resample(docs: list, target: list, percent: int, buckets: int, longest: int, least: int) -> dict:
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    found = {i: features(t) for i, t in docs}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for x in target for b in features(x)[1])
    S, T = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * S / ((s[b] + 1) * T))) for b in s}
    out = {}
    for i, (words, f) in found.items():
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        out[i] = [words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = sorted((-r[3], i) for i, r in out.items() if r[0] >= least)
    for rank, (_, i) in enumerate(long[: percent * len(long) // 100], 1):
        out[i][4] = rank
    return {i: tuple(r) for i, r in out.items()}


def test_documents_like_the_target_are_drawn(spark, odd_docs, some_docs, no_docs):
    target = spark.createDataFrame([(prose(2, 90),), (None,), ("İ ΣΑ one, Two's",)], "text string")
    texts = [r.text for r in target.collect()]
    for docs in (odd_docs, some_docs, no_docs):
        rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
        for percent, buckets, longest, least in ((10, 10_000, 1, 20), (60, 300, 3, 0)):
            drawn = importance_sampling.resample(docs, target, percent, 2024, buckets, longest, least)
            found = {r.doc_id: tuple(r)[1:] for r in drawn.collect()}
            assert found == brute_resample(rows, texts, percent, buckets, longest, least)


def test_search_ranks_like_the_sql(spark, data_root, odd_docs, some_docs, no_docs, monkeypatch):
    items = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").select("item_id", "text")
    strange = [(-1, None), (-2, "..."), (-3, "One ÜNÏCODE 한국어 one"), (-4, "ab" * 1000), (-5, "line river1 stone2")]
    items = items.unionByName(spark.createDataFrame(strange, "item_id long, text string"))
    more = some_docs.select("doc_id", "text").unionByName(odd_docs.selectExpr("doc_id + 1000000 AS doc_id", "text")).unionByName(
        odd_docs.selectExpr("doc_id + 2000000 AS doc_id", "text")  # equal texts, so equal scores
    )
    con = duckdb.connect()
    con.register("benchmark", items.toArrow())
    for docs, first_visit, query_bytes in ((more, 256, 1 << 24), (more, 2, 3000), (no_docs, 256, 1 << 24)):
        monkeypatch.setattr(ranked_search, "FIRST_VISIT", first_visit)
        monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
        con.register("documents", docs.toArrow())
        found = {tuple(r) for r in ranked_search.search(docs, items).collect()}
        assert found == set(con.sql(ranked_search.SEARCH_SQL).fetchall())
