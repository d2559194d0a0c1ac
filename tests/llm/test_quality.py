"""Source mixing, quality scores, line cleaning and surrogates."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tradedocs.llm import line_cleaning, queries, rule_ensemble, source_mix, surrogates


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def counts_of(text: str | None) -> tuple:
    words = words_of(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if words_of(x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_basic_counts_equal_a_plain_recount(odd_docs, some_docs, no_docs):
    for docs in (odd_docs, some_docs, no_docs):
        rows = line_cleaning.quality_rules(docs.select("doc_id", "text")).collect()
        assert len(rows) == docs.count()
        for r in rows:
            found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
            assert found == counts_of(r.text), r.doc_id
            assert not (r.kept and r.base_failed)


def test_lines_go_one_by_one_and_documents_that_lose_too_much_go_whole(spark):
    # made-up pages: prose with some page furniture, and furniture with some prose
    told = [prose(i, 15) + "." for i in range(12)]
    junk = [" | ".join(prose(50 + i, 9).split()) for i in range(12)]
    rows = [(1, "\n".join(told + junk[:2])), (2, "\n".join(junk + told[:2])), (3, None)]
    found = {r.doc_id: r for r in line_cleaning.quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].clean_text == "\n".join(told) and found[1].kept
    assert found[2].clean_text == "\n".join(told[:2]) and not found[2].kept and not found[2].base_failed
    assert found[3].clean_text == "" and not found[3].kept


def test_a_long_line_survives_a_phrase_or_two_separators(spark):
    # made-up articles, each stored as one line
    rows = [
        (1, prose(70, 60) + " and its privacy policy changed, " + prose(71, 60) + "."),
        (2, prose(72, 60) + " · " + prose(73, 60) + " · " + prose(74, 20) + "."),
        (3, "Read our privacy policy and the terms of use. " * 12),
        (4, " | ".join(prose(75, 120).split()) + "."),
    ]
    cleaned = line_cleaning.clean_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    faults = {r.doc_id: r.line_faults for r in cleaned.collect()}
    assert faults[1] == faults[2] == [] and faults[3] == ["boilerplate"] and len(faults[4]) == 1
    assert line_cleaning.quality_rules(spark.createDataFrame(rows[:2], "doc_id long, text string")).where("kept").count() == 2


def test_targets_stop_at_their_limit_and_share_the_excess():
    sizes = {"b": 100, "a": 10, None: 1000, "c": 500}
    targets = source_mix.fair_targets(sizes, [5.0, 2.0, 1.0], 2000.0, 2)
    assert targets["a"] == 20 and targets["b"] == 200
    assert targets["c"] == pytest.approx(1780 / 6) and targets[None] == pytest.approx(1780 * 5 / 6)


def test_flow_repeats_only_what_the_targets_need():
    flow = source_mix.route({"x": 10, "xy": 10, "y": 10}, {"x": ["x"], "xy": ["x", "y"], "y": ["y"]}, {"x": 20, "y": 10}, 2)
    assert flow["x"]["x"] + flow["xy"]["x"] == 20 and flow["xy"]["y"] + flow["y"]["y"] == 10
    assert all(sum(f.values()) == 10 for f in flow.values())


def test_mix_reaches_its_targets_however_rows_are_partitioned(some_docs, odd_docs, no_docs):
    def mixed(docs):
        sized = queries.with_sizes(docs.select("doc_id", "text", "source")).drop("text")
        return source_mix.mix_sources(sized, [5.0, 2.0, 1.0], 1.5)

    for docs in (some_docs, odd_docs, no_docs):
        sizes = {r.doc_id: (len(words_of(r.text)), r.source) for r in docs.collect()}
        rows = mixed(docs).collect()
        assert {r.doc_id: (r["size"], r.sources[0]) for r in rows} == sizes and len(rows) == len(sizes)
        taken, target, largest = defaultdict(int), {}, defaultdict(int)
        for r in rows:
            assert r.taken == len(r.taken_for) * r["size"] <= 2 * r["size"]
            taken[r.sources[0]] += r.taken
            target[r.sources[0]] = r.target
            largest[r.sources[0]] = max(largest[r.sources[0]], r["size"])
        assert all(abs(taken[s] - target[s]) <= largest[s] + 1 for s in target)
        again = {r.doc_id: r.taken for r in mixed(docs.repartition(5, "text")).collect()}
        assert again == {r.doc_id: r.taken for r in rows}


def test_scores_tell_good_from_bad_texts_that_the_fit_never_saw(spark, medium):
    scored = queries.scored_documents(spark, medium)
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "quality")
    rows = scored.where("held_out").join(labels.where("quality IS NOT NULL"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    ranked = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    print(f"held-out rows {len(rows)}, area under the curve {ranked:.3f}")
    assert ranked > 0.85
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.8


def test_scores_of_odd_texts_and_of_labels_of_one_kind(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2 if i < 20 else None) for i in range(30)], "doc_id long, quality int")
    for docs in (odd_docs, no_docs):
        for known in (labels, labels.where("quality = 1"), labels.limit(0)):
            rows = rule_ensemble.score_quality(docs, known).collect()
            assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)


def test_labelled_texts_that_are_all_alike_give_the_share_of_good_ones(spark):
    docs = spark.createDataFrame([(i, ["", None, "same words"][i // 8]) for i in range(24)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(8)], "doc_id long, quality int")
    scores = {round(r.score, 6) for r in rule_ensemble.score_quality(docs, labels).collect()}
    assert scores == {0.75}


def test_surrogates_keep_type_format_and_identity(spark, no_docs):
    # made-up personal data
    texts = [
        "Write to anna.berg@example.com or call (555) 201-3344. Mrs. Anna Berg will answer.",
        "anna.berg@example.com again, from 10.20.30.40; bill.ode@example.com too.",
        "Nothing private here: 12 boats, 3.5 miles.", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in surrogates.replace_entities(docs, "key").collect()}
    assert [rows[i].text for i in (2, 3, 4)] == texts[2:] and [rows[i].n_entities for i in (2, 3, 4)] == [0, 0, 0]
    mail = re.compile(r"[a-z]+\.[a-z]+@[a-z]+\.com")
    first, second = mail.findall(rows[0].text), mail.findall(rows[1].text)
    assert first[0] == second[0] != second[1] and first[0].split("@")[1] == second[1].split("@")[1]
    for private in ("anna.berg", "201-3344", "Anna Berg", "10.20.30.40", "bill.ode"):
        assert private not in rows[0].text + rows[1].text
    assert re.search(r"call \(\d{3}\) \d{3}-\d{4}\. Mrs\. [A-Z][a-z]{3} [A-Z][a-z]{2}g will", rows[0].text)
    assert {r.text for r in surrogates.replace_entities(docs, "other").where("doc_id = 0").collect()} != {rows[0].text}
    assert surrogates.replace_entities(no_docs, "key").count() == 0


def test_a_person_and_a_number_keep_one_surrogate_however_written(spark):
    # made-up personal data
    text = (
        "Mrs. Anna Berg came. Later Mrs. Berg left, and Anna Berg wrote that Berg's iceberg was gone. "
        "Call (555) 201-3344, 555-201-3344 or +1 555 201 3344."
    )
    docs = spark.createDataFrame([(1, text), (2, "Anna Berg is no known name here, Mr. Berg is.")], "doc_id long, text string")
    one, two = (r.text for r in surrogates.replace_entities(docs, "key").orderBy("doc_id").collect())
    found = re.fullmatch(
        r"Mrs\. (\w+) (\w+) came\. Later Mrs\. (\w+) left, and (\w+) (\w+) wrote that (\w+)'s iceberg was gone\. "
        r"Call \((\d+)\) (\d+)-(\d+), (\d+)-(\d+)-(\d+) or \+1 (\d+) (\d+) (\d+)\.", one,
    ).groups()
    first, last = found[:2]
    assert found[:6] == (first, last, last, first, last, last) and first != "Anna" and last != "Berg"
    assert found[6:9] == found[9:12] == found[12:] != ("555", "201", "3344")
    assert two == f"Anna {last} is no known name here, Mr. {last} is."


def test_no_two_entities_share_a_surrogate(spark):
    # made-up addresses so short that many first draws clash
    docs = spark.range(100, 250).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("see "), F.col("id").cast("string"), F.lit("@ab.org")).alias("text")
    )
    found = [r.text for r in surrogates.replace_entities(docs, "key").collect()]
    assert len(set(found)) == 150


def test_letters_of_all_scripts_are_replaced(spark):
    # made-up names and addresses
    private = [
        "Žďár", "Łęçki", "Þórðar", "Őrsi", "Ժամկոչ", "Жўраев", "Ώτις",
        "山田太郎@example.com", "김민준@example.com", "محمود@example.com", "אברהם@example.com", "ÅSE@example.com",
    ]
    texts = [p + " wrote." if "@" in p else f"Frau {p} wrote." for p in private]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in surrogates.replace_entities(rows, "key").collect()}
    for i, name in enumerate(private):
        old, new = texts[i].split("@")[0], found[i].split("@")[0]
        assert len(old) == len(new)
        first = 0 if "@" in name else len("Frau ")
        last = len(old) if "@" in name else first + len(name) - 1
        assert all(a != b and b.isalpha() for a, b in zip(old[first:last], new[first:last])), (old, new)


def test_names_without_title_and_national_numbers(spark):
    # made-up people and numbers
    texts = [
        "Hello, my name is Anna Berg. Berg is short.", "Ich heiße Jörg Weiß.", "Меня зовут Анна Берг.",
        "Call 020 7946 0958, 0171 2345678 or 01 23 45 67 89.", "Built 05-2024, 0.125 of 2024 010 parts, on 01-02-2024.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [r for r in surrogates.replace_entities(docs, "key").orderBy("doc_id").collect()]
    assert [r.n_entities for r in rows] == [2, 1, 1, 3, 0] and rows[4].text == texts[4]
    first = re.fullmatch(r"Hello, my name is (\w+) (\w+)\. (\w+) is short\.", rows[0].text)
    assert first[2] == first[3] != "Berg" and first[1] != "Anna"
    assert re.fullmatch(r"Call \d{3} \d{4} \d{4}, \d{4} \d{7} or \d\d( \d\d){4}\.", rows[3].text)


def test_stand_ins_grow_when_short_ones_run_out(spark):
    # made-up addresses: all ten digits of one host
    docs = spark.range(10).select(F.col("id").alias("doc_id"), F.concat(F.col("id").cast("string"), F.lit("@ab.org")).alias("text"))
    mail = docs.unionByName(spark.createDataFrame([(20, "5@ab.org")], docs.schema))
    found = {r.doc_id: r.text for r in surrogates.replace_entities(mail, "key").collect()}
    assert len({found[i] for i in range(10)}) == 10 and found[20] == found[5]
    assert not set(found.values()) & {f"{i}@ab.org" for i in range(10)}


def test_very_long_and_empty_texts_keep_all_but_the_entities(spark):
    # a made-up address in the middle of a long text
    words = "stone river light " * 60_000
    docs = spark.createDataFrame([(1, words + "anna.berg@example.com " + words), (2, ""), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in surrogates.replace_entities(docs.withColumn("size", F.lit("x")), "key").collect()}
    assert rows[1].text.startswith(words) and rows[1].text.endswith(" " + words) and rows[1].n_entities == 1
    assert "anna.berg" not in rows[1].text and (rows[2].text, rows[3].text, rows[1]["size"]) == ("", None, "x")
