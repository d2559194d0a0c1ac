"""Fields read by patterns that examples taught.  Texts and records are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tradedocs.operators.learned import learn_rules, learnt, read_by_rules
from tradedocs.plans import inputs, new_banks
from tradedocs.session import stash
from tradedocs.sources import sinks

FIELDS = ("number", "amount", "seller")


def _credits(n: int, seed: int) -> list[tuple]:
    draw, rows = random.Random(seed), []
    for i in range(n):
        number, amount = f"N{draw.randrange(10**6)}/24", f"{draw.randrange(10**6)},{draw.randrange(100)}"
        seller = f"{draw.choice(['ALMA', 'BORA', 'CETI'])} {draw.choice(['FOODS', 'TOOLS'])} {draw.choice(['LTD', 'INC'])}"
        text = f"CREDIT  REF: {number}\r\nSUM {draw.choice(['EUR', 'USD'])}{amount} ONLY\nSELLER: {seller}\n{i} DOCK ROAD\n"
        rows.append(("NEW", f"{seed}-{i}", text + "REMARK 5 PCS\n" * draw.randrange(4), number, amount, seller))
    return rows


SCHEMA = "bank string, pdf_name string, text string, number string, amount string, seller string"


def _read(spark, examples, later):
    rules = stash(spark, learn_rules(spark.createDataFrame(examples, SCHEMA), FIELDS), "rules")
    found = read_by_rules(spark.createDataFrame(later, SCHEMA), rules, FIELDS).collect()
    assert len(found) == len(later) * len(FIELDS)
    return {(r.pdf_name, r.field): r.value for r in found}


def test_a_new_layout_is_learnt_and_swapped_fields_are_read_swapped(spark):
    examples, later = _credits(150, 1), _credits(60, 2)
    odd = [("NEW", "empty", "", *[None] * 3), ("NEW", "null", None, *[None] * 3), ("OTHER", "unknown", later[0][2], *[None] * 3)]
    read = _read(spark, examples + odd[:2], later + odd)
    for _, name, _, *values in later:
        assert [read[name, f] for f in FIELDS] == values
    assert all(read[name, f] is None for _, name, *_ in odd for f in FIELDS)
    swapped = _read(spark, [(*r[:3], r[4], r[3], r[5]) for r in examples + odd[:2]], later + odd)
    names = {"number": "amount", "amount": "number", "seller": "seller"}
    assert swapped == {(name, names[f]): value for (name, f), value in read.items()}


def test_without_examples_nothing_is_read(spark):
    assert set(_read(spark, [], _credits(3, 3)).values()) == {None}
    assert learnt([], []) == learnt(["A 1", None], [None, ""]) == []


@pytest.mark.parametrize("bank", ["HSBC", "BBL", "SCB", "PRB"])
def test_later_credits_are_read_as_by_their_layout(data_root, rows_of, bank):
    large = f"{data_root}/sf0.1"
    read = {(r.pdf_name, r.field): r.value for r in rows_of(new_banks.layout_from_examples, large) if r.bank == bank}
    known = [r for r in rows_of(_known, large) if r.bank == bank]
    assert len(read) == len(known) * len(new_banks.LEARNT_FIELDS) > 1000
    for field in new_banks.LEARNT_FIELDS:
        right = [read[r.pdf_name, field] == " ".join(r[field].split()) for r in known if r[field]]
        assert sum(right) >= (0.8 if field == "beneficiary" else 0.95) * len(right), field


def _known(spark, folder):
    read = inputs.extraction(spark, folder, carry=("sent_on",)).where("size(errors) = 0")
    return read.where(F.col("sent_on") >= F.lit("2024-05-01 00:00:00+00:00").cast("timestamp"))


def test_what_was_learnt_is_stored(spark, medium, scratch_dir):
    read = new_banks.layout_from_examples(spark, medium, out=scratch_dir + "/out")
    rules = sinks.read_records(spark, scratch_dir + "/out/learnt_rules")
    assert {r.bank for r in rules.select("bank").distinct().collect()} == {"HSBC", "BBL", "SCB", "PRB"}
    assert read.where("value IS NOT NULL").count() > 0
