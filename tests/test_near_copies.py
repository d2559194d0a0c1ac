"""Near copies are linked whatever else shares their buckets."""

from __future__ import annotations

from pyspark.sql import functions as F

from tradedocs.plans import analytics


def test_unrelated_documents_in_a_bucket_hide_no_near_copies(spark):
    base = list(range(64))
    near = base[:52] + [900 + i for i in range(12)]  # 52 of 64 positions agree
    others = [base[:8] + [1000 * n + i for i in range(56)] for n in range(1, 8)]  # share one bucket only
    rows = [(f"a{n}", f"text {n}", sig) for n, sig in enumerate(others)]
    rows += [("x", "one", base), ("y", "two", near), ("z", "two", near), ("zz", "three", near)]
    signed = spark.createDataFrame(rows, "doc string, digest string, sig array<bigint>")
    found = {(r.doc, r.near): (r.similarity, r.same_text) for r in analytics.near_pairs(signed).collect()}
    assert found == {("y", "x"): (52 / 64, False), ("z", "y"): (1.0, True), ("zz", "y"): (1.0, False)}
    assert analytics.near_pairs(signed.limit(0)).count() == 0


def test_a_link_in_the_middle_of_a_chain_joins_its_ends(spark):
    # a-x, x-y and y-b agree in 52 of 64 positions, all others in 40; all four share their buckets
    def sig(outer: int, inner: int) -> list[int]:
        return list(range(40)) + [1000 * (inner if i % 4 < 2 else outer) + i for i in range(40, 64)]

    # y is first compared with b alone, as both fall to one of four places
    place = F.pmod(F.xxhash64("doc"), F.lit(4)).alias("place")
    places = {r.doc: r.place for r in spark.createDataFrame([("b",), *((f"y{i}",) for i in range(40))], "doc string").select("doc", place).collect()}
    y = next(d for d in places if d != "b" and places[d] == places["b"])
    rows = [("a", "1", sig(1, 1)), ("x", "2", sig(2, 1)), (y, "3", sig(2, 2)), ("b", "4", sig(3, 2))]
    signed = spark.createDataFrame(rows, "doc string, digest string, sig array<bigint>")
    assert {(r.doc, r.near) for r in analytics.near_pairs(signed).collect()} == {("x", "a"), (y, "b"), (y, "x")}
