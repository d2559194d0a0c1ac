"""Plan shape and properties of the extraction: narrow, JVM-only, partition-independent."""

from __future__ import annotations

import datetime as dt
import io
import re
import string
import zipfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_incremental import UTC, _batch_folder, _item
from tests.test_layouts import BBL_TEXT, HSBC_TEXT, PRB_TEXT, SCB_TEXT
from tradedocs.operators.layouts import credit_layouts, logistics_layout
from tradedocs.operators.rules import apply_layouts
from tests.test_reports import _container
from tradedocs.plans import inputs, jobs
from tradedocs.plans import pipeline as pl
from tradedocs.sources.tables import read_mail

DOCS = [("HSBC", "a", HSBC_TEXT), ("BBL", "b", BBL_TEXT), ("SCB", "c", SCB_TEXT), ("PRB", "d", PRB_TEXT)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_is_narrow_and_stays_in_the_jvm(spark):
    docs = spark.createDataFrame(DOCS, "bank string, pdf_name string, text string")
    for layouts in (credit_layouts(), {"HSBC": logistics_layout()}):
        plan = _plan(apply_layouts(docs, layouts))
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_results_ignore_partitioning(spark, medium):
    docs = jobs.credit_documents(spark, medium).filter(F.col("error").isNull())
    layouts = credit_layouts()
    one = apply_layouts(docs.coalesce(1), layouts).collect()
    many = apply_layouts(docs.repartition(7, "pdf_name"), layouts).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)
    assert len(one) == len(many) == docs.count()


def _both_ways(spark, folder):
    """Extraction of staged documents, and extraction where the mail is read."""
    cfg, mail, lineage = inputs.config(spark, folder), read_mail(spark, folder), ("message_id", "sent_on", "pos", "parent_name")
    staged = pl.extract_documents(pl.documents(mail, cfg).credit, cfg, carry=lineage)
    return [sorted(map(str, df.collect())) for df in (staged, pl.extract_at_scan(mail, cfg, carry=lineage))]


def test_records_are_extracted_without_shuffling_bytes(spark, odd):
    plan = inputs.extraction(spark, odd)._jdf.queryExecution().executedPlan()
    nodes, exchanges = [plan], []
    while nodes:
        node = nodes.pop()
        inner = [node.executedPlan()] if node.nodeName() == "AdaptiveSparkPlan" else []
        nodes += inner + [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            exchanges.append(node.output().mkString(","))
    assert exchanges and not [e for e in exchanges if re.search(r"content|text|raw|attachments", e)]
    staged, at_scan = _both_ways(spark, odd)
    assert staged == at_scan and staged


def test_a_surviving_container_without_advice_hides_later_copies(spark, small, scratch_dir):
    empty = io.BytesIO()
    zipfile.ZipFile(empty, "w").close()
    day = [dt.datetime(2024, 3, d, 12, tzinfo=UTC) for d in range(1, 6)]
    # made-up mail: an empty container, a broken one and a good one, each sent again under its name
    items = [
        _item(1, day[1], day[1], [("1.pdf", empty.getvalue()), ("2.pdf", b"PK broken"), ("3.pdf", _container())]),
        _item(2, day[2], day[2], [("1.pdf", _container()), ("2.pdf", _container()), ("3.pdf", b"PK broken")]),
        _item(3, None, day[3], [("A1-T02.PDF", HSBC_TEXT.encode())]),
        _item(4, day[4], day[4], [("A1-T02.PDF", b""), ("A1-T02.PDF", HSBC_TEXT.encode())]),
    ]
    folder = _batch_folder(spark, small, scratch_dir + "/data", [*items, items[0]])
    staged, at_scan = _both_ways(spark, folder)
    assert staged == at_scan
    found = {(r.bank, r.pdf_name, r.message_id, r.pos, tuple(r.errors)) for r in inputs.extraction(spark, folder, carry=("message_id", "pos")).collect()}
    assert found == {("SCB", "2.pdf", 1, 1, ("container",)), ("SCB", "C1ADV.pdf", 1, 2, ()), ("HSBC", "A1-T02.PDF", 4, 1, ())}


JUNK = st.text(alphabet=string.printable + "*!… ", max_size=400)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(JUNK, min_size=1, max_size=8))
def test_random_text_is_rejected_and_never_raises(spark, texts):
    rows = [(bank, f"{bank}-{i}", t) for i, t in enumerate(texts) for bank in ("HSBC", "BBL", "SCB", "PRB")]
    df = spark.createDataFrame(rows, "bank string, pdf_name string, text string")
    out = apply_layouts(df, credit_layouts()).collect()
    assert len(out) == len(rows)
    # Without the layout's anchors no required rule can be met.
    assert all(r.errors for r in out)
