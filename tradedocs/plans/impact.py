"""What a change of layout rules would do to the stored documents, before it is made."""

from __future__ import annotations

import re
from typing import Mapping, Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradedocs.operators.layouts import credit_layouts
from tradedocs.operators.rules import Layout, Ref, Rule, apply_layouts, settle
from tradedocs.plans import inputs
from tradedocs.plans import pipeline as pl
from tradedocs.sources.tables import read_mail

# Marks the anchors of a span in place of a character that a text may hold.
UNHEARD_OF = "\x00span\x00"

_NEW = "_changed"


def _formula(rule: Rule) -> str:
    """A rule's expression as text; names of lambda variables are numbered anew each time."""
    return re.sub(r"\b([xyz])_\d+", r"\1", str(rule.build(lambda name: F.col(f"`{name}`"))))


def changed_rules(before: Layout, after: Layout) -> set[str]:
    """Fields of ``after`` whose rule is new or different, or reads such a field."""
    old = {r.field: r for r in before.rules}
    changed: set[str] = set()
    for rule in after.rules:
        used: set[str] = set()
        rule.build(lambda name: used.add(name) or F.lit(None))
        same = rule.field in old and old[rule.field].miss == rule.miss and _formula(old[rule.field]) == _formula(rule)
        if not same or used & changed:
            changed.add(rule.field)
    return changed


def both_ways(before: Layout, after: Layout) -> Layout:
    """One layout that runs ``before``, and of ``after`` only the rules that a change reaches.

    Its intermediate values ``_before`` and ``_after`` are NULL for a rejected document,
    and else the record fields of ``before`` in order.
    """
    changed = changed_rules(before, after)

    def renamed(rule: Rule) -> Rule:
        return Rule(rule.field + _NEW, lambda r: rule.build(lambda n: r(n + _NEW if n in changed else n)), rule.miss)

    def outcome(layout: Layout, suffixed: set[str]):
        name = lambda field: field + _NEW if field in suffixed else field
        known = {r.field for r in layout.rules}

        def build(r: Ref) -> Column:
            values = [r(name(c)).cast("string") if c in known else F.lit(layout.constants.get(c)).cast("string")
                      for c in before.columns]
            passed = F.forall(F.array(*[r(name(f)).isNotNull() for f in layout.required], F.lit(True)), lambda ok: ok)
            return F.when(passed, F.array(*values))

        return build

    return Layout(
        before.name,
        (
            *before.rules,
            *(renamed(r) for r in after.rules if r.field in changed),
            Rule("_before", outcome(before, set())),
            Rule("_after", outcome(after, changed)),
        ),
        (),
    )


def layout_differences(docs: DataFrame, before: Mapping[str, Layout], after: Mapping[str, Layout]) -> DataFrame:
    """Documents (``bank, pdf_name, text``) that two sets of layouts read differently.

    ``after`` may leave out banks whose rules stay.  A rejected document counts as NULL in
    every field.  Columns: bank, pdf_name, accepted_before, accepted_after, changed_fields.
    """
    pairs = {b: both_ways(before[b], after[b]) for b in before if b in after and changed_rules(before[b], after[b])}
    if not pairs:
        schema = "bank string, pdf_name string, accepted_before boolean, accepted_after boolean, changed_fields array<string>"
        return docs.sparkSession.createDataFrame([], schema)
    read = settle(apply_layouts(docs.where(F.col("bank").isin(list(pairs))), pairs, expose=("_before", "_after")))
    fields = F.lit(None)
    for bank in pairs:
        flags = [
            F.when(~F.get("_before", i).eqNullSafe(F.get("_after", i)), F.lit(c)) for i, c in enumerate(before[bank].columns)
        ]
        fields = F.when(F.col("bank") == bank, F.array_compact(F.array(*flags))).otherwise(fields)
    was, will = F.col("_before").isNotNull(), F.col("_after").isNotNull()
    listed = read.select(
        "bank", "pdf_name", was.alias("accepted_before"), will.alias("accepted_after"), fields.alias("changed_fields")
    )
    return listed.where((F.col("accepted_before") != F.col("accepted_after")) | (F.size("changed_fields") > 0))


def layout_change_impact(
    spark: SparkSession, sf_dir: str, changed: Optional[Mapping[str, Layout]] = None, **settings
) -> DataFrame:
    """Stored documents whose record would differ under ``changed`` layouts, by bank.

    By default the change is that only a span's two anchors mark it, and no longer a
    sentinel character that the text itself holds.
    """
    cfg = inputs.config(spark, sf_dir, **settings)
    docs = pl.documents(read_mail(spark, sf_dir), cfg).credit.where(F.col("error").isNull())
    before = credit_layouts({r.bank: r.sentinel for r in cfg.rules if r.sentinel})
    before = {bank: layout for bank, layout in before.items() if bank in cfg.parsed}
    if changed is None:
        changed = credit_layouts({bank: UNHEARD_OF for bank in before})
    return layout_differences(docs, before, changed)
