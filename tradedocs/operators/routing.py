"""Routing attachments to banks by file name, and the per-bank parse filter."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradedocs.functions.text import glob_regex


@dataclass(frozen=True)
class BankRule:
    bank: str
    name_pattern: str
    parse_glob: str | None
    sentinel: str | None
    parsed: bool
    exported: bool
    report_rank: int


def load_bank_rules(rules: DataFrame) -> list[BankRule]:
    """Read the routing table, a row per bank, into the plan as literals, ordered by ``report_rank``."""
    rows = rules.select(
        "bank", "name_pattern", "parse_glob", "sentinel", "parsed", "exported", "report_rank"
    ).collect()
    out = [
        BankRule(r.bank, r.name_pattern, r.parse_glob, r.sentinel, bool(r.parsed), bool(r.exported),
                 int(r.report_rank))
        for r in rows
    ]
    return sorted(out, key=lambda r: (r.report_rank, r.bank))


def start_anchored(pattern: str) -> str:
    """A pattern that must match from the first character of the name."""
    return "^(?:" + pattern + ")"


def matching_banks(name: Column, rules: Sequence[BankRule]) -> Column:
    """Every bank whose name pattern matches ``name``, in rule order."""
    hits = [F.when(name.rlike(start_anchored(r.name_pattern)), F.lit(r.bank)) for r in rules]
    if not hits:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*hits))


def route_by_filename(attachments: DataFrame, rules: Sequence[BankRule]) -> DataFrame:
    """Add ``bank``: one row per matching bank; names matching no rule are dropped."""
    return attachments.withColumn("bank", F.explode(matching_banks(F.col("file_name"), rules)))


def passes_parse_glob(bank: Column, name: Column, rules: Sequence[BankRule]) -> Column:
    """Whether ``name`` matches its bank's parse glob in full, ignoring case."""
    cond = F.lit(False)
    for r in rules:
        if r.parse_glob is not None:
            cond = cond | ((bank == F.lit(r.bank)) & name.rlike(glob_regex(r.parse_glob)))
    return cond
