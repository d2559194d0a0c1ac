"""Parsing a new bank layout from a caller's own rule list: MTB acknowledgements.

The routing table stages MTB acknowledgements but marks them as never
parsed.  A team that wants their contents writes a ``Layout`` of
``(field, Column, miss policy)`` rules and runs it with
``extract_with_layout``; no code of the engine changes.  This module is that
caller: four rules over the acknowledgement text::

    ACKNOWLEDGEMENT OF LC APPLICATION
    REF: MTB/000000013
    APPLICANT: EXAMPLE OILS LIMITED
    AMOUNT: EUR 1339761
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from tradedocs.functions.text import rx, strip
from tradedocs.operators.rules import Layout, Rule, apply_layouts, unreadable_as_rejects
from tradedocs.plans import inputs
from tradedocs.plans import pipeline as pl
from tradedocs.sources.decode import decode_documents
from tradedocs.sources.tables import read_mail

ACK_BANK = "MTB"


@functools.lru_cache(maxsize=1)
def acknowledgement_layout() -> Layout:
    """Reference, applicant, currency and amount of an acknowledgement."""
    rules = (
        Rule("ack_ref", lambda r: rx(r("raw"), r"(?m)^REF:[ \t]*(\S+)", 1), "reject"),
        Rule("applicant", lambda r: strip(rx(r("raw"), r"(?m)^APPLICANT:(.+)$", 1)), "reject"),
        Rule("_amount_line", lambda r: rx(r("raw"), r"(?m)^AMOUNT:(.+)$", 1), "reject"),
        Rule("currency", lambda r: rx(r("_amount_line"), r"[A-Z]{3}"), "null"),
        Rule("amount", lambda r: rx(r("_amount_line"), r"[0-9][0-9.,]*"), "reject"),
    )
    return Layout(ACK_BANK, rules, ("ack_ref", "applicant", "currency", "amount"))


def extract_acknowledgements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the acknowledgement layout over every staged MTB file.

    Returns ``pdf_name, ack_ref, applicant, currency, amount, bank, errors``;
    files that cannot be decoded keep NULL fields and their decoding error.
    """
    cfg = inputs.config(spark, sf_dir)
    staged = pl.staged_attachments(read_mail(spark, sf_dir), cfg, [ACK_BANK])
    decoded = decode_documents(staged, None, cfg.decoder)
    layout = acknowledgement_layout()
    parsed = apply_layouts(decoded, {ACK_BANK: layout}, keep=("pdf_name", "error"))
    return unreadable_as_rejects(parsed, layout.columns)
