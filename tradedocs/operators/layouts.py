"""The bank layouts: one rule list per document layout.

Each factory takes the layout's span sentinel (the marker character of
``text_between``) so the value stored with the bank's routing rules is the
one used.  Field values keep the quirks of the rules as written: they are
what downstream users of the records have always seen.
"""

from __future__ import annotations

import functools
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradedocs.functions.dates import normalize_date
from tradedocs.functions.tariff import aligned_codes, codes_by_mode, first_code_line
from tradedocs.functions.text import (
    address,
    commas,
    company,
    cover,
    last_token,
    lines,
    money,
    oneline,
    rx,
    rxall,
    squeeze,
    strip,
    text_between,
    unpage,
    upto,
)
from tradedocs.operators.rules import Layout, Rule

# The 20 columns of a credit record, in output order.
LC_COLUMNS = (
    "pdf_name", "dc_no", "dc_curr", "dc_amt", "beneficiary", "issue_date", "issue_date_refined",
    "insurance_no", "insurance_date", "insurance_date_refined", "material_name", "payment_term",
    "bb_ref", "hs_code_importer", "hs_code_exporter", "hs_code", "upas_tenor_1", "upas_tenor_2",
    "inv_no", "bank",
)

# The 25 columns of a logistics record, in output order.
LOGISTICS_COLUMNS = (
    "pdf_name", "dc_no", "dc_curr", "dc_amt", "issue_date", "insurance_no", "insurance_date",
    "material_name", "payment_term", "bb_ref", "hs_code_importer", "hs_code_exporter", "hs_code",
    "upas_tenor_1", "upas_tenor_2", "inv_no", "applicant_name", "applicant_address", "consignee_bin",
    "beneficiary_name", "beneficiary_address", "irc_no", "port_load", "port_discharge", "bank",
)

_RECORD = tuple(c for c in LC_COLUMNS if c not in ("pdf_name", "bank"))
_LOGISTICS_RECORD = tuple(c for c in LOGISTICS_COLUMNS if c not in ("pdf_name", "bank"))


def _tariff_rules(hs_lines) -> list[Rule]:
    """Codes aligned to trade modes, split into the three record fields."""
    return [
        Rule("_hs", hs_lines),
        Rule("_aligned", lambda r: aligned_codes(r("_hs"))),
        Rule("hs_code_importer", lambda r: codes_by_mode(r("_aligned"), "importer"), "empty"),
        Rule("hs_code_exporter", lambda r: codes_by_mode(r("_aligned"), "exporter"), "empty"),
        Rule("hs_code", lambda r: codes_by_mode(r("_aligned"), "general"), "empty"),
    ]


def _money_rules() -> list[Rule]:
    """Currency and amount of the first amount in a credit currency."""
    return [
        Rule("_money", lambda r: money(r("raw"))),
        Rule("dc_curr", lambda r: rx(r("_money"), "[A-Z]+"), "reject"),
        Rule("dc_amt", lambda r: rx(r("_money"), r"[\d.,]+"), "reject"),
    ]


def _label_rules(sentinel: str, flat) -> list[Rule]:
    """Rules shared by the upper-case label layout of credits and logistics files."""

    def sp(c, a, b):
        return text_between(c, a, b, sentinel)

    return [
        Rule("_flat", flat),
        Rule("dc_no", lambda r: sp(r("_flat"), "DC NO:", "DATE OF ISSUE:"), "reject"),
        Rule("_amt", lambda r: sp(r("_flat"), "DC AMT: ", " AVAILABLE WITH/BY"), "reject"),
        Rule("dc_curr", lambda r: F.regexp_extract(r("_amt"), "^[A-Z]*", 0), "empty"),
        Rule("dc_amt", lambda r: rx(r("_amt"), "[0-9,]+"), "reject"),
        Rule("issue_date", lambda r: sp(r("_flat"), "DATE OF ISSUE:", "APPLICABLE RULES:"), "reject"),
        Rule("_ins", lambda r: sp(r("_flat"), "MENTIONING INSURANCE", "WITHIN"), "reject"),
        Rule("insurance_date", lambda r: last_token(r("_ins")), "reject"),
        Rule("insurance_no", lambda r: cover(r("_ins")), "reject"),
        Rule("bb_ref", lambda r: rx(r("_flat"), r"BANK DC NO.\s*\d+"), "null"),
        Rule("_goods", lambda r: sp(r("_flat"), "GOODS: ", "DOCUMENTS REQUIRED: "), "reject"),
        Rule("inv_no", lambda r: rx(r("_goods"), r"((?:INDENT|INVOICE) NO.+\d)\sDATE", 1), "null"),
        Rule(
            "payment_term",
            lambda r: F.when(
                r("_goods").rlike(r"(?d).\+"), F.regexp_extract(r("_goods"), r"(?d)^(.*).\+", 1)
            ),
            "null",
        ),
        Rule("hs_code_importer", lambda r: rx(r("_flat"), r"(\d+\.\d+\.\d+)\s*\(IMP", 1), "null"),
        Rule("hs_code_exporter", lambda r: rx(r("_flat"), r"(\d+\.\d+\.\d+)\s*\(EXP", 1), "null"),
        Rule("_dotted", lambda r: rx(r("_flat"), r"\d+\.\d+\.\d+"), "reject"),
        Rule(
            "hs_code",
            lambda r: F.when(rx(r("_flat"), r"\d+\.\d+\.\d+\s*\(").isNull(), r("_dotted")),
            "null",
        ),
        Rule("_tenor", lambda r: rxall(sp(r("_flat"), "DESPITE", "AT MATURITY"), r"\d+"), "reject"),
        Rule("upas_tenor_1", lambda r: F.get(r("_tenor"), 0), "null"),
        Rule("upas_tenor_2", lambda r: F.get(r("_tenor"), 1), "null"),
        Rule(
            "_rows",
            lambda r: lines(squeeze(unpage(sp(r("raw"), "GOODS:", "DOCUMENTS REQUIRED:")))),
            "reject",
        ),
        Rule(
            "_priced",
            lambda r: F.array_compact(
                F.transform(r("_rows"), lambda x: rx(x, r"^(?!\s*QUAN)(.+)AT THE RATE", 1))
            ),
        ),
        Rule(
            "_bullet",
            lambda r: F.slice(F.array_compact(F.transform(r("_rows"), lambda x: rx(x, r"\+.+"))), 1, 1),
        ),
        Rule(
            "_items",
            lambda r: F.transform(
                F.when(F.size(r("_priced")) > 0, r("_priced")).otherwise(r("_bullet")),
                lambda x: rx(strip(x), "[A-Z0-9].+"),
            ),
        ),
        Rule(
            "material_name",
            lambda r: F.when(F.forall(r("_items"), lambda x: x.isNotNull()), commas(r("_items"))),
            "reject",
        ),
    ]


def hsbc_layout(sentinel: str = "*") -> Layout:
    """Upper-case label layout (``DC NO:``, ``GOODS:`` ...)."""

    def sp(c, a, b):
        return text_between(c, a, b, sentinel)

    shared = {r.field: r for r in _label_rules(sentinel, lambda r: squeeze(unpage(oneline(r("raw")))))}
    order = [
        "_flat", "dc_no", "_amt", "dc_curr", "dc_amt", "_ben", "beneficiary", "issue_date",
        "issue_date_refined", "_ins", "insurance_date", "insurance_date_refined", "insurance_no",
        "bb_ref", "_goods", "inv_no", "payment_term", "hs_code_importer", "hs_code_exporter",
        "_dotted", "hs_code", "_tenor", "upas_tenor_1", "upas_tenor_2", "_rows", "_priced",
        "_bullet", "_items", "material_name",
    ]
    extra = {
        "_ben": Rule("_ben", lambda r: sp(r("_flat"), "BENEFICIARY: ", "DC AMT:"), "reject"),
        "beneficiary": Rule("beneficiary", lambda r: F.coalesce(company(r("_ben")), r("_ben"))),
        "issue_date_refined": Rule(
            "issue_date_refined", lambda r: normalize_date(r("issue_date"), "yyMMdd"), "reject"
        ),
        "insurance_date_refined": Rule(
            "insurance_date_refined", lambda r: normalize_date(r("insurance_date"), "dMMMyyyy"), "reject"
        ),
    }
    rules = tuple(shared.get(n) or extra[n] for n in order)
    return Layout("HSBC", rules, _RECORD)


def bbl_layout(sentinel: str = "*") -> Layout:
    """Caption-per-line layout (``Documentary Credit Number`` ...)."""

    def sp(c, a, b):
        return text_between(c, a, b, sentinel)

    rules = [
        Rule("dc_no", lambda r: sp(r("raw"), "Documentary Credit Number", "Date of Issue"), "reject"),
        *_money_rules(),
        Rule("_ben", lambda r: sp(r("raw"), "Beneficiary", "Currency Code, Amount"), "reject"),
        Rule("beneficiary", lambda r: F.coalesce(company(r("_ben")), upto(r("_ben"), "\n"))),
        Rule("issue_date", lambda r: sp(r("raw"), "Date of Issue", "Applicable Rules"), "reject"),
        Rule("issue_date_refined", lambda r: normalize_date(r("issue_date"), "yyMMdd"), "reject"),
        Rule("_ins", lambda r: sp(r("raw"), "NUMBER AND DATE ", " AND A COPY OF"), "reject"),
        Rule("insurance_no", lambda r: cover(r("_ins")), "reject"),
        Rule("insurance_date", lambda r: last_token(r("_ins")), "reject"),
        Rule(
            "insurance_date_refined", lambda r: normalize_date(r("insurance_date"), "d-MMM-yyyy"), "reject"
        ),
        Rule("bb_ref", lambda r: sp(r("raw"), "BB. TIN" + " " * 7 + ": ", "CC. BIN"), "reject"),
        Rule(
            "_tenor",
            lambda r: lines(sp(r("raw"), "1.DESPITE THE DC TENOR", "Sender to Receiver Information")),
            "reject",
        ),
        Rule("upas_tenor_1", lambda r: rx(F.get(r("_tenor"), 0), r"\d+"), "null"),
        Rule("upas_tenor_2", lambda r: rx(F.get(r("_tenor"), 1), r"\d+"), "null"),
        Rule(
            "inv_no",
            lambda r: F.btrim(
                upto(sp(r("raw"), "INVOICE NUMBER", "PRICE/DELIVERY TERMS"), "DATED"), F.lit("\n ")
            ),
            "reject",
        ),
        Rule("payment_term", lambda r: sp(r("raw"), "PRICE/DELIVERY TERMS:", "INCOTERMS 2020"), "reject"),
        Rule(
            "_goods",
            lambda r: sp(r("raw"), "Description of Goods and/or Services", "AND OTHER DETAILS"),
            "reject",
        ),
        Rule(
            "material_name",
            lambda r: commas(F.transform(F.split(r("_goods"), r"\n\.\n", -1), lambda x: upto(x, "\n"))),
            "empty",
        ),
        Rule(
            "_tariff",
            lambda r: F.translate(sp(r("raw"), "EE. H.S. CODE", ".\n3. COUNTRY OF ORIGIN,"), ".", ""),
            "reject",
        ),
        *_tariff_rules(
            lambda r: F.array_compact(F.transform(F.split(r("_tariff"), "/", -1), first_code_line))
        ),
    ]
    return Layout("BBL", tuple(rules), _RECORD)


def scb_layout(sentinel: str = "!") -> Layout:
    """``:tag:`` advice layout of the SCB containers."""

    def sp(c, a, b):
        return text_between(c, a, b, sentinel)

    rules = [
        Rule("dc_no", lambda r: sp(r("raw"), "CREDIT NUMBER", ":31C"), "reject"),
        *_money_rules(),
        Rule(
            "beneficiary",
            lambda r: upto(sp(r("raw"), ":59:" + " " * 6 + "BENEFICIARY", ":32B:"), "\n"),
            "reject",
        ),
        Rule("issue_date", lambda r: sp(r("raw"), "DATE OF ISSUE", ":40E"), "reject"),
        Rule("issue_date_refined", lambda r: normalize_date(r("issue_date"), "yyMMdd"), "reject"),
        Rule("_ins", lambda r: F.concat(F.lit("UIC"), sp(r("raw"), "UIC", "\n.\n+ ")), "reject"),
        Rule("insurance_no", lambda r: cover(r("_ins")), "null"),
        Rule("insurance_date", lambda r: rx(r("_ins"), r"\d{2}\.\d{2}\.\d{4}"), "null"),
        Rule(
            "insurance_date_refined", lambda r: normalize_date(r("insurance_date"), "dd.MM.yyyy"), "reject"
        ),
        Rule("material_name", lambda r: oneline(sp(r("raw"), "OR SERVICES\n+", "QUANTITY")), "reject"),
        Rule("payment_term", lambda r: oneline(sp(r("raw"), "INCOTERMS ", ":46A")), "reject"),
        Rule("bb_ref", lambda r: sp(r("raw"), "DC REFERENCE NUMBER:", " AND LC"), "reject"),
        Rule("_docs", lambda r: sp(r("raw"), "46A:", "APPLICANT'S BIN"), "reject"),
        Rule("inv_no", lambda r: commas(rxall(r("_docs"), r"(\S+)\sDATED", 1)), "empty"),
        Rule(
            "_tenor", lambda r: rxall(sp(r("raw"), "TENOR BEING", "COMPLYING DOCUMENTS"), "[0-9]+"), "null"
        ),
        Rule("upas_tenor_1", lambda r: F.get(r("_tenor"), 0), "null"),
        Rule("upas_tenor_2", lambda r: F.get(r("_tenor"), 1), "null"),
        Rule(
            "_tariff",
            lambda r: F.translate(sp(r("raw"), "46A:", "INSURANCE COVER NOTE"), ".", ""),
            "reject",
        ),
        *_tariff_rules(
            lambda r: F.filter(lines(r("_tariff")), lambda x: x.rlike("(?d)CODE.*[0-9]{8}"))
        ),
    ]
    return Layout("SCB", tuple(rules), _RECORD)


def prb_layout(sentinel: str = "*") -> Layout:
    """``:tag/Caption :`` layout."""

    def sp(c, a, b):
        return text_between(c, a, b, sentinel)

    goods_head = ":45A/Description of Goods and/or Service : "
    rules = [
        Rule("_tight", lambda r: squeeze(r("raw"))),
        Rule("_flat", lambda r: squeeze(oneline(r("raw")))),
        Rule("dc_no", lambda r: sp(r("_tight"), "Credit Number : ", ":31C/Date of Issue"), "reject"),
        *_money_rules(),
        Rule(
            "_ben", lambda r: sp(r("_tight"), ":59/Beneficiary : ", ":32B/Currency Code, Amount"), "reject"
        ),
        Rule(
            "beneficiary",
            lambda r: F.coalesce(company(r("_ben"), "(?s).+(?:LTD|LIMITED)"), upto(r("_ben"), "\n")),
        ),
        Rule(
            "issue_date", lambda r: sp(r("_tight"), ":31C/Date of Issue : ", ":40E/Applicable Rules"), "reject"
        ),
        Rule("issue_date_refined", lambda r: F.lit("")),
        Rule(
            "_ins",
            lambda r: F.split(rx(r("_flat"), r"(?s)UIC[\w/(\s-]+[)0-9]\sDATED\s.{10}"), " DATED ", -1),
            "reject",
        ),
        Rule("insurance_no", lambda r: F.get(r("_ins"), 0)),
        Rule("insurance_date", lambda r: F.get(r("_ins"), 1), "reject"),
        Rule("insurance_date_refined", lambda r: F.lit(None).cast("string"), "null"),
        Rule("bb_ref", lambda r: F.lit(None).cast("string"), "null"),
        Rule(
            "_tenor",
            lambda r: rxall(sp(r("_tight"), ":42C/Drafts at … : ", ":42D/Drawee"), r"\d+"),
            "reject",
        ),
        Rule("upas_tenor_1", lambda r: F.get(r("_tenor"), 0), "null"),
        Rule("upas_tenor_2", lambda r: F.get(r("_tenor"), 1), "null"),
        Rule("_goods", lambda r: sp(r("_flat"), goods_head, ":46A/Documents Required"), "reject"),
        Rule("inv_no", lambda r: sp(r("_goods"), "PROFORMA INVOICE NO.", "DATED"), "reject"),
        Rule(
            "payment_term",
            lambda r: sp(r("_flat"), "TRADE TERM: ", ".. DESCRIPTION, QUALITY, QUANTITY"),
            "reject",
        ),
        Rule("_items", lambda r: F.split(sp(r("_flat"), goods_head, "TRADE TERM: "), r"\.\.", -1), "reject"),
        Rule(
            "material_name",
            lambda r: commas(
                F.transform(
                    F.slice(r("_items"), 1, F.size(r("_items")) - 1), lambda x: upto(x, " QUANTITY")
                )
            ),
            "empty",
        ),
        Rule("_tariff", lambda r: F.translate(sp(r("_tight"), "B) ", "C) "), ".", ""), "reject"),
        *_tariff_rules(lambda r: F.filter(lines(r("_tariff")), lambda x: x.rlike("[0-9]{8}"))),
    ]
    return Layout("PRB", tuple(rules), _RECORD)


@functools.lru_cache(maxsize=8)
def logistics_layout(sentinel: str = "*") -> Layout:
    """The wider logistics record read from the upper-case label layout.

    Shares the credit rules of that layout except the beneficiary cut and the
    date checks, and adds the parties, registration numbers and ports.
    """

    def sp(c, a, b):
        return text_between(c, a, b, sentinel)

    shared = _label_rules(sentinel, lambda r: squeeze(oneline(unpage(r("raw")))))
    parties = [
        Rule("_buyer", lambda r: sp(unpage(r("raw")), "APPLICANT: ", "BENEFICIARY: "), "reject"),
        Rule("applicant_name", lambda r: upto(r("_buyer"), "\n")),
        Rule("applicant_address", lambda r: address(r("_buyer")), "empty"),
        Rule("_seller", lambda r: sp(unpage(r("raw")), "BENEFICIARY: ", "DC AMT:"), "reject"),
        Rule("beneficiary_name", lambda r: upto(r("_seller"), "\n")),
        Rule("beneficiary_address", lambda r: address(r("_seller")), "empty"),
    ]
    ids = [
        Rule("consignee_bin", lambda r: F.substr(rx(r("_flat"), r"E-BIN.+\d{9}[-\s]+\d{4}"), F.lit(8)), "null"),
        Rule("irc_no", lambda r: rx(r("_flat"), r"IRC NO[.\s:]+(\d+), E-TIN", 1), "null"),
        Rule("port_load", lambda r: sp(r("_flat"), "DEPART AIRPORT: ", "DISCHARGE PORT/"), "null"),
        Rule("port_discharge", lambda r: sp(r("_flat"), "DEST AIRPORT:", "LATEST DATE OF SHIPMENT:"), "null"),
    ]
    # _flat and dc_no first, then the registration numbers and ports, then the rest.
    rules = parties + shared[:2] + ids + shared[2:]
    return Layout("LOGISTICS", tuple(rules), _LOGISTICS_RECORD)


def credit_layouts(sentinels: dict[str, str] | None = None) -> dict[str, Layout]:
    """The four credit layouts keyed by bank, with optional sentinel overrides.

    The same sentinels give the same layout objects, so the expressions
    compiled for them are reused from job to job.
    """
    return dict(_credit_layouts(tuple(sorted((sentinels or {}).items()))))


@functools.lru_cache(maxsize=64)
def _credit_layouts(sentinels: tuple[tuple[str, str], ...]) -> tuple[tuple[str, Layout], ...]:
    s = dict(sentinels)
    factories = {"HSBC": hsbc_layout, "BBL": bbl_layout, "SCB": scb_layout, "PRB": prb_layout}
    return tuple((bank, f(s[bank]) if s.get(bank) else f()) for bank, f in factories.items())


# Of each group, an accepted text of the bank holds one: what a required rule looks for, without
# white space, which the rules may have changed by then.  A sentinel counts as any span's anchor.
_ANCHORS = {
    "HSBC": (("UIC",), ("GOODS:", "REQUIRED:"), ("DESPITE", "MATURITY"), ("BENEFICIARY:", "AMT:")),
    "BBL": (("UIC",), ("Beneficiary", "Currency"), ("Documentary", "Issue"), ("PRICE/DELIVERY", "INCOTERMS")),
    "SCB": (("46A:", "APPLICANT'S"), (":59:", ":32B:"), ("INCOTERMS", ":46A")),
    "PRB": (("UIC",), ("DATED",), (":42C/Drafts", ":42D/Drawee"), (":59/Beneficiary", ":32B/Currency")),
}


def may_be_credit_of(text: Column, banks: list[str], sentinels: dict[str, str]) -> Column:
    """Those of ``banks`` whose layout could accept ``text``, told by a few anchors alone."""
    likely = []
    for bank in banks:
        spans, held = _ANCHORS.get(bank, ()), F.lit(True)
        for group in spans:
            any_of = group if len(group) == 1 else (*group, sentinels.get(bank, "*"))
            held = held & reduce(or_, [text.contains(a) for a in any_of])
        likely.append(F.when(held, F.lit(bank)))
    return F.array_compact(F.array(*likely)) if likely else F.array().cast("array<string>")
