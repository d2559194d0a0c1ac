"""Each layout on one hand-written document per bank, and edits to those documents.

All documents, parties and numbers below are made up for the tests; the
expected records were worked out by hand from the field rules.
"""

from __future__ import annotations

import pytest

from tradedocs.operators.layouts import credit_layouts, logistics_layout
from tradedocs.operators.rules import apply_layouts

HSBC_TEXT = """DC NO: DCDAK240001
DATE OF ISSUE: 240305
APPLICABLE RULES: UCP LATEST VERSION
APPLICANT: EXAMPLE IMPORTS LTD
 12 RIVER ROAD
 DHAKA
BENEFICIARY: SAMPLE CHEMICALS PTE LTD
 7 HARBOUR WAY
 SINGAPORE
DC AMT: USD12500,50
AVAILABLE WITH/BY: ANY BANK
LOADING PORT/DEPART AIRPORT: SINGAPORE
DISCHARGE PORT/DEST AIRPORT: CHATTOGRAM
LATEST DATE OF SHIPMENT: 240430
GOODS: CFR CHATTOGRAM
+ SODA ASH AT THE RATE USD 250,01 PER MT
Page:1 / 2
QUANTITY 50 MT AT THE RATE ABOVE
AS PER INVOICE NO. PI-1001 DATED 01MAR2024
DOCUMENTS REQUIRED: SHIPMENT ADVICE
MENTIONING INSURANCE COVER NOTE UIC/HO/MC-0042/03/2024 DATED 04MAR2024
WITHIN 5 DAYS
H.S. CODE 2836.20.00 (IMPORT) 2836.20.10 (EXPORT)
CENTRAL BANK DC NO. 0000240001
IRC NO. 260001, E-TIN 111, E-BIN: 000000001-0101
DESPITE THE TENOR OF 180 DAYS PAY AT SIGHT, INTEREST FOR 175 DAYS AT MATURITY
"""

HSBC_RECORD = {
    "dc_no": "DCDAK240001", "dc_curr": "USD", "dc_amt": "12500,50",
    "beneficiary": "SAMPLE CHEMICALS PTE LTD", "issue_date": "240305", "issue_date_refined": "05-Mar-24",
    "insurance_no": "UIC/HO/MC-0042/03/2024", "insurance_date": "04MAR2024", "insurance_date_refined": "04-Mar-24",
    "material_name": "SODA ASH", "payment_term": "CFR CHATTOGRAM", "bb_ref": "BANK DC NO. 0000240001",
    "hs_code_importer": "2836.20.00", "hs_code_exporter": "2836.20.10", "hs_code": None,
    "upas_tenor_1": "180", "upas_tenor_2": "175", "inv_no": "INVOICE NO. PI-1001",
}

BBL_TEXT = """Documentary Credit Number
0000240002
Date of Issue
240306
Applicable Rules
UCP LATEST VERSION
Beneficiary
SAMPLE OILS LIMITED
4 MILL LANE
Currency Code, Amount
EUR 8.400,00
Description of Goods and/or Services
PALM OIL
QUANTITY 10 MT
.
GLYCERINE
QUANTITY 2 MT
AND OTHER DETAILS AS PER PROFORMA INVOICE NUMBER PI-2002 DATED 01-MAR-2024
PRICE/DELIVERY TERMS: CPT DHAKA INCOTERMS 2020
ADVISE COVER NOTE NUMBER AND DATE UIC/HO/MC-0043(A) DATED 05-MAR-2024 AND A COPY OF THE ADVICE
BB. TIN       : 123456789012
CC. BIN       : 000000001-0101
EE. H.S. CODE 1511.90.90 (IMPORT)/1520.00.00/1511.90.20 (EXPORT).
3. COUNTRY OF ORIGIN, MARKED ON EACH DRUM
1.DESPITE THE DC TENOR OF 120 DAYS PAY AT SIGHT
INTEREST RUNS FOR 115 DAYS
Sender to Receiver Information
"""

BBL_RECORD = {
    "dc_no": "0000240002", "dc_curr": "EUR", "dc_amt": "8.400,00",
    "beneficiary": "SAMPLE OILS LIMITED", "issue_date": "240306", "issue_date_refined": "06-Mar-24",
    "insurance_no": "UIC/HO/MC-0043(A)", "insurance_date": "05-MAR-2024", "insurance_date_refined": "05-Mar-24",
    "material_name": "PALM OIL, GLYCERINE", "payment_term": "CPT DHAKA", "bb_ref": "123456789012",
    "hs_code_importer": "15119090, 15200000", "hs_code_exporter": "15119020", "hs_code": "",
    "upas_tenor_1": "120", "upas_tenor_2": "115", "inv_no": "PI-2002",
}

SCB_TEXT = """:20:      DOCUMENTARY CREDIT NUMBER
0000240003
:31C:     DATE OF ISSUE
240307
:40E:     APPLICABLE RULES
:59:      BENEFICIARY
SAMPLE FRAGRANCES GMBH
9 MARKET STREET
:32B:     CURRENCY CODE, AMOUNT
USD 990,
:45A:     DESCRIPTION OF GOODS AND/OR SERVICES
+PERFUME
COMPOUND
QUANTITY 30 KG
INCOTERMS 2020 FCA
HAMBURG
:46A:     DOCUMENTS REQUIRED
+ INVOICES PI-3003 DATED 01.03.2024 AND PI-3004 DATED 02.03.2024
APPLICANT'S BIN 000000001-0101
H.S. CODE 3302.90.00
EXPORT H.S. CODE 3302.90.90
+ INSURANCE COVER NOTE UIC/HO/MC-0044 DATED 06.03.2024
.
+ QUOTE DC REFERENCE NUMBER: 0000240099 AND LC NUMBER
"""

SCB_RECORD = {
    "dc_no": "0000240003", "dc_curr": "USD", "dc_amt": "990,",
    "beneficiary": "SAMPLE FRAGRANCES GMBH", "issue_date": "240307", "issue_date_refined": "07-Mar-24",
    "insurance_no": "UIC/HO/MC-0044", "insurance_date": "06.03.2024", "insurance_date_refined": "06-Mar-24",
    "material_name": "PERFUME COMPOUND", "payment_term": "2020 FCA HAMBURG", "bb_ref": "0000240099",
    "hs_code_importer": "", "hs_code_exporter": "33029090", "hs_code": "33029000",
    "upas_tenor_1": None, "upas_tenor_2": None, "inv_no": "PI-3003, PI-3004",
}

PRB_TEXT = """:20/Documentary Credit Number   : 0000240004
:31C/Date of Issue   : 240308
:40E/Applicable Rules : UCP LATEST VERSION
:59/Beneficiary : SAMPLE PACKAGING
PRIVATE LIMITED
2 DOCK ROAD
:32B/Currency Code, Amount : INR 450000,00
:42C/Drafts at … : 90 DAYS FROM SHIPMENT
:42D/Drawee : ISSUING BANK
:45A/Description of Goods and/or Service : BOTTLE CAPS QUANTITY 9000 PCS..
LABELS QUANTITY 9000 PCS..
TRADE TERM: CPT BENAPOLE..
DESCRIPTION, QUALITY, QUANTITY AS PER PROFORMA INVOICE NO. PI-4004 DATED 02.03.2024
:46A/Documents Required :
A) COVER NOTE UIC/HO/MC-0045 DATED 07.03.2024
B) H.S. CODE 3923.50.00 AND 4821.10.00
C) PACKING LIST
"""

PRB_RECORD = {
    "dc_no": "0000240004", "dc_curr": "INR", "dc_amt": "450000,00",
    "beneficiary": "SAMPLE PACKAGING\nPRIVATE LIMITED", "issue_date": "240308", "issue_date_refined": "",
    "insurance_no": "UIC/HO/MC-0045", "insurance_date": "07.03.2024", "insurance_date_refined": None,
    "material_name": "BOTTLE CAPS,  LABELS", "payment_term": "CPT BENAPOLE", "bb_ref": None,
    "hs_code_importer": "", "hs_code_exporter": "", "hs_code": "39235000, 48211000",
    "upas_tenor_1": "90", "upas_tenor_2": None, "inv_no": "PI-4004",
}

LOGISTICS_EXTRA = {
    "applicant_name": "EXAMPLE IMPORTS LTD", "applicant_address": "12 RIVER ROAD DHAKA",
    "consignee_bin": "000000001-0101", "beneficiary_name": "SAMPLE CHEMICALS PTE LTD",
    "beneficiary_address": "7 HARBOUR WAY SINGAPORE", "irc_no": "260001",
    "port_load": "SINGAPORE", "port_discharge": "CHATTOGRAM",
}

GOLDEN = {"HSBC": (HSBC_TEXT, HSBC_RECORD), "BBL": (BBL_TEXT, BBL_RECORD),
          "SCB": (SCB_TEXT, SCB_RECORD), "PRB": (PRB_TEXT, PRB_RECORD)}


def _extract(spark, bank, text):
    df = spark.createDataFrame([(bank, "doc", text)], "bank string, pdf_name string, text string")
    layouts = credit_layouts()
    return apply_layouts(df, {bank: layouts[bank]}).first().asDict()


def _extract_all(spark, docs):
    df = spark.createDataFrame(docs, "bank string, pdf_name string, text string")
    return {r["pdf_name"]: r.asDict() for r in apply_layouts(df, credit_layouts()).collect()}


@pytest.mark.parametrize("bank", ["HSBC", "BBL", "SCB", "PRB"])
def test_golden_record(spark, bank):
    text, record = GOLDEN[bank]
    row = _extract(spark, bank, text)
    assert row["errors"] == []
    assert {k: row[k] for k in record} == record
    assert row["bank"] == bank


def test_all_layouts_in_one_pass(spark):
    docs = [(bank, bank + ".pdf", text) for bank, (text, _) in GOLDEN.items()]
    rows = _extract_all(spark, docs)
    for bank, (_, record) in GOLDEN.items():
        got = rows[bank + ".pdf"]
        assert got["errors"] == []
        assert {k: got[k] for k in record} == record


def test_logistics_golden(spark):
    df = spark.createDataFrame([("HSBC", "doc", HSBC_TEXT)], "bank string, pdf_name string, text string")
    row = apply_layouts(df, {"HSBC": logistics_layout()}).first().asDict()
    assert row["errors"] == []
    expected = {k: v for k, v in HSBC_RECORD.items() if k not in ("beneficiary", "issue_date_refined", "insurance_date_refined")}
    expected.update(LOGISTICS_EXTRA)
    assert {k: row[k] for k in expected} == expected


EDITS = [
    ("HSBC", "240305", "241305", "reject"),
    ("HSBC", "USD12500,50", "USD12,500.50", {"dc_amt": "12,500"}),
    ("HSBC", "USD12500", "12500", {"dc_curr": ""}),
    ("HSBC", " PTE LTD", "", {"beneficiary": "SAMPLE CHEMICALS 7 HARBOUR WAY SINGAPORE"}),
    ("HSBC", " (IMPORT) 2836.20.10 (EXPORT)", "", {"hs_code": "2836.20.00", "hs_code_importer": None}),
    ("HSBC", "2836.20.", "283620", "reject"),
    ("HSBC", " AT THE RATE USD 250,01 PER MT", "\n+ LIME",
     {"material_name": "SODA ASH", "payment_term": "CFR CHATTOGRAM + SODA ASH"}),
    ("BBL", "EUR", "GBP", "reject"),
    ("BBL", "/1520", "\n1520", {"hs_code_importer": "15119090"}),
    ("SCB", " DATED 06.03.2024", "", "reject"),
    ("SCB", "LC NUMBER", "LC NUMBER\nTENOR BEING 60 OR 90 DAYS", {"upas_tenor_1": "60", "upas_tenor_2": "90"}),
    ("PRB", "UIC", "XYZ", "reject"),
]


@pytest.mark.parametrize("bank,old,new,outcome", EDITS)
def test_edits(spark, bank, old, new, outcome):
    text = GOLDEN[bank][0].replace(old, new)
    row = _extract(spark, bank, text)
    if outcome == "reject":
        assert row["errors"], row
    else:
        assert row["errors"] == []
        assert {k: row[k] for k in outcome} == outcome


def test_logistics_keeps_impossible_date_and_joined_address(spark):
    text = HSBC_TEXT.replace("240305", "241305").replace("\n DHAKA", "\nDHAKA")
    df = spark.createDataFrame([("HSBC", "doc", text)], "bank string, pdf_name string, text string")
    row = apply_layouts(df, {"HSBC": logistics_layout()}).first().asDict()
    assert row["errors"] == []
    assert row["issue_date"] == "241305"
    assert row["applicant_address"] == "12 RIVER ROADDHAKA"


@pytest.mark.parametrize(
    "junk",
    ["", "random words with no anchors at all", "*" * 50, "DC NO: X", "\x00\x01 binary-ish text"],
)
def test_junk_is_rejected_not_raised(spark, junk):
    rows = _extract_all(spark, [(bank, bank, junk) for bank in GOLDEN])
    assert all(r["errors"] for r in rows.values())


def test_errors_follow_rule_order(spark):
    text = HSBC_TEXT.replace("UIC/HO/MC-0042/03/2024 DATED 04MAR2024", "")
    row = _extract(spark, "HSBC", text)
    assert row["errors"] == ["insurance_date_refined", "insurance_no"]
