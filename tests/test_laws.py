"""Laws the jobs must keep over the test tables, checked against direct recounts."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from tradedocs.plans import analytics, audit, inputs, jobs
from tradedocs.plans import pipeline as pl
from tradedocs.plans.analytics import minhash_signature

LEVELS = ["medium", "odd"]


@pytest.fixture(params=LEVELS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_every_received_document_is_accepted_or_rejected_once(rows_of, folder):
    credit = rows_of(jobs.credit_documents, folder)
    docs = {(r.bank, r.pdf_name) for r in credit}
    assert len(docs) == len(credit)
    accepted = []
    for fn in (jobs.extract_hsbc, jobs.extract_bbl, jobs.extract_scb, jobs.extract_prb):
        accepted += [(r.bank, r.pdf_name) for r in rows_of(fn, folder)]
    rejects = rows_of(jobs.lc_rejects, folder)
    rejected = [(r.bank, r.pdf_name) for r in rejects]
    assert len(set(accepted)) == len(accepted)
    assert not set(accepted) & set(rejected)
    assert set(accepted) | set(rejected) == docs
    assert all(r.errors for r in rejects)


def test_summary_reconciles(rows_of, folder):
    summary = {r.bank: r for r in rows_of(jobs.summary_all_parsed_banks, folder)}
    docs = collections.Counter(r.bank for r in rows_of(jobs.credit_documents, folder))
    for bank, row in summary.items():
        assert row.lcs_received == row.lcs_parsed + row.lcs_incomplete
        assert row.lcs_received == docs.get(bank, 0)
    exported = [r.bank for r in rows_of(jobs.parse_summary_report, folder)]
    assert exported == ["HSBC", "BBL", "SCB"]


def test_incomplete_sample_format(rows_of, medium):
    rejects = collections.defaultdict(list)
    for r in rows_of(jobs.lc_rejects, medium):
        rejects[r.bank].append(r.pdf_name)
    for row in rows_of(jobs.parse_summary_report, medium):
        names = sorted(rejects[row.bank], reverse=True)
        want = ", ".join(names[:3]) + (", ..." if len(names) > 3 else "")
        assert row.incomplete_docs == want


def test_combined_records_order(rows_of, medium):
    rows = rows_of(jobs.lc_records_combined, medium)
    rank = {"HSBC": 1, "BBL": 2, "SCB": 3}
    keys = [(rank[r.bank], r.pdf_name) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], [-ord(c) for c in k[1]]))
    assert set(rank) == {r.bank for r in rows}


def test_tariff_modes_join_back_to_records(rows_of, medium):
    modes = collections.defaultdict(list)
    for r in sorted(rows_of(analytics.tariff_code_modes, medium), key=lambda r: (r.bank, r.pdf_name, r.idx)):
        modes[(r.bank, r.pdf_name)].append((r.mode, r.code))
    for bank_fn in (jobs.extract_bbl, jobs.extract_scb, jobs.extract_prb):
        for rec in rows_of(bank_fn, medium):
            got = modes.get((rec.bank, rec.pdf_name), [])
            assert ", ".join(c for m, c in got if m == "IMPORT") == rec.hs_code_importer
            assert ", ".join(c for m, c in got if m == "EXPORT") == rec.hs_code_exporter
            assert ", ".join(c for m, c in got if m not in ("IMPORT", "EXPORT")) == rec.hs_code


def test_approx_distinct_beneficiaries(spark, medium):
    approx = {(r.bank, r.issue_month): r for r in analytics.approx_distinct_beneficiaries(spark, medium).collect()}
    typed = jobs.typed_records(spark, medium).filter(F.col("issue_on").isNotNull())
    recs = jobs.lc_records_combined(spark, medium).unionByName(jobs.extract_prb(spark, medium))
    exact = (
        typed.join(recs.select("bank", "pdf_name", "beneficiary"), ["bank", "pdf_name"])
        .groupBy("bank", F.trunc("issue_on", "month").alias("m"))
        .agg(F.count_distinct("beneficiary").alias("d"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        got = approx[(r.bank, r.m)]
        assert got.n_credits == r.n
        if r.d < 100:
            assert got.approx_beneficiaries == r.d
        else:
            assert abs(got.approx_beneficiaries - r.d) <= 0.05 * r.d


def test_top_senders_never_undercount(rows_of, folder):
    top = rows_of(audit.approx_top_senders, folder)
    intake = {r.sender_key: r.n_messages for r in rows_of(audit.sender_intake, folder)}
    total = sum(intake.values())
    assert len(top) <= 10
    for r in top:
        assert intake[r.sender_key] <= r.est_messages <= intake[r.sender_key] + 0.005 * total
    heavy = {k for k, v in intake.items() if v > 0.05 * total}
    assert heavy <= {r.sender_key for r in top}


def test_rate_quantiles_are_rates_of_the_group(rows_of, medium):
    lines = collections.defaultdict(list)
    for r in rows_of(analytics.priced_goods_lines, medium):
        lines[(r.material, r.unit, r.currency)].append(r.rate)
    for r in rows_of(analytics.approx_rate_quantiles, medium):
        rates = sorted(lines[(r.material, r.unit, r.currency)])
        assert r.n_lines == len(rates)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            assert value in rates
            lo = sum(1 for x in rates if x < value)
            hi = sum(1 for x in rates if x <= value)
            target = q * len(rates)
            assert lo - 0.01 * len(rates) - 1 <= target <= hi + 0.01 * len(rates) + 1


def test_best_deals_matches_brute_force(rows_of, medium):
    lines = rows_of(analytics.priced_goods_lines, medium)
    ben = {r.pdf_name: r.beneficiary for r in rows_of(jobs.extract_hsbc, medium)}
    best = {}
    for r in lines:
        key = (r.material, r.currency, r.unit, ben[r.pdf_name])
        best[key] = min(best.get(key, r.rate), r.rate)
    groups = collections.defaultdict(dict)
    for (m, c, u, b), rate in best.items():
        groups[(m, c, u)][b] = rate
    want = set()
    for g, by_ben in groups.items():
        ranks = {rate: i + 1 for i, rate in enumerate(sorted(set(by_ben.values())))}
        want |= {(*g, ranks[rate], b) for b, rate in by_ben.items() if ranks[rate] <= 3}
    got = {(r.material, r.currency, r.unit, r.deal_rank, r.beneficiary) for r in rows_of(analytics.best_deals, medium)}
    assert got == want


def test_priced_lines_parse_rates(spark):
    # Made-up goods section for the test.
    text = (
        "GOODS: CFR X\n+ SODA ASH AT THE RATE USD 1.250,01 PER MT\nQUANTITY 5 MT AT THE RATE ABOVE\n"
        "+ LIME  AT THE RATE EUR 7,5 PER KG\r\nDOCUMENTS REQUIRED: NONE"
    )
    df = spark.createDataFrame([("HSBC", "d", text, [])], "bank string, pdf_name string, text string, errors array<string>")
    rows = analytics.priced_lines(df).collect()
    assert [(r.line_no, r.material, r.currency, str(r.rate), r.unit) for r in rows] == [
        (1, "SODA ASH", "USD", "1250.01", "MT"),
        (2, "LIME", "EUR", "7.50", "KG"),
    ]


def test_minhash_similarity(spark):
    # Made-up texts for the test.
    base = " ".join(f"word{i}" for i in range(300))
    amended = base + " AMENDMENT ONE: LATEST DATE OF SHIPMENT EXTENDED"
    other = " ".join(f"other{i}" for i in range(300))
    df = spark.createDataFrame([(base,), (base,), (amended,), (other,)], "t string")
    sigs = [r[0] for r in df.select(minhash_signature(F.col("t"))).collect()]

    def same(a, b):
        return sum(x == y for x, y in zip(a, b)) / len(a)

    assert same(sigs[0], sigs[1]) == 1.0
    assert same(sigs[0], sigs[2]) >= 0.8
    assert same(sigs[0], sigs[3]) < 0.2


def test_near_duplicates_link_without_all_pairs(rows_of, medium):
    pairs = rows_of(analytics.near_duplicate_documents, medium)
    assert all(r.similarity >= 0.8 for r in pairs)
    docs = sum(1 for r in rows_of(jobs.credit_documents, medium) if r.error is None)
    assert len(pairs) < docs
    assert all((r.bank, r.pdf_name) != (r.near_bank, r.near_pdf_name) for r in pairs)


def test_typed_records(rows_of, medium):
    typed = {(r.bank, r.pdf_name): r for r in rows_of(jobs.typed_records, medium)}
    for rec in rows_of(jobs.lc_records_combined, medium):
        t = typed[(rec.bank, rec.pdf_name)]
        assert (t.currency or "") == rec.dc_curr
        if rec.dc_amt and rec.dc_amt.replace(",", "").replace(".", "").isdigit():
            assert t.amount is not None


def test_lineage_of_every_exported_record(rows_of, medium):
    rows = rows_of(audit.lc_records_by_message, medium)
    assert rows and all(r.message_id is not None for r in rows)
    assert all((r.parent_name is not None) == (r.bank == "SCB") for r in rows)


def test_backfill_replaces_only_its_range(spark, medium, scratch_dir):
    store = scratch_dir + "/store"
    first = jobs.backfill_window(spark, medium, "2024-01-01", "2024-03-31", store).collect()
    jobs.backfill_window(spark, medium, "2024-04-01", "2024-06-30", store)
    again = jobs.backfill_window(spark, medium, "2024-01-01", "2024-03-31", store).collect()
    keys = sorted((r.bank, r.pdf_name, r.dc_no) for r in first)
    assert keys and keys == sorted((r.bank, r.pdf_name, r.dc_no) for r in again)
    windowed = pl.records_of(
        inputs.extraction(spark, medium, ["HSBC", "BBL", "SCB"], start="2024-01-01", end="2024-03-31")
    ).collect()
    assert keys == sorted((r.bank, r.pdf_name, r.dc_no) for r in windowed)
    stored = spark.read.parquet(store + "/records").filter(~F.col("placeholder"))
    april = stored.filter(F.col("sent_day") >= "2024-04-01").count()
    assert april > 0


def test_upsert_is_idempotent(spark, rows_of, medium, scratch_dir):
    table = scratch_dir + "/records"
    rows = jobs.mail_to_records_upsert(spark, medium, table).collect()
    combined = rows_of(jobs.lc_records_combined, medium)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, combined))


def test_publish_replaces_only_its_run(spark, small, scratch_dir):
    history = scratch_dir + "/history"
    jobs.publish_summary(spark, small, run_id="a", history=history)
    jobs.publish_summary(spark, small, run_id="b", history=history)
    out = jobs.publish_summary(spark, small, run_id="a", history=history)
    counts = collections.Counter(r.run_id for r in out.collect())
    assert counts == {"a": 3, "b": 3}


def test_rejects_by_sender_reconcile_with_reasons(rows_of, folder):
    reasons = {(r.bank, r.reason): r.n_documents for r in rows_of(audit.reject_reasons, folder)}
    by_sender = collections.Counter()
    for r in rows_of(audit.rejects_by_sender, folder):
        by_sender[(r.bank, r.reason)] += r.n_documents
    assert dict(by_sender) == reasons


def test_container_audit_recounts(rows_of, folder):
    members = rows_of(jobs.scb_container_members, folder)
    advices = rows_of(jobs.scb_advices, folder)
    for row in rows_of(audit.container_audit, folder):
        mine = [m for m in members if m.parent_name == row.parent_name]
        failed = any(m.error == "container" for m in mine)
        ok = [m for m in mine if m.error is None]
        assert row.opened is (not failed)
        assert row.n_members == (0 if failed else len(ok))
        assert row.n_advices == sum(1 for m in ok if "ADV.pdf" in m.file_name)
        assert row.n_advices_kept == sum(1 for a in advices if a.parent_name == row.parent_name)


def test_staging_audit_recounts(rows_of, folder):
    import fnmatch

    globs = {"HSBC": "*-T02.PDF", "BBL": "*SWIFT*.PDF", "SCB": "*ADV.pdf", "PRB": "*700.pdf"}

    def passes(bank, name):
        return bank in globs and fnmatch.fnmatchcase(name.lower(), globs[bank].lower())

    routed = collections.Counter(r.bank for r in rows_of(jobs.route_attachments, folder))
    staged = rows_of(jobs.stage_by_bank, folder)
    received = collections.Counter(r.bank for r in rows_of(jobs.credit_documents, folder))
    checked = [(r.bank, r.pdf_name) for r in staged if r.bank != "SCB"]
    checked += [("SCB", r.pdf_name) for r in rows_of(jobs.scb_advices, folder)]
    filtered = collections.Counter(bank for bank, name in checked if not passes(bank, name))
    for row in rows_of(audit.staging_audit, folder):
        assert row.n_routed == routed.get(row.bank, 0)
        assert row.n_staged == sum(1 for r in staged if r.bank == row.bank)
        assert row.n_name_filtered == filtered.get(row.bank, 0)
        assert row.n_received == received.get(row.bank, 0)


def test_summary_parts_merge(spark):
    from tradedocs.operators.report import parse_summary, summary_from_parts, summary_parts

    # Made-up document names for the test; names containing commas count once.
    accepted = [("HSBC", f"A{i}-T02.PDF") for i in range(7)] + [("BBL", "B,1.PDF")]
    rejected = [("HSBC", f"R{i}-T02.PDF") for i in range(5)] + [("SCB", "C1ADV.pdf"), ("SCB", "C,2ADV.pdf")]
    banks = spark.createDataFrame([("HSBC", 1), ("BBL", 2), ("SCB", 3)], "bank string, report_rank int")
    schema = "bank string, pdf_name string"

    def frames(rows_a, rows_r):
        return spark.createDataFrame(rows_a, schema), spark.createDataFrame(rows_r, schema)

    whole = parse_summary(*frames(accepted, rejected), banks).collect()
    first = summary_parts(*frames(accepted[::2], rejected[::2]))
    second = summary_parts(*frames(accepted[1::2], rejected[1::2]))
    merged = summary_from_parts(first.unionByName(second), banks).collect()
    assert merged == whole
    hsbc = whole[0]
    assert (hsbc.lcs_received, hsbc.lcs_parsed, hsbc.lcs_incomplete) == (12, 7, 5)
    assert hsbc.incomplete_docs == "R4-T02.PDF, R3-T02.PDF, R2-T02.PDF, ..."
    assert whole[2].incomplete_docs == "C1ADV.pdf, C,2ADV.pdf"


def test_price_trend_matches_brute_force(rows_of, medium):
    import datetime as dt

    ben = {r.pdf_name: (r.beneficiary, r.issue_date) for r in rows_of(jobs.extract_hsbc, medium)}
    best = {}
    for r in rows_of(analytics.priced_goods_lines, medium):
        beneficiary, issue = ben[r.pdf_name]
        try:
            month = dt.date(2000 + int(issue[:2]), int(issue[2:4]), 1)
            dt.date(2000 + int(issue[:2]), int(issue[2:4]), int(issue[4:6]))
        except ValueError:
            continue
        key = (r.material, r.currency, r.unit, month)
        best[key] = min(best.get(key, (r.rate, beneficiary)), (r.rate, beneficiary))
    rows = {(r.material, r.currency, r.unit, r.issue_month): r for r in rows_of(analytics.supplier_price_trend, medium)}
    assert set(rows) == set(best)
    for key, (rate, beneficiary) in best.items():
        row = rows[key]
        assert (row.min_rate, row.cheapest_beneficiary) == (rate, beneficiary)
        earlier = [k for k in best if k[:3] == key[:3] and k[3] < key[3]]
        if earlier:
            prev = max(earlier)
            assert row.previous_month == prev[3] and row.change == rate - best[prev][0]
        else:
            assert row.previous_month is None and row.change is None
