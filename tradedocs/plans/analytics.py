"""Reports over the accepted records: amounts, parties, goods, tariff codes.

Each job derives its records from the input tables in the same plan
(documents are decoded and extracted once per job), then aggregates.  All
aggregations are keyed on small text columns and use map-side partial
aggregation, so a party or material that dominates the data costs one
partial row per task, not one row per credit.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradedocs.functions.dates import parse_date, utc_date
from tradedocs.functions import similarity as signatures
from tradedocs.functions.tariff import code_rows
from tradedocs.functions.text import FLAGS, strip
from tradedocs.operators.goods import goods_lines, read_goods
from tradedocs.operators.layouts import LC_COLUMNS, LOGISTICS_COLUMNS, credit_layouts
from tradedocs.operators.links import connected
from tradedocs.operators.rules import apply_layouts, settle
from tradedocs.operators.typed import typed_records
from tradedocs.plans import inputs
from tradedocs.plans import pipeline as pl
from tradedocs.plans.jobs import logistics_extraction
from tradedocs.session import stash
from tradedocs.sources.tables import read_mail

# How many cheapest beneficiaries per material the deals report keeps.
DEALS_K = 3

# The 18 record fields whose completeness is reported.
RECORD_FIELDS = tuple(c for c in LC_COLUMNS if c not in ("pdf_name", "bank"))

_TARIFF_BANKS = ("BBL", "SCB", "PRB")


def _split_list(c: Column) -> Column:
    """A ', '-joined record field as an array; NULL and '' give an empty array."""
    return F.when(F.coalesce(c, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(c, ", ", -1)
    )


# ---------------------------------------------------------------- amounts and dates


def credits_by_beneficiary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per beneficiary and currency: credits, total and largest amount, first and last issue date."""
    typed = typed_records(inputs.records(spark, sf_dir), ["beneficiary"])
    return typed.groupBy("beneficiary", "currency").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.sum("amount").cast("decimal(30,3)").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        F.min("issue_on").alias("first_issue"),
        F.max("issue_on").alias("last_issue"),
    )


def monthly_currency_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per issue month, currency and bank: credits and total amount (no conversion)."""
    typed = typed_records(inputs.records(spark, sf_dir))
    known = typed.filter(F.col("issue_on").isNotNull() & F.col("currency").isNotNull() & F.col("amount").isNotNull())
    return known.groupBy(F.trunc("issue_on", "month").alias("issue_month"), "currency", "bank").agg(
        F.count(F.lit(1)).alias("n_credits"), F.sum("amount").cast("decimal(30,3)").alias("total_amount")
    )


def tenor_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credits per bank and pair of deferred-payment tenors."""
    typed = typed_records(inputs.records(spark, sf_dir))
    return typed.groupBy("bank", "tenor_1", "tenor_2").agg(F.count(F.lit(1)).alias("n_credits"))


def typing_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted record fields that hold text but do not convert to their typed value."""
    checks = [("dc_amt", "amount"), ("issue_date", "issue_on"), ("upas_tenor_1", "tenor_1"), ("upas_tenor_2", "tenor_2")]
    typed = typed_records(inputs.records(spark, sf_dir), [text for text, _ in checks])
    failures = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(text).isNotNull() & (F.col(text) != "") & F.col(value).isNull(),
                    F.struct(F.lit(text).alias("field"), F.col(text).alias("text_value")),
                )
                for text, value in checks
            ]
        )
    )
    return typed.select("bank", "pdf_name", F.inline(failures))


def issue_to_sent_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days from credit issue to the bank's mail (UTC sent date), per bank."""
    extracted = inputs.extraction(spark, sf_dir, carry=("sent_on",))
    accepted = extracted.filter(F.size("errors") == 0)
    typed = typed_records(accepted, ["sent_on"]).filter(F.col("issue_on").isNotNull())
    lag = F.datediff(utc_date(F.col("sent_on")), F.col("issue_on")).cast("int")
    return typed.groupBy("bank", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("n_credits"))


def approx_distinct_beneficiaries(spark: SparkSession, sf_dir: str, lg_k: int = 12) -> DataFrame:
    """Approximate distinct beneficiaries per bank and issue month.

    Uses an HLL sketch (``2**lg_k`` buckets): small groups are counted
    exactly in the sketch's list mode, large ones within about 1.6%, and the
    sketches are mergeable, so no distinct values are shuffled.
    """
    typed = typed_records(inputs.records(spark, sf_dir), ["beneficiary"])
    known = typed.filter(F.col("issue_on").isNotNull() & F.col("beneficiary").isNotNull())
    grouped = known.groupBy("bank", F.trunc("issue_on", "month").alias("issue_month")).agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.hll_sketch_agg("beneficiary", lg_k).alias("sketch"),
    )
    return grouped.select(
        "bank", "issue_month", "n_credits", F.hll_sketch_estimate("sketch").alias("approx_beneficiaries")
    )


# ---------------------------------------------------------------- references and parties


def hs_code_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each tariff code appears per trade mode and bank."""
    recs = inputs.records(spark, sf_dir)
    modes = F.array(
        F.struct(F.lit("IMPORT").alias("mode"), _split_list(F.col("hs_code_importer")).alias("codes")),
        F.struct(F.lit("EXPORT").alias("mode"), _split_list(F.col("hs_code_exporter")).alias("codes")),
        F.struct(F.lit("GENERAL").alias("mode"), _split_list(F.col("hs_code")).alias("codes")),
    )
    by_mode = recs.select("bank", "pdf_name", F.inline(modes))
    codes = by_mode.select("bank", "pdf_name", "mode", F.explode("codes").alias("code"))
    return codes.groupBy("bank", "mode", "code").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.count_distinct("pdf_name").alias("n_credits")
    )


def duplicate_credit_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credit numbers carried by more than one accepted document."""
    recs = inputs.records(spark, sf_dir).select("bank", "dc_no", "pdf_name", "dc_amt")
    grouped = recs.groupBy("bank", "dc_no").agg(
        F.count_distinct("pdf_name").alias("n_documents"),
        F.sort_array(F.collect_set("pdf_name")).alias("pdf_names"),
        F.count_distinct(F.struct("dc_amt")).alias("n_amounts"),
    )
    return grouped.filter(F.col("n_documents") >= 2)


def invoice_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each invoice reference cited by a credit, with how many credits cite the same reference."""
    recs = inputs.records(spark, sf_dir)
    cited = recs.select(
        "bank", "pdf_name", F.explode(F.array_distinct(_split_list(F.col("inv_no")))).alias("inv_no")
    )
    # (bank, pdf_name, inv_no) is unique here, so a count per reference is the
    # number of citing credits.  A common reference is counted in every task
    # before the shuffle, and the join back can split it.
    cited = stash(spark, cited, "cited_invoices")
    citing = cited.groupBy("inv_no").agg(F.count(F.lit(1)).alias("n_credits_citing"))
    return cited.join(citing, "inv_no").select("bank", "pdf_name", "inv_no", "n_credits_citing")


def insurance_cover_reuse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insurance cover notes quoted by two or more accepted credits."""
    recs = inputs.records(spark, sf_dir).filter(
        F.col("insurance_no").isNotNull() & (F.col("insurance_no") != "")
    )
    grouped = recs.groupBy("insurance_no").agg(
        F.count_distinct("bank", "pdf_name").alias("n_credits"),
        F.count_distinct("bank").alias("n_banks"),
        F.count_distinct("insurance_date").alias("n_dates"),
    )
    return grouped.filter(F.col("n_credits") >= 2)


def payment_term_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credits per bank and leading trade-term word of the payment term."""
    recs = inputs.records(spark, sf_dir)
    term = F.nullif(F.regexp_extract(F.col("payment_term"), FLAGS + r"^\s*(\S+)", 1), F.lit(""))
    return recs.groupBy("bank", term.alias("term")).agg(F.count(F.lit(1)).alias("n_credits"))


def beneficiary_name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Beneficiaries spelled several ways, grouped by a whitespace- and case-normalised name."""
    recs = inputs.records(spark, sf_dir).filter(F.col("beneficiary").isNotNull())
    key = F.upper(strip(F.regexp_replace("beneficiary", r"(?U)\s+", " ")))
    spellings = recs.groupBy(key.alias("name_key"), "beneficiary").agg(F.count(F.lit(1)).alias("n"))
    grouped = spellings.groupBy("name_key").agg(
        F.sort_array(F.collect_list("beneficiary")).alias("variants"), F.sum("n").cast("bigint").alias("n_credits")
    )
    return grouped.filter(F.size("variants") >= 2)


def field_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per bank and record field: records with a real value (not NULL, not '') and their share."""
    recs = inputs.records(spark, sf_dir)
    filled = [
        F.count_if(F.col(c).isNotNull() & (F.col(c) != "")).alias(c) for c in RECORD_FIELDS
    ]
    per_bank = recs.groupBy("bank").agg(F.count(F.lit(1)).alias("n_records"), *filled)
    long = per_bank.unpivot(["bank", "n_records"], list(RECORD_FIELDS), "field", "n_filled")
    return long.select(
        "bank",
        "field",
        "n_records",
        F.col("n_filled").cast("bigint").alias("n_filled"),
        (F.col("n_filled") / F.col("n_records")).cast("double").alias("share"),
    )


# ---------------------------------------------------------------- goods and prices


def priced_lines(extracted: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Priced goods lines of accepted label-layout documents carrying ``text``."""
    accepted = extracted.filter(F.size("errors") == 0)
    keep = ["bank", "pdf_name", *extra]
    return read_goods(accepted.select(*keep, goods_lines(F.col("text")).alias("goods")), keep).drop("quantity")


def _hsbc_priced(spark: SparkSession, sf_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    extracted = inputs.extraction(spark, sf_dir, ["HSBC"], carry=("text",))
    return priced_lines(extracted, extra)


def priced_goods_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every priced goods line of accepted HSBC credits: material, currency, rate and unit."""
    return _hsbc_priced(spark, sf_dir)


def material_rate_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per material, unit, currency and issue month: lowest, highest and mean unit rate."""
    lines_ = _hsbc_priced(spark, sf_dir, ["beneficiary", "issue_date"])
    dated = lines_.withColumn("issue_on", parse_date(F.col("issue_date"), "yyMMdd")).filter(F.col("issue_on").isNotNull())
    return dated.groupBy(
        "material", "unit", "currency", F.trunc("issue_on", "month").alias("issue_month")
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.avg(F.col("rate").cast("double")).alias("mean_rate"),
        F.count_distinct("beneficiary").alias("n_beneficiaries"),
    )


def supplier_price_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Month-over-month change of the lowest quoted unit rate per material, currency and unit.

    One row per (material, currency, unit, issue month) with priced lines:
    the month's lowest rate and its beneficiary (lowest name among ties),
    the previous month with quotes and its lowest rate, and the change.
    The monthly minima are aggregated first, so the window that links
    consecutive months holds one row per month, not one per line.
    """
    lines_ = _hsbc_priced(spark, sf_dir, ["beneficiary", "issue_date"]).filter(F.col("rate").isNotNull())
    dated = lines_.withColumn("issue_on", parse_date(F.col("issue_date"), "yyMMdd")).filter(
        F.col("issue_on").isNotNull()
    )
    monthly = dated.groupBy(
        "material", "currency", "unit", F.trunc("issue_on", "month").alias("issue_month")
    ).agg(
        F.min(F.struct("rate", "beneficiary")).alias("best"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    w = Window.partitionBy("material", "currency", "unit").orderBy("issue_month")
    return monthly.select(
        "material",
        "currency",
        "unit",
        "issue_month",
        "n_lines",
        F.col("best.rate").alias("min_rate"),
        F.col("best.beneficiary").alias("cheapest_beneficiary"),
        F.lag("issue_month").over(w).alias("previous_month"),
        F.lag(F.col("best.rate")).over(w).alias("previous_min_rate"),
        (F.col("best.rate") - F.lag(F.col("best.rate")).over(w)).alias("change"),
    )


def approx_rate_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile unit rate per material, unit and currency.

    ``percentile_approx`` keeps a mergeable quantile summary per group;
    with ``accuracy`` 10,000 the rank error is at most 0.01% of the group,
    and the values returned are rates that occur in the group.
    """
    lines_ = _hsbc_priced(spark, sf_dir).filter(F.col("rate").isNotNull())
    q = F.percentile_approx("rate", [0.5, 0.9], accuracy)
    grouped = lines_.groupBy("material", "unit", "currency").agg(
        F.count(F.lit(1)).alias("n_lines"), q.alias("q")
    )
    return grouped.select(
        "material",
        "unit",
        "currency",
        "n_lines",
        F.get("q", 0).cast("decimal(20,2)").alias("p50"),
        F.get("q", 1).cast("decimal(20,2)").alias("p90"),
    )


def best_deals(spark: SparkSession, sf_dir: str, k: int = DEALS_K) -> DataFrame:
    """The ``k`` cheapest beneficiaries per material, currency and unit (dense ranking, ties kept)."""
    lines_ = _hsbc_priced(spark, sf_dir, ["beneficiary"]).filter(F.col("rate").isNotNull())
    per_beneficiary = lines_.groupBy("material", "currency", "unit", "beneficiary").agg(
        F.min("rate").alias("best_rate"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("pdf_name").alias("n_credits"),
    )
    w = Window.partitionBy("material", "currency", "unit").orderBy("best_rate")
    ranked = per_beneficiary.withColumn("deal_rank", F.dense_rank().over(w).cast("int"))
    return ranked.filter(F.col("deal_rank") <= k).select(
        "material", "currency", "unit", "deal_rank", "beneficiary", "best_rate", "n_lines", "n_credits"
    )


def tariff_code_modes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each 8-digit tariff code of accepted BBL, SCB and PRB credits with its aligned trade mode."""
    cfg = inputs.config(spark, sf_dir)
    wanted = [b for b in _TARIFF_BANKS if b in cfg.parsed]
    docs = pl.documents(read_mail(spark, sf_dir), cfg, wanted)
    readable = docs.credit.filter(F.col("error").isNull() & F.col("bank").isin(wanted))
    sentinels = {r.bank: r.sentinel for r in cfg.rules if r.sentinel}
    layouts = {b: lay for b, lay in credit_layouts(sentinels).items() if b in wanted}
    extracted = settle(apply_layouts(readable, layouts, expose=("_aligned",)))
    accepted = extracted.filter(F.size("errors") == 0)
    return accepted.select("bank", "pdf_name", F.inline(code_rows(F.col("_aligned"))))


# ---------------------------------------------------------------- logistics records


def _logistics_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    extracted = logistics_extraction(spark, sf_dir)
    return extracted.filter(F.size("errors") == 0).select(*LOGISTICS_COLUMNS)


def trade_lanes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loading to discharge port lanes of logistics records, with credits and parties."""
    recs = _logistics_records(spark, sf_dir)
    return recs.groupBy("port_load", "port_discharge").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.count_distinct("applicant_name").alias("n_applicants"),
        F.count_distinct("beneficiary_name").alias("n_beneficiaries"),
    )


def applicant_supplier_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buyer and seller pairs of logistics records, with credits, currencies and first credit number."""
    recs = _logistics_records(spark, sf_dir)
    currency = F.when(F.col("dc_curr") != "", F.col("dc_curr"))
    return recs.groupBy("applicant_name", "beneficiary_name").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.sort_array(F.collect_set(currency)).alias("currencies"),
        F.min("dc_no").alias("first_dc_no"),
    )


def consignee_registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consignee BINs with the applicant names and IRC numbers seen for them."""
    recs = _logistics_records(spark, sf_dir).filter(F.col("consignee_bin").isNotNull())
    return recs.groupBy("consignee_bin").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.sort_array(F.collect_set("applicant_name")).alias("applicant_names"),
        F.sort_array(F.collect_set("irc_no")).alias("irc_nos"),
    )


# ---------------------------------------------------------------- near copies

# MinHash LSH settings: 64 hashes in 16 bands of 4 rows catch pairs with a
# Jaccard similarity of about 0.5 and up; pairs are then kept from 0.8.
NEAR_HASHES = 64
NEAR_BAND_ROWS = 4
NEAR_SHINGLE_WORDS = 3
NEAR_THRESHOLD = 0.8


def minhash_signature(text: Column, n_hashes: int = NEAR_HASHES, shingle: int = NEAR_SHINGLE_WORDS) -> Column:
    """MinHash signature of the set of word ``shingle``-grams of a text."""
    return signatures.minhash_signature(text, n_hashes, shingle)


def near_duplicate_documents(
    spark: SparkSession, sf_dir: str, threshold: float = NEAR_THRESHOLD
) -> DataFrame:
    """Pairs of received documents whose texts are near copies (amendments, re-sends under new names).

    Every readable credit document gets a MinHash signature; the share of equal
    positions estimates the Jaccard similarity of two texts.  See ``near_pairs``.

    Columns: ``bank, pdf_name, near_bank, near_pdf_name, similarity, same_text``.
    """
    cfg = inputs.config(spark, sf_dir)
    docs = pl.documents(read_mail(spark, sf_dir), cfg).credit.filter(F.col("error").isNull())
    signed = docs.select(
        F.struct("bank", "pdf_name").alias("doc"),
        F.sha2(F.col("text"), 256).alias("digest"),
        minhash_signature(F.col("text")).alias("sig"),
    )
    return near_pairs(stash(spark, signed, "near_duplicate_signatures"), threshold).select(
        "doc.bank",
        "doc.pdf_name",
        F.col("near.bank").alias("near_bank"),
        F.col("near.pdf_name").alias("near_pdf_name"),
        "similarity",
        "same_text",
    )


def near_pairs(signed: DataFrame, threshold: float = NEAR_THRESHOLD) -> DataFrame:
    """Link every document that has a near copy, without comparing all pairs.

    ``signed`` has columns ``doc`` (unique), ``digest`` and ``sig``.  Documents with
    equal signatures are linked to the smallest of them, which stands for all.  The
    others meet in buckets of two equal signature bands; from a similarity of 0.8 on, any
    two documents share a bucket.  A bucket's smallest document is its anchor and is
    compared with all others there.  Those that are no near copies of it stay for another
    round with four times as many anchors, chosen among them, until each has been linked
    or has been an anchor itself.  Then two members of a bucket may still be near copies
    that join two groups.  So members outside their bucket's largest group become anchors
    for the other groups there, until all of them have been.  Thus ``n`` near copies give
    about ``n`` pairs, not all pairs, and an unrelated document in a bucket hides nothing.

    Columns: ``doc, near, similarity, same_text``.
    """
    spark = signed.sparkSession
    first = F.min(F.struct("doc", "digest")).alias("first")
    classes = stash(spark, signed.groupBy("sig").agg(first), "near_duplicate_classes")
    copies = signed.join(classes, "sig").where(F.col("doc") != F.col("first.doc"))
    found = copies.select(
        "doc", F.col("first.doc").alias("near"), F.lit(1.0).alias("similarity"),
        (F.col("digest") == F.col("first.digest")).alias("same_text"),
    )

    # at 0.8, 4 of 16 bands are equal at least, so one of three runs of bands holds two of them
    n_bands = NEAR_HASHES // NEAR_BAND_ROWS
    runs = [range(n_bands * i // 3, n_bands * (i + 1) // 3) for i in range(3)]
    band = [F.slice("sig", b * NEAR_BAND_ROWS + 1, NEAR_BAND_ROWS) for b in range(n_bands)]
    buckets = F.array(*[F.xxhash64(F.lit(i * n_bands + j), band[i], band[j]) for run in runs for i, j in combinations(run, 2)])
    texts = classes.select("first.*", "sig")
    members = texts.select("doc", F.explode(buckets).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = stash(spark, members.join(shared, "bucket"), "near_duplicate_buckets")
    near = texts.select(F.col("doc").alias("near"), F.col("digest").alias("near_digest"), F.col("sig").alias("near_sig"))
    equal = F.size(F.filter(F.zip_with("sig", "near_sig", lambda x, y: x == y), lambda e: e))

    def near_copies(met: DataFrame) -> DataFrame:
        scored = met.select("doc", "near").distinct().join(texts, "doc").join(near, "near")
        linked = scored.withColumn("similarity", equal / F.lit(float(NEAR_HASHES))).where(F.col("similarity") >= threshold)
        return linked.select("doc", "near", "similarity", (F.col("digest") == F.col("near_digest")).alias("same_text"))

    waiting, n_anchors, links, asked = members, 1, [], []
    while not waiting.isEmpty():
        place = F.pmod(F.xxhash64("doc"), F.lit(n_anchors))
        anchors = waiting.groupBy("bucket", place.alias("place")).agg(F.min("doc").alias("near")).drop("place")
        met = members.join(anchors, "bucket").where(F.col("doc") != F.col("near"))
        links.append(stash(spark, near_copies(met), "near_duplicate_links"))
        asked.append(stash(spark, anchors.select("bucket", F.col("near").alias("doc")), "near_duplicate_anchors"))
        done = met.join(links[-1], ["doc", "near"], "left_semi").select("bucket", "doc").unionByName(asked[-1])
        left = waiting.join(done, ["bucket", "doc"], "left_anti")
        waiting = stash(spark, left, "near_duplicate_waiting")
        n_anchors *= 4

    while links:
        groups = connected(reduce(DataFrame.unionByName, links).select(F.col("doc").alias("a"), F.col("near").alias("b")))
        grouped = members.join(groups.withColumnRenamed("id", "doc"), "doc", "left")
        grouped = grouped.select("bucket", "doc", F.coalesce("root", "doc").alias("root"))
        sizes = grouped.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
        largest = sizes.groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count(F.lit(1)).alias("groups"))
        grouped = stash(spark, grouped.join(largest.where("groups > 1").drop("groups"), "bucket"), "near_duplicate_groups")
        apart = grouped.where(F.col("root") != F.col("largest"))
        apart = apart.join(reduce(DataFrame.unionByName, asked), ["bucket", "doc"], "left_anti")
        place = F.pmod(F.xxhash64("doc"), F.lit(n_anchors))
        anchors = apart.groupBy("bucket", F.col("root").alias("near_root"), place.alias("place")).agg(F.min("doc").alias("near"))
        anchors = stash(spark, anchors.drop("place"), "near_duplicate_anchors")
        if anchors.isEmpty():
            break
        met = grouped.join(anchors, "bucket").where(F.col("root") != F.col("near_root"))
        links.append(stash(spark, near_copies(met), "near_duplicate_links"))
        asked.append(anchors.select("bucket", F.col("near").alias("doc")))
        n_anchors *= 4
    found = reduce(DataFrame.unionByName, links, found)
    # two documents may have been each other's anchor, in different buckets
    pair = [F.greatest("doc", "near").alias("doc"), F.least("doc", "near").alias("near")]
    return found.select(*pair, "similarity", "same_text").distinct()
