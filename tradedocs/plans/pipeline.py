"""The batch flow from mail to parsed records, rejects and the per-bank report.

::

    mail → sent window → attachments → route → one copy per bank and name
         → (SCB) open containers → advices, one per name
         → parse-name filter → decode → layouts → records | rejects → summary

Every step is a DataFrame transformation.  Jobs that store or return documents
shuffle their bytes once, by the per-name de-duplication (containers and plain
documents each in a scan of their own).  Jobs that want records only extract every
copy where it is read and de-duplicate the records, so no bytes are shuffled.  All
parsing banks share one extraction pass (layouts are guarded by bank).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Optional, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradedocs.operators.dedupe import dedupe_by_name, first_advice, first_per_key, survivor_order
from tradedocs.operators.layouts import LC_COLUMNS, credit_layouts
from tradedocs.operators.routing import BankRule, passes_parse_glob, route_by_filename
from tradedocs.operators.rules import apply_layouts, settle, unreadable_as_rejects
from tradedocs.sources.containers import open_zip, select_advices, unwrap_containers
from tradedocs.sources.decode import MAX_BYTES, decode_documents
from tradedocs.sources.mail import DEFAULT_END, DEFAULT_START, filter_sent_window, scan_attachments

CONTAINER_BANK = "SCB"


@dataclass
class RunConfig:
    """Parameters of one collection and parse run."""

    rules: Sequence[BankRule]
    start: str = DEFAULT_START
    end: str = DEFAULT_END
    password: Optional[bytes] = field(default=None, repr=False)
    max_bytes: int = MAX_BYTES
    opener: Callable = open_zip
    decoder: Optional[Callable[[bytes], str]] = None

    def bank(self, name: str) -> Optional[BankRule]:
        return next((r for r in self.rules if r.bank == name), None)

    @property
    def parsed(self) -> list[str]:
        return [r.bank for r in self.rules if r.parsed]

    @property
    def exported(self) -> list[str]:
        return [r.bank for r in self.rules if r.exported]


def routed_attachments(mail: DataFrame, cfg: RunConfig, with_content: bool = True) -> DataFrame:
    """Attachments of in-window mail tagged with each matching bank (copies not removed)."""
    att = scan_attachments(filter_sent_window(mail, cfg.start, cfg.end), with_content=with_content)
    return route_by_filename(att, cfg.rules)


def route_attachments(mail: DataFrame, cfg: RunConfig) -> DataFrame:
    """``message_id, sent_on, pos, file_name, bank`` once per attachment and bank."""
    routed = routed_attachments(mail, cfg, with_content=False)
    return routed.select("message_id", "sent_on", "pos", "file_name", "bank").dropDuplicates(
        ["message_id", "pos", "bank"]
    )


def staged_attachments(mail: DataFrame, cfg: RunConfig, banks: Optional[Sequence[str]] = None) -> DataFrame:
    """One surviving copy per bank and file name (the staging folder's content).

    Repeated deliveries of a mail item are identical rows, so the per-name
    rule collapses them too and the mail table is never de-duplicated with
    its attachment bytes on board.
    """
    routed = routed_attachments(mail, cfg)
    if banks is not None:
        routed = routed.filter(F.col("bank").isin(list(banks)))
    staged = routed.select(
        "bank", F.col("file_name").alias("pdf_name"), "message_id", "sent_on", "pos", "content"
    )
    return dedupe_by_name(staged)


# Where a staged copy came from; carried on documents when the staged rows have it.
LINEAGE = ("message_id", "sent_on", "received_on", "pos")


def container_members(staged: DataFrame, cfg: RunConfig, carry: Sequence[str] = ()) -> DataFrame:
    """Embedded files of every staged container of the container bank."""
    containers = staged.filter(F.col("bank") == CONTAINER_BANK)
    return unwrap_containers(containers, cfg.password, cfg.opener, carry=carry)


def scb_advices(members: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``pdf_name, parent_name, content`` (and ``carry``): one advice per embedded name."""
    adv = select_advices(members).select(
        F.col("file_name").alias("pdf_name"), "parent_name", "member_pos", "content", *carry
    )
    return first_advice(adv).select("pdf_name", "parent_name", "content", *carry)


@dataclass
class Documents:
    """The staged set and the documents each parsing bank will parse."""

    staged: DataFrame
    members: Optional[DataFrame]
    advices: Optional[DataFrame]
    to_decode: DataFrame
    decoded: DataFrame
    credit: DataFrame


def documents(mail: DataFrame, cfg: RunConfig, banks: Optional[Sequence[str]] = None) -> Documents:
    """Stage, unwrap, name-filter and decode the documents of ``banks`` (default: parsed banks)."""
    wanted = [b for b in (banks or cfg.parsed) if b in cfg.parsed]
    return documents_from_staged(staged_attachments(mail, cfg, wanted), cfg, wanted)


def container_candidates(members: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every advice as a document of its name, and every container that could not be opened.

    Such a container is one row named after itself with ``upstream_error = 'container'``.
    ``container`` and ``member_pos`` tell where a row came from.
    """
    is_advice = F.col("error").isNull() & F.coalesce(F.col("file_name").contains("ADV.pdf"), F.lit(False))
    failed = F.coalesce(F.col("error") == "container", F.lit(False))
    return members.filter(is_advice | failed).select(
        F.when(failed, F.col("parent_name")).otherwise(F.col("file_name")).alias("pdf_name"),
        F.when(~failed, F.col("parent_name")).alias("parent_name"),
        "content",
        *carry,
        F.when(failed, F.lit("container")).alias("upstream_error"),
        F.col("parent_name").alias("container"),
        "member_pos",
    )


def first_candidate(candidates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per advice name (lowest container name, then last member) and per unopened container."""
    order = [F.asc("container"), F.desc("member_pos")]
    named = candidates.withColumn("__opened", F.col("parent_name").isNotNull())
    return first_per_key(named, [*keys, "__opened", "pdf_name"], order).drop("__opened", "container", "member_pos")


def container_documents(members: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Documents taken from opened containers, each container opened once however they are used."""
    return first_candidate(container_candidates(members, carry))


def to_parse(named: DataFrame, cfg: RunConfig) -> DataFrame:
    """Documents whose name their bank parses, and containers that could not be opened."""
    return named.filter(
        F.col("upstream_error").isNotNull() | passes_parse_glob(F.col("bank"), F.col("pdf_name"), cfg.rules)
    )


def decode_named(named: DataFrame, cfg: RunConfig) -> DataFrame:
    """``named`` with ``text`` and ``error`` in place of its bytes; an error found before decoding wins."""
    keep = tuple(c for c in named.columns if c != "content")
    out = decode_documents(named, cfg.max_bytes, cfg.decoder, keep=keep)
    upstream = F.col("upstream_error")
    return out.select(
        *[c for c in keep if c != "upstream_error"],
        F.when(upstream.isNull(), F.col("text")).alias("text"),
        F.coalesce(upstream, F.col("error")).alias("error"),
    )


def documents_from_staged(
    staged: DataFrame, cfg: RunConfig, banks: Optional[Sequence[str]] = None
) -> Documents:
    """Unwrap, name-filter and decode already staged attachments."""
    wanted = [b for b in (banks or cfg.parsed) if b in cfg.parsed]
    # Each document keeps the lineage of its staged copy (an advice, that of its
    # container, named in parent_name), so no later join has to rebuild it.
    lineage = [c for c in LINEAGE if c in staged.columns]
    direct = staged.filter(F.col("bank").isin([b for b in wanted if b != CONTAINER_BANK])).select(
        "bank",
        "pdf_name",
        "content",
        *lineage,
        F.lit(None).cast("string").alias("parent_name"),
        F.lit(None).cast("string").alias("upstream_error"),
    )
    members = advices = None
    to_decode = direct
    if CONTAINER_BANK in wanted:
        members = container_members(staged, cfg, lineage)
        from_containers = container_documents(members, lineage)
        advices = from_containers.filter(F.col("upstream_error").isNull()).select(
            "pdf_name", "parent_name", "content", *lineage
        )
        to_decode = direct.unionByName(from_containers.withColumn("bank", F.lit(CONTAINER_BANK)))
    readable_names = to_decode.filter(F.col("upstream_error").isNull())
    decoded = decode_named(readable_names, cfg)
    credit = decode_named(to_parse(to_decode, cfg), cfg)
    return Documents(staged, members, advices, to_decode, decoded, credit)


def extract_documents(
    credit: DataFrame, cfg: RunConfig, banks: Optional[Sequence[str]] = None, carry: Sequence[str] = ()
) -> DataFrame:
    """All credit documents with their record fields and ``errors``.

    Decoding errors become one-element ``errors``; readable documents get the
    failed required rules of their bank's layout.  The result is settled so
    that splitting it into records and rejects runs each rule once.  ``carry``
    keeps more columns of the documents on each row: the decoded ``text``
    for jobs that read more than the record holds, or lineage columns.
    """
    wanted = [b for b in (banks or cfg.parsed) if b in cfg.parsed]
    sentinels = {r.bank: r.sentinel for r in cfg.rules if r.sentinel}
    layouts = {b: lay for b, lay in credit_layouts(sentinels).items() if b in wanted}
    docs = credit.filter(F.col("bank").isin(wanted))
    keep = ("pdf_name", *carry)
    extracted = apply_layouts(docs, layouts, keep=(*keep, "error"))
    fields = [c for c in LC_COLUMNS if c not in ("pdf_name", "bank")]
    return settle(unreadable_as_rejects(extracted, fields, keep))


def extract_at_scan(
    mail: DataFrame, cfg: RunConfig, banks: Optional[Sequence[str]] = None, carry: Sequence[str] = ()
) -> DataFrame:
    """The same rows as extracting the staged documents, without moving any attachment's bytes.

    Every routed copy is extracted by the task that reads it.  Which copy of a name survives is
    decided afterwards, on the record's few short columns; the re-sent copies are extracted in
    vain, which costs less than a shuffle of all bytes.
    """
    wanted = [b for b in (banks or cfg.parsed) if b in cfg.parsed]
    lineage = ("message_id", "sent_on", "pos")

    def copies(with_content: bool) -> DataFrame:
        routed = routed_attachments(mail, cfg, with_content).filter(F.col("bank").isin(wanted))
        return routed.withColumnRenamed("file_name", "pdf_name")

    named = copies(True).filter(F.col("bank") != CONTAINER_BANK).select(
        "bank", "pdf_name", "content", *lineage,
        *[F.lit(None).cast("string").alias(c) for c in ("parent_name", "upstream_error", "container")],
        F.lit(None).cast("int").alias("member_pos"),
    )
    if CONTAINER_BANK in wanted:
        opened = container_candidates(container_members(copies(True), cfg, lineage), lineage)
        named = named.unionByName(opened.withColumn("bank", F.lit(CONTAINER_BANK)))
    origin = (*lineage, "parent_name", "container", "member_pos")
    extracted = extract_documents(decode_named(to_parse(named, cfg), cfg), cfg, wanted, carry=origin)
    extracted = extracted.withColumn("__found", F.lit(True))
    if CONTAINER_BANK in wanted:
        # A surviving container may hold no advice; its key alone then outranks later copies.
        keys = copies(False).filter(F.col("bank") == CONTAINER_BANK)
        keys = keys.select("bank", F.col("pdf_name").alias("container"), *lineage, F.lit(False).alias("__found"))
        extracted = extracted.unionByName(keys, allowMissingColumns=True)
    by_age = Window.partitionBy("bank", F.coalesce("container", "pdf_name")).orderBy(*survivor_order())
    surviving = extracted.withColumn("__rank", F.rank().over(by_age)).filter("__rank = 1 AND __found")
    chosen = first_candidate(surviving, ["bank"])
    fields = [c for c in LC_COLUMNS if c not in ("pdf_name", "bank")]
    return chosen.select("pdf_name", *carry, *fields, "bank", "errors")


def records_of(extracted: DataFrame) -> DataFrame:
    """Accepted documents as 20-column records."""
    return extracted.filter(F.size("errors") == 0).select(*LC_COLUMNS)


def rejects_of(extracted: DataFrame) -> DataFrame:
    """``bank, pdf_name, errors`` of documents set aside."""
    return extracted.filter(F.size("errors") > 0).select("bank", "pdf_name", "errors")
